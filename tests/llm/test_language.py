import numpy as np

from lakeshore.llm import language
from lakeshore.llm.gru import ByteTagger

WORDS = {"en": "the bed and pillow with warm linen for nights".split(), "de": "das Bett und Kissen mit warmer Wäsche für Nächte".split()}


def test_gradients_match_finite_differences():
    tagger = ByteTagger(3, hidden=4)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    words, classes = [b" ab", b" cabc", b" a"], np.array([0, 2, 1])
    _, grads = tagger.gradients(words, classes)
    for name, at in (("out", (1, 2)), ("bias", (0,)), ("in_f", (97, 1)), ("in_b", (98, 9)), ("gates_f", (2, 5)),
                     ("gates_b", (1, 1)), ("new_f", (3, 0)), ("new_b", (0, 2))):
        old = tagger.weights[name][at]
        losses = []
        for step in (1e-2, -1e-2):
            tagger.weights[name][at] = old + step
            losses.append(tagger.gradients(words, classes)[0])
        tagger.weights[name][at] = old
        assert abs((losses[0] - losses[1]) / 2e-2 - grads[name][at]) < 1e-4, name


def test_predicts_held_out_texts(spark):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(WORDS[lang], 30)), lang, "clash") for i in range(60) for lang in [("en", "de")[i % 2]]]
    rows += [(100, None, "en", ""), (101, "12 + 34!", "de", ""), (102, "", None, ""), (None, "the pillow", None, ""), (1, rows[1][1], "de", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
    model = language.train(docs.where(~language.held_out()), words=2000)
    assert model.languages == ["de", "en"]
    got = docs.select("doc_id", "lang", language.predict(docs["text"], model).alias("p")).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.p.lang == "en"
        elif r.doc_id >= 100:
            assert (r.p.lang, r.p.score) == ("und", 0.0)
        else:
            assert r.p.lang == r.lang and 0.5 < r.p.score <= 1
    runs = language.label_positions("the linen Wäsche für", model)
    assert [(s, e) for s, e, _ in runs][-1][1] == 20 and runs[-1][2] == "de" and runs[0][2] == "en"


def test_long_words_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "x" * 5000, None), (2, None, None)], "doc_id long, text string, lang string")
    assert language.keep_clear_languages(docs).count() == 0
    assert language.keep_clear_languages(docs.limit(0)).columns == docs.columns


def test_long_words_read_as_if_in_one_go():
    """Words of scripts without spaces; a network with random weights will do."""
    tagger = ByteTagger(3)
    for word in ("床和枕头" * 40, "ที่นอนและหมอน" * 9, "a" + "é🛏" * 50, "x" * 500, "short"):
        pieces = language._pieces(word.encode())
        assert b"".join(p.read[p.start:p.end] for p in pieces).decode() == " " + word
        assert all(p.read.decode() for p in pieces)
        whole = tagger.pool([b" " + word.encode()], np.array([(0, len(word.encode()) + 1)]))[0]
        parts = tagger.pool([p.read for p in pieces], np.array([(p.start, p.end) for p in pieces])).sum(0)
        assert np.allclose(whole, parts, rtol=1e-3)

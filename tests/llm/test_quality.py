import numpy as np
import pandas as pd

from lakeshore.llm import quality

WORDS = "the bed and pillow with warm linen for quiet nights in a soft room by this window".split()


def make_texts():
    """Made-up texts: clean prose, prose with a made-up insult, and prose in signs."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(240):
        words = list(rng.choice(WORDS, rng.integers(20, 300)))
        if i % 3 == 1:
            words[rng.integers(len(words))] = "grumblehead"
        if i % 3 == 0:
            words = [w + "***" for w in words]
        rows.append((i, " ".join(words), int(i % 3 > 0), int(i % 3 == 1)))
    return rows


def test_grades_of_held_out_texts(spark):
    rows = make_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _, _ in rows], "doc_id long, text string, grade string")
    labels = spark.createDataFrame([(i, q, x) for i, _, q, x in rows if i % 2] + [(None, 1, 0), (4, None, 1), (1, 1, None)], "doc_id long, quality int, toxic int")
    model = quality.train(quality.rate(docs, labels))
    got = docs.where("doc_id % 2 = 0").select("doc_id", quality.grade(docs["text"], model).alias("g")).collect()
    assert np.mean([round(r.g.expected) == r.doc_id % 3 for r in got]) > 0.95
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert np.mean([r.doc_id % 3 == 2 for r in kept.collect()]) > 0.95


def test_clean_texts_stay_in_every_length_and_language(data_root):
    """Half of the labelled documents are for fitting, the others are judged."""
    docs, labels = (pd.read_parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    rows = docs[docs["text"].notna()].merge(labels.dropna(), on="doc_id").sort_values("doc_id")
    rows["grade"] = np.where(rows["quality"] < 1, 0, np.where(rows["toxic"] >= 1, 1, 2))
    rows["length"] = pd.cut(rows["text"].str.split().str.len(), [0, 200, 1000, 10**9], labels=["short", "medium", "long"])
    fitted = np.random.default_rng(1).random(len(rows)) < 0.5
    grader = quality.Grader(quality.fit_grades(list(zip(rows["text"][fitted], rows["grade"][fitted]))))
    judged = rows[~fitted].assign(kept=lambda r: [grader.grade(t)[1] >= quality.LEAST_TAIL for t in r["text"]])
    clean = judged[judged["grade"] == 2]
    for group in ("length", "lang"):
        shares = clean.groupby(group, observed=True)["kept"].mean()
        assert shares.min() > 0.97, shares
    assert judged[judged["grade"] < 2]["kept"].mean() < 0.03


def test_cached_words_give_the_score_of_the_features():
    rows = make_texts()
    weights = np.where(np.arange(quality.BUCKETS) % 3 == 0, -0.1, 0.0)
    model = quality.GradeModel(2, quality.ordinal.OrdinalModel(weights, np.array([-2.0, -1.0])))
    grader = quality.Grader(model)
    for _, text, _, _ in rows[:20]:
        score = sum(weights[k] * v for k, v in quality.text_features(text + " the the").items())
        assert abs(grader.grade(text + " the the")[1] - 1 / (1 + np.exp(-score - 1.0))) < 1e-9


def test_no_labels_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a bed"), (3, "a bed")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.doc_id for r in quality.keep_good_documents(docs, labels).collect()] == [3, 3]
    assert quality.keep_good_documents(docs.limit(0), labels).count() == 0

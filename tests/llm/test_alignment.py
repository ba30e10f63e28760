import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeshore.llm import alignment
from lakeshore.llm.bpe import byte_letters, read_vocabulary
from lakeshore.llm.pieces import read_model


@pytest.fixture(scope="module")
def models():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], alignment.BYTE_VOCABULARY)), read_model()


def plain(texts, models):
    """Groups, links and counts of all texts, token by token."""
    a_side, b_side = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1])
    a_side.encode_special_tokens = True
    letters = byte_letters()
    documents = []
    for text in texts:
        groups, ends = [], [{}, {}]
        if text:
            a = a_side.encode(" " + text, add_special_tokens=False).ids
            b = b_side.encode(text)
            spelled = [[bytes(letters[c] for c in a_side.id_to_token(i)) for i in a],
                       [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]]
            if b"".join(spelled[0]) == b"".join(spelled[1]) == (" " + text).encode():
                for side, own in enumerate(spelled):
                    end = 0
                    for i, token in enumerate(own, 1):
                        end += len(token)
                        ends[side][end] = i
                at_a = at_b = 0
                for end in sorted(ends[0].keys() & ends[1].keys()):
                    groups.append((a[at_a:ends[0][end]], b[at_b:ends[1][end]]))
                    at_a, at_b = ends[0][end], ends[1][end]
        documents.append(groups)
    links = [Counter((i, j) for a, b in groups for i in a for j in b) for groups in documents]
    counts = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    for groups, own in zip(documents, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
               sum(n for p, n in own.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in own.items()),
               sha256(text.encode()).hexdigest() if groups else "")


TEXTS = ["A warm bed, a warm pillow.", None, "", "Daunendecke für 2 Personen  —  ¡qué bien!", "床上用品 🛏️🛏️", "x" * 3000, " ", "  two  spaces ",
         "a <|endoftext|> b <s> </s> <0x41>", "in▁side", "tab\tand\r\nline\x00zero", "A warm bed, a warm pillow.", "linen"]


def test_groups_and_links_match_a_plain_count(spark, models, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE", 40)
    texts = TEXTS + [f"pillow {i} bed-{i % 7}" * (i % 5) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], "doc_id long, text string, block string, n_a int")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs.repartition(4), *models).collect()}
    assert [got[i] for i in range(len(texts))] == list(plain(texts, models))


def test_words_are_encoded_as_in_their_text(models):
    aligner = alignment.Aligner(models)
    text = " ".join(f"Größe {i}  cm,\n\n {i}'s" + " " * (i % 4) for i in range(500)) + " "
    words = aligner.split(text)
    assert len(words) > 1000 and " ".join(words) == text
    for side in (aligner.a, aligner.b):
        assert [i for ids in side.encode(words) for i in ids] == side.encode([text])[0]


def test_repeated_rows_and_empty_tables(spark, models):
    docs = spark.createDataFrame([(1, "warm bed")] * 3 + [(None, None)], "doc_id long, text string")
    rows = sorted(alignment.align_documents(docs, *models).collect(), key=lambda r: r.n_a)
    assert [(r.doc_id, r.n_links) for r in rows[:1]] == [(None, 0)] and len(rows) == 4
    assert all(r.doc_id == 1 and r.n_best == r.n_links > 0 and r.count_sum == 3 * r.n_links for r in rows[1:])
    assert alignment.align_documents(docs.limit(0), *models).count() == 0
    assert alignment.align_documents(docs.where("text is null"), *models).collect()[0].groups_sha256 == ""

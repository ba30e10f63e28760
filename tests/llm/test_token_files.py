from zlib import crc32

import numpy as np
import pytest

from lakeshore.llm import token_files as files
from lakeshore.llm.bpe import TextEncoder, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_ids_are_the_tokenizers(vocabulary):
    encoder = TextEncoder(vocabulary)
    texts = ["", None, "It's 'sun ,'s — a,— x", "ÁB <|endoftext|> <|EndOfText|>", "\x01 a\x01b \x1c c", "a b c's d.'ll",
             "İstanbul BELEDİYESİ. ΣΑΣ Σ. 2024's", "linen, linen. LINEN!!! linen", "é .́ ≮", "x" * 3000]
    for text in texts + texts:  # the second time from the word table
        assert encoder.encode(text).tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 5000])
def test_perfect_hash_fills_every_slot(n):
    keys = np.unique(np.random.default_rng(n).integers(-2**62, 2**62, n))
    displacement, slots = files.perfect_hash(keys)
    assert sorted(slots) == list(range(len(keys)))
    if n:
        assert (files.find_slots(keys, displacement, len(keys)) == slots).all()


def test_round_trip_in_order(spark, tmp_dir, vocabulary, monkeypatch):
    encoder = TextEncoder(vocabulary)
    rows = [(i * 7 % 50 - 3, f"pillow {i} " * (i % 9), i) for i in range(50)]
    rows += [(4, None, 0), (4, "", 0), (None, "no id", 0), (2**60 + 1, "large id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    files.write_token_files(docs, tmp_dir + "/tokens", vocabulary)
    got = sorted(files.read_token_files(spark, tmp_dir + "/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    digest = lambda text: crc32(encoder.encode(text).astype("<u4").tobytes())
    assert sorted((r.doc_id or 0, r.ids_crc32) for r in got) == sorted((i or 0, digest(t)) for i, t, _ in rows)
    found = files.read_documents(spark, tmp_dir + "/tokens", [4, 2**60 + 1, 999]).collect()
    want = [(i, encoder.encode(t).tolist()) for i, t, _ in rows if i in (4, 2**60 + 1)]
    assert sorted((r.doc_id, r.ids) for r in found) == sorted(want)


def test_no_documents(spark, tmp_dir, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files.write_token_files(docs, tmp_dir + "/none", vocabulary)
    assert files.read_token_files(spark, tmp_dir + "/none").count() == 0

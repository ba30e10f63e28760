from collections import defaultdict

import numpy as np
import pytest

from lakeshore.llm import binpacking, packing
from lakeshore.llm.bpe import TextEncoder, read_vocabulary


def check(counts):
    """Every item is placed once and no bin overflows or has a gap; returns the number of bins."""
    seen, bins = defaultdict(list), defaultdict(list)
    for p in binpacking.pack(counts):
        for i in range(p.count):
            seen[p.length].append(p.first + i)
            bins[p.bin + i // p.each].append((p.offset + i % p.each * p.length, p.length))
    assert all(sorted(seen[n]) == list(range(c)) for n, c in enumerate(counts) if n)
    for items in bins.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= len(counts) - 1
    return len(bins)


@pytest.mark.parametrize("seed", range(6))
def test_packs_close_to_the_lower_bound(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(6 + seed % 3 * 0.5, 1, 4000).astype(int) + 1, 4096)
    used = check(np.bincount(lengths, minlength=4097))
    assert used <= 1.02 * np.ceil(lengths.sum() / 4096) + 1


def test_hard_and_small_cases():
    for lengths in ([], [1], [10] * 3, [6] * 5, [4, 6] * 4, [5, 5, 5, 4, 4, 2, 1], [1] * 25):
        used = check(np.bincount(lengths, minlength=11))
        assert used == (5 if lengths == [6] * 5 else int(np.ceil(sum(lengths) / 10)))


def test_documents_in_sequences(spark):
    vocabulary = read_vocabulary()
    encode = TextEncoder(vocabulary).encode
    texts = [None, "", "linen " * 70, "a warm bed", "a warm bed", *(f"pillow {i} " * i for i in range(30))]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = packing.pack_documents(docs.repartition(5), vocabulary, capacity=32).collect()
    tokens = {i: len(encode(t)) for i, t in enumerate(texts)}
    assert sorted((r.doc_id or 0, r.start, r.length) for r in rows) == sorted(
        (i, s, min(32, n - s)) for i, n in tokens.items() for s in range(0, n, 32))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for items in sequences.values():
        assert [o for o, _ in sorted(items)] == [0, *np.cumsum([n for _, n in sorted(items)])[:-1]] and sum(n for _, n in items) <= 32
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0

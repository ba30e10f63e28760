from itertools import combinations

import numpy as np
import xxhash

from lakeshore.llm import golay, simhash

WORDS = "linen pillow bed cotton down frame sheet soft warm grey oak king queen wool foam cool".split()


def brute_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    label = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3 and label[i] != label[j]:
            label = [label[i] if x == label[j] else x for x in label]
    return label


def test_fuzzy_keys_meet_for_every_pattern_of_three_errors():
    base = np.uint64(0x9E3779B97F4A7C15)
    flips = np.array([sum(1 << b for b in bits) for n in (0, 1, 2, 3) for bits in combinations(range(64), n)], np.uint64)
    _, own = golay.fuzzy_keys(np.array([base]).view(np.int64))
    rows, keys = golay.fuzzy_keys((base ^ flips).view(np.int64))
    assert len(np.unique(rows[np.isin(keys, own)])) == len(flips)


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(12):
        words = list(rng.choice(WORDS, 300))
        for changed in (0, 0, 1, 2, 6):  # copies and near copies
            copy = list(words)
            for at in rng.integers(0, 300, changed):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "  \n", "One", "one", "One two", "Ünlü É x\tY\x0bz", "a b c"]
    rows = [(i + 100, t, "extra") for i, t in enumerate(texts)] + [(100, texts[0], "again"), (None, "no id", "x")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    assert len(got) == len(rows)
    prints = [brute_fingerprint(t.replace("\x0b", " ") if t else t) for _, t, _ in rows]
    assert sorted((r.doc_id or 0, r.fp & (1 << 64) - 1) for r in got) == sorted((r[0] or 0, p) for r, p in zip(rows, prints))
    label = brute_components(prints)
    want = {r[0]: min((q[0] for q, m in zip(rows, label) if m == n and q[0]), default=None) for r, n in zip(rows, label)}
    assert {r.doc_id: r.component_id for r in got} == want


def test_split_keys_lose_no_link(spark):
    rng = np.random.default_rng(6)
    prints = [int(0x0F0F_1234_0000_0000)]
    for _ in range(150):
        prints.append(prints[rng.integers(len(prints))] ^ 1 << int(rng.integers(62)))
    prints = sorted(set(prints))
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = [tuple(r) for r in simhash.near_links(df, block=7).collect()]
    assert all((a ^ b).bit_count() <= 64 for a, b in links)
    joined = simhash.components(spark.createDataFrame(links, "a long, b long"))
    groups = {r.node: r.component for r in joined.collect()}
    label = brute_components(prints)
    for (i, a), (j, b) in combinations(enumerate(prints), 2):
        assert (label[i] == label[j]) == (groups.get(a, a) == groups.get(b, b))


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d", "x"), (2, "a b c d", "y"), (2, "a b c d", "y"), (9, "w v u t s r", "z"), (None, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect() if r.doc_id) == [(2, "a b c d", "y"), (9, "w v u t s r", "z")]
    assert simhash.drop_near_duplicates(docs.where("doc_id < 0")).count() == 0

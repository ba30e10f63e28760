import re
from collections import defaultdict

import pytest

from lakeshore.llm import mixing


def filled(sizes, weights, repeats, budget):
    """Targets by capping and sharing the excess anew until none is above its cap."""
    targets, free, left = {}, set(sizes), budget
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > repeats * sizes[s]}
        if not over:
            return targets | {s: weights[s] * level for s in free}
        for s in over:
            targets[s] = repeats * sizes[s]
            left -= targets[s]
        free -= over
    return targets


def check(rows, texts):
    """``texts``: (doc_id, source, text) of all rows."""
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((r.doc_id or 0, r.size) for r in rows) == sorted((i or 0, count(t)) for i, _, t in texts)
    sizes = defaultdict(int)
    for _, s, t in texts:
        sizes[s] += count(t)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    want = filled(sizes, weights, 3, sum(sizes.values()))
    of, taken = {i: s for i, s, _ in texts}, defaultdict(int)
    for r in rows:
        source = of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source], abs=1e-6)
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - want[s]) <= len(sizes) for s in sizes)
    assert sum(taken.values()) == sum(sizes.values())


def test_sources_meet_their_targets(spark):
    texts = [(i, f"s{i % 7 if i % 3 else 0}", "linen " * (i * 37 % 90) + "\x1c bed frame\n") for i in range(400)]
    texts += [(1000, None, "pillow " * 5000), (1001, "ü", "one"), (1002, "Z", None), (1003, "Z", ""), (None, None, "no id")]
    docs = spark.createDataFrame([(*t, 1, 2.0) for t in texts], "doc_id long, source string, text string, part int, target double")
    rows = mixing.mix_documents(docs.repartition(7)).collect()
    check(rows, texts)
    assert sorted(rows, key=str) == sorted(mixing.mix_documents(docs.repartition(3)).collect(), key=str)


def test_shares_hold_at_any_point(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "word " * (1 + i % 9)) for i in range(3000)], "doc_id long, source string, text string")
    rows = sorted(mixing.mix(mixing.document_sizes(docs), weights=(3, 1)).collect(), key=lambda r: r.position)
    first, total = defaultdict(int), 0
    for r in rows[:1000]:
        assert r.position == total
        first[r.source] += r.taken
        total += r.taken
    assert first["a"] == pytest.approx(3 * first["b"], rel=0.02)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x y")] * 3 + [(2, "b", "")] * 2, "doc_id long, source string, text string")
    assert sorted(tuple(r) for r in mixing.mix_documents(docs).collect()) == [(1, 2, 6, 6.0, 2)] * 3 + [(2, 0, 0, 0.0, 0)] * 2
    assert mixing.mix_documents(docs.where("doc_id = 2")).select("taken").distinct().collect()[0].taken == 0
    assert mixing.mix_documents(docs.limit(0)).count() == 0

import numpy as np
from pyspark.sql import functions as F

from lakeshore.llm import neighbours


def brute(rows, query, vector, k):
    found = sorted((-float(np.dot(np.float64(v), np.float64(vector))), i) for i, v in rows.items() if i != query)
    return [i for _, i in found[:k]]


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((30, 12))
    rows = {i: (centres[i % 30] + 0.3 * rng.standard_normal(12)).astype(np.float32).tolist() for i in range(3000)}
    for i in range(2000, 2900):  # one very common vector
        rows[i] = rows[7]
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>")
    vectors = neighbours.usable_vectors(table)
    index = neighbours.build_index(vectors, shard_vectors=700)
    assert index.count() > 1
    got = neighbours.search_index(index, vectors.where("vec_id % 50 = 0"), block=40).toPandas().sort_values("rank")
    hits = []
    for query, found in got.groupby("query_id"):
        assert list(found["rank"]) == list(range(1, 21))
        hits.append(len(set(found["vec_id"]) & set(brute(rows, query, rows[query], 20))) / 20)
        np.testing.assert_allclose(found["score"], [np.dot(np.float64(rows[i]), np.float64(rows[query])) for i in found["vec_id"]])
    assert len(hits) == 60 and np.mean(hits) >= 0.95
    assert list(got[got["query_id"] == 2050]["vec_id"])[:3] == brute(rows, 2050, rows[2050], 3)


def test_recall_without_clusters(spark):
    rng = np.random.default_rng(3)
    rows = (rng.standard_normal((9000, 64)) * rng.uniform(0.5, 1.5, (9000, 1))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    vectors = neighbours.usable_vectors(table)
    index = neighbours.build_index(vectors, shard_vectors=5000)
    got = neighbours.search_index(index, vectors.where("vec_id % 50 = 0")).toPandas()
    scores = rows[::50].astype(np.float64) @ rows.T
    scores[np.arange(180), np.arange(0, 9000, 50)] = -np.inf
    nearest = np.argsort(-scores, 1)[:, :20]
    assert np.mean([np.isin(nearest[q // 50], found["vec_id"]).mean() for q, found in got.groupby("query_id")]) >= 0.95


def test_shards_grow_with_the_table_within_memory():
    sizes = [neighbours.shard_size(n, 64) for n in (0, 10_000, 1_000_000, 10**10)]
    assert sizes == [16_384, 16_384, 64_000, 131_072]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (20, [2.0]), (1, [0.5, 9.0, 1.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [1.0, None]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (None, [1.0, 1.0]), (20, [2.0]), (40, None)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, shard string")
    vectors = neighbours.usable_vectors(table)
    got = neighbours.search_index(neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0")).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 20, 2.0), (0, 2, 1, 0.5), (20, 1, 0, 2.0), (20, 2, 1, 1.0)]
    none = vectors.where(F.lit(False))
    assert neighbours.search_index(neighbours.build_index(none), none).count() == 0

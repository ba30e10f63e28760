"""Approximate nearest neighbours: a small-world graph for each shard of vectors, and merged results."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.hnsw import Graph
from lakeshore.session import cut_lineage, read_table

#: Least distinct vectors in one graph, and the most bytes of vectors in a larger one.
SHARD_VECTORS, SHARD_BYTES = 16_384, 1 << 25
#: A task answers one query from a shard for every so many of its nodes, or more.
NODES_PER_QUERY = 4
NEIGHBOURS = 20
_SALTS = 64


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared, repeated rows once.

    Left out are null ids and vectors that are null, empty, zero, or hold a null
    or non-finite component.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct())


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, which leaves their inner products as they are."""
    out = np.zeros((len(vectors), width), np.float32)
    for row, vector in zip(out, vectors):
        row[:min(width, len(vector))] = vector[:width]
    return out


def shard_size(rows: int, width: int) -> int:
    """Vectors in a shard of a table of ``rows``.

    Larger shards make a search cheaper and a build dearer. With the square
    root of the table, both together grow least.
    """
    return max(SHARD_VECTORS, min(int(64 * rows ** 0.5), SHARD_BYTES // (4 * width)))


def build_index(vectors: DataFrame, copies: int = NEIGHBOURS + 1, shard_vectors: int | None = None) -> DataFrame:
    """Index usable vectors: one row ``shard``, ``graph``, ``ids``, ``starts``, ``beam`` for each shard, stored in the shared folder.

    ``beam`` is how wide a search of the shard must be to find ``copies``
    neighbours, as measured against a full comparison for some of its vectors.

    Equal vectors are one node with its ``copies`` smallest ids, which are all
    that a search can return, so a common vector neither fills a shard nor
    hides its neighbours.
    """
    first = lambda *keys: Window.partitionBy("embedding", *keys).orderBy("vec_id")
    salted = vectors.withColumn("salt", F.expr(f"pmod(xxhash64(vec_id), {_SALTS})"))
    few = salted.withColumn("rank", F.row_number().over(first("salt"))).where(F.col("rank") <= copies)
    nodes = few.groupBy("embedding").agg(F.slice(F.array_sort(F.collect_list("vec_id")), 1, copies).alias("ids"))
    nodes = cut_lineage(nodes, vectors.sparkSession, "vectors")
    size = nodes.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    width = size["width"] or 1
    shards = -(-size["rows"] // (shard_vectors or shard_size(size["rows"], width))) or 1

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort(rows["ids"].str[0].to_numpy())]
        rows = rows.iloc[Graph.order(len(rows))]
        starts = np.cumsum([0, *map(len, rows["ids"])])
        graph = Graph.build(_matrix(rows["embedding"], width))
        return pd.DataFrame({"shard": [key[0]], "graph": [graph.to_bytes()], "ids": [np.concatenate(rows["ids"].to_list())],
                             "starts": [starts], "beam": [graph.fit_beam(copies)]})

    dealt = nodes.withColumn("shard", F.expr(f"pmod(xxhash64(embedding), {shards})"))
    index = dealt.groupBy("shard").applyInPandas(build, "shard long, graph binary, ids array<long>, starts array<long>, beam long")
    return cut_lineage(index, vectors.sparkSession, "vector-index")


def search_index(index: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, block: int | None = None) -> DataFrame:
    """The ``k`` nearest found of each query by largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Every shard answers every query in blocks, then the shards' best are
    merged. A query's own id is no candidate. ``score`` is computed in double
    precision; ties go to the smaller id.
    """
    last, nodes = index.agg(F.max("shard"), F.max(F.size("starts"))).first()
    shards, block = (last or 0) + 1, block or max(SHARD_VECTORS, nodes or 0) // NODES_PER_QUERY
    blocks = -(-queries.count() // block) or 1

    def answer(key: tuple, graphs: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if graphs.empty or asked.empty:
            return pd.DataFrame(columns=columns).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        graph, ids, starts = Graph.from_bytes(graphs["graph"][0]), np.asarray(graphs["ids"][0]), np.asarray(graphs["starts"][0])
        vectors = _matrix(asked["embedding"], graph.vectors.shape[1])
        found = []
        for query, vector, nodes in zip(asked["vec_id"], vectors, graph.search(vectors, int(graphs["beam"][0]))):
            nodes = nodes[nodes >= 0]
            scores = (graph.vectors[nodes].astype(np.float64) * vector).sum(1)
            lengths = starts[nodes + 1] - starts[nodes]
            candidates = np.concatenate([ids[starts[n]:starts[n + 1]] for n in nodes])
            scores = np.repeat(scores, lengths)
            other = candidates != query
            candidates, scores = candidates[other], scores[other]
            best = np.lexsort((candidates, -scores))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": candidates[best], "score": scores[best]}, columns=columns))
        return pd.concat(found)

    sent = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", F.expr(f"cast(pmod(xxhash64(vec_id), {blocks}) as int)"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    pairs = sent.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = pairs.applyInPandas(answer, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest found in all ``embeddings`` for every vector whose ``vec_id`` is divisible by 20.

    Repeated rows count once. Vectors that cannot be compared (see
    :func:`usable_vectors`) take no part, and an empty table gives no rows.
    """
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return search_index(build_index(vectors), vectors.where("vec_id % 20 = 0"))

"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with its component's smallest node.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour; components become stars after a number of rounds that
    grows with the logarithm of their size. Every round is written to the
    shared folder, so a lost executor costs one round at most. Links to oneself
    and links with a null end are ignored. Returns ``node``, ``component``;
    nodes that are their own component's smallest are included.
    """
    spark = links.sparkSession
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    # as many files as cores, since the link table shrinks from round to round
    store = lambda table: cut_lineage(table.repartition(spark.sparkContext.defaultParallelism), spark, "links")
    edges, before = store(edges), None
    while (state := _fingerprint(edges)) != before:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        smallest = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, before = store(small.union(smallest).distinct()), state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for two rounds only if they hold the same links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())

"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a label's rows that are ranked apart.
PARTS = 64


def labelled_sample(docs: DataFrame, label: str, per_label: int) -> list[tuple]:
    """At most ``per_label`` (text, label) pairs for each label value, the same ones on every run.

    Ids are chosen by their hash from the id and label columns alone; only the
    chosen rows' texts are read. Rows without id, text or label are left out,
    and a repeated id gives one row.
    """
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull() & F.col(label).isNotNull())
    ids = rows.select("doc_id", label).withColumn("_part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)))
    for group in ([label, "_part"], [label]):  # first within parts, so that no task ranks all rows of a label
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        ids = ids.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label)
    ids = ids.select("doc_id").distinct()
    chosen = [r.doc_id for r in ids.collect()]
    found = rows.where(F.col("doc_id").isin(chosen)).groupBy("doc_id").agg(F.min(F.struct("text", label)).alias("row"))
    return sorted((r.row["text"], r.row[label]) for r in found.collect())

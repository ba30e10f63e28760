"""Table contract checks: columns, types and row count against expectations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def check_table(df: DataFrame, expected_ddl: str, expected_rows: DataFrame | int) -> DataFrame:
    """Three rows (check, expected, actual, passed): column names in order, types, row count.

    ``expected_rows`` may be a number or a one-row, one-column DataFrame; the
    table's count is computed by Spark and compared there.
    """
    spark = df.sparkSession
    expected = StructType.fromDDL(expected_ddl)
    exp_names = ",".join(f.name for f in expected.fields)
    act_names = ",".join(f.name for f in df.schema.fields)
    exp_types = ",".join(f.dataType.simpleString().upper() for f in expected.fields)
    act_types = ",".join(f.dataType.simpleString().upper() for f in df.schema.fields)
    meta = spark.createDataFrame(
        [("columns", exp_names, act_names), ("types", exp_types, act_types)],
        "check STRING, expected STRING, actual STRING",
    )
    actual_count = df.agg(F.count(F.lit(1)).alias("n"))
    if isinstance(expected_rows, int):
        exp_count = spark.createDataFrame([(expected_rows,)], "e BIGINT")
    else:
        exp_count = expected_rows.toDF("e")
    stacked = exp_count.select(F.lit("e").alias("k"), F.col("e").cast("bigint").alias("v")).unionByName(
        actual_count.select(F.lit("n").alias("k"), F.col("n").cast("bigint").alias("v")))
    both_counts = stacked.agg(F.max(F.when(F.col("k") == "e", F.col("v"))).alias("e"),
                              F.max(F.when(F.col("k") == "n", F.col("v"))).alias("n"))
    counts = both_counts.select(
        F.lit("row_count").alias("check"), F.col("e").cast("string").alias("expected"),
        F.col("n").cast("string").alias("actual"),
    )
    both = meta.unionByName(counts)
    return both.withColumn("passed", F.col("expected") == F.col("actual"))

"""Row cleaning: profiling, de-duplication, consolidation and key checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_counts(df: DataFrame, missing: list[str] = ()) -> DataFrame:
    """One row: total rows, non-NULL count per column and NULL count for ``missing`` columns."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count(F.col(c)).alias(f"n_{c}") for c in df.columns]
    aggs += [F.count_if(F.col(c).isNull()).cast("bigint").alias(f"missing_{c}") for c in missing]
    return df.agg(*aggs)


def consolidate(df: DataFrame, keys: list[str], take_max: list[str]) -> DataFrame:
    """Merge partial duplicates: per key, the greatest non-NULL value of each column.

    Values may come from different rows. Rows with a NULL in the first key
    are dropped. ``max`` is partially aggregated, so hot keys are combined
    map-side before the shuffle.
    """
    return (
        df.where(F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .agg(*[F.max(c).alias(c) for c in take_max])
    )


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Any one whole row per key (``dropDuplicates``)."""
    return df.dropDuplicates(keys)


def duplicate_keys(df: DataFrame, keys: list[str], min_count: int = 2,
                   count_name: str = "occurrences") -> DataFrame:
    """Keys occurring in ``min_count`` or more rows, with their row count."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= min_count)
    )


def unique_checks(df: DataFrame, checks: dict[str, str]) -> DataFrame:
    """One row of booleans: for each named check, does no non-NULL value of its column repeat?

    Each check is one aggregation; their one-row results are stacked with a
    union and folded into a single row, so no join is needed. All results
    are NULL on an empty input.
    """
    parts = []
    for name, column in checks.items():
        per_value = (
            df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.max("_n").alias("_max"))
            .select(F.lit(name).alias("_check"), F.col("_max"))
        )
        parts.append(per_value)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    total = df.agg(F.count(F.lit(1)).alias("_rows")).select(
        F.lit("_rows").alias("_check"), F.col("_rows").alias("_max")
    )
    stacked = stacked.unionByName(total)
    rows = F.max(F.when(F.col("_check") == "_rows", F.col("_max")))
    out = []
    for name in checks:
        worst = F.max(F.when(F.col("_check") == name, F.col("_max")))
        out.append(
            F.when(rows > 0, F.coalesce(worst <= 1, F.lit(True))).alias(name)
        )
    return stacked.agg(*out)

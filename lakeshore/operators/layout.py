"""Data layout: clustering rows with close values of several columns into the same files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 8  # range buckets per column: 2**BITS


def range_bucket(df: DataFrame, column: str, bits: int = BITS, sample_rows: int = 100_000) -> Column:
    """Quantile bucket (0 .. 2**bits - 1) of ``column`` from a bounded sample.

    Works for any orderable type. Only the sample (at most about
    ``sample_rows`` values) reaches the driver; the bucket is a JVM
    expression that finds a value's place among the boundaries by halving.
    """
    total = df.count()
    fraction = min(1.0, sample_rows / max(total, 1))
    sample = sorted(
        r[0] for r in df.select(column).where(F.col(column).isNotNull())
        .sample(False, fraction, seed=17).collect()
    )
    n = 1 << bits
    bounds = []
    if sample:
        for i in range(1, n):
            b = sample[min(len(sample) - 1, (i * len(sample)) // n)]
            if not bounds or b != bounds[-1]:
                bounds.append(b)
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(bits))])
    passed = lambda count, step: F.get(arr, count + step - 1) <= F.col(column)  # null beyond the last boundary
    return F.aggregate(steps, F.lit(0), lambda count, step: count + F.when(passed(count, step), step).otherwise(0))


def interleave(buckets: list[Column], bits: int = BITS) -> Column:
    """Z-order value: the bits of the buckets interleaved (most significant first)."""
    z = F.lit(0).cast("bigint")
    k = len(buckets)
    for bit in range(bits):
        for j, b in enumerate(buckets):
            shift = bit * k + (k - 1 - j)
            z = z.bitwiseOR(F.shiftleft(F.shiftright(b.cast("bigint"), bit).bitwiseAND(F.lit(1)), shift))
    return z


def zorder(df: DataFrame, columns: list[str], num_files: int) -> DataFrame:
    """Rows range-partitioned on the Z-order value of ``columns``, sorted inside each file.

    The columns themselves follow the Z value in the range key, so a single
    hot value (one very active user, say) is still split across files by
    the other columns instead of landing in one oversized file.
    """
    z = interleave([range_bucket(df, c) for c in columns])
    with_z = df.withColumn("_z", z)
    return (
        with_z.repartitionByRange(max(1, num_files), "_z", *columns)
        .sortWithinPartitions("_z", *columns)
        .drop("_z")
    )

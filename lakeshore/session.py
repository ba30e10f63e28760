"""Session helpers: table loading, UTC pinning and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every epoch number in the source systems is UTC, and dates, truncations
    and formatted times must not depend on where the job runs.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job state, taken from ``spark.checkpoint.dir``.

    Tables, stream checkpoints and lineage cuts written by the jobs live under
    this folder so that every executor (and a restarted driver) sees them.
    It must be set by whoever builds the session.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return value.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and read it back.

    Used where a plan reads a table it also rewrites, or where a long plan
    should not be recomputed when an executor is lost.
    """
    path = work_dir(spark, f"cut-{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)

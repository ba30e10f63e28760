"""The orders pipeline: landed order files to bronze, validated silver and a daily count.

* bronze (streaming table): every landed row once, with processing time,
  source file and rescued fields; the schema is inferred and widened when
  later files bring new fields.
* silver (streaming table): order time typed; the update fails, writing
  nothing, if any order is not after the cut-off.
* orders_by_date (materialized view): orders per UTC day, recomputed fully
  after each update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.quality import FAIL, Rule, check_fail_rules, rule_counts
from lakeshore.operators.versions import VersionedTable
from lakeshore.session import read_table, use_utc
from lakeshore.streaming.ingest import (
    RESCUED, evolve_columns, json_lines_stream, parse_lines, run_available,
)
from lakeshore.streaming.pipeline import Pipeline, Update
from lakeshore.streaming.tables import AppendTable

DEFAULT_CUTOFF = "2021-01-01 00:00:00"


def ingest_bronze(u: Update, spark: SparkSession, landing: str, name: str,
                  all_text: bool = False, hints: str | None = None) -> AppendTable:
    """Landed JSON files to an append-only bronze table, each file once."""
    bronze = AppendTable(spark, u.table(name))
    u.flow_definition(name, [], "APPEND")

    def write(batch: DataFrame, batch_id: int) -> None:
        if bronze.has_batch(batch_id):
            return
        columns = evolve_columns(batch, bronze, all_text, hints)
        if bronze.write_batch(parse_lines(batch, columns), batch_id):
            n = spark.read.parquet(bronze.batch_path(batch_id)).count()
            u.flow_progress(name, n)

    run_available(json_lines_stream(spark, landing), u.checkpoint(name), write)
    return bronze


def silver_orders(bronze_rows: DataFrame) -> DataFrame:
    """Typed order time (epoch seconds, UTC); source file and rescued data removed."""
    cols = [c for c in bronze_rows.columns if c not in ("source_file", RESCUED, "order_timestamp",
                                                         "processing_time")]
    return bronze_rows.select(
        F.timestamp_seconds("order_timestamp").alias("order_timestamp"), "processing_time", *cols
    )


def orders_per_day(silver: DataFrame) -> DataFrame:
    """Orders per UTC calendar day."""
    return silver.groupBy(F.to_date("order_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("total_daily_orders")
    )


def run_orders_pipeline(spark: SparkSession, landing: str, storage: str, full_refresh: bool = False,
                        cutoff: str = DEFAULT_CUTOFF, clock=None) -> Pipeline:
    """One update of the orders pipeline over the files under ``landing``."""
    use_utc(spark)
    p = Pipeline(spark, "orders", storage, clock=clock)
    with p.update(full_refresh=full_refresh) as u:
        bronze = ingest_bronze(u, spark, landing, "orders_bronze")
        silver = AppendTable(spark, u.table("orders_silver"))
        rules = [Rule("valid_date", F.col("order_timestamp") > F.lit(cutoff).cast("timestamp"), FAIL)]
        u.flow_definition("orders_silver", ["orders_bronze"], "APPEND")

        def write_silver(batch: DataFrame, batch_id: int) -> None:
            if silver.has_batch(batch_id):
                return
            rows = silver_orders(batch)
            check_fail_rules(rows, rules)
            counts = [r.asDict() for r in rule_counts(rows, rules).collect()]
            silver.write_batch(rows, batch_id)
            u.flow_progress("orders_silver", spark.read.parquet(silver.batch_path(batch_id)).count(), counts)

        if not bronze.is_empty():
            run_available(bronze.read_stream(), u.checkpoint("orders_silver"), write_silver)
        gold = VersionedTable(spark, u.table("orders_by_date"))
        u.flow_definition("orders_by_date", ["orders_silver"], "COMPLETE")
        if not silver.is_empty():
            result = orders_per_day(silver.read())
            if gold.exists():
                commit = gold.overwrite(result, replace_schema=True)
            else:
                gold.create(result.schema)
                commit = gold.overwrite(result, replace_schema=True)
            u.flow_progress("orders_by_date", commit.metrics.get("num_rows", 0))
    return p


def _tables(spark: SparkSession, storage: str):
    p = Pipeline(spark, "orders", storage)
    p._gen = p._generation()
    root = f"{p.generation_root}/tables"
    return p, root


def read_orders_bronze(spark: SparkSession, storage: str) -> DataFrame:
    _, root = _tables(spark, storage)
    return AppendTable(spark, f"{root}/orders_bronze").read()


def read_orders_silver(spark: SparkSession, storage: str) -> DataFrame:
    _, root = _tables(spark, storage)
    return AppendTable(spark, f"{root}/orders_silver").read()


def read_orders_by_date(spark: SparkSession, storage: str) -> DataFrame:
    _, root = _tables(spark, storage)
    return VersionedTable(spark, f"{root}/orders_by_date").read()


def copy_files_into(spark: SparkSession, source: str, target_root: str, checkpoint: str,
                    schema=None) -> AppendTable:
    """``COPY INTO``: load JSON files under ``source`` that no earlier load has read.

    The checkpoint remembers the loaded files, so a repeated load with no
    new files adds nothing. Without a ``schema``, columns follow the data.
    """
    table = AppendTable(spark, target_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        columns = schema or evolve_columns(batch, table)
        if columns.fields:
            table.write_batch(parse_lines(batch, columns, rescue=False, provenance=False), batch_id)

    run_available(json_lines_stream(spark, source), checkpoint, write)
    return table


def files_inventory(feed: DataFrame, file_col: str = "file_name", time_col: str = "order_timestamp") -> DataFrame:
    """Per landed file: rows (copies included) and the time range of its records."""
    return feed.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(time_col).alias("first_order_ts"),
        F.max(time_col).alias("last_order_ts"),
    )


def order_files_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed files making up the order feed, with rows and time range per file."""
    return files_inventory(read_table(spark, data_dir, "order_feed"))


# Expected-result SQL (DuckDB dialect) over the order feed, used by the tests.
ORDER_FILES_INVENTORY_SQL = """
SELECT file_name, count(*)::BIGINT AS row_count, min(order_timestamp) AS first_order_ts,
       max(order_timestamp) AS last_order_ts
FROM order_feed GROUP BY file_name
"""

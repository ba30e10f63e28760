"""Jobs that keep the shop's data in versioned tables and change them in place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.versions import VersionedTable
from lakeshore.plans.users import consolidate_users
from lakeshore.session import read_table, use_utc, work_dir


def load_table(spark: SparkSession, df: DataFrame, purpose: str, comment: str | None = None) -> VersionedTable:
    """A new versioned table in the shared folder holding ``df`` (create, then one write)."""
    table = VersionedTable(spark, work_dir(spark, purpose))
    table.create(df.schema, comment=comment)
    table.append(df)
    return table


def lowercase_emails(table: VersionedTable):
    """``UPDATE``: e-mails with upper-case letters stored in lower case (idempotent)."""
    return table.update({"email": "lower(email)"}, "email <> lower(email)")


def users_email_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table after lower-casing e-mails in place, recorded as one new version."""
    use_utc(spark)
    table = load_table(spark, read_table(spark, data_dir, "shop_users"), "users")
    lowercase_emails(table)
    return table.read()


def delete_empty_purchases(table: VersionedTable):
    """``DELETE`` purchases without any purchased quantity (a NULL quantity stays)."""
    return table.delete("total_item_quantity = 0")


def purchases_delete_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase table after deleting empty orders, as a new version."""
    use_utc(spark)
    table = load_table(spark, read_table(spark, data_dir, "purchases"), "purchases")
    delete_empty_purchases(table)
    return table.read()


def users_overwrite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table overwritten with consolidated users, keeping schema and history."""
    use_utc(spark)
    users = read_table(spark, data_dir, "shop_users").select(
        "user_id", "user_first_touch_timestamp", "email", "updated")
    table = load_table(spark, users, "users")
    table.overwrite(consolidate_users(users).select(*users.columns))
    return table.read()


def partition_by_date(purchases: DataFrame, path: str, comment: str, spark: SparkSession,
                      table_name: str | None = None) -> DataFrame:
    """Store purchases partitioned by UTC purchase date, stamped with load time and source file.

    Rows are brought together by date first, so a date gets few files instead
    of one per input task; adaptive execution splits a large date over tasks.
    """
    stamped = purchases.select(
        *purchases.columns,
        F.to_date(F.timestamp_micros("transaction_timestamp")).alias("purchase_date"),
        F.current_timestamp().alias("loaded_at"),
        F.col("_metadata.file_path").alias("source_file"),
    )
    stamped.hint("rebalance", "purchase_date").write.partitionBy("purchase_date").parquet(path)
    if table_name:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        spark.sql(f"CREATE TABLE {table_name} USING parquet COMMENT '{comment}' LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table_name} RECOVER PARTITIONS")
    out = spark.read.parquet(path)
    return out.select(*purchases.columns, "purchase_date", "loaded_at", "source_file")


def purchases_partitioned_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase feed stored partitioned by purchase date, with a table comment."""
    use_utc(spark)
    path = work_dir(spark, "purchases_by_date")
    return partition_by_date(read_table(spark, data_dir, "purchases"), path,
                             "Purchases partitioned by UTC purchase date", spark,
                             table_name=f"purchases_by_date_{path.rsplit('-', 1)[-1]}")


def cluster_by_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase table rewritten so close user ids and times share files."""
    use_utc(spark)
    table = load_table(spark, read_table(spark, data_dir, "purchases"), "purchases")
    table.optimize(cluster_by=["user_id", "transaction_timestamp"])
    return table.read()


def describe_columns(stored: dict[str, VersionedTable]) -> DataFrame:
    """Columns of named tables, one row each: ``table_name``, then as :meth:`VersionedTable.columns`."""
    reports = [t.columns().select(F.lit(name).alias("table_name"), "*") for name, t in stored.items()]
    return reduce(DataFrame.unionAll, reports)


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location, format, version, file count and size of the stored purchase table."""
    use_utc(spark)
    table = load_table(spark, read_table(spark, data_dir, "purchases"), "purchases",
                       comment="Shop purchases")
    return table.detail()

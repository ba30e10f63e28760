"""The retail partner's orders: a cleaned, customer-enriched order stream and city sales.

* retail_customers: the partner's customer CSV files, ingested with a header.
* sales_orders_cleaned (streaming table): orders without a number dropped
  (counted), each order left-joined to the customer rows with the same id
  and name as they stand when the order is processed.
* city sales: per day, city, customer and currency for selected cities,
  recomputed after every update. Sales sum the line prices (the partner's
  definition), not price times quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.functions.schemas import RETAIL_CUSTOMER_DDL
from lakeshore.operators.quality import DROP, Rule, keep_passing, rule_counts
from lakeshore.operators.versions import VersionedTable
from lakeshore.plans.orders import ingest_bronze
from lakeshore.session import use_utc
from lakeshore.streaming.ingest import csv_stream, run_available
from lakeshore.streaming.pipeline import Pipeline
from lakeshore.streaming.tables import AppendTable

ORDER_RULES = [Rule("valid_order_number", "order_number IS NOT NULL", DROP)]
DEFAULT_CITIES = ("Alder Point", "Ember Lake")
CUSTOMER_FIELDS = ["state", "city", "lon", "lat", "units_purchased", "loyalty_segment"]


def clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with a number, with the matching customers' location and loyalty data."""
    kept = keep_passing(orders, ORDER_RULES)
    seconds = F.floor(F.col("order_datetime").try_cast("decimal(38,9)")).cast("bigint")
    typed = kept.select(
        "customer_id", "customer_name", "number_of_line_items",
        F.timestamp_seconds(seconds).alias("order_datetime"),
        "order_number", "ordered_products",
    ).withColumn("order_date", F.to_date("order_datetime"))
    cust = customers.select("customer_id", "customer_name", *CUSTOMER_FIELDS)
    joined = typed.join(cust, ["customer_id", "customer_name"], "left")
    return joined.select(
        "customer_id", "customer_name", "number_of_line_items", "order_datetime", "order_date",
        "order_number", "ordered_products", *CUSTOMER_FIELDS,
    )


def sales_by_city(cleaned: DataFrame, cities=DEFAULT_CITIES) -> DataFrame:
    """Per day, city, customer and currency: summed line prices, quantities and product lines."""
    lines = cleaned.where(F.col("city").isin(list(cities))).select(
        "city", "order_date", "customer_id", "customer_name",
        F.explode("ordered_products").alias("p"),
    )
    return lines.groupBy(
        "city", "order_date", "customer_id", "customer_name", F.col("p.curr").alias("curr")
    ).agg(
        F.sum("p.price").alias("sales"),
        F.sum("p.qty").alias("quantity"),
        F.count("p.id").alias("product_count"),
    )


def run_retail_pipeline(spark: SparkSession, orders_landing: str, customers_landing: str, storage: str,
                        cities=DEFAULT_CITIES, clock=None) -> Pipeline:
    """One update: ingest customers (CSV) and orders (JSON), clean new orders, refresh city sales."""
    use_utc(spark)
    p = Pipeline(spark, "retail", storage, clock=clock)
    schema = StructType.fromDDL(RETAIL_CUSTOMER_DDL)
    with p.update() as u:
        customers = AppendTable(spark, u.table("customers"))
        u.flow_definition("customers", [], "APPEND")

        def write_customers(batch: DataFrame, batch_id: int) -> None:
            customers.write_batch(batch, batch_id)

        run_available(csv_stream(spark, customers_landing, schema), u.checkpoint("customers"), write_customers)
        bronze = ingest_bronze(u, spark, orders_landing, "sales_orders_raw")
        cleaned = AppendTable(spark, u.table("sales_orders_cleaned"))
        u.flow_definition("sales_orders_cleaned", ["sales_orders_raw", "customers"], "APPEND")

        def write_cleaned(batch: DataFrame, batch_id: int) -> None:
            if cleaned.has_batch(batch_id):
                return
            counts = [r.asDict() for r in rule_counts(batch, ORDER_RULES).collect()]
            current = customers.read(schema=None) if not customers.is_empty() else spark.createDataFrame(
                [], schema)
            cleaned.write_batch(clean_orders(batch, current), batch_id)
            u.flow_progress("sales_orders_cleaned",
                            spark.read.parquet(cleaned.batch_path(batch_id)).count(), counts)

        if not bronze.is_empty():
            run_available(bronze.read_stream(), u.checkpoint("sales_orders_cleaned"), write_cleaned)
        if not cleaned.is_empty():
            sales = VersionedTable(spark, u.table("city_sales"))
            result = sales_by_city(cleaned.read(), cities)
            if not sales.exists():
                sales.create(result.schema)
            sales.overwrite(result, replace_schema=True)
            u.flow_definition("city_sales", ["sales_orders_cleaned"], "COMPLETE")
    return p


def _root(spark: SparkSession, storage: str) -> str:
    p = Pipeline(spark, "retail", storage)
    p._gen = p._generation()
    return f"{p.generation_root}/tables"


def read_sales_orders_cleaned(spark: SparkSession, storage: str) -> DataFrame:
    return AppendTable(spark, f"{_root(spark, storage)}/sales_orders_cleaned").read()


def read_city_sales(spark: SparkSession, storage: str) -> DataFrame:
    return VersionedTable(spark, f"{_root(spark, storage)}/city_sales").read()

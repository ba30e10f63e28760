"""Rows that quality rules drop, from all feeds, kept for repair and replay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.quality import DROP, Rule
from lakeshore.operators.versions import VersionedTable
from lakeshore.plans.customers import CUSTOMER_RULES, EMAIL_PATTERN
from lakeshore.plans.heartrate import READING_RULES
from lakeshore.plans.retail import ORDER_RULES
from lakeshore.plans.status import STATUS_AFTER, STATUS_RULES
from lakeshore.session import read_table, use_utc, work_dir

FEED_RULES = {"customer_changes": CUSTOMER_RULES, "order_status": STATUS_RULES,
              "retail_orders": ORDER_RULES, "recordings": READING_RULES}


def dropped_rows(rows: DataFrame, feed: str, rules: list[Rule]) -> DataFrame:
    """Each row that breaks a drop rule, copies included: ``feed``, the ``broken_rules`` by name, and the whole row as JSON text ``record``."""
    names = sorted((r for r in rules if r.action == DROP), key=lambda r: r.name)
    broken = F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in names]))
    judged = rows.select(F.lit(feed).alias("feed"), broken.alias("broken_rules"), F.to_json(F.struct(*rows.columns)).alias("record"))
    return judged.where(F.size("broken_rules") > 0)


def store_dropped_rows(table: VersionedTable, feeds: dict[str, DataFrame]) -> None:
    """Make ``table`` hold the dropped rows of all ``feeds``, each once however often this runs.

    The table is replaced as a whole in one change, so readers never see half of it.
    """
    dropped = reduce(DataFrame.unionAll, [dropped_rows(rows, feed, FEED_RULES[feed]) for feed, rows in feeds.items()])
    if not table.exists():
        table.create(dropped.schema)
    table.overwrite(dropped)


def dropped_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that a quality rule drops, from all feeds, with the rules that it broke."""
    use_utc(spark)
    table = VersionedTable(spark, work_dir(spark, "dropped-rows"))
    store_dropped_rows(table, {feed: read_table(spark, data_dir, feed) for feed in FEED_RULES})
    return table.read()


# Expected feeds and rules (DuckDB dialect) without the records, used by the tests.
DROPPED_ROWS_SQL = f"""
WITH b AS (
  SELECT 'customer_changes' AS feed, list_filter([
    CASE WHEN NOT coalesce(regexp_matches(email, '{EMAIL_PATTERN}') OR operation = 'DELETE', false) THEN 'valid_email' END,
    CASE WHEN operation IS NULL THEN 'valid_operation' END], lambda x: x IS NOT NULL) AS broken_rules FROM customer_changes
  UNION ALL SELECT 'order_status', CASE WHEN coalesce(TRY_CAST(status_timestamp AS DECIMAL(38, 9)) > {STATUS_AFTER}, false)
    THEN [] ELSE ['valid_timestamp'] END FROM order_status
  UNION ALL SELECT 'retail_orders', CASE WHEN order_number IS NULL THEN ['valid_order_number'] ELSE [] END FROM retail_orders
  UNION ALL SELECT 'recordings', CASE WHEN coalesce(heartrate > 0, false) THEN [] ELSE ['positive_heartrate'] END FROM recordings)
SELECT feed, broken_rules FROM b WHERE len(broken_rules) > 0
"""

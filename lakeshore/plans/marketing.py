"""Where buyers come from, where they drop out, and whether they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators import periods
from lakeshore.plans.clickstream import TIMED_EVENTS_CTE
from lakeshore.session import read_table, use_utc
from lakeshore.sources.envelopes import decode, parse_events

FUNNEL = ("product", "cart", "checkout", "payment", "finalize")


def _in_turn(rows: DataFrame, stretch: int | None) -> DataFrame:
    """Join a user's rows within each stretch of ``stretch`` microseconds, or all, into one: their ``moves`` one after another."""
    keys = ["user_id"] if stretch is None else ["user_id", F.floor(F.col("at") / stretch)]
    parts = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("at", "step", "moves"))).alias("parts"), F.min("start").alias("start"))
    follow = lambda reached, part: F.transform(reached, lambda r: F.get(part["moves"], r))
    rest = F.expr("slice(parts, 2, size(parts))")
    return parts.select("user_id", F.col("parts")[0]["at"].alias("at"), F.lit(0).alias("step"),
                        F.aggregate(rest, F.col("parts")[0]["moves"], follow).alias("moves"), "start")


def funnel_users(events: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Users per starting day and step: ``start_date``, ``step_number``, ``step``, ``users``.

    A user reaches a step at the earliest event of its name at or after the
    step before. An event moves a user on from one number of steps reached to
    the next. Such moves can be joined in parts: by minute, then by day, then
    for the user, so a user with very many events is spread over tasks. Events
    without a user or a time take no part; repeated events change nothing.
    """
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("event_name")).cast("int")
    moments = events.where("user_id is not null and event_timestamp is not null").select(
        "user_id", F.col("event_timestamp").alias("at"), step.alias("step")).where("step > 0").distinct()
    moves = F.transform(F.sequence(F.lit(0), F.lit(len(steps))), lambda r: F.when(r + 1 == F.col("step"), r + 1).otherwise(r))
    users = moments.select("*", moves.alias("moves"), F.when(F.col("step") == 1, F.col("at")).alias("start"))
    for stretch in (60_000_000, 86_400_000_000, None):
        users = _in_turn(users, stretch)
    reached = [F.count_if(F.col("moves")[0] >= i).alias(f"s{i}") for i in range(1, len(steps) + 1)]
    days = users.where("start is not null").groupBy(F.to_date(F.timestamp_micros("start")).alias("start_date")).agg(*reached)
    rows = [F.struct(F.lit(i).alias("step_number"), F.lit(step).alias("step"), F.col(f"s{i}").alias("users")) for i, step in enumerate(steps, 1)]
    return days.select("start_date", F.inline(F.array(*rows)))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users get from a product page to an order, by step and starting day, to see where buyers drop out."""
    use_utc(spark)
    envelopes = read_table(spark, data_dir, "envelopes")
    return funnel_users(parse_events(decode(envelopes), keep=[], fields=["user_id", "event_name", "event_timestamp"]))


def credited_revenue(purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Orders and revenue per day and the traffic source that last brought the buyer to the site.

    The source is that of the buyer's latest event at or before the purchase,
    of several at one time the greatest; null if there is none. Repeated
    events and re-sent orders change nothing.
    """
    visits = (events.where("user_id is not null and event_timestamp is not null and traffic_source is not null")
              .groupBy("user_id", F.timestamp_micros("event_timestamp").alias("seen_at")).agg(F.max("traffic_source").alias("traffic_source")))
    orders = purchases.select("order_id", "user_id", F.timestamp_micros("transaction_timestamp").alias("ordered_at"),
                              "purchase_revenue_in_usd").dropDuplicates(["order_id"])
    credited = periods.as_of(orders, "ordered_at", visits, "seen_at", "user_id")
    return credited.groupBy(F.to_date("ordered_at").alias("order_date"), F.col("found.traffic_source").alias("traffic_source")).agg(
        F.count("*").alias("orders"), F.sum("purchase_revenue_in_usd").alias("revenue"))


def revenue_by_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase credited to the source of its buyer's last visit, to compare marketing channels by day."""
    use_utc(spark)
    events = parse_events(decode(read_table(spark, data_dir, "envelopes")), keep=[], fields=["user_id", "event_timestamp", "traffic_source"])
    return credited_revenue(read_table(spark, data_dir, "purchases"), events)


def purchase_cohorts(purchases: DataFrame) -> DataFrame:
    """Buyers per month of their first order and month of ordering, with the size of each cohort.

    Purchases are first reduced to a user's distinct months, so re-sent orders
    change nothing and a user with very many orders is as small as others.
    Purchases without a user or a time take no part.
    """
    month = F.trunc(F.timestamp_micros("transaction_timestamp"), "month")
    months = purchases.select("user_id", month.alias("order_month")).where("user_id is not null and order_month is not null").distinct()
    users = months.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("user_id")))
    buyers = users.groupBy("cohort_month", "order_month").agg(F.count("*").alias("buyers"))
    first = F.when(F.col("order_month") == F.col("cohort_month"), F.col("buyers"))
    return buyers.select("cohort_month", "order_month", F.max(first).over(Window.partitionBy("cohort_month")).alias("cohort_size"), "buyers")


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the buyers who first ordered in the same month come back in later months."""
    use_utc(spark)
    return purchase_cohorts(read_table(spark, data_dir, "purchases"))


# Expected-result SQL (DuckDB dialect) over envelopes and purchases, used by the tests.
CHECKOUT_FUNNEL_SQL = TIMED_EVENTS_CTE + """,
     s1 AS (SELECT user_id, min(ts) AS t1 FROM t WHERE event_name = 'product' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
     s2 AS (SELECT s1.user_id, t1, min(ts) AS t2 FROM s1 LEFT JOIN t ON t.user_id = s1.user_id AND event_name = 'cart' AND ts >= t1 GROUP BY ALL),
     s3 AS (SELECT s2.user_id, t1, t2, min(ts) AS t3 FROM s2 LEFT JOIN t ON t.user_id = s2.user_id AND event_name = 'checkout' AND ts >= t2 GROUP BY ALL),
     s4 AS (SELECT s3.user_id, t1, t2, t3, min(ts) AS t4 FROM s3 LEFT JOIN t ON t.user_id = s3.user_id AND event_name = 'payment' AND ts >= t3 GROUP BY ALL),
     s5 AS (SELECT s4.user_id, t1, t2, t3, t4, min(ts) AS t5 FROM s4 LEFT JOIN t ON t.user_id = s4.user_id AND event_name = 'finalize' AND ts >= t4 GROUP BY ALL),
     d AS (SELECT make_timestamp(t1)::DATE AS start_date, [count(t1), count(t2), count(t3), count(t4), count(t5)] AS reached FROM s5 GROUP BY 1)
SELECT start_date, i::INTEGER AS step_number, ['product', 'cart', 'checkout', 'payment', 'finalize'][i] AS step, reached[i]::BIGINT AS users
FROM d, range(1, 6) AS r(i)
"""

REVENUE_BY_TRAFFIC_SOURCE_SQL = TIMED_EVENTS_CTE + """,
     v AS (SELECT user_id, ts, max(json_extract_string(v, '$.traffic_source')) AS traffic_source FROM t
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND json_type(v, '$.traffic_source') = 'VARCHAR' GROUP BY ALL),
     p AS (SELECT DISTINCT ON (order_id) order_id, user_id, transaction_timestamp AS at, purchase_revenue_in_usd AS revenue FROM purchases)
SELECT make_timestamp(p.at)::DATE AS order_date, v.traffic_source, count(*)::BIGINT AS orders, sum(p.revenue) AS revenue
FROM p ASOF LEFT JOIN v ON p.user_id = v.user_id AND p.at >= v.ts GROUP BY ALL
"""

REPEAT_PURCHASE_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(transaction_timestamp))::DATE AS order_month
           FROM purchases WHERE user_id IS NOT NULL AND transaction_timestamp IS NOT NULL),
     c AS (SELECT user_id, min(order_month) AS cohort_month FROM m GROUP BY 1),
     s AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, order_month, cohort_size, count(*)::BIGINT AS buyers
FROM m JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY ALL
"""

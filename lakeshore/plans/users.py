"""Jobs over the shop's raw user export: cleaning, profiling and invariants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.udfs import register_first_letter
from lakeshore.operators.cleaning import consolidate, one_row_per_key, profile_counts, unique_checks
from lakeshore.session import read_table, use_utc

USER_KEY = ["user_id", "user_first_touch_timestamp"]


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "shop_users")


def email_domain(email):
    """Everything after the first ``@``; '' without one; NULL for a NULL address."""
    at = F.instr(email, "@")
    return F.when(email.isNull(), F.lit(None).cast("string")).when(
        at > 0, F.substr(email, at + 1)
    ).otherwise(F.lit(""))


def consolidate_users(users: DataFrame) -> DataFrame:
    """One row per (user, first touch) with the greatest e-mail and update time."""
    return consolidate(users, USER_KEY, ["email", "updated"])


def clean_users(users: DataFrame) -> DataFrame:
    """Consolidated users with readable first-touch date, time and e-mail domain (UTC)."""
    first = consolidate_users(users).withColumn(
        "first_touch", F.timestamp_micros("user_first_touch_timestamp")
    )
    return first.select(
        *USER_KEY, "email", "updated", "first_touch",
        F.date_format("first_touch", "MMM d, yyyy").alias("first_touch_date"),
        F.date_format("first_touch", "HH:mm:ss").alias("first_touch_time"),
        email_domain(F.col("email")).alias("email_domain"),
    )


def user_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw user export to one consolidated, readable row per user and first touch."""
    return clean_users(_users(spark, data_dir))


def users_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, non-NULL count per column and missing e-mails of the raw export."""
    users = _users(spark, data_dir).select("user_id", "user_first_touch_timestamp", "email", "updated")
    return profile_counts(users, missing=["email"])


def users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export without exact duplicate rows."""
    return _users(spark, data_dir).distinct()


def users_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct (user, first touch) pairs among rows with a user id."""
    users = _users(spark, data_dir).where(F.col("user_id").isNotNull())
    return users.agg(
        F.count_distinct(F.struct(*USER_KEY)).cast("bigint").alias("distinct_pairs")
    )


def users_dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any one whole row per (user, first touch), rows without a user id dropped."""
    users = _users(spark, data_dir).where(F.col("user_id").isNotNull())
    return one_row_per_key(users, USER_KEY)


def users_unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are consolidated user ids unique, and does each e-mail belong to at most one row?"""
    cleaned = consolidate_users(_users(spark, data_dir))
    return unique_checks(cleaned, {"no_duplicate_ids": "user_id", "at_most_one_id": "email"})


def email_first_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user row with the first letter of its e-mail, through a SQL-registered function."""
    register_first_letter(spark)
    users = _users(spark, data_dir)
    return users.selectExpr("user_id", "email", "first_letter(email) AS first_letter")


# Expected-result SQL (DuckDB dialect) over the raw user export, used by the tests.
USERS_PROFILE_COUNTS_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(user_id)::BIGINT AS n_user_id,
       count(user_first_touch_timestamp)::BIGINT AS n_user_first_touch_timestamp,
       count(email)::BIGINT AS n_email, count(updated)::BIGINT AS n_updated,
       count(*) FILTER (WHERE email IS NULL)::BIGINT AS missing_email
FROM shop_users
"""

USERS_DISTINCT_PAIRS_SQL = """
SELECT count(*)::BIGINT AS distinct_pairs
FROM (SELECT DISTINCT user_id, user_first_touch_timestamp FROM shop_users WHERE user_id IS NOT NULL)
"""

USERS_UNIQUE_CHECK_SQL = """
WITH c AS (
  SELECT user_id, user_first_touch_timestamp, max(email) AS email
  FROM shop_users WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT CASE WHEN (SELECT count(*) FROM c) = 0 THEN NULL
            ELSE coalesce((SELECT max(n) FROM (SELECT count(*) n FROM c GROUP BY user_id)) <= 1, true) END
         AS no_duplicate_ids,
       CASE WHEN (SELECT count(*) FROM c) = 0 THEN NULL
            ELSE coalesce((SELECT max(n) FROM (SELECT count(*) n FROM c WHERE email IS NOT NULL GROUP BY email)) <= 1, true) END
         AS at_most_one_id
"""

EMAIL_FIRST_LETTER_SQL = """
SELECT user_id, email, CASE WHEN email IS NULL OR email = '' THEN NULL ELSE left(email, 1) END AS first_letter
FROM shop_users
"""

USERS_DISTINCT_SQL = "SELECT DISTINCT * FROM shop_users"

USER_CLEANING_SQL = """
WITH c AS (
  SELECT user_id, user_first_touch_timestamp, max(email) AS email, max(updated) AS updated
  FROM shop_users WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, user_first_touch_timestamp, email, updated,
       make_timestamp(user_first_touch_timestamp) AS first_touch,
       strftime(make_timestamp(user_first_touch_timestamp), '%b %-d, %Y') AS first_touch_date,
       strftime(make_timestamp(user_first_touch_timestamp), '%H:%M:%S') AS first_touch_time,
       CASE WHEN email IS NULL THEN NULL
            WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) ELSE '' END AS email_domain
FROM c
"""

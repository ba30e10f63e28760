"""Reports on the data catalog's privileges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators import access
from lakeshore.session import read_table, use_utc


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of every group, also through nested groups, for row filters and masks to look readers up."""
    return access.group_members(read_table(spark, data_dir, "memberships"))


def grants_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privileges in force on each catalog object after all grant and revoke events."""
    use_utc(spark)
    return access.latest_grants(read_table(spark, data_dir, "grant_events"))


def effective_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who can read which tables and views, through ownership, grants, groups and view owners' rights."""
    return access.effective_read_access(
        read_table(spark, data_dir, "catalog_objects"), grants_current(spark, data_dir),
        group_members(spark, data_dir), read_table(spark, data_dir, "view_sources"))


# Expected-result SQL (DuckDB dialect), used by the tests.
GROUP_MEMBERS_SQL = """
WITH RECURSIVE found AS (
  SELECT DISTINCT group_id, member_id, 1 AS levels FROM memberships
  UNION
  SELECT m.group_id, f.member_id, f.levels + 1 FROM found f JOIN memberships m ON m.member_id = f.group_id
  WHERE f.levels < 12
)
SELECT group_id, member_id, min(levels)::INTEGER AS levels FROM found WHERE group_id <> member_id GROUP BY ALL
"""

GRANTS_CURRENT_SQL = """
SELECT principal_id, object_id, privilege, event_time AS granted_at
FROM (SELECT DISTINCT ON (principal_id, object_id, privilege) * FROM grant_events ORDER BY event_id DESC)
WHERE action = 'GRANT'
"""

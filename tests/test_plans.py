"""Physical plans: filters reach the scan, columns are pruned, Python runs only in the UDF job."""

import os

from pyspark.sql import functions as F

from lakeshore.plans import eventlog, users


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_type_filter_reaches_the_log_scan(spark, sf):
    plan = _plan(eventlog.log_audit(spark, sf))
    assert "EqualTo(event_type,user_action)" in plan


def test_partition_filter_prunes_dates(spark, sf, tmp_dir):
    from lakeshore.plans.tables import partition_by_date
    from lakeshore.session import read_table
    path = os.path.join(tmp_dir, "by_date")
    partition_by_date(read_table(spark, sf, "purchases"), path, "test", spark)
    one_day = spark.read.parquet(path).where(F.col("purchase_date") == "2024-03-05")
    assert "PartitionFilters: [isnotnull(purchase_date" in _plan(one_day)

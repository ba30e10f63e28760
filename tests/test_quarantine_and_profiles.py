import json
from datetime import datetime, timezone

import pytest

from lakeshore.operators.versions import VersionedTable
from lakeshore.plans import eventlog, marketing, quarantine
from lakeshore.session import read_table
from lakeshore.sources.files import read_csv_default
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dropped_rows_are_kept_once_and_whole(spark, data_root, tmp_dir, folder):
    feeds = {feed: read_table(spark, f"{data_root}/{folder}", feed) for feed in quarantine.FEED_RULES}
    table = VersionedTable(spark, tmp_dir + "/dropped")
    quarantine.store_dropped_rows(table, feeds)
    quarantine.store_dropped_rows(table, feeds)
    got = table.read()
    assert_same(got.select("feed", "broken_rules"), duck(f"{data_root}/{folder}", quarantine.DROPPED_ROWS_SQL))
    bad = got.where("feed = 'retail_orders'").collect()
    names = {json.loads(r.record).get("customer_name") for r in bad}
    assert names == {r.customer_name for r in feeds["retail_orders"].where("order_number is null").collect()}


def test_age_of_data_behind_a_dataset(spark):
    # a made-up log: raw feeds clean, clean and report feed each other, loose was never refreshed and feeds wide
    flows = {"raw": ["files"], "clean": ["raw", "report"], "report": ["clean"], "loose": [], "wide": ["loose", "clean"]}
    done = {"raw": 5, "clean": 7, "report": 9, "wide": 8}
    event = lambda i, kind, at, flow, details: (i, f"2024-01-01 00:00:0{at}", kind, ("p", "u", flow), details)
    rows = [event("c", "create_update", 0, None, "{}"), event("bad", "flow_progress", 9, "raw", '{"flow_progress": {"status": "COMPLETED"'),
            event("run", "flow_progress", 9, "raw", '{"flow_progress": {"status": "RUNNING"}}')]
    rows += [event("d" + f, "flow_definition", 1, f, json.dumps({"flow_definition": {"output_dataset": f, "input_datasets": i}})) for f, i in flows.items()]
    rows += [event("f" + f, "flow_progress", at, f, '{"flow_progress": {"status": "COMPLETED"}}') for f, at in done.items()] * 2
    log = spark.createDataFrame(rows, "id string, timestamp string, event_type string, "
                                "origin struct<pipeline_id: string, update_id: string, flow_name: string>, details string")
    got = eventlog.refresh_times(log.selectExpr("id", "cast(timestamp as timestamp) as timestamp", "event_type", "origin", "details"))
    seconds = got.selectExpr("dataset", "second(refreshed_at)", "second(data_as_of)").collect()
    assert {tuple(r) for r in seconds} == {("raw", 5, 5), ("clean", 7, 5), ("report", 9, 5), ("loose", None, None), ("wide", 8, None)}


def test_steps_count_in_their_order(spark):
    day = 86_400_000_000
    rows = [("a", "product", 1), ("a", "cart", 1), ("a", "payment", 2), ("a", "checkout", 3), ("a", "checkout", 3),  # never pays after it
            ("b", "cart", 1), ("b", "product", 5), ("c", "product", day), ("c", "cart", 3 * day), (None, "product", 1), ("d", "product", None), ("e", "cart", 1)]
    events = spark.createDataFrame(rows, "user_id string, event_name string, event_timestamp long")
    got = marketing.funnel_users(events).orderBy("start_date", "step_number").collect()
    assert [r.users for r in got] == [2, 1, 1, 0, 0, 1, 1, 0, 0, 0]
    assert [r.step for r in got][:5] == list(marketing.FUNNEL)


def test_raw_scan_shows_headers_as_rows(spark, tmp_dir):
    spark.createDataFrame([(1, " Ann ", None), (2, "Bo, Jr", 1.5)], "id long, name string, lon double").coalesce(1).write.options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(tmp_dir + "/raw")
    assert sorted(map(tuple, read_csv_default(spark, tmp_dir + "/raw").collect())) == [("1", " Ann ", None), ("2", "Bo, Jr", "1.5"), ("id", "name", "lon")]

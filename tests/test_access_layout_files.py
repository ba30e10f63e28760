"""Masks, filters and grants; clustering and compaction; file and database sources."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.schemas import RETAIL_CUSTOMER_DDL
from lakeshore.operators import access, layout
from lakeshore.operators.versions import VersionedTable
from lakeshore.sources import files


def test_mask_keeps_length_and_short_values(spark):
    df = spark.createDataFrame([("1",), ("12",), ("123",), ("12345678901234",), (None,)], "v STRING")
    got = [r.m for r in df.select(access.mask_suffix(F.col("v")).alias("m")).collect()]
    assert got == ["1", "12", "*23", "************34", None]


def test_restrict_rows_and_redact(spark):
    df = spark.createDataFrame([(10, 1), (40, 2)], "device_id INT, mrn BIGINT")
    assert access.restrict_rows(df, True, "device_id < 30").count() == 1
    assert access.restrict_rows(df, False, "device_id < 30").count() == 2
    assert {r.m for r in df.select(access.redact(F.col("mrn"), True).alias("m")).collect()} == {"REDACTED"}


def test_grants_groups_and_view_owners(spark):
    t = dt.datetime(2024, 1, 1)
    ann, bob, eve, staff, everyone = 1, 2, 3, 10, 11
    catalog, schema, table, view, broken, circle = 100, 101, 102, 103, 104, 105
    events = spark.createDataFrame([
        (1, t, "GRANT", "SELECT", table, ann), (2, t, "REVOKE", "SELECT", table, ann), (3, t, "GRANT", "SELECT", table, ann),
        (4, t, "GRANT", "USAGE", schema, everyone), (5, t, "GRANT", "USAGE", catalog, staff),
        (6, t, "GRANT", "SELECT", table, bob), (7, t, "REVOKE", "SELECT", table, bob),
        (8, t, "GRANT", "SELECT", view, staff), (9, t, "GRANT", "SELECT", broken, ann), (10, t, "GRANT", "SELECT", table, eve),
    ], "event_id BIGINT, event_time TIMESTAMP, action STRING, privilege STRING, object_id BIGINT, principal_id BIGINT")
    # staff is inside everyone and the other way round; eve belongs to neither
    members = access.group_members(spark.createDataFrame(
        [(ann, staff), (bob, staff), (staff, everyone), (everyone, staff), (ann, staff)], "member_id BIGINT, group_id BIGINT"))
    assert sorted(map(tuple, members.collect())) == [
        (staff, ann, 1), (staff, bob, 1), (staff, everyone, 1), (everyone, ann, 2), (everyone, bob, 2), (everyone, staff, 1)]
    assert access.is_member(members, bob, everyone) and not access.is_member(members, eve, everyone)
    objects = spark.createDataFrame([
        (catalog, "catalog", "c", None, 99), (schema, "schema", "c.s", catalog, 99), (table, "table", "c.s.t", schema, 99),
        (view, "view", "c.s.v", schema, ann), (broken, "view", "c.s.b", schema, bob), (circle, "view", "c.s.o", schema, ann),
    ], "object_id BIGINT, object_type STRING, object_name STRING, parent_id BIGINT, owner_id BIGINT")
    sources = spark.createDataFrame([(view, table), (broken, table), (circle, circle)], "view_id BIGINT, source_id BIGINT")
    found = access.effective_read_access(objects, access.latest_grants(events), members, sources).collect()
    assert sorted((r.principal_id, r.object_name, r.path) for r in found) == [
        (ann, "c.s.t", "grant"), (ann, "c.s.v", "owner"), (bob, "c.s.v", "grant"), (staff, "c.s.v", "grant"),
        (everyone, "c.s.v", "grant"), (99, "c.s.t", "owner")]


def test_zorder_keeps_rows_and_splits_a_hot_key(spark, tmp_dir):
    rows = [("hot", i) for i in range(400)] + [(f"u{i}", i) for i in range(100)]
    df = spark.createDataFrame(rows, "user_id STRING, ts BIGINT")
    clustered = layout.zorder(df, ["user_id", "ts"], 4)
    assert sorted(clustered.collect()) == sorted(df.collect())
    per_file = clustered.where("user_id = 'hot'").groupBy(F.spark_partition_id()).count().count()
    assert per_file >= 2


def test_compaction_is_idempotent(spark, tmp_dir):
    t = VersionedTable(spark, f"{tmp_dir}/t")
    t.create(spark.createDataFrame([], "a INT").schema)
    for i in range(4):
        t.append(spark.createDataFrame([(i,), (i,)], "a INT"))
    assert t.detail().collect()[0].num_files >= 4
    v = t.optimize().version
    assert t.detail().collect()[0].num_files == 1
    assert t.optimize().version == v
    assert sorted(r.a for r in t.read().collect()) == [0, 0, 1, 1, 2, 2, 3, 3]


def test_delimited_round_trip_and_refresh(spark, tmp_dir):
    # text with delimiters, quotes, a line break and Unicode, made up for the test
    first = spark.createDataFrame([(1, "a|b", 'say "hi"', [1, 2]), (2, None, "", [])],
                                  "id BIGINT, t STRING, u STRING, xs ARRAY<INT>")
    path = f"{tmp_dir}/csv"
    files.export_delimited(first, path)
    name = f"t_{uuid.uuid4().hex[:6]}"
    table = files.delimited_table(spark, name, "id BIGINT, t STRING, u STRING, xs STRING", path)
    assert table.count() == 2
    files.export_delimited(spark.createDataFrame([(3, "line\nbreak", "ünï", [3])],
                                                 "id BIGINT, t STRING, u STRING, xs ARRAY<INT>"), path)
    rows = {r.id: r for r in files.refresh(spark, name).collect()}
    assert rows[1].t == "a|b" and rows[1].u == 'say "hi"' and rows[1].xs == "[1,2]"
    assert rows[2].t is None
    assert rows[3].t == "line\nbreak" and rows[3].u == "ünï"


def test_strict_csv_fails_whole_read(spark, tmp_dir):
    path = f"{tmp_dir}/cust"
    ok = spark.createDataFrame([(1, "A", "CA", "X", 1.0, 2.0, 3, 1)], RETAIL_CUSTOMER_DDL)
    ok.write.option("header", True).csv(path)
    assert files.read_csv_strict(spark, path, RETAIL_CUSTOMER_DDL).collect()[0].customer_id == 1
    bad = spark.createDataFrame([("x1", "B", "CA", "X", "1", "2", "3", "1")],
                                "customer_id STRING, customer_name STRING, state STRING, city STRING, "
                                "lon STRING, lat STRING, units_purchased STRING, loyalty_segment STRING")
    bad.write.mode("append").option("header", True).csv(path)
    with pytest.raises(Exception):
        files.read_csv_strict(spark, path, RETAIL_CUSTOMER_DDL).collect()


def test_raw_readers(spark, tmp_dir):
    # made-up lines for the test, one a broken JSON document
    path = f"{tmp_dir}/raw"
    import os
    os.makedirs(f"{path}/sub", exist_ok=True)
    with open(f"{path}/sub/a.json", "w") as f:
        f.write('{"a": 1, "b": "x"}\n{"a": 2}\n{"a": \n')
    assert files.read_text_lines(spark, f"{path}/sub").count() == 3
    js = files.read_json_files(spark, path)
    assert "_corrupt_record" in js.columns and js.where("a IS NOT NULL").count() == 2
    bins = files.read_binary_files(spark, path).collect()
    assert len(bins) == 1 and bins[0].length == len(bins[0].content)
    assert files.file_listing(spark, path).count() == 1
    with open(f"{path}/c.csv", "w") as f:
        f.write("id|name\n1|x\n")
    assert files.read_csv_default(spark, f"{path}/c.csv").columns == ["_c0"]


def test_table_from_a_csv_view_keeps_its_rows(spark, tmp_dir):
    rows = spark.createDataFrame([(1, " Ann | Bö ", [1, 2]), (2, None, None)], "id BIGINT, t STRING, xs ARRAY<INT>")
    files.export_delimited(rows, f"{tmp_dir}/csv")
    view = files.delimited_view(spark, "exported_rows", "id BIGINT, t STRING, xs STRING", f"{tmp_dir}/csv")
    assert view.count() == 2
    files.export_delimited(rows, f"{tmp_dir}/csv")
    table = files.table_from_view(spark, "exported_rows", f"{tmp_dir}/table")
    files.export_delimited(rows, f"{tmp_dir}/csv")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, " Ann | Bö ", "[1,2]")] * 2 + [(2, None, None)] * 2

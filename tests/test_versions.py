"""Versioned tables: changes, history, clones, compaction and expiry."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.operators.changes import (
    SchemaMismatch, WhenMatchedDelete, WhenMatchedUpdate, WhenNotMatchedInsert, insert_new_rows,
)
from lakeshore.operators.versions import ConcurrentChange, ConstraintViolation, VersionNotFound, VersionedTable

STOCK = "item STRING, colour STRING, weight_kg DOUBLE, on_sale BOOLEAN"


def test_stock_table_through_its_versions(spark, tmp_dir):
    t = VersionedTable(spark, f"{tmp_dir}/the stock")  # a path with a space works like any other
    t.create(spark.createDataFrame([], STOCK).schema)
    t.append(spark.createDataFrame(
        [("duvet", "white", 2.0, False), ("pillow", "grey", 0.75, True), ("throw", "blue", 1.25, True)], STOCK))
    delivery = spark.createDataFrame(
        [("throw", "blue", 0.25, True), ("sheet", "white", 1.0, True), ("rug", "red", 5.0, False)], STOCK)
    t.merge(delivery, ["item"], [WhenMatchedUpdate(set={"weight_kg": "t.weight_kg + s.weight_kg"}),
                                 WhenNotMatchedInsert(condition="s.on_sale")])
    t.delete("weight_kg < 1")
    t.update({"weight_kg": "weight_kg + 1"}, "colour = 'white'")
    t.restore(2)
    t.optimize(cluster_by=["item"])
    totals = [tuple(t.read(v).agg(F.count("*"), F.sum("weight_kg")).first()) for v in range(7)]
    assert totals == [(0, None), (3, 4.0), (4, 5.25), (3, 4.5), (3, 6.5), (4, 5.25), (4, 5.25)]
    assert [r.operation for r in t.history().collect()][:2] == ["OPTIMIZE", "RESTORE"]
    assert t.detail().first().num_files == 1
    changed = {(r.change, r.item, r.weight_kg) for r in t.diff(2, 4).collect()}
    assert changed == {("removed", "pillow", 0.75), ("removed", "duvet", 2.0), ("added", "duvet", 3.0),
                       ("removed", "sheet", 1.0), ("added", "sheet", 2.0)}
    with pytest.raises(VersionNotFound):
        t.read(99)


def test_merge_steered_by_the_source(spark, tmp_dir):
    t = VersionedTable(spark, f"{tmp_dir}/points")
    t.create(spark.createDataFrame([], "customer BIGINT, points BIGINT").schema)
    t.append(spark.createDataFrame([(10, 5), (20, 7), (30, 9)], "customer BIGINT, points BIGINT"))
    t.merge(spark.createDataFrame([(10, 50, "set"), (20, None, "close"), (40, 4, "set"), (50, 1, "open")],
                                  "customer BIGINT, points BIGINT, change STRING"), ["customer"],
            [WhenMatchedDelete(condition="s.change = 'close'"), WhenMatchedUpdate(condition="s.change = 'set'"), WhenNotMatchedInsert()])
    assert sorted(map(tuple, t.read().collect())) == [(10, 50), (30, 9), (40, 4), (50, 1)]


def test_two_handles_to_one_table(spark, tmp_dir):
    one, two = (VersionedTable(spark, f"{tmp_dir}/shared") for _ in range(2))
    one.create(spark.createDataFrame([], "a INT").schema)
    two.append(spark.createDataFrame([(1,)], "a INT"))
    one.append(spark.createDataFrame([(2,)], "a INT"))
    assert sorted(r.a for r in two.read().collect()) == [1, 2]


def test_compaction_leaves_large_files(spark, tmp_dir):
    t = VersionedTable(spark, f"{tmp_dir}/files")
    t.create(spark.createDataFrame([], "a BIGINT").schema)
    t.append(spark.range(50_000).select(F.col("id").alias("a")).coalesce(1))
    large = t.commit_info().segments[0]
    for i in range(3):
        t.append(spark.createDataFrame([(i,)], "a BIGINT"))
    done = t.optimize(target_file_bytes=100_000)
    assert large in done.segments and len(done.segments) == 2 and t.read().count() == 50_003
    assert t.optimize(target_file_bytes=100_000).version == done.version


def test_schema_enforcement_and_time_travel(spark, tmp_dir):
    t = VersionedTable(spark, f"{tmp_dir}/t")
    base = dt.datetime(2024, 7, 1)
    t.create(spark.createDataFrame([], "a INT, b STRING").schema, timestamp=base)
    t.append(spark.createDataFrame([(1, "x")], "a INT, b STRING"), timestamp=base + dt.timedelta(hours=1))
    with pytest.raises(SchemaMismatch):
        t.append(spark.createDataFrame([(2, "y", "z")], "a INT, b STRING, c STRING"))
    assert t.latest_version() == 1
    assert t.read_at(base + dt.timedelta(minutes=90)).count() == 1
    assert t.read_at(base + dt.timedelta(minutes=30)).count() == 0
    with pytest.raises(VersionNotFound):
        t.read_at(base - dt.timedelta(hours=1))


def test_generated_column_and_constraint(spark, tmp_dir):
    t = VersionedTable(spark, f"{tmp_dir}/dates")
    t.create(spark.createDataFrame([], "id BIGINT, ts BIGINT, date DATE").schema)
    t.add_generated_column("date", "CAST(timestamp_micros(ts) AS DATE)")
    t.append(spark.createDataFrame([(1, 1_700_000_000_000_000)], "id BIGINT, ts BIGINT"))
    assert str(t.read().collect()[0].date) == "2023-11-14"
    bad = spark.createDataFrame([(2, 1_700_000_000_000_000, dt.date(2023, 11, 15))], "id BIGINT, ts BIGINT, date DATE")
    with pytest.raises(ConstraintViolation):
        t.append(bad)
    assert t.read().count() == 1
    report = t.add_constraint("valid_date", "date > '2020-01-01'").collect()[0]
    assert report.violations == 0 and report.added
    old = spark.createDataFrame([(3, 0)], "id BIGINT, ts BIGINT")
    for write in (t.append, lambda rows: t.insert_new(rows, ["id"])):
        with pytest.raises(ConstraintViolation):
            write(old)
    t.insert_new(spark.createDataFrame([(4, 1_700_100_000_000_000)], "id BIGINT, ts BIGINT"), ["id"])
    t.update({"ts": "ts + 86400000000"}, "id = 1")
    assert {r.id: str(r.date) for r in t.read().collect()} == {1: "2023-11-15", 4: "2023-11-16"}


def test_clones_stay_apart(spark, tmp_dir):
    t = VersionedTable(spark, f"{tmp_dir}/src")
    t.create(spark.createDataFrame([], "a INT").schema)
    t.append(spark.createDataFrame([(1,), (2,)], "a INT"))
    deep = t.deep_clone(f"{tmp_dir}/deep")
    shallow = t.shallow_clone(f"{tmp_dir}/shallow")
    t.delete("a = 1")
    shallow.append(spark.createDataFrame([(3,)], "a INT"))
    assert sorted(r.a for r in deep.read().collect()) == [1, 2]
    assert sorted(r.a for r in shallow.read().collect()) == [1, 2, 3]
    assert sorted(r.a for r in t.read().collect()) == [2]


def test_expire_lists_unneeded_segments(spark, tmp_dir):
    t = VersionedTable(spark, f"{tmp_dir}/exp")
    t.create(spark.createDataFrame([], "a INT").schema)
    t.append(spark.createDataFrame([(1,), (2,)], "a INT"))
    t.delete("a = 1")
    listed = t.expire(retain_hours=0, dry_run=True).collect()
    assert len(listed) == 1 and not listed[0].removed
    assert t.read(1).count() == 2
    done = t.expire(retain_hours=0, dry_run=False).collect()
    assert done[0].removed
    assert sorted(r.a for r in t.read().collect()) == [2]


def test_expiry_keeps_what_a_clone_reads(spark, tmp_dir):
    t = VersionedTable(spark, f"{tmp_dir}/cloned")
    t.create(spark.createDataFrame([], "a INT").schema)
    t.append(spark.createDataFrame([(1,), (2,)], "a INT"))
    clone = t.shallow_clone(f"{tmp_dir}/clone")
    t.delete("a = 1")
    assert t.expire(retain_hours=0, dry_run=False).count() == 0
    assert sorted(r.a for r in clone.read().collect()) == [1, 2]


def test_an_overtaken_write_fails_and_loses_nothing(spark, tmp_dir):
    t = VersionedTable(spark, f"{tmp_dir}/shared")
    rows = spark.range(5)
    t.create(rows.schema)
    t.append(rows)
    slow, started = VersionedTable(spark, t.root), []
    write = slow._write_segment

    def overtaken(df, **kw):
        if not started:
            started.append(t.append(spark.range(5, 10)))
        return write(df, **kw)

    slow._write_segment = overtaken
    with pytest.raises(ConcurrentChange):
        slow.append(spark.range(10, 15))
    assert sorted(r.id for r in t.read().collect()) == list(range(10))
    slow.append(spark.range(10, 15))  # repeated on the newest version
    assert VersionedTable(spark, t.root).read().count() == 15


def test_column_report_follows_the_table(spark, tmp_dir):
    t = VersionedTable(spark, f"{tmp_dir}/described")
    t.create(StructType.fromDDL("id BIGINT, day DATE COMMENT 'the `day`'"))
    t.append(spark.sql("SELECT 1L AS id, DATE'2024-01-01' AS day, array(named_struct('a', 'x', 'b', 2L)) AS items"), evolve_schema=True)
    assert [tuple(r) for r in t.columns().orderBy("position").collect()] == [
        (1, "id", "bigint", None), (2, "day", "date", "the `day`"), (3, "items", "array<struct<a:string,b:bigint>>", None)]


def test_insert_new_shuffles_the_source_once(spark):
    source = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, "k", "b"), (3, None, "c")], "id INT, part STRING, v STRING")
    target = spark.createDataFrame([(3, None), (2, "x")], "id INT, part STRING")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = insert_new_rows(target, source, ["id", "part"], null_safe=True)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the source and the target's keys
        assert sorted(r.v for r in new.collect()) == ["a", "b"]
        # a key with a null matches nothing unless nulls count as equal
        assert sorted(r.v for r in insert_new_rows(target, source, ["id", "part"]).collect()) == ["a", "b", "c"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

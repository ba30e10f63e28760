"""Incremental ingestion and pipeline updates on small hand-made landing files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from lakeshore.streaming import ingest
from lakeshore.streaming.tables import AppendTable
from lakeshore.operators.changes import SchemaMismatch
from lakeshore.plans import eventlog
from lakeshore.plans import orders as o


def _land(folder, name, records):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")


def _order(i, ts, **extra):
    return {"order_id": i, "customer_id": 10 + i % 3, "notifications": "Y" if i % 2 else "N",
            "order_timestamp": ts, **extra}


def test_orders_pipeline_is_incremental_and_evolves_schema(spark, tmp_dir):
    landing, storage = f"{tmp_dir}/landing", f"{tmp_dir}/storage"
    day = 1_700_000_000
    _land(landing, "orders/a.json", [_order(1, day), _order(2, day + 60), _order(2, day + 60)])
    o.run_orders_pipeline(spark, landing, storage)
    o.run_orders_pipeline(spark, landing, storage)  # nothing new: nothing added
    assert o.read_orders_bronze(spark, storage).count() == 3
    # a later file brings a new column, and a value of the wrong type for a known one
    _land(landing, "orders/b.json", [_order(3, day + 86400, promo_code="SPRING"),
                                     {**_order(4, day + 86400), "customer_id": "c-17"}])
    o.run_orders_pipeline(spark, landing, storage)
    bronze = o.read_orders_bronze(spark, storage)
    assert bronze.count() == 5
    assert bronze.where("promo_code = 'SPRING'").count() == 1
    assert bronze.where(F.col("source_file").endswith("orders/b.json")).count() == 2
    assert dict(bronze.dtypes)["customer_id"] == "bigint"
    wrong = bronze.where("order_id = 4").collect()[0]
    assert wrong.customer_id is None and json.loads(wrong["_rescued_data"]) == {"customer_id": "c-17"}
    assert bronze.where("order_id = 1").collect()[0]["_rescued_data"] is None
    by_day = {str(r.order_date): r.total_daily_orders for r in o.read_orders_by_date(spark, storage).collect()}
    assert by_day == {"2023-11-14": 3, "2023-11-15": 2}


def test_fail_rule_leaves_silver_unchanged(spark, tmp_dir):
    landing, storage = f"{tmp_dir}/landing", f"{tmp_dir}/storage"
    _land(landing, "orders/a.json", [_order(1, 1_700_000_000)])
    o.run_orders_pipeline(spark, landing, storage)
    _land(landing, "orders/old.json", [_order(2, 1_500_000_000)])  # 2017: breaks the rule
    with pytest.raises(Exception):
        o.run_orders_pipeline(spark, landing, storage)
    assert o.read_orders_silver(spark, storage).count() == 1
    log = spark.read.parquet(f"{storage}/system/events")
    outcomes = {r.state for r in eventlog.update_outcomes(log).collect()}
    assert outcomes == {"COMPLETED", "FAILED"}


def test_full_refresh_reads_every_file_again(spark, tmp_dir):
    landing, storage = f"{tmp_dir}/landing", f"{tmp_dir}/storage"
    _land(landing, "orders/a.json", [_order(1, 1_700_000_000)])
    o.run_orders_pipeline(spark, landing, storage)
    _land(landing, "orders/b.json", [_order(2, 1_700_000_000)])
    o.run_orders_pipeline(spark, landing, storage, full_refresh=True)
    assert o.read_orders_bronze(spark, storage).count() == 2
    assert o.read_orders_by_date(spark, storage).collect()[0].total_daily_orders == 2


def test_copy_into_loads_each_file_once(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    _land(landing, "a.json", [{"order_id": 1}, {"order_id": 1}])
    args = (spark, landing, f"{tmp_dir}/t", f"{tmp_dir}/ck")
    o.copy_files_into(*args)
    _land(landing, "b.json", [{"order_id": 2, "code": "x"}])
    o.copy_files_into(*args)
    table = o.copy_files_into(*args)
    assert sorted((r.order_id, r.code) for r in table.read().collect()) == [(1, None), (1, None), (2, "x")]


def test_fields_are_found_by_one_pass_over_lines(spark):
    """Made-up lines, some deliberately broken."""
    lines = ['{"id": 1, "price": 2, "odd `name": {"x": 1.0, "OBJECT<": "a"}, "tags": [], "kind": 1, "none": null}',
             '{"id": 2, "price": 2.5, "tags": ["t"], "kind": "one", "empty": {}, "late": true}', "", "[1]", '"text"', '{"broken": ', None]
    found = ingest.fields_of(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert {f.name: f.dataType.simpleString() for f in found.fields} == {
        "id": "bigint", "price": "double", "odd `name": "struct<OBJECT<:string,x:double>", "tags": "array<string>",
        "kind": "string", "none": "string", "empty": "string", "late": "boolean"}
    assert not ingest.fields_of(spark.createDataFrame([("[1]",)], "value string")).fields


def test_an_update_opens_new_files_only(spark, tmp_dir):
    landing, storage = f"{tmp_dir}/landing", f"{tmp_dir}/storage"
    _land(landing, "a.json", [_order(1, 1_700_000_000)])
    o.run_orders_pipeline(spark, landing, storage)
    with open(f"{landing}/a.json", "w") as f:  # a loaded file may go bad without any effect on later updates
        f.write("x" * os.path.getsize(f"{landing}/a.json"))
    os.utime(f"{landing}/a.json", (1_700_000_000, 1_700_000_000))
    _land(landing, "b.json", [{**_order(2, 1_700_000_000), "source_file": "clash"}])
    o.run_orders_pipeline(spark, landing, storage)
    rows = {r.order_id: r for r in o.read_orders_bronze(spark, storage).collect()}
    assert set(rows) == {1, 2} and rows[2].source_file.endswith("b.json")
    assert json.loads(rows[2]["_rescued_data"]) == {"source_file": "clash"}


def test_unfinished_batches_are_not_read_and_columns_widen(spark, tmp_dir):
    table = AppendTable(spark, f"{tmp_dir}/stream")
    assert table.write_batch(spark.range(3), 0) and not table.write_batch(spark.range(9), 0)
    spark.range(100).write.parquet(f"{table.root}/_writing/broken")  # a write that never ended
    table.write_batch(spark.range(3, 5).withColumn("code", F.lit("x")), 1)
    table.write_batch(spark.range(5, 6), 2)
    assert sorted((r.id, r.code) for r in table.read().collect()) == [(0, None), (1, None), (2, None), (3, "x"), (4, "x"), (5, None)]
    with pytest.raises(SchemaMismatch):
        table.write_batch(spark.range(1).select(F.col("id").cast("string")), 3)


def test_many_small_files_are_looked_up_by_few_tasks(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    few = 4 * spark.sparkContext.defaultParallelism
    for i in range(few + 40):
        with open(f"{landing}/{i}.json", "w") as f:
            f.write(f'{{"a": {i}}}\n')
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, counts, seen = spark.conf.get(setting), [], []
    tracker = spark.sparkContext.statusTracker()

    def on_batch(batch, batch_id):
        counts.append(batch.count())
        for job in tracker.getJobIdsForGroup(batch.sparkSession.sparkContext.getLocalProperty("spark.jobGroup.id")):
            seen.extend(tracker.getStageInfo(s).numTasks for s in tracker.getJobInfo(job).stageIds if tracker.getStageInfo(s))

    ingest.run_available(ingest.json_lines_stream(spark, landing), f"{tmp_dir}/checkpoint", on_batch)
    assert counts == [few + 40]
    assert seen and max(seen) <= few
    assert spark.conf.get(setting) == before

"""The heart-rate pipeline on small hand-made landing files."""

import json
import os

from pyspark.sql import functions as F

from lakeshore.plans import heartrate as h


def test_a_batch_of_readings_is_joined_once(spark, tmp_dir, monkeypatch):
    readings, patients, storage = f"{tmp_dir}/readings", f"{tmp_dir}/patients", f"{tmp_dir}/storage"
    os.makedirs(readings)
    os.makedirs(patients)
    # readings and a patient made up for the test
    with open(f"{readings}/a.json", "w") as f:
        for rate in (60.0, 80.0, -1.0):
            f.write(json.dumps({"device_id": 7, "mrn": 11, "heartrate": rate, "time": 1_700_000_000.5}) + "\n")
    with open(f"{patients}/a.csv", "w") as f:
        f.write("mrn,name\n11,Pat Example\n")

    joined, run = spark.sparkContext.accumulator(0), h.run_available

    def count(device_id):
        joined.add(1)
        return device_id

    counted = F.udf(count, "int")("device_id")
    monkeypatch.setattr(h, "run_available", lambda stream, *rest: run(stream.withColumn("device_id", counted), *rest))
    h.run_heartrate_pipeline(spark, readings, patients, storage)
    assert joined.value == 3
    assert [(r.mrn, r.name, r.avg_heartrate) for r in h.read_daily_patient_avg(spark, storage).collect()] == [(11, "Pat Example", 70.0)]
    log = spark.read.parquet(f"{storage}/system/events").where("event_type = 'flow_progress'")
    quality = [json.loads(r.details)["flow_progress"].get("data_quality") for r in log.collect()]
    assert [q["expectations"][0]["failed_records"] for q in quality if q] == [1]

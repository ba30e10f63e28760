"""Bedside heart-rate readings: enrichment with patients, running daily means and redacted views.

* recordings_enriched (streaming): readings joined to patients by record
  number, both as streams; neither side expires, so every pair is found
  whatever the arrival order (the join state grows with the data; a
  stream-static join is the bounded alternative for a slowly changing
  patient list). Non-positive and NULL readings are dropped and counted.
* daily_patient_avg: running mean per patient and UTC day, updated in
  place for every day a new batch touches, late readings included.
* device means and the redacted, filtered and masked views read the
  enriched rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.operators import cdc
from lakeshore.operators.access import mask_for, redact, restrict_rows
from lakeshore.operators.quality import DROP, Rule, keep_passing, rule_counts
from lakeshore.operators.versions import VersionedTable
from lakeshore.plans.orders import ingest_bronze
from lakeshore.session import read_table, use_utc
from lakeshore.streaming.ingest import csv_stream, run_available
from lakeshore.streaming.pipeline import Pipeline
from lakeshore.streaming.tables import AppendTable

READING_HINTS = "time DOUBLE, heartrate DOUBLE"
PATIENT_DDL = "mrn BIGINT, name STRING"
READING_RULES = [Rule("positive_heartrate", "heartrate > 0", DROP)]
ENRICHED = ["device_id", "mrn", "heartrate", "time", "name"]
RESTRICTED_DEVICE_LIMIT = 30
MEAN_KEYS = ["mrn", "name", "date"]


def typed_readings(readings: DataFrame) -> DataFrame:
    """Readings cast to their types; time is epoch seconds with the fraction dropped (UTC)."""
    return readings.select(
        F.col("device_id").cast("int").alias("device_id"),
        F.col("mrn").cast("bigint").alias("mrn"),
        F.col("heartrate").cast("double").alias("heartrate"),
        F.timestamp_seconds(F.col("time").cast("double").cast("bigint")).alias("time"),
    )


def enrich_readings(readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Positive readings with their patient's name (every reading-patient pair on the record number)."""
    kept = keep_passing(typed_readings(readings), READING_RULES)
    return kept.join(patients.select("mrn", "name"), "mrn", "inner").select(*ENRICHED)


def enriched_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return enrich_readings(read_table(spark, data_dir, "recordings"), read_table(spark, data_dir, "patients"))


def daily_patient_means(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("mrn", "name", F.to_date("time").alias("date")).agg(
        F.avg("heartrate").alias("avg_heartrate")
    ).select("mrn", "name", "avg_heartrate", "date")


def device_daily_means(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("device_id", F.date_trunc("day", "time").alias("day")).agg(
        F.avg("heartrate").alias("mean_heartrate")
    )


def device_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean heart rate per device and UTC day."""
    return device_daily_means(enriched_from_tables(spark, data_dir))


def redacted_daily(enriched: DataFrame, member: bool = True) -> DataFrame:
    """Daily mean per patient; members of the restricted group see identifiers redacted.

    Groups use the real values, so redacted rows never merge.
    """
    daily = enriched.groupBy("mrn", "name", F.date_trunc("day", "time").alias("date")).agg(
        F.avg("heartrate").alias("avg_heartrate")
    )
    return daily.select(
        redact(F.col("mrn"), member).alias("mrn"),
        (F.lit("REDACTED") if member else F.col("name")).alias("name"),
        "avg_heartrate", "date",
    )


def heartrate_redacted_daily(spark: SparkSession, data_dir: str, member: bool = True) -> DataFrame:
    """Daily means per patient, identifiers redacted for members of the restricted group."""
    return redacted_daily(enriched_from_tables(spark, data_dir), member)


def filtered_readings(enriched: DataFrame, member: bool = True) -> DataFrame:
    rows = restrict_rows(enriched, member, F.col("device_id") < RESTRICTED_DEVICE_LIMIT)
    return rows.select(F.col("mrn").cast("string").alias("mrn"), "time", "device_id", "heartrate")


def heartrate_row_filter(spark: SparkSession, data_dir: str, member: bool = True) -> DataFrame:
    """Readings; members of the restricted group see only devices numbered below 30."""
    return filtered_readings(enriched_from_tables(spark, data_dir), member)


def masked_readings(enriched: DataFrame, member: bool = True) -> DataFrame:
    return enriched.select(mask_for(F.col("mrn"), member).alias("mrn"), "time", "device_id", "heartrate")


def heartrate_masked(spark: SparkSession, data_dir: str, member: bool = True) -> DataFrame:
    """Readings with the record number masked for members of the restricted group."""
    return masked_readings(enriched_from_tables(spark, data_dir), member)


def policy_view(enriched: DataFrame, member: bool = True, view_name: str = "heartrate_policy") -> DataFrame:
    """One shared view with both the row filter and the mask, registered under ``view_name``.

    The view is defined over a temporary view of the enriched rows, so its
    readers query the view, not the table behind it.
    """
    spark = enriched.sparkSession
    base = f"{view_name}_source"
    enriched.createOrReplaceTempView(base)
    mask = "concat(repeat('*', length(CAST(mrn AS STRING)) - 2), right(CAST(mrn AS STRING), 2))"
    mrn = mask if member else "CAST(mrn AS STRING)"
    where = f"WHERE device_id < {RESTRICTED_DEVICE_LIMIT}" if member else ""
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {view_name} AS "
        f"SELECT {mrn} AS mrn, time, device_id, heartrate FROM {base} {where}"
    )
    return spark.table(view_name)


def heartrate_policy_view(spark: SparkSession, data_dir: str, member: bool = True) -> DataFrame:
    """A shared view applying the row filter and the record-number mask to restricted readers."""
    return policy_view(enriched_from_tables(spark, data_dir), member)


def run_heartrate_pipeline(spark: SparkSession, readings_landing: str, patients_landing: str,
                           storage: str, clock=None) -> Pipeline:
    """One update: new readings to bronze, stream-stream enrichment, then the running daily means."""
    use_utc(spark)
    p = Pipeline(spark, "heartrate", storage, clock=clock)
    with p.update() as u:
        bronze = ingest_bronze(u, spark, readings_landing, "recordings_bronze", hints=READING_HINTS)
        patients = csv_stream(spark, patients_landing, StructType.fromDDL(PATIENT_DDL), provenance=False)
        enriched = AppendTable(spark, u.table("recordings_enriched"))
        u.flow_definition("recordings_enriched", ["recordings_bronze", "patients"], "APPEND")

        def write_enriched(batch: DataFrame, batch_id: int) -> None:
            if enriched.has_batch(batch_id):
                return
            rows = batch.persist()  # counting and writing would each run the join and its state updates
            try:
                counts = [r.asDict() for r in rule_counts(rows, READING_RULES).collect()]
                enriched.write_batch(keep_passing(rows, READING_RULES), batch_id)
            finally:
                rows.unpersist()
            u.flow_progress("recordings_enriched",
                            spark.read.parquet(enriched.batch_path(batch_id)).count(), counts)

        if not bronze.is_empty():
            joined = typed_readings(bronze.read_stream()).join(patients, "mrn", "inner").select(*ENRICHED)
            run_available(joined, u.checkpoint("recordings_enriched"), write_enriched)

        means = VersionedTable(spark, u.table("daily_patient_avg"))
        u.flow_definition("daily_patient_avg", ["recordings_enriched"], "UPDATE")
        if not enriched.is_empty():
            running = enriched.read_stream().groupBy(
                "mrn", "name", F.to_date("time").alias("date")
            ).agg(F.avg("heartrate").alias("avg_heartrate"))

            def upsert(batch: DataFrame, batch_id: int) -> None:
                # Spark numbers the batches upwards, so the greatest number has a day's latest mean.
                cdc.apply_changes(means, batch.withColumn("_batch", F.lit(batch_id)), MEAN_KEYS, "_batch",
                                  F.lit(False), except_columns=["_batch"])

            query = (running.writeStream.outputMode("update").foreachBatch(upsert)
                     .option("checkpointLocation", u.checkpoint("daily_patient_avg"))
                     .trigger(availableNow=True).start())
            query.awaitTermination()
    return p


def _root(spark: SparkSession, storage: str) -> str:
    p = Pipeline(spark, "heartrate", storage)
    p._gen = p._generation()
    return f"{p.generation_root}/tables"


def read_recordings_enriched(spark: SparkSession, storage: str) -> DataFrame:
    return AppendTable(spark, f"{_root(spark, storage)}/recordings_enriched").read()


def read_daily_patient_avg(spark: SparkSession, storage: str) -> DataFrame:
    means = VersionedTable(spark, f"{_root(spark, storage)}/daily_patient_avg")
    return cdc.current_rows(means, MEAN_KEYS).select("mrn", "name", "avg_heartrate", "date")


# Expected-result SQL (DuckDB dialect) over the readings and patients, used by the tests.
_ENRICHED_CTE = """
WITH enriched AS (
  SELECT r.device_id::INTEGER AS device_id, r.mrn, r.heartrate,
         to_timestamp(trunc(r.time))::TIMESTAMP AS time, p.name
  FROM recordings r JOIN patients p ON r.mrn = p.mrn
  WHERE r.heartrate > 0
)
"""

HEARTRATE_ROW_FILTER_SQL = _ENRICHED_CTE + """
SELECT mrn::VARCHAR AS mrn, time, device_id, heartrate FROM enriched WHERE device_id < 30
"""

HEARTRATE_MASKED_SQL = _ENRICHED_CTE + """
SELECT CASE WHEN length(mrn::VARCHAR) > 2 THEN repeat('*', length(mrn::VARCHAR) - 2) ELSE '' END
       || right(mrn::VARCHAR, 2) AS mrn, time, device_id, heartrate
FROM enriched
"""

DEVICE_DAILY_MEAN_SQL = _ENRICHED_CTE + """
SELECT device_id, date_trunc('day', time) AS day, avg(heartrate) AS mean_heartrate FROM enriched GROUP BY ALL
"""

HEARTRATE_REDACTED_DAILY_SQL = _ENRICHED_CTE + """
SELECT 'REDACTED' AS mrn, 'REDACTED' AS name, avg(heartrate) AS avg_heartrate, date_trunc('day', time) AS date
FROM enriched GROUP BY enriched.mrn, enriched.name, date_trunc('day', time)
"""

HEARTRATE_POLICY_VIEW_SQL = _ENRICHED_CTE + """
SELECT CASE WHEN length(mrn::VARCHAR) > 2 THEN repeat('*', length(mrn::VARCHAR) - 2) ELSE '' END
       || right(mrn::VARCHAR, 2) AS mrn, time, device_id, heartrate
FROM enriched WHERE device_id < 30
"""

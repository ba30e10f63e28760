"""Analytics over the pipelines' event log.

The log holds one row per pipeline event with a JSON ``details`` column.
Every report reads each event id once (the log may hold copies) and parses
only the part of ``details`` its event type carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.json import is_json_object, json_path
from lakeshore.session import cut_lineage, read_table, use_utc

FLOW_DEFINITION = (
    "struct<flow_definition: struct<output_dataset: string, input_datasets: array<string>>>"
)
EXPECTATIONS = (
    "struct<flow_progress: struct<data_quality: struct<expectations: array<struct<"
    "name: string, dataset: string, passed_records: bigint, failed_records: bigint>>>>>"
)
FLOW_METRICS = "struct<flow_progress: struct<metrics: struct<num_output_rows: bigint>>>"
UPDATE_STATE = "struct<update_progress: struct<state: string>>"
_NEVER = -(1 << 63)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "event_log")


def distinct_events(log: DataFrame, event_type: str | None = None) -> DataFrame:
    """Each event id once, optionally of one type (the filter is pushed to the scan)."""
    if event_type is not None:
        log = log.where(F.col("event_type") == event_type)
    return log.dropDuplicates(["id"])


def latest_updates(log: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` most recent updates (create_update events), ranked from 1."""
    creates = distinct_events(log, "create_update").select(
        "timestamp",
        F.col("origin.update_id").alias("update_id"),
        F.col("origin.pipeline_id").alias("pipeline_id"),
    )
    order = [F.col("timestamp").desc(), F.col("update_id").desc()]
    top = creates.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "update_id", "pipeline_id", "timestamp",
    )


def log_latest_update(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The most recent pipeline update(s) of the event log."""
    return latest_updates(_log(spark, data_dir), n)


def user_actions(log: DataFrame) -> DataFrame:
    """Who started or stopped updates, and when."""
    actions = distinct_events(log, "user_action")
    return actions.select(
        "id", "timestamp",
        F.col("origin.update_id").alias("update_id"),
        json_path(F.col("details"), "user_action.action").alias("action"),
        json_path(F.col("details"), "user_action.user_name").alias("user_name"),
    )


def log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User actions on pipeline updates."""
    return user_actions(_log(spark, data_dir))


def latest_update_per_pipeline(log: DataFrame) -> DataFrame:
    """Per pipeline, the update whose create_update event is newest (ties: greatest id).

    A plain aggregation with ``max_by``; it combines map-side, so a pipeline
    with very many updates is not funnelled through one sort.
    """
    creates = distinct_events(log, "create_update").select(
        F.col("origin.pipeline_id").alias("pipeline_id"),
        F.col("origin.update_id").alias("update_id"),
        "timestamp",
    )
    return creates.groupBy("pipeline_id").agg(
        F.max_by("update_id", F.struct("timestamp", "update_id")).alias("update_id")
    )


def dataset_lineage(log: DataFrame) -> DataFrame:
    """For each pipeline's latest update, every output dataset with its direct inputs."""
    latest = latest_update_per_pipeline(log)
    flows = distinct_events(log, "flow_definition").where(is_json_object(F.col("details")))
    defs = flows.select(
        F.col("origin.update_id").alias("update_id"),
        F.from_json("details", FLOW_DEFINITION).alias("d"),
    ).select(
        "update_id",
        F.col("d.flow_definition.output_dataset").alias("output_dataset"),
        F.coalesce(F.col("d.flow_definition.input_datasets"), F.array().cast("array<string>")).alias("input_datasets"),
    )
    joined = defs.join(latest, "update_id", "inner")
    return joined.dropDuplicates(["update_id", "output_dataset"]).select(
        "pipeline_id", "update_id", "output_dataset", "input_datasets"
    )


def log_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output datasets and their inputs for the latest update of each pipeline."""
    return dataset_lineage(_log(spark, data_dir))


def refresh_times(log: DataFrame) -> DataFrame:
    """Per dataset of the lineage, when it was last refreshed and how old the oldest data behind it is.

    ``data_as_of`` is the earliest refresh among the dataset and all that feed
    it, directly or through others; null if one of them was never refreshed.
    Each round hands these times one dataset further, so there are as many
    rounds as datasets feed each other in a row. Circles come to rest too.
    """
    spark = log.sparkSession
    lineage = cut_lineage(dataset_lineage(log).where("output_dataset is not null").select("output_dataset", "input_datasets"), spark, "lineage")
    done = distinct_events(log, "flow_progress").where(
        is_json_object(F.col("details")) & (json_path(F.col("details"), "flow_progress.status") == "COMPLETED"))
    refreshed = done.groupBy(F.col("origin.flow_name").alias("dataset")).agg(F.max("timestamp").alias("refreshed_at"))
    datasets = lineage.select(F.col("output_dataset").alias("dataset")).distinct().join(refreshed, "dataset", "left")
    # a missing refresh counts as the earliest of all, and so passes on like any other time
    known = cut_lineage(datasets.withColumn("oldest", F.coalesce(F.unix_micros("refreshed_at"), F.lit(_NEVER))), spark, "freshness")
    feeds = lineage.select("output_dataset", F.explode("input_datasets").alias("dataset")).distinct()
    changed = True
    while changed:
        behind = feeds.join(known, "dataset").groupBy(F.col("output_dataset").alias("dataset")).agg(F.min("oldest").alias("behind"))
        older = F.coalesce(F.col("behind") < F.col("oldest"), F.lit(False))
        known = cut_lineage(known.select("dataset", "refreshed_at", "oldest").join(behind, "dataset", "left").select(
            "dataset", "refreshed_at", F.least("oldest", "behind").alias("oldest"), older.alias("changed")), spark, "freshness")
        changed = not known.where("changed").isEmpty()
    return known.select("dataset", "refreshed_at", F.when(F.col("oldest") != _NEVER, F.timestamp_micros("oldest")).alias("data_as_of"))


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """When every pipeline dataset was last refreshed, and how old the oldest data behind it is, to find stale tables."""
    return refresh_times(_log(spark, data_dir))


def quality_metrics(log: DataFrame) -> DataFrame:
    """Passing and failing rows per update, dataset and rule, summed as 64-bit integers."""
    progress = distinct_events(log, "flow_progress").where(is_json_object(F.col("details")))
    rules = progress.select(
        F.col("origin.update_id").alias("update_id"),
        F.explode(F.from_json("details", EXPECTATIONS)["flow_progress"]["data_quality"]["expectations"]).alias("e"),
    )
    return rules.groupBy(
        "update_id", F.col("e.dataset").alias("dataset"), F.col("e.name").alias("name")
    ).agg(
        F.sum("e.passed_records").cast("bigint").alias("passed_records"),
        F.sum("e.failed_records").cast("bigint").alias("failed_records"),
    )


def log_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-rule pass and fail totals per update and dataset."""
    return quality_metrics(_log(spark, data_dir))


def update_outcomes(log: DataFrame) -> DataFrame:
    """Per update: start, final state with its time, and rows written by its flows.

    One aggregation over the distinct events, each event type feeding its own
    conditional aggregate.
    """
    events = distinct_events(log).select(
        "id", "timestamp", "event_type", "details",
        F.col("origin.update_id").alias("update_id"),
        F.col("origin.pipeline_id").alias("pipeline_id"),
    )
    parsed = is_json_object(F.col("details"))
    is_create = F.col("event_type") == "create_update"
    is_state = F.col("event_type") == "update_progress"
    is_flow = (F.col("event_type") == "flow_progress") & parsed
    state = F.when(parsed, F.from_json("details", UPDATE_STATE)["update_progress"]["state"])
    rows = F.from_json("details", FLOW_METRICS)["flow_progress"]["metrics"]["num_output_rows"]
    last_state = F.max_by(
        F.struct(state.alias("state"), F.when(parsed, F.col("timestamp")).alias("ended_at")),
        F.when(is_state, F.struct("timestamp", "id")),
    )
    summary = events.groupBy("update_id").agg(
        F.max(F.when(is_create, F.col("pipeline_id"))).alias("pipeline_id"),
        F.min(F.when(is_create, F.col("timestamp"))).alias("started_at"),
        last_state.alias("last"),
        F.coalesce(F.sum(F.when(is_flow, rows)), F.lit(0)).cast("bigint").alias("output_rows"),
    )
    return summary.where(F.col("started_at").isNotNull()).select(
        "update_id", "pipeline_id", "started_at",
        F.col("last.state").alias("state"), F.col("last.ended_at").alias("ended_at"), "output_rows",
    )


def log_update_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, outcome and written rows of every pipeline update."""
    return update_outcomes(_log(spark, data_dir))


def failure_trend(log: DataFrame) -> DataFrame:
    """Failing share per update, dataset and rule, beside that of the update before which reported the rule."""
    started = update_outcomes(log).select("update_id", "started_at")
    shares = quality_metrics(log).join(started, "update_id", "left").withColumn(
        "failed_share", F.expr("failed_records / nullif(passed_records + failed_records, 0)"))
    in_time = Window.partitionBy("dataset", "name").orderBy(F.col("started_at").asc_nulls_first(), F.col("update_id").asc_nulls_first())
    return shares.select("update_id", "dataset", "name", "started_at", "failed_share",
                         F.lag("failed_share").over(in_time).alias("previous_failed_share"))


def rule_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of failing rows per dataset and quality rule from update to update, to spot a degrading feed."""
    return failure_trend(_log(spark, data_dir))


# Expected-result SQL (DuckDB dialect) over the event log, used by the tests.
LOG_AUDIT_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM event_log WHERE event_type = 'user_action')
SELECT id, timestamp, origin.update_id AS update_id,
  CASE WHEN json_valid(details) THEN json_extract_string(details, '$.user_action.action') END AS action,
  CASE WHEN json_valid(details) THEN json_extract_string(details, '$.user_action.user_name') END AS user_name
FROM e
"""

LOG_QUALITY_METRICS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM event_log
           WHERE event_type = 'flow_progress' AND json_valid(details)),
     x AS (SELECT origin.update_id AS update_id,
                  unnest(from_json(json_extract(details, '$.flow_progress.data_quality.expectations'),
                         '[{"name":"VARCHAR","dataset":"VARCHAR","passed_records":"BIGINT","failed_records":"BIGINT"}]')) AS r
           FROM e)
SELECT update_id, r.dataset AS dataset, r.name AS name, sum(r.passed_records)::BIGINT AS passed_records,
       sum(r.failed_records)::BIGINT AS failed_records
FROM x GROUP BY ALL
"""

RULE_FAILURE_TREND_SQL = f"""
WITH m AS ({LOG_QUALITY_METRICS_SQL}),
     u AS (SELECT origin.update_id AS update_id, min(timestamp) AS started_at
           FROM event_log WHERE event_type = 'create_update' GROUP BY ALL),
     s AS (SELECT m.*, started_at, failed_records / nullif(passed_records + failed_records, 0) AS failed_share
           FROM m LEFT JOIN u ON m.update_id = u.update_id)
SELECT update_id, dataset, name, started_at, failed_share,
       lag(failed_share) OVER (PARTITION BY dataset, name ORDER BY started_at NULLS FIRST, update_id NULLS FIRST)
         AS previous_failed_share
FROM s
"""

LOG_LATEST_UPDATE_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM event_log WHERE event_type = 'create_update')
SELECT (row_number() OVER (ORDER BY timestamp DESC, origin.update_id DESC))::INTEGER AS rank,
       origin.update_id AS update_id, origin.pipeline_id AS pipeline_id, timestamp
FROM e ORDER BY timestamp DESC, origin.update_id DESC LIMIT 1
"""

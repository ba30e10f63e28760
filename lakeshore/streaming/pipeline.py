"""A pipeline update: ordered steps over one storage folder, reported to an event log.

A pipeline is a plain Python function that calls its steps in order inside
``with Pipeline(...).update() as u:``. The update records its start, the
definition and progress of each flow (rows written, quality-rule counts) and
its final state as rows of the event log at ``<storage>/system/events``,
which has the same layout as the platform's log, so the event-log reports
run on it unchanged.

A full refresh moves the pipeline to a new generation folder: every table
and checkpoint starts empty and every landed file is read again, while the
old generation stays on storage untouched.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeshore import paths

EVENT_DDL = (
    "id STRING, timestamp TIMESTAMP, event_type STRING, "
    "origin STRUCT<pipeline_id: STRING, update_id: STRING, flow_name: STRING>, "
    "level STRING, details STRING"
)


class Update:
    def __init__(self, pipeline: "Pipeline", update_id: str, full_refresh: bool):
        self.pipeline = pipeline
        self.update_id = update_id
        self.full_refresh = full_refresh
        self.events: list[tuple] = []

    def _now(self) -> dt.datetime:
        return self.pipeline.clock()

    def event(self, event_type: str, details: dict, flow: str | None = None, level: str = "INFO") -> None:
        self.events.append((
            str(uuid.uuid4()), self._now(), event_type,
            (self.pipeline.pipeline_id, self.update_id, flow), level, json.dumps({event_type: details}),
        ))

    def flow_definition(self, output: str, inputs: list[str], flow_type: str = "APPEND") -> None:
        self.event("flow_definition", {"output_dataset": output, "input_datasets": inputs,
                                       "flow_type": flow_type}, flow=output)

    def flow_progress(self, flow: str, num_output_rows: int, rule_rows: list[dict] | None = None,
                      status: str = "COMPLETED") -> None:
        details: dict = {"status": status, "metrics": {"num_output_rows": int(num_output_rows)}}
        if rule_rows:
            dropped = sum(int(r["failed_records"]) for r in rule_rows if r["action"] == "drop")
            details["data_quality"] = {
                "dropped_records": dropped,
                "expectations": [
                    {"name": r["rule"], "dataset": flow, "passed_records": int(r["passed_records"]),
                     "failed_records": int(r["failed_records"])} for r in rule_rows
                ],
            }
        self.event("flow_progress", details, flow=flow)

    def table(self, name: str) -> str:
        """Folder of a table of this pipeline (current generation)."""
        return f"{self.pipeline.generation_root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.pipeline.generation_root}/checkpoints/{name}"


class Pipeline:
    def __init__(self, spark: SparkSession, name: str, storage: str, pipeline_id: str | None = None,
                 clock=None, user: str = "lakeshore"):
        self.spark = spark
        self.name = name
        self.storage = storage.rstrip("/")
        self.pipeline_id = pipeline_id or f"pl-{name}"
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        self.user = user

    @property
    def events_path(self) -> str:
        return f"{self.storage}/system/events"

    def _generation(self) -> int:
        names = paths.list_names(self.spark, f"{self.storage}/_generations", "g-*")
        return max(int(n[2:]) for n in names) if names else 0

    @property
    def generation_root(self) -> str:
        return f"{self.storage}/generation={self._gen:06d}"

    @contextmanager
    def update(self, full_refresh: bool = False):
        """Run one update; events are written when it ends, whatever the outcome."""
        self._gen = self._generation()
        if full_refresh:
            self._gen += 1
            paths.write_text(self.spark, f"{self.storage}/_generations/g-{self._gen:06d}", "")
        u = Update(self, str(uuid.uuid4()), full_refresh)
        u.event("user_action", {"action": "START", "user_name": self.user})
        u.event("create_update", {"cause": "API_CALL", "full_refresh": full_refresh})
        state = "COMPLETED"
        try:
            yield u
        except Exception:
            state = "FAILED"
            raise
        finally:
            u.event("update_progress", {"state": state}, level="INFO" if state == "COMPLETED" else "ERROR")
            self.spark.createDataFrame(u.events, EVENT_DDL).coalesce(1).write.mode("append").parquet(
                self.events_path)

    def event_log(self) -> DataFrame:
        return self.spark.read.schema(EVENT_DDL).parquet(self.events_path)

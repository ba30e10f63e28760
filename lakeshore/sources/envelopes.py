"""Kafka-shaped message envelopes: reading, decoding and de-duplication.

A message is identified by its topic, partition and offset; redeliveries
are exact copies, so keeping any one copy is correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.functions.json import is_json_object, is_one_value, parse_object
from lakeshore.functions.schemas import ENVELOPE_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA

MESSAGE_ID = ["topic", "partition", "offset"]


def read_landed_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read envelope files (JSON lines) under the declared six-column schema.

    Binary columns are stored base64-encoded in JSON; the reader decodes them
    because the schema says BINARY.
    """
    return spark.read.schema(ENVELOPE_SCHEMA).json(path)


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """Each message once (redeliveries dropped), shuffled on the message id."""
    return envelopes.dropDuplicates(MESSAGE_ID)


def decode(envelopes: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text."""
    return envelopes.select(
        F.col("key").cast("string").alias("key"),
        "partition", "offset", "timestamp", "topic",
        F.col("value").cast("string").alias("value"),
    )


def parse_events(decoded: DataFrame, keep: list[str] | None = None,
                 fields: list[str] | None = None) -> DataFrame:
    """Typed, flattened site events from decoded envelopes.

    Messages whose value is not a JSON object are left out (see
    :func:`quarantined`). Fields missing, null or of the wrong JSON type come
    back NULL one by one; undeclared fields are ignored. ``fields`` limits the
    parse to the fields a report needs.

    The value is parsed once: ``inline`` keeps the parser from being copied
    into the filter behind it.
    """
    keep = keep if keep is not None else ["key", "partition", "offset"]
    schema = StructType([f for f in EVENT_SCHEMA.fields if fields is None or f.name in fields])
    parsed = decoded.where(is_one_value(F.col("value"))).select(*keep, F.inline(F.array(parse_object(F.col("value"), schema))).alias("_event"))
    ordered = [c for c in EVENT_COLUMNS if c in schema.names]
    return parsed.where("_event is not null").select(*keep, *[F.col("_event")[c].alias(c) for c in ordered])


def quarantined(decoded: DataFrame) -> DataFrame:
    """Messages set aside by :func:`parse_events` because the value is not a JSON object."""
    return decoded.where(~is_json_object(F.col("value")))


def site_events(envelopes: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Each message's parsed event once: the shared input of the event reports.

    The value is parsed (only ``fields``) before redeliveries are removed, so
    the de-duplication shuffle carries just those fields, not the raw value
    bytes. Redeliveries are exact copies, so de-duplicating the projected rows
    (a hash aggregation, combined map-side) keeps each message once.
    """
    events = parse_events(decode(envelopes), keep=MESSAGE_ID, fields=fields)
    return events.distinct()

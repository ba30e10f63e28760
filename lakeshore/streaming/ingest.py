"""Incremental file ingestion on Spark's file stream source.

New files under a landing folder are read exactly once per target: the
stream checkpoint records which files were consumed, and each run processes
what is new with ``trigger(availableNow=True)``. Each batch of JSON lines is
inspected as it is loaded: fields that the target lacks widen it, and fields
that fit no column are kept in ``_rescued_data``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DataType, DecimalType, DoubleType, NullType, StringType, StructField, StructType, VariantType,
)

from lakeshore.functions.json import rescued_fields
from lakeshore.operators.changes import widen
from lakeshore.streaming.tables import AppendTable

RESCUED = "_rescued_data"
PROVENANCE = ("processing_time", "source_file")
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def all_strings(schema: StructType) -> StructType:
    """The same top-level names, every type text (nested values arrive as JSON text)."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def with_hints(schema: StructType, hints: str | None) -> StructType:
    """Overlay column types given as a DDL fragment (``time DOUBLE, mrn BIGINT``)."""
    if not hints:
        return schema
    hinted = {f.name: f for f in StructType.fromDDL(hints).fields}
    fields = [hinted.pop(f.name, f) for f in schema.fields]
    return StructType(fields + list(hinted.values()))


def _column_type(found: DataType) -> DataType:
    """The type of a table column for values of a JSON type.

    Numbers that are not whole 64-bit ones are DOUBLE; fields that were null
    throughout or of several types are text, as are objects without fields.
    """
    if isinstance(found, StructType):
        return StructType([StructField(f.name, _column_type(f.dataType)) for f in found.fields]) if found.fields else StringType()
    if isinstance(found, ArrayType):
        return ArrayType(_column_type(found.elementType))
    if isinstance(found, DecimalType):
        return DoubleType()
    return StringType() if isinstance(found, (NullType, VariantType)) else found


def fields_of(lines: DataFrame) -> StructType:
    """Names and types of all fields of the JSON objects in ``value``, from one aggregate over the lines.

    Lines that hold no valid object add nothing.
    """
    objects = F.when(F.col("value").rlike(r"^\s*\{"), F.try_parse_json("value"))
    found = lines.select(objects.alias("v")).where("v is not null").agg(F.schema_of_variant_agg("v")).first()[0]
    if not found.startswith("OBJECT<"):
        return StructType()
    # quoted names stay as they are
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], found)
    return StructType([StructField(f.name, _column_type(f.dataType)) for f in DataType.fromDDL(ddl).fields])


def evolve_columns(lines: DataFrame, table: AppendTable, all_text: bool = False, hints: str | None = None) -> StructType:
    """The table's own columns, followed by those that only the new ``lines`` bring.

    Only the new lines are read, so an update costs the same whatever has
    landed before. Known columns keep their type: a later value of another
    type is rescued instead of changing the column.
    """
    found = fields_of(lines)
    found = with_hints(all_strings(found) if all_text else found, hints)
    merged = found if table.is_empty() else widen(table.schema(), found)
    return StructType([f for f in merged.fields if f.name not in (*PROVENANCE, RESCUED)])


def json_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of JSON files as text in ``value``, with processing time and source file."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source).where(F.length("value") > 0).select(
        F.current_timestamp().alias("processing_time"), F.col("_metadata.file_path").alias("source_file"), "value")


def parse_lines(lines: DataFrame, schema: StructType, rescue: bool = True, provenance: bool = True) -> DataFrame:
    """Lines of :func:`json_lines_stream` as typed rows.

    A field of the wrong type becomes NULL alone and is also kept, with any
    undeclared field, in ``_rescued_data``.
    """
    parsed = lines.withColumn("_j", F.from_json("value", schema))
    return parsed.select(*(PROVENANCE if provenance else []), *[F.col("_j")[f.name].alias(f.name) for f in schema.fields],
                         *([rescued_fields(F.col("value"), schema).alias(RESCUED)] if rescue else []))


def csv_stream(spark: SparkSession, source: str, schema: StructType, provenance: bool = True,
               header: bool = True, options: dict | None = None) -> DataFrame:
    """Stream CSV files under a declared schema, with source file and processing time."""
    df = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
          .options(**(options or {})).csv(source, header=header))
    if provenance:
        df = df.select(F.current_timestamp().alias("processing_time"),
                       F.col("_metadata.file_path").alias("source_file"), *schema.names)
    return df


def run_available(stream: DataFrame, checkpoint: str, on_batch) -> None:
    """Process every new input once: ``foreachBatch`` with an available-now trigger.

    Spark looks up the new files of a batch in a job of its own, with a task
    for each file. Here a task looks up many, so that landing folders with
    very many small files stay cheap.
    """
    spark = stream.sparkSession
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        query = (
            stream.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, before)
    if query.exception() is not None:
        raise query.exception()

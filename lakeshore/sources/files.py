"""File sources and sinks: delimited text, strict CSV, raw text and file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.versions import VersionedTable


def export_delimited(df: DataFrame, path: str, sep: str = "|", header: bool = True,
                     mode: str = "append") -> None:
    """Write rows as delimited text with a header; nested columns travel as JSON text."""
    flat = df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "struct", "map")
        else F.col(f.name)
        for f in df.schema.fields
    ])
    flat.write.mode(mode).option("header", header).option("sep", sep).option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def _csv_options(sep: str, header: bool, multi_line: bool) -> str:
    return f"header '{str(header).lower()}', delimiter '{sep}', multiLine '{str(multi_line).lower()}'"


def delimited_table(spark: SparkSession, name: str, ddl: str, path: str, sep: str = "|",
                    header: bool = True, multi_line: bool = True) -> DataFrame:
    """An external table over delimited files, with declared columns bound by position.

    ``multi_line`` allows line breaks in values, and one task reads a whole file;
    without it, large files are split over tasks.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING CSV OPTIONS ({_csv_options(sep, header, multi_line)}) LOCATION '{path}'")
    return spark.table(name)


def delimited_view(spark: SparkSession, name: str, ddl: str, path: str, sep: str = "|",
                   header: bool = True, multi_line: bool = True) -> DataFrame:
    """A session view over delimited files that carries its reader options, for any later query of the session."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} ({ddl}) USING CSV OPTIONS (path '{path}', {_csv_options(sep, header, multi_line)})")
    return spark.table(name)


def table_from_view(spark: SparkSession, view: str, root: str) -> VersionedTable:
    """A stored table with the rows that a view has now. Files that land behind the view later don't change it."""
    spark.catalog.refreshTable(view)  # the view may have been read before its latest files landed
    rows, table = spark.table(view), VersionedTable(spark, root)
    table.create(rows.schema)
    table.append(rows, operation="CREATE TABLE AS SELECT", parameters={"source": view})
    return table


def refresh(spark: SparkSession, name: str) -> DataFrame:
    """Make files added behind an external table visible (``REFRESH TABLE``)."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def read_csv_strict(spark: SparkSession, path: str, ddl: str, header: bool = True, multi_line: bool = True) -> DataFrame:
    """Typed CSV that aborts the whole read on the first malformed line (``FAILFAST``); ``multi_line`` as in :func:`delimited_table`."""
    return (
        spark.read.schema(ddl).option("header", header).option("mode", "FAILFAST")
        .option("multiLine", multi_line).csv(path)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One string row per line."""
    return spark.read.text(path)


def file_listing(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path``: path, size and modification time (contents are not read)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length", "modificationTime")


def rows_per_file(df: DataFrame) -> DataFrame:
    """Rows per source file of a file-based DataFrame (from the hidden file metadata)."""
    return df.select(F.col("_metadata.file_path").alias("file_path")).groupBy("file_path").count()


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON files (one document per line) with a schema inferred from the data."""
    return spark.read.option("recursiveFileLookup", "true").json(path)


def read_csv_default(spark: SparkSession, path: str) -> DataFrame:
    """CSV with default options: no header, comma separator, every column text (``_c0`` ...)."""
    return spark.read.csv(path)


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file: path, modification time, length and content bytes."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)

"""Append-only tables fed by streams, one folder per micro-batch.

A micro-batch is written aside and appears as ``<root>/b-<batch id>`` by a
rename once it is whole, so neither readers nor streams ever see a part of it,
and a replayed micro-batch adds nothing. Each folder also holds the table's
columns as of that batch. Reading takes them from the newest batch, whatever
the number of batches; columns added by it are NULL in earlier ones.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeshore import paths
from lakeshore.operators import changes

_COLUMNS = "_columns.json"  # Spark's readers skip names that start with an underscore


class AppendTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def glob(self) -> str:
        return f"{self.root}/b-*"

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/b-{batch_id:012d}"

    def has_batch(self, batch_id: int) -> bool:
        return paths.exists(self.spark, self.batch_path(batch_id))

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Write one micro-batch; returns False when it was already written.

        New columns widen the table. A column of another type than the table's is refused.
        """
        if self.has_batch(batch_id):
            return False
        columns = df.schema if self.is_empty() else changes.widen(self.schema(), df.schema)
        changes.check_fits(df.schema, columns, allow_missing=True)
        aside = f"{self.root}/_writing/{uuid.uuid4().hex}"
        df.write.parquet(aside)
        paths.write_text(self.spark, f"{aside}/{_COLUMNS}", json.dumps(columns.jsonValue()))
        if not paths.rename(self.spark, aside, self.batch_path(batch_id)):
            raise FileExistsError(self.batch_path(batch_id))
        return True

    def _batches(self) -> list[str]:
        return paths.list_names(self.spark, self.root, "b-*")

    def is_empty(self) -> bool:
        return not self._batches()

    def read(self, schema: StructType | None = None) -> DataFrame:
        """All rows of finished batches."""
        if self.is_empty():
            if schema is None:
                raise FileNotFoundError(self.root)
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema or self.schema()).parquet(self.glob)

    def schema(self) -> StructType:
        """The table's columns, as its newest batch left them."""
        if self.is_empty():
            raise FileNotFoundError(self.root)
        newest = self._batches()[-1]
        return StructType.fromJson(json.loads(paths.read_text(self.spark, f"{self.root}/{newest}/{_COLUMNS}")))

    def read_stream(self, schema: StructType | None = None) -> DataFrame:
        """New batches as a stream (the file source remembers which files it has read)."""
        return self.spark.readStream.schema(schema or self.schema()).parquet(self.glob)

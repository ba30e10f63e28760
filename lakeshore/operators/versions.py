"""Versioned Parquet tables: history, time travel, restore and clones on plain files.

A table is a folder with two parts:

* ``data/<segment>/part-*.parquet``: immutable segments. A change never edits
  a segment; it writes new ones.
* ``_log/version=<n>/``: one log row per version with the operation, its
  parameters and metrics, the version it started from, the table schema and
  the list of segments that make up that version (the manifest).

Reading version ``n`` reads exactly the segments of its manifest, so old
versions stay readable until their segments are expired. Updates, deletes
and merges rewrite only the segments holding affected rows
(copy-on-write at segment level); appends add one segment; compaction and
clustering replace many segments by a few well-sized ones.

Only the log (one small row per version) is read on the driver. A write that
another one has overtaken fails with :class:`ConcurrentChange`.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.operators import changes as ch
from lakeshore.session import work_dir

LOG_DDL = (
    "version BIGINT, timestamp TIMESTAMP, operation STRING, "
    "operation_parameters MAP<STRING, STRING>, operation_metrics MAP<STRING, BIGINT>, "
    "read_version BIGINT, schema_json STRING, segments ARRAY<STRING>, "
    "properties MAP<STRING, STRING>, run_id STRING"
)

# Identifies this process, so that expiry only ever removes what this run wrote.
RUN_ID = uuid.uuid4().hex


class VersionNotFound(ValueError):
    pass


class ConstraintViolation(ValueError):
    pass


class ConcurrentChange(RuntimeError):
    """Another write to the table was committed first."""


@dataclass
class Commit:
    version: int
    timestamp: dt.datetime
    operation: str
    parameters: dict
    metrics: dict
    read_version: int | None
    schema: StructType
    segments: list[str]
    properties: dict


def _segment_of_file() -> Column:
    """Name of the segment folder a row was read from (file paths come back URL-encoded, names do not change)."""
    return F.regexp_extract(F.col("_metadata.file_path"), r"/(seg-[0-9a-f]+)/[^/]*$", 1)


def _name(segment: str) -> str:
    return segment.rstrip("/").rsplit("/", 1)[-1]


class VersionedTable:
    """A versioned table stored under ``root`` (any path Spark can write)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: Commit | None = None  # this handle's last commit, to save reading it again

    # ---- log ---------------------------------------------------------------------
    # One JSON file per version, ``_log/<version>.json``, published by a
    # rename. The latest commit is found by listing
    # the folder; history queries read the whole log as a DataFrame.
    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def _log_df(self) -> DataFrame:
        return self.spark.read.schema(StructType.fromDDL(LOG_DDL)).json(f"{self.log_path}/*.json")

    def exists(self) -> bool:
        return bool(self._versions())

    def history(self) -> DataFrame:
        """``DESCRIBE HISTORY``: one row per version, newest first."""
        log = self._log_df()
        return log.select(
            "version", "timestamp", "operation", "operation_parameters", "operation_metrics",
            "read_version", F.col("operation_metrics")["num_rows"].alias("num_rows"),
        ).orderBy(F.col("version").desc())

    def _versions(self) -> list[int]:
        from lakeshore.paths import list_names
        return sorted(int(n.split(".")[0]) for n in list_names(self.spark, self.log_path, "*.json"))

    def commit_info(self, version: int | None = None) -> Commit:
        from lakeshore.paths import read_text
        versions = self._versions()
        if version is None and versions:
            version = versions[-1]
        if version is None or version not in versions:
            raise VersionNotFound(f"no version {version} in {self.root}")
        if self._latest is not None and version == self._latest.version:
            return self._latest
        r = json.loads(read_text(self.spark, f"{self.log_path}/{version:020d}.json"))
        return Commit(
            r["version"], dt.datetime.fromisoformat(r["timestamp"]), r["operation"],
            dict(r.get("operation_parameters") or {}), dict(r.get("operation_metrics") or {}),
            r.get("read_version"), StructType.fromJson(json.loads(r["schema_json"])),
            list(r.get("segments") or []), dict(r.get("properties") or {}),
        )

    def latest_version(self) -> int:
        return self.commit_info().version

    def version_at(self, instant: dt.datetime) -> int:
        """The greatest version committed at or before ``instant``."""
        log = self._log_df().where(F.col("timestamp") <= F.lit(instant))
        row = log.agg(F.max("version")).collect()[0][0]
        if row is None:
            raise VersionNotFound(f"{self.root} has no version at or before {instant}")
        return int(row)

    def _write_log(self, commit: Commit) -> None:
        from lakeshore.paths import write_text
        record = {
            "version": commit.version, "timestamp": commit.timestamp.isoformat(),
            "operation": commit.operation,
            "operation_parameters": {k: str(v) for k, v in commit.parameters.items()},
            "operation_metrics": {k: int(v) for k, v in commit.metrics.items()},
            "read_version": commit.read_version, "schema_json": json.dumps(commit.schema.jsonValue()),
            "segments": commit.segments,
            "properties": {k: str(v) for k, v in commit.properties.items()}, "run_id": RUN_ID,
        }
        write_text(self.spark, f"{self.log_path}/{commit.version:020d}.json", json.dumps(record))

    # ---- reading -----------------------------------------------------------------
    def _read_segments(self, schema: StructType, segments: list[str]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*segments)

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of ``version`` (default: latest)."""
        c = self.commit_info(version)
        return self._read_segments(c.schema, c.segments)

    def read_at(self, instant: dt.datetime) -> DataFrame:
        return self.read(self.version_at(instant))

    def schema(self) -> StructType:
        return self.commit_info().schema

    # ---- writing -----------------------------------------------------------------
    def _new_segment(self) -> str:
        return f"{self.root}/data/seg-{uuid.uuid4().hex}"

    def _write_segment(self, df: DataFrame, num_files: int | None = None) -> list[str]:
        """Write rows as a new segment; returns its manifest entries."""
        path = self._new_segment()
        (df if num_files is None else df.repartition(num_files)).write.mode("error").parquet(path)
        return [path]

    def _count(self, schema: StructType, segments: list[str]) -> int:
        """Rows in segments (answered from Parquet footers; no data pages are read)."""
        return self._read_segments(schema, segments).count() if segments else 0

    def _commit(self, prev: Commit | None, operation: str, schema: StructType, segments: list[str], parameters=None,
                metrics=None, timestamp: dt.datetime | None = None, properties=None,
                count_rows: bool = True) -> Commit:
        """Publish the version after ``prev``, the one that the write started from (None for a new table).

        If another writer has committed since, its rows would be lost: the
        write fails, and nothing that the table holds changes.
        """
        version = 0 if prev is None else prev.version + 1
        if (self._versions() or [-1])[-1] != version - 1:
            raise ConcurrentChange(f"{self.root} changed while version {version} was written; read it again and repeat the write")
        m = dict(metrics or {})
        if count_rows and "num_rows" not in m:
            m["num_rows"] = self._count(schema, segments)
        commit = Commit(
            version, timestamp or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), operation,
            dict(parameters or {}), m, None if prev is None else prev.version, schema, segments,
            dict(properties if properties is not None else (prev.properties if prev else {})),
        )
        try:
            self._write_log(commit)
        except FileExistsError as e:
            raise ConcurrentChange(f"another writer committed version {version} of {self.root} first") from e
        self._latest = commit
        return commit

    # ---- constraints and generated columns -------------------------------------
    def _prepare(self, df: DataFrame, props: dict, supplied: list[str] | None = None) -> DataFrame:
        """Fill generated columns and enforce them and the check constraints.

        A generated column that the writer ``supplied`` (default: all columns
        of ``df``) must hold its derived value; any other is derived anew.
        """
        generated = json.loads(props.get("generated", "{}"))
        checks = json.loads(props.get("constraints", "{}"))
        for col, expr in generated.items():
            derived = F.expr(expr)
            if col in df.columns:
                derived = derived.cast(df.schema[col].dataType)
            if col in (df.columns if supplied is None else supplied):
                bad = df.where(~F.col(col).eqNullSafe(derived)).limit(1).count()
                if bad:
                    raise ConstraintViolation(f"supplied {col} differs from its generated value {expr}")
            else:
                df = df.withColumn(col, derived)
        if checks:
            counts = df.agg(*[
                F.count_if(~F.coalesce(F.expr(e), F.lit(False))).alias(n) for n, e in checks.items()
            ]).collect()[0].asDict()
            failing = {n: c for n, c in counts.items() if c}
            if failing:
                raise ConstraintViolation(f"rows violate check constraints: {failing}")
        return df

    def create(self, schema: StructType, timestamp=None, properties: dict | None = None,
               comment: str | None = None) -> Commit:
        """``CREATE TABLE``: version 0, empty."""
        props = dict(properties or {})
        if comment:
            props["comment"] = comment
        return self._commit(self.commit_info() if self.exists() else None, "CREATE TABLE", schema, [], timestamp=timestamp, properties=props,
                            metrics={"num_rows": 0})

    def append(self, df: DataFrame, timestamp=None, operation: str = "WRITE",
               parameters: dict | None = None, evolve_schema: bool = False) -> Commit:
        """Append rows after checking they fit the table's schema.

        An extra column is refused, or added to the table with ``evolve_schema``.
        """
        prev = self.commit_info()
        schema = ch.widen(prev.schema, df.schema) if evolve_schema else prev.schema
        ch.check_fits(df.schema, schema, allow_missing=True)
        rows = ch.align_to(self._prepare(df, prev.properties), schema)
        segs = self._write_segment(rows)
        added = self._count(schema, segs)
        return self._commit(prev, operation, schema, prev.segments + segs,
                            parameters={"mode": "Append", **(parameters or {})},
                            metrics={"num_output_rows": added,
                                     "num_rows": prev.metrics.get("num_rows", 0) + added},
                            timestamp=timestamp)

    def overwrite(self, df: DataFrame, timestamp=None, replace_schema: bool = False) -> Commit:
        """``INSERT OVERWRITE`` (same columns required) or, with ``replace_schema``, ``CREATE OR REPLACE``."""
        prev = self.commit_info()
        if replace_schema:
            schema = df.schema
            op = "CREATE OR REPLACE TABLE AS SELECT"
        else:
            if [f.name for f in df.schema.fields] != prev.schema.names:
                raise ch.SchemaMismatch("an overwrite must keep the table's columns")
            ch.check_fits(df.schema, prev.schema)
            schema = prev.schema
            op = "WRITE"
        rows = self._prepare(df, prev.properties)
        segs = self._write_segment(rows)
        return self._commit(prev, op, schema, segs, parameters={"mode": "Overwrite"}, timestamp=timestamp,
                            metrics={"num_rows": self._count(schema, segs)})

    def _affected(self, prev: Commit, cond: Column) -> list[str]:
        """Segments holding at least one row where ``cond`` holds (a small list)."""
        if not prev.segments:
            return []
        rows = self._read_segments(prev.schema, prev.segments).where(cond)
        hits = {r.seg for r in rows.select(_segment_of_file().alias("seg")).distinct().collect()}
        return [s for s in prev.segments if _name(s) in hits]

    def _rewrite(self, prev: Commit, affected: list[str], transform, operation: str, parameters: dict,
                 timestamp, supplied: list[str]) -> Commit:
        new_segments = [s for s in prev.segments if s not in affected]
        num_rows = prev.metrics.get("num_rows", 0)
        if affected:
            rows = transform(self._read_segments(prev.schema, affected))
            rows = self._prepare(rows, prev.properties, supplied)
            written = self._write_segment(rows)
            new_segments += written
            num_rows += self._count(prev.schema, written) - self._count(prev.schema, affected)
        return self._commit(prev, operation, prev.schema, new_segments, parameters=parameters, timestamp=timestamp,
                            metrics={"num_rows": num_rows})

    def update(self, assignments: dict[str, Column | str], where: Column | str | None = None,
               timestamp=None) -> Commit:
        """``UPDATE t SET ... WHERE p``; rewrites only segments with matching rows."""
        prev = self.commit_info()
        return self._rewrite(prev, self._affected(prev, ch.holds(where)), lambda d: ch.update_rows(d, assignments, where),
                             "UPDATE", {"predicate": str(where)}, timestamp, list(assignments))

    def delete(self, where: Column | str | None = None, timestamp=None) -> Commit:
        """``DELETE FROM t WHERE p``; rewrites only segments with matching rows."""
        prev = self.commit_info()
        return self._rewrite(prev, self._affected(prev, ch.holds(where)), lambda d: ch.delete_rows(d, where),
                             "DELETE", {"predicate": str(where)}, timestamp, [])

    def merge(self, source: DataFrame, keys: list[str], clauses: list, timestamp=None,
              evolve_schema: bool = False, null_safe: bool = False, source_unique: bool = False) -> Commit:
        """``MERGE INTO`` on ``keys`` with ordered clauses (see :mod:`lakeshore.operators.changes`).

        Only segments holding a matched target row are rewritten; inserts go
        to a new segment. With ``evolve_schema`` new source columns are added
        at the end of the table schema. ``source_unique`` skips the check for
        target rows matched by several source rows when the caller's source
        has one row per key by construction. The source is stored for the
        time of the merge, since several steps read it.
        """
        from lakeshore.paths import remove_tree

        path = work_dir(self.spark, "merge-source")
        source.write.parquet(path)
        try:
            return self._merge(self.spark.read.schema(source.schema).parquet(path), keys, clauses, timestamp,
                               evolve_schema, null_safe, source_unique)
        finally:
            remove_tree(self.spark, path)

    def _merge(self, source: DataFrame, keys: list[str], clauses: list, timestamp, evolve_schema: bool,
               null_safe: bool, source_unique: bool) -> Commit:
        prev = self.commit_info()
        schema = prev.schema
        # Source-only columns steer the clauses; they join the table only with evolve_schema.
        new_schema = ch.widen(schema, source.schema) if evolve_schema else schema
        key_rows = source.select(*keys).distinct()
        if prev.segments:
            current = self._read_segments(prev.schema, prev.segments)
            if not source_unique and ch.ambiguous_matches(current, source, keys).limit(1).count():
                raise ValueError("a target row matches several source rows")
            located = current.select(*keys, _segment_of_file().alias("seg"))
            hit = located.join(key_rows, keys, "left_semi") if not null_safe else located.join(
                key_rows.select(*[F.col(k).alias(f"_k_{k}") for k in keys]),
                [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], "left_semi")
            names = {r.seg for r in hit.select("seg").distinct().collect()}
            affected = [s for s in prev.segments if _name(s) in names]
        else:
            affected = []
        target_part = self._read_segments(prev.schema, affected)
        merged = ch.merge_rows(target_part, source, keys, clauses, null_safe=null_safe)
        merged = ch.align_to(merged, new_schema)
        supplied = [*source.columns, *(c for clause in clauses for c in getattr(clause, "set", None) or {})]
        merged = self._prepare(merged, prev.properties, supplied)
        keep = [s for s in prev.segments if s not in affected]
        segs = self._write_segment(merged)
        num_rows = (prev.metrics.get("num_rows", 0) - self._count(prev.schema, affected)
                    + self._count(new_schema, segs))
        return self._commit(prev, "MERGE", new_schema, keep + segs,
                            parameters={"keys": ",".join(keys), "rewritten_segments": len(affected)},
                            timestamp=timestamp, metrics={"num_rows": num_rows})

    def insert_new(self, source: DataFrame, keys: list[str], null_safe: bool = False,
                   condition=None, timestamp=None) -> Commit:
        """Insert-only merge: appends source rows whose key is new; the target is not rewritten."""
        prev = self.commit_info()
        current = self._read_segments(prev.schema, prev.segments)
        new_rows = ch.insert_new_rows(current, source, keys, null_safe=null_safe, condition=condition)
        segs = self._write_segment(ch.align_to(self._prepare(new_rows, prev.properties), prev.schema))
        added = self._count(prev.schema, segs)
        return self._commit(prev, "MERGE", prev.schema, prev.segments + segs,
                            parameters={"keys": ",".join(keys), "insert_only": "true"},
                            metrics={"num_output_rows": added,
                                     "num_rows": prev.metrics.get("num_rows", 0) + added},
                            timestamp=timestamp)

    def restore(self, version: int, timestamp=None) -> Commit:
        """``RESTORE TO VERSION n``: publishes that version's manifest as a new version."""
        old = self.commit_info(version)
        return self._commit(self.commit_info(), "RESTORE", old.schema, list(old.segments),
                            parameters={"version": version}, timestamp=timestamp,
                            metrics={"num_rows": old.metrics.get("num_rows", 0)})

    def set_property(self, key: str, value: str, timestamp=None, operation="SET TBLPROPERTIES") -> Commit:
        prev = self.commit_info()
        props = dict(prev.properties)
        props[key] = value
        return self._commit(prev, operation, prev.schema, prev.segments, parameters={key: value},
                            timestamp=timestamp, properties=props,
                            metrics={"num_rows": prev.metrics.get("num_rows", 0)})

    def add_generated_column(self, column: str, expression: str) -> None:
        """Declare ``column`` as always computed from ``expression`` (before any data)."""
        prev = self.commit_info()
        gen = json.loads(prev.properties.get("generated", "{}"))
        gen[column] = expression
        self.set_property("generated", json.dumps(gen), operation="ADD GENERATED COLUMN")

    def add_constraint(self, name: str, expression: str, timestamp=None) -> DataFrame:
        """``ADD CONSTRAINT name CHECK (expr)``: counts violations in stored rows; adds it only if none.

        Returns one row (constraint_name, violations, added).
        """
        prev = self.commit_info()
        current = self._read_segments(prev.schema, prev.segments)
        violations = current.agg(
            F.count_if(~F.coalesce(F.expr(expression), F.lit(False))).cast("bigint")
        ).collect()[0][0]
        added = violations == 0
        if added:
            checks = json.loads(prev.properties.get("constraints", "{}"))
            checks[name] = expression
            self.set_property("constraints", json.dumps(checks), timestamp=timestamp,
                              operation="ADD CONSTRAINT")
        return self.spark.createDataFrame(
            [(name, int(violations), added)], "constraint_name STRING, violations BIGINT, added BOOLEAN"
        )

    # ---- diffs ---------------------------------------------------------------------
    def diff(self, from_version: int, to_version: int) -> DataFrame:
        """Rows added and removed between two versions, compared as multisets of whole rows.

        Segments that both versions share cancel out and are not read.
        """
        before, after = self.commit_info(from_version), self.commit_info(to_version)
        old = self._read_segments(before.schema, [s for s in before.segments if s not in after.segments])
        new = self._read_segments(after.schema, [s for s in after.segments if s not in before.segments])
        cols = old.columns
        removed = old.exceptAll(new.select(*cols)).select(F.lit("removed").alias("change"), *cols)
        added = new.select(*cols).exceptAll(old).select(F.lit("added").alias("change"), *cols)
        return removed.unionByName(added)

    # ---- clones --------------------------------------------------------------------
    def deep_clone(self, target_root: str, version: int | None = None, timestamp=None) -> "VersionedTable":
        """An independent copy of the data."""
        c = self.commit_info(version)
        clone = VersionedTable(self.spark, target_root)
        segs = clone._write_segment(self._read_segments(c.schema, c.segments))
        clone._commit(clone.commit_info() if clone.exists() else None, "CLONE", c.schema, segs, parameters={"source": self.root, "shallow": "false",
                                                            "source_version": c.version},
                      timestamp=timestamp, properties=c.properties)
        return clone

    def shallow_clone(self, target_root: str, version: int | None = None, timestamp=None) -> "VersionedTable":
        """A copy that references the source's segments; later changes on either side stay apart.

        Segments are immutable, so sharing them is safe; the clone writes its
        own segments under its own folder. A note in every table whose segments
        it shares keeps :meth:`expire` from taking them.
        """
        from lakeshore.paths import write_text

        c = self.commit_info(version)
        clone = VersionedTable(self.spark, target_root)
        for owner in sorted({s.rsplit("/data/", 1)[0] for s in c.segments}):
            write_text(self.spark, f"{owner}/_clones/{uuid.uuid4().hex}.txt", clone.root)
        clone._commit(clone.commit_info() if clone.exists() else None, "CLONE", c.schema, list(c.segments),
                      parameters={"source": self.root, "shallow": "true", "source_version": c.version},
                      timestamp=timestamp, properties=c.properties,
                      metrics={"num_rows": c.metrics.get("num_rows", 0)})
        return clone

    # ---- layout ----------------------------------------------------------------------
    def files(self, version: int | None = None) -> DataFrame:
        """Data files of a version: path, size in bytes and modification time.

        Listed through the ``binaryFile`` source without reading contents.
        """
        c = self.commit_info(version)
        if not c.segments:
            return self.spark.createDataFrame([], "path STRING, length BIGINT, modificationTime TIMESTAMP")
        return (
            self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
            .load(list(c.segments)).select("path", "length", "modificationTime")
        )

    def detail(self) -> DataFrame:
        """``DESCRIBE DETAIL``: location, format, version, file count and size in bytes."""
        c = self.commit_info()
        files = self.files()
        return files.agg(
            F.count(F.lit(1)).alias("num_files"), F.coalesce(F.sum("length"), F.lit(0)).alias("size_in_bytes")
        ).select(
            F.lit(self.root).alias("location"), F.lit("parquet").alias("format"),
            F.lit(c.version).cast("bigint").alias("version"),
            F.col("num_files").cast("bigint"), F.col("size_in_bytes").cast("bigint"),
            F.lit(c.properties.get("comment")).cast("string").alias("description"),
        )

    def columns(self) -> DataFrame:
        """``DESCRIBE TABLE``: ``position``, ``column_name``, ``data_type`` and ``comment`` of each stored column."""
        fields = self.schema().fields
        return self.spark.createDataFrame(
            [(i, f.name, f.dataType.simpleString(), f.metadata.get("comment")) for i, f in enumerate(fields, 1)],
            "position INT, column_name STRING, data_type STRING, comment STRING")

    def optimize(self, target_file_bytes: int = 128 * 1024 * 1024, timestamp=None,
                 cluster_by: list[str] | None = None, force: bool = False) -> Commit:
        """``OPTIMIZE`` (optionally ``ZORDER BY``): the same rows in fewer, target-sized files.

        Only segments that hold a file under half the target size are
        rewritten, unless clustering or ``force`` asks for all. If that would
        not lower the number of files, the table is left as it is (no new
        version), so compaction is idempotent.
        """
        from lakeshore.operators import layout

        prev = self.commit_info()
        stored = (self.files().groupBy(F.regexp_extract("path", r"/(seg-[0-9a-f]+)/[^/]*$", 1).alias("seg"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("b"), F.min("length").alias("least"))).collect()
        whole = force or cluster_by is not None
        chosen = {r.seg: r for r in stored if whole or 2 * r.least < target_file_bytes}
        n_files = sum(r.n for r in chosen.values())
        wanted = max(1, math.ceil(sum(r.b for r in chosen.values()) / target_file_bytes))
        if not whole and n_files <= wanted:
            return prev
        old = [s for s in prev.segments if whole or _name(s) in chosen]
        rows = self._read_segments(prev.schema, old)
        if cluster_by:
            segs = self._write_segment(layout.zorder(rows, cluster_by, wanted))
        else:
            segs = [s for s in prev.segments if s not in old] + self._write_segment(rows, num_files=wanted)
        params = {"target_file_bytes": target_file_bytes}
        if cluster_by:
            params["zOrderBy"] = json.dumps(cluster_by)
        return self._commit(prev, "OPTIMIZE", prev.schema, segs, parameters=params, timestamp=timestamp,
                            metrics={"num_rows": prev.metrics.get("num_rows", 0),
                                     "num_removed_files": n_files})

    # ---- expiry ----------------------------------------------------------------------
    def expire(self, retain_hours: float = 168.0, now: dt.datetime | None = None,
               dry_run: bool = True, keep_versions: list[int] = ()) -> DataFrame:
        """``VACUUM``: segments of this table that no retained version needs.

        Retained versions are the latest one, those committed within
        ``retain_hours`` of ``now``, and ``keep_versions``; segments that a
        shallow clone refers to in any version stay, too. Returns one row per
        removable segment with its size. Without ``dry_run`` the segments
        written by this process are removed; others are only listed.
        """
        from lakeshore import paths

        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        cutoff = now - dt.timedelta(hours=retain_hours)
        log = self._log_df().select("version", "timestamp", "segments", "run_id")
        latest = log.agg(F.max("version")).collect()[0][0]
        retained = log.where(
            (F.col("timestamp") >= F.lit(cutoff)) | (F.col("version") == latest)
            | F.col("version").isin(list(keep_versions) or [-1])
        )
        needed = retained.select(F.explode("segments").alias("segment"))
        for name in paths.list_names(self.spark, f"{self.root}/_clones", "*.txt"):
            clone = VersionedTable(self.spark, paths.read_text(self.spark, f"{self.root}/_clones/{name}"))
            if clone.exists():
                needed = needed.union(clone._log_df().select(F.explode("segments")))
        written = log.select("run_id", F.explode("segments").alias("segment")).dropDuplicates(["segment"])
        own = written.where(F.col("segment").startswith(self.root + "/data/"))
        stale = own.join(needed, "segment", "left_anti")
        stale_rows = stale.collect()
        sizes = {}
        if stale_rows:
            files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                     .load([r.segment for r in stale_rows]).select(_segment_of_file().alias("seg"), "length"))
            sizes = {r.seg: r for r in files.groupBy("seg").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("b")).collect()}
        removed = set()
        if not dry_run:
            for r in stale_rows:
                if r.run_id == RUN_ID:
                    paths.remove_tree(self.spark, r.segment)
                    removed.add(r.segment)
        return self.spark.createDataFrame(
            [(r.segment, *((found.n, found.b) if (found := sizes.get(_name(r.segment))) else (None, None)), r.segment in removed)
             for r in stale_rows],
            "segment STRING, num_files BIGINT, size_in_bytes BIGINT, removed BOOLEAN",
        )

"""Table changes as DataFrame transforms: update, delete, merge and schema checks.

Each function maps the current rows (and a source) to the new rows; writing
them is the caller's business (see :mod:`lakeshore.operators.versions`).
Predicates are Columns or SQL expression strings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """A write whose columns do not fit the table."""


def as_column(expr) -> Column:
    """A Column from a Column, a SQL expression string, a bool, None (true) or a callable."""
    if callable(expr) and not isinstance(expr, Column):
        expr = expr()
    if expr is None:
        return F.lit(True)
    if isinstance(expr, bool):
        return F.lit(expr)
    return F.expr(expr) if isinstance(expr, str) else expr


def holds(expr: Column | str | None) -> Column:
    """True only where the predicate is true (NULL counts as not holding)."""
    return F.coalesce(as_column(expr), F.lit(False))


def update_rows(df: DataFrame, assignments: dict[str, Column | str], where: Column | str | None = None) -> DataFrame:
    """``UPDATE ... SET c = e WHERE p``: every expression sees the old values."""
    cond = holds(where)
    return df.select(*[
        F.when(cond, as_column(assignments[c])).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in assignments else F.col(c)
        for c in df.columns
    ])


def delete_rows(df: DataFrame, where: Column | str | None = None) -> DataFrame:
    """``DELETE ... WHERE p``: a row whose predicate is NULL stays."""
    return df.where(~holds(where))


def check_fits(df_schema: StructType, table_schema: StructType, allow_missing: bool = False) -> None:
    """Raise :class:`SchemaMismatch` unless the columns fit the table's by name and type."""
    table = {f.name: f.dataType for f in table_schema.fields}
    extra = [f.name for f in df_schema.fields if f.name not in table]
    if extra:
        raise SchemaMismatch(f"columns not in the table: {extra}")
    wrong = [f.name for f in df_schema.fields if f.dataType != table[f.name]]
    if wrong:
        raise SchemaMismatch(f"columns with other types than the table's: {wrong}")
    missing = [n for n in table if n not in {f.name for f in df_schema.fields}]
    if missing and not allow_missing:
        raise SchemaMismatch(f"columns missing from the write: {missing}")


def align_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order; absent ones become typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def widen(table_schema: StructType, df_schema: StructType) -> StructType:
    """Table schema with the new columns of ``df_schema`` appended at the end."""
    known = {f.name for f in table_schema.fields}
    out = StructType(list(table_schema.fields))
    for f in df_schema.fields:
        if f.name not in known:
            out = out.add(f.name, f.dataType, True, f.metadata)
    return out


# ---- merge ---------------------------------------------------------------------------

@dataclass
class WhenMatchedUpdate:
    """Matched rows where ``condition`` holds take ``set`` (None: every source column)."""
    condition: Column | str | None = None
    set: dict[str, Column | str] | None = None


@dataclass
class WhenMatchedDelete:
    """Matched rows where ``condition`` holds are removed."""
    condition: Column | str | None = None


@dataclass
class WhenNotMatchedInsert:
    """Unmatched source rows where ``condition`` holds are inserted (``values``: None means all columns)."""
    condition: Column | str | None = None
    values: dict[str, Column | str] | None = None


def _qualify(expr: Column | str | None) -> Column:
    """Conditions and values refer to ``t.<col>`` and ``s.<col>``."""
    return as_column(expr)


def merge_rows(target: DataFrame, source: DataFrame, keys: list[str], clauses: list,
               null_safe: bool = False) -> DataFrame:
    """Rows of ``target`` after merging ``source`` on ``keys`` with ordered clauses.

    The two sides meet in one full outer join with presence flags; for each
    row the first clause whose condition holds decides the action. Clause
    expressions name columns as ``t.col`` and ``s.col``. A target row
    matched by more than one source row is an error (checked by the caller
    with :func:`ambiguous_matches`). The output has the target's columns,
    plus any source-only columns when the schema is to be widened.
    """
    out_cols = list(target.columns) + [c for c in source.columns if c not in target.columns]
    t = target.select(*[F.col(c).alias(c) for c in target.columns], F.lit(True).alias("_t_present")).alias("t")
    s = source.select(*[F.col(c).alias(c) for c in source.columns], F.lit(True).alias("_s_present")).alias("s")
    if null_safe:
        cond = None
        for k in keys:
            part = F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}"))
            cond = part if cond is None else cond & part
    else:
        cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    matched = F.col("t._t_present").isNotNull() & F.col("s._s_present").isNotNull()
    target_only = F.col("t._t_present").isNotNull() & F.col("s._s_present").isNull()
    source_only = F.col("t._t_present").isNull() & F.col("s._s_present").isNotNull()

    # action codes: 0 keep target, 1..n clause index, -1 drop
    action = F.when(target_only, F.lit(0))
    for i, clause in enumerate(clauses, start=1):
        when = matched if not isinstance(clause, WhenNotMatchedInsert) else source_only
        action = action.when(when & holds(_qualify(clause.condition)), F.lit(i))
    action = action.when(matched, F.lit(0)).otherwise(F.lit(-1))
    joined = joined.withColumn("_action", action)

    def value_for(col: str) -> Column:
        tcol = F.col(f"t.{col}") if col in target.columns else F.lit(None)
        expr = F.when(F.col("_action") == 0, tcol)
        for i, clause in enumerate(clauses, start=1):
            if isinstance(clause, WhenMatchedDelete):
                continue
            mapping = clause.set if isinstance(clause, WhenMatchedUpdate) else clause.values
            if mapping is None:
                val = F.col(f"s.{col}") if col in source.columns else tcol
            elif col in mapping:
                val = _qualify(mapping[col])
            elif isinstance(clause, WhenMatchedUpdate):
                val = tcol
            else:
                val = F.lit(None)
            expr = expr.when(F.col("_action") == i, val)
        dtype = (target.schema[col] if col in target.columns else source.schema[col]).dataType
        return expr.cast(dtype).alias(col)

    deletes = [i for i, c in enumerate(clauses, start=1) if isinstance(c, WhenMatchedDelete)]
    kept = joined.where((F.col("_action") >= 0) & ~F.col("_action").isin(deletes or [-99]))
    return kept.select(*[value_for(c) for c in out_cols])


def ambiguous_matches(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Keys where a target row meets several source rows (a merge must refuse them)."""
    repeated = source.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    return repeated.join(target.select(*keys), keys, "left_semi")


def insert_new_rows(target: DataFrame, source: DataFrame, keys: list[str], null_safe: bool = False,
                    condition: Column | str | None = None, dedup_source: bool = True) -> DataFrame:
    """Insert-only merge: source rows (once per key) whose key is not in the target.

    An anti-join; the target is never rewritten, only the new rows are returned.
    Both steps deal the rows out by one struct of the keys, so the source is
    shuffled once, and only new rows are looked through for copies.
    """
    src = source.where(holds(condition)) if condition is not None else source
    key = F.struct(*keys)  # structs are equal when their fields are equal or both null
    src = src.withColumn("_key", key)
    known = target.select(key.alias("_key"))
    if not null_safe:
        known = known.where(" AND ".join(f"_key.`{k}` IS NOT NULL" for k in keys))
    new = src.join(known, "_key", "left_anti")
    return (new.dropDuplicates(["_key"]) if dedup_source else new).drop("_key")

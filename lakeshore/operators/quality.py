"""Data-quality rules (expectations) with warn, drop and fail actions.

A rule is a named predicate. A row passes only where the predicate is true;
NULL counts as a failure. Every rule is judged on every row before any row
is dropped, and all counts come from one aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.changes import as_column

WARN, DROP, FAIL = "warn", "drop", "fail"


class RuleViolation(RuntimeError):
    """A fail rule was broken; the update must write nothing."""


@dataclass(frozen=True)
class Rule:
    name: str
    condition: object  # Column, SQL string or a callable returning a Column
    action: str = WARN

    def passes(self) -> Column:
        return F.coalesce(as_column(self.condition), F.lit(False))


def rule_count_aggs(rules: list[Rule]) -> list[Column]:
    """Aggregate expressions: ``<name>__passed`` and ``<name>__failed`` per rule."""
    out = []
    for r in rules:
        ok = r.passes()
        out.append(F.count_if(ok).cast("bigint").alias(f"{r.name}__passed"))
        out.append(F.count_if(~ok).cast("bigint").alias(f"{r.name}__failed"))
    return out


def rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule, action, passed_records, failed_records (one pass over ``df``)."""
    wide = df.agg(*rule_count_aggs(rules))
    rows = F.array(*[
        F.struct(
            F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
            F.col(f"{r.name}__passed").alias("passed_records"),
            F.col(f"{r.name}__failed").alias("failed_records"),
        )
        for r in rules
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def check_fail_rules(df: DataFrame, rules: list[Rule]) -> None:
    """Raise :class:`RuleViolation` when any fail rule is broken by some row."""
    fail = [r for r in rules if r.action == FAIL]
    if not fail:
        return
    broken = df.agg(*[F.count_if(~r.passes()).alias(r.name) for r in fail]).collect()[0].asDict()
    bad = {k: v for k, v in broken.items() if v}
    if bad:
        raise RuleViolation(f"fail rules broken: {bad}")


def keep_passing(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows passing every drop rule (warn rules never remove rows)."""
    cond = F.lit(True)
    for r in rules:
        if r.action == DROP:
            cond = cond & r.passes()
    return df.where(cond)

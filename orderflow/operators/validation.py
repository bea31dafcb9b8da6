"""Constraint checks and the three ways a bad row can fail a write.

Errors are data: each rule is a boolean column, violations are rows, and a
writer decides before writing whether to reject one row, its group, or the
whole batch. Nothing relies on an exception thrown mid-job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.relational import any_match

Rule = tuple[str, Column]


class BatchRejected(RuntimeError):
    """Raised by an all-or-nothing writer when any row breaks a rule."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def first_violation(rules: Sequence[Rule]) -> Column:
    """Name of the first rule (in order) a row breaks, NULL if none.

    A rule whose test is NULL passes, as a ``CHECK`` constraint lets NULL pass.
    """
    expr = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def all_violations(rules: Sequence[Rule]) -> Column:
    """Array of the names of every rule a row breaks (empty if none)."""
    tagged = F.array(
        *[F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules]
    )
    return F.filter(tagged, lambda x: x.isNotNull())


def check_constraints(
    rows: DataFrame,
    rules: Sequence[Rule],
    id_cols: Sequence[str],
    unique_key: Sequence[str] | None = None,
    existing: DataFrame | None = None,
    key_rule: str = "duplicate key",
) -> DataFrame:
    """One row per (row id, broken rule).

    Row rules are column tests. ``unique_key`` adds a key rule: a key held by
    more than one row, or already held by ``existing``, breaks it.
    """
    checked = rows
    all_rules = list(rules)
    if unique_key:
        dup = rows.groupBy(*unique_key).agg(F.count(F.lit(1)).alias("_copies"))
        dup = dup.filter(F.col("_copies") > 1).select(*unique_key)
        taken = dup
        if existing is not None:
            taken = taken.unionByName(existing.select(*unique_key)).distinct()
        taken = taken.withColumn("_taken", F.lit(True))
        checked = checked.join(taken, list(unique_key), "left")
        all_rules.append((key_rule, F.col("_taken")))
    return checked.select(
        *id_cols, F.explode(all_violations(all_rules)).alias("rule")
    )


def reject_rows(rows: DataFrame, rules: Sequence[Rule], reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, bad); bad rows carry the first rule they break."""
    tagged = rows.withColumn(reason, first_violation(rules))
    good = tagged.filter(F.col(reason).isNull()).drop(reason)
    bad = tagged.filter(F.col(reason).isNotNull())
    return good, bad


def reject_groups(
    rows: DataFrame, violations: DataFrame, group: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """One bad row rejects only its group: return (rows of clean groups, failing groups)."""
    failing = violations.select(*group).distinct()
    return rows.join(failing, list(group), "left_anti"), failing


def reject_batch(rows: DataFrame, violations: DataFrame, message: str = "batch rejected") -> DataFrame:
    """One bad row rejects every row: raise before anything is written."""
    if any_match(violations):
        raise BatchRejected(message, violations)
    return rows

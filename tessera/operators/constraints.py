"""Staging rules (NOT NULL, text length, primary key) as data, checked in one pass.

Rules are checked two ways:

* ``enforce`` wraps columns in ``raise_error`` guards, so a DataFrame fails
  while it is computed (used by queries that return the rows directly);
* ``violation_report`` counts every rule's violations with one reading of
  the rows, used before publishing a write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



@dataclass(frozen=True)
class TableRules:
    table_name: str
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    def rule_names(self) -> list[str]:
        return ([f"not_null:{c}" for c in self.not_null]
                + [f"max_length:{c}" for c in self.max_length]
                + [f"unique:{c}" for c in self.unique])


class ConstraintViolation(RuntimeError):
    """A staged table breaks one of its rules; nothing was published."""


def guard(df: DataFrame, checks: list[tuple[F.Column, str]]) -> DataFrame:
    """Fail the job when any ``(condition, message)`` holds for a row of ``df``.

    The checks form a filter, so they run whichever columns a reader selects
    (a ``count()`` included).  ``spark_partition_id()`` makes the predicate
    nondeterministic, which keeps the optimizer from pushing it below joins
    and filters onto rows the query discards.
    """
    if not checks:
        return df
    barrier = F.spark_partition_id() >= 0
    ok = F.lit(True)
    for cond, message in checks:
        ok = ok & F.coalesce(F.when(cond & barrier, F.raise_error(F.lit(message))).cast("boolean"), F.lit(True))
    return df.where(ok)


def enforce(df: DataFrame, rules: TableRules) -> DataFrame:
    """Guard the NOT NULL and length rules; the job fails on the first bad row."""
    checks = [(F.col(c).isNull(), f"{rules.table_name}.{c} is null") for c in rules.not_null]
    checks += [(F.length(F.col(c)) > n, f"{rules.table_name}.{c} longer than {n} characters")
               for c, n in rules.max_length.items()]
    return guard(df, checks)


def enforce_unique(df: DataFrame, rules: TableRules) -> DataFrame:
    """Fail when a key value repeats.

    One shuffle of the rows by key: a windowed count per key feeds the guard.
    (Counting the key column in a separate subquery would instead recompute
    every join that produced the rows.)
    """
    for key in rules.unique:
        counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(key)))
        df = guard(counted, [(F.col("_key_rows") > 1, f"{rules.table_name}.{key} repeats")]).drop("_key_rows")
    return df


def violation_report(df: DataFrame, rules: TableRules) -> DataFrame:
    """``(table_name, rule, violations)`` for every rule, zero counts included.

    The rows are computed once.  With a key, rule counts are first taken per
    key value, where a repeated value shows, and then added up.
    """
    row_rules = ({f"not_null:{c}": F.col(c).isNull() for c in rules.not_null}
                 | {f"max_length:{c}": F.length(F.col(c)) > n for c, n in rules.max_length.items()})
    if len(rules.unique) > 1:
        raise ValueError("a table has at most one key")
    counted = df.select(*rules.unique, *[F.when(c, 1).otherwise(0).alias(name) for name, c in row_rules.items()])
    for key in rules.unique:
        counted = (counted.groupBy(key)
                   .agg(*[F.sum(F.col(f"`{name}`")).alias(name) for name in row_rules], F.count(F.lit(1)).alias("_rows"))
                   .withColumn(f"unique:{key}", F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), 1).otherwise(0)))
    names = rules.rule_names()
    totals = counted.agg(*[F.coalesce(F.sum(F.col(f"`{n}`")), F.lit(0)).cast("bigint").alias(n) for n in names])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(rules.table_name).alias("table_name"), F.lit(n).alias("rule"),
                 F.col(f"`{n}`").alias("violations")) for n in names])).alias("r")).select("r.*")


def check_or_raise(reports: list[DataFrame]) -> list[tuple[str, str, int]]:
    """Collect the (small) reports and raise ``ConstraintViolation`` if any count is positive."""
    combined = reports[0]
    for r in reports[1:]:
        combined = combined.unionByName(r)
    rows = [(x["table_name"], x["rule"], int(x["violations"])) for x in combined.collect()]
    bad = [r for r in rows if r[2] > 0]
    if bad:
        raise ConstraintViolation("staging rules broken: " + ", ".join(f"{t} {r} ({n})" for t, r, n in bad))
    return rows

"""Declarative data-quality checks.

A check returns its violations; it passes when there are none. NULLs never
fail value or range checks. Checks over a key pre-aggregate by value before
any anti join, so a hot value is collapsed map-side instead of landing in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column that is NULL (``column_name`` names it)."""
    flagged = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return df.select(*carry, F.explode(flagged).alias("column_name"))


def range_violations(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]],
                     carry: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column whose non-NULL value lies outside its
    inclusive bounds; ``value`` holds it as a whole number."""
    items = []
    for c, (lo, hi) in bounds.items():
        outside = F.lit(False)
        if lo is not None:
            outside = outside | (F.col(c) < lo)
        if hi is not None:
            outside = outside | (F.col(c) > hi)
        items.append(F.when(F.col(c).isNotNull() & outside,
                            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value"))))
    exploded = df.select(*carry, F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("v"))
    return exploded.select(*carry, "v.column_name", "v.value")


def _as_text(c: Column) -> Column:
    return c.cast("string")


def unaccepted_values(accepted: dict[str, Sequence[str]]) -> Column:
    """A row's (column_name, value) pairs whose non-NULL value, compared as exact text, is outside its column's list."""
    items = [
        F.when(F.col(c).isNotNull() & ~_as_text(F.col(c)).isin(list(values)),
               F.struct(F.lit(c).alias("column_name"), _as_text(F.col(c)).alias("value")))
        for c, values in accepted.items()
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def accepted_values_violations(df: DataFrame, accepted: dict[str, Sequence[str]]) -> DataFrame:
    """(column_name, value, n_records) for every non-NULL value outside its list;
    one scan, counted with a partial aggregate."""
    exploded = df.select(F.explode(unaccepted_values(accepted)).alias("v"))
    return exploded.groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n_records"))


def orphan_values(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """(value, rows) for non-NULL child values that equal no parent key."""
    counted = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(key).alias("value")).where(F.col("value").isNotNull()).distinct()
    return counted.join(keys, "value", "left_anti")


def duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keys occurring on more than one row, with ``n_rows``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def type_findings(df: DataFrame, declared: dict[str, str]) -> list[tuple[str, str | None, bool]]:
    """(column, found type, matches) for each declared column type."""
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [(c, found.get(c), found.get(c) == t) for c, t in declared.items()]


class QualityError(RuntimeError):
    """Raised when a quality report has failing tests and the run must stop."""


def assert_passed(report: DataFrame, name_col: str = "test_name", passed_col: str = "passed") -> None:
    """Stop the run when any test failed (the report is one small row per test)."""
    failed = [r[name_col] for r in report.where(~F.col(passed_col)).select(name_col).collect()]
    if failed:
        raise QualityError("quality tests failed: " + ", ".join(sorted(failed)))

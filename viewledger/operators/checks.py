"""Declarative data-quality checks.

A suite is a list of checks. `scan` evaluates all of them in one pass over a table, plus one
shuffle of the key for each uniqueness check, and reports each outcome as pass, warn or fail.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, WARN, FAIL = "pass", "warn", "fail"
OVERALL = "overall"


@dataclass(frozen=True)
class RowCheck:
    """A check that counts rows matching a Column or SQL condition. Null is treated as false.

    If both conditions are set, the value is the row count at the highest severity triggered.
    """

    name: str
    fail: Column | str = "false"
    warn: Column | str = "false"

    def conditions(self) -> tuple[Column, Column]:
        """Return the fail and warn conditions as Columns."""
        fail, warn = (
            F.expr(c) if isinstance(c, str) else c for c in (self.fail, self.warn)
        )
        return fail, warn

    def tally(self) -> Column:
        """Return this check's aggregate expression for `scan`."""
        return tally(self.name, *map(F.count_if, self.conditions()))


@dataclass(frozen=True)
class MetricCheck:
    """A check that applies fail and warn predicates to an aggregate metric."""

    name: str
    metric: Column
    fail: Callable[[Column], Column]
    warn: Callable[[Column], Column] | None = None

    def outcome(self, value: Column) -> Column:
        """Return the outcome for a metric value."""
        return check_outcome(self.fail(value), self.warn(value) if self.warn else None)

    def tally(self) -> Column:
        """Return this check's aggregate expression for `scan`."""
        outcome = self.outcome(self.metric)
        failing, warning = (
            (outcome == severity).cast("bigint") for severity in (FAIL, WARN)
        )
        return tally(self.name, failing, warning, self.metric)


@dataclass(frozen=True)
class UniqueCheck:
    """A check that counts a column's duplicated non-null values and fails if there are any."""

    name: str
    column: str

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Return this check's result row for `scan`."""
        counts = df.filter(F.isnotnull(self.column)).groupBy(self.column).count()
        return evaluate(counts, [RowCheck(self.name, fail="count > 1").tally()])


Check = RowCheck | MetricCheck | UniqueCheck


def check_outcome(
    fail_condition: Column, warn_condition: Column | None = None
) -> Column:
    """Map the conditions to pass, warn or fail. Fail takes precedence over warn."""
    outcome = F.when(fail_condition, FAIL)
    return (
        outcome if warn_condition is None else outcome.when(warn_condition, WARN)
    ).otherwise(PASS)


def aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate `df` once and return one row per struct in `aggregates`, even if `df` is empty."""
    return df.agg(F.array(*aggregates).alias("results")).select(F.inline("results"))


def tally(
    name: str, failing: Column, warning: Column, metric: Column | None = None
) -> Column:
    """Build a struct of a check's name, violation counts per severity and optional metric."""
    return F.struct(
        F.lit(name).alias("check_name"),
        failing.alias("failing"),
        warning.alias("warning"),
        F.lit(metric).alias("metric"),
    )


def evaluate(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Return `check_name`, `value` and `outcome` for each `tally` struct, in one aggregation."""
    has_failures = F.col("failing") > 0
    has_warnings = F.col("warning") > 0
    value = F.coalesce("metric", F.when(has_failures, F.col("failing")), "warning")
    counts = aggregate_to_rows(df, aggregates)
    return counts.select(
        "check_name",
        value.alias("value"),
        check_outcome(has_failures, has_warnings).alias("outcome"),
    )


def scan(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one row for each: `check_name`, `value` and `outcome`."""
    aggregates = [
        check.tally() for check in checks if not isinstance(check, UniqueCheck)
    ]
    results = [evaluate(df, aggregates)] if aggregates else []
    results += [
        check.evaluate(df) for check in checks if isinstance(check, UniqueCheck)
    ]
    return reduce(DataFrame.unionByName, results)


def failed_rows(df: DataFrame, checks: Sequence[RowCheck], *columns: str) -> DataFrame:
    """Return `columns`, `check_name` and `severity` for each row and each check it violates."""
    conditions = {check.name: check.conditions() for check in checks}
    outcomes = [
        F.struct(
            F.lit(name).alias("check_name"),
            check_outcome(*predicates).alias("severity"),
        )
        for name, predicates in conditions.items()
    ]
    any_violated = reduce(or_, chain.from_iterable(conditions.values()))
    results = df.filter(any_violated).select(*columns, F.inline(F.array(*outcomes)))
    return results.filter(F.col("severity") != PASS)


def with_overall_outcome(report: DataFrame) -> DataFrame:
    """Append a summary row with the number of non-passing checks and the worst outcome."""
    outcome = F.col("outcome")
    overall = F.struct(
        F.lit("all").alias("table_name"),
        F.lit(OVERALL).alias("check_name"),
        F.count_if(outcome != PASS).alias("value"),
        check_outcome(F.bool_or(outcome == FAIL), F.bool_or(outcome == WARN)).alias(
            "outcome"
        ),
    )
    # The list has one entry per check. A union with the overall row would scan the tables twice.
    checks = F.collect_list(F.struct("table_name", "check_name", "value", "outcome"))
    return report.agg(F.array_append(checks, overall).alias("rows")).select(
        F.inline("rows")
    )

"""User-defined data-quality checks, configured in a rules table.

A rule specifies a table, a column, a check type, and warn and fail thresholds for the violation
count. A rule that cannot be run gets the outcome 'error' and does not affect the other rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from viewledger.operators.checks import aggregate_to_rows, check_outcome

MISSING = "missing"
DUPLICATE = "duplicate"

# Batch size for fetching rules. Each batch is evaluated in one scan per table.
RULES_PER_SCAN = 500


@dataclass(frozen=True)
class BoundCheckType:
    """A check type that compares values of a given column type with the rule's bound."""

    column_type: str
    violated: Callable[[Column, int], Column]


BOUND_CHECK_TYPES = {
    "below": BoundCheckType("bigint", lambda value, bound: value < bound),
    "above": BoundCheckType("bigint", lambda value, bound: value > bound),
    "shorter": BoundCheckType("string", lambda value, bound: F.length(value) < bound),
    "longer": BoundCheckType("string", lambda value, bound: F.length(value) > bound),
}

_MEASURE_SCHEMA = (
    "struct<table_name:string,column_name:string,kind:string,bound:bigint>"
)


def run_configured_checks(
    rules: DataFrame,
    tables: Mapping[str, DataFrame],
    rules_per_scan: int = RULES_PER_SCAN,
) -> DataFrame:
    """Return one row per rule: `check_id`, the violation count as `value`, and `outcome`.

    Rules that differ only in their warn and fail thresholds share one measurement.
    """
    bound = F.when(F.col("kind").isin(*BOUND_CHECK_TYPES), F.col("bound")).alias(
        "bound"
    )
    keyed_rules = rules.withColumn(
        "measure", F.struct("table_name", "column_name", "kind", bound)
    )
    measures = keyed_rules.select("measure.*").distinct().toLocalIterator()
    count_dfs = [
        keyed_rules.select("measure", F.lit(None).cast("bigint").alias("value")).limit(
            0
        )
    ]
    while batch := list(islice(measures, rules_per_scan)):
        for name, table in tables.items():
            count_dfs += _compute_measures(
                table, [m for m in batch if m.table_name == name]
            )

    value = F.col("value")
    outcome = F.when(value.isNull(), "error").otherwise(
        check_outcome(value > F.col("fail_above"), value > F.col("warn_above"))
    )
    results = keyed_rules.join(
        reduce(DataFrame.unionByName, count_dfs), "measure", "left"
    )
    return results.select("check_id", "value", outcome.alias("outcome"))


def _compute_measures(table: DataFrame, measures: Sequence[Row]) -> Iterator[DataFrame]:
    """Yield DataFrames of `measure` and `value` for the measures valid for the table's schema."""
    column_types = dict(table.dtypes)
    resolved_measures = [
        measure for measure in measures if measure.column_name in column_types
    ]
    counts = [
        _result_struct(measure, F.count_if(condition))
        for measure in resolved_measures
        if (
            condition := _violation_condition(
                measure, column_types[measure.column_name]
            )
        )
        is not None
    ]
    if counts:
        yield aggregate_to_rows(table, counts)
    if duplicate_measures := [
        measure for measure in resolved_measures if measure.kind == DUPLICATE
    ]:
        yield _count_duplicates(table, duplicate_measures)


def _violation_condition(measure: Row, column_type: str) -> Column | None:
    if measure.kind == MISSING:
        return F.isnull(measure.column_name)
    check_type = BOUND_CHECK_TYPES.get(measure.kind)
    if (
        check_type
        and check_type.column_type == column_type
        and measure.bound is not None
    ):
        return check_type.violated(F.col(measure.column_name), measure.bound)
    return None


def _count_duplicates(table: DataFrame, measures: Sequence[Row]) -> DataFrame:
    """Count duplicated values per column, unpivoting to share one scan and one shuffle."""
    values = F.array(
        *(F.col(measure.column_name).cast("string") for measure in measures)
    )
    unpivoted = table.select(F.posexplode(values).alias("index", "text")).filter(
        F.isnotnull("text")
    )
    duplicates = unpivoted.groupBy("index", "text").count().filter(F.col("count") > 1)
    return aggregate_to_rows(
        duplicates,
        [
            _result_struct(m, F.count_if(F.col("index") == index))
            for index, m in enumerate(measures)
        ],
    )


def _result_struct(measure: Row, value: Column) -> Column:
    key = F.struct(*map(F.lit, measure)).cast(_MEASURE_SCHEMA)
    return F.struct(key.alias("measure"), value.alias("value"))

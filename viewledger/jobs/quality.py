"""Job that runs the data quality checks and persists the report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.checks import FAIL, OVERALL
from viewledger.operators.quality import run_warehouse_checks
from viewledger.sources.tables import Table


class ScanFailed(Exception):
    """At least one quality check failed."""


def scan(
    core_df: DataFrame, staging_df: DataFrame, report_table: Table, now: datetime
) -> DataFrame:
    """Run all quality checks, write the results to `report_table` and return them."""
    return report_table.replace(run_warehouse_checks(core_df, staging_df, now))


def require_passed(report_df: DataFrame) -> None:
    """Raise `ScanFailed` listing the failed checks, if any. Warnings are not failures."""
    failed_checks = report_df.filter(
        (F.col("outcome") == FAIL) & (F.col("check_name") != OVERALL)
    ).collect()
    if failed_checks:
        raise ScanFailed(
            ", ".join(
                f"{c.table_name}.{c.check_name} ({c.value})" for c in failed_checks
            )
        )

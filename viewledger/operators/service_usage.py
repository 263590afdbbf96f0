"""Quota usage and error reports for video API calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.aggregates import total
from viewledger.functions.json_text import parse_document
from viewledger.operators.responses import SEARCH_ENDPOINT, STATUS_OK
from viewledger.operators.rows import with_column_evaluated_once
from viewledger.operators.skew import find_hot_keys, lookup_join
from viewledger.schemas import ERROR_BODY
from viewledger.sources.scratch import checkpointed

# API cost per attempt and the daily limit, in quota units.
SEARCH_UNITS = 100
OTHER_UNITS = 1
DAILY_QUOTA = 10_000


def attempt_cost() -> Column:
    """Return the quota units charged for an attempt, whether or not it succeeded."""
    return F.when(F.col("endpoint") == SEARCH_ENDPOINT, SEARCH_UNITS).otherwise(
        OTHER_UNITS
    )


def daily_run_costs(responses: DataFrame) -> DataFrame:
    """Aggregate `attempts`, `units` and `failed_units` per run and `fetch_date`."""
    attempts = responses.select(
        "response_id",
        "run_id",
        F.to_date("fetched_at").alias("fetch_date"),
        attempt_cost().alias("units"),
        F.col("status").eqNullSafe(STATUS_OK).alias("succeeded"),
    ).distinct()
    return attempts.groupBy("run_id", "fetch_date").agg(
        F.count("*").alias("attempts"),
        F.sum("units").alias("units"),
        total(F.when(~F.col("succeeded"), F.col("units"))).alias("failed_units"),
    )


def quota_usage(
    responses: DataFrame, runs: DataFrame, quota: int = DAILY_QUOTA
) -> DataFrame:
    """Aggregate usage per day and channel, with the daily total and number of quotas needed."""
    run_costs = daily_run_costs(responses).join(runs, "run_id", "left")
    usage = checkpointed(
        run_costs.groupBy("fetch_date", "channel_handle").agg(
            *(F.sum(name).alias(name) for name in ("attempts", "units", "failed_units"))
        )
    )
    # One row per calendar day. A window would put all of a day's channels into one task.
    daily_totals = usage.groupBy("fetch_date").agg(
        F.sum("units").alias("day_units"),
        F.ceil(F.sum("units") / quota).alias("quotas_needed"),
    )
    return usage.join(F.broadcast(daily_totals), "fetch_date")


def error_summary(responses: DataFrame) -> DataFrame:
    """Count unusable responses by endpoint, status and message, and those `recovered` on retry."""
    call_keys = ["run_id", "endpoint", "request_key", "page_no"]
    parsed = with_column_evaluated_once(
        responses, "body", parse_document(F.col("body"), ERROR_BODY)
    )
    attempts = checkpointed(
        parsed.select(
            *call_keys,
            "response_id",
            "fetched_at",
            "status",
            "body.error.message",
            (F.col("status").eqNullSafe(STATUS_OK) & F.isnotnull("body")).alias(
                "usable"
            ),
        )
    )
    failed_attempts = attempts.filter(~F.col("usable"))
    successful_calls = (
        attempts.filter("usable")
        .groupBy(*call_keys)
        .agg(F.max("response_id").alias("answer_id"))
    )
    failures = lookup_join(
        failed_attempts.distinct(),
        successful_calls,
        find_hot_keys(failed_attempts, call_keys),
        spread_by="response_id",
    )
    return failures.groupBy("endpoint", "status", "message").agg(
        F.count("*").alias("failures"),
        F.count_distinct("run_id").alias("runs"),
        F.count_if(F.col("answer_id") > F.col("response_id")).alias("recovered"),
        F.max("fetched_at").alias("last_seen_at"),
    )

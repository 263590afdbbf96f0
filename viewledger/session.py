"""SparkSession setup for the CLI, and helpers for running actions on any session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints from iterative jobs once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cache generated code so it isn't recompiled for each batch or job.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each Column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session from `SETTINGS` and `overrides`. Resource sizing is left to spark-submit."""
    builder = SparkSession.builder.appName("viewledger")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so straggler tasks don't leave cores idle.

    Wait for all actions to finish, then return their results or raise the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

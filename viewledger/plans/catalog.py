"""Discovery of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewledger.plans import (
    enrichment,
    extraction,
    extracts,
    learning,
    loading,
    quality,
    reporting,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    extraction,
    extracts,
    loading,
    enrichment,
    reporting,
    quality,
    streams,
    learning,
)


def named_queries() -> dict[str, Query]:
    """Return the queries that require only a data directory, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
        and not name.startswith("_")
        and query is not extraction.fetch_live_api
    }

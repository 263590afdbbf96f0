"""Resolution of each video API call to a single result from the landed responses.

A call may be retried, and its responses may be delivered more than once. A response is usable if
its status is 200 and its body is one complete JSON object. The usable response with the highest
`response_id` is the call's result; if there is none, the call failed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewledger.functions.json_text import parse_document
from viewledger.operators.rows import with_column_evaluated_once
from viewledger.operators.skew import broadcast_if_small

# API endpoints, in the order an extraction calls them.
SEARCH_ENDPOINT = "search"
CHANNELS_ENDPOINT = "channels"
PLAYLIST_ITEMS_ENDPOINT = "playlistItems"
VIDEOS_ENDPOINT = "videos"

STATUS_OK = 200
CALL_KEYS = ("run_id", "request_key")


def parse_usable_body(schema: StructType) -> Column:
    """Parse the response body with `schema`, returning null for unusable responses."""
    return F.when(F.col("status") == STATUS_OK, parse_document(F.col("body"), schema))


def filter_by_runs(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter responses to `runs` to avoid parsing the rest. Eagerly scans `runs`.

    The run ID range is pushed down to the scan, which skips row groups from other days.
    """
    min_run_id, max_run_id = runs.agg(F.min("run_id"), F.max("run_id")).first()
    pruned = responses.filter(F.col("run_id").between(min_run_id, max_run_id))
    return pruned.join(broadcast_if_small(runs.select("run_id")), "run_id", "left_semi")


def get_call_results(
    responses: DataFrame,
    endpoint: str,
    schema: StructType,
    call_keys: Sequence[str] = CALL_KEYS,
) -> DataFrame:
    """Return one row per call to `endpoint`, identified by `call_keys`.

    `response_id`, `fetched_at` and the parsed `body` come from the latest usable response, and
    are null if the call failed. `last_response_id` identifies the last attempt.
    """
    parsed = with_column_evaluated_once(
        responses.filter(F.col("endpoint") == endpoint),
        "body",
        parse_usable_body(schema),
    )
    usable_id = F.when(F.isnotnull("body"), F.col("response_id"))
    results = parsed.groupBy(*call_keys).agg(
        F.max_by(F.struct("response_id", "fetched_at", "body"), usable_id).alias(
            "answer"
        ),
        F.max("response_id").alias("last_response_id"),
    )
    return results.select(*call_keys, "answer.*", "last_response_id")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)

"""Helpers for building small test inputs. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.sources.inputs import INPUT_SCHEMAS, input_path

NOW = datetime(2024, 8, 2, 12)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=repr)


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return dict(df.select(key_col, value_col).collect())


def video(video_id: str, **overrides) -> dict:
    """Build a valid staging or core row."""
    return {
        "video_id": video_id,
        "channel_handle": "Channel",
        "title": "A title",
        "published_at": NOW - 2 * DAY,
        "duration": "PT4M13S",
        "view_count": 1000,
        "like_count": 10,
        "comment_count": 1,
        "created_at": NOW - DAY,
        "loaded_at": NOW - HOUR,
        **overrides,
    }


def raw(video_id: str | None, **overrides) -> dict:
    """Build the raw fields of a valid extracted record."""
    return {
        "id": video_id,
        "title": "A title",
        "published_at": "2024-07-30T10:00:00Z",
        "duration": "PT4M13S",
        "views": "1000",
        "likes": "10",
        "comments": "1",
        **overrides,
    }


def record(record_id: int, video_id: str | None, **overrides) -> dict:
    """Build a valid video_records row. Higher IDs get later extraction and landing times."""
    extracted_at = NOW - 5 * DAY + record_id * HOUR
    return {
        "record_id": record_id,
        "extract_id": record_id,
        "channel_handle": "Channel",
        "extracted_at": extracted_at,
        "landed_at": extracted_at,
        "item_no": 1,
        **raw(video_id),
        **overrides,
    }


def make_extract_file(file_id: int, content: object, **overrides) -> dict:
    """Build an extract_files row. Higher IDs get later modification times."""
    return {
        "file_id": file_id,
        "file_name": f"extract_{file_id}.json",
        "modified_at": NOW - DAY + file_id * HOUR,
        "content": (
            content if isinstance(content, str) else json.dumps(content, indent=2)
        ),
        **overrides,
    }


def envelope(*videos: dict, handle: str = "Channel") -> dict:
    return {
        "channel_handle": handle,
        "extraction_date": NOW.isoformat(),
        "total_videos": len(videos),
        "videos": list(videos),
    }


def item(video_id: str, **overrides) -> dict:
    """Build a complete item for a `videos` API response."""
    return {
        "id": video_id,
        "snippet": {
            "title": f"About {video_id}",
            "publishedAt": "2024-07-30T10:00:00Z",
        },
        "contentDetails": {"duration": "PT1H2M10S"},
        "statistics": {"viewCount": "1000", "likeCount": "100", "commentCount": "10"},
        **overrides,
    }


def make_playlist_page(
    video_ids: Iterable[str | None], next_token: str | None = None
) -> dict:
    """Build the response body for a playlist page."""
    return {
        "items": [{"contentDetails": {"videoId": video_id}} for video_id in video_ids],
        "nextPageToken": next_token,
    }


def make_response(
    response_id: int, endpoint: str, key: str | None, body: object, **overrides
) -> dict:
    """Build an api_responses row, with status 503 if `body` is None. Higher IDs are fetched later."""
    return {
        "response_id": response_id,
        "run_id": 1,
        "endpoint": endpoint,
        "request_key": key,
        "page_no": 1,
        "fetched_at": NOW + response_id * MICROSECOND,
        "status": 503 if body is None else 200,
        "body": body if isinstance(body, str | None) else json.dumps(body),
        **overrides,
    }


def make_search_result(channel_id: str) -> dict:
    """Build the response body for a search that matches a channel."""
    return {"items": [{"id": {"channelId": channel_id}}]}


def make_channel_details(playlist_id: str) -> dict:
    """Build the response body for a channel details request."""
    return {
        "items": [{"contentDetails": {"relatedPlaylists": {"uploads": playlist_id}}}]
    }


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite each file so that reading it fails, and assert that `files` is not empty."""
    assert [file.write_text("spoiled for the test") for file in files]

"""Explicit schemas for every table and JSON document. Schema inference is never used.

Timestamps are timezone-naive and represent UTC, so results don't depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
ANY_JSON = VariantType()
PERCENT = DecimalType(5, 2)
FRACTION = DecimalType(5, 4)
WIDE_INTEGER = DecimalType(38, 0)
THRESHOLD = DecimalType(20, 1)


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by `fields`, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Video API response bodies, by endpoint.

SEARCH_BODY = struct(items=ArrayType(struct(id=struct(channelId=TEXT))))
CHANNELS_BODY = struct(
    items=ArrayType(
        struct(contentDetails=struct(relatedPlaylists=struct(uploads=TEXT)))
    )
)
PLAYLIST_BODY = struct(
    items=ArrayType(struct(contentDetails=struct(videoId=TEXT))), nextPageToken=TEXT
)
VIDEOS_BODY = struct(
    items=ArrayType(
        struct(
            id=TEXT, snippet=TEXT, contentDetails=struct(duration=TEXT), statistics=TEXT
        )
    )
)
SNIPPET = struct(
    title=TEXT,
    publishedAt=TEXT,
    channelId=TEXT,
    description=TEXT,
    tags=ArrayType(TEXT),
    categoryId=TEXT,
)
STATISTICS = struct(viewCount=TEXT, likeCount=TEXT, commentCount=TEXT)
VIDEO_IDS_BODY = struct(items=ArrayType(struct(id=TEXT)))
ERROR_BODY = struct(error=struct(message=TEXT))

# Extracts. The video ID and the three counts each have two possible field names.

RAW_RECORD = struct(
    id=TEXT,
    video_id=TEXT,
    title=TEXT,
    published_at=TEXT,
    duration=TEXT,
    views=TEXT,
    view_count=TEXT,
    likes=TEXT,
    like_count=TEXT,
    comments=TEXT,
    comment_count=TEXT,
)
EXTRACTED_RECORD = struct(
    RAW_RECORD, duration_readable=TEXT, snippet=ANY_JSON, statistics=ANY_JSON
)
LANDED_RECORD = struct(
    RAW_RECORD, snippet=struct(description=TEXT, tags=ArrayType(TEXT), category_id=TEXT)
)


def envelope(
    record_schema: StructType, total_videos_type: DataType = INT
) -> StructType:
    """Build the schema of the JSON envelope that wraps the records of one extraction."""
    return struct(
        channel_handle=TEXT,
        extraction_date=TEXT,
        total_videos=total_videos_type,
        videos=ArrayType(record_schema),
    )


# Input tables.

EXTRACT_RUNS = struct(run_id=BIGINT, channel_handle=TEXT, started_at=TIMESTAMP)
API_RESPONSES = struct(
    response_id=BIGINT,
    run_id=BIGINT,
    endpoint=TEXT,
    request_key=TEXT,
    page_no=INT,
    page_token=TEXT,
    fetched_at=TIMESTAMP,
    status=INT,
    body=TEXT,
)
EXTRACT_FILES = struct(
    file_id=BIGINT, file_name=TEXT, modified_at=TIMESTAMP, content=TEXT
)
VIDEO_RECORDS = struct(
    struct(
        record_id=BIGINT,
        extract_id=BIGINT,
        channel_handle=TEXT,
        extracted_at=TIMESTAMP,
        landed_at=TIMESTAMP,
        item_no=INT,
    ),
    LANDED_RECORD,
)
STAGING_VIDEOS = struct(
    video_id=TEXT,
    channel_handle=TEXT,
    title=TEXT,
    published_at=TIMESTAMP,
    duration=TEXT,
    view_count=BIGINT,
    like_count=BIGINT,
    comment_count=BIGINT,
)
CORE_VIDEOS = struct(STAGING_VIDEOS, created_at=TIMESTAMP, loaded_at=TIMESTAMP)
TITLE_RULES = struct(
    rule_id=BIGINT, priority=INT, label=TEXT, keyword=TEXT, whole_title=BOOLEAN
)
CHECK_RULES = struct(
    check_id=BIGINT,
    table_name=TEXT,
    column_name=TEXT,
    kind=TEXT,
    bound=BIGINT,
    warn_above=BIGINT,
    fail_above=BIGINT,
)

# Output tables.

FETCHED_RESPONSES = struct(API_RESPONSES, call_no=INT)
ENRICHED_VIDEOS = struct(
    STAGING_VIDEOS,
    duration_seconds=INT,
    content_category=TEXT,
    performance_score=PERCENT,
    engagement_rate=PERCENT,
    is_trending=BOOLEAN,
    video_length_category=TEXT,
    like_ratio=FRACTION,
    loaded_at=TIMESTAMP,
)
AUDITED_VIDEOS = struct(
    STAGING_VIDEOS,
    engagement_fraction=FRACTION,
    days_since_published=INT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
QUALITY_REPORT = struct(table_name=TEXT, check_name=TEXT, value=BIGINT, outcome=TEXT)

STAGING_COLUMNS = tuple(STAGING_VIDEOS.names)
COUNT_COLUMNS = ("view_count", "like_count", "comment_count")
VIDEO_ID_LENGTH = 11

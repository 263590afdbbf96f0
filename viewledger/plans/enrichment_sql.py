"""DuckDB reference SQL for the enrichment queries."""

from viewledger.plans.common_sql import (
    ENRICHED_COLUMNS,
    NOW,
    RECENT_PREDICATE,
    enriched_sql,
    format_duration_sql,
    recent_threshold,
    threshold,
)

_ENRICHED_STAGING = enriched_sql("staging_videos")

ENRICH_VIDEOS = (
    f"SELECT {ENRICHED_COLUMNS}, {NOW} AS loaded_at FROM {_ENRICHED_STAGING}"
)

VIDEO_DURATIONS = f"""
SELECT video_id, duration, duration_seconds, {format_duration_sql("duration")} AS duration_readable,
       video_length_category
FROM {_ENRICHED_STAGING}"""

VIDEO_CONTENT_CATEGORY = (
    f"SELECT video_id, title, content_category FROM {_ENRICHED_STAGING}"
)

VIDEO_ENGAGEMENT_SCORES = f"""
SELECT video_id, performance_score, engagement_rate, like_ratio FROM {_ENRICHED_STAGING}"""

CATEGORIZE_BY_RULE_TABLE = """
SELECT video_id,
       coalesce(first(label ORDER BY priority NULLS LAST, rule_id), 'Entertainment') AS label,
       first(rule_id ORDER BY priority NULLS LAST, rule_id) AS rule_id,
       count(rule_id)::INT AS matching_rules
FROM staging_videos
LEFT JOIN title_rules ON keyword <> '' AND if(
    whole_title, upper(title) = upper(keyword), contains(upper(title), upper(keyword)))
GROUP BY video_id"""

TRENDING_THRESHOLD = f"""
SELECT count(view_count) AS window_videos, {recent_threshold("staging_videos")} AS view_threshold
FROM staging_videos WHERE {RECENT_PREDICATE}"""

TRENDING_FLAGS = f"SELECT video_id, view_count, is_trending FROM {_ENRICHED_STAGING}"

CHANNEL_TRENDING_FLAGS = f"""
SELECT video_id, channel_handle, view_threshold,
       coalesce(view_count >= view_threshold, false) AS is_trending
FROM staging_videos
LEFT JOIN {threshold(f"(FROM staging_videos WHERE {RECENT_PREDICATE})", by="channel_handle")}
    ON grp IS NOT DISTINCT FROM channel_handle"""

TRENDING_THRESHOLD_BACKFILL = f"""
WITH days AS (SELECT DATE '2024-01-01' + i::INT AS as_of_date FROM range(215) t(i)),
known AS (
    FROM days JOIN staging_videos
    ON published_at <= as_of_date + INTERVAL 12 HOUR AND view_count IS NOT NULL
),
in_window AS (FROM known WHERE published_at > as_of_date - INTERVAL 30 DAY)
SELECT d.as_of_date,
       (SELECT count(*) FROM in_window w WHERE w.as_of_date = d.as_of_date) AS window_videos,
       view_threshold,
       (SELECT count(*) FROM known k
        WHERE k.as_of_date = d.as_of_date AND view_count >= view_threshold) AS trending_videos
FROM days d LEFT JOIN {threshold("in_window", by="as_of_date")} ON grp = d.as_of_date"""

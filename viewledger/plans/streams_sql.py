"""SQL equivalents of the streaming output tables after all input has been processed."""

from viewledger.plans.common_sql import (
    MEAN_ENGAGEMENT,
    RECORDS_CTES,
    enriched_sql,
    recent_threshold,
)

STREAM_LATEST_COUNTS = f"""
WITH {RECORDS_CTES}
SELECT video_id, channel_handle, title, view_count, like_count, comment_count,
       first_seen_at, extracted_at AS last_seen_at, peak_views
FROM latest
JOIN (SELECT video_id, min(extracted_at) AS first_seen_at, max(view_count) AS peak_views
      FROM accepted GROUP BY 1) USING (video_id)"""

STREAM_CATEGORY_DASHBOARD = f"""
WITH {RECORDS_CTES}
SELECT content_category, count(*) AS videos, sum(view_count)::BIGINT AS total_views,
       {MEAN_ENGAGEMENT}
FROM {enriched_sql("latest")} GROUP BY 1"""

STREAM_INGEST_MONITOR = f"""
WITH {RECORDS_CTES}
SELECT date_trunc('hour', extracted_at) AS window_start, sum(copies)::BIGINT AS deliveries,
       count(*) AS records, count(reject_reason) AS rejected,
       count(*) FILTER (landed_at > extracted_at + INTERVAL 1 HOUR) AS late_records,
       floor(max(epoch_us(landed_at) - epoch_us(extracted_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM records
JOIN (SELECT record_id, count(*) AS copies FROM video_records GROUP BY 1) USING (record_id)
GROUP BY 1"""

STREAM_TRENDING_ALERTS = f"""
WITH {RECORDS_CTES}
SELECT video_id, record_id, a.channel_handle, extracted_at AS reached_at, a.view_count,
       view_threshold
FROM (SELECT *, {recent_threshold("staging_videos")} AS view_threshold FROM accepted) a
LEFT JOIN staging_videos s USING (video_id)
WHERE a.view_count >= view_threshold AND (s.view_count >= view_threshold) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY extracted_at, record_id) = 1"""

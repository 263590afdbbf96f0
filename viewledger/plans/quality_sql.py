"""SQL implementations of the data quality queries."""

from viewledger.plans.common_sql import NOW, RECORDS_CTES

_ROW_RULES = {
    "missing_id": "video_id IS NULL",
    "missing_title": "title IS NULL",
    "missing_published": "published_at IS NULL",
    "missing_views": "view_count IS NULL",
    "negative_views": "view_count < 0",
    "negative_likes": "like_count < 0",
    "negative_comments": "comment_count < 0",
    "id_length": "length(video_id) <> 11",
    "id_pattern": "NOT regexp_full_match(video_id, '[A-Za-z0-9_-]{11}')",
    "empty_title": "length(title) = 0",
    "long_title": "length(title) > 200",
    "future_date": f"published_at > {NOW}",
    "early_date": "published_at < TIMESTAMP '2005-01-01'",
    "freshness": f"loaded_at < {NOW} - INTERVAL 1 DAY",
    "likes_over_views": "like_count > view_count",
    "duration_format": "NOT regexp_full_match(duration, 'PT([0-9]+H)?([0-9]+M)?([0-9]+S)?')",
}
_WARNING_CONDITIONS = {
    "long_title": "true",
    "likes_over_views": "true",
    "freshness": f"loaded_at >= {NOW} - INTERVAL 2 DAY",
}

QUALITY_FAILED_ROWS = " UNION ALL ".join(f"""SELECT video_id, '{name}' AS check_name,
               if({_WARNING_CONDITIONS.get(name, "false")}, 'warn', 'fail') AS severity
        FROM core_videos WHERE {condition}""" for name, condition in _ROW_RULES.items())

QUALITY_SCAN_JOB = f"""
WITH failed_rows AS ({QUALITY_FAILED_ROWS}),
checks(table_name, check_name, value, outcome) AS (
    SELECT 'core', check_name,
           coalesce(nullif(count(*) FILTER (severity = 'fail'), 0), count(severity)),
           coalesce(min(severity), 'pass')
    FROM unnest({[*_ROW_RULES, "views_integer", "likes_integer", "comments_integer"]}) t(check_name)
    LEFT JOIN failed_rows USING (check_name) GROUP BY check_name
    UNION ALL
    SELECT 'core', 'row_count', count(*) AS n, if(n = 0, 'fail', if(n < 10, 'warn', 'pass'))
    FROM core_videos
    UNION ALL
    SELECT 'core', 'duplicate_id', count(*) AS n, if(n > 0, 'fail', 'pass')
    FROM (SELECT video_id FROM core_videos GROUP BY 1 HAVING count(video_id) > 1)
    UNION ALL
    SELECT 'staging', 'row_count', count(*) AS n, if(n = 0, 'fail', 'pass') FROM staging_videos
    UNION ALL
    SELECT 'staging', 'missing_id', count(*) AS n, if(n > 0, 'fail', 'pass')
    FROM staging_videos WHERE video_id IS NULL
    UNION ALL
    SELECT 'staging', 'duplicate_id', count(*) AS n, if(n > 0, 'fail', 'pass')
    FROM (SELECT video_id FROM staging_videos GROUP BY 1 HAVING count(video_id) > 1)
    UNION ALL
    SELECT 'staging', 'missing_views', count(*) AS n, if(n > 0, 'fail', 'pass')
    FROM staging_videos WHERE view_count IS NULL
)
FROM checks
UNION ALL
SELECT 'all', 'overall', count(*), coalesce(min(outcome), 'pass')
FROM checks WHERE outcome <> 'pass'"""

AVERAGE_VIEWS_CHECK = """
SELECT if(grouping(channel_handle) = 1, 'table', 'channel') AS scope, channel_handle,
       count(*) AS videos, avg(view_count) AS avg_views,
       CASE WHEN avg_views > 1000 THEN 'pass' WHEN avg_views > 100 THEN 'warn' ELSE 'fail'
       END AS outcome
FROM core_videos GROUP BY ROLLUP (channel_handle)"""

CONFIGURED_CHECKS = """
WITH cells AS (
    SELECT 'core_videos' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM core_videos)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_videos', * FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_videos)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
types AS (
    SELECT 'core_videos' AS table_name, * FROM (DESCRIBE core_videos)
    UNION ALL
    SELECT 'staging_videos', * FROM (DESCRIBE staging_videos)
),
measured AS (
    SELECT check_id, coalesce(sum(CASE kind
               WHEN 'missing' THEN if(cell IS NULL, n, 0)
               WHEN 'duplicate' THEN if(cell IS NOT NULL AND n > 1, 1, 0)
               WHEN 'below' THEN if(TRY_CAST(cell AS BIGINT) < bound, n, 0)
               WHEN 'above' THEN if(TRY_CAST(cell AS BIGINT) > bound, n, 0)
               WHEN 'shorter' THEN if(length(cell) < bound, n, 0)
               WHEN 'longer' THEN if(length(cell) > bound, n, 0) END), 0)::BIGINT AS value
    FROM check_rules
    JOIN types USING (table_name, column_name)
    LEFT JOIN counts USING (table_name, column_name)
    WHERE kind IN ('missing', 'duplicate')
       OR bound IS NOT NULL AND (kind IN ('below', 'above') AND column_type = 'BIGINT'
                                 OR kind IN ('shorter', 'longer') AND column_type = 'VARCHAR')
    GROUP BY 1
)
SELECT check_id, value,
       CASE WHEN value IS NULL THEN 'error' WHEN value > fail_above THEN 'fail'
            WHEN value > warn_above THEN 'warn' ELSE 'pass' END AS outcome
FROM check_rules LEFT JOIN measured USING (check_id)"""

RAW_RECORD_CHECKS = r"""
WITH once AS (SELECT DISTINCT * FROM video_records),
counts AS (
    SELECT
        (SELECT count(*) FROM (SELECT record_id FROM video_records GROUP BY 1 HAVING count(*) > 1))
            AS redelivered,
        count(*) FILTER (coalesce(id, video_id) IS NULL) AS missing_id,
        (SELECT count(*) FROM (SELECT extract_id, coalesce(id, video_id) AS video FROM once
                               WHERE video IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
            AS duplicate_id,
        count(*) FILTER (NOT regexp_full_match(coalesce(views, view_count), '[+-]?\d+'))
            AS views_integer,
        count(*) FILTER (NOT regexp_full_match(coalesce(likes, like_count), '[+-]?\d+'))
            AS likes_integer,
        count(*) FILTER (NOT regexp_full_match(coalesce(comments, comment_count), '[+-]?\d+'))
            AS comments_integer,
        count(published_at) FILTER (
            published_at LIKE '0000%'
            OR TRY_CAST(regexp_extract(published_at, '^\d{4}-\d\d-\d\d') AS DATE) IS NULL)
            AS date_format,
        count(*) FILTER (id <> video_id OR views <> view_count OR likes <> like_count
                         OR comments <> comment_count) AS spelling_conflict
    FROM once
)
SELECT check_name, value,
       CASE WHEN value = 0 THEN 'pass'
            WHEN check_name IN ('redelivered', 'spelling_conflict') THEN 'warn' ELSE 'fail'
       END AS outcome
FROM counts UNPIVOT (value FOR check_name IN (COLUMNS(*)))"""

QUALITY_DAILY_TREND = f"""
WITH {RECORDS_CTES},
days AS (
    SELECT extracted_at::DATE AS extraction_date, reason, count(*) AS records,
           count(*) FILTER (reject_reason = reason) AS rejected
    FROM (SELECT *, unnest(['missing_id', 'missing_title', 'bad_date', 'missing_duration',
                            'bad_count']) AS reason FROM records)
    GROUP BY ALL
)
SELECT extraction_date, reason AS reject_reason, records, rejected,
       rejected / records AS reject_rate,
       (SELECT sum(rejected) / sum(records) FROM days earlier
        WHERE earlier.reason = days.reason
          AND days.extraction_date - earlier.extraction_date BETWEEN 1 AND 7) AS prior_week_rate
FROM days"""

CHANNEL_FRESHNESS = f"""
SELECT channel_handle, count(DISTINCT extract_id) AS extracts,
       max(extracted_at) AS last_extracted_at, count(DISTINCT extracted_at::DATE)::INT AS days_seen,
       sum(gap)::INT AS days_missed, max(gap)::INT AS longest_gap_days,
       CASE WHEN last_extracted_at < {NOW} - INTERVAL 2 DAY THEN 'fail'
            WHEN last_extracted_at < {NOW} - INTERVAL 1 DAY THEN 'warn' ELSE 'pass' END AS outcome
FROM (SELECT *, greatest(0, extracted_at::DATE - 1 - lag(extracted_at::DATE)
                            OVER (PARTITION BY channel_handle ORDER BY extracted_at)) AS gap
      FROM video_records WHERE channel_handle IS NOT NULL)
GROUP BY 1"""

"""SQL implementations of the raw extract queries."""

from viewledger.plans.common_sql import NOW, RECORDS_CTES, STAGING_COLUMNS, typed

_RAW_FIELDS = ", ".join(
    f"element ->> '$.{name}' AS {name}"
    for name in """id video_id title published_at duration
                   views view_count likes like_count comments comment_count""".split()
)

FILE_RECORDS_CTES = f"""
files AS (
    SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN 'list'
                   WHEN json_type(doc, '$.videos') = 'ARRAY' THEN 'envelope'
                   ELSE 'unreadable' END AS layout,
           json_extract(coalesce(json_extract(doc, '$.videos'), doc), '$[*]') AS elements
    FROM (SELECT *, TRY_CAST(content AS JSON) AS doc FROM extract_files)
),
raw_file_records AS (
    SELECT file_id, item_no, channel_handle, extraction_date, {_RAW_FIELDS}, modified_at
    FROM (SELECT file_id, modified_at, doc ->> '$.channel_handle' AS channel_handle,
                 doc ->> '$.extraction_date' AS extraction_date, unnest(elements) AS element,
                 generate_subscripts(elements, 1)::INT AS item_no
          FROM files WHERE layout <> 'unreadable')
),
file_records AS {typed("raw_file_records")}"""

READ_EXTRACT_FILES = (
    f"WITH {FILE_RECORDS_CTES} SELECT * EXCLUDE (modified_at) FROM raw_file_records"
)

VALIDATE_EXTRACT_FILES = f"""
WITH {FILE_RECORDS_CTES},
per_id AS (
    SELECT file_id, video_id, count(*) AS n, count(reject_reason) AS bad
    FROM file_records GROUP BY ALL
)
SELECT file_id, layout,
       if(layout = 'envelope' AND json_type(doc, '$.total_videos') IN ('BIGINT', 'UBIGINT'),
          TRY_CAST(doc ->> '$.total_videos' AS BIGINT), NULL) AS declared_videos,
       coalesce(sum(n), 0)::INT AS records, coalesce(sum(bad), 0)::INT AS bad_records,
       (count(video_id) FILTER (n > 1))::INT AS repeated_ids,
       CASE WHEN layout = 'unreadable' THEN 'unreadable'
            WHEN bad_records > 0 THEN 'bad_records'
            WHEN layout = 'envelope' AND declared_videos IS DISTINCT FROM records
            THEN 'count_mismatch'
            WHEN records = 0 THEN 'empty' ELSE 'ok' END AS status
FROM files LEFT JOIN per_id USING (file_id) GROUP BY file_id, layout, doc"""

WRITE_EXTRACT_ENVELOPES = """
SELECT extract_id, channel_handle,
       replace(strftime(extracted_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS extraction_date,
       count(*)::INT AS total_videos,
       list(coalesce(id, video_id) ORDER BY item_no, record_id) AS video_ids,
       list(title ORDER BY item_no, record_id) AS titles
FROM (SELECT DISTINCT * FROM video_records) GROUP BY ALL"""

NORMALIZE_RECORDS = f"""
WITH {RECORDS_CTES}
SELECT record_id, extracted_at, landed_at, {STAGING_COLUMNS}, reject_reason FROM records"""

EXTRACT_RETENTION_JOB = f"""
SELECT modified_at::DATE AS modified_date, count(*) FILTER (NOT expired) AS kept_files,
       count(*) FILTER (expired) AS expired_files,
       sum(if(expired, strlen(content), 0))::BIGINT AS freed_bytes
FROM (SELECT *, file_name LIKE '%.json' AND modified_at < {NOW} - INTERVAL 7 DAY AS expired
      FROM extract_files)
GROUP BY 1"""

RAW_RECORD_RETENTION = f"""
SELECT extracted_at::DATE AS extraction_date,
       count(*) FILTER (extracted_at >= {NOW} - INTERVAL 7 DAY) AS kept_rows,
       count(*) - kept_rows AS expired_rows,
       CASE WHEN kept_rows = 0 THEN 'drop' WHEN expired_rows = 0 THEN 'keep' ELSE 'trim'
       END AS action
FROM video_records GROUP BY 1"""

VIDEO_VERSION_HISTORY = f"""
WITH {RECORDS_CTES},
sightings AS (
    SELECT *, (title, duration, view_count, like_count, comment_count) AS state FROM accepted
    QUALIFY record_id = max(record_id) OVER (PARTITION BY video_id, extracted_at)
),
starts AS (
    SELECT *, row_number() OVER w AS position, count(*) OVER (PARTITION BY video_id) AS n
    FROM sightings WINDOW w AS (PARTITION BY video_id ORDER BY extracted_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER w
)
SELECT video_id, (row_number() OVER w)::INT AS version_no, title, duration, view_count,
       like_count, comment_count, extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to,
       coalesce(lead(position) OVER w, n + 1) - position AS sightings
FROM starts WINDOW w AS (PARTITION BY video_id ORDER BY extracted_at)"""

DAILY_VIEW_GAINS = f"""
WITH {RECORDS_CTES},
closing AS (
    SELECT *, extracted_at::DATE AS extraction_date FROM accepted
    QUALIFY row_number() OVER (PARTITION BY video_id, extraction_date
                               ORDER BY extracted_at DESC, record_id DESC) = 1
)
SELECT video_id, extraction_date, view_count,
       (extraction_date - lag(extraction_date) OVER w)::INT AS days_elapsed,
       view_count - lag(view_count) OVER w AS view_gain,
       like_count - lag(like_count) OVER w AS like_gain,
       comment_count - lag(comment_count) OVER w AS comment_gain,
       view_gain / days_elapsed AS views_per_day
FROM closing WINDOW w AS (PARTITION BY video_id ORDER BY extraction_date)"""

LINKED_CHANNEL_GROUPS = """
WITH RECURSIVE listings AS (
    SELECT DISTINCT channel_handle, nullif(coalesce(id, video_id), '') AS video
    FROM video_records WHERE channel_handle IS NOT NULL
),
reached(channel_handle, other) AS (
    SELECT channel_handle, channel_handle FROM listings
    UNION
    SELECT r.channel_handle, b.channel_handle
    FROM reached r JOIN listings a ON a.channel_handle = r.other JOIN listings b USING (video)
)
SELECT r.channel_handle, min(other) AS group_handle, count(DISTINCT other) AS group_size,
       count(DISTINCT video) AS group_videos
FROM reached r JOIN listings l ON l.channel_handle = r.other GROUP BY 1"""

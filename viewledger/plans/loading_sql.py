"""SQL queries that compute the results of the load jobs."""

from viewledger.plans.common_sql import (
    ENRICHED_COLUMNS,
    INTERACTIONS,
    NOW,
    RECORDS_CTES,
    STAGING_COLUMNS,
    enriched_sql,
    per_view_ratio,
    typed,
)
from viewledger.plans.extraction_sql import EXTRACT_JOB, EXTRACTION_CTES
from viewledger.plans.extracts_sql import EXTRACT_RETENTION_JOB, FILE_RECORDS_CTES
from viewledger.plans.quality_sql import QUALITY_SCAN_JOB

STAGING_LOAD_JOB = f"""
WITH {FILE_RECORDS_CTES}
SELECT *, NULL::BIGINT AS source_file_id FROM staging_videos
UNION ALL
SELECT {STAGING_COLUMNS}, file_id
FROM file_records ANTI JOIN staging_videos USING (video_id)
WHERE file_id NOT IN (SELECT file_id FROM file_records WHERE reject_reason IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY modified_at, file_id, item_no) = 1"""

STAGING_INSERT_IF_ABSENT = f"""
WITH {RECORDS_CTES}
SELECT *, NULL::BIGINT AS source_record_id FROM staging_videos
UNION ALL
SELECT {STAGING_COLUMNS}, record_id FROM accepted ANTI JOIN staging_videos USING (video_id)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY landed_at, record_id) = 1"""

STAGING_REFRESH_LATEST = f"""
WITH {RECORDS_CTES}, offered AS (SELECT {STAGING_COLUMNS} FROM latest)
SELECT *, 'kept' AS action FROM staging_videos ANTI JOIN offered USING (video_id)
UNION ALL
SELECT *, 'inserted' FROM offered ANTI JOIN staging_videos USING (video_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM offered INTERSECT FROM staging_videos)
UNION ALL
SELECT *, 'updated'
FROM (FROM offered EXCEPT FROM staging_videos) SEMI JOIN staging_videos USING (video_id)"""

_CORE_FROM_STAGED = f"""
SELECT {ENRICHED_COLUMNS}, {NOW} AS loaded_at FROM {enriched_sql("staged")}
UNION ALL BY NAME
SELECT {STAGING_COLUMNS}, false AS is_trending, loaded_at
FROM core_videos ANTI JOIN staged USING (video_id)"""

WAREHOUSE_LOAD_JOB = f"WITH staged AS ({STAGING_LOAD_JOB}) {_CORE_FROM_STAGED}"

WAREHOUSE_REFRESH_JOB = f"""
WITH {FILE_RECORDS_CTES},
offered AS (
    SELECT {STAGING_COLUMNS} FROM file_records
    WHERE file_id NOT IN (SELECT file_id FROM file_records WHERE reject_reason IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY coalesce(TRY_CAST(extraction_date AS TIMESTAMP), modified_at) DESC,
                 file_id DESC, item_no DESC) = 1
),
staged AS (FROM offered UNION ALL FROM staging_videos ANTI JOIN offered USING (video_id))
{_CORE_FROM_STAGED}"""

INCREMENTAL_LOAD_STREAM = WAREHOUSE_LOAD_JOB

API_TO_CORE_JOB = f"""
WITH RECURSIVE {EXTRACTION_CTES},
offered AS {typed("extracted")},
staged AS (
    SELECT {STAGING_COLUMNS} FROM offered
    WHERE run_id NOT IN (SELECT run_id FROM offered WHERE reject_reason IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY started_at, run_id, batch_no, item_no) = 1
)
SELECT {ENRICHED_COLUMNS}, {NOW} AS loaded_at FROM {enriched_sql("staged")}"""

DAILY_MASTER_JOB = f"""
WITH extractions AS ({EXTRACT_JOB}),
results AS (FROM ({QUALITY_SCAN_JOB}) WHERE table_name <> 'all'),
cleaned AS ({EXTRACT_RETENTION_JOB})
SELECT 'extract' AS stage, item, count(outcome) AS value
FROM unnest(['written', 'no_records', 'no_videos', 'empty_name', 'search_failed', 'not_found',
             'details_failed', 'no_details']) t(item)
LEFT JOIN extractions ON outcome = item GROUP BY item
UNION ALL
SELECT 'extract', 'videos', coalesce(sum(total_videos), 0)::BIGINT FROM extractions
UNION ALL
SELECT 'quality', item, count(outcome)
FROM unnest(['pass', 'warn', 'fail']) t(item) LEFT JOIN results ON outcome = item GROUP BY item
UNION ALL
SELECT 'cleanup', 'kept', coalesce(sum(kept_files), 0)::BIGINT FROM cleaned
UNION ALL
SELECT 'cleanup', 'expired', coalesce(sum(expired_files), 0)::BIGINT FROM cleaned"""


def _build_upsert_sql(source: str) -> str:
    return f"""
    SELECT s.*, if(c.video_id IS NULL, {NOW}, created_at) AS created_at, {NOW} AS loaded_at,
           if(c.video_id IS NULL, 'inserted', 'updated') AS action
    FROM {source} s LEFT JOIN core_videos c ON c.video_id = s.video_id
    UNION ALL
    SELECT *, 'kept' FROM core_videos ANTI JOIN {source} USING (video_id)"""


CORE_UPSERT = _build_upsert_sql("staging_videos")

_VIOLATIONS = """list_filter([
    if(length(video_id) > 50, 'id_too_long', NULL), if(title IS NULL, 'title_null', NULL),
    if(published_at IS NULL, 'published_null', NULL), if(duration IS NULL, 'duration_null', NULL),
    if(length(duration) > 20, 'duration_too_long', NULL)], lambda name: name IS NOT NULL)"""

AUDITED_LOAD_JOB = f"""
WITH conforming AS (FROM staging_videos WHERE len({_VIOLATIONS}) = 0)
SELECT {STAGING_COLUMNS}, {per_view_ratio(INTERACTIONS, 4)} AS engagement_fraction,
       (DATE '2024-08-02' - published_at::DATE)::INT AS days_since_published,
       created_at, loaded_at AS updated_at
FROM ({_build_upsert_sql("conforming")})"""

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS table_name, video_id, {_VIOLATIONS} AS violations
        FROM {layer}_videos WHERE len(violations) > 0"""
    for layer in ("staging", "core")
)

_COLUMN_DIFFS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM c.{name}, '{name}', NULL)"
    for name in STAGING_COLUMNS.split(", ")[1:]
)

STAGING_CORE_RECONCILIATION = f"""
SELECT coalesce(s.video_id, c.video_id) AS video_id,
       CASE WHEN c.video_id IS NULL THEN 'only_staging' WHEN s.video_id IS NULL THEN 'only_core'
            ELSE 'changed' END AS status,
       if(status = 'changed', list_filter([{_COLUMN_DIFFS}], lambda name: name IS NOT NULL), [])
           AS changed_columns,
       s.view_count - c.view_count AS view_difference
FROM staging_videos s FULL JOIN core_videos c ON s.video_id = c.video_id
WHERE status <> 'changed' OR len(changed_columns) > 0"""

CORE_MONTHLY_LAYOUT = f"""
SELECT date_trunc('month', published_at)::DATE AS publication_month, count(*) AS videos,
       min(published_at) AS first_published_at, max(published_at) AS last_published_at,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       count(*) FILTER (is_trending) AS trending_videos
FROM {enriched_sql("core_videos")} GROUP BY 1"""

CORE_DATABASE_ROUNDTRIP = "SELECT * FROM core_videos"

CORE_CSV_EXPORT_JOB = (
    f"SELECT {ENRICHED_COLUMNS}, loaded_at FROM {enriched_sql('core_videos')}"
)

CORE_DATE_LOOKUP_JOB = f"""
FROM ({WAREHOUSE_LOAD_JOB}) WHERE published_at::DATE BETWEEN '2024-07-03' AND '2024-08-02'"""

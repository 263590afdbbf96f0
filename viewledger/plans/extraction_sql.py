"""DuckDB reference SQL for the extraction queries over API responses."""

from viewledger.plans.common_sql import format_duration_sql, typed

_RESPONSES_CTES = """
responses AS (
    SELECT *, coalesce(status = 200 AND json_type(doc) = 'OBJECT', false) AS usable
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM api_responses)
),
answers AS (
    FROM responses WHERE usable
    QUALIFY response_id = max(response_id) OVER (
        PARTITION BY run_id, endpoint, request_key, if(endpoint = 'playlistItems', page_no, 1))
)"""

_RESOLVED_CTES = """
searched AS (
    SELECT r.*, a.response_id AS search_id,
           nullif(doc ->> '$.items[0].id.channelId', '') AS channel_id
    FROM extract_runs r
    LEFT JOIN answers a ON a.run_id = r.run_id AND endpoint = 'search'
                       AND request_key = nullif(channel_handle, '')
),
resolved AS (
    SELECT s.*, a.response_id AS details_id,
           nullif(doc ->> '$.items[0].contentDetails.relatedPlaylists.uploads', '') AS playlist_id,
           CASE WHEN coalesce(channel_handle, '') = '' THEN 'empty_name'
                WHEN search_id IS NULL THEN 'search_failed'
                WHEN channel_id IS NULL THEN 'not_found'
                WHEN details_id IS NULL THEN 'details_failed'
                WHEN playlist_id IS NULL THEN 'no_details' END AS error
    FROM searched s
    LEFT JOIN answers a ON a.run_id = s.run_id AND endpoint = 'channels'
                       AND request_key = channel_id
)"""

_PAGE_COLUMNS = """run_id, request_key AS playlist_id, page_no, page_token,
    list_filter(doc ->> '$.items[*].contentDetails.videoId', lambda id: id IS NOT NULL) AS ids,
    nullif(doc ->> '$.nextPageToken', '') AS next_token"""

_PLAYLIST_CTES = f"""
playlist_pages AS (SELECT {_PAGE_COLUMNS} FROM answers WHERE endpoint = 'playlistItems'),
reading AS (
    SELECT run_id, playlist_id, page_no, ids, next_token FROM playlist_pages
    WHERE page_no = 1 AND playlist_id IS NOT NULL
    UNION ALL
    SELECT run_id, playlist_id, p.page_no, r.ids || p.ids, p.next_token
    FROM reading r JOIN playlist_pages p USING (run_id, playlist_id)
    WHERE p.page_no = r.page_no + 1 AND r.next_token IS NOT NULL AND len(r.ids) < 100
),
listed AS (
    SELECT run_id, playlist_id, ids[:100] AS kept,
           page_no + (next_token IS NOT NULL AND len(ids) < 100)::INT AS pages_requested
    FROM reading QUALIFY page_no = max(page_no) OVER (PARTITION BY run_id, playlist_id)
),
batches AS (
    SELECT run_id, playlist_id, (skip // 50 + 1)::INT AS batch_no,
           len(kept[skip + 1:skip + 50])::INT AS id_count,
           array_to_string(kept[skip + 1:skip + 50], ',') AS request_key
    FROM (SELECT *, unnest(range(0, len(kept), 50)) AS skip FROM listed)
)"""

_ITEMS_CTES = f"""
items AS (
    SELECT *, CASE WHEN (item ->> '$.contentDetails.duration') IS NULL THEN 'missing_duration'
                   WHEN (item ->> '$.id') IS NULL THEN 'missing_id'
                   WHEN (item ->> '$.snippet.title') IS NULL THEN 'missing_title'
                   WHEN json_type(item, '$.statistics') IS DISTINCT FROM 'OBJECT'
                   THEN 'missing_statistics'
                   WHEN (item ->> '$.snippet.publishedAt') IS NULL THEN 'missing_date' END AS reason
    FROM (SELECT response_id, run_id, request_key, unnest(doc -> '$.items[*]') AS item,
                 generate_subscripts(doc -> '$.items[*]', 1)::INT AS item_no
          FROM answers WHERE endpoint = 'videos')
),
flattened AS (
    SELECT response_id, item_no, run_id, item ->> '$.id' AS id, id AS video_id,
           item ->> '$.snippet.title' AS title, item ->> '$.snippet.publishedAt' AS published_at,
           item ->> '$.contentDetails.duration' AS duration,
           {format_duration_sql("duration")} AS duration_readable,
           coalesce(item ->> '$.statistics.viewCount', '0') AS views, views AS view_count,
           coalesce(item ->> '$.statistics.likeCount', '0') AS likes, likes AS like_count,
           coalesce(item ->> '$.statistics.commentCount', '0') AS comments,
           comments AS comment_count,
           item ->> '$.snippet' AS snippet, item ->> '$.statistics' AS statistics, request_key
    FROM items WHERE reason IS NULL
)"""

EXTRACTION_CTES = f"""{_RESPONSES_CTES}, {_RESOLVED_CTES}, {_PLAYLIST_CTES}, {_ITEMS_CTES},
extracted AS (
    FROM resolved JOIN batches USING (run_id, playlist_id)
    JOIN flattened USING (run_id, request_key)
)"""

EXTRACT_JOB = f"""
WITH RECURSIVE {EXTRACTION_CTES}
SELECT run_id, channel_handle,
       coalesce(error, CASE WHEN coalesce(len(kept), 0) = 0 THEN 'no_videos'
                            WHEN ids IS NULL THEN 'no_records' ELSE 'written' END) AS outcome,
       coalesce(len(kept), 0)::INT AS ids_listed, coalesce(len(ids), 0)::INT AS total_videos,
       coalesce(ids, []) AS video_ids
FROM resolved
LEFT JOIN listed USING (run_id, playlist_id)
LEFT JOIN (SELECT run_id, list(id ORDER BY batch_no, item_no) AS ids FROM extracted GROUP BY 1)
    USING (run_id)"""

EXTRACT_RETRY_JOB = f"""
WITH RECURSIVE numbered AS (
    SELECT *, coalesce(status = 200 AND json_type(doc) = 'OBJECT', false) AS usable,
           row_number() OVER same_call AS first_request,
           if(lead(response_id) OVER same_call IS NULL, 4, first_request) AS last_request
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM api_responses)
    WINDOW same_call AS (
        PARTITION BY run_id, endpoint, request_key, if(endpoint = 'playlistItems', page_no, 1)
        ORDER BY response_id)
),
searched AS (
    SELECT r.*, attempt, a.response_id AS search_id,
           nullif(doc ->> '$.items[0].id.channelId', '') AS channel_id
    FROM extract_runs r CROSS JOIN range(1, 5) t(attempt)
    LEFT JOIN numbered a ON a.run_id = r.run_id AND endpoint = 'search' AND usable
        AND request_key = nullif(channel_handle, '')
        AND attempt BETWEEN first_request AND last_request
),
attempted AS (
    SELECT s.*,
           nullif(doc ->> '$.items[0].contentDetails.relatedPlaylists.uploads', '') AS playlist_id,
           CASE WHEN coalesce(channel_handle, '') = '' THEN 'empty_name'
                WHEN search_id IS NULL THEN 'search_failed'
                WHEN channel_id IS NULL THEN 'not_found'
                WHEN a.response_id IS NULL THEN 'details_failed'
                WHEN playlist_id IS NULL THEN 'no_details' END AS error
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, channel_id ORDER BY attempt) AS request
          FROM searched) s
    LEFT JOIN numbered a ON a.run_id = s.run_id AND endpoint = 'channels' AND usable
        AND request_key = channel_id AND request BETWEEN first_request AND last_request
),
resolved AS (
    SELECT *, list_filter(list(error) OVER (PARTITION BY run_id ORDER BY attempt),
                          lambda one: one IS NOT NULL) AS errors
    FROM attempted
    QUALIFY attempt = min(if(error IS NULL, attempt, 4)) OVER (PARTITION BY run_id)
),
answers AS (FROM numbered WHERE usable AND first_request = 1),
{_PLAYLIST_CTES}, {_ITEMS_CTES},
written AS (
    SELECT run_id, list(id ORDER BY batch_no, item_no) AS ids
    FROM resolved JOIN batches USING (run_id, playlist_id)
    JOIN flattened USING (run_id, request_key) GROUP BY run_id
)
SELECT run_id, channel_handle,
       if(error IS NULL, if(attempt = 1, 'succeeded', 'recovered'), 'failed') AS state,
       attempt::INT AS attempts, errors,
       coalesce(error, CASE WHEN coalesce(len(kept), 0) = 0 THEN 'no_videos'
                            WHEN ids IS NULL THEN 'no_records' ELSE 'written' END) AS outcome,
       coalesce(len(kept), 0)::INT AS ids_listed, coalesce(len(ids), 0)::INT AS total_videos,
       coalesce(ids, []) AS video_ids
FROM resolved LEFT JOIN listed USING (run_id, playlist_id) LEFT JOIN written USING (run_id)"""

VIDEO_LINEAGE_JOB = f"""
WITH RECURSIVE {EXTRACTION_CTES},
offered AS MATERIALIZED {typed("extracted")},
loadable AS (
    FROM offered WHERE run_id NOT IN (SELECT run_id FROM offered WHERE reject_reason IS NOT NULL)
),
sources AS (
    SELECT video_id, first(run_id ORDER BY started_at, run_id) AS source_run_id
    FROM loadable GROUP BY video_id
),
asked AS (
    SELECT run_id, channel_handle, playlist_id, unnest(kept) AS video_id,
           (generate_subscripts(kept, 1) - 1) // 50 + 1 AS batch_no
    FROM resolved JOIN listed USING (run_id, playlist_id)
),
answered AS (
    SELECT run_id, video_id, list_contains(doc ->> '$.items[*].id', video_id) AS returned
    FROM asked JOIN batches USING (run_id, playlist_id, batch_no)
    JOIN (FROM answers WHERE endpoint = 'videos') USING (run_id, request_key)
),
fates(run_id, video_id, precedence, fate) AS (
    SELECT source_run_id, video_id, 1, 'loaded' FROM sources
    UNION ALL SELECT run_id, video_id, 2, 'duplicate' FROM loadable
    UNION ALL SELECT run_id, video_id, 3, 'rejected' FROM offered WHERE reject_reason IS NOT NULL
    UNION ALL SELECT run_id, video_id, 4, 'quarantined' FROM offered
    UNION ALL SELECT run_id, video_id, 5, 'incomplete' FROM answered WHERE returned
    UNION ALL SELECT run_id, video_id, 6, 'unreturned' FROM answered
    UNION ALL SELECT run_id, video_id, 7, 'batch_failed' FROM asked
)
SELECT run_id, video_id, channel_handle, arg_min(fate, precedence) AS fate, source_run_id
FROM asked JOIN fates USING (run_id, video_id) LEFT JOIN sources USING (video_id)
GROUP BY ALL"""

REPLAY_API_CALLS = f"""
WITH RECURSIVE {_RESPONSES_CTES}, {_RESOLVED_CTES}, {_PLAYLIST_CTES},
runs AS (
    SELECT *, coalesce(pages_requested, 1) AS pages
    FROM resolved LEFT JOIN listed USING (run_id, playlist_id)
),
calls(run_id, call_no, endpoint, request_key, page_no) AS (
    SELECT run_id, 1, 'search', channel_handle, 1 FROM runs WHERE channel_handle <> ''
    UNION ALL
    SELECT run_id, 2, 'channels', channel_id, 1 FROM runs WHERE channel_id IS NOT NULL
    UNION ALL
    SELECT run_id, 2 + page, 'playlistItems', playlist_id, page
    FROM (SELECT *, unnest(range(1, pages + 1)) AS page FROM runs WHERE playlist_id IS NOT NULL)
    UNION ALL
    SELECT run_id, 2 + pages + batch_no, 'videos', request_key, 1
    FROM runs JOIN batches USING (run_id, playlist_id)
)
SELECT c.run_id, call_no::INT AS call_no, c.endpoint, c.request_key, c.page_no::INT AS page_no,
       response_id
FROM calls c
LEFT JOIN answers a ON (a.run_id, a.endpoint, a.request_key) = (c.run_id, c.endpoint, c.request_key)
                   AND (c.endpoint <> 'playlistItems' OR a.page_no = c.page_no)"""

RESOLVE_PLAYLISTS = f"""
WITH {_RESPONSES_CTES}, {_RESOLVED_CTES}
SELECT run_id, channel_handle, channel_id, playlist_id, error FROM resolved"""

PLAYLIST_VIDEO_IDS = f"""
WITH RECURSIVE {_RESPONSES_CTES}, {_PLAYLIST_CTES}
SELECT run_id, playlist_id, generate_subscripts(kept, 1)::INT AS list_no,
       unnest(kept) AS video_id, len(kept)::INT AS id_count
FROM listed"""

BATCH_VIDEO_IDS = f"WITH RECURSIVE {_RESPONSES_CTES}, {_PLAYLIST_CTES} FROM batches"

PLAYLIST_TOKEN_WALK = f"""
WITH RECURSIVE {_RESPONSES_CTES},
token_pages AS (
    SELECT {_PAGE_COLUMNS} FROM responses WHERE usable AND endpoint = 'playlistItems'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, request_key, page_token)
),
walk(run_id, playlist_id, token, sent, ids, ending) AS (
    SELECT DISTINCT run_id, request_key, NULL::VARCHAR, []::VARCHAR[], []::VARCHAR[], 'broken'
    FROM responses WHERE endpoint = 'playlistItems' AND request_key IS NOT NULL
    UNION ALL
    SELECT run_id, playlist_id, next_token, sent || [token], w.ids || p.ids,
           CASE WHEN next_token IS NULL THEN 'complete'
                WHEN list_contains(sent || [token], next_token) THEN 'loop' ELSE 'broken' END
    FROM walk w JOIN token_pages p USING (run_id, playlist_id)
    WHERE ending = 'broken' AND page_token IS NOT DISTINCT FROM token
)
SELECT run_id, playlist_id, ending, len(sent)::INT AS pages, len(ids) AS listed_ids,
       len(list_distinct(ids)) AS distinct_ids, ids[-1] AS last_video_id
FROM walk QUALIFY len(sent) = max(len(sent)) OVER (PARTITION BY run_id, playlist_id)"""

INCREMENTAL_FETCH_PLAN = f"""
WITH new_ids AS (
    SELECT video_id, min(playlist_id) AS playlist_id
    FROM ({PLAYLIST_VIDEO_IDS}) ANTI JOIN staging_videos USING (video_id) GROUP BY 1
)
SELECT playlist_id, ((position - 1) // 50 + 1)::INT AS batch_no, count(*)::INT AS id_count,
       string_agg(video_id, ',' ORDER BY video_id) AS request_key
FROM (SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY video_id) AS position
      FROM new_ids)
GROUP BY ALL"""


def _with_sorted_keys(column: str) -> str:
    member = f"to_json(k) || ':' || json_extract({column}, '/' || k)"
    members = f"list_transform(list_sort(json_keys({column})), lambda k: {member})"
    return f"'{{' || coalesce(array_to_string({members}, ','), '') || '}}' AS {column}"


FLATTEN_VIDEO_ITEMS = f"""
WITH {_RESPONSES_CTES}, {_ITEMS_CTES}
SELECT * EXCLUDE (request_key)
         REPLACE ({_with_sorted_keys("snippet")}, {_with_sorted_keys("statistics")})
FROM flattened"""

REJECTED_VIDEO_ITEMS = f"""
WITH {_RESPONSES_CTES}, {_ITEMS_CTES}
SELECT response_id, item_no, run_id, item ->> '$.id' AS video_id, reason
FROM items WHERE reason IS NOT NULL
UNION ALL
SELECT max(response_id), 0, run_id, NULL, 'batch_failed'
FROM responses WHERE endpoint = 'videos' GROUP BY run_id, request_key HAVING NOT bool_or(usable)"""

UNRETURNED_VIDEO_IDS = f"""
WITH {_RESPONSES_CTES},
asked AS (
    SELECT *, coalesce(list_contains(returned_ids, video_id), false) AS returned
    FROM (SELECT fetched_at, doc ->> '$.items[*].id' AS returned_ids,
                 unnest(list_distinct(string_split(request_key, ','))) AS video_id
          FROM answers WHERE endpoint = 'videos')
    WHERE video_id <> ''
)
SELECT video_id, count(*) AS times_asked, count(*) FILTER (NOT returned) AS times_unreturned,
       max(fetched_at) FILTER (NOT returned) AS last_unreturned_at,
       coalesce(max(fetched_at) FILTER (returned) > last_unreturned_at, false) AS returned_later,
       video_id IN (SELECT video_id FROM staging_videos) AS in_staging
FROM asked GROUP BY 1 HAVING times_unreturned > 0"""

API_QUOTA_USAGE = """
SELECT fetched_at::DATE AS fetch_date, channel_handle, count(*) AS attempts,
       sum(cost)::BIGINT AS units, sum(if(status = 200, 0, cost))::BIGINT AS failed_units,
       sum(sum(cost)) OVER (PARTITION BY fetch_date)::BIGINT AS day_units,
       (day_units + 9999) // 10000 AS quotas_needed
FROM (SELECT DISTINCT *, if(endpoint = 'search', 100, 1) AS cost FROM api_responses)
LEFT JOIN extract_runs USING (run_id)
GROUP BY 1, 2"""

API_ERROR_SUMMARY = f"""
WITH {_RESPONSES_CTES}
SELECT endpoint, status, doc ->> '$.error.message' AS message, count(*) AS failures,
       count(DISTINCT run_id) AS runs, count(*) FILTER (answer_id > response_id) AS recovered,
       max(fetched_at) AS last_seen_at
FROM (SELECT *, max(response_id) FILTER (usable)
                OVER (PARTITION BY run_id, endpoint, request_key, page_no) AS answer_id
      FROM responses)
WHERE NOT usable GROUP BY ALL"""

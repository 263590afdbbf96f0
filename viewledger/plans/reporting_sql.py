"""SQL equivalents of the reporting queries."""

from viewledger.plans.common_sql import MEAN_ENGAGEMENT, NOW, RECORDS_CTES, enriched_sql

_ENRICHED_VIDEOS_CTE = f"WITH videos AS {enriched_sql('core_videos')}"
_ORDER_BY_VIEWS = "view_count DESC NULLS LAST, published_at DESC NULLS FIRST, video_id"
_TOTAL_VIEWS = "coalesce(sum(view_count), 0)::BIGINT AS total_views"
_SHARE = "count(*) / sum(count(*)) OVER () AS share"

_HEADLINE_METRICS_SELECT = f"""
SELECT count(*) AS total_videos, {_TOTAL_VIEWS}, {MEAN_ENGAGEMENT},
       count(*) FILTER (is_trending) AS trending_videos
FROM videos"""

_DAILY_TIMELINE_SELECT = f"""
SELECT published_at::DATE AS published_date, {_TOTAL_VIEWS},
       coalesce(sum(like_count), 0)::BIGINT AS total_likes,
       coalesce(sum(comment_count), 0)::BIGINT AS total_comments
FROM videos WHERE published_at IS NOT NULL GROUP BY 1"""

_CATEGORY_DISTRIBUTION_SELECT = f"""
SELECT content_category, count(*) AS videos, {_SHARE},
       row_number() OVER (ORDER BY count(*) DESC, content_category)::INT AS place
FROM videos GROUP BY 1"""

_CATEGORY_PERFORMANCE_SELECT = f"""
SELECT content_category, avg(view_count) AS avg_views, {MEAN_ENGAGEMENT},
       avg(performance_score) AS avg_score
FROM videos GROUP BY 1"""

_LENGTH_PERFORMANCE_SELECT = f"""
SELECT video_length_category, count(*) AS videos, {_SHARE}, avg(view_count) AS avg_views,
       {MEAN_ENGAGEMENT}
FROM videos GROUP BY 1"""

_TRENDING_SUMMARY_SELECT = f"""
SELECT count(*) AS trending_videos, avg(view_count) AS avg_views, {MEAN_ENGAGEMENT},
       (SELECT content_category FROM videos WHERE is_trending
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_category
FROM videos WHERE is_trending HAVING count(*) > 0"""

_TOP_BY_VIEWS_SELECT = f"""
SELECT row_number() OVER (ORDER BY {_ORDER_BY_VIEWS})::INT AS place, video_id, title,
       format('{{:,}}', view_count) AS views_text, format('{{:,}}', like_count) AS likes_text,
       format('{{:,}}', comment_count) AS comments_text, engagement_rate || '%' AS engagement_text,
       content_category
FROM videos QUALIFY place <= 10"""

HEADLINE_METRICS = _ENRICHED_VIDEOS_CTE + _HEADLINE_METRICS_SELECT
DAILY_TIMELINE = _ENRICHED_VIDEOS_CTE + _DAILY_TIMELINE_SELECT
CATEGORY_DISTRIBUTION = _ENRICHED_VIDEOS_CTE + _CATEGORY_DISTRIBUTION_SELECT
CATEGORY_PERFORMANCE = _ENRICHED_VIDEOS_CTE + _CATEGORY_PERFORMANCE_SELECT
LENGTH_PERFORMANCE = _ENRICHED_VIDEOS_CTE + _LENGTH_PERFORMANCE_SELECT
TRENDING_SUMMARY = _ENRICHED_VIDEOS_CTE + _TRENDING_SUMMARY_SELECT
TOP_BY_VIEWS = _ENRICHED_VIDEOS_CTE + _TOP_BY_VIEWS_SELECT

HEALTH_STATUS = f"""
SELECT max(loaded_at) AS last_update,
       (epoch_us({NOW}) - epoch_us(last_update)) / 3600e6 AS hours_since_update,
       count(*) AS total_records,
       count(*) FILTER (view_count < 0) AS negative_views,
       count(*) FILTER (like_count < 0) AS negative_likes,
       count(*) FILTER (length(video_id) <> 11) AS invalid_ids,
       negative_views + negative_likes + invalid_ids AS issues,
       if(issues = 0, 'good', 'issues') AS status,
       if(total_records = 0, 0, 100 - 100 * issues / total_records) AS completeness
FROM core_videos"""

_REPORT_METRICS_SELECT = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, {item}::VARCHAR AS item, '{metric}' AS metric,
               {metric}::DOUBLE AS value FROM ({statement})"""
    for report, statement, item, metrics in [
        (
            "headline_metrics",
            _HEADLINE_METRICS_SELECT,
            "'all'",
            "total_videos total_views",
        ),
        (
            "headline_metrics",
            _HEADLINE_METRICS_SELECT,
            "'all'",
            "avg_engagement trending_videos",
        ),
        (
            "daily_timeline",
            _DAILY_TIMELINE_SELECT,
            "published_date",
            "total_views total_likes total_comments",
        ),
        (
            "category_distribution",
            _CATEGORY_DISTRIBUTION_SELECT,
            "content_category",
            "videos share place",
        ),
        (
            "category_performance",
            _CATEGORY_PERFORMANCE_SELECT,
            "content_category",
            "avg_views avg_engagement",
        ),
        (
            "category_performance",
            _CATEGORY_PERFORMANCE_SELECT,
            "content_category",
            "avg_score",
        ),
        (
            "length_performance",
            _LENGTH_PERFORMANCE_SELECT,
            "video_length_category",
            "videos share",
        ),
        (
            "length_performance",
            _LENGTH_PERFORMANCE_SELECT,
            "video_length_category",
            "avg_views avg_engagement",
        ),
        (
            "trending_summary",
            _TRENDING_SUMMARY_SELECT,
            "top_category",
            "trending_videos avg_views avg_engagement",
        ),
        ("top_by_views", _TOP_BY_VIEWS_SELECT, "video_id", "place"),
        ("health_status", HEALTH_STATUS, "'all'", "total_records issues completeness"),
    ]
    for metric in metrics.split()
)

DASHBOARD_REPORT_JOB = f"""
WITH videos AS (FROM {enriched_sql("core_videos")} WHERE published_at IS NOT NULL) {_REPORT_METRICS_SELECT}"""

DASHBOARD_ROLLUP = f"""{_ENRICHED_VIDEOS_CTE}
SELECT coalesce(m, 'all') AS publication_month, coalesce(c, 'all') AS content_category,
       coalesce(l, 'all') AS video_length_category, count(*) AS videos, {_TOTAL_VIEWS},
       count(DISTINCT channel_handle) AS channels, {MEAN_ENGAGEMENT}
FROM (SELECT *, coalesce(strftime(published_at, '%Y-%m'), 'unknown') AS m,
             content_category AS c, video_length_category AS l FROM videos)
GROUP BY CUBE (m, c, l) HAVING count(*) > 0"""

MONTHLY_TREND = f"""{_ENRICHED_VIDEOS_CTE}
SELECT date_trunc('month', published_at)::DATE AS publication_month, count(*) AS video_count,
       avg(view_count) AS avg_views, avg(like_count) AS avg_likes, {MEAN_ENGAGEMENT},
       row_number() OVER (ORDER BY publication_month DESC NULLS FIRST)::INT AS place
FROM videos GROUP BY 1"""

DURATION_CLASS_PERFORMANCE = f"""{_ENRICHED_VIDEOS_CTE}
SELECT CASE WHEN regexp_matches(duration, 'PT[0-9]+M') THEN 'Short (Under 10min)'
            WHEN regexp_matches(duration, 'PT[0-9]+H') THEN 'Long (Over 1hr)'
            ELSE 'Medium (10min-1hr)' END AS duration_category,
       count(*) AS video_count, avg(view_count) AS avg_views, {MEAN_ENGAGEMENT}
FROM videos GROUP BY 1"""

TRENDING_VIDEOS_REPORT = f"""{_ENRICHED_VIDEOS_CTE}
SELECT video_id, title, format('{{:,}}', view_count) AS views_text,
       engagement_rate || '%' AS engagement_text, content_category
FROM videos WHERE is_trending"""

FILTER_OPTIONS = f"""{_ENRICHED_VIDEOS_CTE}
SELECT min(published_at)::DATE AS first_date, max(published_at)::DATE AS last_date,
       coalesce(list_sort(list(DISTINCT content_category)), []) AS categories
FROM videos WHERE published_at IS NOT NULL"""

FILTERED_VIDEOS = f"""{_ENRICHED_VIDEOS_CTE}
SELECT video_id, title, published_at, view_count, content_category
FROM videos
WHERE published_at::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND content_category IN ('Challenge', 'Gaming', 'Entertainment')"""

PERFORMANCE_POINTS = f"""{_ENRICHED_VIDEOS_CTE}
SELECT video_id, title, view_count, like_count, engagement_rate, performance_score, content_category
FROM videos"""

VIEWS_ENGAGEMENT_CORRELATION = f"""{_ENRICHED_VIDEOS_CTE},
points AS (
    SELECT unnest([content_category, 'all']) AS scope, view_count AS x, engagement_rate AS y
    FROM videos WHERE view_count > 0 AND engagement_rate IS NOT NULL
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY scope ORDER BY x)
            + (count(*) OVER (PARTITION BY scope, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY scope ORDER BY y)
            + (count(*) OVER (PARTITION BY scope, y) - 1) / 2 AS y_rank
    FROM points
)
SELECT scope AS content_category, count(*) AS videos,
       if(min(x) < max(x) AND min(y) < max(y), corr(ln(x), y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM ranked GROUP BY 1"""

NEWEST_FIRST = """
SELECT video_id, title, published_at,
       row_number() OVER (ORDER BY published_at DESC NULLS FIRST, video_id) AS place
FROM core_videos"""

TOP_BY_ENGAGEMENT = _ENRICHED_VIDEOS_CTE + " UNION ALL ".join(f"""
    SELECT '{null_order}' AS null_order,
           row_number() OVER (ORDER BY engagement_rate DESC NULLS {null_order},
                              view_count DESC NULLS {null_order}, video_id)::INT AS place,
           video_id, title, view_count, like_count, comment_count, engagement_rate, published_at
    FROM videos QUALIFY place <= 10""" for null_order in ("first", "last"))

CHANNEL_TOP_VIDEOS = f"""
SELECT video_id, channel_handle,
       row_number() OVER (PARTITION BY channel_handle ORDER BY {_ORDER_BY_VIEWS})::INT AS place,
       title, view_count, if(channel_views > 0, view_count / channel_views, NULL) AS view_share
FROM (SELECT *, sum(view_count) OVER (PARTITION BY channel_handle) AS channel_views
      FROM core_videos)
QUALIFY place <= 10"""

CHANNEL_SCORECARD = f"""{_ENRICHED_VIDEOS_CTE}
SELECT channel_handle, count(*) AS videos, {_TOTAL_VIEWS}, median(view_count) AS median_views,
       {MEAN_ENGAGEMENT}, count(*) FILTER (is_trending) AS trending_videos,
       max(published_at) AS last_published_at, rank() OVER (ORDER BY total_views DESC) AS views_rank
FROM videos GROUP BY 1"""

TAG_PERFORMANCE = f"""
WITH {RECORDS_CTES},
tagged AS (
    SELECT DISTINCT video_id, channel_handle, view_count,
           lower(trim(unnest(snippet.tags), ' ')) AS tag
    FROM latest
)
SELECT tag, count(*) AS videos, count(DISTINCT channel_handle) AS channels, {_TOTAL_VIEWS},
       avg(view_count) AS avg_views,
       first(video_id ORDER BY view_count DESC, video_id) AS top_video_id
FROM tagged WHERE tag <> '' GROUP BY 1"""

"""Shared subqueries and expressions for the DuckDB reference SQL.

They favour readability over performance, and deliberately share no code with the Spark
operators they are used to verify.
"""

NOW = "TIMESTAMP '2024-08-02 12:00:00'"
RECENT_PREDICATE = "published_at > TIMESTAMP '2024-07-03 00:00:00'"
STAGING_COLUMNS = "video_id, channel_handle, title, published_at, duration, view_count, like_count, comment_count"
ENRICHED_COLUMNS = f"""{STAGING_COLUMNS}, duration_seconds, content_category, performance_score,
    engagement_rate, is_trending, video_length_category, like_ratio"""
MEAN_ENGAGEMENT = (
    "sum(engagement_rate)::DOUBLE / count(engagement_rate) AS avg_engagement"
)

CATEGORY = """CASE
    WHEN regexp_matches(upper(title), 'CHALLENGE|VS') THEN 'Challenge'
    WHEN regexp_matches(upper(title), 'REACT') THEN 'Reaction'
    WHEN regexp_matches(upper(title), 'GAMING|PLAYS') THEN 'Gaming'
    WHEN regexp_matches(upper(title), 'COOKING|RECIPE') THEN 'Cooking'
    WHEN regexp_matches(upper(title), 'TRAVEL|VISIT') THEN 'Travel'
    WHEN regexp_matches(upper(title), 'MONEY|DOLLAR') OR title = '$' THEN 'Money/Business'
    WHEN regexp_matches(upper(title), 'GIVING|HELP|CHARITY') THEN 'Philanthropy'
    ELSE 'Entertainment' END"""

INTERACTIONS = "(like_count::HUGEINT + comment_count)"


def per_view_ratio(numerator: str, scale: int, at_most: str = "NULL") -> str:
    """Build SQL for `numerator / view_count` as `DECIMAL(5, scale)`, rounded in 128-bit integers."""
    rounded = f"""sign({numerator}) * sign(view_count)
        * ((2 * abs({numerator}) * {10**scale} + abs(view_count::HUGEINT))
           // nullif(2 * abs(view_count::HUGEINT), 0))"""
    unit = f"{10**-scale:.{scale}f}"
    return f"TRY_CAST(TRY_CAST(least({rounded}, {at_most}) AS INT) * {unit} AS DECIMAL(5,{scale}))"


def _duration_part(duration: str, group: int) -> str:
    pattern = "^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?"
    return f"('0' || coalesce(regexp_extract({duration}, '{pattern}', {group}), ''))::HUGEINT"


def format_duration_sql(duration: str) -> str:
    """Build SQL that formats an ISO 8601 duration as `H:MM:SS` or `M:SS`."""
    hours, minutes, seconds = (_duration_part(duration, group) for group in (1, 2, 3))
    return f"""if({hours} = 0, '', {hours} || if({minutes} < 10, ':0', ':'))
        || {minutes} || if({seconds} < 10, ':0', ':') || {seconds}"""


def threshold(source: str, by: str = "0") -> str:
    """Build a subquery for the exact 90th percentile of `view_count`, grouped by `by` as `grp`."""
    return f"""(
    SELECT grp, (CAST(10 * views + 9 * (n - 1) % 10 * (coalesce(next_views, views) - views)
                      AS DECIMAL(30, 0)) * 0.1)::DECIMAL(20, 1) AS view_threshold
    FROM (SELECT {by} AS grp, view_count::HUGEINT AS views, lead(view_count) OVER w AS next_views,
                 row_number() OVER w - 1 AS i, count(*) OVER (PARTITION BY {by}) AS n
          FROM {source} WHERE view_count IS NOT NULL
          WINDOW w AS (PARTITION BY {by} ORDER BY view_count))
    WHERE i = 9 * (n - 1) // 10)"""


def recent_threshold(table: str) -> str:
    """Build a scalar subquery for the trending threshold of `table`."""
    return f"(SELECT view_threshold FROM {threshold(f'(FROM {table} WHERE {RECENT_PREDICATE})')})"


def enriched_sql(table: str) -> str:
    """Build a subquery that adds the seven analytic columns to `table`."""
    hours, minutes, seconds = (_duration_part("duration", group) for group in (1, 2, 3))
    return f"""(
    SELECT * EXCLUDE (length),
           TRY_CAST(length AS INT) AS duration_seconds,
           {CATEGORY} AS content_category,
           {per_view_ratio(f"5000 * {INTERACTIONS}", 2, at_most="10000")} AS performance_score,
           {per_view_ratio(f"100 * {INTERACTIONS}", 2)} AS engagement_rate,
           coalesce(view_count >= {recent_threshold(table)}, false) AS is_trending,
           CASE WHEN length < 60 THEN 'Short (<1min)' WHEN length < 300 THEN 'Medium (1-5min)'
                WHEN length < 1200 THEN 'Long (5-20min)' ELSE 'Extended (20min+)'
           END AS video_length_category,
           {per_view_ratio("like_count::HUGEINT", 4)} AS like_ratio
    FROM (SELECT *, 3600 * {hours} + 60 * {minutes} + {seconds} AS length FROM {table}))"""


def _parse_count(alias: str, column: str) -> str:
    raw_value = f"coalesce({alias}, {column}, '0')"
    return f"TRY_CAST(regexp_extract({raw_value}, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS {column}"


def typed(source: str) -> str:
    """Build a subquery that casts the raw fields in `source` and adds a `reject_reason`."""
    return rf"""(
    SELECT *, CASE WHEN video_id IS NULL THEN 'missing_id'
                   WHEN title IS NULL THEN 'missing_title'
                   WHEN published_at IS NULL THEN 'bad_date'
                   WHEN duration IS NULL THEN 'missing_duration'
                   WHEN view_count IS NULL OR like_count IS NULL OR comment_count IS NULL
                   THEN 'bad_count' END AS reject_reason
    FROM (SELECT * REPLACE (
              coalesce(id, video_id) AS video_id,
              CASE WHEN published_at NOT LIKE '0000%' AND regexp_full_match(published_at,
                  '\d\d\d\d-\d\d-\d\d'
                  || '([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
              THEN TRY_CAST(regexp_extract(published_at, '^.{{10}}(.{{9}}(\.\d{{1,6}})?)?')
                            AS TIMESTAMP) END AS published_at,
              {_parse_count("views", "view_count")},
              {_parse_count("likes", "like_count")},
              {_parse_count("comments", "comment_count")})
          FROM {source}))"""


RECORDS_CTES = f"""
records AS {typed("(SELECT DISTINCT * FROM video_records)")},
accepted AS (FROM records WHERE reject_reason IS NULL),
latest AS (
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY extracted_at DESC, record_id DESC) = 1
)"""

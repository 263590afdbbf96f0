"""Additive video aggregates (sums and counts) used to derive the dashboard metrics.

Unlike means, they can be re-aggregated, so one fine-grained summary of the core table rolls up
to any coarser report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.aggregates import mean_of_hundredths

DAY_COLUMN = "published_date"

# Maps each summary column to its required source column and the SQL expression to sum.
# Decimals with a scale of 2 are summed as integer hundredths, which is exact.
_SUM_TERMS = {
    "total_views": ("view_count", "view_count"),
    "total_likes": ("like_count", "like_count"),
    "total_comments": ("comment_count", "comment_count"),
    "views": ("view_count", "double(view_count)"),
    "viewed": ("view_count", "int(view_count IS NOT NULL)"),
    "engagement": ("engagement_rate", "bigint(engagement_rate * 100)"),
    "rated": ("engagement_rate", "int(engagement_rate IS NOT NULL)"),
    "score": ("performance_score", "bigint(performance_score * 100)"),
    "scored": ("performance_score", "int(performance_score IS NOT NULL)"),
    "trending_videos": ("is_trending", "int(is_trending)"),
}


def summarise(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys`, computing the `videos` count and each sum whose source column is present.

    `df` can hold video rows or an existing summary. Spark prunes any unused sums.
    """
    if "videos" in df.columns:
        terms = {name: name for name in ["videos", *_SUM_TERMS] if name in df.columns}
    else:
        terms = {
            name: term
            for name, (source, term) in _SUM_TERMS.items()
            if source in df.columns
        }
        terms["videos"] = "1"
    if DAY_COLUMN in keys and DAY_COLUMN not in df.columns:
        df = df.withColumn(DAY_COLUMN, F.to_date("published_at"))
    sum_exprs = (
        F.expr(f"coalesce(sum({term}), 0) AS {name}") for name, term in terms.items()
    )
    return df.groupBy(*keys).agg(*sum_exprs)


def mean_views() -> Column:
    """Return `avg_views` for a summary row, or null if none of its videos has a view count."""
    return F.try_divide("views", "viewed").alias("avg_views")


def mean_engagement() -> Column:
    """Return `avg_engagement` for a summary row."""
    return mean_of_hundredths(F.col("engagement"), F.col("rated")).alias(
        "avg_engagement"
    )


def mean_score() -> Column:
    """Return `avg_score` for a summary row."""
    return mean_of_hundredths(F.col("score"), F.col("scored")).alias("avg_score")

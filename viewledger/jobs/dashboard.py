"""Job that builds all dashboard reports in one run."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from viewledger.operators import reports
from viewledger.operators.summaries import DAY_COLUMN, summarise
from viewledger.sources.scratch import checkpointed
from viewledger.sources.tables import TableSet

# Reports included in `unpivot_metrics`, mapped to the column that identifies their rows, if any.
REPORT_ITEM_COLUMNS = {
    "headline_metrics": None,
    "daily_timeline": "published_date",
    "category_distribution": "content_category",
    "category_performance": "content_category",
    "length_performance": "video_length_category",
    "trending_summary": "top_category",
    "top_by_views": "video_id",
    "health_status": None,
}
HEALTH_METRICS = ("total_records", "issues", "completeness")


def publish_dashboard(
    core_df: DataFrame,
    in_range_df: DataFrame,
    output: TableSet,
    now: datetime,
    categories: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Write each report to its own table, publish them together and return them by name.

    `in_range_df` holds the videos of the enriched `core_df` that pass the date filter. The health
    panel ignores the filters. All other metrics come from a single scan, aggregated into a summary
    whose size depends only on the number of days. The three video lists each read only the columns
    they need.
    """
    filtered_df = reports.filter_by_categories(in_range_df, categories)
    aggregated_df = summarise(
        filtered_df,
        DAY_COLUMN,
        "content_category",
        "video_length_category",
        "is_trending",
    )
    summary_df = checkpointed(aggregated_df).coalesce(1)
    return output.replace(
        {
            "headline_metrics": reports.headline_metrics(summary_df),
            "daily_timeline": reports.daily_timeline(summary_df),
            "category_distribution": reports.category_distribution(summary_df),
            "category_performance": reports.category_performance(summary_df),
            "length_performance": reports.length_performance(summary_df),
            "trending_summary": reports.trending_summary(summary_df),
            "performance_points": reports.performance_points(filtered_df),
            "trending_videos": reports.trending_list(filtered_df),
            "top_by_views": reports.format_most_viewed(
                reports.most_viewed(filtered_df)
            ),
            "health_status": reports.health_status(core_df, now),
        }
    )


def unpivot_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the published reports' numeric columns into `report`, `item`, `metric`, `value`."""
    tables = {
        **tables,
        "health_status": tables["health_status"].select(*HEALTH_METRICS),
    }
    unpivoted_dfs = []
    for report_name, item_column in REPORT_ITEM_COLUMNS.items():
        report_df = tables[report_name]
        metrics = [
            field.name
            for field in report_df.schema
            if isinstance(field.dataType, NumericType)
        ]
        wide_df = report_df.select(
            F.lit(report_name).alias("report"),
            (F.col(item_column).cast("string") if item_column else F.lit("all")).alias(
                "item"
            ),
            *(F.col(metric).cast("double") for metric in metrics),
        )
        unpivoted_dfs.append(
            wide_df.unpivot(["report", "item"], metrics, "metric", "value")
        )
    return reduce(DataFrame.unionByName, unpivoted_dfs)

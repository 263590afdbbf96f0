"""Cluster videos into performance segments by views, engagement and duration.

Plain k-means would scan the table dozens of times, and its result would depend on how the rows
are partitioned. Instead, one scan bins the videos into a coarse grid, initial centres are fitted on
that grid, and k-means over all videos only has to refine them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.models.clustering import fit_kmeans
from viewledger.sources.scratch import checkpointed

log = logging.getLogger(__name__)

NUM_SEGMENTS = 6
FEATURES = {
    "log_views": "view_count",
    "log_engagement": "engagement_rate",
    "log_seconds": "duration_seconds",
}

# Grid steps per feature, which limits the grid to 33**3 cells.
GRID_STEPS = 32
# K-means stops once no centre moves further than this, in standard deviations.
TOLERANCE = 0.02
MAX_PASSES = 20
# Round means to mask floating-point differences caused by distributed summation order.
DECIMAL_PLACES = 6


@dataclass(frozen=True)
class _FeatureStats:
    """The range and standard deviation of a non-constant feature."""

    name: str
    low: float
    high: float
    deviation: float

    def scaled(self) -> str:
        """Return a SQL expression that scales the feature to unit variance."""
        return f"{self.name} / {self.deviation:.{DECIMAL_PLACES}e}"

    def step(self) -> Column:
        """Return the feature's bin index on the grid."""
        return F.floor(
            (F.col(self.name) - self.low) / (self.high - self.low) * GRID_STEPS
        )


def segment_videos(videos: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return the three features and `segment` of each video with views, engagement and a duration.

    Segments are numbered from 0 in order of their mean views.
    """
    valid_videos = videos.filter("view_count > 0 AND duration_seconds > 0")
    log_columns = [F.log1p(source).alias(name) for name, source in FEATURES.items()]
    points = checkpointed(valid_videos.select("video_id", *log_columns)).filter(
        "log_engagement >= 0"
    )
    features = _get_varying_features(points)
    if not features:
        return points.withColumn("segment", F.lit(0))

    cell_means, cell_counts = _group_means(
        points, features, F.struct(*(feature.step() for feature in features))
    )
    centres = fit_kmeans(cell_means, cell_counts, num_segments)
    for _ in range(MAX_PASSES):
        prev_centres = centres
        centres = _group_means(
            points, features, _nearest_centre_index(features, centres)
        )[0]
        if (
            prev_centres.shape == centres.shape
            and np.abs(centres - prev_centres).max() <= TOLERANCE
        ):
            break
    else:
        log.warning("the segments were still moving after %d passes", MAX_PASSES)
    return points.withColumn(
        "segment", _nearest_centre_index(features, np.unique(centres, axis=0))
    )


def _get_varying_features(points: DataFrame) -> list[_FeatureStats]:
    summary = points.agg(
        *(F.struct(F.min(name), F.max(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    features = [
        _FeatureStats(name, *stats)
        for name, stats in zip(FEATURES, summary, strict=True)
    ]
    return [feature for feature in features if feature.low != feature.high]


def _group_means(
    points: DataFrame, features: list[_FeatureStats], group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled feature means and row count of each group, sorted by group key."""
    means = F.array(*(F.avg(F.expr(feature.scaled())) for feature in features)).alias(
        "mean"
    )
    groups = points.groupBy(group_key.alias("group")).agg(
        means, F.count("*").alias("size")
    )
    rows = sorted(groups.collect())
    return np.round([row.mean for row in rows], DECIMAL_PLACES), np.array(
        [row.size for row in rows], float
    )


def _nearest_centre_index(features: list[_FeatureStats], centres: np.ndarray) -> Column:
    """Return an expression for the index of the nearest centre."""

    def build_distance_sql(centre: list[float]) -> str:
        pairs = zip(features, centre, strict=True)
        return " + ".join(
            f"pow({feature.scaled()} - {coordinate}D, 2)"
            for feature, coordinate in pairs
        )

    distances = ", ".join(map(build_distance_sql, centres.tolist()))
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )

"""Entity resolution for channels with multiple handles, for example after a rename."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.graphs import find_connected_components
from viewledger.operators.records import coalesce_aliases
from viewledger.operators.skew import find_hot_keys, lookup_join
from viewledger.sources.scratch import checkpointed


def link_channels(records: DataFrame) -> DataFrame:
    """Group handles transitively connected by shared videos, keyed by their minimum handle.

    Each handle that lists a video is linked only to that video's minimum handle. This gives
    the same connected components as linking every pair, with only one edge per listing.
    """
    with_handle = records.filter(F.isnotnull("channel_handle"))
    listings = checkpointed(
        with_handle.select(
            F.col("channel_handle").alias("node"),
            coalesce_aliases("video_id").alias("video_id"),
        ).distinct()
    )
    valid_listings = listings.filter(F.col("video_id") != "")
    videos = checkpointed(
        valid_listings.groupBy("video_id").agg(
            F.min("node").alias("other"), F.count("*").alias("count")
        )
    )
    shared_videos = videos.filter(F.col("count") > 1).select("video_id", "other")
    edges = lookup_join(
        valid_listings,
        shared_videos,
        find_hot_keys(valid_listings, ["video_id"]),
        "node",
    )
    roots = find_connected_components(edges.select("node", "other"))

    # Attribute each video to its minimum handle so that it is counted only once.
    video_counts = videos.select(
        F.col("other").alias("node"), F.lit(1).alias("videos")
    ).union(listings.select("node", F.lit(0)))
    handles = video_counts.groupBy("node").agg(F.sum("videos").alias("videos"))
    members = checkpointed(
        handles.join(roots, "node", "left").select(
            F.col("node").alias("channel_handle"),
            F.coalesce("root", "node").alias("group_handle"),
            "videos",
        )
    )
    groups = members.groupBy("group_handle").agg(
        F.count("*").alias("group_size"), F.sum("videos").alias("group_videos")
    )
    hot_groups = find_hot_keys(members, ["group_handle"])
    return lookup_join(
        members.drop("videos"), groups, hot_groups, spread_by="channel_handle"
    )

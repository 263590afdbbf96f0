"""Discover themes in video titles to propose new categories.

Titles are too short to distinguish topics from boilerplate. However, channels tend to focus on a
few topics, while filler words appear across all channels. Words are therefore embedded by their
per-channel frequency (see `word_space`) and clustered by direction into themes. This needs no stop
word list and works for any vocabulary size and language, but it requires many channels.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.json_text import nested_literal
from viewledger.functions.words import distinct_words
from viewledger.models.word_space import dot, embed_words
from viewledger.operators.rows import top_n_per_key
from viewledger.operators.skew import find_hot_keys, lookup_join
from viewledger.session import run_concurrently
from viewledger.sources.scratch import checkpointed

NUM_THEMES = 12
NUM_KEYWORDS = 10

_RESTARTS = 4


def discover_themes(
    videos: DataFrame, themes: int = NUM_THEMES, keywords: int = NUM_KEYWORDS
) -> DataFrame:
    """Return one row per theme, ranked by size, with a proposed name, keywords and video count.

    Each video is assigned to the theme with the highest total word weight in its title. Scoring
    uses all of a theme's words; `keywords` only limits how many are listed. `share` is the
    fraction of all `videos`.
    """
    if themes < 2:
        raise ValueError(
            f"there must be at least two themes to tell apart, not {themes}"
        )
    word = F.explode(distinct_words(F.col("title"))).alias("word")
    video_words = videos.select("video_id", "channel_handle", "view_count", word)
    word_counts = checkpointed(video_words.groupBy("channel_handle", "word").count())
    weights = checkpointed(_theme_weights(embed_words(word_counts, themes), themes))

    top_words = top_n_per_key(weights, ["theme"], [F.desc("weight"), "word"], keywords)
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    theme_keywords = top_words.groupBy("theme").agg(sorted_words.alias("keywords"))
    return theme_keywords.join(_theme_sizes(video_words, weights), "theme").select(
        F.row_number()
        .over(Window.orderBy(F.desc("videos"), "keywords"))
        .alias("place"),
        F.initcap(F.get("keywords", 0)).alias("proposed_category"),
        "keywords",
        "videos",
        F.try_divide("videos", F.lit(videos.count())).alias("share"),
        "avg_views",
    )


def _theme_weights(embeddings: DataFrame, themes: int) -> DataFrame:
    """Cluster normalized embeddings with k-means, returning each `word`'s `theme` and `weight`."""
    nonzero = embeddings.withColumn("strength", dot("position", "position")).filter(
        "strength > 0"
    )
    unit_vector = F.transform("position", lambda value: value / F.sqrt("strength"))
    # Sort the words so the themes don't depend on how the videos were partitioned.
    words = checkpointed(
        nonzero.withColumn("features", array_to_vector(unit_vector)).orderBy("word")
    )
    if words.isEmpty():
        return words.select("word", F.lit(0).alias("theme"), F.lit(0.0).alias("weight"))
    make_kmeans = partial(KMeans, k=themes, weightCol="strength", predictionCol="theme")
    fit_tasks = (
        partial(make_kmeans(seed=seed).fit, words) for seed in range(_RESTARTS)
    )
    best_model = min(
        run_concurrently(words.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centres = [centre.tolist() for centre in best_model.clusterCenters()]
    centre = nested_literal(centres, "array<array<double>>")[F.col("theme")]
    return best_model.transform(words).select(
        "word", "theme", dot("position", centre).alias("weight")
    )


def _theme_sizes(video_words: DataFrame, weights: DataFrame) -> DataFrame:
    weighted_words = lookup_join(
        video_words, weights, find_hot_keys(video_words, ["word"]), "video_id"
    )
    video_columns = ["video_id", "view_count"]
    scores = (
        weighted_words.filter(F.isnotnull("theme"))
        .repartition("video_id")
        .groupBy(*video_columns, "theme")
        .agg(F.sum("weight").alias("score"))
    )
    best_theme = F.max_by("theme", F.struct("score", "theme"))
    assignments = scores.groupBy(*video_columns).agg(best_theme.alias("theme"))
    return assignments.groupBy("theme").agg(
        F.count("*").alias("videos"), F.avg("view_count").alias("avg_views")
    )

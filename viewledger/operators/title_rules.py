"""Label video titles using a user-defined table of keyword rules.

A rule matches if the title contains its keyword or, with `whole_title`, equals it. Matching is
case-insensitive and keywords are literal text. Matches are ranked by ascending priority (nulls
last), with ties broken by the lowest `rule_id`, and the first one is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from viewledger.functions.categories import DEFAULT_CATEGORY
from viewledger.functions.json_text import nested_literal
from viewledger.operators.rows import with_column_evaluated_once
from viewledger.operators.skew import find_hot_keys, fits_broadcast, lookup_join

# Up to MAX_INLINE_RULES rules are evaluated inline against every title. Larger rule sets are
# joined to the titles, using the first ANCHOR_LENGTH characters of each keyword as the join key.
MAX_INLINE_RULES = 500
ANCHOR_LENGTH = 6


def label_titles(videos: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each video's top-ranked `label` and `rule_id`, and its `matching_rules` count."""
    valid_rules = rules.filter(F.col("keyword") != "").withColumn(
        "keyword", F.upper("keyword")
    )
    titles = videos.select("video_id", F.upper("title").alias("title"))
    can_inline = valid_rules.count() <= MAX_INLINE_RULES and fits_broadcast(valid_rules)
    match_rules = _match_inline if can_inline else _match_by_join
    return match_rules(titles, valid_rules).select(
        "video_id",
        F.coalesce("label", F.lit(DEFAULT_CATEGORY)).alias("label"),
        "rule_id",
        F.coalesce("matching_rules", F.lit(0)).cast("int").alias("matching_rules"),
    )


def _precedence() -> Column:
    """Return the rule sort key. Structs compare field by field, so the smallest ranks first."""
    return F.struct(F.isnull("priority"), "priority", "rule_id", "label")


def _match_inline(titles: DataFrame, rules: DataFrame) -> DataFrame:
    """Match titles against an array literal of rules sorted by precedence, without a shuffle."""
    sorted_rules = rules.coalesce(1).sortWithinPartitions(_precedence())
    rule_dicts = [rule.asDict() for rule in sorted_rules.collect()]
    rules_array = nested_literal(rule_dicts, ArrayType(rules.schema))
    matches = F.filter(
        rules_array, lambda rule: _matches(rule["keyword"], rule["whole_title"])
    )
    best_match = F.get("hits", 0)
    return with_column_evaluated_once(titles, "hits", matches).select(
        "video_id",
        best_match["label"].alias("label"),
        best_match["rule_id"].alias("rule_id"),
        F.array_size("hits").alias("matching_rules"),
    )


def _matches(keyword: Column, whole_title: Column) -> Column:
    title = F.col("title")
    return title.contains(keyword) & (
        ~whole_title.eqNullSafe(True) | (title == keyword)
    )


def _match_by_join(titles: DataFrame, rules: DataFrame) -> DataFrame:
    """Join title n-grams to keyword prefixes, then filter the candidates on the full keyword."""
    keyed_rules = rules.withColumn("anchor", F.substring("keyword", 1, ANCHOR_LENGTH))
    lengths = [
        length
        for (length,) in keyed_rules.select(F.length("anchor")).distinct().collect()
    ]
    title = F.col("title")
    start_positions = F.sequence(F.lit(1), F.length(title))
    ngrams_by_length = F.transform(
        F.lit(lengths).cast("array<int>"),
        lambda length: F.transform(
            start_positions, lambda start: title.substr(start, length)
        ),
    )
    ngrams = titles.filter(title != "").withColumn(
        "anchor", F.explode(F.array_distinct(F.flatten(ngrams_by_length)))
    )
    candidates = lookup_join(
        ngrams, keyed_rules, find_hot_keys(ngrams, ["anchor"]), "video_id"
    )
    best_matches = (
        candidates.filter(_matches(F.col("keyword"), F.col("whole_title")))
        .groupBy("video_id")
        .agg(F.min(_precedence()).alias("winner"), F.count("*").alias("matching_rules"))
        .select("video_id", "winner.label", "winner.rule_id", "matching_rules")
    )
    return titles.select("video_id").join(best_matches, "video_id", "left")

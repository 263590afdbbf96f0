"""An exact Jaccard self-join on word shingles, using adaptive prefix filtering.

If two sets with the same token ordering share `n` tokens, the first `k` of these lie within the
first `size - n + k` tokens of both. Candidates come from joining the prefixes for `k = 1`. Each
document then extends its prefix to its own `k`, chosen by estimated cost, and a candidate pair is
verified only if its prefix overlap reaches the smaller `k` of the two. This follows Wang, Li and
Feng, "Can We Beat the Prefix Filtering?" (2012).

A document's set is its distinct shingles of `shingle_words` words, after lowercasing A to Z and
splitting on ASCII whitespace. A shorter text forms one shingle, and a null or blank text has no
shingles and no links. Shingles are compared by 64-bit fingerprints. Two documents are linked if
their Jaccard similarity is at least `threshold`, in exact arithmetic. Columns other than `doc_id`
and `text` are ignored.
"""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.llm.frames import release_shuffles, scratch_table
from viewledger.llm.shingle_sets import build_ordered_sets
from viewledger.operators.graphs import find_connected_components
from viewledger.operators.skew import find_hot_keys, lookup_join
from viewledger.sources.scratch import checkpointed

THRESHOLD = 0.75
SHINGLE_WORDS = 5

# Each token's posting list is joined in slices of about this many rows.
SLICE_ROWS = 256

# Hot key threshold for salting, set low because rows that carry a whole set are wide.
HOT_SET_ROWS = 1000


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Only connectivity matters here, so large groups don't need all-pairs comparison. Each document
    is first compared with the most central sets that share its prefix tokens, which connects nearly
    all of a group in linear time. The prefix join then finds all remaining cross-component links.

    Rows with the same id belong to the same component. Rows with a null id have a null component.
    """
    min_jaccard = _as_fraction(threshold)
    with scratch_table(
        build_ordered_sets(documents, shingle_words, min_jaccard, block_bytes), "sets"
    ) as sets:
        eligible_sets = sets.filter(F.isnotnull("shared"))
        distinct_sets, duplicate_links = _deduplicate_sets(eligible_sets)
        central_links = _verified(
            _pair_with_central_sets(eligible_sets, distinct_sets, min_jaccard),
            eligible_sets,
            min_jaccard,
        )
        roots = _find_component_roots(central_links.union(duplicate_links))
        candidates = _generate_candidates(
            eligible_sets, _with_component(distinct_sets, roots), min_jaccard
        )
        if not candidates.isEmpty():
            roots = _find_component_roots(
                _verify_candidates(candidates, eligible_sets, min_jaccard)
                .drop("jaccard")
                .union(roots)
            )
        sizes = sets.select("doc_id", F.col("size").alias("n_shingles"))
        return checkpointed(_with_component(sizes, roots))


def similar_pairs(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return every linked pair as `doc_id`, the greater `other_id` and their `jaccard` similarity.

    Documents with identical sets are represented by the one with the minimum id, and the others
    link only to it. Rows with a null id have no links, and pairs with the same id are excluded.
    """
    min_jaccard = _as_fraction(threshold)
    with scratch_table(
        build_ordered_sets(documents, shingle_words, min_jaccard, block_bytes), "sets"
    ) as sets:
        eligible_sets = sets.filter(F.isnotnull("shared"))
        distinct_sets, duplicate_links = _deduplicate_sets(eligible_sets)
        singletons = distinct_sets.withColumn("component_id", F.col("set_id"))
        links = _verify_candidates(
            _generate_candidates(eligible_sets, singletons, min_jaccard),
            eligible_sets,
            min_jaccard,
        ).union(duplicate_links)
        return checkpointed(
            links.filter(F.col("doc_id") != F.col("other_id")).distinct()
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the minimum id in each of the `near_duplicate_groups`, with all its columns.

    If several rows have that id, the one with the longest text is kept. All null-id rows are kept.
    """
    groups = near_duplicate_groups(documents, **options)
    canonical_ids = (
        groups.filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
        .distinct()
    )
    release_shuffles(documents.sparkSession)
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    text = F.col("row.text")
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.octet_length(text).desc(), text
    )
    longest_per_id = rows.withColumn("turn", F.row_number().over(longest_first)).filter(
        "turn = 1"
    )
    deduplicated = longest_per_id.join(canonical_ids, "doc_id", "left_semi").select(
        "row.*"
    )
    return deduplicated.union(documents.filter(F.isnull("doc_id")))


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return `count * fraction`, rounded up."""
    scaled = count * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator))


def _prefix(min_jaccard: Fraction, matches: Column | int) -> Column:
    """Return the prefix of `shared` that must have `matches` tokens in common with any similar set."""
    length = F.size("shared") - _ceil_fraction(F.col("size"), min_jaccard) + matches
    return F.slice("shared", 1, length.cast("int"))


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the canonical (minimum) ids of each distinct set, and links to their duplicates."""
    ids = sets.select("set_id", "doc_id", "content")
    canonical_ids = ids.groupBy("content").agg(
        F.min(F.struct("doc_id", "set_id")).alias("first")
    )
    hot_keys = find_hot_keys(ids, ["content"], HOT_SET_ROWS)
    members = checkpointed(
        lookup_join(ids, canonical_ids, hot_keys, "set_id").drop("content")
    )
    is_canonical = F.col("set_id") == F.col("first.set_id")
    duplicate_links = members.filter(~is_canonical).select(
        "first.doc_id", "doc_id", F.lit(1.0)
    )
    return members.filter(is_canonical).select("set_id", "doc_id"), duplicate_links


def _pair_with_central_sets(
    sets: DataFrame, chosen: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Pair each `chosen` set with the most central sets for its first and last prefix tokens."""
    prefixes = sets.select(
        "set_id", "centrality", _prefix(min_jaccard, 1).alias("prefix")
    )
    sets_by_token = prefixes.withColumn("token", F.explode("prefix")).groupBy("token")
    # Duplicates are equally central; a tiny id hash term breaks ties the same way for all tokens.
    score = F.col("centrality") + F.hash("set_id") / 2.0**48
    central_sets = sets_by_token.agg(F.max_by("set_id", score).alias("leader"))
    boundary_tokens = F.array(F.element_at("prefix", 1), F.element_at("prefix", -1))
    probes = prefixes.select("set_id", F.explode(boundary_tokens).alias("token"))
    probes = checkpointed(probes.join(chosen, "set_id", "left_semi"))
    joined = lookup_join(
        probes, central_sets, find_hot_keys(probes, ["token"], HOT_SET_ROWS), "set_id"
    )
    pairs = joined.select(F.col("set_id").alias("left"), F.col("leader").alias("right"))
    return checkpointed(pairs.filter(F.col("left") != F.col("right")).distinct())


def _cross_component_prefix_tokens(
    sets: DataFrame, components: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return one row per set and prefix token, for tokens in the prefixes of multiple components.

    `in_majority` marks the component with the most postings for the token; `slices` is the number
    of parts its posting list is split into for the join.
    """
    num_shared = F.size("shared").cast("long").alias("n_shared")
    prefixes = sets.select(
        "set_id", "size", num_shared, _prefix(min_jaccard, 1).alias("prefix")
    )
    postings = prefixes.join(components, "set_id").select(
        "set_id",
        "component_id",
        "size",
        "n_shared",
        F.posexplode("prefix").alias("place", "token"),
    )
    by_token = postings.groupBy("token", "component_id").count().groupBy("token")
    token_stats = by_token.agg(
        F.count("*").alias("components"),
        F.max_by("component_id", "count").alias("majority"),
        F.ceil(F.sum("count") / SLICE_ROWS).alias("slices"),
    )
    # Checkpoint the tokens so this is a plain shuffle join, whose skewed partitions Spark splits.
    cross_component = postings.join(
        checkpointed(token_stats.filter("components > 1")), "token"
    )
    return checkpointed(
        cross_component.select(
            *("token", "slices", "set_id", "component_id", "size"),
            (F.col("n_shared") - F.col("place")).alias("remaining"),
            (F.col("component_id") == F.col("majority")).alias("in_majority"),
        )
    )


def _generate_candidates(
    sets: DataFrame, components: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return cross-component pairs that share a prefix token and pass the positional filter."""
    postings = _cross_component_prefix_tokens(sets, components, min_jaccard)
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    # The overlap must cover a larger fraction of the smaller set, so a shorter prefix suffices.
    short_prefix_postings = postings.filter(
        F.col("remaining") >= _ceil_fraction(2 * F.col("size"), overlap_ratio)
    )
    # `meets_majority` is part of the join key, so the majority component never joins with itself.
    majority_flags = F.when(F.col("in_majority"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    smaller = short_prefix_postings.select(
        "*",
        F.pmod(F.xxhash64("set_id"), F.col("slices")).alias("slice"),
        F.explode(majority_flags).alias("meets_majority"),
    )
    larger = postings.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        F.col("in_majority").alias("meets_majority"),
    )
    joined = larger.alias("a").join(
        smaller.alias("b"), ["token", "slice", "meets_majority"]
    )
    min_overlap = _ceil_fraction(F.col("a.size") + F.col("b.size"), overlap_ratio)
    candidates = joined.filter(
        (F.col("a.component_id") != F.col("b.component_id"))
        & (F.struct("a.size", "a.set_id") > F.struct("b.size", "b.set_id"))
        & (F.least("a.remaining", "b.remaining") >= min_overlap)
    )
    return checkpointed(
        candidates.select("a.set_id", "b.set_id").toDF("left", "right").distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Verify the candidates whose extended prefix overlap reaches the smaller of their `matches`."""
    prefix = _prefix(min_jaccard, F.col("matches")).alias("prefix")
    pairs = _join_pair_sets(candidates, sets.select("set_id", "matches", prefix))
    prefix_overlap = F.size(F.array_intersect("a.prefix", "b.prefix"))
    filtered_pairs = pairs.filter(prefix_overlap >= F.least("a.matches", "b.matches"))
    return _verified(
        checkpointed(filtered_pairs.select("left", "right")), sets, min_jaccard
    )


def _verified(pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Intersect the full sets of `pairs` and return the links that meet `min_jaccard`."""
    release_shuffles(pairs.sparkSession)
    overlaps = _join_pair_sets(
        pairs, sets.select("set_id", "doc_id", "size", "shared")
    ).select(
        F.least("a.doc_id", "b.doc_id").alias("doc_id"),
        F.greatest("a.doc_id", "b.doc_id").alias("other_id"),
        (F.col("a.size") + F.col("b.size")).alias("sizes"),
        F.size(F.array_intersect("a.shared", "b.shared")).alias("common"),
    )
    intersection_size = F.col("common").cast("long")
    union_size = F.col("sizes") - F.col("common")
    links = checkpointed(overlaps).filter(
        intersection_size * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )
    release_shuffles(pairs.sparkSession)
    return links.select(
        "doc_id", "other_id", (intersection_size / union_size).alias("jaccard")
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join the sets with ids `left` and `right` onto each pair as the structs `a` and `b`."""
    set_ids = pairs.select(F.explode(F.array("left", "right")).alias("set_id"))
    hot_keys = find_hot_keys(set_ids, ["set_id"], HOT_SET_ROWS)
    referenced_sets = sets.join(set_ids.distinct(), "set_id", "left_semi")
    joined = pairs
    for join_key, other_key, alias in (("left", "right", "a"), ("right", "left", "b")):
        lookup = referenced_sets.select(
            F.col("set_id").alias(join_key), F.struct("*").alias(alias)
        )
        joined = lookup_join(
            joined, lookup, replace(hot_keys, columns=(join_key,)), other_key
        )
    return joined


def _find_component_roots(links: DataFrame) -> DataFrame:
    edges = links.select(
        F.col("doc_id").alias("node"), F.col("other_id").alias("other")
    )
    return find_connected_components(edges).toDF("doc_id", "root")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "doc_id", "left")
    return joined.select(
        *df.columns, F.coalesce("root", "doc_id").alias("component_id")
    )

"""Tests for operators that replace windows and joins on large groups, using brute-force checks."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_as_dict, collect_sorted_rows
from viewledger.operators import graphs, ordering, percentiles
from viewledger.operators.skew import HotKeys, find_hot_keys, lookup_join


def reference_percentile(values, percent):
    values = sorted(values)
    index, fraction = divmod(Fraction(percent, 100) * (len(values) - 1), 1)
    return values[index] + (fraction and fraction * (values[index + 1] - values[index]))


def distributions():
    rng = Random(0)
    return {
        "single": [-5],
        "tied": [7] * 50,
        "worked example": [1000, 5000, 10_000, 50_000, 100_000, 500_000, 1_000_000],
        "extremes": [-(2**63), -(2**63) + 1, 2**63 - 2, 2**63 - 1],
        "heavy tail": [int(rng.lognormvariate(8, 3)) - 20 for _ in range(3000)],
        "within one band": [
            2**62 + rng.randrange(10**digits) for digits in (2, 6, 15) * 500
        ],
    }


@pytest.mark.parametrize("name", distributions())
def test_exact_percentile(spark, name):
    values = distributions()[name]
    df = make_df(spark, [(value,) for value in [*values, None]], "value bigint")
    for percent in (0, 50, 90, 100):
        actual = percentiles.exact_percentile(df, "value", percent)
        assert Fraction(actual) == reference_percentile(values, percent)


def test_exact_percentile_returns_none_for_all_null_input(spark):
    assert (
        percentiles.exact_percentile(make_df(spark, [(None,)], "v bigint"), "v", 90)
        is None
    )


@pytest.mark.parametrize("percent", [0, 33, 90, 100])
@pytest.mark.parametrize("session_name", ["spark", "crowded_spark"])
def test_grouped_percentile(request, session_name, percent):
    session = request.getfixturevalue(session_name)
    groups = {**distributions(), None: [1, 2, 4, 8]}
    pairs = [(name, value) for name, values in groups.items() for value in values]
    df = make_df(session, [*pairs, ("only null", None)], "name string, value bigint")
    result_df = percentiles.grouped_percentile(
        df, find_hot_keys(df, ["name"]), "value", percent
    )
    assert {name: Fraction(value) for name, value in result_df.collect()} == {
        name: reference_percentile(values, percent) for name, values in groups.items()
    }


def test_count_below(spark):
    values = distributions()["heavy tail"]
    counts_df = make_df(spark, Counter(values).items(), "value bigint, count bigint")
    actual = collect_as_dict(
        percentiles.with_count_below(counts_df, [], "value"), "value", "below"
    )
    assert actual == {
        value: sum(other < value for other in values) for value in set(values)
    }


@pytest.fixture(scope="module")
def events():
    """Return sorted (key, time, amount) rows, heavily skewed towards two keys, one of them null."""
    sizes = {None: 40, "a": 1, "b": 3, "hot": 200, "warm": 4}
    return [
        (key, time, time * 7 % 5) for key, size in sizes.items() for time in range(size)
    ]


@pytest.fixture(scope="module")
def shuffled_events(crowded_spark, events):
    return make_df(
        crowded_spark, Random(0).sample(events, len(events)), "key string, t int, n int"
    )


def test_find_hot_keys_returns_keys_above_threshold(shuffled_events):
    hot_df = shuffled_events.filter(
        find_hot_keys(shuffled_events, ["key"]).contains_row()
    )
    assert {row.key for row in hot_df.collect()} == {None, "hot", "warm"}


def test_default_hot_key_threshold_uses_row_count_and_partition_size(spark):
    key = (
        F.when(F.col("id") < 700_000, -1)
        .when(F.col("id") < 850_000, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(2_000_000).select(key.alias("key"))
    hot_df = df.filter(find_hot_keys(df, ["key"]).contains_row())
    assert collect_sorted_rows(hot_df.distinct()) == [(-1,)]
    assert not find_hot_keys(df.limit(1000), ["key"])


def test_global_row_number_follows_sort_order(shuffled_events, events):
    numbered_df = ordering.with_global_row_number(
        shuffled_events, ["key", "t"], "place"
    )
    assert numbered_df.orderBy("place").collect() == [
        (*row, n) for n, row in enumerate(events, 1)
    ]


def test_running_totals_and_lag_lead_span_slice_boundaries(shuffled_events, events):
    def add_window_columns(df, groups):
        return groups.with_neighbours(
            groups.with_running_total(df, F.col("n"), "total"), ["t"]
        )

    hot_keys = find_hot_keys(shuffled_events, ["key"])
    result_df = ordering.apply_over_groups(
        shuffled_events, hot_keys, "t", add_window_columns
    )
    expected = []
    for key, group in groupby(events, lambda row: row[0]):
        _, times, amounts = zip(*group)
        for values in zip(
            times, accumulate(amounts), [None, *times], [*times[1:], None]
        ):
            expected.append((key, *values))
    assert collect_sorted_rows(
        result_df, "key", "t", "total", "previous.t", "next.t"
    ) == sorted(expected, key=repr)


def test_lookup_join_salts_hot_keys_without_changing_results(
    crowded_spark, shuffled_events
):
    lookup_df = make_df(
        crowded_spark, [(None, 0), ("a", 1), ("hot", 2)], "key string, found int"
    )
    unsalted_df = lookup_join(shuffled_events, lookup_df, HotKeys(("key",), ()), "t")
    salted_df = lookup_join(
        shuffled_events, lookup_df, find_hot_keys(shuffled_events, ["key"]), "t"
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert collect_as_dict(unsalted_df, "key", "found") == {
        None: 0,
        "a": 1,
        "b": None,
        "hot": 2,
        "warm": None,
    }
    key_partitions = salted_df.select(
        "key", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in key_partitions if row.key == "hot"}) > 1


@pytest.mark.parametrize("short_links", [0, 5, 100])
def test_in_row_chain_traversal_matches_pointer_doubling(spark, short_links):
    def make_chain(length, last_node):
        return list(pairwise([*map(str, range(length)), last_node]))

    chains = {
        "complete": make_chain(37, None),
        "power of two": make_chain(16, None),
        "loop": make_chain(20, "11"),
        "self loop": make_chain(2, "1"),
        "dangling": make_chain(3, "gone"),
        "with strays": make_chain(4, None) + [(f"stray{n}", "2") for n in range(9)],
        "no start": [("5", "6")],
    }
    expected = []
    for name, links in chains.items():
        path = ["0"]
        while (node := dict(links).get(path[-1])) and node not in path:
            path.append(node)
        expected += [(name, step, node) for step, node in enumerate(path)]
    rows = [(name, *link) for name, links in chains.items() for link in links]
    links = make_df(spark, rows, "chain string, node string, next string")
    result_df = graphs.traverse_chains(links, ["chain"], "0", short_links)
    assert collect_sorted_rows(result_df, "chain", "step", "node") == sorted(
        expected, key=repr
    )


def test_connected_components(crowded_spark):
    nodes = Random(0).sample(range(1000), 200)
    path = nodes[:120]
    star = nodes[120:180]
    ring = nodes[180:198]
    pair = nodes[198:]
    edges = [
        *pairwise(path),
        *((max(star), node) for node in star),
        *pairwise(ring * 2),
        pair,
    ]
    roots_df = graphs.find_connected_components(
        make_df(crowded_spark, edges, "node int, other int")
    )
    expected = [
        (n, min(comp))
        for comp in (path, star, ring, pair)
        for n in comp
        if n != min(comp)
    ]
    assert collect_sorted_rows(roots_df) == sorted(expected, key=repr)

"""Column expressions, against worked examples and against plain Python."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tests.building import make_df
from viewledger.functions import durations, formatting, parsing, ratios, times
from viewledger.functions.categories import CategoryRule, content_category
from viewledger.functions.json_text import parse_document
from viewledger.schemas import TEXT, struct

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_to_values(spark, column_fn, expected, data_type)))
        == expected
    )


def scores(spark, counts, strict=False):
    df = make_df(spark, counts, "views bigint, likes bigint, comments bigint")
    columns = [
        ratios.performance_score(df.views, df.likes, df.comments, strict),
        ratios.engagement_rate(df.views, df.likes, df.comments, strict),
        ratios.like_ratio(df.views, df.likes, strict),
        ratios.engagement_fraction(df.views, df.likes, df.comments, strict),
    ]
    return [tuple(row) for row in df.select(*columns).collect()]


def test_durations(spark):
    def build_duration_struct(duration):
        seconds = durations.duration_seconds(duration)
        bucket = F.substring_index(durations.length_category(seconds), " ", 1)
        return F.struct(durations.duration_readable(duration), seconds, bucket)

    expected = {
        "PT1H30M45S": ("1:30:45", 5445, "Extended"),
        "PT2H": ("2:00:00", 7200, "Extended"),
        "PT59S": ("0:59", 59, "Short"),
        "PT1M": ("1:00", 60, "Medium"),
        "PT5M": ("5:00", 300, "Long"),
        "PT20M": ("20:00", 1200, "Extended"),
        "PT90M": ("90:00", 5400, "Extended"),
        "PT0H100S": ("0:100", 100, "Medium"),
        "PT007M009S": ("7:09", 429, "Long"),
        "PT5Mjunk": ("5:00", 300, "Long"),
        "PT14S3M": ("0:14", 14, "Short"),
        "PT596523H14M7S": ("596523:14:07", 2**31 - 1, "Extended"),
        "PT596523H14M8S": ("596523:14:08", None, "Extended"),
        f"PT{'9' * 400}H": (f"{'9' * 400}:00:00", None, "Extended"),
        **dict.fromkeys(
            [None, "", "PT", "P1DT2H", " PT4M", "pt4m"], ("0:00", 0, "Short")
        ),
    }
    assert_maps(spark, build_duration_struct, expected)


def test_duration_class_uses_leading_unit(spark):
    expected = {
        "PT75M": "Short (Under 10min)",
        "PT1H5M": "Long (Over 1hr)",
        "PT30S": "Medium (10min-1hr)",
        None: "Medium (10min-1hr)",
    }
    assert_maps(spark, durations.duration_class, expected)


def test_categories(spark):
    expected = {
        "Amazing Challenge Video": "Challenge",
        "DOLLAR challenge accepted": "Challenge",
        "Old TVs": "Challenge",
        "First reaction": "Reaction",
        "Shop displays": "Gaming",
        "Crème recipe": "Cooking",
        "Rome revisited": "Travel",
        "$": "Money/Business",
        "An unhelpful tip": "Philanthropy",
        "I gave away $1000": "Entertainment",
        None: "Entertainment",
    }
    assert_maps(spark, lambda title: content_category(F.upper(title)), expected)


def test_categories_accept_custom_rules(spark):
    rules = [CategoryRule("Prizes", ("$", "win"))]
    expected = {"Pay $5": "Prizes", "Twins": "Prizes", "Old TVs": "Entertainment"}
    assert_maps(spark, lambda title: content_category(F.upper(title), rules), expected)


def test_ratios(spark):
    expected = {
        (1_000_000, 50_000, 5_000): ("100", "5.5", "0.05", "0.055"),
        (100_000, 1_000, 5): ("50.25", "1.01", "0.01", "0.0101"),
        (100_000, -1_000, -5): ("-50.25", "-1.01", "-0.01", "-0.0101"),
        (0, 0, 0): ("100", None, None, None),
        (1_000, 1, None): ("100", None, "0.001", None),
        (1, 10, 0): ("100", None, None, None),
        (5, -1, 0): (None, "-20", "-0.2", "-0.2"),
        # The rate is just under 1.005, so double rounding would incorrectly give 1.01.
        (2 * 10**18, 201 * 10**14 - 1, 0): ("50.25", "1.00", "0.01", "0.01"),
        (2**63 - 1, 2**63 - 1, 2**63 - 1): ("100", "200", "1", "2"),
    }
    assert scores(spark, expected) == [
        tuple(text and Decimal(text) for text in texts) for texts in expected.values()
    ]


counts = st.integers(-50, 3000) | st.integers(-(2**63), 2**63 - 1)


@few_examples
@given(
    st.lists(st.tuples(counts.filter(bool), counts, counts), min_size=60, max_size=60)
)
def test_ratios_match_exact_fractions(spark, rows):
    def to_decimal_or_none(value, scale):
        unscaled = int(abs(value) * 10**scale + Fraction(1, 2)) * (
            -1 if value < 0 else 1
        )
        return Decimal(unscaled).scaleb(-scale) if abs(unscaled) < 10**5 else None

    assert scores(spark, rows) == [
        (
            to_decimal_or_none(min(100, Fraction(5000 * (likes + comments), views)), 2),
            to_decimal_or_none(Fraction(100 * (likes + comments), views), 2),
            to_decimal_or_none(Fraction(likes, views), 4),
            to_decimal_or_none(Fraction(likes + comments, views), 4),
        )
        for views, likes, comments in rows
    ]


def test_strict_ratios_raise_only_on_overflow(spark):
    assert scores(spark, [(0, 1, 1)], strict=True) == [(100, None, None, None)]
    with pytest.raises(PySparkException, match="engagement_rate does not fit"):
        scores(spark, [(1, 9, 1)], strict=True)


def test_parse_count(spark):
    expected = {
        "7": 7,
        "+7": 7,
        "  -7 ": -7,
        "0" * 30 + "7": 7,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        [None, "", "1,204", "7.0", "3e4", "\t7", "7\n", "٧", str(2**63)]
    )
    assert_maps(spark, parsing.parse_count, expected)


def test_parse_timestamp_ignores_time_zones(crowded_spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30:00-08:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01 23:59:59.9999999Z": datetime(2024, 1, 1, 23, 59, 59, 999_999),
    }
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "2024-01-01T24:00:00",
            "2024-01-01T10:00",
            "2024-1-1",
            "2024",
            "",
            "now",
        ]
    )
    assert_maps(crowded_spark, parsing.parse_timestamp, expected)


def test_time_helpers_ignore_daylight_saving(crowded_spark):
    expected = {
        datetime(2024, 3, 10, 2, 30): ("2024-03-10T02:30:00", datetime(2024, 3, 10, 2)),
        datetime(1969, 1, 1, 0, 0, 0, 2500): (
            "1969-01-01T00:00:00.002500",
            datetime(1969, 1, 1),
        ),
    }

    def build_time_struct(ts):
        return F.struct(times.format_iso_timestamp(ts), times.hour_start(ts))

    assert_maps(crowded_spark, build_time_struct, expected, "timestamp_ntz")


def test_timestamp_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="no zone"):
        times.timestamp(datetime(2024, 1, 1, tzinfo=UTC))


def test_display_formats(spark):
    expected = {0: "0", -1234: "-1,234", 2**63 - 1: f"{2**63 - 1:,}", None: None}
    assert_maps(spark, formatting.count_text, expected, "bigint")
    expected = {Decimal("0.50"): "0.50%", Decimal("-999.99"): "-999.99%", None: None}
    assert_maps(spark, formatting.percent_text, expected, "decimal(5,2)")


def read_ids(text):
    return F.to_json(parse_document(text, struct(items=ArrayType(struct(id=TEXT)))))


def test_type_mismatch_does_not_affect_other_values(spark):
    expected = {
        '{"items": [{"id": 7.0}, {"id": {"a": [1]}}]}': '[{"id":"7.0"},{"id":"{\\"a\\":[1]}"}]',
        '{"items": [5, {"id": "a"}, "{\\"id\\": 1}", []]}': '[null,{"id":"a"},null,null]',
        '{"items": [{"id": "a", "id": "b"}]}': '[{"id":"b"}]',
    }
    assert_maps(
        spark, read_ids, {text: f'{{"items":{ids}}}' for text, ids in expected.items()}
    )


def test_parse_document_requires_single_valid_json_object(spark):
    # The malformed inputs are synthetic.
    malformed = [
        "",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "{}]}",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    assert_maps(
        spark,
        read_ids,
        dict.fromkeys([*malformed, '{"a": 1,}', '{"a": "\t"}', "null", None]),
    )


VALID_JSON = '{"items": [{"id": "a", "n": [1, {"b": null}]}, {}], "x": "\\u00e9"}'
edits = st.tuples(
    st.integers(0, len(VALID_JSON)),
    st.integers(0, 3),
    st.text('{}[]",:0 \\', max_size=2),
)


@few_examples
@given(st.lists(edits, min_size=100, max_size=100))
def test_parse_document_accepts_same_objects_as_json_loads(spark, mutations):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Simulate corruption by replacing a few characters of valid JSON.
    texts = [
        VALID_JSON[:pos] + new + VALID_JSON[pos + length :]
        for pos, length, new in mutations
    ]
    assert_maps(
        spark,
        lambda text: read_ids(text).isNotNull(),
        {t: is_json_object(t) for t in texts},
    )

"""Engagement ratios as exact decimals, rounded once, half away from zero.

A ratio is null if views are zero or any input count is null. A value that overflows its type also
returns null, or fails the job when `strict` is set.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from viewledger.schemas import FRACTION, PERCENT

# Multiplier for interactions per view, and the score cap, which is reached at 2% engagement.
SCORE_FACTOR = 5000
MAX_SCORE = 100


def engagement_rate(
    views: Column, likes: Column, comments: Column, strict: bool = False
) -> Column:
    """Compute likes plus comments per 100 views."""
    rate = _truncated_quotient([likes, comments], views, 100, PERCENT)
    return _checked_cast(rate, PERCENT, "engagement_rate", strict)


def engagement_fraction(
    views: Column, likes: Column, comments: Column, strict: bool = False
) -> Column:
    """Compute likes plus comments per view."""
    fraction = _truncated_quotient([likes, comments], views, 1, FRACTION)
    return _checked_cast(fraction, FRACTION, "engagement_fraction", strict)


def like_ratio(views: Column, likes: Column, strict: bool = False) -> Column:
    """Compute likes per view."""
    return _checked_cast(
        _truncated_quotient([likes], views, 1, FRACTION), FRACTION, "like_ratio", strict
    )


def performance_score(
    views: Column, likes: Column, comments: Column, strict: bool = False
) -> Column:
    """Compute an engagement score capped at 100. A video with an undefined ratio scores 100."""
    score = F.least(
        _truncated_quotient([likes, comments], views, SCORE_FACTOR, PERCENT),
        F.lit(MAX_SCORE),
    )
    return _checked_cast(score, PERCENT, "performance_score", strict)


def _truncated_quotient(
    terms: Sequence[Column], denominator: Column, factor: int, dtype: DecimalType
) -> Column:
    """Compute `factor * sum(terms) / denominator`, truncated to `dtype.scale + 1` decimal places.

    The extra digit determines the final rounding; plain decimal division would round twice.
    Uses 64-bit integer arithmetic and falls back to decimals on overflow.
    """
    scale = dtype.scale + 1
    multiplier = F.lit(factor * 10**scale)
    divisor = F.when(denominator != 0, denominator)
    bigint_numerator = F.try_multiply(reduce(F.try_add, terms), multiplier)
    decimal_numerator = (
        reduce(add, (term.cast("decimal(19,0)") for term in terms)) * multiplier
    )
    unscaled_quotient = F.coalesce(
        F.call_function("div", bigint_numerator, divisor),
        ((decimal_numerator - decimal_numerator % divisor) / divisor).cast(
            "decimal(28,0)"
        ),
    )
    return unscaled_quotient * F.lit(Decimal(1).scaleb(-scale))


def _checked_cast(
    value: Column, dtype: DecimalType, metric_name: str, strict: bool
) -> Column:
    cast_value = value.try_cast(dtype)
    if not strict:
        return cast_value
    message = F.concat(
        F.lit(f"{metric_name} does not fit {dtype.simpleString()}: "),
        value.cast("string"),
    )
    return F.coalesce(cast_value, F.when(value.isNotNull(), F.raise_error(message)))

"""Keyword-based classification of video titles into content categories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CategoryRule:
    """Rule assigning `label` to titles that contain a keyword or equal one of `whole_titles`."""

    label: str
    keywords: tuple[str, ...]
    whole_titles: tuple[str, ...] = ()


# The built-in categories and their keywords, in order of precedence.
CATEGORY_RULES = (
    CategoryRule("Challenge", ("CHALLENGE", "VS")),
    CategoryRule("Reaction", ("REACT",)),
    CategoryRule("Gaming", ("GAMING", "PLAYS")),
    CategoryRule("Cooking", ("COOKING", "RECIPE")),
    CategoryRule("Travel", ("TRAVEL", "VISIT")),
    CategoryRule("Money/Business", ("MONEY", "DOLLAR"), whole_titles=("$",)),
    CategoryRule("Philanthropy", ("GIVING", "HELP", "CHARITY")),
)
DEFAULT_CATEGORY = "Entertainment"
CATEGORIES = (*(rule.label for rule in CATEGORY_RULES), DEFAULT_CATEGORY)


def content_category(
    upper_title: Column, rules: Sequence[CategoryRule] = CATEGORY_RULES
) -> Column:
    """Return the label of the first matching rule, or `DEFAULT_CATEGORY`; never null.

    Keywords match as substrings, so "TVS" matches "VS". The caller should uppercase the title in a
    separate column, because Spark would otherwise re-evaluate that expression for every keyword.
    """
    labels = []
    for rule in rules:
        conditions = [
            F.contains(upper_title, F.lit(keyword.upper())) for keyword in rule.keywords
        ]
        conditions += [upper_title == title.upper() for title in rule.whole_titles]
        labels.append(F.when(reduce(or_, conditions), rule.label))
    return F.coalesce(*labels, F.lit(DEFAULT_CATEGORY))

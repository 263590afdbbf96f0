"""Word tokenization for titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase words (runs of letters in any script); empty for null input."""
    # Uppercase first so that letters such as "ß" match their uppercase form, "SS". Spark
    # would optimize away an `upper` nested directly inside `lower`.
    case_folded = F.lower(F.coalesce(F.upper(text), F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(case_folded, F.lit(r"[\p{L}\p{M}]+"), 0)
    )

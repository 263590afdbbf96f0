"""Detect and redact personally identifiable information (PII).

Regexes with validators detect e-mail addresses, IP addresses, card numbers and international phone
numbers. A conditional random field over word shapes detects free-form or context-dependent PII,
such as names, addresses, national phone numbers and credentials. Requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.frames import valid_text, with_computed_columns
from viewledger.llm.span_tagger import Span, SpanTagger

MAX_EXAMPLES = 20_000

_SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"


def train(labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> SpanTagger:
    """Fit a tagger on the driver using at most `max_examples` sentences, sampled by hash.

    `labelled_df` has `text` and `spans` (`kind`, `start`, `end`). Null texts and invalid spans are
    dropped, and null `spans` are treated as empty. With no examples, the tagger detects nothing.
    """

    def is_valid_span(span: Column) -> Column:
        return span.kind.isNotNull() & (span.start < span.end)

    examples = labelled_df.filter(F.isnotnull("text")).select(
        valid_text().alias("text"), F.filter("spans", is_valid_span).alias("spans")
    )
    rows = examples.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    spans = [
        [Span(span.kind, span.start, span.end) for span in row.spans or []]
        for row in rows
    ]
    return SpanTagger.fit([row.text for row in rows], spans)


def find(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add `pattern_spans` (regex matches) and `spans` (regex and tagger matches) for each `text`.

    Both are sorted by kind, regex kinds first, and then by start. Tagger spans contained in a regex
    span are dropped. A null or empty text has no spans. Returns one row per input row, replacing
    existing columns of the same name.
    """
    tagger_bc = documents.sparkSession.sparkContext.broadcast(tagger)
    schema = f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}"
    return with_computed_columns(
        documents,
        valid_text(),
        lambda texts: _find_spans(texts, tagger_bc.value),
        schema,
    )


def redact(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each span detected by `find` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans merge into one placeholder, named after the first. Null texts and other
    columns are unchanged.
    """
    tagger_bc = documents.sparkSession.sparkContext.broadcast(tagger)

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        _, spans = _find_spans(texts, tagger_bc.value)
        masked = [
            _mask_spans(text.as_py(), found)
            for text, found in zip(texts, spans)
            if found
        ]
        has_spans = pa.array(map(bool, spans), pa.bool_())
        return [pc.replace_with_mask(texts, has_spans, pa.array(masked, texts.type))]

    return with_computed_columns(documents, valid_text(), redact_batch, "text string")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches of each kind that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (required_substring, pattern, is_valid) in _PATTERNS.items()
        if required_substring in text
        for match in pattern.finditer(text)
        if match.lastgroup != "skipped" and is_valid(match.group())
    ]


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether `value` has 16 to 19 digits and a valid Luhn checksum."""
    digits = _digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_digits(value)) <= 15


# Maps each kind to (required substring, regex, validator). A match that fails at the start of a
# long run also fails at every later position in it; skipping such runs keeps the search linear.
_PATTERNS = {
    "email": (
        "@",
        re.compile(
            r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
            r"|(?P<skipped>[A-Za-z0-9._%+-]{16,})"
        ),
        bool,
    ),
    "ip": (".", re.compile(r"[0-9]++(?:(?:\.[0-9]+){3}|(?P<skipped>))"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)


def _find_spans(
    texts: pa.Array, tagger: SpanTagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return each text's regex spans, and its merged regex and tagger spans."""
    regex_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
    ):
        regex_spans[row] = pattern_spans(texts[row].as_py())
    return regex_spans, [
        _merge_spans(*pair) for pair in zip(regex_spans, tagger.tag(texts))
    ]


def _merge_spans(regex_spans: list[Span], tagger_spans: list[Span]) -> list[Span]:
    if not tagger_spans:
        return regex_spans
    candidates = [(span, False) for span in regex_spans] + [
        (span, True) for span in tagger_spans
    ]
    merged, max_end = [], 0
    for span, from_tagger in sorted(
        candidates, key=lambda item: (item[0].start, item[1])
    ):
        if not from_tagger or span.end > max_end:
            merged.append(span)
            max_end = max(max_end, span.end)
    kind_order = {kind: i for i, kind in enumerate(PATTERN_KINDS)}
    return sorted(
        merged, key=lambda span: (kind_order.get(span.kind, len(kind_order)), span)
    )


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]

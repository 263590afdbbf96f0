"""Test PII regex matching, CRF tagging and redaction. All personal data here is synthetic."""

from __future__ import annotations

import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_expected_rows,
    edge_case_documents,
    with_extra_columns,
)
from viewledger.llm import pii
from viewledger.llm.linear_chain import Chains, best_labels
from viewledger.llm.pii_examples import generate_synthetic_examples
from viewledger.llm.word_shapes import ShapedWords
from viewledger.llm.words import Words

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"
FRAGMENTS = [
    *"@.+- (_a0",
    "255",
    "256",
    "1.2",
    ".7.",
    "a" * 16,
    "b.c",
    "4111",
    "1111 1111 1111",
]


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def find_reference_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group(), re.sub("[^0-9]", "", match.group()))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train(generate_synthetic_examples(spark))


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=1000)
def test_pattern_spans_match_reference_regexes(text):
    assert pii.pattern_spans(text) == find_reference_spans(text)


def test_rejected_match_is_not_retried_on_substrings():
    assert pii.pattern_spans("300.1.2.3.4, 7 4111 1111 1111 1111, +1 234") == []
    assert pii.pattern_spans("🙂 a@b.c_d@e.f") == [("email", 2, 7), ("email", 7, 13)]


def test_pattern_matching_takes_linear_time_on_long_runs():
    runs = ["a" * 10**6, "7" * 10**6, "1.1.1." + "9" * 10**5, "+1" + "-" * 10**6, "@"]
    assert [span.kind for span in pii.pattern_spans(", ".join([*runs, "a@b.c"]))] == [
        "email"
    ]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 7, 8, 11])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    expected_labels = []
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for tokens in (np.arange(a, b) for a, b in pairwise(bounds)):
        paths = list(product(range(3), repeat=len(tokens)))
        scores = [
            emissions[tokens, p].sum() + transitions[(0, *p), (*p, 0)].sum()
            for p in paths
        ]
        expected_labels += paths[np.argmax(scores)]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, ((0, *path), (*path, 0)), probability)
    assert Chains(bounds).viterbi(emissions, transitions).tolist() == expected_labels
    actual = Chains(bounds).expectations(emissions, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


@pytest.mark.parametrize("outside_lead", [0, 2, 4, 50])
def test_chunked_decoding_matches_full_viterbi(outside_lead):
    rng = np.random.default_rng(outside_lead)
    bounds = np.array([0, 1, 3, 40, 5000, 9000])
    emissions = rng.normal(0, 2, (9000, 5))
    transitions = rng.normal(size=(5, 5))
    emissions[:, 0] += outside_lead
    expected = Chains(bounds).viterbi(emissions, transitions)
    assert (
        best_labels(bounds, emissions.__getitem__, transitions).tolist()
        == expected.tolist()
    )


def test_tagger_has_high_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = generate_synthetic_examples(spark, count=600, seed=1).collect()
    predictions = tagger.tag(pa.array([row.text for row in rows]))
    actual = {(i, *span) for i, spans in enumerate(predictions) for span in spans}
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_redacts_pii_and_preserves_other_text(spark, tagger):
    redactions = {
        "Écris à ann.lee@example.org, merci.": "Écris à [EMAIL], merci.",
        "We asked Dr. Émile Roux about it.": "We asked Dr. [NAME] about it.",
        "They live at 12 Elm Street, in town.": "They live at [ADDRESS], in town.",
        "Try (202) 555-0147 or +44 20 7946 0958 today": "Try [PHONE] or [PHONE] today",
        "paid with 4111 1111 1111 1111 from 192.0.2.1.": "paid with [CARD] from [IP].",
        f'use token = "{"0a1b" * 10}" here': 'use token = "[SECRET]" here',
    }
    clean_texts = [
        "Under the General Public License, version 3. See New York in 1999 for $12.50.",
        "Call me when the train has left. The name of the road is long.",
        "Release 2.14.1 came out on 2021-03-04 | Table | 17 | A. Smith",
        "How To Read A Very Long Heading " * 50,
        "Extraordinarily Longwinded " * 200,
        " ".join(map(str, range(1950, 2020))),
    ]
    expected = redactions | dict(zip(clean_texts, clean_texts))
    redacted_df = pii.redact(
        make_df(spark, zip(expected, expected), "before string, text string"), tagger
    )
    assert dict(redacted_df.collect()) == expected


# These credentials and names are synthetic test data.
@pytest.mark.parametrize(
    ("phrase", "value", "kind"),
    [
        ('use token = "{}" here', "0a1b" * 16, "secret"),
        ("use api_key: {} here", "aB3x" * 10, "secret"),
        ("use token: {} here", "demo_" + "aB3x" * 9, "secret"),
        ("use token: {} here", "123e4567-e89b-12d3-a456-426614174000", "secret"),
        ("Bearer {}", ".".join(["aB3x" * 15] * 3), "secret"),
        ("ask Mrs. {} about it", "D'ARCY-Lee", "name"),
        ("ask Prof. {} about it", "SMITH-JONES'S", "name"),
    ],
)
def test_unseen_word_shape_is_tagged_only_after_context_cue(
    tagger, phrase, value, kind
):
    [shape] = ShapedWords(Words(pa.array([value]))).shapes
    assert not set(enumerate(shape)) <= set(tagger.features)
    start = phrase.index("{}")
    actual = tagger.tag(
        pa.array([phrase.format(value), f"it ends with {value} as before"])
    )
    assert actual == [[(kind, start, start + len(value))], []]


def test_redacts_short_passwords_and_uppercase_or_punctuated_names(spark, tagger):
    # The password and names are synthetic test data.
    expected = {
        "the password: hunter22 is old": "the password: [SECRET] is old",
        "ask Mr. O'Brien about it": "ask Mr. [NAME] about it",
        "Dr. SMITH": "Dr. [NAME]",
        "The NASA report by O'Reilly is out": "The NASA report by O'Reilly is out",
    }
    redacted_df = pii.redact(
        make_df(spark, zip(expected, expected), "before string, text string"), tagger
    )
    assert dict(redacted_df.collect()) == expected


def test_context_cue_does_not_cross_document_boundary(tagger):
    assert tagger.tag(pa.array(["ask Dr.", None, "", "Smith"])) == [[]] * 4


def test_combines_tagger_and_pattern_spans_in_long_text(spark, tagger):
    text = "é " * 200_000 + "ssn: 000-12-3456 and a@example.org"
    [row] = pii.find(documents(spark, [(1, text)]), tagger).collect()
    assert list(map(tuple, row.pattern_spans)) == [("email", 400_021, 400_034)]
    assert list(map(tuple, row.spans)) == [
        ("email", 400_021, 400_034),
        ("id", 400_005, 400_016),
    ]


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_rows_without_pii_are_unchanged(spark, tagger, rows):
    df = with_extra_columns(documents(spark, rows), "spans")
    assert collect_sorted_rows(pii.find(df, tagger), "spans") == [([],)] * len(rows)
    expected = sort_expected_rows((*row, "own spans") for row in rows)
    assert (
        collect_sorted_rows(pii.redact(df, tagger), "doc_id", "text", "spans")
        == expected
    )


def test_trains_on_custom_labels(spark):
    examples = [
        ("badge XY-12 was lost", [{"kind": "badge", "start": 6, "end": 11}]),
        ("room 12 was empty", None),
        ("an unfinished label", [None, {"kind": "badge"}]),
        (None, []),
    ]
    text = pa.array(["badge AB-99 in room 7"])
    assert pii.train(make_df(spark, examples * 5, LABELLED_SCHEMA)).tag(text) == [
        [("badge", 6, 11)]
    ]
    assert pii.train(make_df(spark, [], LABELLED_SCHEMA)).tag(text) == [[]]

"""A small synthetic training set for teams that have no labelled PII data yet.

Every value is generated from a mask: `9` is a digit, `A` and `a` are letters, `x` is a hexadecimal
digit and `w` is any letter or digit. The tagger uses only word shapes and cue words, so the
surrounding words are randomly generated too.
"""

from __future__ import annotations

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from viewledger.llm.span_tagger import Span
from viewledger.llm.word_shapes import CUE_WORDS

_ALPHABETS = {
    "9": digits,
    "A": ascii_uppercase,
    "a": ascii_lowercase,
    "x": digits + "abcdef",
    "X": digits + "ABCDEF",
    "w": digits + ascii_letters,
}
_NAMES = ["Aaaaaa", "Aaaa Aaaaaaa", "Aaaaa A. Aaaaa", "Aaa Aaaaa-Aaaaa", "Aaaa AaAaaaa"]
_RARER_NAMES = [
    "AAAAA AAAAAA",
    "Aaaa AAAAAAA",
    "Aaaa A'Aaaaa",
    "AaAaaaaaa",
    "Aaaaaaaaa",
    "AAAAAA",
]
_KEYS = [
    "x" * 40,
    "X" * 32,
    "w" * 24,
    "w" * 12,
    "aaa_" + "w" * 20,
    "xxxxxxxx-xxxx-xxxxxxxx",
]
_PASSWORDS = ["Aaaaaa99", "aaaa999", "aa9aAa9aaa", "Aaaa-aaaa9"]
_CODE = [
    "aaaa.aaaa(aaa)",
    "aaaAaaaAaaa",
    "AAA_AAAA_99",
    "/aaa/aaa9/aaaa.aa",
    "aaa99",
    "aaaa=99",
]
_NUMBER_MASKS = [
    "99aa",
    "9.9a-99",
    "9a99999999",
    "99:99:99",
    "99-99",
    "9/99",
    "999,999,999",
    "9.99999",
]
_PREFIX_MASKS = ["99", "999", "9999", "Aaaa 9999", "99999", "9.9.", "::", "|", "-"]
_DATES = ["99/99/9999", "9999-99-99", "99.99.9999"]

# Each entry is (PII kind, phrase templates, value masks). A kind of None marks negative examples.
_PHRASES = [
    ("name", ["{title}. {}", "{title} {}", "{name}: {}", "my name is {}"], _NAMES),
    ("name", ["{title}. {}", "{title} {}", "{name}: {}"], _RARER_NAMES),
    (
        "address",
        ["{}"],
        ["99 Aaaaa {street}", "9999 Aaaa Aaaaaa {street}", "999 Aaaa {street}"],
    ),
    (
        "email",
        ["{}"],
        ["aaaa@aaaaa.aaa", "aaa.aaaaa@aaaa.aa", "aaaaa.99@aaaa9.aaaaaaa.aaa"],
    ),
    ("ip", ["{}"], ["99.999.9.99", "999.999.99.999", "999.99.999.9", "9.9.99.9"]),
    (
        "card",
        ["{}"],
        ["9999 9999 9999 9999", "9999-9999-9999-9999", "9999 999999 99999"],
    ),
    ("card", ["{}"], ["9" * length for length in (16, 17, 18, 19)]),
    (
        "phone",
        ["{}"],
        ["(999) 999-9999", "999-999-9999", "+9 (999) 999-9999", "+99 99 9999 9999"],
    ),
    (
        "phone",
        ["{phone}: {}", "{phone} {}"],
        ["999 999 9999", "99999 999999", "999-9999"],
    ),
    ("id", ["{}", "{id}: {}"], ["999-99-9999", "AA" + "9" * 20]),
    (
        "id",
        ["{id} {}", "{id}: {}", "{id} no. {}"],
        ["A99999999", "999999999", "AA9999999"],
    ),
    ("birth_date", ["{birth} {}", "{birth}: {}", "{birth} on {}"], _DATES),
    ("secret", ['{secret} = "{}"', "{secret}: {}"], _KEYS),
    (
        "secret",
        ['{secret} = "{}"', "{secret}: {}", "{secret} {}"],
        [*_KEYS, *_PASSWORDS * 2],
    ),
    (
        None,
        ["{}", "the {}", "of {},", "{}."],
        [*_NAMES, "Aaa Aaaaaaa Aaaaaa Aaaaaaa", "A. Aaaa"],
    ),
    (
        None,
        ["{}", "{}:", "{}."],
        ["Aaaa", "A", "AAA Aaaaaaa", "AAAAA AAAAAA AA", "AA AA-AA 9.9"],
    ),
    (
        None,
        ["{}", "on {}", "({})"],
        [*_DATES, "9999", "9999-9999", "99:99", "99 Aaaaa 9999"],
    ),
    (
        None,
        ["{}", "{}."],
        ["9", "99", "999", "9,999", "99999", "999999999", "$99.99", "99%"],
    ),
    (
        None,
        ["{}", "Version {}."],
        ["9.9", "9.99.9", "a9.9", "Aaaaaa-9.9", "AA-999", "xxxxxxx"],
    ),
    (
        None,
        ["{}", "| {} |"],
        ["99 999 99", "9999 9999", "99 Aaaaa Aaaaa", "9999 Aaaa", "aaaa = 9"],
    ),
    (
        None,
        ["{}", 'value = "{}"'],
        ["aaaaa://aaa.aaaa.aaa/aaa", "aaa_aaaa.aa", "aaa-aaaa", "Aaa"],
    ),
    # Title-case headings and rows of numbers, so that length alone doesn't cause false positives.
    (None, ["{}", "7 {}"], [" ".join(["Aaaaa"] * count) for count in (6, 12, 40)]),
    (
        None,
        ["{}"],
        [" ".join([mask] * 20) for mask in ("A", "A.", "Aa.", "Aa,", "Aa-Aa", "AaAa")],
    ),
    (None, ["{}"], [" ".join(["9" * length] * 20) for length in range(1, 7)]),
    (
        None,
        ["{cue} {}", "{cue}, {}", "the {cue} of {}"],
        ["aaaa", "aa aaa Aaaaa", "aaa. Aaaa"],
    ),
    # Checksums, code and numbers, so that unusual word shapes aren't tagged without a cue word.
    (None, ["{}", 'value = "{}"', "sum: {}"], [*_KEYS, *_PASSWORDS]),
    (None, ["{}", "({})", "{}:"], [*_CODE, *_NUMBER_MASKS, *_RARER_NAMES]),
    (
        None,
        ["{cue}: {}", "{cue} = {}", "{cue}. {}"],
        ["aaa", "aaaaaaaaaa", "aaa_aaaa", "-", "9"],
    ),
    # Heading prefixes, numbered lists, years, and sentences that start right after a cue word.
    (
        None,
        ["{}"],
        [f"{prefix} Aaaaa{' Aaaa' * n}" for prefix in _PREFIX_MASKS for n in range(4)],
    ),
    (
        None,
        ["{}", "aaaa: {}"],
        ["(9) aaaaa", "(99) Aaaa", "9.9). 9.9", "Aaaa: A. Aaa", "9. Aaaa"],
    ),
    (
        None,
        ["{}", "(C) {}"],
        ["9999 Aaaa Aaaaaa Aaaaa", "9999, 9999, 9999, 9999", "999 Aaa Aaaa"],
    ),
    (
        None,
        ["{name}. {}", "{name} it. {}", "{name}, a {}"],
        ["Aaa aaaa", "Aaaaa,", "AaaAaaa", "A"],
    ),
]
_PUNCTUATION = ["", "", "", "", "", "", ",", ".", "!", ";"]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate `count` sentences as `text`, labelled with the `spans` of their synthetic PII."""
    rng = Random(seed)
    rows = [_random_sentence(rng) for _ in range(count)]
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)


def _random_sentence(rng: Random) -> dict:
    text, spans = _random_filler(rng), []
    for _ in range(2):
        kind, templates, masks = rng.choice(_PHRASES)
        cues = {cue: _random_cue_word(rng, cue) for cue in CUE_WORDS}
        cues["cue"] = rng.choice(list(cues.values()))
        prefix, suffix = (
            part.format(**cues) for part in rng.choice(templates).split("{}")
        )
        mask_parts = rng.choice(masks).split("{street}")
        value = cues["street"].join(_fill_mask(rng, part) for part in mask_parts)
        text += prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value))._asdict())
        text += f"{value}{suffix}{rng.choice(_PUNCTUATION)} "
        # Follow a name with a lowercase word; otherwise its end boundary is ambiguous.
        text += _fill_mask(rng, "aaaa ") * (kind == "name") + _random_filler(rng)
    return {"text": text, "spans": spans}


def _random_cue_word(rng: Random, cue: str) -> str:
    word = rng.choice(CUE_WORDS[cue])
    return (
        word.capitalize() if cue in ("title", "street") or rng.random() < 0.5 else word
    )


def _random_filler(rng: Random) -> str:
    count = rng.choice([0, 1, 1, 2, 2, 3, 3, 4])
    masks = rng.choices(["aaaaa", "Aaaaa", "AAAA", "A"], [6, 3, 1, 1], k=count)
    return "".join(
        f"{_fill_mask(rng, mask)}{rng.choice(_PUNCTUATION)} " for mask in masks
    )


def _fill_mask(rng: Random, mask: str) -> str:
    return "".join(rng.choice(_ALPHABETS.get(symbol, symbol)) for symbol in mask)

"""Word features for tagging: shape, surrounding punctuation and cue category."""

from __future__ import annotations

import re
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewledger.llm.arrays import factorize
from viewledger.llm.words import Words

# Context words that often appear next to PII, grouped by the category they indicate.
CUE_WORDS = {
    "title": [
        "mr",
        "mrs",
        "ms",
        "miss",
        "dr",
        "prof",
        "herr",
        "frau",
        "madame",
        "monsieur",
        "sra",
    ],
    "name": ["name", "surname", "signed", "patient", "nombre"],
    "street": ["street", "road", "avenue", "lane", "drive", "boulevard"],
    "phone": ["phone", "tel", "call", "fax", "mobile", "telefon"],
    "birth": ["born", "birthday", "dob"],
    "id": ["ssn", "passport", "iban"],
    "secret": ["token", "password", "secret", "api_key", "apikey", "bearer"],
}

_CUES = ["", *CUE_WORDS]
_CUE_SPELLINGS = {
    (spelling + suffix).encode(): _CUES.index(cue)
    for cue, words in CUE_WORDS.items()
    for word in words
    for spelling in (word, word.capitalize(), word.upper())
    for suffix in ("", ".", ":", ",")
}
_CHARACTER_CLASSES = bytes.maketrans(
    (ascii_uppercase + ascii_lowercase + digits).encode() + bytes(range(0x80, 0x100)),
    b"A" * 26 + b"a" * 26 + b"9" * 10 + b"a" * 0x80,
)
_WORD_CORE_PATTERN = re.compile(r"(?:\+(?=9)|\((?=9+\)))?[Aa9](?:.*[Aa9])?")


class WordShape(NamedTuple):
    """The features of a word. Its core is the word without leading and trailing punctuation.

    `initial`, `content` and `length` are coarse, so they generalize to words with an unseen `outline`.
    """

    outline: str
    digit_groups: str
    make_up: str
    closing_mark: str
    cue: str
    initial: str
    content: str
    length: str


class ShapedWords:
    """Dictionary-encoded shapes of `words`: the shape of word `i` is `shapes[places[i]]`."""

    def __init__(self, words: Words):
        self._words = words
        self._patterns, self._pattern_places = factorize(
            words.spelled(_classify_bytes(words.data))
        )
        spelling_indices = pc.index_in(
            words.spelled(), value_set=pa.array(list(_CUE_SPELLINGS))
        )
        cue_ids = np.array([*_CUE_SPELLINGS.values(), 0])[
            spelling_indices.fill_null(-1).to_numpy()
        ]
        keys, key_indices = factorize(self._pattern_places * len(_CUES) + cue_ids)

        patterns = self._patterns.to_pylist()
        shape_to_id = {}
        pairs = (divmod(key, len(_CUES)) for key in keys.to_pylist())
        shapes = (
            _build_shape(patterns[pattern_id], _CUES[cue_id])
            for pattern_id, cue_id in pairs
        )
        shape_ids = [
            shape_to_id.setdefault(shape, len(shape_to_id)) for shape in shapes
        ]
        self.shapes: list[WordShape] = list(shape_to_id)
        self.places = np.array(shape_ids, np.int64)[key_indices]

    def core(self, word_index: int) -> tuple[int, int]:
        """Return the byte range of a word's core, or of the whole word if it has no core."""
        pattern = self._patterns[self._pattern_places[word_index]].as_py().decode()
        match = _WORD_CORE_PATTERN.search(pattern)
        start, end = match.span() if match else (0, len(pattern))
        return (
            self._words.starts[word_index] + start,
            self._words.starts[word_index] + end,
        )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map ASCII and Latin-1 uppercase letters to `A`, digits to `9` and other letter bytes to `a`."""
    classes = np.frombuffer(bytearray(data).translate(_CHARACTER_CLASSES), np.uint8)
    latin1_starts = np.flatnonzero(data[:-1] == 0xC3)
    classes[latin1_starts[data[latin1_starts + 1] < 0x9F]] = ord("A")
    return classes


@lru_cache(maxsize=1 << 14)
def _build_shape(pattern: bytes, cue: str) -> WordShape:
    text = pattern.decode()
    match = _WORD_CORE_PATTERN.search(text)
    core, suffix = (match.group(), text[match.end() :]) if match else (text[:1], "")
    letter_runs = re.sub("AA+", "U", re.sub("a+", "a", core))
    classes = "".join(sorted(set(re.sub("[^Aa9@]", "-", core))))
    is_plain = not set(core) & {"9", "@"}
    return WordShape(
        outline=re.sub("9+", "9", letter_runs)[:7],
        digit_groups=letter_runs if len(letter_runs) <= 20 else "",
        make_up="" if is_plain else f"{classes}{len(core).bit_length()}",
        closing_mark=suffix[:1] if suffix[:1] in ".,:" else "other",
        cue=cue,
        initial=core[:1],
        content="".join(sorted(set(core.lower()) & set("a9@"))),
        length="" if is_plain else str(min(len(core) // 8, 3)),
    )

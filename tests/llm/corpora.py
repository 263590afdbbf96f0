"""Small test corpora covering the key edge cases. All texts and vectors are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "  Two\twords \n",
    "It's 1984:  a Café,\n\n\tcafé and ΟΔΟΣ İstanbul",
    "no   break   wide　 spaces\x85  and \x1c separators\x00 \x01\x00 ",
    "日本語のテキスト 🙂🙃 👨‍👩‍👧",
    "before <|endoftext|> after<|startoftext|>",
    "x" * 3000,
]


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randint(0, 2)] = random_words(rng, rng.randint(0, 2))
    return words


def edge_case_documents() -> list[Document]:
    """Return edge-case texts, a very long text, duplicate rows and IDs, and boundary and null IDs."""
    long_text = " ".join(random_words(Random(0), 60_000))
    duplicates = [
        *[(50, "the same row")] * 2,
        (50, "the same id"),
        (51, "the same row"),
    ]
    id_edge_cases = [
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
        (None, "no id"),
        (None, None),
    ]
    return [*enumerate([*EDGE_CASE_TEXTS, long_text]), *duplicates, *id_edge_cases]


def overlapping_documents(seed: int) -> list[Document]:
    """Generate exact and near duplicates, edit chains, shared passages and low-vocabulary texts."""
    rng = Random(seed)
    passage, word_lists = random_words(rng, 60), []
    for _ in range(25):
        base = random_words(rng, rng.choice([3, 5, 6, 12, 13, 14, 40, 150]))
        word_lists += [
            apply_random_edits(rng, base, rng.randint(0, 4))
            for _ in range(rng.randint(1, 8))
        ]
    for _ in range(3):
        revision = random_words(rng, 90)
        for _ in range(12):
            word_lists.append(revision := apply_random_edits(rng, revision, 2))
    for _ in range(40):
        padding = [random_words(rng, rng.randint(0, 12)) for _ in range(2)]
        word_lists.append(padding[0] + passage[rng.randint(0, 6) :] + padding[1])
    word_lists += [
        random_words(rng, rng.randint(1, 60), vocabulary=2) for _ in range(40)
    ]
    rng.shuffle(word_lists)
    texts = [rng.choice([" ", "\n", " \t "]).join(words) for words in word_lists]
    cased_texts = [text.upper() if rng.random() < 0.1 else text for text in texts]
    shared_text = " ".join(passage)
    return [
        *enumerate(cased_texts, 100),
        (None, shared_text),
        (99, shared_text),
        (99, shared_text),
        *edge_case_documents(),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in names})


def min_reachable_nodes(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sort_expected_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort expected rows in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=repr)

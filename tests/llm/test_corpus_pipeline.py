"""Tests that run the corpus pipeline stages in sequence on synthetic documents."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from tests.building import make_df, collect_as_dict, collect_sorted_rows
from tests.llm.corpora import edge_case_documents, with_extra_columns
from tests.llm.test_language_id import random_text
from tests.test_lost_work import simulate_executor_loss
from viewledger.sources.scratch import get_checkpoint_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = Random(0)
    clean = {
        doc_id: random_text(rng, ["aa", "bb"][doc_id % 2], 80)
        for doc_id in range(100, 140)
    }
    return clean | {
        200: "1234 5678",
        202: clean[100].upper(),
        204: f"{clean[102]} the",
        206: f"{random_text(rng, 'aa', 70)}\n{clean[104]}",
        208: " ".join(clean[106].split()[:30]),
        210: f"{random_text(rng, 'aa', 30)} someone@example.org",
    }


def make_labelled_documents(spark, texts: dict[int, str]):
    rows = [
        (doc_id, text, ["aa", "bb"][doc_id % 2], None, len(text))
        for doc_id, text in texts.items()
    ]
    return make_df(spark, [*rows, *edge_case_documents()], DOCUMENTS_SCHEMA)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path, texts):
    docs = with_extra_columns(
        make_labelled_documents(spark, texts), "score", "rest", "n_words", "length"
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes
        outputs[name] = collect_as_dict(
            docs.filter("doc_id between 100 and 999"), "doc_id", "text"
        )

    assert texts.keys() - outputs["language_id"].keys() == {200}
    assert outputs["language_id"].keys() - outputs["jaccard_join"].keys() == {202, 204}
    assert outputs["jaccard_join"].keys() - outputs["substring_dedup"].keys() == {208}
    assert outputs["pii"] == {
        doc_id: text for doc_id, text in texts.items() if doc_id < 200
    } | {
        206: texts[206].removesuffix(texts[104]),
        210: texts[210].replace("someone@example.org", "[EMAIL]"),
    }
    assert docs.filter("n_chars != length(text) or score != 'own score'").isEmpty()
    packed_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_run_cleans_up_scratch_tables_and_survives_executor_loss(
    spark, tmp_path, texts
):
    make_labelled_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).filter(
        "doc_id between 100 and 999"
    )
    rows_before = collect_sorted_rows(packed_df)
    assert {row[0] for row in rows_before} == texts.keys() - {200, 202, 204, 208}
    simulate_executor_loss(spark)
    assert collect_sorted_rows(packed_df) == rows_before
    remaining = [
        path.name
        for path in Path(get_checkpoint_dir(spark).removeprefix("file:")).iterdir()
    ]
    assert not [
        name
        for name in remaining
        if name.startswith(("sets-", *dict(corpus_pipeline.STAGES)))
    ]


@pytest.mark.parametrize("rows", [[], [{}, {}]], ids=["no rows", "null rows"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_row_count_for_empty_or_all_null_input(
    spark, tmp_path, name, rows
):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert len(
        stage(spark, make_df(spark, rows, DOCUMENTS_SCHEMA), str(tmp_path)).collect()
    ) == len(rows)

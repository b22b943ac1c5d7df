from __future__ import annotations

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from costloom.llm.queries import LANGUAGE_VOCABULARY
from costloom.sources.shared_folder import materialize
from tests.llm.support import (
    TextGenerator,
    make_documents,
    vocabulary,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows

TEXT_GENERATOR = TextGenerator(1)
ORIGINAL = TEXT_GENERATOR.text(200)
OWN = TEXT_GENERATOR.text(100)
LONG = TEXT_GENERATOR.text(20_000)
TEXTS = {
    "original": ORIGINAL,
    "no letters": "1 2 3",
    "null": None,
    "empty": "",
    "exact copy": ORIGINAL.replace(" ", "  "),
    "near copy": TEXT_GENERATOR.edited(ORIGINAL, 3),
    "borrows a passage": f"{OWN} {' '.join(ORIGINAL.split()[:60])}",
    "only a passage": " ".join(ORIGINAL.split()[100:160]),
    "long": LONG,
}


@pytest.fixture(autouse=True)
def vocabularies():
    vocabulary(LANGUAGE_VOCABULARY)


def make_corpus(spark, texts, ids=None):
    return with_conflicting_columns(make_documents(spark, texts, ids)).withColumns(
        {
            "lang": when(col("doc_id") != 8, "en"),
            "n_chars": length("text").cast("long"),
            "remaining_text": lit("theirs"),
        }
    )


def test_each_stage_removes_expected_documents(spark):
    docs_df = make_corpus(spark, list(TEXTS.values()))
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        removed_ids = sorted(
            collect_rows(docs_df.select("doc_id").subtract(result_df.select("doc_id")))
        )
        docs_df, removed_by_stage[name] = result_df, [
            list(TEXTS)[doc_id] for (doc_id,) in removed_ids
        ]
    assert removed_by_stage == {
        "language_id": ["no letters", "null", "empty"],
        "exact_dedup": ["exact copy"],
        "near_dedup": ["near copy"],
        "substring_dedup": ["only a passage"],
    }
    expected = [(text, len(text), "theirs") for text in (ORIGINAL, OWN, LONG)]
    assert_rows_equal(docs_df.select("text", "n_chars", "remaining_text"), expected)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [None, 3, 3]),
        ("exact_dedup", [None, 1, 3]),
        ("near_dedup", [None, 1, 3, 3]),
        ("substring_dedup", [None, 1, 2, 3, 3]),
        ("packing", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_nulls_and_duplicate_rows(spark, name, ids):
    docs_df = make_corpus(
        spark, ["unnamed", None, "", "twice", "twice"], [None, 1, 2, 3, 3]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert_rows_equal(result_df.select("doc_id"), [(doc_id,) for doc_id in ids])


@pytest.mark.parametrize(
    ("texts", "packed"), [(list(TEXTS.values()), [0, 6, 8]), ([], [])]
)
def test_pipeline_packs_documents_that_pass_all_stages(spark, tmp_path, texts, packed):
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows_equal(
        pieces_df.filter("piece = 0").select("doc_id"), [(doc_id,) for doc_id in packed]
    )

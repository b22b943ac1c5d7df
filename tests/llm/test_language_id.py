from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from costloom.llm import queries
from costloom.llm.language_id import (
    identify_languages,
    keep_identified,
    train_language_model,
)
from costloom.llm.lattice import Lattice, PieceTrie
from tests.llm.support import make_documents, vocabulary, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows

PIECES = {b"a": 0.3, b"b": 0.2, b"ab": 0.2, b"ba": 0.15, b"aa": 0.1, b"abab": 0.05}
WORDS = [b"a", b"abab", b"baaab", b"bbb"]
LABELLED_TEXTS = [
    ("the weather is fine and the children are playing with their friends", "en"),
    ("das Wetter ist schön und die Kinder spielen mit ihren Freunden", "de"),
    ("no label on this one", None),
    ("123", "fr"),
    (None, "es"),
]


@pytest.fixture(scope="module")
def path():
    return vocabulary(queries.LANGUAGE_VOCABULARY)


@pytest.fixture(scope="module")
def model(spark, path):
    labelled_df = spark.createDataFrame(LABELLED_TEXTS, "text string, lang string")
    return train_language_model(with_conflicting_columns(labelled_df), path)


def enumerate_segmentations(word: bytes) -> list[list[bytes]]:
    prefixes = [piece for piece in PIECES if word.startswith(piece)]
    result = [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :])
    ]
    return result if word else [[]]


def chance(segmentation: list[bytes]) -> float:
    return math.prod(map(PIECES.get, segmentation))


def test_lattice_sums_over_all_segmentations():
    lattice = Lattice(PieceTrie.of(list(PIECES)), pa.array(WORDS))
    log_probs = np.log(list(PIECES.values()))
    likelihoods = [sum(map(chance, enumerate_segmentations(word))) for word in WORDS]
    assert np.exp(lattice.log_likelihoods(log_probs)) == pytest.approx(likelihoods)

    piece_counts = Counter()
    for count, (word, likelihood) in enumerate(zip(WORDS, likelihoods, strict=True), 1):
        for segmentation in enumerate_segmentations(word):
            for piece in segmentation:
                piece_counts[piece] += count * chance(segmentation) / likelihood
    expected = [piece_counts[piece] for piece in PIECES]
    assert lattice.expected_counts(log_probs, np.arange(1, 5)) == pytest.approx(
        expected
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample, path, tmp_path
):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    masked_lang = when(queries.is_held_out(), "leaked").otherwise(col("lang"))
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert result_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99


def test_predicts_language_for_edge_case_texts(spark, model):
    long_text = "the children " * 10 + "die Kinder spielen " * 200_000
    texts = [
        None,
        "",
        "12 + 3 — 😀",
        "THE Children!",
        "THE Children!",
        long_text,
        "schön" * 300_000,
    ]
    result_df = identify_languages(
        with_conflicting_columns(make_documents(spark, texts, [None] * 7)), model
    )
    assert model.languages == ("de", "en")
    assert_rows_equal(
        result_df.select("lang_pred", F.round("score", 3)),
        [("und", 0.0)] * 3 + [("en", 1.0)] * 2 + [("de", 1.0)] * 2,
    )


def test_unknown_script_has_tied_scores_and_is_filtered_out(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(spark, ["дети", "children", None])
    )
    tied_df = identify_languages(docs_df.filter("doc_id = 0"), model)
    assert_rows_equal(tied_df.select("lang_pred", "score"), [("de", 0.5)])
    assert_rows_equal(keep_identified(docs_df, model), docs_df.filter("doc_id = 1"))


def test_training_and_prediction_handle_empty_input(spark, path, model):
    empty_df = make_documents(spark, [])
    empty_model = train_language_model(empty_df.withColumn("lang", lit("en")), path)
    assert collect_rows(
        identify_languages(make_documents(spark, ["a"]), empty_model)
    ) == [(0, "a", "und", 0.0)]
    assert collect_rows(identify_languages(empty_df, model)) == []

"""Toxicity tests. All insults, plain or obfuscated, are synthetic test data and target no one."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from costloom.llm import queries, toxicity
from costloom.llm.sentences import split_sentences
from costloom.llm.string_kernel import Landmarks, SubsequenceKernel
from costloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows

INSULTS = ["nincompoop", "blockhead", "numbskull"]
NEUTRAL_WORDS = "you the a block head number garden river walks sees likes near over small green".split()


def make_sentence(rng: Random, word: str = "") -> str:
    return (
        " ".join(
            [*rng.choices(NEUTRAL_WORDS, k=4), word, *rng.choices(NEUTRAL_WORDS, k=4)]
        )
        + "."
    )


def collect_scores(spark, model, texts) -> list[float]:
    scored = score_toxicity(
        with_conflicting_columns(make_documents(spark, texts)), model
    )
    return [
        score for _, score in sorted(collect_rows(scored.select("doc_id", "score")))
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    texts = [
        make_sentence(rng, "" if i % 4 else rng.choice(INSULTS)) for i in range(400)
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    return docs.withColumn("toxic", (col("doc_id") % 4 == 0).cast("int"))


@pytest.fixture(scope="module")
def model(spark, labelled):
    edge_case_labels = spark.createDataFrame(
        [(None, 1), (1, None), (0, 0), (0, 1)], "doc_id long, toxic int"
    )
    return train_toxicity_model(
        labelled, labelled.select(edge_case_labels.columns).union(edge_case_labels)
    )


def test_kernel_matches_weighted_count_of_common_subsequences():
    kernel = SubsequenceKernel(length=3, max_gaps=3)
    words = ["banana", "bandana", "é", "größe", "a"]

    def extract_features(word: str) -> Counter:
        weights, padded = Counter(), f"|{word}|"
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return weights

    def dot(left: str, right: str) -> float:
        return sum(
            weight * extract_features(right)[key]
            for key, weight in extract_features(left).items()
        )

    expected = np.array(
        [[dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)) for b in words] for a in words]
    )
    landmarks = Landmarks(kernel, pa.array(words, pa.large_binary()))
    similarities = landmarks.similarities(landmarks.words)
    assert similarities == pytest.approx(expected**kernel.power, abs=1e-6)
    whitened = similarities @ landmarks.whitening()
    assert whitened @ whitened.T == pytest.approx(similarities, abs=1e-5)


def test_splits_sentences_at_terminators_and_joins_spelled_out_words():
    words, sentence_lengths, doc_indices = split_sentences(
        pa.array(["A b, so? D.o.l.t 42\nd o l t", "", "é!"])
    )
    assert words.cast(pa.string()).to_pylist() == ["a", "b", "so", "dolt", "dolt", "é"]
    assert (sentence_lengths.tolist(), doc_indices.tolist()) == (
        [3, 1, 1, 1],
        [0, 0, 0, 2],
    )


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, model):
    rng = Random(2)
    obfuscated = [
        "NUMBSKULL",
        "nincommpoop",
        "blockxhead",
        "num*b-skull",
        "b l o c k h e a d",
    ]
    benign = ["", "blocked", "numbers", "income", "skill"]
    assert (
        min(
            collect_scores(
                spark, model, [make_sentence(rng, word) for word in obfuscated]
            )
        )
        >= 0.3
    )
    assert (
        max(collect_scores(spark, model, [make_sentence(rng, word) for word in benign]))
        < 0.3
    )


def test_scoring_handles_edge_case_texts(spark, model):
    rng = Random(3)
    long_text = " ".join(make_sentence(rng) for _ in range(30_000))
    texts = [None, "", "4 !", long_text, f"{long_text} blockhead"]
    null, empty, no_words, clean, toxic = collect_scores(spark, model, texts)
    assert 0 <= null == empty == no_words <= clean < 0.3 < toxic <= 1
    assert collect_scores(spark, model, ["😀é" * 500_000])[0] < 0.3
    assert collect_scores(spark, model, []) == []


@pytest.mark.parametrize(
    ("rows", "score"), [("false", 0), ("toxic = 0", 0), ("toxic = 1", 1)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(
    spark, labelled, rows, score
):
    model = train_toxicity_model(labelled, labelled.filter(rows))
    assert collect_scores(spark, model, ["blockhead", None]) == pytest.approx(
        [score] * 2, abs=1e-6
    )


def test_training_sample_respects_per_label_limits(labelled, monkeypatch):
    monkeypatch.setattr(
        toxicity, "_fit", lambda estimator, texts, *labels: texts.to_pylist()
    )
    assert len(train_toxicity_model(labelled, labelled, max_texts_per_label=5)) == 10
    byte_limited_texts = train_toxicity_model(
        labelled, labelled, max_bytes_per_label=300
    )
    assert 400 < len("".join(byte_limited_texts)) <= 600


def test_ranks_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    scored = queries.document_toxicity(spark, sample)
    held_out = scored.filter("held_out").join(labels, "doc_id")
    score, predicted, toxic = np.array(
        collect_rows(held_out.select("score", "predicted", "toxic"))
    ).T
    assert (predicted == toxic).mean() > 0.88
    assert (score[toxic == 1, None] > score[toxic == 0]).mean() > 0.75

    flipped = when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert_rows_equal(queries.document_toxicity(spark, str(tmp_path)), scored)

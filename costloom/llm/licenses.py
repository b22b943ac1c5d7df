"""License phrase and notice detection using diagonal voting.

Each document's word k-grams are joined by hash to an index of template k-grams. Each hit votes for
a diagonal: its position in the document minus its position in the template. A verbatim copy puts
all its votes on one diagonal, and each word insertion or deletion shifts later votes by one, so
neighbouring diagonals are merged. Candidate spans with enough votes are then verified by word-level
alignment against the template.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    lag,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from costloom.llm.bloom import bloom_left_join
from costloom.llm.frames import Columns, select_id_and_text, map_slices
from costloom.llm.license_templates import TEMPLATES, Template
from costloom.llm.words import Words, to_list_array, byte_class, hash_shingles
from costloom.sources.shared_folder import materialize

GRAM_WORDS = 3

# Broadcast the template index if it has at most this many k-grams.
MAX_BROADCAST_GRAMS = 1_000_000

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")
_MATCH_SCHEMA = "struct<template: int, label: string, first_word: long, n_words: long, score: double>"


@dataclass(frozen=True)
class _CompiledTemplate:
    """A tokenized template with its k-gram hashes and the maximum edit distance for a match."""

    label: str
    words: list[bytes]
    k: int
    grams: list[int]
    max_edits: int

    @classmethod
    def of(cls, template: Template, gram_words: int) -> _CompiledTemplate:
        words = _words(pa.array([template.text]))
        if not (n_words := len(words.starts)) or not 0 < template.min_score <= 1:
            raise ValueError(
                f"template {template.label} needs words and a min_score up to 1"
            )
        max_edits = math.floor((1 - template.min_score) * n_words + 1e-9)
        # Keep k small enough that the allowed edits leave at least one k-gram intact.
        k = max(min(gram_words, n_words // (max_edits + 1)), 1)
        grams = hash_shingles(words.hashes(), k).view(np.int64).tolist()
        return cls(template.label, words.strings().to_pylist(), k, grams, max_edits)

    @property
    def min_votes(self) -> int:
        """Lower bound on the votes for a match, since each edit changes at most k k-grams."""
        return len(self.grams) - self.k * self.max_edits


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    gram_words: int = GRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and an array of verified ``matches`` for each input row.

    Each match has the ``template`` index and ``label``, the span's ``first_word`` (zero-based) and
    ``n_words``, and a ``score`` of at most 1. Null and empty texts have no words or matches, and
    long texts are never truncated. Null ids and duplicate rows are scanned like any other row.
    Empty input produces empty output, and other input columns are ignored.
    """
    if not templates:
        raise ValueError("there must be a template to scan for")
    patterns = [_CompiledTemplate.of(template, gram_words) for template in templates]
    # Key on both id and text so that duplicate or null ids don't mix votes from different texts.
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "key", xxhash64("doc_id", "text")
    )
    spans = materialize(_find_candidate_spans(_find_kgram_matches(texts, patterns)))
    return map_slices(
        bloom_left_join(texts, "key", spans, "spans"),
        partial(_verify_candidates, patterns),
        f"doc_id long, n_words long, matches array<{_MATCH_SCHEMA}>",
    )


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _WORD_BYTES)


def _find_kgram_matches(
    texts: DataFrame, patterns: Sequence[_CompiledTemplate]
) -> DataFrame:
    """Join the k-grams of each text to their positions in the templates."""
    k_values = sorted({pattern.k for pattern in patterns})

    def hash_kgrams(batch: pa.RecordBatch) -> Columns:
        words = _words(batch["text"])
        # A text's trailing k-grams overlap the next text; verification rejects any false positives.
        hashes = np.pad(words.hashes(), (0, max(k_values)))
        grams = [
            to_list_array(hash_shingles(hashes, k), words.offsets) for k in k_values
        ]
        return pa.concat_arrays([batch["key"]] * len(k_values)), pa.concat_arrays(grams)

    hashed = map_slices(texts, hash_kgrams, "key long, grams array<long>")
    grams = hashed.select("key", posexplode("grams").alias("word", "gram"))
    return grams.join(_build_template_index(texts.sparkSession, patterns), "gram")


def _build_template_index(
    spark: SparkSession, patterns: Sequence[_CompiledTemplate]
) -> DataFrame:
    rows = [
        {
            "gram": gram,
            "template": template_id,
            "place": position,
            "max_edits": pattern.max_edits,
            "min_votes": pattern.min_votes,
        }
        for template_id, pattern in enumerate(patterns)
        for position, gram in enumerate(pattern.grams)
    ]
    index_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    return broadcast(index_df) if len(rows) <= MAX_BROADCAST_GRAMS else index_df


def _find_candidate_spans(hits: DataFrame) -> DataFrame:
    """Collect bands of neighbouring diagonals with enough votes, omitting texts that have none."""
    group_cols = ["key", "template", "max_edits", "min_votes"]
    votes = hits.groupBy(
        *group_cols, (col("word") - col("place")).alias("diagonal")
    ).count()
    window = Window.partitionBy("key").orderBy("template", "diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("max_edits")
    bands = (
        votes.withColumn("is_apart", is_new_band)
        .withColumn("band", count_if("is_apart").over(window))
        .groupBy(*group_cols, "band")
        .agg(
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
            F.sum("count").alias("votes"),
        )
        .filter(col("votes") >= col("min_votes"))
    )
    spans = sort_array(collect_list(struct("low", "high", "template")))
    return bands.groupBy(col("key").alias("doc_id")).agg(spans.alias("spans"))


def _verify_candidates(
    patterns: Sequence[_CompiledTemplate], docs: pa.RecordBatch
) -> Columns:
    words = _words(docs["text"])
    word_counts = words.counts
    matches = [[] for _ in range(docs.num_rows)]
    for row, spans in enumerate(docs["spans"].to_pylist()):
        for span in spans or ():
            pattern = patterns[span["template"]]
            start = max(span["low"] - pattern.max_edits, 0)
            end = min(
                span["high"] + len(pattern.words) + pattern.max_edits, word_counts[row]
            )
            positions = range(words.offsets[row] + start, words.offsets[row] + end)
            span_words = [
                words.data[words.starts[i] : words.ends[i]].tobytes() for i in positions
            ]
            for offset, length, edits in _find_best_matches(pattern, span_words):
                score = 1 - edits / len(pattern.words)
                matches[row].append(
                    (span["template"], pattern.label, start + offset, length, score)
                )
    return docs["doc_id"], word_counts, matches


def _find_best_matches(
    pattern: _CompiledTemplate, words: list[bytes]
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, edit distance) for the best non-overlapping matches in ``words``."""
    if not pattern.max_edits:
        if words == pattern.words:
            yield 0, len(words), 0
        return
    # For each pattern prefix, track (edit distance, start) of the best match ending at this word.
    dp_column = [(edits, 0) for edits in range(len(pattern.words) + 1)]
    matches = []
    for end, word in enumerate(words, 1):
        prev_column, dp_column = dp_column, [(0, end)]
        for i, pattern_word in enumerate(pattern.words):
            edits, start = min(prev_column[i + 1], dp_column[i])
            substitution = prev_column[i][0] + (word != pattern_word), prev_column[i][1]
            dp_column.append(min(substitution, (edits + 1, start)))
        if dp_column[-1][0] <= pattern.max_edits:
            matches.append((*dp_column[-1], end))
    is_matched = np.zeros(len(words), bool)
    for edits, start, end in sorted(matches):
        if not is_matched[start:end].any():
            is_matched[start:end] = True
            yield start, end - start, edits

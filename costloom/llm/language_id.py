"""Language identification using unigram models that marginalise over all segmentations.

Each language has its own probabilities for the subword pieces of one fixed, public vocabulary. A
text's likelihood is the sum over all its segmentations, computed with the forward algorithm. Pieces
never cross word boundaries, so the sum factorises over words. Training is therefore expectation
maximisation over the distinct words of all labelled text, and inference scores each distinct word
once.

Words are lower-cased runs of letters and other non-ASCII characters, prefixed with a space.
"""

from __future__ import annotations

import base64
import re
import uuid
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from costloom.llm.frames import (
    Columns,
    map_slices,
    iter_slices,
    unused_column_name,
    sanitize_text,
    with_computed_columns,
    get_worker_state,
)
from costloom.llm.lattice import Lattice, PieceTrie
from costloom.llm.words import WordCache, Words, byte_class
from costloom.sources.shared_folder import materialize

UNDETERMINED = "und"

# The model stores one value per piece and language, so this bounds the data sent to each task.
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is distributed uniformly over all pieces.
SMOOTHING = 1e-3

# Longer words are scored in chunks to bound the lattice size.
MAX_WORD_BYTES = 512

_LETTER_PATTERN = rb"[a-z\x80-\xFF]"
_LETTER_BYTES = byte_class(_LETTER_PATTERN)

# Bytes of words per lattice. Divided by the number of languages when scoring.
_LATTICE_SLICE_BYTES = 96 * 1024

# Word counts are pre-aggregated in large slices, each of which emits a word only once.
_WORD_COUNT_SLICE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. ``log_probs`` has one row per piece in ``trie`` and one column per language."""

    languages: tuple[str, ...]
    trie: PieceTrie = field(compare=False)
    log_probs: np.ndarray = field(compare=False)
    # Cache key that lets a worker recognise the model and reuse its word scores.
    identity: uuid.UUID = field(default_factory=uuid.uuid4)


def train_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    iterations: int = 2,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities on the full text of every row with a non-null language.

    ``vocabulary_path`` points to a byte-level rank file (``.tiktoken``), which is never modified.
    Languages whose texts contain no words are skipped, and empty input produces an empty model.
    """
    trie = _read_vocabulary(vocabulary_path)
    labelled = docs.select(col(lang_col).cast("string"), sanitize_text(text_col)).toDF(
        "lang", "text"
    )
    schema = "lang string, word binary, count long"
    counts = map_slices(
        labelled.dropna(), _count_words, schema, slice_bytes=_WORD_COUNT_SLICE_BYTES
    )
    words = materialize(
        counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    lang_rows = words.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different values")
    languages = tuple(sorted(row.lang for row in lang_rows))

    log_probs = np.full(
        (trie.n_pieces, len(languages)), -np.log(trie.n_pieces), np.float32
    )
    for _ in range(iterations):
        e_step = partial(
            _compute_expected_counts, LanguageModel(languages, trie, log_probs)
        )
        schema = "cell long, count double"
        partial_counts = map_slices(
            words, e_step, schema, sized_by="word", slice_bytes=_LATTICE_SLICE_BYTES
        )
        flat_indices, totals = (
            partial_counts.groupBy("cell").sum("count").toArrow().columns
        )
        piece_counts = np.zeros(log_probs.shape)
        piece_counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
        probs = (1 - SMOOTHING) * piece_counts / piece_counts.sum(
            axis=0
        ) + SMOOTHING / trie.n_pieces
        log_probs = np.log(probs).astype(np.float32)
    return LanguageModel(languages, trie, log_probs)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    lang_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add each text's predicted language and its posterior, replacing columns with those names.

    Uses a uniform prior and breaks ties by language name. Null texts, texts without letters, and
    all texts scored by an empty model get ``und`` and a score of 0. Texts are never truncated. Rows
    are scored independently, without a shuffle, so duplicate rows and nulls in other columns pass
    through. Empty input produces empty output.
    """
    schema = f"`{lang_col}` string, `{score_col}` double"
    return with_computed_columns(
        docs, partial(_predict_languages, model), [sanitize_text(text_col)], schema
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.6,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, preserving the schema."""
    lang_col = unused_column_name(docs, "lang")
    score_col = unused_column_name(docs, "score")
    scored = identify_languages(
        docs, model, text_col=text_col, lang_col=lang_col, score_col=score_col
    )
    return scored.filter((col(score_col) > 0) & (col(score_col) >= min_score)).drop(
        lang_col, score_col
    )


def _read_vocabulary(path: str) -> PieceTrie:
    """Load the pieces that can occur in a word, adding single bytes so any word can be segmented."""
    tokens = map(base64.b64decode, Path(path).read_bytes().split()[::2])
    pieces = {*tokens, *(bytes([byte]) for byte in range(256))}
    return PieceTrie.of(
        sorted(filter(re.compile(b" | ?" + _LETTER_PATTERN + b"+").fullmatch, pieces))
    )


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), _LETTER_BYTES).cut_to(MAX_WORD_BYTES)


def _build_lattice(model: LanguageModel, words: pa.Array) -> Lattice:
    return Lattice(model.trie, pc.binary_replace_slice(words, 0, 0, b" "))


def _count_words(docs: pa.RecordBatch) -> Columns:
    parts = []
    for lang in docs["lang"].unique():
        counts = (
            _words(docs["text"].filter(pc.equal(docs["lang"], lang)))
            .strings()
            .value_counts()
        )
        parts.append([pa.repeat(lang, len(counts)), *counts.flatten()])
    return [pa.concat_arrays(column) for column in zip(*parts, strict=True)]


def _compute_expected_counts(model: LanguageModel, words: pa.RecordBatch) -> Columns:
    piece_counts = np.zeros(model.log_probs.shape)
    for lang in words["lang"].unique():
        lang_words = words.filter(pc.equal(words["lang"], lang))
        lang_idx = model.languages.index(str(lang))
        log_probs = model.log_probs[:, lang_idx]
        counts = lang_words["count"].to_numpy()
        piece_counts[:, lang_idx] = _build_lattice(
            model, lang_words["word"]
        ).expected_counts(log_probs, counts)
    flat_indices = np.flatnonzero(piece_counts)
    return flat_indices, piece_counts.flat[flat_indices]


def _build_word_score_cache(model: LanguageModel) -> WordCache:
    n_languages = len(model.languages)

    def score_words(words: pa.Array) -> pa.Array:
        slices = iter_slices(words, _LATTICE_SLICE_BYTES // n_languages)
        scores = [
            _build_lattice(model, words[row_slice]).log_likelihoods(model.log_probs)
            for row_slice in slices
        ]
        flat_scores = np.concatenate(scores, dtype=np.float32).ravel()
        return pa.FixedSizeListArray.from_arrays(flat_scores, n_languages)

    return WordCache(score_words)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> Columns:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    words = _words(texts)
    cached_scores, cache_idx = get_worker_state(_build_word_score_cache, model).look_up(
        words.strings()
    )
    scores_by_lang = (
        cached_scores.flatten().to_numpy().reshape(-1, len(model.languages)).T
    )
    text_idx = words.owners()
    totals = np.array(
        [
            np.bincount(text_idx, scores[cache_idx], len(texts))
            for scores in scores_by_lang
        ]
    )
    posterior = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    predicted = pa.array(model.languages).take(totals.argmax(axis=0))
    return pc.if_else(has_letter, predicted, UNDETERMINED), pc.if_else(
        has_letter, posterior, 0.0
    )

"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernels of their distinct words. With
Nystroem landmarks the SVM is linear, so a sentence's margin is a sum over its words, and a worker
compares each distinct word with the landmarks only once. Platt scaling turns the margins of a
document's two highest-scoring sentences into a probability.

Labels apply to whole texts, which may be single sentences. A toxic label is propagated to the
sentences with the words most associated with toxic texts. Every sentence of a clean text is clean,
and each training round adds those that the previous round scored highest (hard negative mining).
"""

from __future__ import annotations

import random
import string
import uuid
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from costloom.llm.frames import (
    Columns,
    select_id_and_text,
    iter_slices,
    sanitize_text,
    with_computed_columns,
    get_worker_state,
)
from costloom.llm.sentences import (
    Sentences,
    argmax_per_group,
    first_n_indices_per_value,
    split_sentences,
)
from costloom.llm.string_kernel import Landmarks, SubsequenceKernel
from costloom.llm.svm import fit_platt, fit_svm, logistic
from costloom.llm.words import WordCache, find_run_starts
from costloom.sources.shared_folder import materialize

# In a toxic text, the top-scoring sentence is labelled toxic, as is any sentence with a word whose
# log odds reach MIN_EVIDENCE. SUBSEQUENCE_WEIGHT weights a word's subsequences relative to the word.
MIN_EVIDENCE = 2.5
SUBSEQUENCE_WEIGHT = 2

# Every Nth clean text is held out of SVM training and used for calibration.
HOLDOUT_ONE_IN = 3

# Cap on toxic training sentences that share a top-scoring word; more add no information.
SENTENCES_PER_TOXIC_WORD = 16

# Data augmentation: every Nth toxic sentence has a letter inserted into its top-scoring word.
OBFUSCATE_ONE_IN = 3

# The SVM scores toxic sentences 2 above clean ones; much larger margins add no confidence.
MAX_MARGIN = 2.5

_KERNEL_SLICE_BYTES = 4 * 1024
_SENTENCE_BATCH_SIZE = 256
_SUBSEQUENCE_BINS = 524_287


@dataclass(frozen=True)
class KernelMachine:
    """SVM hyperparameters. Trains for ``fits`` rounds; a higher ``cost`` regularises less."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    n_landmarks: int = 256
    cost: float = 2.0
    fits: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model that scores a text as ``logistic(slope * margin + intercept)``."""

    landmarks: Landmarks = field(compare=False)
    weights: np.ndarray = field(compare=False)
    slope: float
    intercept: float
    # Cache key that lets a worker reuse this model's word scores across tasks.
    identity: uuid.UUID = field(default_factory=uuid.uuid4)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    svm_config: KernelMachine = KernelMachine(),
    *,
    max_texts_per_label: int = 3000,
    max_bytes_per_label: int = 12 * 1024 * 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train the model on a sample of the labelled texts, selected by a hash of their ids.

    For each of the labels 0 and 1 the sample holds whole texts up to ``max_texts_per_label`` and
    ``max_bytes_per_label``. Null ids and other labels are ignored, duplicate rows count once, and
    an id with both labels is toxic. Unless both labels have a text with words, the model scores
    every text with the fraction of toxic labels, which is 0 if there are none.
    """
    labels = labels.select(col(id_col).cast("long"), col(label_col).cast("int"))
    labels = labels.toDF("doc_id", "label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    labels = materialize(labels.groupBy("doc_id").agg(F.max("label").alias("label")))
    label_counts = np.array(
        labels.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    texts = select_id_and_text(docs, id_col, text_col)
    sample = _collect_sample(texts, labels, max_texts_per_label, max_bytes_per_label)
    return _fit(
        svm_config,
        sample["text"].combine_chunks(),
        sample["label"].to_numpy() == 1,
        label_counts,
    )


def _fit(
    svm_config: KernelMachine,
    texts: pa.Array,
    is_toxic: np.ndarray,
    label_counts: np.ndarray,
) -> ToxicityModel:
    """Fit and calibrate the SVM. ``label_counts`` holds the clean and toxic counts before sampling.

    Training biases the margins of clean training texts downwards, so some clean texts are held out
    and used for Platt scaling.
    """
    is_holdout = ~is_toxic & (np.cumsum(~is_toxic) % HOLDOUT_ONE_IN == 0)
    words, sentences = _parse_sample(texts.filter(~is_holdout))
    if len(np.unique(is_toxic[~is_holdout][sentences.texts])) < 2:
        prior = np.clip(label_counts[1] / max(label_counts.sum(), 1), 1e-9, 1 - 1e-9)
        empty_landmarks = Landmarks(svm_config.kernel, words[:0])
        return ToxicityModel(
            empty_landmarks, np.zeros(0), 0.0, float(np.log(prior / (1 - prior)))
        )
    landmarks, weights = _fit_kernel_svm(
        svm_config, words, sentences, is_toxic[~is_holdout]
    )

    is_calibration = is_toxic | is_holdout | (not is_holdout.any())
    texts, is_toxic = texts.filter(is_calibration), is_toxic[is_calibration]
    cache = WordCache(partial(_compute_word_margins, landmarks, weights))
    margins = np.concatenate(
        [
            _compute_text_margins(cache, texts[batch_slice])
            for batch_slice in iter_slices(texts)
        ]
    )
    sample_weights = (label_counts / np.bincount(is_toxic))[is_toxic.astype(int)]
    return ToxicityModel(
        landmarks, weights, *fit_platt(margins, is_toxic, sample_weights)
    )


def _fit_kernel_svm(
    svm_config: KernelMachine,
    words: pa.Array,
    sentences: Sentences,
    is_toxic: np.ndarray,
) -> tuple[Landmarks, np.ndarray]:
    """Return landmarks (half from toxic sentences, half from hard negatives) and their weights."""
    log_odds = word_scores = _compute_word_log_odds(words, sentences, is_toxic)
    sentence_scores = np.maximum.reduceat(
        log_odds[sentences.words], sentences.offsets[:-1]
    )
    in_toxic_text = is_toxic[sentences.texts]
    is_candidate = sentence_scores >= MIN_EVIDENCE
    is_candidate[argmax_per_group(sentences.texts, sentence_scores)] = True
    positives = np.flatnonzero(in_toxic_text & is_candidate)
    positives = positives[
        first_n_indices_per_value(
            sentences.telling_words(positives, log_odds), SENTENCES_PER_TOXIC_WORD
        )
    ]
    positive_words = sentences.telling_words(positives, log_odds)
    negatives = np.zeros(0, np.int64)
    for _ in range(svm_config.fits):
        top_sentences = argmax_per_group(sentences.texts, sentence_scores)
        negatives = np.union1d(negatives, top_sentences[~in_toxic_text[top_sentences]])
        negative_words = sentences.telling_words(negatives, word_scores)
        landmark_ids = _select_top_words(
            positive_words, log_odds, svm_config.n_landmarks // 2
        )
        landmark_ids = np.union1d(
            landmark_ids,
            _select_top_words(negative_words, word_scores, svm_config.n_landmarks // 2),
        )
        landmarks = Landmarks(svm_config.kernel, words.take(landmark_ids))

        features = _compute_landmark_similarities(
            landmarks, words, sentences, np.append(positives, negatives)
        )
        augment_idx = np.arange(1, len(positives), OBFUSCATE_ONE_IN)
        original_words = words.take(positive_words[augment_idx])
        features[augment_idx] += landmarks.similarities(
            _obfuscate_words(original_words)
        ) - landmarks.similarities(original_words)
        whitening = landmarks.whitening()
        labels = np.repeat([1, -1], [len(positives), len(negatives)])
        weights = whitening @ fit_svm(features @ whitening, labels, svm_config.cost)
        word_scores = _compute_word_margins(landmarks, weights, words).to_numpy()
        sentence_scores = sentences.sums(word_scores)
    return landmarks, weights


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` column from 0 to 1, replacing any column of that name.

    Null, empty and wordless texts are scored as an empty sentence, and long texts are never
    truncated. Rows are scored independently, without a shuffle, so nulls in other columns and
    duplicate rows pass through. Empty input produces empty output.
    """
    return with_computed_columns(
        docs, partial(_score_texts, model), [sanitize_text(text_col)], "score double"
    )


def _collect_sample(
    texts: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Collect the sample in a deterministic order, checking sizes before fetching any text."""
    ranked = labels.withColumn("rank", xxhash64("doc_id"))
    clean, toxic = (
        ranked.filter(f"label = {n}").orderBy("rank").limit(max_texts) for n in (0, 1)
    )
    sample = texts.join(broadcast(clean.union(toxic)), "doc_id").select(
        xxhash64("doc_id", "text").alias("key"), "label", "text"
    )
    sample = materialize(
        sample.filter(octet_length("text") <= max_bytes).dropDuplicates(["key"])
    )
    sizes = (
        sample.select("key", "label", octet_length("text"))
        .orderBy("key")
        .limit(2 * max_texts)
    )
    keys, row_labels, n_bytes = (
        column.to_numpy() for column in sizes.toArrow().columns
    )
    within_budget = lit(False)
    for value in np.unique(row_labels).tolist():
        max_key = keys[row_labels == value][
            np.cumsum(n_bytes[row_labels == value]) <= max_bytes
        ][-1]
        within_budget |= (col("label") == value) & (col("key") <= int(max_key))
    return sample.filter(within_budget).toArrow().sort_by("key")


def _parse_sample(texts: pa.Array) -> tuple[pa.Array, Sentences]:
    """Return the sample's vocabulary and its sentences encoded as word ids."""
    words, lengths, text_idx = [], [], []
    for batch_slice in iter_slices(texts):
        batch_words, batch_lengths, batch_text_idx = split_sentences(texts[batch_slice])
        words.append(batch_words)
        lengths.append(batch_lengths)
        text_idx.append(batch_text_idx + batch_slice.start)
    encoded = pa.concat_arrays(words).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    return encoded.dictionary, Sentences.of(
        word_ids, np.concatenate(lengths), np.concatenate(text_idx)
    )


def _compute_word_log_odds(
    words: pa.Array, sentences: Sentences, is_toxic: np.ndarray
) -> np.ndarray:
    """Score each word by the smoothed toxic-to-clean log odds of the word and its subsequences."""
    pairs = np.sort(
        np.repeat(sentences.texts << 32, np.diff(sentences.offsets)) | sentences.words
    )
    pairs = pairs[find_run_starts(pairs)]
    in_toxic_text = is_toxic[pairs >> 32]
    word_ids = pairs.astype(np.int32)
    # Down-weight long toxic texts, which are weak evidence per word. A clean label covers every word.
    text_sizes = np.bincount(pairs >> 32)
    toxic_weights = in_toxic_text * np.minimum(
        np.median(text_sizes[text_sizes > 0]) / text_sizes[pairs >> 32], 1
    )
    counts = np.array(
        [
            np.bincount(word_ids, pair_weights, len(words))
            for pair_weights in (toxic_weights, ~in_toxic_text)
        ]
    )

    def log_odds(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
        return np.log1p(toxic_counts / (clean_counts + 0.5))

    feature_batches = []
    for batch_slice in iter_slices(words, 16 * _KERNEL_SLICE_BYTES):
        word_idx, keys, weights = SubsequenceKernel(decay=0.8, max_gaps=2).features(
            words[batch_slice]
        )
        bins = (keys % _SUBSEQUENCE_BINS).astype(np.int32)
        feature_batches.append(
            (
                word_idx.astype(np.int32) + batch_slice.start,
                bins,
                weights.astype(np.float16) ** 2,
            )
        )
    bin_counts = np.zeros((2, _SUBSEQUENCE_BINS))
    for word_idx, bins, _ in feature_batches:
        bin_counts += [
            np.bincount(bins, class_counts[word_idx], _SUBSEQUENCE_BINS)
            for class_counts in counts
        ]
    word_scores = log_odds(*counts)
    for word_idx, bins, squared_weights in feature_batches:
        # Leave out the word's own counts, or every rare word would reinforce its own score.
        subsequence_scores = log_odds(*(bin_counts[:, bins] - counts[:, word_idx]))
        word_scores += np.bincount(
            word_idx,
            SUBSEQUENCE_WEIGHT * squared_weights * subsequence_scores,
            len(words),
        )
    return word_scores


def _select_top_words(words: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Return the ``n`` distinct words with the highest score summed over their occurrences."""
    unique_ids, counts = np.unique(words, return_counts=True)
    return unique_ids[np.argsort(-counts * scores[unique_ids], kind="stable")[:n]]


def _obfuscate_words(words: pa.Array) -> pa.Array:
    """Insert a random letter into each word, using a fixed seed for reproducibility."""
    rng, obfuscated = random.Random(0), []
    for word in map(bytes.decode, words.to_pylist()):
        position = rng.randint(1, len(word))
        obfuscated.append(
            word[:position] + rng.choice(string.ascii_lowercase) + word[position:]
        )
    return pa.array(obfuscated, pa.large_binary())


def _compute_landmark_similarities(
    landmarks: Landmarks, words: pa.Array, sentences: Sentences, indices: np.ndarray
) -> np.ndarray:
    """Compute the kernel matrix between the sentences at ``indices`` and the landmarks."""
    chunks = []
    for start in range(0, len(indices), _SENTENCE_BATCH_SIZE):
        sentence_idx, word_ids = sentences.words_of(
            indices[start : start + _SENTENCE_BATCH_SIZE]
        )
        unique_ids, inverse_idx = np.unique(word_ids, return_inverse=True)
        bag_of_words = np.zeros((sentence_idx[-1] + 1, len(unique_ids)), np.float32)
        bag_of_words[sentence_idx, inverse_idx] = 1
        chunks.append(bag_of_words @ landmarks.similarities(words.take(unique_ids)))
    return np.concatenate(chunks)


def _compute_word_margins(
    landmarks: Landmarks, weights: np.ndarray, words: pa.Array
) -> pa.Array:
    chunks = [
        landmarks.similarities(words[batch_slice]) @ weights
        for batch_slice in iter_slices(words, _KERNEL_SLICE_BYTES)
    ]
    return pa.array(np.concatenate(chunks))


def _build_word_margin_cache(model: ToxicityModel) -> WordCache:
    return WordCache(partial(_compute_word_margins, model.landmarks, model.weights))


def _compute_text_margins(cache: WordCache, texts: pa.Array) -> np.ndarray:
    """Return the L2 norm of each text's two highest positive sentence margins."""
    words, lengths, text_idx = split_sentences(texts)
    word_margins, word_ids = cache.look_up(words)
    sentences = Sentences.of(word_ids, lengths, text_idx)
    margins = np.minimum(sentences.sums(word_margins.to_numpy()), MAX_MARGIN)
    top_sentences = np.argsort(-margins)[: np.count_nonzero(margins > 0)]
    top_sentences = top_sentences[first_n_indices_per_value(text_idx[top_sentences], 2)]
    return np.sqrt(
        np.bincount(text_idx[top_sentences], margins[top_sentences] ** 2, len(texts))
    )


def _score_texts(model: ToxicityModel, texts: pa.Array) -> Columns:
    margins = _compute_text_margins(
        get_worker_state(_build_word_margin_cache, model), texts
    )
    return [logistic(model.slope * margins + model.intercept)]

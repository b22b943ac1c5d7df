"""Near-duplicate detection using Order MinHash and banded alignment.

Each document is represented as a sequence of word shingles (k-mers). Following Marçais et al.,
"Locality-sensitive hashing for the edit distance" (2019), each k-mer is labelled with its
occurrence number, and a sketch consists of the labelled k-mers with the lowest hashes, in text
order. Unlike plain MinHash, this distinguishes texts that repeat or reorder the same content.

Two documents that share a sketch are near duplicates if the edit similarity of their shingle
sequences, ``1 - distance / longer length``, meets the threshold. Duplicate classes are the
connected components of these pairs.

Text is lowercased and split on ASCII whitespace. A text shorter than one shingle only matches an
identical word sequence. Null is treated as empty, and all empty texts form one class. Long texts
are never truncated. The smallest id in each class is kept. Rows with a null id are kept without
comparison, rows sharing an id are kept or dropped together, and empty input produces empty output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from costloom.llm.alignment import banded_edit_distance
from costloom.llm.bloom import bloom_filter_by_id, bloom_left_join
from costloom.llm.frames import (
    Columns,
    select_id_and_text,
    map_slices,
    unused_column_name,
)
from costloom.llm.linking import (
    BLOCK_TEXTS,
    find_similar_components,
    required_sketch_count,
    with_duplicate_classes,
)
from costloom.llm.words import (
    Words,
    to_binary_array,
    to_list_array,
    combine_hashes,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    compute_run_digests,
    hash_run_shingles,
    find_run_starts,
    hash_shingles,
    expand_runs,
)
from costloom.sources.shared_folder import materialize

# Each sketch scans all k-mers in a slice, so keep slices small enough to fit in the CPU cache.
_SLICE_BYTES = 512 * 1024

_RANK_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class OrderMinHash:
    """Edit similarity measure with Order MinHash sketching.

    A pair exactly at ``threshold`` is detected with probability ``recall``. Each sketch contains
    ``sample_size`` k-mers of ``shingle_words`` words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sample_size: int = 3
    recall: float = 0.999

    @property
    def n_sketches(self) -> int:
        """Sketches needed for ``recall``. At threshold t, at least t / (2 - t) of k-mers align."""
        aligned_fraction = self.threshold / (2 - self.threshold)
        return required_sketch_count(aligned_fraction**self.sample_size, self.recall)

    def sketches(self, kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of sketch hashes per run of k-mers. Runs must be non-empty."""
        labelled = rehash_repeated_kmers(kmers, expand_runs(np.diff(offsets))[0])
        # Pack rank into the high bits and position into the low bits, so min also gives argmin.
        ranks = labelled & _RANK_MASK
        positions = np.arange(len(kmers), dtype=np.uint64)
        sample_positions = np.empty(
            (self.sample_size, len(offsets) - 1, self.n_sketches), np.uint32
        )
        for sketch_idx, multiplier in enumerate(odd_multipliers(self.n_sketches)):
            packed_ranks = ranks * multiplier | positions
            for sample in sample_positions[:, :, sketch_idx]:
                sample[:] = np.minimum.reduceat(packed_ranks, offsets[:-1])
                packed_ranks[sample] |= _RANK_MASK
        ordered_kmers = labelled[np.sort(sample_positions, axis=0)]
        return combine_hashes(ordered_kmers) + np.arange(
            self.n_sketches, dtype=np.uint64
        )

    def tokens(self, words: np.ndarray) -> np.ndarray:
        kmers = hash_shingles(words, self.shingle_words)
        return rehash_repeated_kmers(kmers, np.zeros(len(kmers), np.int64))

    def upper_bound(
        self, n_common: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return n_common / np.maximum(size, other_size)

    def confirm(self, words: np.ndarray, other_words: np.ndarray) -> bool:
        pair = hash_shingles(words, self.shingle_words), hash_shingles(
            other_words, self.shingle_words
        )
        max_edits = math.floor((1 - self.threshold) * max(map(len, pair)) + 1e-9)
        return banded_edit_distance(*pair, max_edits) is not None


def near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    *,
    block_texts: int = BLOCK_TEXTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each input row.

    Other input columns are ignored, so their names cannot conflict.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    schema = "doc_id long, node long, n_words long, keys array<long>"
    sketches = map_slices(
        texts, partial(_compute_sketches, method), schema, slice_bytes=_SLICE_BYTES
    )
    sketches = materialize(sketches)
    with_id = sketches.filter("doc_id IS NOT NULL")
    without_id = sketches.filter("doc_id IS NULL")

    def load_words(candidates: DataFrame) -> DataFrame:
        return map_slices(
            bloom_filter_by_id(texts, candidates),
            _compute_node_words,
            "node long, words binary",
        )

    components = find_similar_components(with_id, load_words, method, block_texts)
    classes = with_duplicate_classes(
        with_id.select("doc_id", "node"), components, "doc_id"
    )
    return (
        classes.select("doc_id", "class_id", "class_size")
        .union(without_id.select("doc_id", "doc_id", lit(1)))
        .withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each class, preserving all input columns."""
    classes = near_duplicates(docs, method, id_col=id_col, text_col=text_col)
    duplicates = materialize(
        classes.filter(~col("kept")).select("doc_id", "kept").distinct()
    )
    flag_col = unused_column_name(docs, "kept")
    return (
        bloom_left_join(docs, id_col, duplicates, flag_col)
        .filter(col(flag_col).isNull())
        .drop(flag_col)
    )


def rehash_repeated_kmers(kmers: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Assign a distinct hash to each occurrence of a k-mer after its first in the same text."""
    keys = kmers + text_ids.view(np.uint64)
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    if not len(ties):
        return kmers
    repeat_idx = np.union1d(order[ties], order[ties + 1])
    repeat_idx = repeat_idx[np.argsort(keys[repeat_idx], kind="stable")]
    _, occurrence = expand_runs(
        np.diff(find_run_starts(keys[repeat_idx]), append=len(repeat_idx))
    )
    rehash_idx = repeat_idx[occurrence > 0]
    labelled = kmers.copy()
    labelled[rehash_idx] = mix64(kmers[rehash_idx] + mix64(occurrence[occurrence > 0]))
    return labelled


def _hash_words(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.utf8_lower(docs["text"]))
    return words.hashes(), words.offsets


def _compute_sketches(method: OrderMinHash, docs: pa.RecordBatch) -> Columns:
    hashes, offsets = _hash_words(docs)
    counts = np.diff(offsets)
    has_kmers = counts >= method.shingle_words
    kmers = hash_run_shingles(
        hashes, offsets[:-1][has_kmers], counts[has_kmers], method.shingle_words
    )
    keys = to_list_array(
        method.sketches(*kmers).ravel(),
        lengths_to_offsets(has_kmers * method.n_sketches),
    )
    return docs["doc_id"], compute_run_digests(hashes, offsets), counts, keys


def _compute_node_words(docs: pa.RecordBatch) -> Columns:
    words = _hash_words(docs)
    return compute_run_digests(*words), to_binary_array(*words)

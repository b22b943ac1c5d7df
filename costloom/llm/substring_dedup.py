"""Deduplicate passages across documents using paragraph-level MinHash LSH.

Every paragraph (a line of at least ``min_words`` words) gets MinHash bands over its word shingles.
Paragraphs that collide in a band are verified by their exact Jaccard similarity and clustered into
connected components, and each component is kept only in the document with the smallest id.

Paragraph matching misses passages pasted into the middle of a paragraph or across a line break, so
every *sliding window* of ``min_words`` words is checked as well. A window's single band is the
minimum hash of its long shingles, which changes about every dozen words. Only windows with a
colliding band are verified, and they are removed if they match word for word.

Words are split on ASCII whitespace, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, explode, struct

from costloom.llm.bloom import bloom_filter_by_id, bloom_left_join
from costloom.llm.frames import (
    Columns,
    select_id_and_text,
    map_slices,
    unused_column_name,
    sanitize_text,
    with_computed_columns,
)
from costloom.llm.linking import (
    BLOCK_TEXTS,
    find_collisions,
    find_similar_components,
    required_sketch_count,
    with_duplicate_classes,
)
from costloom.llm.words import (
    Words,
    to_binary_array,
    to_list_array,
    combine_hashes,
    odd_multipliers,
    lengths_to_offsets,
    compute_run_digests,
    hash_run_shingles,
    find_run_starts,
    hash_shingles,
    expand_runs,
)
from costloom.sources.shared_folder import materialize

_ANNOTATION_FIELDS = ("nodes", "bands", "firsts")
_REMOVAL_SCHEMA = (
    "remaining_text string, n_removed_words long, "
    "removed_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ParagraphMinHash:
    """MinHash LSH that finds a pair at Jaccard ``threshold`` with probability ``recall``."""

    threshold: float = 0.8
    shingle_words: int = 5
    min_words: int = 50
    recall: float = 0.995
    max_hashes: int = 48

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("a shingle must have from 1 to min_words words")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective (rows per band, bands) that meets ``recall`` within ``max_hashes``."""
        n_rows = 1
        while (n_rows + 1) * self._bands_needed(n_rows + 1) <= self.max_hashes:
            n_rows += 1
        return n_rows, self._bands_needed(n_rows)

    def _bands_needed(self, n_rows: int) -> int:
        return required_sketch_count(self.threshold**n_rows, self.recall)

    def bands(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per run of shingle hashes. Runs must be non-empty."""
        n_rows, n_bands = self.banding
        high_bits = (hashes >> 32).astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(high_bits * multiplier, offsets[:-1])
            for multiplier in odd_multipliers(n_rows * n_bands)
        ]
        bands = combine_hashes(
            np.reshape(min_hashes, (n_rows, n_bands, len(offsets) - 1))
        )
        return bands.T + np.arange(n_bands, dtype=np.uint64)

    def sliding_bands(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the band hash of every full sliding window of ``min_words`` words."""
        n_covered = max(self.min_words // 2, 1)
        min_hashes = hash_shingles(word_hashes, n_covered).view(np.int64)
        width = 1
        while step := min(width, self.min_words - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered, width = n_covered + step, width + step
        return min_hashes

    def tokens(self, word_hashes: np.ndarray) -> np.ndarray:
        shingle_hashes = np.sort(hash_shingles(word_hashes, self.shingle_words))
        return shingle_hashes[find_run_starts(shingle_hashes)]

    def upper_bound(
        self, n_common: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
    ) -> np.ndarray:
        return n_common / (n_left + n_right - n_common)

    def confirm(self, left_words: np.ndarray, right_words: np.ndarray) -> bool:
        """Always return True, since the upper bound is already the exact Jaccard similarity."""
        return True


def remove_repeated_passages(
    docs: DataFrame,
    method: ParagraphMinHash = ParagraphMinHash(),
    *,
    block_texts: int = BLOCK_TEXTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages that already occur in a document with a smaller id.

    Adds or replaces the columns ``remaining_text``, ``n_removed_words`` and ``removed_spans``.
    Spans are half-open character ranges in the original text, which is otherwise unchanged.

    Null text is treated as empty, and long texts are never truncated. Passages repeated only within
    one document are kept. Rows with a null id are left unchanged. Rows sharing an id count as one
    document and are not deduplicated against each other. Empty input produces empty output.
    """
    texts = select_id_and_text(docs, id_col, text_col).filter(col("doc_id").isNotNull())
    schema = "doc_id long, node long, n_words long, keys array<long>"
    lsh_bands = materialize(
        map_slices(texts, partial(_compute_lsh_bands, method), schema)
    )
    paragraphs = lsh_bands.filter("node IS NOT NULL")
    windows = lsh_bands.filter("node IS NULL")

    matches = _find_duplicate_paragraphs(texts, paragraphs, method, block_texts).join(
        _verify_candidate_runs(texts, windows, method), "doc_id", "full"
    )
    doc_annotations = materialize(
        matches.select("doc_id", struct(*_ANNOTATION_FIELDS).alias("note"))
    )
    annotation_col = unused_column_name(docs, "note")
    inputs = [
        sanitize_text(text_col),
        *(col(annotation_col)[field] for field in _ANNOTATION_FIELDS),
    ]
    annotated_docs = bloom_left_join(docs, id_col, doc_annotations, annotation_col)
    return with_computed_columns(
        annotated_docs,
        partial(_remove_duplicate_spans, method),
        inputs,
        _REMOVAL_SCHEMA,
    ).drop(annotation_col)


def _find_duplicate_paragraphs(
    texts: DataFrame, paragraphs: DataFrame, method: ParagraphMinHash, block_texts: int
) -> DataFrame:
    """Return each document's paragraph ``nodes`` whose component occurs in an earlier document."""

    def load_node_words(doc_ids: DataFrame) -> DataFrame:
        schema = "node long, words binary"
        return map_slices(
            bloom_filter_by_id(texts, doc_ids),
            partial(_compute_node_words, method),
            schema,
        )

    components = find_similar_components(
        paragraphs, load_node_words, method, block_texts
    )
    clustered = with_duplicate_classes(
        paragraphs.select("doc_id", "node"), components, "doc_id"
    )
    duplicates = clustered.filter(col("doc_id") > col("class_id"))
    return duplicates.groupBy("doc_id").agg(collect_set("node").alias("nodes"))


def _verify_candidate_runs(
    texts: DataFrame, windows: DataFrame, method: ParagraphMinHash
) -> DataFrame:
    """Return each document's colliding ``bands`` and its first-seen window hashes (``firsts``).

    Its other windows in those bands are duplicates. A document that is the earliest in all its
    bands has no duplicates and is omitted. First occurrences are found with an aggregation, so even
    a passage shared by a third of the corpus causes no task skew.
    """
    collisions = find_collisions(
        windows.select("doc_id", explode("keys").alias("key")), "doc_id"
    )
    bands = materialize(
        collisions.groupBy("doc_id").agg(
            collect_set("key").alias("bands"), F.min("leader").alias("earliest")
        )
    )
    candidates = bloom_filter_by_id(texts, bands).join(bands, "doc_id")
    window_hashes = map_slices(
        candidates,
        partial(_compute_run_hashes, method),
        "doc_id long, runs array<long>",
    )
    min_doc_ids = (
        window_hashes.select("doc_id", explode("runs").alias("run"))
        .groupBy("run")
        .min("doc_id")
    )
    first_occurrences = (
        min_doc_ids.toDF("run", "doc_id").groupBy("doc_id").agg(collect_list("run"))
    )
    later_docs = bands.filter(col("earliest") < col("doc_id"))
    return later_docs.join(first_occurrences.toDF("doc_id", "firsts"), "doc_id", "left")


class _TextBatch:
    """A batch of texts split into words, with access to their paragraphs and sliding windows."""

    def __init__(self, texts: pa.Array, method: ParagraphMinHash) -> None:
        self.method = method
        self.words = Words.of(pc.ascii_lower(texts))
        self.hashes = self.words.hashes()

    @cached_property
    def paragraphs(self) -> tuple[np.ndarray, np.ndarray]:
        """The starting word index and word count of each paragraph."""
        line_ends = self.words.starts.searchsorted(
            np.flatnonzero(self.words.data == ord("\n"))
        )
        lengths = np.diff(line_ends, prepend=0)
        is_paragraph = lengths >= self.method.min_words
        return (line_ends - lengths)[is_paragraph], lengths[is_paragraph]

    def paragraph_words(self) -> tuple[np.ndarray, np.ndarray]:
        starts, lengths = self.paragraphs
        paragraph_idx, positions = expand_runs(lengths)
        return self.hashes[starts[paragraph_idx] + positions], lengths_to_offsets(
            lengths
        )

    def runs_in(
        self, text_idx: int, bands: pa.ListScalar
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word indices and hashes of a text's windows that match ``bands``."""
        start, end = self.words.offsets[text_idx : text_idx + 2]
        word_hashes = self.hashes[start:end]
        positions = np.flatnonzero(
            _is_in(self.method.sliding_bands(word_hashes), bands)
        )
        return (
            start + positions,
            hash_shingles(word_hashes, self.method.min_words).view(np.int64)[positions],
        )


def _compute_lsh_bands(method: ParagraphMinHash, docs: pa.RecordBatch) -> Columns:
    """Return one row of bands per paragraph, then a null-node row of window bands per document."""
    batch = _TextBatch(docs["text"], method)
    offsets, (starts, lengths) = batch.words.offsets, batch.paragraphs
    bands = method.bands(
        *hash_run_shingles(batch.hashes, starts, lengths, method.shingle_words)
    )
    bands = to_list_array(bands.ravel(), np.arange(len(bands) + 1) * bands.shape[1])

    doc_idx, positions = expand_runs(
        np.maximum(batch.words.counts - method.min_words + 1, 0)
    )
    window_bands = method.sliding_bands(batch.hashes)[offsets[doc_idx] + positions]
    change_idx = find_run_starts(window_bands + doc_idx)
    window_bands = to_list_array(
        window_bands[change_idx],
        doc_idx[change_idx].searchsorted(np.arange(len(offsets))),
    )

    nulls = pa.nulls(docs.num_rows, pa.int64())
    columns = [
        (
            docs["doc_id"].take(offsets.searchsorted(starts, side="right") - 1),
            docs["doc_id"],
        ),
        (pa.array(compute_run_digests(*batch.paragraph_words())), nulls),
        (pa.array(lengths), nulls),
        (bands, window_bands),
    ]
    return [pa.concat_arrays(chunks) for chunks in columns]


def _compute_node_words(method: ParagraphMinHash, docs: pa.RecordBatch) -> Columns:
    words = _TextBatch(docs["text"], method).paragraph_words()
    return compute_run_digests(*words), to_binary_array(*words)


def _compute_run_hashes(method: ParagraphMinHash, docs: pa.RecordBatch) -> Columns:
    batch = _TextBatch(docs["text"], method)
    return docs["doc_id"], [
        batch.runs_in(row, bands)[1] for row, bands in enumerate(docs["bands"])
    ]


def _is_in(values: np.ndarray, value_set: pa.ListScalar) -> np.ndarray:
    if not value_set.is_valid:
        return np.zeros(len(values), bool)
    sorted_set = np.sort(value_set.values.to_numpy())
    return sorted_set.take(sorted_set.searchsorted(values), mode="clip") == values


def _remove_duplicate_spans(
    method: ParagraphMinHash,
    sources: pa.Array,
    nodes: pa.Array,
    bands: pa.Array,
    firsts: pa.Array,
) -> Columns:
    is_annotated = pc.or_(nodes.is_valid(), bands.is_valid())
    batch = _TextBatch(sources.filter(is_annotated), method)
    offsets, (starts, lengths) = batch.words.offsets, batch.paragraphs
    digests = compute_run_digests(*batch.paragraph_words())
    paragraph_offsets = starts.searchsorted(offsets)

    remaining_texts = []
    n_removed = [0] * len(sources)
    spans = [()] * len(sources)
    for text_idx, row in enumerate(pc.indices_nonzero(is_annotated).to_pylist()):
        paragraph_idx = np.arange(*paragraph_offsets[text_idx : text_idx + 2])
        duplicate_idx = paragraph_idx[_is_in(digests[paragraph_idx], nodes[row])]
        window_starts, window_hashes = batch.runs_in(text_idx, bands[row])
        window_starts = window_starts[~_is_in(window_hashes, firsts[row])]
        word_ranges = _merge_ranges(
            np.append(starts[duplicate_idx], window_starts),
            np.append(
                starts[duplicate_idx] + lengths[duplicate_idx],
                window_starts + method.min_words,
            ),
        )
        n_removed[row] = sum(end - start for start, end in word_ranges)
        remaining_text, spans[row] = _remove_byte_ranges(
            sources[row].as_py(), _to_byte_ranges(batch.words, text_idx, word_ranges)
        )
        remaining_texts.append(remaining_text)
    deduplicated = pc.replace_with_mask(
        sources, is_annotated, pa.array(remaining_texts, sources.type)
    )
    return deduplicated, n_removed, spans


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, overlaps + 1)
    ends = np.delete(ends, overlaps)
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def _to_byte_ranges(
    words: Words, text_idx: int, word_ranges: list[tuple[int, int]]
) -> Iterator[slice]:
    """Yield each word range as a byte slice with whitespace on one side, keeping a line break."""
    text_start, text_end = words.offsets[text_idx : text_idx + 2]
    for start, end in word_ranges:
        byte_start = words.starts[start]
        byte_end = words.ends[end - 1]
        is_line_start = (
            start == text_start
            or ord("\n") in words.data[words.ends[start - 1] : byte_start]
        )
        if is_line_start and end < text_end:
            byte_end = words.starts[end]
        elif start > text_start:
            byte_start = words.ends[start - 1]
        yield slice(
            byte_start - words.text_offsets[text_idx],
            byte_end - words.text_offsets[text_idx],
        )


def _remove_byte_ranges(
    text: str, byte_ranges: Iterator[slice]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text with ``byte_ranges`` removed, and those ranges as character spans."""
    data = text.encode()
    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for byte_range in byte_ranges:
        segments.append(data[byte_offset : byte_range.start].decode())
        start = char_offset + len(segments[-1])
        byte_offset = byte_range.stop
        char_offset = start + len(data[byte_range].decode())
        spans.append((start, char_offset))
    return "".join(segments) + data[byte_offset:].decode(), spans

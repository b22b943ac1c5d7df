"""BPE encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is recursively split at its midpoint, regardless of token boundaries, and the leaves are
distributed across the cluster. Their token ids are then merged pairwise up the same tree. A split
only affects nearby tokens, so each merge re-encodes a window around the boundary, doubling that
window until it exactly matches the ids on both sides.

Token ids are stored as binary little-endian uint32 arrays: ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from costloom.llm.alignment import common_prefix_length
from costloom.llm.frames import Columns, select_id_and_text, map_groups, map_slices
from costloom.llm.tokenizer import ID_TYPE, get_codec, read_tokenizer_definition
from costloom.llm.words import to_binary_array, get_bytes_and_offsets

LEAF_CHARS = 32_768

# Per side of a boundary: the initial window size, and the unchanged tokens needed to accept a merge.
INITIAL_WINDOW_CHARS = 64
MIN_MATCHING_TOKENS = 4

_LEAF_SCHEMA = "doc_id long, tree long, leaf int, text string"


class EncodedText(NamedTuple):
    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    leaf_chars: int = LEAF_CHARS,
    round_trip: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``n_tokens``, without adding special tokens.

    Null and empty texts produce no tokens, and texts are never truncated. Duplicate rows and rows
    with a null id are encoded like any other. Empty input gives empty output, and other input
    columns are ignored. Only texts longer than ``leaf_chars`` characters are shuffled.

    ``round_trip`` adds the ``decoded`` text as ``decode`` would, without a second Python worker in
    every task.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    definition = read_tokenizer_definition(tokenizer_path)
    texts = select_id_and_text(docs, id_col, text_col)
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)

    def encode_batch(batch: pa.RecordBatch) -> pa.Array:
        return to_binary_array(*get_codec(definition).encode(batch["text"]))

    def to_output(doc_ids: pa.Array, ids: pa.Array) -> Columns:
        return (
            (doc_ids, ids, _decode_ids(definition, ids))
            if round_trip
            else (doc_ids, ids)
        )

    schema = "doc_id long, ids binary" + (", decoded string" if round_trip else "")
    encoded_short = map_slices(
        texts.filter(~is_long),
        lambda batch: to_output(batch["doc_id"], encode_batch(batch)),
        schema,
    )
    # Duplicate rows share a tree only within a partition, so no single task has to merge them all.
    tree_id = xxhash64("doc_id", "text", spark_partition_id())
    long_texts = texts.filter(is_long).withColumn("tree", tree_id)
    leaves = map_slices(long_texts, partial(_build_leaf_rows, leaf_chars), _LEAF_SCHEMA)
    leaves = map_slices(
        leaves.repartition("tree", "leaf"),
        lambda batch: (*batch.columns, encode_batch(batch)),
        f"{_LEAF_SCHEMA}, ids binary",
    )
    leaves = leaves.withColumn("owner", coalesce("doc_id", lit(0)))
    encoded_long = map_groups(
        leaves,
        ["tree", "owner"],
        lambda batch: to_output(*_merge_tree_leaves(definition, batch)),
        schema,
    )
    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    return encoded_short.union(encoded_long).withColumn("n_tokens", n_tokens)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    Special tokens are included in the text. Null and empty ids decode to an empty string.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    df = encoded.drop("decoded")

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return (*batch.columns, _decode_ids(definition, batch["ids"]))

    return map_slices(
        df, decode_batch, f"{df.schema.toDDL()}, decoded string", sized_by="ids"
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve ``text`` into leaves of at most ``leaf_chars`` characters."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_encodings(
    parts: Sequence[EncodedText], encode_one: Callable[[str], np.ndarray]
) -> EncodedText:
    """Merge separately encoded parts into the encoding of their concatenated text."""
    if len(parts) == 1:
        return parts[0]
    left = merge_encodings(parts[: len(parts) // 2], encode_one)
    right = merge_encodings(parts[len(parts) // 2 :], encode_one)
    window_chars = INITIAL_WINDOW_CHARS
    while (ids := _splice_at_boundary(left, right, window_chars, encode_one)) is None:
        window_chars *= 2
    return EncodedText(left.text + right.text, ids)


def _splice_at_boundary(
    left: EncodedText,
    right: EncodedText,
    window_chars: int,
    encode_one: Callable[[str], np.ndarray],
) -> np.ndarray | None:
    """Return the merged ids, or None if ``window_chars`` characters per side are not enough.

    Encoding each side of the window separately shows which tokens the merge changes. Those tokens,
    plus a margin of unchanged ones, must match that side's full encoding at the same position.
    Every adjacent token pair in the result then also occurs in a valid encoding, which for BPE
    guarantees that the result equals the encoding of the concatenated text.
    """
    tail = left.text[-window_chars:]
    head = right.text[:window_chars]
    window_ids = encode_one(tail + head)
    if window_chars >= max(len(left.text), len(right.text)):
        return window_ids
    tail_ids = encode_one(tail)
    head_ids = encode_one(head)
    start = common_prefix_length(window_ids, tail_ids) - MIN_MATCHING_TOKENS
    end_trim = (
        common_prefix_length(window_ids[::-1], head_ids[::-1]) - MIN_MATCHING_TOKENS
    )
    if min(start, end_trim) < 0 or start + end_trim + 2 * MIN_MATCHING_TOKENS > len(
        window_ids
    ):
        return None
    old_tail = tail_ids[start:]
    old_head = head_ids[: len(head_ids) - end_trim]
    left_matches = np.array_equal(left.ids[-len(old_tail) :], old_tail)
    if not (left_matches and np.array_equal(right.ids[: len(old_head)], old_head)):
        return None
    boundary_ids = window_ids[start : len(window_ids) - end_trim]
    return np.concatenate(
        [left.ids[: -len(old_tail)], boundary_ids, right.ids[len(old_head) :]]
    )


def _decode_ids(definition: str, ids: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(ids)
    return get_codec(definition).decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)


def _build_leaf_rows(leaf_chars: int, trees: pa.RecordBatch) -> Columns:
    rows = [
        (doc["doc_id"], doc["tree"], leaf_index, text)
        for doc in trees.to_pylist()
        for leaf_index, text in enumerate(split_into_leaves(doc["text"], leaf_chars))
    ]
    return list(zip(*rows, strict=True))


def _merge_tree_leaves(definition: str, leaves: pa.RecordBatch) -> Columns:
    """Merge a tree's leaves. If duplicate rows share the tree, each leaf occurs once per row."""
    _, unique_indices = np.unique(leaves["leaf"].to_numpy(), return_index=True)
    parts = [
        EncodedText(leaf["text"], np.frombuffer(leaf["ids"], ID_TYPE))
        for leaf in leaves.take(unique_indices).to_pylist()
    ]
    merged = merge_encodings(parts, get_codec(definition).encode_one)
    n_copies = leaves.num_rows // len(parts)
    return pa.repeat(leaves["doc_id"][0], n_copies), pa.repeat(
        merged.ids.tobytes(), n_copies
    )

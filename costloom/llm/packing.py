"""Best-fit packing of documents into training sequences, with optimality certificates.

Pieces are hash-partitioned into groups of bounded size, each packed with best-fit decreasing.
Dual-feasible functions (Fekete and Schepers, "New classes of fast lower bounds for bin packing
problems", 2001) give a lower bound on each partition's sequence count. A partition that meets its
bound is certified optimal and finalized. Underfilled sequences from the remaining partitions are
reshuffled and repacked while doing so reduces the sequence count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from costloom.llm.frames import (
    Columns,
    select_id_and_text,
    map_groups,
    map_slices,
    unused_column_name,
)
from costloom.llm.tokenizer import get_codec, read_tokenizer_definition
from costloom.llm.words import to_binary_array, lengths_to_offsets, expand_runs
from costloom.sources.shared_folder import materialize

SEQUENCE_TOKENS = 2048
PARTITION_PIECES = 16_384

# Maximum staircase function order, and maximum size cut-offs per function, for the lower bound.
STAIRCASE_ORDERS = 12
CUT_OFFS = 64

_PLACEMENT_SCHEMA = (
    "row long, length long, sequence_id long, offset long, has_room boolean, "
    "partition long, n_sequences long, lower_bound long, saved long"
)


@dataclass(frozen=True)
class PackingResult:
    """Packed ``pieces`` with their ``sequence_id`` and ``offset``, plus per-partition statistics.

    ``certificates`` has one row per ``exchange`` (0 is the initial packing) and ``partition``, with
    ``n_sequences``, its ``lower_bound``, and the number of sequences ``saved`` in that exchange.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return the concatenated token ``ids`` and piece start ``offsets`` per ``sequence_id``."""
        sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
        ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
        return self.pieces.groupBy("sequence_id").agg(
            ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
        )


def cut_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only documents longer than
    ``capacity`` are split, and every piece after the first is full. Null or empty text yields just
    ``end_id``. Null ids and duplicate rows are treated like any other document. Empty input
    produces empty output, and other input columns are ignored.
    """
    return map_slices(
        select_id_and_text(docs, id_col, text_col),
        partial(
            _tokenize_and_split,
            read_tokenizer_definition(tokenizer_path),
            end_id,
            capacity,
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PARTITION_PIECES,
    max_exchanges: int = 3,
) -> PackingResult:
    """Pack pieces contiguously into sequences of at most ``capacity`` tokens.

    ``pieces`` must have a ``length`` between 1 and ``capacity``. Other columns are preserved,
    except ``sequence_id`` and ``offset``, which are overwritten. Packing uses only the lengths,
    with ties broken by row order. A full piece gets its own sequence and is never shuffled.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_col = unused_column_name(pieces, "row")
    pieces = materialize(pieces.withColumn(row_col, monotonically_increasing_id()))
    is_full = col("length").eqNullSafe(capacity)
    # A sequence's id is the row id of its first piece. Each piece starts in its own sequence.
    pending = pieces.filter(~is_full).select(
        col(row_col).alias("row"),
        col("length").cast("long"),
        col(row_col).alias("sequence_id"),
    )
    needs_repack = col("has_room") & (col("n_sequences") > col("lower_bound"))

    finalized = []
    certificates = []
    n_pending = pending.count()
    for exchange in range(max_exchanges + 1):
        n_partitions = max(math.ceil(n_pending / partition_pieces), 1)
        partitioned = pending.withColumn(
            "partition", _partition_id(exchange, n_partitions)
        )
        packed = map_groups(
            partitioned,
            ["partition"],
            partial(_repack_partition, capacity),
            _PLACEMENT_SCHEMA,
        )
        packed = materialize(packed)
        certificates.append(packed.withColumn("exchange", lit(exchange)))
        n_pending, max_saved = packed.select(
            count_if(needs_repack), F.max("saved")
        ).first()
        if (
            not n_pending
            or not max_saved
            or n_partitions == 1
            or exchange == max_exchanges
        ):
            finalized.append(packed)
            break
        finalized.append(packed.filter(~needs_repack))
        pending = packed.filter(needs_repack).select(pending.columns)

    placements = reduce(DataFrame.union, finalized).select(
        col("row").alias(row_col), "sequence_id", "offset"
    )
    full_pieces = pieces.filter(is_full).withColumns(
        {"sequence_id": col(row_col), "offset": lit(0)}
    )
    return PackingResult(
        full_pieces.unionByName(pieces.filter(~is_full).join(placements, row_col)).drop(
            row_col
        ),
        reduce(DataFrame.union, certificates)
        .select("exchange", "partition", "n_sequences", "lower_bound", "saved")
        .distinct(),
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items longest first to the fullest bin they fit."""
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = (
        0  # Bit r is set when some bin has a remaining capacity of exactly r.
    )
    bins, n_bins = np.empty(len(lengths), np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
        bins[item] = bin_id
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    A dual-feasible function rescales items so that any set that fits in a bin still fits, so the
    rescaled total also gives a lower bound. The function used here drops items below a cut-off and
    rounds up to ``capacity`` those that leave less free space than the cut-off. It is evaluated on
    its own and composed with each staircase function.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cut_offs = np.unique(np.linspace(0, capacity // 2, CUT_OFFS).astype(np.int64))[
        :, None
    ]
    rescaled = np.where(
        sizes > capacity - cut_offs, capacity, np.where(sizes < cut_offs, 0, sizes)
    )
    best_bound = -(-(rescaled @ counts).max() // capacity)
    for order in range(1, STAIRCASE_ORDERS + 1):
        steps, remainder = np.divmod((order + 1) * rescaled, capacity)
        staircase_sizes = np.where(remainder == 0, order * rescaled, steps * capacity)
        best_bound = max(
            best_bound, -(-(staircase_sizes @ counts).max() // (order * capacity))
        )
    return int(best_bound)


def _partition_id(exchange: int, n_partitions: int) -> Column:
    """Hash-partition by sequence so that a partition can fall back to its existing packing."""
    return pmod(xxhash64("sequence_id", lit(exchange)), lit(n_partitions))


def _tokenize_and_split(
    definition: str, end_id: int, capacity: int, docs: pa.RecordBatch
) -> Columns:
    ids, offsets = get_codec(definition).encode(docs["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    n_full, remainder = np.divmod(np.diff(offsets), capacity)
    doc_idx, piece_idx = expand_runs(n_full + 1)
    end = remainder[doc_idx] + 1 + piece_idx * capacity
    length = np.minimum(end, capacity)
    return (
        docs["doc_id"].take(doc_idx),
        piece_idx,
        end - length,
        length,
        to_binary_array(ids, lengths_to_offsets(length)),
    )


def _repack_partition(capacity: int, pieces: pa.RecordBatch) -> Columns:
    """Repack one partition, keeping the existing packing if it uses fewer sequences."""
    pieces = pieces.sort_by("row")
    lengths = pieces["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece must be from 1 to {capacity} tokens long")
    _, prev_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)
    bins = min(best_fit_decreasing(lengths, capacity), prev_bins, key=np.max)

    order = np.argsort(bins, kind="stable")
    pieces, bins, offsets = (
        pieces.take(order),
        bins[order],
        lengths_to_offsets(lengths[order]),
    )
    bin_start = bins.searchsorted(bins)
    bin_end = bins.searchsorted(bins, side="right")
    stats = bins.max() + 1, lower_bound(lengths, capacity), prev_bins.max() - bins.max()
    return (
        pieces["row"],
        pieces["length"],
        pieces["row"].take(bin_start),
        offsets[:-1] - offsets[bin_start],
        offsets[bin_end] - offsets[bin_start] < capacity,
        pieces["partition"],
        *(np.full(len(bins), stat) for stat in stats),
    )

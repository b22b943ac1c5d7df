from __future__ import annotations

from collections import defaultdict
from itertools import accumulate, permutations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costloom.llm.packing import best_fit_decreasing, cut_pieces, lower_bound, pack
from tests.llm.support import (
    TextGenerator,
    make_documents,
    vocabulary,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    def count_next_fit_bins(order) -> int:
        bins, remaining = 0, 0
        for length in order:
            bins, remaining = (
                (bins, remaining - length)
                if length <= remaining
                else (bins + 1, capacity - length)
            )
        return bins

    return min(map(count_next_fit_bins, permutations(lengths)))


def count_valid_sequences(pieces, capacity: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_rows(
        pieces.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for spans in map(sorted, sequences.values()):
        *offsets, end = accumulate((length for _, length in spans), initial=0)
        assert offsets == [offset for offset, _ in spans] and end <= capacity
    return len(sequences)


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=7))
def test_optimum_is_between_lower_bound_and_best_fit(lengths):
    bins = best_fit_decreasing(np.array(lengths), 24)
    assert np.bincount(bins, lengths).max() <= 24
    assert (
        lower_bound(np.array(lengths), 24)
        <= optimal_bin_count(lengths, 24)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([60] * 10 + [45] * 4), 100) == 12


def test_best_fit_picks_fullest_bin_with_enough_capacity():
    assert best_fit_decreasing(np.array([1, 12, 10, 9]), 20).tolist() == [1, 0, 1, 1]


def test_exchange_between_partitions_with_optimality_gap_reduces_sequence_count(spark):
    rng = Random(1)
    lengths = [(doc_id, rng.randrange(15, 60)) for doc_id in range(2000)]
    pieces = spark.createDataFrame(lengths, "doc_id long, length long")
    packing = pack(pieces, capacity=100, partition_pieces=60)
    certificates = packing.certificates.collect()

    initial_count = sum(row.n_sequences for row in certificates if row.exchange == 0)
    saved_count = sum(row.saved for row in certificates if row.exchange > 0)
    assert saved_count > 0
    assert count_valid_sequences(packing.pieces, 100) == initial_count - saved_count
    assert all(row.n_sequences >= row.lower_bound for row in certificates)
    assert sorted(collect_rows(packing.pieces.select("doc_id", "length"))) == lengths


def test_documents_round_trip_through_packed_sequences(spark):
    path = vocabulary("byte_bpe_50k.json")
    texts = [
        None,
        "",
        " a" * 15,
        " a" * 16,
        " a" * 31,
        "<|endoftext|> é",
        TextGenerator(1).text(5000),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    packing = pack(cut_pieces(docs, path, end_id=0, capacity=16), capacity=16)
    count_valid_sequences(packing.pieces, 16)

    sequences = {
        row[0]: np.frombuffer(row[1], "<u4")
        for row in collect_rows(packing.sequences())
    }
    tokens_by_doc = defaultdict(list)
    for piece in packing.pieces.sort("doc_id", "piece").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.piece == 0 or piece.length == 16
        token_ids = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        tokens_by_doc[piece.doc_id] += token_ids.tolist()
    tokenizer = Tokenizer.from_file(path)
    assert list(tokens_by_doc.values()) == [
        tokenizer.encode(text or "").ids + [0] for text in texts
    ]


@pytest.mark.parametrize("ids", [[], [None, None, 1, 1]])
def test_pack_handles_empty_input_and_null_or_duplicate_ids(spark, ids):
    docs = make_documents(spark, ["a"] * len(ids), ids)
    pieces = cut_pieces(docs, vocabulary("byte_bpe_50k.json"), end_id=0)
    packed = pack(
        pieces.selectExpr("*", "'theirs' AS _row0", "-1 AS offset"), capacity=4
    ).pieces
    assert count_valid_sequences(packed.filter("_row0 = 'theirs'"), 4) == len(ids) // 2


def test_pack_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="from 1 to 4 tokens"):
        pack(spark.sql("SELECT 1 AS doc_id, 5 AS length"), capacity=4)

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm.frames import (
    map_groups,
    iter_slices,
    sanitize_text,
    with_computed_columns,
)
from costloom.llm.words import WordCache, Words, mix64, hash_shingles
from tests.support.compare import assert_rows_equal


@settings(deadline=None)
@given(st.lists(st.text("ab é\n\t ", max_size=60)))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in text.encode().split()]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(text.encode().split()) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 11))
def test_shingle_hashes_match_iff_shingles_are_equal(values, size):
    shingles = [
        tuple(values[start : start + size]) for start in range(len(values) - size + 1)
    ]
    hashes = hash_shingles(mix64(np.array(values)).astype(np.uint32), size).tolist()
    assert (
        len(set(hashes))
        == len(set(shingles))
        == len(set(zip(hashes, shingles, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(st.text("aé中😀 ", max_size=60)))
def test_long_words_split_losslessly_at_character_boundaries(texts):
    words = Words.of(pa.array(texts, pa.string())).cut_to(5)
    chunks = [word.decode() for word in words.strings().to_pylist()]
    assert all(0 < len(chunk.encode()) <= 8 for chunk in chunks)
    rejoined = ["".join(chunks[start:end]) for start, end in pairwise(words.offsets)]
    assert rejoined == [text.replace(" ", "") for text in texts]


def test_full_cache_evicts_words_without_changing_results():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or pc.binary_length(words),
        max_bytes=200,
    )
    words = pa.array([b"x" * size for size in range(1, 30)] * 2, pa.large_binary())
    for _ in range(2):
        values, indices = cache.look_up(words)
        assert values.take(indices) == pc.binary_length(words)
    assert 29 < len(cache_misses) < 58


def test_slices_do_not_split_values():
    assert list(iter_slices(pa.array(["aa", None, "a" * 9, "a", "aaa"]), 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_filter_on_computed_column_evaluates_udf_once(spark, sample, capsys):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    docs_with_length = with_computed_columns(
        docs, lambda texts: [pc.utf8_length(texts)], [sanitize_text("text")], "n int"
    )
    docs_with_length.filter("n > 5").select("doc_id", "n").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert "struct<doc_id:bigint,text:string>" in plan


def test_group_can_span_multiple_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = session.range(100).selectExpr("bigint(sqrt(id)) AS root")
    group_sizes = map_groups(
        df, ["root"], lambda group: [[group.num_rows]], "size long"
    )
    assert_rows_equal(group_sizes, [(size,) for size in range(1, 20, 2)])

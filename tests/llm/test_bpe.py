from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer, pre_tokenizers

from costloom.llm import bpe
from costloom.llm.tokenizer import Codec, get_codec, read_tokenizer_definition
from tests.llm.support import (
    TextGenerator,
    make_documents,
    vocabulary,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows

# Fragments whose tokenization depends on context because of merges, splitting or normalization.
FRAGMENTS = [
    *" \n\t  　\x85\x1c'!.7aeΣİß̣́가中😀",
    *["  ", "'s", "'ll", "the", " then", "ing", "aaaa", "<|endoftext|>", "<|", "|>"],
]
RUNS = st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1] * 12 + [2, 3, 90]))
TEXTS = st.lists(RUNS, min_size=30, max_size=150).map(
    lambda runs: "".join(a * n for a, n in runs)
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return vocabulary(request.param)


@pytest.fixture(scope="module")
def codec(path):
    return get_codec(read_tokenizer_definition(path))


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXTS | st.text(), max_size=3))
def test_per_word_encoding_matches_full_text_encoding(codec, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
        assert ids[start:end].tolist() == codec.encode_one(text).tolist()


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    ids, _ = Codec(tokenizer.to_str()).encode(pa.array(["one two three"]))
    assert ids.tolist() == tokenizer.encode("one two three").ids


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.integers(1, 200))
def test_merged_leaf_encodings_match_full_text_encoding(codec, text, leaf_chars):
    parts = [
        bpe.EncodedText(leaf, codec.encode_one(leaf))
        for leaf in bpe.split_into_leaves(text, leaf_chars)
    ]
    assert (
        bpe.merge_encodings(parts, codec.encode_one).ids.tolist()
        == codec.encode_one(text).tolist()
    )


def test_merge_window_grows_only_when_needed(codec):
    def get_max_window_size(text: str) -> int:
        sizes = []
        parts = [
            bpe.EncodedText(leaf, codec.encode_one(leaf))
            for leaf in (text[:3001], text[3001:])
        ]
        bpe.merge_encodings(
            parts, lambda window: sizes.append(len(window)) or codec.encode_one(window)
        )
        return max(sizes)

    assert (
        get_max_window_size(TextGenerator(1).text(1000)) == 2 * bpe.INITIAL_WINDOW_CHARS
    )
    assert get_max_window_size("a" * 6000) > 3000


def test_edge_case_round_trip_matches_reference_tokenizer(spark, path):
    long_text = TextGenerator(2).text(4000)
    long_word = "".join(TextGenerator(3).choices("abcdeé", k=9000))
    texts = [
        None,
        "",
        " ",
        "Größe <|endoftext|> 😀",
        long_text,
        long_text,
        long_text,
        long_word,
        "a" * 5001,
    ]
    ids = [0, 1, 2, 3, 4, 4, None, 4, 5]
    docs_df = with_conflicting_columns(make_documents(spark, texts, ids))
    encoded_df = bpe.encode(docs_df, path, leaf_chars=700)

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in zip(ids, texts, strict=True):
        tokens = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(tokens, skip_special_tokens=False)
        expected.append(
            (doc_id, np.array(tokens, "<u4").tobytes(), len(tokens), decoded)
        )
    assert_rows_equal(bpe.decode(encoded_df, path), expected)
    round_trip_df = bpe.encode(docs_df, path, leaf_chars=700, round_trip=True)
    assert_rows_equal(
        round_trip_df.select("doc_id", "ids", "n_tokens", "decoded"), expected
    )


def test_duplicate_long_rows_are_merged_in_multiple_partitions(spark, path, codec):
    session = spark.newSession()
    text = TextGenerator(4).text(200)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = session.range(32, numPartitions=16).select(
        lit(None).alias("doc_id"), lit(text).alias("text")
    )
    encoded_df = bpe.encode(duplicates_df, path, leaf_chars=700)
    ids, partition_ids = zip(
        *collect_rows(encoded_df.select("ids", spark_partition_id())), strict=True
    )
    assert ids == (codec.encode_one(text).tobytes(),) * 32
    assert len(set(partition_ids)) > 1


def test_decode_handles_empty_input_and_null_token_ids(spark, path):
    assert (
        collect_rows(bpe.decode(bpe.encode(make_documents(spark, []), path), path))
        == []
    )
    null_ids_df = spark.sql("SELECT binary(NULL) AS ids, 'theirs' AS decoded")
    assert collect_rows(bpe.decode(null_ids_df, path)) == [(None, "")]

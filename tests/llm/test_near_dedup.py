from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm import linking
from costloom.llm.alignment import banded_edit_distance
from costloom.llm.near_dedup import (
    OrderMinHash,
    drop_near_duplicates,
    rehash_repeated_kmers,
    near_duplicates,
)
from costloom.llm.words import mix64
from tests.llm.support import (
    TextGenerator,
    make_documents,
    edit_distance,
    get_shingles,
    naive_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows

SEQUENCES = st.lists(st.integers(0, 2), max_size=24)


def is_near(one: str, other: str) -> bool:
    one = get_shingles(one)
    other = get_shingles(other)
    max_length = max(len(one), len(other))
    is_candidate = 2 * (Counter(one) & Counter(other)).total() > max_length
    return is_candidate and 5 * edit_distance(one, other) <= max_length


def get_duplicate_classes(spark, texts, **options) -> dict[int, int]:
    result_df = near_duplicates(make_documents(spark, texts), **options)
    return dict(collect_rows(result_df.select("doc_id", "class_id")))


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 12))
def test_banded_edit_distance_is_exact_within_band(one, other, band):
    distance = edit_distance(one, other)
    expected = distance if distance <= band else None
    assert banded_edit_distance(np.array(one), np.array(other), band) == expected


def test_repeated_kmers_are_rehashed_per_document():
    kmers = mix64(np.array([5, 5, 6, 5, 5, 5]))
    rehashed = rehash_repeated_kmers(kmers, np.array([0, 0, 0, 0, 1, 1])).tolist()
    assert len(set(rehashed[:4])) == 4
    assert rehashed[4:] == rehashed[:2]


def test_sketches_depend_on_kmer_order():
    kmers = mix64(np.arange(100))
    sequences = np.concatenate([kmers, kmers, kmers[::-1]])
    original, duplicate, reverse = OrderMinHash().sketches(
        sequences, np.array([0, 100, 200, 300])
    )
    assert (original == duplicate).all()
    assert not (original == reverse).any()


@pytest.mark.parametrize(("session", "block_texts"), [("spark", 512), ("large", 3)])
def test_duplicate_classes_match_brute_force(request, session, block_texts):
    generator = TextGenerator(1)
    texts = [generator.text(generator.randrange(5, 90)) for _ in range(20)]
    for original in [generator.text(80) for _ in range(3)]:
        texts += [
            generator.edited(original, generator.randrange(1, 5)) for _ in range(25)
        ]
    for _ in range(12):
        texts.append(generator.edited(texts[-1], 2))
    generator.shuffle(texts)
    actual = get_duplicate_classes(
        request.getfixturevalue(session), texts, block_texts=block_texts
    )
    assert actual == naive_connected_components(dict(enumerate(texts)), is_near)


def test_threshold_is_inclusive_and_similarity_depends_on_order_and_repetition(spark):
    words = TextGenerator(2).words(104)
    texts = [words, words[:84], words[21:], words[52:] + words[:52], words * 2]
    assert get_duplicate_classes(spark, list(map(" ".join, texts))) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
    }


def test_shared_boilerplate_does_not_trigger_cross_block_comparisons(
    spark, monkeypatch
):
    generator = TextGenerator(3)
    original_crossing_tiles = linking._crossing_tiles
    row_counts = []

    def spy_crossing_tiles(df):
        row_counts.append(df.count())
        return original_crossing_tiles(df)

    monkeypatch.setattr(linking, "_crossing_tiles", spy_crossing_tiles)
    boilerplate = generator.text(60)
    texts = [f"{boilerplate} {generator.text(30)}" for _ in range(200)]
    assert get_duplicate_classes(spark, texts, block_texts=4) == {
        doc_id: doc_id for doc_id in range(200)
    }
    assert row_counts == [0]


def test_words_are_rejoined_only_for_oversized_candidate_groups(spark, monkeypatch):
    generator = TextGenerator(5)
    dataframe_cls = type(spark.range(0))
    join_row_counts = []
    original_join = dataframe_cls.join

    def spy_join(left, right, on, *how):
        if isinstance(on, str):
            join_row_counts.extend(
                side.count() for side in (left, right) if "words" in side.columns
            )
        return original_join(left, right, on, *how)

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    original = generator.text(80)
    distinct_texts = [generator.text(40) for _ in range(50)]
    variants = [
        generator.edited(original, generator.randrange(1, 7)) for _ in range(30)
    ]
    texts = [*variants, *distinct_texts, *(f"{text} more" for text in distinct_texts)]
    expected = naive_connected_components(dict(enumerate(texts)), is_near)
    docs_df = make_documents(
        spark,
        [*texts, None, "", variants[0], variants[0]],
        [*expected, 200, 201, 0, None],
    )
    assert_rows_equal(
        near_duplicates(docs_df, block_texts=4).select("doc_id", "class_id"),
        [*expected.items(), (200, 200), (201, 200), (0, 0), (None, None)],
    )
    first_count, *later_counts = join_row_counts
    assert first_count > 2 * len(distinct_texts)
    assert later_counts and all(0 < count <= len(variants) for count in later_counts)


def test_assigns_duplicate_classes_to_edge_case_rows(spark):
    generator = TextGenerator(4)
    long_text = generator.text(60_000)
    texts = [
        None,
        "",
        " \n",
        "Très court",
        "TRÈS  court",
        "très",
        long_text,
        generator.edited(long_text, 40),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*texts, "très", "très"], [*range(8), 5, None])
    )
    assert_rows_equal(
        near_duplicates(docs_df).select("doc_id", "class_id"),
        [*enumerate([0, 0, 0, 3, 3, 5, 6, 6]), (5, 5), (None, None)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(0,), (3,), (5,), (5,), (6,), (None,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert get_duplicate_classes(spark, []) == {}

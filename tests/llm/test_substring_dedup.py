from __future__ import annotations

import pytest

from costloom.llm.substring_dedup import ParagraphMinHash, remove_repeated_passages
from tests.llm.support import (
    TextGenerator,
    make_documents,
    get_shingles,
    naive_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows


def naive_remaining_words(texts: list[str]) -> list[list[str]]:
    """Return each text's words after brute-force deduplication of paragraphs and shingles."""
    paragraphs, removed, first_doc_by_shingle = {}, set(), {}
    for doc_id, text in enumerate(texts):
        start = 0
        for line in text.split("\n"):
            if (size := len(line.split())) >= 50:
                paragraphs[doc_id, start, size] = set(get_shingles(line))
            start += size
        for start, shingle in enumerate(get_shingles(text, 50)):
            if first_doc_by_shingle.setdefault(shingle, doc_id) < doc_id:
                removed |= {(doc_id, start + offset) for offset in range(50)}
    component_roots = naive_connected_components(
        paragraphs, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    for (doc_id, start, size), root in component_roots.items():
        if root[0] < doc_id:
            removed |= {(doc_id, start + offset) for offset in range(size)}
    return [
        [
            word
            for position, word in enumerate(text.split())
            if (doc_id, position) not in removed
        ]
        for doc_id, text in enumerate(texts)
    ]


def get_remaining_texts(docs) -> list[str]:
    return [
        row.remaining_text
        for row in remove_repeated_passages(docs).sort("doc_id").collect()
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_meets_target_recall(threshold):
    minhash = ParagraphMinHash(threshold)
    rows, bands = minhash.banding
    assert rows * bands <= minhash.max_hashes
    assert 1 - (1 - threshold**rows) ** bands >= minhash.recall


@pytest.mark.parametrize(("session", "block_texts"), [("spark", 512), ("large", 3)])
def test_dedup_matches_brute_force(request, session, block_texts):
    generator = TextGenerator(1)
    passages = [generator.text(size) for size in (49, 50, 51, 70, 90, 90, 140)]

    def make_segment() -> str:
        duplicate = generator.edited(
            generator.choice(passages), generator.choice([0, 1, 1, 2])
        )
        return generator.choice(
            [duplicate, generator.text(generator.randrange(80))]
        ) + generator.choice(" \n\n")

    texts = ["".join(make_segment() for _ in range(4)) for _ in range(60)]
    docs = make_documents(request.getfixturevalue(session), texts)
    rows = (
        remove_repeated_passages(docs, block_texts=block_texts).sort("doc_id").collect()
    )

    assert [row.remaining_text.split() for row in rows] == naive_remaining_words(texts)
    for row in rows:
        remaining = row.text
        for start, end in reversed(row.removed_spans):
            remaining = remaining[:start] + remaining[end:]
        assert remaining == row.remaining_text
        assert row.n_removed_words == len(row.text.split()) - len(remaining.split())


def test_dedup_preserves_surrounding_lines(spark):
    generator = TextGenerator(2)
    words, (a, b, c) = generator.words(90), (generator.text(40) for _ in range(3))
    passage = " ".join(words)
    near_duplicate = " ".join([*words[:45], "größer", *words[46:]])
    texts = [passage, f"é\n{near_duplicate}\nz", f"{a} {passage}\nz"]
    texts += [f"é\n{passage} {b}", f"{c} {passage}"]
    assert get_remaining_texts(make_documents(spark, texts)) == [
        passage,
        "é\nz",
        f"{a}\nz",
        f"é\n{b}",
        c,
    ]


def test_dedup_handles_edge_case_rows(spark):
    generator = TextGenerator(3)
    passage = generator.text(60)
    long_text = generator.text(100_000)
    repeated = f"{passage}\n{passage}"
    texts = [None, "", repeated, repeated, passage, f"{long_text} {passage}", passage]
    deduplicated = remove_repeated_passages(
        with_conflicting_columns(make_documents(spark, texts, [0, 1, 2, 2, None, 3, 4]))
    )
    assert_rows_equal(
        deduplicated.filter("node = 'theirs'").select("doc_id", "remaining_text"),
        [
            (0, ""),
            (1, ""),
            (2, repeated),
            (2, repeated),
            (None, passage),
            (3, long_text),
            (4, ""),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(make_documents(spark, []))) == []

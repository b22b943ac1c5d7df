from __future__ import annotations

import re
from random import Random

import pytest

from costloom.llm import queries
from costloom.llm.license_templates import TEMPLATES, Template
from costloom.llm.licenses import scan_licenses
from tests.llm.support import TextGenerator, make_documents, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def naive_scan(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


def test_key_phrase_results_match_naive_scan(spark, tmp_path):
    rng = Random(1)
    parts = [*PHRASES, *" ".join(PHRASES).split(), "CC", "By", "bÿ", "licenses", "4"]
    separators = [" ", " ", " ", "-", "\n", "_", ". ", " ", ""]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice(separators) for _ in range(rng.randrange(12))
        )
        for _ in range(400)
    ]
    texts += [None, "word " * 300_000 + "All Rights Reserved"]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.document_licenses(spark, str(tmp_path)).drop("labels", "score")
    assert_rows_equal(
        result_df, [(doc_id, *naive_scan(text)) for doc_id, text in enumerate(texts)]
    )


def test_neighbouring_diagonals_merge_into_one_verified_match(spark):
    words = TextGenerator(1).words(30)
    edited_words = (
        words[:8] + ["one", "two"] + words[8:15] + words[16:22] + ["three"] + words[23:]
    )
    texts = [
        ["lead", *edited_words, "tail"],
        words + words,
        words[:20],
        words[15:] + words[:15],
    ]
    docs_df = make_documents(spark, list(map(" ".join, texts)))
    result_df = scan_licenses(docs_df, [Template("made-up", " ".join(words), 0.8)])
    assert_rows_equal(
        result_df.selectExpr("doc_id", "inline(matches)").drop("template", "label"),
        [(0, 1, 31, 1 - 4 / 30), (1, 0, 30, 1.0), (1, 30, 30, 1.0)],
    )


def test_each_template_matches_its_own_text(spark):
    result_df = scan_licenses(
        make_documents(spark, [template.text for template in TEMPLATES])
    )
    matches_df = result_df.selectExpr("doc_id", "inline(matches)").filter(
        "template = doc_id AND score = 1"
    )
    assert matches_df.count() == len(TEMPLATES)


def test_scans_rows_with_duplicate_or_null_ids(large):
    docs_df = make_documents(
        large, ["cc by", "cc by", "not cc by", "cc by", "by"], [1, 1, 1, None, None]
    )
    assert_rows_equal(
        scan_licenses(with_conflicting_columns(docs_df)).select(
            "doc_id", "matches.first_word"
        ),
        [(1, [0]), (1, [0]), (1, [1]), (None, [0]), (None, [])],
    )
    assert collect_rows(scan_licenses(make_documents(large, []))) == []


@pytest.mark.parametrize(
    "templates", [[], [Template("wordless", "--")], [Template("any", "a", 0)]]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(make_documents(spark, []), templates)

from __future__ import annotations

import hashlib
import re

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from costloom.llm import bloom, queries
from costloom.llm.bloom import BloomFilter
from costloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows


def test_sample_results_match_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert_rows_equal(queries.exact_duplicate_groups(spark, sample), expected)


def test_normalizes_only_ascii_whitespace_runs(large):
    long_text = "word " * 400_000
    texts = [
        "a b",
        "a \t\r\nb",
        "a\x0b\x0cb",
        "a b ",
        "a b",
        "A b",
        None,
        "",
        " ",
        "\n ",
    ]
    texts += [long_text + "x", long_text + "y", long_text + " x"]
    normalized = [re.sub("[ \t-\r]+", " ", text or "") for text in texts]
    expected = [
        (doc_id, keep_id, normalized.count(text), doc_id == keep_id, digest)
        for doc_id, text in enumerate(normalized)
        for keep_id, digest in [
            (normalized.index(text), hashlib.sha256(text.encode()).hexdigest())
        ]
    ]
    assert_rows_equal(
        exact_duplicates(with_conflicting_columns(make_documents(large, texts))),
        expected,
    )


def test_keeps_one_row_per_group_and_orders_null_ids_last(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, ["a", "a", "a", "b", "c"], [None, 7, 7, None, 7])
    )
    assert_rows_equal(
        exact_duplicates(docs_df).drop("text_sha256", "group_size"),
        [
            (None, 7, False),
            (7, 7, True),
            (7, 7, False),
            (None, None, True),
            (7, 7, True),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [(7, "a"), (None, "b"), (7, "c")]
    )


def test_empty_input_returns_no_rows(spark):
    for operator in (exact_duplicates, drop_exact_duplicates):
        assert collect_rows(operator(make_documents(spark, []))) == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_copies = when(col("id") < 300, col("id") + 2).otherwise(1)
    keys_df = spark.range(20_000).select("id", explode(sequence(lit(1), num_copies)))
    candidates_df, unique_df = BloomFilter.of_repeated(
        keys_df, col("id"), 20_000
    ).split(keys_df, col("id"))
    assert unique_df.agg(F.min("id")).first()[0] >= 300
    # A key that overflows its counters causes false positives for the few keys in the same block.
    assert (
        candidates_df.where("id >= 300").count()
        < 300 * bloom.KEYS_PER_COUNTING_BLOCK + 200
    )


def test_undersized_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 2)
    docs_df = make_documents(spark, [f"text {doc_id % 150}" for doc_id in range(200)])
    assert_rows_equal(
        drop_exact_duplicates(docs_df).select("doc_id"),
        [(doc_id,) for doc_id in range(150)],
    )


def test_query_plan_has_no_python_udfs(spark, capsys):
    for operator in (exact_duplicates, drop_exact_duplicates):
        operator(make_documents(spark, ["a", "a"])).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)

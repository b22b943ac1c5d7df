"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output documents, and the table directory.
All stages except the last preserve the document columns. Each stage's output is written to Parquet
and read back, so losing an executor requires recomputing at most the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from costloom.llm.exact_dedup import drop_exact_duplicates
from costloom.llm.language_id import keep_identified
from costloom.llm.near_dedup import drop_near_duplicates
from costloom.llm.queries import (
    train_corpus_language_model,
    build_packing_manifest,
    read_corpus_table,
)
from costloom.llm.substring_dedup import remove_repeated_passages
from costloom.session import build_session
from costloom.sources.shared_folder import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Drops documents whose text is null, empty or has no letters, and drops all documents if no row
    has a language label. A null ``lang`` alone does not exclude a document. Duplicate rows and
    extra columns are preserved.
    """
    return keep_identified(docs, train_corpus_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the smallest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus all rows with a null id."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and update ``n_chars``.

    Documents left blank by the removal are dropped. Documents with nothing removed are unchanged,
    even if their text is null or empty. Extra columns are preserved regardless of their names.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = col("n_removed_words") == 0
    remaining_text = col("remaining_text")
    updated_row = col("row").withField("text", remaining_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length(remaining_text))
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    return (
        deduped_df.filter(is_unchanged | remaining_text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of each row to a training sequence. Null text yields only an EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, *, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields an empty result.

    Each stage's output is written under its name in the new directory ``target``. If ``target`` is
    omitted, outputs are materialized in the shared folder and retained until the application ends.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        result_df = stage_fn(spark, docs, sf_dir)
        docs = (
            _write_and_reload(result_df, f"{target}/{stage_name}")
            if target
            else materialize(result_df)
        )
    return docs


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="folder with documents.parquet")
    parser.add_argument("target", help="new folder for the results of the stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder, target=arguments.target)

"""Queries that run each corpus operator on a full table, given a Spark session and a data folder.

The folder contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<table>.parquet``.
Each SQL constant is a naive DuckDB reference implementation of the query that follows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from costloom.llm import bpe
from costloom.llm.embedding_dedup import embedding_duplicates
from costloom.llm.exact_dedup import exact_duplicates
from costloom.llm.html_text import extract_main_text
from costloom.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from costloom.llm.license_templates import KEY_PHRASES
from costloom.llm.licenses import scan_licenses
from costloom.llm.near_dedup import near_duplicates
from costloom.llm.packing import cut_pieces, pack
from costloom.llm.substring_dedup import remove_repeated_passages
from costloom.llm.tokenizer import get_vocabulary_path
from costloom.llm.toxicity import score_toxicity, train_toxicity_model

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set excluded from model training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS hash
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, hash AS text_sha256
FROM hashed
WINDOW equal AS (PARTITION BY hash)
"""


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    return exact_duplicates(read_corpus_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class, identified by the id of the document to keep."""
    return near_duplicates(read_corpus_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents and return the remaining text and removed spans."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents")
    )
    return deduplicated.select(
        "doc_id",
        col("remaining_text").alias("text"),
        "n_removed_words",
        "removed_spans",
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component."""
    classes = embedding_duplicates(read_corpus_table(spark, folder, "embeddings"))
    return classes.rows.withColumn("audited_recall", lit(classes.recall))


def train_corpus_language_model(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Train a language identification model on the documents outside the holdout set."""
    path = get_vocabulary_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    return train_language_model(docs.filter(~is_held_out()), path)


def document_languages(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = read_corpus_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, train_corpus_language_model(docs, tokenizer_dir)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, training on labels outside the holdout set."""
    docs = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    path = get_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = cut_pieces(docs, path, end_id=END_OF_DOCUMENT_ID)
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")).pieces


def packed_documents(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(
        read_corpus_table(spark, folder, "documents"), tokenizer_dir
    )


def token_round_trips(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    path = get_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    docs = read_corpus_table(spark, folder, "documents")
    return bpe.encode(docs, path, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels. ``base`` metrics cover only the three key phrases."""
    scanned = scan_licenses(read_corpus_table(spark, folder, "documents"))
    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match["template"] < len(KEY_PHRASES))
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        _format_labels(base_matches["label"]).alias("base_labels"),
        _format_labels(matches["label"]).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def _format_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")

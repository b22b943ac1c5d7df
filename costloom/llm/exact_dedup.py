"""Exact deduplication by two-pass Bloom filtering, using only DataFrame functions.

The first pass adds every text's digest to a counting Bloom filter and keeps the cells hit at least
twice. The second pass probes those cells: a row that misses is unique and passes straight through,
so only candidate duplicates are shuffled and compared by their full digest.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. Null
is treated as empty, and texts are never truncated before hashing. The row with the smallest id in
each group is kept; null ids sort last, and exactly one row is kept on a tie. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from costloom.llm.bloom import BloomFilter
from costloom.llm.frames import sanitize_text
from costloom.operators.joins import lookup_join
from costloom.sources.shared_folder import materialize

# Matches any whitespace run except a single space, where the replacement would be a no-op.
_WHITESPACE_PATTERN = r"(?! [^ \t-\r])[ \t-\r]+"


def text_digest(text_col: str) -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalised text."""
    return unhex(
        sha2(regexp_replace(sanitize_text(text_col), _WHITESPACE_PATTERN, " "), 256)
    )


def exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Other input columns are ignored, regardless of their names.
    """
    candidates, unique = _split_digests(docs, id_col, text_col)
    first = F.min(struct(col("doc_id").isNull(), "doc_id", "row"))
    groups = candidates.groupBy("digest").agg(
        first.alias("first"), count("*").alias("group_size")
    )
    groups = materialize(groups)
    sizes = groups.select("digest", col("group_size").alias("count"))
    joined = lookup_join(
        candidates, groups, ["digest"], key_counts=sizes, spread_by=["row"]
    )
    sha256 = lower(F.hex("digest")).alias("text_sha256")
    return joined.select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("first.row")).alias("kept"),
        sha256,
    ).union(unique.select("doc_id", "doc_id", lit(1), lit(True), sha256))


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the deduplicated rows with all columns unchanged, regardless of their names.

    Map-side aggregation keeps one row per group before the shuffle, so large groups cause no skew.
    """
    doc_id = col(id_col).cast("long")
    candidate_ids, _ = _split_digests(docs, id_col, text_col)
    # Look up the candidates by id to avoid rehashing all the other texts.
    candidates, unique = BloomFilter.of(candidate_ids, col("doc_id")).split(
        docs, doc_id
    )
    keyed = candidates.select(
        text_digest(text_col).alias("digest"),
        struct(doc_id.isNull(), doc_id).alias("order"),
        struct("*").alias("row"),
    )
    deduplicated = keyed.groupBy("digest").agg(min_by("row", "order").alias("row"))
    return deduplicated.select("row.*").union(unique)


def _split_digests(
    docs: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return ids and digests, split into candidate duplicates and definitely unique texts."""
    digests = materialize(
        docs.select(
            col(id_col).cast("long").alias("doc_id"),
            monotonically_increasing_id().alias("row"),
            text_digest(text_col).alias("digest"),
        )
    )
    duplicate_filter = BloomFilter.of_repeated(digests, col("digest"), digests.count())
    return duplicate_filter.split(digests, col("digest"))

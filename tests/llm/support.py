"""Test data builders and brute-force reference implementations. All test text is synthetic."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from costloom.llm.tokenizer import get_vocabulary_path

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "node key row digest count keep_id kept score ids length _block0 _note0 _row0".split()


class TextGenerator(Random):
    """Random text generator with a vocabulary large enough to avoid accidental near-duplicates."""

    def words(self, count: int) -> list[str]:
        return [f"w{self.randrange(10**6)}" for _ in range(count)]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            index = self.randrange(len(words))
            words[index : index + self.choice([0, 1, 1])] = self.words(
                self.choice([0, 1, 1])
            )
        return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary files")
    return get_vocabulary_path(name)


def get_shingles(text: str, size: int = 5) -> list[tuple[str, ...]]:
    words = text.lower().split()
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def naive_connected_components(
    items: Mapping[Hashable, object], has_edge: Callable[..., bool]
) -> dict:
    """Map each key to the smallest key in its connected component, comparing all pairs of values."""
    labels = {key: key for key in items}
    for left, right in combinations(items, 2):
        if labels[left] != labels[right] and has_edge(items[left], items[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels

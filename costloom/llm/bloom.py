"""Split-block Bloom filters built from DataFrame aggregates, and joins that prefilter with them.

A key hashes to one block and sets one cell in each of its four lanes. A block is one long, in
which cell ``c`` of lane ``l`` is bit ``4c + l``. Only blocks with a bit set are stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    least,
    lit,
    pmod,
    shiftleft,
    shiftright,
    try_sum,
    when,
    xxhash64,
)

from costloom.llm.frames import unused_column_name

LANES = 4
CELLS_PER_LANE = 15
COUNTER_BITS = 4

# Caps the broadcast size. Beyond its capacity (about 15 million keys), a filter passes more false
# positives to the exact check that follows it, but never produces false negatives.
MAX_BLOCKS = 1 << 21

# At this load factor, a counting filter misreports about 0.4% of unique keys as duplicates.
KEYS_PER_COUNTING_BLOCK = 3

_COUNTER_LSB_MASK = sum(1 << COUNTER_BITS * cell for cell in range(CELLS_PER_LANE))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``width`` blocks, folded into at most ``MAX_BLOCKS`` rows of ``blocks``."""

    blocks: DataFrame
    width: int

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> BloomFilter:
        """Build a filter containing every key in ``df``."""
        masks = df.select(
            _block_index(key, MAX_BLOCKS).alias("block"), _key_mask(key).alias("bits")
        )
        return cls(_fold_blocks(masks), MAX_BLOCKS)

    @classmethod
    def of_repeated(cls, df: DataFrame, key: Column, n_rows: int) -> BloomFilter:
        """Build a filter of duplicate keys from a counting Bloom filter over all keys.

        A lane's fifteen 4-bit counters are packed into one long, so summing longs updates every
        cell at once and allows partial aggregation before the shuffle. If a block is so full that
        a counter may have overflowed, all of its cells are marked as duplicates.
        """
        width = n_rows // KEYS_PER_COUNTING_BLOCK + 1
        lanes = [
            _cells_above_one(try_sum(_counter_bit(key, lane))) for lane in range(LANES)
        ]
        duplicate_bits = when(count("*") >= 1 << COUNTER_BITS, -1).when(
            least(*lanes) != 0, _interleave_lanes(lanes)
        )
        blocks = df.groupBy(_block_index(key, width).alias("block")).agg(
            duplicate_bits.alias("bits")
        )
        return cls(_fold_blocks(blocks.filter(col("bits").isNotNull())), width)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        block = unused_column_name(df, "block")
        bits = unused_column_name(df, "bits")
        blocks = broadcast(self.blocks.toDF(block, bits))
        probed = df.join(
            blocks, _block_index(key, self.width) % MAX_BLOCKS == col(block), "left"
        )
        missing_bits = _key_mask(key).bitwiseAND(bitwise_not(coalesce(bits, lit(0))))
        candidates = probed.filter(missing_bits == 0)
        unmatched = probed.filter(missing_bits != 0)
        return candidates.drop(block, bits), unmatched.drop(block, bits)


def bloom_filter_by_id(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is in ``doc_ids``, plus false positives, without a shuffle."""
    return BloomFilter.of(doc_ids, col("doc_id")).split(docs, col("doc_id"))[0]


def bloom_left_join(
    docs: DataFrame, id_col: str, notes: DataFrame, name: str
) -> DataFrame:
    """Left-join ``notes`` (``doc_id`` and one value) as column ``name``.

    Documents ruled out by the Bloom filter bypass the join, so their text is not shuffled.
    """
    doc_id = col(id_col).cast("long")
    join_key = unused_column_name(docs, "noted_id")
    candidates, unmatched = BloomFilter.of(notes, col("doc_id")).split(docs, doc_id)
    joined = candidates.join(
        notes.toDF(join_key, name), doc_id == col(join_key), "left"
    )
    return joined.drop(join_key).union(unmatched.withColumn(name, lit(None)))


def _block_index(key: Column, width: int) -> Column:
    return pmod(xxhash64(key), lit(width))


def _counter_bit(key: Column, lane: int) -> Column:
    """Return a mask for the least significant bit of the key's cell in ``lane``."""
    cell = pmod(xxhash64(key, lit(lane)), lit(CELLS_PER_LANE)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), cell * COUNTER_BITS)


def _key_mask(key: Column) -> Column:
    return _interleave_lanes([_counter_bit(key, lane) for lane in range(LANES)])


def _interleave_lanes(lanes: list[Column]) -> Column:
    return reduce(
        _bitwise_or, (shiftleft(cells, lane) for lane, cells in enumerate(lanes))
    )


def _cells_above_one(counters: Column) -> Column:
    higher_bits = (shiftright(counters, bit) for bit in range(1, COUNTER_BITS))
    return reduce(_bitwise_or, higher_bits).bitwiseAND(_COUNTER_LSB_MASK)


def _bitwise_or(one: Column, other: Column) -> Column:
    return one.bitwiseOR(other)


def _fold_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(col("block") % MAX_BLOCKS).agg(bit_or("bits"))

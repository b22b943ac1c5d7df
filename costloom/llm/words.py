"""Vectorised tokenisation, hashing and shingling of text batches, using flat NumPy arrays."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser, and its golden-ratio increment.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_EMPTY_SLOT = np.iinfo(np.int32).max


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match a regular expression."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = byte_class(rb"\S")


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd 32-bit multipliers, each defining a permutation of mixed hashes."""
    return mix64(np.arange(count)).astype(np.uint32) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based value offsets of an Arrow string or binary array."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array of each run's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split 64-bit hashes at ``offsets`` into an Arrow array of int64 lists."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 32-bit hash of each byte range, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    acc = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_ranges = np.flatnonzero(lengths > 8)
    range_ids, block_ids = expand_runs((lengths[long_ranges] - 1) // 8)
    range_ids = long_ranges[range_ids]
    offsets = 8 * block_ids + 8
    tail_blocks = (
        blocks[starts[range_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    np.add.at(acc, range_ids, mix64(tail_blocks ^ mix64(offsets)))
    return mix64(acc).astype(np.uint32)


def hash_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window (shingle) of ``size`` consecutive values."""
    window_hashes = hashes.astype(np.uint64)
    window_size = 1
    while window_size < size:
        step = min(window_size, size - window_size)
        window_hashes = window_hashes[:-step] * _MIX_MULTIPLIER_1 + window_hashes[step:]
        window_hashes ^= window_hashes >> 29
        window_size += step
    return window_hashes * _GOLDEN_GAMMA


def hash_run_shingles(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's shingle hashes and their offsets. Runs need at least ``size`` hashes."""
    offsets = lengths_to_offsets(lengths - size + 1)
    indices = np.repeat(starts - offsets[:-1], lengths - size + 1) + np.arange(
        offsets[-1]
    )
    return hash_shingles(hashes, size)[indices], offsets


def combine_hashes(hashes: np.ndarray) -> np.ndarray:
    """Combine hashes along the first axis into one order-sensitive hash."""
    combined = np.zeros(hashes.shape[1:], np.uint64)
    for row in hashes:
        combined = mix64(combined + row)
    return combined


def compute_run_digests(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a signed 64-bit digest of each run of 32-bit hashes, or 0 for an empty run."""
    positions = expand_runs(np.diff(offsets))[1].astype(np.uint64)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(positions << 32 | hashes))]
    )
    return np.diff(prefix_sums[offsets]).view(np.int64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, with each word stored as a byte range of ``data``.

    Text ``i`` starts at byte ``text_offsets[i]`` and at word ``offsets[i]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
        """Tokenise into maximal runs of ``word_bytes``, appending a newline to separate texts."""
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        data, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        is_word_byte = np.frombuffer(
            data.tobytes().translate(word_bytes.tobytes()), bool
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def cut_to(self, max_bytes: int) -> Words:
        """Split long words into chunks of about ``max_bytes``, leaving the text unchanged."""
        word_ids, chunk_ids = expand_runs(
            (self.ends - self.starts - 4).clip(0) // max_bytes + 1
        )
        if len(word_ids) == len(self.starts):
            return self
        starts = self.starts[word_ids] + chunk_ids * max_bytes
        # Skip up to three UTF-8 continuation bytes to avoid splitting a character.
        for _ in range(3):
            starts += self.data[starts] >> 6 == 0b10
        ends = np.minimum(np.append(starts[1:], len(self.data)), self.ends[word_ids])
        offsets = starts.searchsorted(self.text_offsets)
        return Words(self.data, self.text_offsets, starts, ends, offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each word."""
        return hash_byte_ranges(self.data, self.starts, self.ends)


class WordCache:
    """A memory-bounded cache of an expensive function's result for each distinct word.

    Each hash slot points to the last word stored in it. Lookups compare the words themselves, so a
    collision only causes a cache miss. When full, the cache evicts its newest entries, since
    frequent words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._slots = np.full(max_bytes // 8, _EMPTY_SLOT, np.int32)
        self._words = pa.array([], pa.large_binary())
        self._values = compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Compute any cache misses, then return the cached values and each word's index in them."""
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            n_retained = len(self._words) * 3 // 4
            self._words, self._values = (
                self._words[:n_retained],
                self._values[:n_retained],
            )

        data, offsets = get_bytes_and_offsets(words)
        slots = hash_byte_ranges(data, offsets[:-1], offsets[1:]) % len(self._slots)
        indices = self._slots[slots]
        cached_words = self._words.take(
            pa.array(indices, mask=indices >= len(self._words))
        )
        misses = pc.indices_nonzero(
            pc.not_equal(cached_words, words).fill_null(True)
        ).to_numpy()

        new_words = words.take(misses).dictionary_encode()
        indices[misses] = self._slots[slots[misses]] = (
            new_words.indices.to_numpy() + len(self._words)
        )
        self._values = pa.concat_arrays(
            [self._values, self._compute(new_words.dictionary)]
        )
        self._words = pa.concat_arrays([self._words, new_words.dictionary])
        return self._values, indices

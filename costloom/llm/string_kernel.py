"""The gap-weighted subsequence kernel between words and a set of landmark words.

As in Lodhi et al., "Text Classification using String Kernels" (2002), a word's features are its
short character subsequences, each weighted by ``decay`` for every skipped character. Two words
therefore remain similar when characters are inserted into one of them. Word boundaries count as
characters. The kernel is normalised and raised to a power, which keeps it a valid kernel and drives
the similarity of unrelated words to nearly 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costloom.llm.words import get_bytes_and_offsets, find_run_starts, expand_runs

_CODE_POINTS = 0x110001
_GAP_BITS = 5


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of ``length`` characters that skip at most ``max_gaps`` in total."""

    length: int = 4
    decay: float = 0.95
    max_gaps: int = 4
    power: int = 2

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as (word index, subsequence key, weight), grouped by key."""
        lengths = pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        char_to_word, positions = expand_runs(lengths + 2)
        utf32_bytes = (
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le")
        )
        chars = np.zeros(len(char_to_word), np.int64)
        chars[(positions > 0) & (positions <= lengths[char_to_word])] = np.frombuffer(
            utf32_bytes, "<u4"
        )

        n_remaining = lengths[char_to_word] + 1 - positions
        subsequences = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            first_char_idx = np.flatnonzero(n_remaining >= offsets[-1])
            keys = chars[first_char_idx]
            for offset in offsets:
                keys = keys * _CODE_POINTS + chars[first_char_idx + offset]
            subsequences.append(
                [
                    keys,
                    char_to_word[first_char_idx] << _GAP_BITS
                    | offsets[-1] - len(offsets),
                ]
            )
        keys, word_gap_codes = np.concatenate(subsequences, axis=1)

        # Pack the subsequence id, word index and gap count into one integer for fast sorting.
        encoded = pa.array(keys).dictionary_encode()
        packed = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32 + _GAP_BITS
            | word_gap_codes
        )
        pairs = packed >> _GAP_BITS
        gaps = packed & (1 << _GAP_BITS) - 1
        starts = find_run_starts(pairs)
        weights = np.add.reduceat(
            (self.decay ** np.arange(self.max_gaps + 1))[gaps], starts
        )
        key_idx = pairs[starts] >> 32
        word_idx = pairs[starts] & 0xFFFFFFFF
        norms = np.sqrt(np.bincount(word_idx, weights**2))
        return (
            word_idx,
            encoded.dictionary.to_numpy()[key_idx],
            weights / norms[word_idx],
        )


class Landmarks:
    """The reference words to which all others are compared in the Nystroem approximation."""

    def __init__(self, kernel: SubsequenceKernel, words: pa.Array) -> None:
        self._kernel, self.words = kernel, words
        landmark_idx, keys, weights = kernel.features(words)
        order = np.argsort(keys, kind="stable")
        self._landmark = landmark_idx[order]
        self._keys = keys[order]
        self._weights = weights[order]

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix by joining on shared subsequences."""
        word_idx, keys, weights = self._kernel.features(words)
        starts = self._keys.searchsorted(keys)
        feature_idx, positions = expand_runs(
            self._keys.searchsorted(keys, side="right") - starts
        )
        match_idx = starts[feature_idx] + positions
        shape = (len(words), len(self.words))
        flat_idx = (word_idx * shape[1])[feature_idx] + self._landmark[match_idx]
        products = np.bincount(
            flat_idx,
            weights[feature_idx] * self._weights[match_idx],
            shape[0] * shape[1],
        )
        return products.astype(np.float32).reshape(shape) ** self._kernel.power

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix.

        It maps similarities to features whose inner products approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.words).astype(np.float64)
        )
        above_cutoff = eigenvalues > 1e-6
        return (
            eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
        ).astype(np.float32)

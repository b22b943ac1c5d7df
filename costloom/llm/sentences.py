"""Split texts into sentences of normalised words, undoing common obfuscations of toxic terms.

Texts are lower-cased, digits and ASCII symbols inside a word are dropped (``d.o.l.t``), and three
or more consecutive single letters are merged into one word (``d o l t``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costloom.llm.words import (
    Words,
    to_binary_array,
    byte_class,
    lengths_to_offsets,
    find_run_starts,
    expand_runs,
)

# Longer sentences and words are split into chunks so that they cannot dilute a toxic term's score.
SENTENCE_WORDS = 24
MAX_WORD_BYTES = 64

_LETTER_BYTES = byte_class(rb"[a-z\x80-\xFF]")
_SENTENCE_END_BYTES = byte_class(rb"[.!?]")


@dataclass(frozen=True)
class Sentences:
    """Sentence ``i`` belongs to ``texts[i]``; its distinct ``words`` start at ``offsets[i]``."""

    words: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(
        cls, word_ids: np.ndarray, lengths: np.ndarray, text_idx: np.ndarray
    ) -> Sentences:
        pairs = np.sort(np.repeat(np.arange(len(lengths)) << 32, lengths) | word_ids)
        pairs = pairs[find_run_starts(pairs)]
        offsets = pairs.searchsorted(np.arange(len(lengths) + 1) << 32)
        return cls(pairs.astype(np.int32), offsets, text_idx)

    def words_of(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected sentences' words as arrays of (position in ``indices``, word id)."""
        sentence_idx, positions = expand_runs(
            self.offsets[indices + 1] - self.offsets[indices]
        )
        return sentence_idx, self.words[self.offsets[indices][sentence_idx] + positions]

    def sums(self, word_scores: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_scores[self.words], self.offsets[:-1])

    def telling_words(self, indices: np.ndarray, word_scores: np.ndarray) -> np.ndarray:
        """Return the id of the highest-scoring word in each selected sentence."""
        sentence_idx, word_ids = self.words_of(indices)
        return word_ids[argmax_per_group(sentence_idx, word_scores[word_ids])]


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a flat array of all words, plus each sentence's word count and text index."""
    tokens = Words.of(pc.utf8_lower(texts)).cut_to(MAX_WORD_BYTES)
    is_letter = _LETTER_BYTES[tokens.data]
    is_break = tokens.data == ord("\n")
    is_break[tokens.ends[_SENTENCE_END_BYTES[tokens.data[tokens.ends - 1]]]] = True
    lengths = np.add.reduceat(is_letter, tokens.starts, dtype=np.int32)
    starts = tokens.starts[lengths > 0]
    lengths = lengths[lengths > 0]
    sentence_idx = np.flatnonzero(is_break).searchsorted(starts)

    # Entry i + 1 is True if tokens i - 1 and i are single letters in the same sentence.
    follows_single = np.zeros(len(lengths) + 2, bool)
    follows_single[2:-1] = (
        (lengths[:-1] == 1) & (lengths[1:] == 1) & (np.diff(sentence_idx) == 0)
    )
    is_word_start = ~(follows_single[1:-1] & (follows_single[:-2] | follows_single[2:]))
    words = to_binary_array(
        tokens.data[is_letter],
        lengths_to_offsets(lengths)[np.append(is_word_start, True)],
    )

    starts = starts[is_word_start]
    sentence_idx = sentence_idx[is_word_start]
    _, positions = expand_runs(
        np.diff(find_run_starts(sentence_idx), append=len(words))
    )
    sentence_starts = np.flatnonzero(positions % SENTENCE_WORDS == 0)
    text_idx = (
        tokens.text_offsets.searchsorted(starts[sentence_starts], side="right") - 1
    )
    return words, np.diff(sentence_starts, append=len(words)), text_idx


def argmax_per_group(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest score in each group. ``groups`` must be sorted."""
    return np.lexsort((-scores, groups))[find_run_starts(groups)]


def first_n_indices_per_value(values: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the first ``n`` occurrences of each value."""
    order = np.argsort(values, kind="stable")
    return order[
        expand_runs(np.diff(find_run_starts(values[order]), append=len(order)))[1] < n
    ]

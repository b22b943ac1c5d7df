"""Subword segmentation lattices over a fixed vocabulary, with forward-backward inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from costloom.llm.words import get_bytes_and_offsets, find_run_starts, expand_runs


@dataclass(frozen=True)
class PieceTrie:
    """Array-backed trie. Transition ``i`` has key ``256 * node + byte`` and leads to node ``i + 1``.

    ``steps`` holds the keys, and ``pieces`` the id of the piece each transition completes, or -1.
    """

    steps: np.ndarray
    pieces: np.ndarray
    n_pieces: int

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = {piece[: i + 1] for piece in pieces for i in range(len(piece))}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        keys = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes], np.int32
        )
        terminal_ids = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )
        return cls(keys, terminal_ids, len(pieces))


class Lattice:
    """Segmentation lattice with one state per position in each word and one edge per piece match."""

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(words)
        word_idx, positions = expand_runs(np.diff(offsets))
        remaining_bytes = np.diff(offsets)[word_idx] - positions
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        edges = [np.zeros((3, 0), np.int64)]
        while len(starts):
            keys = 256 * nodes + data[starts + length]
            length += 1
            transitions = np.minimum(
                trie.steps.searchsorted(keys), len(trie.steps) - 1
            ).astype(np.int32)
            is_prefix = trie.steps[transitions] == keys
            is_piece = is_prefix & (trie.pieces[transitions] >= 0)
            match_starts = starts[is_piece]
            edges.append(
                [
                    match_starts,
                    np.full(len(match_starts), length),
                    trie.pieces[transitions[is_piece]],
                ]
            )
            can_extend = is_prefix & (remaining_bytes[starts] > length)
            starts = starts[can_extend]
            nodes = transitions[can_extend] + 1
        starts, self._sizes, self._pieces = np.concatenate(edges, axis=1)
        self._words = word_idx[starts]
        self._places = positions[starts]
        self._sources = starts + self._words
        self._targets = self._sources + self._sizes
        self._last_states = offsets[1:] + np.arange(len(words))
        self._n_states = len(data) + len(words)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each model (column of ``log_probs``)."""
        return self._forward(log_probs)[self._last_states]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations under a single model."""
        forward = self._forward(log_probs)
        backward = self._sweep(self._targets, self._sources, -self._places, log_probs)
        edge_scores = (
            forward[self._sources] + log_probs[self._pieces] + backward[self._targets]
        )
        posteriors = np.exp(edge_scores - forward[self._last_states][self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_probs)
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._sources, self._targets, self._places + self._sizes, log_probs
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        timesteps: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over paths to each state, vectorised across words per timestep."""
        order = np.argsort(timesteps * self._n_states + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        state_scores = np.zeros((self._n_states, *log_probs.shape[1:]))
        for start, end in pairwise(
            [*find_run_starts(timesteps[order]).tolist(), len(order)]
        ):
            run_starts = find_run_starts(targets[start:end])
            path_scores = (
                state_scores[sources[start:end]] + log_probs[pieces[start:end]]
            )
            state_scores[targets[start + run_starts]] = np.logaddexp.reduceat(
                path_scores, run_starts
            )
        return state_scores

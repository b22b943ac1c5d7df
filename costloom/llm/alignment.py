"""Banded alignment, based on Ukkonen, "Algorithms for approximate string matching" (1985)."""

from __future__ import annotations

import numpy as np

_UNREACHED = -(1 << 40)


def banded_edit_distance(left: np.ndarray, right: np.ndarray, band: int) -> int | None:
    """Return the edit distance, or None if it exceeds ``band``.

    For each edit count, find the furthest reachable row on each diagonal of the alignment matrix,
    considering only diagonals from which the end can still be reached within the band. Memory
    scales with the band, and time with the distance rather than the product of the lengths.
    """
    end_diagonal = len(right) - len(left)
    if abs(end_diagonal) > band:
        return None
    if not len(left) or not len(right):
        return abs(end_diagonal)
    centre = band + 1
    diagonals = np.arange(-centre, centre + 1)
    last_rows = np.minimum(len(left), len(right) - diagonals)
    furthest = np.full(len(diagonals), _UNREACHED)
    furthest[centre] = -1
    for edits in range(band + 1):
        low = centre + max(-edits, end_diagonal - (band - edits), -len(left))
        high = centre + min(edits, end_diagonal + (band - edits), len(right)) + 1
        rows = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        rows = np.minimum(
            np.maximum(rows, furthest[low - 1 : high - 1]), last_rows[low:high]
        )
        columns = rows + diagonals[low:high]
        matches = left.take(rows, mode="clip") == right.take(columns, mode="clip")
        for index in matches.nonzero()[0].tolist():
            rows[index] += common_prefix_length(
                left[rows[index] :], right[columns[index] :]
            )
        furthest[low:high] = rows
        if furthest[centre + end_diagonal] == len(left):
            return edits
    return None


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    size = min(len(left), len(right))
    start = 0
    step = 256
    while start < size:
        end = min(start + step, size)
        mismatches = left[start:end] != right[start:end]
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return start + first_mismatch
        start, step = end, 2 * step
    return size

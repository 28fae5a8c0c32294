"""Exact bounded Levenshtein distance, vectorized over many pairs of full texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linklex.llm.batches import code_points

OVER_LIMIT = -1

# Maximum number of characters compared in one step, per pair and across all pairs respectively.
_LONGEST_STRIDE, _STEP_CHARS = 1 << 12, 1 << 22

_UNREACHED = -(1 << 40)


def _common_prefix_lengths(
    chars: np.ndarray,
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of ``chars`` offsets, up to ``max_lengths``."""
    lengths, stride = np.zeros_like(max_lengths), 2
    active = np.flatnonzero((max_lengths > 0) & (chars[left_pos] == chars[right_pos]))
    while len(active):
        stride = min(4 * stride, _LONGEST_STRIDE, _STEP_CHARS // len(active) + 1)
        windows = sliding_window_view(chars, stride)
        matched = lengths[active]
        mismatches = (
            windows[left_pos[active] + matched] != windows[right_pos[active] + matched]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def edit_distances(
    texts: Sequence[str], pairs: np.ndarray, limits: np.ndarray | int
) -> np.ndarray:
    """Return the distance for each pair of ``texts`` indices, or ``OVER_LIMIT`` if above its limit.

    Uses the diagonal transition algorithm (Ukkonen, 1985), which tracks the furthest row reachable
    on each diagonal of the DP table for a given number of edits. Diagonals that cannot reach the
    final cell within the remaining edit budget are pruned.
    """
    used_indices, inverse = np.unique(pairs, return_inverse=True)
    texts, pairs = [texts[index] for index in used_indices], inverse.reshape(-1, 2)
    chars = code_points("".join(texts) + "\0" * (_LONGEST_STRIDE + 1))
    lengths = np.array([len(text) for text in texts], np.int64)
    left_len, right_len = lengths[pairs.T]
    left_start, right_start = (np.cumsum(lengths) - lengths)[pairs.T]
    target_diagonal = right_len - left_len
    budget = limits + np.zeros(len(pairs), np.int64)

    main_diagonal = budget.max(initial=0) + 1
    distances = np.full(len(pairs), OVER_LIMIT, np.int32)
    furthest_rows = np.full((len(pairs), 2 * main_diagonal + 1), _UNREACHED)
    furthest_rows[:, main_diagonal] = -1
    for edits in range(main_diagonal):
        min_diagonal = np.maximum(
            np.maximum(-left_len, target_diagonal - budget), -edits
        )
        max_diagonal = np.minimum(
            np.minimum(right_len, target_diagonal + budget), edits
        )
        counts = np.maximum(max_diagonal - min_diagonal + 1, 0) * (
            distances == OVER_LIMIT
        )
        pair_idx = np.repeat(np.arange(len(pairs)), counts)
        diagonal = (
            np.arange(len(pair_idx))
            + (min_diagonal + counts - np.cumsum(counts))[pair_idx]
        )

        cell = pair_idx * furthest_rows.shape[1] + main_diagonal + diagonal
        table = furthest_rows.ravel()
        last_row = np.minimum(left_len[pair_idx], right_len[pair_idx] - diagonal)
        row = np.maximum(np.maximum(table[cell], table[cell + 1]) + 1, table[cell - 1])
        row = np.minimum(row, last_row)
        left_pos = left_start[pair_idx] + row
        right_pos = right_start[pair_idx] + row + diagonal
        table[cell] = row = row + _common_prefix_lengths(
            chars, left_pos, right_pos, last_row - row
        )
        distances[
            pair_idx[(row == last_row) & (diagonal == target_diagonal[pair_idx])]
        ] = edits
        budget -= 1
    return distances


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the edit distance between two texts, or ``None`` if it exceeds ``limit``."""
    (distance,) = edit_distances([left, right], np.array([[0, 1]]), limit).tolist()
    return None if distance == OVER_LIMIT else distance

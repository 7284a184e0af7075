"""Per-task duplicate window detection using minimizers, suffix arrays and longest previous factors.

A window is a fixed-length byte string. Its anchor (minimizer) is the substring with the lowest
hash, the leftmost on a tie (Roberts et al. 2004), so equal windows have equal anchors at the
same offset. A segment is the text covered by a run of consecutive windows that share an anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from chartmill.llm.vectors import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
)

# Duplicate status of a window.
UNMATCHED, FIRST_COPY, LATER_COPY = range(3)


class AnchorRuns(NamedTuple):
    """Text index, start position, window count, anchor offset and anchor hash of each run."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor_hash: np.ndarray


def _widen_windows(
    values: np.ndarray, width: int, new_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `new_width` by repeated doubling."""
    while width < new_width:
        step = min(width, new_width - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * GOLDEN_GAMMA
    combined ^= combined >> 29
    combined += right
    return combined


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> AnchorRuns:
    """Group each text's windows into runs by anchor. `anchor_size` must be at least 8 bytes."""
    hashes = mix64(
        _widen_windows(
            sliding_uint64(data)[:-7].copy(), 8, anchor_size, _combine_hashes
        )
    )
    keys = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
    anchors = _widen_windows(keys, 1, window_size - anchor_size + 1, np.minimum).astype(
        np.uint32
    )
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.flatnonzero(anchors[1:] != anchors[:-1]) + 1] = True
    is_boundary[offsets] = is_boundary[start_limits] = True
    bounds = np.flatnonzero(is_boundary)
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < start_limits[row]
    row = row[is_valid]
    starts = bounds[:-1][is_valid]
    n_windows = np.diff(bounds)[is_valid]
    anchor_pos = anchors[starts]
    return AnchorRuns(
        row,
        starts - offsets[row],
        n_windows,
        anchor_pos - starts,
        mix64(hashes[anchor_pos]),
    )


class SuffixArray(NamedTuple):
    """Window positions in suffix order, and each one's longest common prefix with the previous."""

    positions: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        anchor_offsets: np.ndarray,
        window_size: int,
    ) -> SuffixArray:
        """Sort the segments' windows by anchor offset, then by suffix.

        Segments form the rows of a matrix, aligned at their anchors. Each pass of a right-to-left
        (LSD) radix sort leaves the rows ordered by the suffixes starting in that column. Windows
        are numbered segment by segment, and longest common prefix (LCP) lengths are capped at
        `window_size`.
        """
        lengths = np.diff(offsets)
        first_col = anchor_offsets.max() - anchor_offsets
        last_col = first_col + lengths - window_size
        position_bases = (
            lengths_to_offsets(last_col - first_col + 1)[:-1] - first_col
        ).astype(np.int32)
        columns = np.arange(last_col.max() + window_size)
        matrix = np.zeros((len(lengths), len(columns)), np.uint8)
        matrix[
            (columns >= first_col[:, None]) & (columns < (first_col + lengths)[:, None])
        ] = data

        order = np.arange(len(lengths))
        positions = []
        lcp = []
        for column, column_bytes in reversed(list(enumerate(matrix.T.copy()))):
            order = order[np.argsort(column_bytes[order], kind="stable")]
            if column > len(columns) - window_size:
                continue
            rows = order[((first_col <= column) & (column <= last_col))[order]]
            prefixes = matrix[rows, column : column + window_size]
            mismatches = np.ones((len(rows), window_size + 1), bool)
            np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
            positions.append(position_bases[rows] + column)
            lcp.append(mismatches.argmax(1).astype(np.int32))
        return cls(np.concatenate(positions), np.concatenate(lcp))

    def reversed(self) -> SuffixArray:
        return SuffixArray(self.positions[::-1], np.roll(self.lcp, -1)[::-1])

    def previous_smaller(self, shortest: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's LCP length with the previous smaller position, and that position.

        Uses pointer jumping. Matches shorter than `shortest` bytes are reported with length 0.
        """
        nearest = np.arange(-1, len(self.lcp) - 1, dtype=np.int32)
        lcp = self.lcp.copy()
        active = np.flatnonzero(lcp >= shortest)
        while len(active):
            active = active[self.positions[nearest[active]] > self.positions[active]]
            skipped = nearest[active]
            lcp[active] = np.minimum(lcp[active], lcp[skipped])
            nearest[active] = nearest[skipped]
            active = active[lcp[active] >= shortest]
        return lcp * (lcp >= shortest), self.positions[nearest]

    def longest_previous_factors(self, shortest: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and start of the longest earlier match, indexed by position.

        The match is at the previous or next smaller position in suffix order (Crochemore and Ilie
        2008).
        """
        prev_lcp, prev_source = self.previous_smaller(shortest)
        next_lcp, next_source = (
            arr[::-1] for arr in self.reversed().previous_smaller(shortest)
        )
        lengths = np.empty_like(prev_lcp)
        sources = np.empty_like(prev_source)
        lengths[self.positions] = np.maximum(prev_lcp, next_lcp)
        sources[self.positions] = np.where(
            prev_lcp >= next_lcp, prev_source, next_source
        )
        return lengths, sources

    def copy_states(self, window_size: int) -> np.ndarray:
        """Label each window as `UNMATCHED`, `FIRST_COPY` or `LATER_COPY`, indexed by position."""
        lengths, sources = self.longest_previous_factors(window_size)
        states = np.full(len(lengths), UNMATCHED, np.int8)
        states[sources[lengths >= window_size]] = FIRST_COPY
        states[lengths >= window_size] = LATER_COPY
        return states

"""NumPy helpers for ragged arrays: variable-length sequences stored as flat values plus offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive elements that are equal in all `keys`."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class Words(NamedTuple):
    """Tokenized texts: each word's byte position, length and hash, plus per-text word offsets."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Split texts on ASCII whitespace and hash each word."""
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = 8 * concat_ranges(0, chunk_counts)
        padding = np.maximum(
            chunk_offsets + 8 - np.repeat(lengths, chunk_counts), 0
        ).astype(np.uint64)
        chunks = sliding_uint64(data)[
            np.repeat(starts, chunk_counts) + chunk_offsets
        ] << (8 * padding)
        chunks = mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA)
        sums = np.add.reduceat(chunks, lengths_to_offsets(chunk_counts)[:-1])
        hashes = mix64(sums + lengths.astype(np.uint64))
        return cls(starts, lengths, hashes, np.searchsorted(starts, offsets))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the `width`-word window starting at each word, truncated at the end of its text."""
        positions = (
            np.arange(len(self.hashes)) + offsets_to_segment_ids(self.offsets) * width
        )
        padded = np.zeros(len(self.hashes) + len(self.offsets) * width, np.uint64)
        padded[positions] = self.hashes
        windows = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            windows *= GOLDEN_GAMMA
            windows += padded[shift : shift + len(windows)]
        return mix64(windows[positions])

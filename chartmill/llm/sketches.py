"""Shingle sets and their parity sketches.

A sketch is an array of cells. Each shingle hash is mapped to a cell and XORed into it. Shared
shingles affect both sketches equally, so the Hamming distance of the sketches, in cells, is at most
the size of the sets' symmetric difference (Mitzenmacher et al. 2014, "Efficient Estimation for High
Similarities using Odd Sketches"). The lowest bit of a cell is the parity of its shingle count.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartmill.llm.batches import flatten_to_bytes
from chartmill.llm.vectors import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

# Maximum set size per band. All sketches in a band have the same number of cells.
BAND_LIMITS = 256 << np.arange(24)


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold (`percent`) and shingle size (`words`) for comparing texts."""

    percent: int = 75
    words: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.words > 0):
            raise ValueError(
                f"{self} needs a percentage from 1 to 100 and at least one word"
            )

    def max_difference(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of `size` and a similar set."""
        return size * (100 - self.percent) // self.percent


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingle ASCII-lowercased texts. A non-blank text under `width` words is one shingle."""
        words = Words.of(*flatten_to_bytes(pc.ascii_lower(texts)))
        n_words = np.diff(words.offsets)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        hashes = words.window_hashes(width)[
            concat_ranges(words.offsets[:-1], n_shingles)
        ]
        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        unique_indices = find_run_offsets(hashes, offsets_to_segment_ids(offsets))[:-1]
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    @classmethod
    def from_arrow(cls, sets: pa.ListArray) -> ShingleSets:
        hashes = sets.flatten().to_numpy().view(np.uint64)
        return cls(hashes, lengths_to_offsets(sets.value_lengths().to_numpy()))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.hashes.view(np.int64)
        )


class Sketches(NamedTuple):
    """One sketch per set for each band that could contain a similar set of equal or smaller size.

    The first five arrays have one entry per sketch; a similar set's sketch differs in at most
    `tolerance` cells. The last three have one entry per non-empty cell.
    """

    row: np.ndarray
    band: np.ndarray
    size: np.ndarray
    width: np.ndarray
    tolerance: np.ndarray
    sketch: np.ndarray
    cell: np.ndarray
    value: np.ndarray

    @classmethod
    def of(
        cls, sets: ShingleSets, similarity: SimilarityConfig, resolution: float
    ) -> Sketches:
        """Build sketches with `resolution` cells per cell allowed to differ within the band.

        By the pigeonhole principle, similar sets match in at least one non-empty cell, unless both
        have at most `tolerance` non-empty cells. These rare sparse sketches get a shared sentinel
        cell so that they still match.
        """
        sizes = np.diff(sets.offsets)
        min_band = np.searchsorted(BAND_LIMITS, -(-sizes * similarity.percent // 100))
        n_bands = (np.searchsorted(BAND_LIMITS, sizes) - min_band + 1) * (sizes > 0)
        row = offsets_to_segment_ids(lengths_to_offsets(n_bands))
        band = concat_ranges(min_band, n_bands)
        size, band_limit = sizes[row], BAND_LIMITS[band]
        width = np.ceil((similarity.max_difference(band_limit) + 1) * resolution)
        width = np.minimum(width, 1 << 32).astype(np.uint64)
        tolerance = similarity.max_difference(np.minimum(size, band_limit))

        hashes = sets.hashes[concat_ranges(sets.offsets[row], size)]
        sketch = offsets_to_segment_ids(lengths_to_offsets(size))
        cell = (hashes >> 32) * np.repeat(width, size) >> 32
        starts = find_run_offsets(sketch, cell)[:-1]
        filled = (
            sketch[starts],
            cell[starts],
            np.bitwise_xor.reduceat(hashes | 1, starts),
        )
        sparse = np.flatnonzero(np.bincount(filled[0], minlength=len(row)) <= tolerance)
        sentinels = sparse, width[sparse], np.zeros(len(sparse), np.uint64)
        return cls(
            row,
            band,
            size,
            width,
            tolerance,
            *map(np.concatenate, zip(filled, sentinels)),
        )

    def keys(self) -> np.ndarray:
        """Return a hash of the band, index and value of each non-empty cell."""
        cell_ids = self.cell * len(BAND_LIMITS) + self.band[self.sketch].astype(
            np.uint64
        )
        return mix64(self.value + cell_ids * GOLDEN_GAMMA)

    def parities(self) -> np.ndarray:
        """Return the parity of each non-empty cell: 1 if its shingle count is odd, else 0."""
        return (self.value & 1).astype(np.int32)

    def parity_bits(self) -> pa.ListArray:
        """Return each sketch as one parity bit per cell, packed into 64-bit words."""
        offsets = lengths_to_offsets((self.width // 64 + 1).astype(np.int64))
        bits = np.zeros(64 * offsets[-1], np.uint8)
        bits[64 * offsets[self.sketch] + self.cell.astype(np.int64)] = self.parities()
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.packbits(bits).view(np.int64)
        )

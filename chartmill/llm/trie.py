"""A double-array trie over byte strings (Aoe 1989), with vectorized search from all positions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The alphabet is all byte values plus a sentinel that appears in no key and so ends every search.
STOP_SYMBOL = 256
ALPHABET_SIZE = STOP_SYMBOL + 1


class DoubleArrayTrie(NamedTuple):
    """A trie where node `n` transitions on byte `b` to `base[n] + b` if `check[base[n] + b] == n`.

    Node 0 is the root. `values` holds the value of the key that ends at a node, or -1.
    """

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie. Keys must be non-empty and values non-negative."""
        transitions = defaultdict(set)
        for key in entries:
            for length, byte in enumerate(key):
                transitions[key[:length]].add(byte)
        bases = _assign_bases(transitions)
        size = max(bases.values(), default=0) + ALPHABET_SIZE
        trie = cls(
            np.zeros(size, np.intp),
            np.full(size, -1, np.intp),
            np.full(size, -1, np.int32),
        )

        def get_node(prefix: bytes) -> int:
            return bases[prefix[:-1]] + prefix[-1] if prefix else 0

        for prefix, base in bases.items():
            trie.base[get_node(prefix)] = base
            trie.check[[base + byte for byte in transitions[prefix]]] = get_node(prefix)
        trie.values[list(map(get_node, entries))] = list(entries.values())
        return trie

    def matches(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, values) for matching keys, by increasing length.

        `symbols` holds byte values and must end with `STOP_SYMBOL`.
        """
        ends = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.intp)
        length = 0
        while len(ends):
            children = self.base[nodes] + symbols[ends]
            active = np.flatnonzero(self.check[children] == nodes)
            ends = ends[active] + 1
            nodes = children[active]
            length = length + 1
            values = self.values[nodes]
            matched = np.flatnonzero(values >= 0)
            yield length, ends[matched] - length, values[matched]


def _assign_bases(transitions: Mapping[bytes, set[int]]) -> dict[bytes, int]:
    """Assign bases first-fit by descending fan-out, so nodes with few children fill the gaps."""
    occupied, bases, cursor, fanout = bytearray(2 * ALPHABET_SIZE), {}, 0, 0
    for prefix in sorted(transitions, key=lambda prefix: -len(transitions[prefix])):
        labels = sorted(transitions[prefix])
        if len(labels) != fanout:
            cursor, fanout = ALPHABET_SIZE, len(labels)
        while any(occupied[cursor - labels[0] + label] for label in labels):
            cursor = occupied.find(0, cursor + 1)
        bases[prefix] = base = cursor - labels[0]
        for label in labels:
            occupied[base + label] = 1
        occupied.extend(bytes(max(0, base + 2 * ALPHABET_SIZE - len(occupied))))
    return bases

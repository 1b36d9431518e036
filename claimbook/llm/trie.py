"""A double-array trie (Aoe, 1989) with vectorized prefix search over many text positions."""

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

_ABSENT = -1


class DoubleArrayTrie(NamedTuple):
    """A trie over byte strings, stored as ``base`` and ``check`` arrays.

    Byte ``b`` transitions from ``node`` to ``child = base[node] + b`` if ``check[child] == node``.
    ``value`` holds the value of the key that ends at a node, or -1. The root is node 0.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie, giving each node the first base at which all its child slots are free."""
        occupied = bytearray(b"\1") + bytes(512)
        bases, parents, values = {}, {}, {}
        stack, search_start = [(0, 0, sorted(entries))], 0
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = min(children)
            # A single child fits any free slot. With several, skip slots earlier nodes rejected.
            slot = occupied.find(
                0, max(min_byte, search_start if len(children) > 1 else 0)
            )
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = search_start = occupied.find(0, slot + 1)
            bases[node] = base = slot - min_byte
            occupied.extend(bytes(max(0, base + 1024 - len(occupied))))
            for byte, child_keys in children.items():
                occupied[base + byte], parents[base + byte] = 1, node
                stack.append((base + byte, depth + 1, child_keys))

        def to_dense_array(slot_values: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(slot_values)] = list(slot_values.values())
            return array

        return cls(
            to_dense_array(bases, 0),
            to_dense_array(parents, _ABSENT),
            to_dense_array(values, _ABSENT),
        )

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key match in ``data``.

        A match begins at one of ``starts`` and ends at or before the corresponding limit.
        """
        matches = [(starts[:0], starts[:0], self.value[:0])]
        ends = starts
        nodes = np.zeros(len(starts), np.int32)
        while len(nodes):
            children = self.base[nodes] + data[ends]
            has_transition = self.check[children] == nodes
            ends = ends + 1
            terminal = np.flatnonzero(
                has_transition & (self.value[children] != _ABSENT)
            )
            matches.append(
                (starts[terminal], ends[terminal], self.value[children[terminal]])
            )
            active = np.flatnonzero(has_transition & (ends < limits))
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
            nodes = children[active]
        return tuple(map(np.concatenate, zip(*matches)))

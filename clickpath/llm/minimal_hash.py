"""Minimal perfect hash of 64-bit keys: each of n keys gets its own slot from 0 to n - 1.

Level by level every key picks a bit of an array twice as long as the keys
that are left. Keys that are alone on their bit stay; the others try the next
level. A key's slot is the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

ROOM = 2


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (2**64 - 1))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class MinimalHash:
    """levels: the bit array of each level, one byte a bit; packed by to_bytes."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, before = [], 0
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits, dtype=np.int64) - bits)
            before += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> MinimalHash:
        """keys: distinct uint64."""
        levels: list[np.ndarray] = []
        while len(keys):
            at = _positions(keys, len(levels), ROOM * len(keys))
            alone = np.bincount(at, minlength=ROOM * len(keys)) == 1
            levels.append(alone.astype(np.uint8))
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot. A key that wasn't built in gets some slot or -1; compare what the slot holds."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = _positions(keys[left], level, len(bits))
            here = bits[at] == 1
            found[left[here]] = ranks[at[here]]
            left = left[~here]
        return found

    def to_bytes(self) -> list[bytes]:
        return [len(bits).to_bytes(8, "little") + np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def from_bytes(cls, packed: list[bytes]) -> MinimalHash:
        return cls(
            [np.unpackbits(np.frombuffer(p, np.uint8, offset=8), count=int.from_bytes(p[:8], "little")) for p in packed]
        )

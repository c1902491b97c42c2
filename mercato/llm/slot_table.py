"""A minimal perfect hash over 128-bit digests, as flat arrays.

``count`` distinct digests get the slots 0 to count - 1, so values of any kind can
be kept in plain arrays without a dictionary.  Digests are thrown at a bit array;
those that land alone keep their place, the others go on to a smaller array.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(128)
#: Odd multipliers of the two halves of a digest, one pair for each array.
_FACTORS = _RNG.integers(0, 2**63, (64, 2), dtype=np.uint64) * 2 + 1


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    first, second = _FACTORS[level % len(_FACTORS)]
    mixed = (keys[:, 0] * first) ^ (keys[:, 1] * second)
    return ((mixed >> np.uint64(17)) % np.uint64(size)).astype(np.int64)


class SlotTable:
    """Slots of the distinct rows of ``keys``, an array of two unsigned 64-bit numbers a row; rows may repeat."""

    def __init__(self, keys: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        held, self.count = [], 0
        while len(keys):
            size = 2 * len(keys)
            at = _places(keys, len(self._levels), size)
            last = np.zeros((size, 2), dtype=np.uint64)
            last[at] = keys
            alone = np.zeros(size, dtype=bool)
            alone[at] = True
            alone[at[(last[at] != keys).any(axis=1)]] = False
            self._levels.append((alone, self.count + np.cumsum(alone) - 1))
            held.append(last[alone])
            self.count += len(held[-1])
            keys = keys[~alone[at]]
        self.keys = np.concatenate(held) if held else np.zeros((0, 2), dtype=np.uint64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key.  Each is compared with the digest kept there; an unknown one raises."""
        slots, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (alone, numbers) in enumerate(self._levels):
            at = _places(keys[left], level, len(alone))
            hit = alone[at]
            slots[left[hit]] = numbers[at[hit]]
            left = left[~hit]
        if len(left) or (self.keys[slots] != keys).any():
            raise KeyError("a digest has no slot in this table")
        return slots

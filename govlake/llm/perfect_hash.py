"""A minimal perfect hash function for one shard of keys (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array with two bits per key. Keys without a collision set their bit, and colliding keys are
rehashed in the next, smaller level. A key's slot is the rank of its bit. Storage is about 3.3 bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from govlake.llm.arrays import mix_hashes

_WORD_BITS = 64


def _hash_to_slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix_hashes(keys[:, 0] ^ mix_hashes(keys[:, 1] + np.uint64(level)))
        % np.uint64(size)
    ).astype(np.int64)


@dataclass
class PerfectHash:
    """Maps n distinct 128-bit keys, given as rows of two `uint64`, to unique slots from 0 to n - 1."""

    level_sizes: list[int]
    words: np.ndarray

    def __post_init__(self):
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // _WORD_BITS) * _WORD_BITS
            positions = _hash_to_slot(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        )
        return cls([len(level) for level in levels], bits.view("<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word_index, bit_index = np.divmod(
                level_start + _hash_to_slot(keys[pending], level, size), _WORD_BITS
            )
            word = self.words[word_index]
            mask = np.uint64(1) << bit_index.astype(np.uint64)
            found = word & mask != 0
            slots[pending[found]] = (
                self._ones_before[word_index] + np.bitwise_count(word & (mask - 1))
            )[found]
            pending = pending[~found]
            level_start = level_start + size
        return slots

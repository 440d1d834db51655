"""A multi-level minimal perfect hash function for 128-bit digests, following Limasset et al. (2017).

Each level is a bit array into which the digests are hashed. Digests that don't collide set their bit,
and the rest move on to the next level. A digest's slot is the rank of its bit (the number of set bits
before it), so ``n`` digests map exactly to slots ``0`` to ``n - 1``.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from filingworks.llm.ragged import sizes_to_offsets
from filingworks.llm.words import mix_hashes

NOT_FOUND = -1

_BITS_PER_DIGEST = 2
# Each level places about 60% of its digests, so only duplicates still collide after this many levels.
_MAX_LEVELS = 64


def _hash_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix_hashes(
        mix_hashes(mix_hashes(digests[:, 0] + np.uint64(level)) ^ digests[:, 1])
    )
    return ((hashes >> np.uint64(24)) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps a fixed set of digests, each a row of two uint64 values, to slots. ``digests`` stores them in slot order."""

    bits: np.ndarray
    level_offsets: np.ndarray
    ranks: np.ndarray
    digests: np.ndarray

    @classmethod
    def of(cls, digests: np.ndarray) -> Self:
        """Build a perfect hash from distinct digests. Raises ``ValueError`` if there are duplicates."""
        levels, remaining = [], digests
        while len(remaining) or not levels:
            if len(levels) == _MAX_LEVELS:
                raise ValueError("a perfect hash needs distinct digests")
            size = 64 * (len(remaining) * _BITS_PER_DIGEST // 64 + 1)
            positions = _hash_positions(remaining, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            remaining = remaining[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        table = cls(
            bits,
            sizes_to_offsets(list(map(len, levels))),
            sizes_to_offsets(np.bitwise_count(bits)),
            digests,
        )
        digests_by_slot = np.empty_like(digests)
        digests_by_slot[table._candidates(digests)] = digests
        return replace(table, digests=digests_by_slot)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot, or ``NOT_FOUND``. All 128 bits are compared, so there are no false positives."""
        slots = self._candidates(digests)
        hits = np.flatnonzero(slots != NOT_FOUND)
        slots[hits[(self.digests[slots[hits]] != digests[hits]).any(axis=1)]] = (
            NOT_FOUND
        )
        return slots

    def _candidates(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), NOT_FOUND)
        remaining = np.arange(len(digests))
        for level, (start, stop) in enumerate(
            zip(self.level_offsets, self.level_offsets[1:])
        ):
            word_index, bit_offset = np.divmod(
                start + _hash_positions(digests[remaining], level, stop - start), 64
            )
            bit_mask = np.uint64(1) << bit_offset.astype(np.uint64)
            is_set = (self.bits[word_index] & bit_mask) != 0
            rank = self.ranks[word_index] + np.bitwise_count(
                self.bits[word_index] & (bit_mask - np.uint64(1))
            )
            slots[remaining[is_set]] = rank[is_set]
            remaining = remaining[~is_set]
        return slots

"""A minimal perfect hash function over 128-bit keys (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

from dataclasses import dataclass

import numpy as np

from rainledger.llm.arrays import lengths_to_offsets, mix_hash64

_BITS_PER_KEY = 2


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    hashes = mix_hash64(
        high.view(np.uint64) ^ mix_hash64(low.view(np.uint64) + np.uint64(level))
    )
    return (hashes % np.uint64(64 * n_words)).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct keys onto ``0 .. n - 1`` using just over three bits per key, without storing the keys.

    Each level is a bit array. A key with no collision sets the bit at its position, and colliding keys
    move on to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
    """

    level_words: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct keys, given as two arrays of signed 64-bit halves."""
        levels = []
        while len(high) or not levels:
            n_words = _BITS_PER_KEY * len(high) // 64 + 1
            positions = _bit_positions(high, low, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<i8"))
            high = high[~is_unique[positions]]
            low = low[~is_unique[positions]]
        return cls(np.array([len(level) for level in levels]), np.concatenate(levels))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get -1 or another key's slot, so callers must check a fingerprint."""
        bits = self.bits.view(np.uint64)
        word_ranks = lengths_to_offsets(np.bitwise_count(bits))
        level_starts = lengths_to_offsets(self.level_words)
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, n_words in enumerate(self.level_words):
            word_index, bit_index = np.divmod(
                _bit_positions(high[pending], low[pending], level, n_words), 64
            )
            word_index += level_starts[level]
            prefix_bits = bits[word_index] << (63 - bit_index).view(np.uint64)
            found = prefix_bits >> np.uint64(63) == 1
            slots[pending[found]] = (
                word_ranks[word_index] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
        return slots

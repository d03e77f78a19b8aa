"""A minimal perfect hash function built from a cascade of bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys to bit positions and sets the bits that exactly one key maps
to; colliding keys move to the next level. A key's slot is the rank of its bit: the number of set
bits before it. A lookup visits 1.6 levels on average, regardless of the number of keys.
"""

from typing import NamedTuple

import numpy as np

from barflow.llm.arrays import mix64, lengths_to_offsets, scale_hashes

_BITS_PER_KEY = 2
_ONE = np.uint64(1)


class PerfectHash(NamedTuple):
    """Maps n known keys one-to-one to the slots 0 to n - 1, using about five bits per key."""

    level_offsets: np.ndarray
    words: np.ndarray
    bits_before: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash function for distinct unsigned 64-bit ``keys``."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash function must be distinct")
        levels: list[np.ndarray] = []
        while len(keys):
            num_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            bit_indices = scale_hashes(mix64(keys, len(levels)), num_bits)
            is_unique = np.bincount(bit_indices, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_indices]]
        words = np.concatenate([np.empty(0, "<u8"), *levels])
        level_offsets = lengths_to_offsets(
            np.array([len(level) for level in levels], np.int64)
        )
        return cls(
            level_offsets,
            words,
            lengths_to_offsets(np.bitwise_count(words))[:-1].astype("<u4"),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to -1 or to some known key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, num_words in enumerate(np.diff(self.level_offsets)):
            bit_indices = scale_hashes(mix64(keys[unresolved], level), 64 * num_words)
            word_indices = self.level_offsets[level] + (bit_indices >> 6)
            bit_masks = _ONE << (bit_indices & 63).view(np.uint64)
            found = self.words[word_indices] & bit_masks != 0
            rank = self.bits_before[word_indices] + np.bitwise_count(
                self.words[word_indices] & (bit_masks - _ONE)
            )
            slots[unresolved[found]] = rank[found]
            unresolved = unresolved[~found]
        return slots

    def to_bytes(self) -> bytes:
        """Serialize the number of level offsets followed by the three arrays, all little-endian."""
        header = np.array([len(self.level_offsets), *self.level_offsets], "<i8")
        return header.tobytes() + self.words.tobytes() + self.bits_before.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``."""
        level_offsets = np.frombuffer(
            data, "<i8", int.from_bytes(data[:8], "little"), 8
        )
        header_bytes = 8 + level_offsets.nbytes
        num_words = int(level_offsets[-1])
        words = np.frombuffer(data, "<u8", num_words, header_bytes)
        return cls(
            level_offsets,
            words,
            np.frombuffer(data, "<u4", num_words, header_bytes + words.nbytes),
        )

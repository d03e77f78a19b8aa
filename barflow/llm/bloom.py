"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantized to a log-scale level, and its key is inserted once per level up to that one.
A lookup estimates the count by probing successive levels until the first miss. It never
underestimates the quantized count, and overestimates by k levels with probability p**k, where p is
the false-positive rate.
"""

from itertools import count

import numpy as np

from barflow.llm.arrays import mix64, scale_hashes

# All bits of an entry are stored in one 64-bit word, so a probe takes one memory access. These
# settings give a false-positive rate of about 1%.
BITS_PER_ENTRY, _BITS_SET = 12, 5

# Minimum count per level, starting at level 1: 1, 2, 3, 4, 6, 8, 12, ... (two levels per doubling).
_LEVEL_MIN_COUNTS = np.unique(np.ceil(np.exp2(np.arange(124) / 2))).astype(np.int64)
_LEVEL_COUNT_ESTIMATES = np.concatenate(
    [[0], np.sqrt(_LEVEL_MIN_COUNTS[:-1] * (_LEVEL_MIN_COUNTS[1:] - 1.0))]
)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale levels. A count of 0 maps to level 0."""
    return np.searchsorted(_LEVEL_MIN_COUNTS, counts, "right").astype(np.uint8)


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Estimate the count for each level as the geometric mean of its bounds."""
    return _LEVEL_COUNT_ESTIMATES[levels]


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build the filter's bitset from distinct uint64 ``keys`` and their positive ``counts``."""
    levels = quantize_counts(counts)
    bitset = np.zeros(
        int(levels.sum(dtype=np.int64)) * bits_per_entry // 64 + 1, np.uint64
    )
    for level in count(1):
        if not len(keys):
            return bitset
        np.bitwise_or.at(bitset, *_hash_positions(keys, level, len(bitset)))
        keys = keys[levels > level]
        levels = levels[levels > level]


def probe_levels(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's level: the number of successful membership probes before the first miss."""
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.arange(len(keys))
    for level in range(1, len(_LEVEL_COUNT_ESTIMATES)):
        word_idx, masks = _hash_positions(keys[active_idx], level, len(bitset))
        active_idx = active_idx[bitset[word_idx] & masks == masks]
        if not len(active_idx):
            break
        levels[active_idx] = level
    return levels


def _hash_positions(
    keys: np.ndarray, level: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's word index (from the high 32 hash bits) and bitmask (from the low 32)."""
    hashes = mix64(keys, level)
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * _BITS_SET, 6):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return scale_hashes(hashes, num_words), masks

"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) for strings or lists.

Only diagonals reachable by an alignment within the distance limit are computed. Each column's
deltas along that band are stored as bit vectors, so a column takes only a few integer operations.
"""

from collections.abc import Hashable, Sequence

# Start with a narrow band and widen it as needed, so near-duplicates are confirmed cheaply.
_FIRST_LIMIT, _GROWTH = 256, 4


def within_edit_distance(
    first: Sequence[Hashable], second: Sequence[Hashable], limit: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``limit``."""
    shorter, longer = sorted((first, second), key=len)
    prefix_len = _common_prefix_length(shorter, longer)
    shorter = shorter[prefix_len:][::-1]
    longer = longer[prefix_len:][::-1]
    suffix_len = _common_prefix_length(shorter, longer)
    shorter = shorter[suffix_len:]
    longer = longer[suffix_len:]
    band_limit = _FIRST_LIMIT
    while not _within_banded_distance(shorter, longer, min(band_limit, limit)):
        if band_limit >= limit:
            return False
        band_limit *= _GROWTH
    return True


def _common_prefix_length(shorter: Sequence, longer: Sequence) -> int:
    low, high = 0, len(shorter)
    while low < high:
        mid = (low + high + 1) // 2
        if shorter[low:mid] == longer[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


def _within_banded_distance(columns: Sequence, rows: Sequence, limit: int) -> bool:
    distance = len(rows) - len(columns)
    if distance > limit:
        return False
    # In column j, bit t represents row j - upper_width + t. The distance is tracked along the
    # diagonal ending in the last cell, where it is non-decreasing. As in the literature, vp/vn and
    # hp/hn mark positive/negative vertical and horizontal deltas, and d0 zero diagonal deltas.
    upper_width = (limit - distance) // 2
    lower_width = distance + upper_width
    band_mask = (1 << upper_width + lower_width + 1) - 1
    diagonal_bit = 1 << lower_width
    vn = (1 << upper_width) - 1
    vp = band_mask ^ vn
    # Maps each symbol to a start row and a bitmask of its occurrences from that row onwards.
    occurrences: dict[Hashable, tuple[int, int]] = {}
    for column in range(-lower_width, len(columns)):
        top = column - upper_width
        bottom = column + lower_width
        if bottom < len(rows):
            start, mask = occurrences.get(rows[bottom], (bottom, 0))
            if start < top:
                start, mask = top, mask >> top - start
            occurrences[rows[bottom]] = (
                (start, mask | 1 << bottom - start) if mask else (bottom, 1)
            )
        if column < 0:
            continue
        start, mask = occurrences.get(columns[column], (top, 0))
        match_mask = mask << start - top if start >= top else mask >> top - start
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & diagonal_bit:
            distance += 1
            if distance > limit:
                return False
        hp, hn = vn | band_mask ^ (d0 | vp), d0 & vp
        d0 >>= 1
        vp, vn = hn | band_mask ^ (d0 | hp), d0 & hp
    return True

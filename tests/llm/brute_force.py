"""Brute-force reference implementations for verifying operators."""

from collections.abc import Hashable, Iterable, Sequence


def edit_distance(first: Sequence, second: Sequence) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming table."""
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component, including itself."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components

"""Brute-force reference for node degrees and connected components, using union-find."""

from collections import Counter
from collections.abc import Iterable, Sequence


def classes(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return sorted (ID, degree, smallest ID in the connected component) tuples."""
    parent = {node: node for node in ids}
    degrees = Counter()

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        degrees.update((a, b))
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return sorted((node, degrees[node], find_root(node)) for node in ids)

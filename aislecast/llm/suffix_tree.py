"""Longest common extension queries on a single sequence, using a suffix tree.

The tree is built with Ukkonen's algorithm ("On-line construction of suffix trees", 1995). The longest common prefix
length of two suffixes is the string depth of their leaves' lowest common ancestor. This reduces to a range minimum
query on the Euler tour, which a sparse table answers in constant time (Bender and Farach-Colton, "The LCA problem
revisited", 2000).
"""

import numpy as np

_END_SYMBOL = -1


class SuffixTree:
    """A suffix tree over non-negative integers, including the empty suffix. ``ranks`` gives the suffix sort order."""

    def __init__(self, symbols: list[int]):
        tour, leaf_positions = _euler_tour(
            *_build_tree([*symbols, _END_SYMBOL]), len(symbols) + 1
        )
        self._visits = np.array(leaf_positions)
        self._minima = _sparse_table(np.array(tour, np.int32))
        # The tour visits leaves in lexicographic order, so their positions serve as sort keys for the suffixes.
        self.ranks = leaf_positions

    def common_lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at each pair of distinct positions."""
        first_pos = self._visits[first]
        second_pos = self._visits[second]
        start = np.minimum(first_pos, second_pos)
        end = np.maximum(first_pos, second_pos) + 1
        level = np.frexp(end - start)[1] - 1
        return np.minimum(
            self._minima[level, start], self._minima[level, end - (1 << level)]
        )


def _build_tree(symbols: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Build the suffix tree and return each internal node's children, keyed by first symbol, and string depth.

    Node 0 is the root and ``~i`` is the leaf for suffix i. The active point represents ``symbols[suffix:end]``, the
    longest suffix without a leaf yet, and is at or below ``node``. An internal node's path label is the
    ``depths[node]`` symbols starting at ``label_starts[node]``.
    """
    children = [{}]
    depths = [0]
    label_starts = [0]
    suffix_links = [0]
    node = suffix = 0
    for end, symbol in enumerate(symbols):
        unlinked_node = 0
        while suffix <= end:
            edges = children[node]
            first_symbol = symbols[suffix + depths[node]]
            child, parent = edges.get(first_symbol), node
            if child is None:
                edges[first_symbol] = ~suffix
            else:
                match_len = end - suffix
                if child > 0 and depths[child] <= match_len:
                    node = child
                    continue
                next_symbol = symbols[
                    (label_starts[child] if child > 0 else ~child) + match_len
                ]
                if next_symbol == symbol:
                    if unlinked_node:
                        suffix_links[unlinked_node] = node
                    break
                parent = edges[first_symbol] = len(children)
                children.append({next_symbol: child, symbol: ~suffix})
                depths.append(match_len)
                label_starts.append(suffix)
                suffix_links.append(0)
            if unlinked_node:
                suffix_links[unlinked_node] = parent
            unlinked_node = 0 if child is None else parent
            node = suffix_links[node]
            suffix += 1
    return children, depths


def _euler_tour(
    children: list[dict[int, int]], depths: list[int], num_leaves: int
) -> tuple[list[int], list[int]]:
    """Return the Euler tour, as the parent's depth after visiting each child, and each leaf's position in it."""
    tour = []
    leaf_positions = [0] * num_leaves
    stack = []
    edges = children[0]
    depth = 0
    remaining = iter(sorted(children[0]))
    while True:
        for symbol in remaining:
            child = edges[symbol]
            if child > 0:
                stack.append((edges, depth, remaining))
                edges, depth = children[child], depths[child]
                remaining = iter(sorted(edges))
                break
            leaf_positions[~child] = len(tour)
            tour.append(depth)
        else:
            if not stack:
                return tour, leaf_positions
            edges, depth, remaining = stack.pop()
            tour.append(depth)


def _sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table: ``table[k, i]`` is ``min(values[i : i + 2**k])``, set only for in-bounds ranges."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        values = np.minimum(
            values[:-half], values[half:], out=table[level, : len(values) - half]
        )
    return table

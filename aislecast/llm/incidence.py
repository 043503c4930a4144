"""Per-task kernels for the Jaccard join: convert texts to sparse matrix rows and multiply blocks of those rows."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from aislecast.llm.arrays import (
    ranges,
    run_starts,
    unpack_binary,
    window_hashes,
    word_hashes,
)

_LENGTH_BITS = 6
# Use dense multiplication for columns that contribute to at least 1 / _DENSE_CUTOFF_DIVISOR of the output cells.
_DENSE_CUTOFF_DIVISOR = 256
_CHUNK_CELLS = 2**20


class _SparseMatrix(NamedTuple):
    """A binary matrix with ``height`` rows in coordinate (COO) format, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    height: int


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return sorted fingerprints of the distinct ``width``-word shingles. A shorter text forms a single shingle.

    The high bits of a fingerprint encode the shingle's length and the low 58 bits come from its hash. Longer
    shingles, which tend to be rarer, sort first.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    lengths = np.convolve(
        np.fromiter(map(len, words), float, len(words)), np.ones(width), "valid"
    )
    inverted_lengths = np.maximum(2**_LENGTH_BITS - 1 - lengths, 0).astype(np.uint64)
    hashes = window_hashes(word_hashes(words), width)
    fingerprints = np.sort(
        inverted_lengths << np.uint64(64 - _LENGTH_BITS)
        | hashes >> np.uint64(_LENGTH_BITS)
    )
    return fingerprints[run_starts(fingerprints)]


def overlap_counts(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of every (left, right) pair of sets by multiplying their incidence matrices."""
    columns, items = pd.factorize(np.concatenate([*left, *right]))
    side_columns = np.split(columns, [sum(map(len, left))])
    pair_counts = np.bincount(side_columns[0], minlength=len(items)) * np.bincount(
        side_columns[1], minlength=len(items)
    )
    overlaps = np.zeros((len(left), len(right)), np.int32)
    is_dense = pair_counts * _DENSE_CUTOFF_DIVISOR >= overlaps.size
    for add_product, column_mask in (
        (_add_dense_product, is_dense),
        (_add_sparse_product, (pair_counts > 0) & ~is_dense),
    ):
        if column_mask.any():
            add_product(
                overlaps,
                _entries(left, side_columns[0], column_mask),
                _entries(right, side_columns[1], column_mask),
            )
    return overlaps


def compute_tile_links(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Multiply a tile's two blocks (or one block by itself) and aggregate the links to one row per linked set.

    Each row holds the ``node``, the smallest node reachable from it within the tile as ``other``, and ``n_links``,
    the number of documents represented by its neighbours.
    """
    nodes = members["node"].to_numpy()
    doc_counts = members["copies"].to_numpy()
    shingles, offsets = unpack_binary(members["shingles"], np.uint64)
    sets = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    blocks = members["block"].to_numpy()
    low_block = members["low_block"][0].as_py()
    high_block = members["high_block"][0].as_py()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    if len(left) and len(right):
        overlaps = overlap_counts(
            [sets[row] for row in left], [sets[row] for row in right]
        )
        # overlap / union >= t if and only if overlap >= (left size + right size) * t / (1 + t).
        min_ratio = threshold / (1 + threshold)
        for row, overlap in zip(left, overlaps, strict=True):
            adjacency[row, right] = overlap >= -(
                -(sizes[row] + sizes[right])
                * min_ratio.numerator
                // min_ratio.denominator
            )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    n_links = np.einsum("ij,j->i", adjacency, doc_counts)
    linked = np.flatnonzero(n_links)
    roots = _label_from_seeds(linked[np.argsort(nodes[linked])], adjacency)
    return pa.table(
        {
            "node": nodes[linked],
            "other": nodes[roots[linked]],
            "n_links": n_links[linked],
        }
    )


def _entries(
    sets: Sequence[np.ndarray], columns: np.ndarray, column_mask: np.ndarray
) -> _SparseMatrix:
    """Build a sparse matrix from the columns selected by ``column_mask``, reindexed contiguously."""
    rows = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(items) for items in sets]
    )
    entry_mask = column_mask[columns]
    packed_coords = np.sort(
        (np.cumsum(column_mask) - 1)[columns[entry_mask]] << 32 | rows[entry_mask]
    )
    return _SparseMatrix(
        packed_coords.astype(np.int32),
        (packed_coords >> 32).astype(np.int32),
        len(sets),
    )


def _add_dense_product(
    overlaps: np.ndarray, left: _SparseMatrix, right: _SparseMatrix
) -> None:
    def densify(matrix: _SparseMatrix, start: int, stop: int) -> np.ndarray:
        chunk = slice(
            *np.searchsorted(matrix.columns, np.array([start, stop], np.int32))
        )
        dense = np.zeros((stop - start, matrix.height), np.float32)
        dense[matrix.columns[chunk] - start, matrix.rows[chunk]] = 1
        return dense

    num_columns = int(left.columns[-1]) + 1
    chunk_size = max(_CHUNK_CELLS // max(overlaps.shape), 1)
    for start in range(0, num_columns, chunk_size):
        stop = min(start + chunk_size, num_columns)
        np.add(
            overlaps,
            densify(left, start, stop).T @ densify(right, start, stop),
            out=overlaps,
            casting="unsafe",
        )


def _add_sparse_product(
    overlaps: np.ndarray, left: _SparseMatrix, right: _SparseMatrix
) -> None:
    column_counts = np.bincount(right.columns)
    offsets = (np.cumsum(column_counts) - column_counts)[left.columns]
    match_counts = column_counts[left.columns]
    chunk_starts = np.flatnonzero(run_starts(np.cumsum(match_counts) // _CHUNK_CELLS))
    for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
        row_offsets = np.repeat(
            left.rows[chunk] * np.int64(right.height), match_counts[chunk]
        )
        np.add.at(
            overlaps.ravel(),
            row_offsets + right.rows[ranges(offsets[chunk], match_counts[chunk])],
            np.int32(1),
        )


def _label_from_seeds(seeds: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Label each row with the first seed that reaches it by breadth-first search, or -1 if none does."""
    roots = np.full(len(adjacency), -1)
    for seed in seeds:
        frontier = [seed] if roots[seed] < 0 else []
        while len(frontier):
            roots[frontier] = seed
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots

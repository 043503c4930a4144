"""Executor-side tree training on blocks of binned rows: build gradient histograms by node and bin, and update scores.

Nodes are numbered from 1, and the children of node n are 2n and 2n + 1.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aislecast.models.binning import NUM_CODES

# Pack the row count into the bits below this limit and the weight above it, so that one addition accumulates both.
_COUNT_LIMIT = 2**17
# Weight quantization step that fits in the remaining bits, as a fraction of the maximum weight.
_WEIGHT_STEP = 2.0**-18
# This many bin code pairs fill a machine word, so gathering a row from a tile is as cheap as gathering one code.
_PAIRS_PER_TILE = 4

type Scores = dict[int, np.ndarray]
type Branches = Mapping[int, tuple[int, np.ndarray]]


class Block(NamedTuple):
    """A block of rows from one partition. Rows are the last axis of every array except ``tiles``; null folds are NaN.

    The bin codes of two adjacent columns are packed into one integer. ``tiles`` indexes them by (tile, row, slot).
    """

    key: tuple[int, int]
    tiles: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    folds: np.ndarray

    def codes(self, column: int) -> np.ndarray:
        tile, slot = divmod(column // 2, _PAIRS_PER_TILE)
        pairs = self.tiles[tile, :, slot].copy()
        return (pairs & NUM_CODES - 1 if column % 2 else pairs // NUM_CODES).astype(
            np.uint8
        )


class HistogramRequest(NamedTuple):
    """The ``nodes`` and ``columns`` for which a model needs histograms.

    ``branches`` maps each split node to its column and a mask of the bin codes routed to the right child.
    """

    label: int
    holdout_fold: int | None
    seed: int
    columns: Sequence[int] = ()
    branches: Branches | None = None
    nodes: Sequence[int] = ()


class RowGroups(NamedTuple):
    """The aggregation group index of each selected row, and the number of groups."""

    of_row: np.ndarray
    count: int


def to_blocks(partition_id: int, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Split a partition's binned rows into evenly sized blocks."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    block_size = -(-len(table) // (len(table) // (_COUNT_LIMIT - 1) + 1))
    for start in range(0, len(table), block_size):
        chunk = table.slice(start, block_size)
        codes, labels = (
            np.frombuffer(b"".join(chunk[name].to_pylist()), dtype).reshape(
                len(chunk), -1
            )
            for name, dtype in (("codes", np.uint8), ("labels", np.float32))
        )
        weights, folds = (
            chunk[name].to_numpy().astype(np.float32) for name in ("weight", "fold")
        )
        yield Block(
            (partition_id, start), _pack_tiles(codes), labels.T.copy(), weights, folds
        )


def _pack_tiles(codes: np.ndarray) -> np.ndarray:
    """Pack a (row, column) array of bin codes into tiles."""
    padded = np.pad(codes, [(0, 0), (0, -codes.shape[1] % (2 * _PAIRS_PER_TILE))])
    pairs = padded[:, ::2] * np.uint16(NUM_CODES) + padded[:, 1::2]
    return pairs.reshape(len(codes), -1, _PAIRS_PER_TILE).transpose(1, 0, 2).copy()


def moved(
    block: Block,
    scores: Scores,
    trees: Mapping[int, tuple[Branches, Mapping[int, float]]],
) -> Scores:
    """Return updated scores for the models in ``trees``, adding each row's leaf value to its current score."""
    updated_scores, get_codes = {}, cache(block.codes)
    for index, (branches, leaf_values) in trees.items():
        leaves, leaf_indices = _get_leaf_membership(
            get_codes, branches, np.ones(len(block.weights), bool)
        ), np.uint16(0)
        for leaf_index, mask in enumerate(leaves.values()):
            leaf_indices = leaf_indices + mask * np.uint16(leaf_index)
        updated_scores[index] = scores[index] + np.float32(
            [leaf_values[leaf] for leaf in leaves]
        ).take(leaf_indices)
    return updated_scores


def answers(
    block: Block,
    scores: Scores,
    questions: Mapping[int, HistogramRequest],
    round_no: int,
    row_share: float,
    classify: bool,
) -> list[np.ndarray]:
    """Return two arrays per request: its node histograms and the losses before the new tree (empty below the root).

    Root nodes with identical rows are aggregated together, summing their weights once and their gradients in pairs.
    Below the root, a block with at most two distinct weights needs one real-valued sum; see ``_compute_histograms``.
    """
    weight_step = _WEIGHT_STEP * 2.0 ** int(np.frexp(block.weights.max())[1])
    packed_weights = (
        np.rint(block.weights.astype(np.float64) / weight_step) * _COUNT_LIMIT + 1
    )
    bounds = np.unique([packed_weights.min(), packed_weights.max()])
    is_high_weight = packed_weights > bounds[0]
    has_few_weights = (
        np.array_equal(is_high_weight, packed_weights == bounds[-1]) or len(bounds) == 1
    )
    sample_masks = {
        seed: np.random.default_rng([seed % 2**64, round_no, *block.key]).random(
            len(packed_weights), np.float32
        )
        < row_share
        for seed in {request.seed for request in questions.values()}
    }
    has_label = {
        label: ~np.isnan(block.labels[label])
        for label in {request.label for request in questions.values()}
    }
    request_groups: dict[int | tuple, list[int]] = {}
    for index, (label, fold, seed, _, branches, _) in questions.items():
        request_groups.setdefault(
            index if branches else (fold, seed, has_label[label].tobytes()), []
        ).append(index)
    result, get_codes = {}, cache(block.codes)
    for model_indices in request_groups.values():
        first = questions[model_indices[0]]
        is_holdout = has_label[first.label] & (
            block.folds
            == (np.nan if first.holdout_fold is None else first.holdout_fold)
        )
        is_train = has_label[first.label] ^ is_holdout
        leaf_masks = _get_leaf_membership(
            get_codes, first.branches, is_train & sample_masks[first.seed]
        )
        node_rows = [np.flatnonzero(leaf_masks[node]) for node in first.nodes]
        rows = np.concatenate(node_rows)
        nodes = RowGroups(
            np.repeat(np.arange(len(node_rows)), [len(subset) for subset in node_rows]),
            len(node_rows),
        )
        weights = block.weights.take(rows)
        if first.branches and has_few_weights:
            (index,) = model_indices
            terms = weights * _compute_gradients(
                block.labels[first.label].take(rows), scores[index].take(rows), classify
            )
            groups = RowGroups(
                nodes.of_row + nodes.count * is_high_weight.take(rows),
                nodes.count * len(bounds),
            )
            histograms = _compute_histograms(
                block.tiles,
                first.columns,
                rows,
                groups,
                bounds // _COUNT_LIMIT * weight_step,
                terms,
            )
            result[index] = histograms, np.zeros(0)
            continue
        terms = np.zeros((len(model_indices) // 2 + 1, len(rows)), complex)
        channels = _split_complex(terms)
        channels[0][:] = packed_weights.take(rows)
        for channel, index in zip(channels[1:], model_indices, strict=False):
            labels = block.labels[questions[index].label]
            channel[:] = weights * _compute_gradients(
                labels.take(rows), scores[index].take(rows), classify
            )
        columns = np.unique(
            np.concatenate([questions[index].columns for index in model_indices])
        )
        packed_sums, *gradients = _split_complex(
            _sums(block.tiles, columns, rows, nodes, terms)
        )
        quantized_weights = np.floor(packed_sums / _COUNT_LIMIT)
        weights_and_counts = (
            quantized_weights * weight_step,
            packed_sums - quantized_weights * _COUNT_LIMIT,
        )
        subsets = (
            []
            if first.branches
            else [np.flatnonzero(is_train), np.flatnonzero(is_holdout)]
        )
        for gradient, index in zip(gradients, model_indices, strict=False):
            column_indices = np.searchsorted(columns, questions[index].columns)
            losses = _compute_losses(
                block.labels[questions[index].label],
                scores[index],
                block.weights,
                subsets,
                classify,
            )
            result[index] = (
                np.stack([gradient, *weights_and_counts], 2, dtype=np.float32)[
                    column_indices
                ],
                losses,
            )
    return [output for index in questions for output in result[index]]


def _split_complex(channels: np.ndarray) -> list[np.ndarray]:
    """Return real and imaginary views of each channel, so that one complex addition can accumulate two sums."""
    return [
        component for channel in channels for component in (channel.real, channel.imag)
    ]


def _get_leaf_membership(
    get_codes: Callable[[int], np.ndarray], branches: Branches, root: np.ndarray
) -> dict[int, np.ndarray]:
    """Route the rows in the ``root`` mask through the splits and return a boolean row mask per leaf."""
    masks = {1: root}
    for node, (column, right_bins) in branches.items():
        codes = get_codes(column)
        threshold = int(right_bins.argmax())
        right = masks[node] & (
            codes >= threshold
            if right_bins[threshold : codes.max() + 1].all()
            else _isin_codes(codes, right_bins)
        )
        masks[2 * node], masks[2 * node + 1] = masks.pop(node) ^ right, right
    return masks


def _isin_codes(codes: np.ndarray, bin_mask: np.ndarray) -> np.ndarray:
    """Return whether each bin code is set in ``bin_mask``. A bit test is several times faster than an array lookup."""
    bitset = np.packbits(bin_mask, bitorder="little").view("<u4")[0]
    return (bitset >> codes & 1).astype(bool)


def _compute_histograms(
    tiles: np.ndarray,
    columns: np.ndarray,
    rows: np.ndarray,
    groups: RowGroups,
    weights: np.ndarray,
    terms: np.ndarray,
) -> np.ndarray:
    """Return histograms indexed by column, node, statistic (sum of terms, weight, row count) and bin code.

    ``groups`` has one group per distinct weight and node. Each term is shifted by an offset larger than the sum of
    all absolute terms, so dividing a sum by the offset and rounding recovers its row count. Rows in a group have the
    same weight, so the count also gives the total weight.
    """
    terms = terms.astype(np.float64)
    offset = 4 * 2.0 ** int(np.frexp(np.abs(terms).sum())[1])
    sums = _sums(tiles, columns, rows, groups, terms[None] + offset).reshape(
        len(columns), len(weights), -1, NUM_CODES
    )
    counts = np.rint(sums / offset)
    stats = sums - counts * offset, counts * weights[:, None, None], counts
    return np.stack([stat.sum(axis=1) for stat in stats], 2, dtype=np.float32)


def _sums(
    tiles: np.ndarray,
    columns: np.ndarray,
    rows: np.ndarray,
    groups: RowGroups,
    terms: np.ndarray,
) -> np.ndarray:
    """Sum ``terms`` by channel, column, group and bin code, using the marginals of a 2D histogram per column pair."""
    pairs, pair_indices = np.unique(columns // 2, return_inverse=True)
    sums = np.empty((len(pairs), 2, len(terms), groups.count, NUM_CODES), terms.dtype)
    size = groups.count * NUM_CODES**2
    ones = np.ones(NUM_CODES, terms.dtype)
    cells = np.empty(len(rows), np.intp)
    group_offsets = np.repeat(
        (groups.of_row * NUM_CODES**2).astype(np.min_scalar_type(size)), _PAIRS_PER_TILE
    )
    words = tiles.view(np.uint64)[..., 0]
    for tile, tile_pairs in groupby(
        enumerate(pairs.tolist()), lambda entry: entry[1] // _PAIRS_PER_TILE
    ):
        tile_cells = words[tile].take(rows).view(np.uint16) + group_offsets
        for pair_index, pair in tile_pairs:
            cells[:] = tile_cells[pair % _PAIRS_PER_TILE :: _PAIRS_PER_TILE]
            for channel_index, channel in enumerate(terms):
                hist_2d = _sum_by_cell(cells, channel, size).reshape(
                    -1, NUM_CODES, NUM_CODES
                )
                (
                    sums[pair_index, 0, channel_index],
                    sums[pair_index, 1, channel_index],
                ) = (hist_2d @ ones, ones @ hist_2d)
    return sums[pair_indices, columns % 2].swapaxes(0, 1)


def _sum_by_cell(cells: np.ndarray, terms: np.ndarray, size: int) -> np.ndarray:
    """Sum ``terms`` by cell index. ``bincount`` is twice as fast as ``add.at`` but does not support complex values."""
    if terms.dtype != complex:
        return np.bincount(cells, terms, size)
    np.add.at(sums := np.zeros(size, complex), cells, terms)
    return sums


def _compute_gradients(
    labels: np.ndarray, scores: np.ndarray, classify: bool
) -> np.ndarray:
    return 2 * (labels - np.tanh(scores)) if classify else labels - scores


def _compute_losses(
    labels: np.ndarray,
    scores: np.ndarray,
    weights: np.ndarray,
    subsets: Iterable[np.ndarray],
    classify: bool,
) -> np.ndarray:
    """Return the weighted sum of squared or logistic losses and the total weight for each subset of rows."""
    sums = []
    for rows in subsets:
        label = labels.take(rows)
        score = scores.take(rows)
        weight = weights.take(rows)
        if classify:
            margin = 2 * label * score
            losses = 2 * (np.log1p(np.exp(-np.abs(margin))) - np.minimum(margin, 0))
        else:
            losses = (label - score) ** 2
        sums.append(
            [(weight * losses).sum(dtype=np.float64), weight.sum(dtype=np.float64)]
        )
    return np.array(sums)

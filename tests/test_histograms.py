"""Tests that the histograms used to find tree splits match a NumPy reference implementation."""

import numpy as np
import pyarrow as pa
import pytest

from aislecast.models import histograms
from aislecast.models.binning import NUM_CODES
from aislecast.models.histograms import HistogramRequest

ROWS, COLUMNS, LABELS = 3000, 11, 6
RNG = np.random.default_rng(0)
BINNED_FEATURES = RNG.integers(NUM_CODES, size=(ROWS, COLUMNS), dtype=np.uint8)
VALUES = RNG.normal(size=(ROWS, LABELS)).astype(np.float32)
VALUES[::3, -1] = np.nan
WEIGHTS = RNG.choice([1, 1.25], ROWS)
FOLDS = RNG.integers(3, size=ROWS)


def compute_histograms(requests: list[HistogramRequest]) -> list[np.ndarray]:
    packed_columns = {
        "codes": list(map(bytes, BINNED_FEATURES)),
        "labels": list(map(bytes, VALUES)),
    }
    (block,) = histograms.to_blocks(
        0, [pa.record_batch(packed_columns | {"weight": WEIGHTS, "fold": FOLDS})]
    )
    scores = {
        model_id: np.full(ROWS, model_id, np.float32)
        for model_id in range(len(requests))
    }
    return histograms.answers(block, scores, dict(enumerate(requests)), 0, 1.0, False)[
        ::2
    ]


def assert_histograms_match_reference(requests: list[HistogramRequest]) -> None:
    for model_id, (request, actual) in enumerate(
        zip(requests, compute_histograms(requests), strict=True)
    ):
        labels = VALUES[:, request.label]
        node_ids = np.ones(ROWS, int)
        for node, (column, goes_right) in request.branches.items():
            node_ids = np.where(
                node_ids == node,
                2 * node + goes_right[BINNED_FEATURES[:, column]],
                node_ids,
            )
        for i, node in enumerate(request.nodes):
            mask = (
                (node_ids == node) & ~np.isnan(labels) & (FOLDS != request.holdout_fold)
            )
            row_stats = (WEIGHTS * (labels - model_id))[mask], WEIGHTS[mask], None
            expected = [
                [
                    np.bincount(BINNED_FEATURES[mask, feature], stat, NUM_CODES)
                    for stat in row_stats
                ]
                for feature in request.columns
            ]
            np.testing.assert_allclose(actual[:, i], expected, rtol=1e-5, atol=1e-4)


def test_root_nodes_with_same_rows_are_aggregated_in_one_pass(monkeypatch):
    batch_sizes = []

    def record_batch_size(*args, original_sums=histograms._sums):
        batch_sizes.append(len(args[-1]))
        return original_sums(*args)

    monkeypatch.setattr(histograms, "_sums", record_batch_size)
    root_requests = [
        HistogramRequest(label, 1, 0, np.delete(np.arange(COLUMNS), label), {}, [1])
        for label in range(LABELS)
    ]
    assert_histograms_match_reference(
        [*root_requests, root_requests[0]._replace(holdout_fold=2)]
    )
    assert batch_sizes == [3, 1, 1]


@pytest.mark.parametrize("depth", [1, 7, 9])
def test_nodes_are_aggregated_separately_at_any_depth(depth):
    splits = np.arange(NUM_CODES) > 15, np.arange(NUM_CODES) % 2 == 1
    branches = {
        node: (node.bit_length(), splits[node % 2]) for node in range(1, 2**depth)
    }
    nodes = range(2**depth, 2 ** (depth + 1), 2)
    assert_histograms_match_reference(
        [
            HistogramRequest(label, None, 0, np.array([0, 3, 8, 10]), branches, nodes)
            for label in (0, LABELS - 1)
        ]
    )


@pytest.mark.parametrize(
    ("weights", "kind"), [([2.0], float), ([1, 1.25], float), ([1, 1.25, 3], complex)]
)
def test_non_root_nodes_use_one_float_sum_for_up_to_two_distinct_weights(
    monkeypatch, weights, kind
):
    dtypes = []

    def record_dtype(*args, original_sums=histograms._sums):
        dtypes.append(args[-1].dtype)
        return original_sums(*args)

    monkeypatch.setattr(histograms, "_sums", record_dtype)
    monkeypatch.setitem(globals(), "WEIGHTS", np.resize(weights, ROWS))
    branches = {
        1: (0, np.arange(NUM_CODES) > 15),
        2: (1, np.arange(NUM_CODES) > 7),
        3: (2, np.zeros(NUM_CODES, bool)),
    }
    assert_histograms_match_reference(
        [
            HistogramRequest(0, 1, 0, np.arange(COLUMNS), branches, nodes)
            for nodes in ([4, 6], [7])
        ]
    )
    assert dtypes == [kind, kind]

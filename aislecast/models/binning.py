"""Bin model inputs into columns of small integer codes, and enumerate their candidate splits.

As in Spark ML, a feature has at most 32 bins, whose thresholds are quantiles of a sample. Every row is then encoded.
Features with few bins are bundled into a shared column, as are mutually exclusive indicators.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.models.blocks import as_matrix, get_key_columns

NUM_CODES = 32
# Trees require finite values. Missing values map to a sentinel below all others, so that a split can isolate them.
LARGEST, MISSING = 1e38, -2e38
_THRESHOLD_SAMPLE_ROWS = 10_000


class Values(NamedTuple):
    """A batch's finite ``features``, shaped (feature, row), and the coordinates of its nonzero one-hot entries."""

    features: np.ndarray
    rows: np.ndarray
    ones: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch) -> "Values":
        features = np.nan_to_num(
            as_matrix(batch["features"]).clip(-LARGEST, LARGEST), nan=MISSING
        ).T.copy()
        if "categories" not in batch.schema.names:
            return Values(features, np.zeros(0, int), np.zeros(0, int))
        one_hot_indices = batch["categories"].flatten()
        row_indices = pc.list_parent_indices(batch["categories"]).filter(
            one_hot_indices.is_valid()
        )
        return Values(
            features, row_indices.to_numpy(), one_hot_indices.drop_null().to_numpy()
        )

    def input(self, input_idx: int) -> np.ndarray:
        """Return the values of one input. Indices past the last feature refer to one-hot indicators."""
        num_features, num_rows = self.features.shape
        if input_idx < num_features:
            return self.features[input_idx]
        return np.bincount(
            self.rows[self.ones == input_idx - num_features], minlength=num_rows
        ).astype(np.float32)


class Splits(NamedTuple):
    """Candidate splits by (column, split): input index (-1 for padding), threshold, and mask of the codes above it."""

    positions: np.ndarray
    thresholds: np.ndarray
    above: np.ndarray


@dataclass(frozen=True)
class Bins:
    """Encoded column layout: mixed-radix bundles of binned ``features``, then bundles of exclusive ``indicators``."""

    width: int
    thresholds: dict[int, np.ndarray]
    features: list[list[int]]
    indicators: list[tuple[int, ...]]

    @staticmethod
    def of(df: DataFrame, num_features: int, feature_indices: Iterable[int]) -> "Bins":
        """Compute bins for the selected features and all indicators, independent of partitioning and row order."""
        key_hash = F.xxhash64(*get_key_columns(df)).alias("key")
        hash_cutoff = (
            df.select(key_hash)
            .orderBy("key")
            .limit(_THRESHOLD_SAMPLE_ROWS)
            .agg(F.max("key"))
            .first()[0]
        )
        sampled_rows = df.select(key_hash, "features").filter(
            F.col("key") <= hash_cutoff
        )
        sampled_rows = sampled_rows.orderBy("key", F.xxhash64("features")).limit(
            _THRESHOLD_SAMPLE_ROWS
        )
        sample = np.hstack(
            [Values.of(batch).features for batch in sampled_rows.toArrow().to_batches()]
        )
        thresholds = {
            idx: _compute_thresholds(sample[idx]) for idx in sorted(feature_indices)
        }
        bundles: list[list[int]] = [[]]
        for feature_idx in (
            idx for idx, cut_points in thresholds.items() if len(cut_points)
        ):
            eligible_bundles = (
                members
                for members in bundles
                if prod(len(thresholds[idx]) + 1 for idx in [*members, feature_idx])
                <= NUM_CODES
            )
            if (bundle := next(eligible_bundles, None)) is None:
                bundles.append(bundle := [])
            bundle.append(feature_idx)
        return Bins(num_features, thresholds, bundles, _find_exclusive_indicators(df))

    @property
    def columns(self) -> int:
        return len(self.features) + len(self.indicators)

    def encode(self, values: Values) -> np.ndarray:
        """Encode a batch as a matrix of bin codes, shaped (column, row)."""
        codes = np.zeros((self.columns, values.features.shape[1]), np.uint8)
        for column_codes, feature_indices in zip(codes, self.features, strict=False):
            for idx in feature_indices:
                column_codes *= len(self.thresholds[idx]) + 1
                column_codes += (
                    values.features[idx] > self.thresholds[idx][:, None]
                ).sum(axis=0, dtype=np.uint8)
        for column_codes, one_hot_indices in zip(
            codes[len(self.features) :], self.indicators, strict=True
        ):
            in_bundle = np.isin(values.ones, one_hot_indices)
            column_codes[values.rows[in_bundle]] = (
                np.searchsorted(one_hot_indices, values.ones[in_bundle]) + 1
            )
        return codes

    def splits(self) -> Splits:
        shape = self.columns, NUM_CODES - 1
        splits = Splits(
            np.full(shape, -1),
            np.zeros(shape, np.float32),
            np.zeros((*shape, NUM_CODES), bool),
        )
        for column in range(self.columns):
            for idx, split in enumerate(self._splits_of(column)):
                (
                    splits.positions[column, idx],
                    splits.thresholds[column, idx],
                    splits.above[column, idx],
                ) = split
        return splits

    def _splits_of(self, column: int) -> Iterator[tuple[int, float, np.ndarray]]:
        codes = np.arange(NUM_CODES)
        if column >= len(self.features):
            for code, one_hot_idx in enumerate(
                self.indicators[column - len(self.features)], start=1
            ):
                yield self.width + one_hot_idx, 0.5, codes == code
            return
        for feature_idx in reversed(self.features[column]):
            codes, bin_indices = np.divmod(codes, len(self.thresholds[feature_idx]) + 1)
            for threshold_idx, threshold in enumerate(self.thresholds[feature_idx]):
                yield feature_idx, threshold, bin_indices > threshold_idx


def _compute_thresholds(sample: np.ndarray) -> np.ndarray:
    """Return thresholds at midpoints between adjacent values. Each bin takes an equal share of the remaining rows."""
    values, counts = np.unique(sample.astype(np.float64), return_counts=True)
    midpoints = ((values[:-1] + values[1:]) / 2).astype(np.float32)
    if len(values) <= NUM_CODES:
        return midpoints
    cum_counts, cut_indices = counts.cumsum()[:-1], []
    while len(cut_indices) < NUM_CODES - 1 and (
        start := cut_indices[-1] + 1 if cut_indices else 0
    ) < len(cum_counts):
        num_binned = cum_counts[start - 1] if cut_indices else 0
        cut_indices.append(
            start
            + np.abs(
                cum_counts[start:]
                - num_binned
                - (len(sample) - num_binned) / (NUM_CODES - len(cut_indices))
            ).argmin()
        )
    return midpoints[cut_indices]


def _find_exclusive_indicators(df: DataFrame) -> list[tuple[int, ...]]:
    """Bundle mutually exclusive one-hot indices: those that only ever occur at the same position in ``categories``."""
    if "categories" not in df.columns:
        return []
    indicators = df.select(F.posexplode("categories").alias("place", "one")).dropna()
    groups: dict[tuple[str, int], list[int]] = {}
    for one_hot_idx, min_pos, max_pos in sorted(
        indicators.groupBy("one").agg(F.min("place"), F.max("place")).collect()
    ):
        groups.setdefault(
            ("place", min_pos) if min_pos == max_pos else ("alone", one_hot_idx), []
        ).append(one_hot_idx)
    return [
        bundle
        for members in groups.values()
        for bundle in batched(members, NUM_CODES - 1)
    ]

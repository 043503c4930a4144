"""Synthetic rows ("ballast") that let Spark ML warm-start a gradient-boosted model.

Spark ML cannot resume training from an existing model, but it can fit that model's residuals. However, the first
tree is added at full weight instead of being scaled by the learning rate. The synthetic rows neutralize that tree.
There is one group of rows per tree level, with labels so large that every level must split off one group. All real
rows therefore reach a single leaf, making the first tree a constant that can be dropped. It fits the synthetic rows
exactly, so all later trees ignore them and are ordinary boosting iterations on the real rows.
"""

from dataclasses import dataclass
from math import ceil, floor, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each group's fraction of the total weight: too small to affect a leaf value, but large enough to survive rounding.
_WEIGHT_FRACTION = 1e-6
# At that weight, a label this many times the largest real label yields a higher gain than any split of the real rows.
_MIN_LABEL = 1e4
# With this ratio between labels, splitting off only the top group yields a higher gain than splitting off several.
_LABEL_RATIO = 4
# Probability that a node's feature subset contains none of the group id columns.
_MISS_PROBABILITY = 1e-15


@dataclass(frozen=True)
class Ballast:
    """Synthetic rows for the given tree parameters. The ``ballast`` column holds the group id, or 0 for real rows."""

    depth: int
    min_leaf_rows: int
    row_share: float
    feature_share: float

    def add_to(
        self, df: DataFrame, num_features: int, total_weight: float
    ) -> DataFrame:
        """Append the synthetic groups, each large enough to meet the minimum leaf size after row subsampling."""
        rows_per_group = ceil((1.5 * self.min_leaf_rows + 20) / self.row_share)
        synthetic_rows = df.sparkSession.range(
            self.depth * rows_per_group, numPartitions=1
        ).select(
            (F.col("id") % self.depth + 1).cast("int").alias("ballast"),
            F.array_repeat(F.lit(0).cast("float"), num_features).alias("features"),
            F.lit(_WEIGHT_FRACTION * total_weight / rows_per_group).alias("weight"),
        )
        return df.unionByName(synthetic_rows, allowMissingColumns=True)

    def marks(self, num_features: int) -> int:
        """Return how many copies of the group id to append so that every node's feature subset includes one."""
        max_copies = floor(num_features / self.feature_share - num_features + 1e-9) + 1
        return (
            max_copies
            if self.feature_share == 1
            else min(max_copies, ceil(log(_MISS_PROBABILITY, 1 - self.feature_share)))
        )

    def label(self, residual: Column, max_label: float) -> Column:
        """Return the residual for real rows, or the group's label, scaled to the largest real label ``max_label``."""
        group_id = F.col("ballast")
        return F.when(group_id == 0, residual).otherwise(
            _MIN_LABEL * (max_label + 1) * F.pow(_LABEL_RATIO, group_id - 1)
        )

    def declare(self, df: DataFrame, num_features: int) -> DataFrame:
        """Mark the group id features in ``inputs`` as categorical, since sampled thresholds could miss so few rows."""
        num_attrs = num_features + self.marks(num_features)
        nominal_attrs = [
            {"idx": idx, "num_vals": self.depth + 1}
            for idx in range(num_features, num_attrs)
        ]
        return df.withMetadata(
            "inputs",
            {"ml_attr": {"attrs": {"nominal": nominal_attrs}, "num_attrs": num_attrs}},
        )

"""Gradient-boosted trees for multiple targets that share one training set.

Early stopping on a holdout fold selects each model's number of rounds, in one of two ways:

- Without ``patience``, a single fit stops at the first round that does not improve the holdout loss. Following
  Spark ML, the first tree has weight 1 and later trees are scaled by the learning rate.
- With ``patience``, the model starts from the label mean and trains incrementally until that many rounds pass without
  improvement. No tree is retrained; see ``ballast``. This takes more rounds but produces a better model.

Small workloads use Spark ML. Models are fitted concurrently, and each caches its own binned rows. Concurrency is
limited by ``spark.aislecast.parallelFits`` (default 16) and by executor memory.

Spark ML runs one job per level, tree and model, regardless of data size. When rows times models reaches 500,000, or
there are more than 32 models, they are instead trained jointly, sharing jobs and data; see ``joint``. Both paths use
the same losses, split criteria and stopping rules, but their bin thresholds and random samples differ.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aislecast.functions.windows import array
from aislecast.models import cache_room, joint
from aislecast.models.ballast import Ballast
from aislecast.models.binning import LARGEST, MISSING, Bins, Splits, Values
from aislecast.models.blocks import repartition_deterministically, with_prediction
from aislecast.models.histograms import HistogramRequest
from aislecast.session import run_concurrently
from aislecast.sources.files import materialize, temporary_checkpoint

# Train jointly once the row count times the model count reaches this threshold.
_JOINT_FROM = 500_000
# Above this many models, always train jointly, since the overhead of launching separate jobs would dominate.
_MAX_SEPARATE_MODELS = 32
# A task's result size grows with the number of models that share it. A group exceeds the default size only if the
# job's tasks return at most this many histograms in total (one per column and node, 384 bytes each).
_MODELS_PER_GROUP, _SUMS_PER_JOB = 16, 250_000
# Executors are idle while the driver merges histograms and selects splits. At this many histograms or more, use at
# least two model groups so that their jobs interleave.
_SUMS_FOR_TURNS = 100_000
# Minimum relative decrease in holdout loss that counts as an improvement.
_MIN_GAIN = 1e-9
# Minimum trees per incremental fit. Starting a fit costs about as much as training this many trees.
_LEAST_INSTALMENT = 8
# Cumulative learning rate at which 5% of the signal remains unfitted.
_FIRST_GUESS = 3
# Each model adds a few levels to the scoring plan, and query analysis slows sharply as the plan gets deeper.
_MODELS_PER_BRANCH = 4
# Every task carries the lineage of the residuals, which grows with each tree until the next checkpoint.
_TREES_PER_CHECKPOINT = 4
# Per row, a fit caches one integer per input, plus objects for the label, weight, sample count and residuals.
_BYTES_PER_INPUT, _BYTES_PER_ROW = 4, 160
# Each tree level launches two tasks per partition, and that overhead dominates on small partitions. Beyond a few
# partitions, add only as many as are needed to keep each cached partition within this size.
_FEW_PARTITIONS = 8
_BYTES_PER_PARTITION = 100_000_000


@dataclass(frozen=True)
class Settings:
    """Boosting hyperparameters.

    Trees grow level-wise, so ``leaves`` is rounded up to a power of two. ``row_share`` is the fraction of rows sampled
    per tree, and ``feature_share`` the fraction of features considered per node. ``classify`` predicts the
    probability of a binary label and cannot be combined with ``patience``.
    """

    learning_rate: float = 0.1
    max_rounds: int = 500
    leaves: int = 16
    patience: int | None = None
    min_leaf_rows: int = 20
    row_share: float = 0.8
    feature_share: float = 0.8
    classify: bool = False

    def __post_init__(self):
        if not 2 <= self.leaves <= 1024 or self.max_rounds < 1:
            raise ValueError(
                "a model needs at least one round, and a tree 2 to 1,024 leaves"
            )
        if self.patience is not None and (self.classify or self.patience < 1):
            raise ValueError(
                "a patience must be positive, and only a regression can have one"
            )

    @property
    def depth(self) -> int:
        return (self.leaves - 1).bit_length()

    @property
    def ballast(self) -> Ballast | None:
        return (
            Ballast(self.depth, self.min_leaf_rows, self.row_share, self.feature_share)
            if self.patience
            else None
        )

    def estimator(self, seed: int, trees: int) -> GBTRegressor | GBTClassifier:
        return (GBTClassifier if self.classify else GBTRegressor)(
            featuresCol="inputs",
            weightCol="weight",
            maxIter=trees,
            # Spark's gradient of the squared error is twice the residual.
            stepSize=self.learning_rate / (1 if self.classify else 2),
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            validationTol=_MIN_GAIN,
            checkpointInterval=_TREES_PER_CHECKPOINT,
            seed=seed,
        )


@dataclass(frozen=True)
class Target:
    """Training spec for one model: its index in ``labels``, its feature indices and its holdout fold.

    Setting ``rounds`` trains for exactly that many rounds and disables early stopping.
    """

    label: int
    features: Sequence[int] | None = None
    holdout_fold: int | None = 1
    seed: int = 0
    rounds: int | None = None


@dataclass(frozen=True)
class Inputs:
    """Input vector layout: the selected ``positions`` of ``features``, one-hot categories, then ballast markers."""

    positions: Sequence[int]
    categories: int = 0
    marks: int = 0

    @property
    def width(self) -> int:
        return len(self.positions) + self.categories

    def vector(self) -> Column:
        """Build the input vector column. Expects ``features`` as returned by ``prepare_features``."""
        indices = array(
            str(position + 1) for position in [*self.positions, *[-1] * self.marks]
        )
        values_sql = f"transform({indices}, place -> features[place])"
        if not self.categories:
            return array_to_vector(F.expr(values_sql))
        one_hot = f"transform(sequence(0, {self.categories - 1}), one -> float(array_contains(categories, one) <=> true))"
        markers = f"array_repeat(features[0], {self.marks})"
        return array_to_vector(
            F.expr(
                f"concat(slice({values_sql}, 1, {len(self.positions)}), {one_hot}, {markers})"
            )
        )


def prepare_features(rows: DataFrame, marker_sql: str = "0") -> DataFrame:
    """Fill missing ``features``, clip the rest to a finite range and prepend the row's ballast marker."""
    finite_sql = f"if(x IS NULL OR isnan(x), {MISSING}, greatest(least(x, {LARGEST}), -{LARGEST}))"
    return rows.withColumn(
        "features",
        F.expr(
            f"array(float({marker_sql})) || transform(features, x -> float({finite_sql}))"
        ),
    )


@dataclass(frozen=True)
class Model:
    """A fitted model that predicts ``base`` plus the output of ``trees`` (None if there were no training rows).

    With ``patience``, ``trees`` is truncated at the best round, while ``holdout_losses`` and ``grown`` extend to the
    last round. The labels in ``training`` have ``base`` subtracted.
    """

    inputs: Inputs
    trees: GBTRegressionModel | GBTClassificationModel | None = None
    base: float = 0.0
    holdout_losses: Sequence[float] = ()
    grown: GBTRegressionModel | None = None
    training: DataFrame | None = None

    @property
    def rounds(self) -> int:
        return self.trees.getNumTrees if self.trees else 0

    @property
    def holdout_loss(self) -> float | None:
        """The best weighted holdout MSE of a model trained with ``patience``."""
        return min(self.holdout_losses, default=None)

    def training_losses(self, *, beyond_best: bool = False) -> list[float]:
        """Return a regressor's weighted training MSE per round, including discarded rounds if ``beyond_best``."""
        trees = self.grown if beyond_best else self.trees
        return (
            list(trees.evaluateEachIteration(self.training, "squared")) if trees else []
        )

    def ranking(self, names: Sequence[str]) -> list[tuple[str, float]]:
        """Return (feature name, normalized importance) pairs, sorted by descending importance and then by name.

        Each round's reduction in squared error is attributed to features in proportion to their split gains.
        """
        gains = self._removed(len(names))
        importances = zip(names, (gains / (gains.sum() or 1)).tolist(), strict=True)
        return sorted(importances, key=lambda entry: (-entry[1], entry[0]))

    def _removed(self, width: int) -> np.ndarray:
        gains = np.zeros(width)
        positions = list(self.inputs.positions)
        if self.trees:
            variance = "sum(weight * label * label) / sum(weight) - pow(sum(weight * label) / sum(weight), 2)"
            loss_reductions = -np.diff(
                [self.training.selectExpr(variance).first()[0], *self.training_losses()]
            )
            tree_importances = [
                tree.featureImportances.toArray()[: len(positions)]
                for tree in self.trees.trees
            ]
            gains[positions] = loss_reductions.clip(0) @ tree_importances
        return gains

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        if self.trees is None:
            return rows.withColumn(output_col, F.lit(self.base))
        is_classifier = isinstance(self.trees, GBTClassificationModel)
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction") + self.base
        )
        scored_df = self.trees.transform(
            rows.withColumn("inputs", self.inputs.vector())
        )
        return scored_df.select(*rows.columns, prediction.alias(output_col))


@dataclass(frozen=True)
class JointModel(Model):
    """A jointly trained model. Its trees are stored as arrays, along with their training losses."""

    trees: joint.Trees | None = None

    @property
    def rounds(self) -> int:
        return len(self.trees.leaves)

    def training_losses(self, *, beyond_best: bool = False) -> list[float]:
        return self.trees.losses[1 : None if beyond_best else 1 + self.rounds].tolist()

    def _removed(self, width: int) -> np.ndarray:
        return self.trees.removed(width)

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        scored_df = _score_models(rows, [self], marked=True)
        return scored_df.select(*rows.columns, F.col("prediction")[0].alias(output_col))


def _score_models(
    rows: DataFrame, models: Sequence[JointModel], *, marked: bool = False
) -> DataFrame:
    """Score all models in one pass, replacing the input columns with a ``prediction`` array.

    Set ``marked`` for rows from ``prepare_features``: the ballast marker is skipped and the input columns are kept.
    """
    model_params = [(model.base, model.trees) for model in models]

    def predict_batch(batch: pa.RecordBatch) -> np.ndarray:
        values = Values.of(batch)
        values = values._replace(features=values.features[int(marked) :])
        return np.column_stack(
            [base + trees.predict(values) for base, trees in model_params]
        )

    return with_prediction(
        rows, [] if marked else ["features", "categories"], predict_batch
    )


@dataclass(frozen=True)
class Ensemble:
    """The models from one training run, in target order."""

    models: list[Model]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Replace the input columns with ``prediction``, an array with one value per model.

        Models are scored in small batches whose predictions are materialized and joined back on row ID. This bounds
        the query plan depth regardless of the model count and avoids shuffling the features. Jointly trained models
        are all scored in a single pass.
        """
        if all(isinstance(model, JointModel) for model in self.models):
            return materialize(_score_models(rows, self.models))
        indexed_df = materialize(
            prepare_features(rows).withColumn("_row", F.monotonically_increasing_id())
        )

        def score_batch(start: int) -> DataFrame:
            scored_df, output_cols = indexed_df, []
            for model in self.models[start : start + _MODELS_PER_BRANCH]:
                output_cols.append(f"_value_{len(output_cols)}")
                scored_df = model.predict(scored_df, output_cols[-1])
            struct_sql = (
                f"struct({start} AS first, {array(output_cols)} AS values) AS part"
            )
            return materialize(scored_df.selectExpr("_row", struct_sql))

        batch_dfs = run_concurrently(
            rows.sparkSession,
            score_batch,
            range(0, len(self.models), _MODELS_PER_BRANCH),
        )
        ordered_predictions = F.expr(
            "flatten(sort_array(collect_list(part)).values) AS prediction"
        )
        predictions_df = (
            reduce(DataFrame.union, batch_dfs).groupBy("_row").agg(ordered_predictions)
        )
        return (
            indexed_df.drop("features", "categories")
            .join(predictions_df, "_row")
            .drop("_row")
        )


type Stage = Callable[[int, Callable[[], Model]], Model]


def fit(
    rows: DataFrame,
    targets: Sequence[Target],
    settings: Settings,
    stage: Stage | None = None,
) -> Ensemble:
    """Train one model per target on a materialized table of ``features``, ``labels``, ``weight`` and ``fold``.

    ``features`` and ``labels`` are fixed-length arrays. An optional ``categories`` array holds the active indices
    of a one-hot vector appended to the features. Rows with a null label are excluded from that label's models. A
    model with no training rows predicts 0, and one with no holdout rows trains for the maximum number of rounds.

    ``stage`` receives each target's index and a function that trains its model, and may return a cached model instead.
    In joint training, it is called first to detect cache misses, and again as each missing model finishes.
    """
    spark = rows.sparkSession
    examples = _Examples.of(rows, targets, settings)
    trained = (
        _train_jointly(rows, examples, targets, stage or (lambda _, train: train()))
        if examples.in_step
        else {}
    )

    def train(target: Target) -> Model:
        with cache_room.reserved(spark, examples.cached_bytes):
            return examples.learn(target)

    def get_or_train_model(index: int) -> Model:
        target = targets[index]
        model = trained.get(index) or (
            stage(index, lambda: train(target)) if stage else train(target)
        )
        return replace(
            model,
            training=examples.real(target, model.inputs, model.base).filter(
                "NOT held_out"
            ),
        )

    return Ensemble(
        run_concurrently(
            spark,
            get_or_train_model,
            range(len(targets)),
            _get_max_parallel_fits(spark),
        )
    )


def build_refit_targets(targets: Sequence[Target], ensemble: Ensemble) -> list[Target]:
    """Return copies of the targets with no holdout and with the round counts selected by early stopping."""
    target_models = zip(targets, ensemble.models, strict=True)
    return [
        replace(target, holdout_fold=None, rounds=max(model.rounds, 1))
        for target, model in target_models
    ]


def fit_on_all(
    rows: DataFrame, targets: Sequence[Target], settings: Settings
) -> Ensemble:
    """Select each model's number of rounds by early stopping, then refit on all rows."""
    return fit(
        rows, build_refit_targets(targets, fit(rows, targets, settings)), settings
    )


def find_stopping_point(
    losses: Sequence[float], settings: Settings
) -> tuple[int, int] | None:
    """Return the 1-based (earliest best round, last round) for the holdout losses, or None to continue training."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        if index + 1 == settings.max_rounds or index - best_index == settings.patience:
            return best_index + 1, index + 1
    return None


@dataclass(frozen=True)
class _Examples:
    """The dataset shared by all models in a fit, with ``weight``, ``total`` and ``largest`` per label and fold."""

    rows: DataFrame
    settings: Settings
    width: int
    categories: int
    summary: list[Row]
    cached_bytes: int
    count: int
    in_step: bool

    @staticmethod
    def of(
        rows: DataFrame, targets: Sequence[Target], settings: Settings
    ) -> "_Examples":
        one_hot_size = (
            F.array_max("categories") + 1 if "categories" in rows.columns else F.lit(0)
        )
        size_aggs = (
            F.count("*"),
            F.sum("weight"),
            F.max(F.size("features")),
            F.coalesce(F.max(one_hot_size), F.lit(0)),
        )
        count, total_weight, width, categories = rows.agg(*size_aggs).first()
        labels_df = rows.select(
            "fold", "weight", F.posexplode("labels").alias("label", "value")
        ).dropna(subset="value")
        label_aggs = (
            "sum(weight) AS weight",
            "sum(weight * value) AS total",
            "max(abs(value)) AS largest",
        )
        summary = (
            labels_df.groupBy("label", "fold").agg(*map(F.expr, label_aggs)).collect()
        )
        max_features = max(
            (len(target.features or range(width or 0)) for target in targets), default=0
        )
        cached_bytes = count * (
            _BYTES_PER_ROW + _BYTES_PER_INPUT * (max_features + categories)
        )
        df = rows.withColumn("ballast", F.lit(0))
        is_joint = (
            count * len(targets) >= _JOINT_FROM or len(targets) > _MAX_SEPARATE_MODELS
        )
        if is_joint:
            df = prepare_features(df)
        elif count:
            augmented_df = (
                settings.ballast.add_to(df, width, total_weight)
                if settings.ballast
                else df
            )
            train_cols = {
                "features",
                "categories",
                "labels",
                "weight",
                "fold",
                "ballast",
            }
            max_partitions = max(
                _FEW_PARTITIONS, ceil(cached_bytes / _BYTES_PER_PARTITION)
            )
            shuffled_df = repartition_deterministically(
                augmented_df, count * (width + categories), max_partitions
            )
            df = (
                prepare_features(shuffled_df, "ballast")
                .select(*sorted(train_cols.intersection(shuffled_df.columns)))
                .checkpoint()
            )
        return _Examples(
            df,
            settings,
            width or 0,
            categories,
            sorted(summary),
            cached_bytes,
            count,
            is_joint,
        )

    def training_folds(self, target: Target) -> list[Row]:
        folds = [fold for fold in self.summary if fold.label == target.label]
        return [fold for fold in folds if fold.fold != target.holdout_fold]

    def mean(self, target: Target) -> float:
        """Return the weighted mean training label, rounded so that summation order cannot affect tied splits."""
        folds = self.training_folds(target)
        return float(
            np.float32(
                sum(fold.total for fold in folds) / sum(fold.weight for fold in folds)
            )
        )

    def inputs(self, target: Target) -> Inputs:
        return Inputs(target.features or range(self.width), self.categories)

    def learner(self, target: Target, splits: Splits) -> joint.Learner:
        positions = [
            *self.inputs(target).positions,
            *range(self.width, self.width + self.categories),
        ]
        init_args = (
            (self.mean(target), self.settings.learning_rate)
            if self.settings.patience
            else (0.0, 1.0)
        )
        return joint.Learner(
            HistogramRequest(target.label, target.holdout_fold, target.seed),
            positions,
            splits,
            *init_args,
        )

    def labelled(self, target: Target, inputs: Inputs, base: float = 0.0) -> DataFrame:
        label = F.col("labels")[target.label].cast("double")
        return self.rows.filter(label.isNotNull() | (F.col("ballast") > 0)).select(
            inputs.vector().alias("inputs"),
            (label - base).alias("label"),
            F.coalesce(F.col("fold") == F.lit(target.holdout_fold), F.lit(False)).alias(
                "held_out"
            ),
            "weight",
            "ballast",
        )

    def real(self, target: Target, inputs: Inputs, base: float) -> DataFrame:
        return self.labelled(target, inputs, base).filter("ballast = 0")

    def learn(self, target: Target) -> Model:
        settings = self.settings
        inputs = self.inputs(target)
        train_folds = self.training_folds(target)
        if not train_folds:
            return Model(inputs)
        if len(train_folds) == sum(fold.label == target.label for fold in self.summary):
            target = replace(target, rounds=target.rounds or settings.max_rounds)
        # Spark ML samples rows for tree m with seed + m, so consecutive seeds would share nearly all their samples.
        seed = target.seed * 2 * settings.max_rounds
        if settings.ballast:
            return self._in_instalments(target, inputs, train_folds, seed)
        df = self.labelled(target, inputs)
        estimator = settings.estimator(seed, target.rounds or settings.max_rounds)
        if target.rounds:
            return Model(inputs, _fitted(estimator, df.filter("NOT held_out")))
        return Model(
            inputs, _fitted(estimator.setValidationIndicatorCol("held_out"), df)
        )

    def _in_instalments(
        self, target: Target, inputs: Inputs, folds: list[Row], seed: int
    ) -> Model:
        """Train incrementally from the label mean, each time up to ``patience`` rounds past the current best round.

        The initial estimate of the best round is the number of rounds needed to fit 95% of the signal.
        """
        settings = self.settings
        ballast = self.settings.ballast
        spark = self.rows.sparkSession
        inputs = replace(inputs, marks=ballast.marks(inputs.width))
        mean = self.mean(target)
        residual_bound = 2 * max(fold.largest for fold in folds)
        train_df = ballast.declare(
            self.labelled(target, inputs, mean).filter("NOT held_out"), inputs.width
        )
        trees: list = []

        def add_trees(rounds: int) -> None:
            df, residual = train_df, F.col("label")
            if trees:
                df = _combine_trees(spark, trees, settings).transform(train_df)
                residual = residual - F.col("prediction")
            residuals_df = df.select(
                "inputs",
                "weight",
                ballast.label(residual, residual_bound).alias("label"),
            )
            _, *new_trees = _fitted(
                settings.estimator(seed + len(trees), 1 + rounds), residuals_df
            )._java_obj.trees()
            trees.extend(new_trees)

        if target.rounds:
            add_trees(target.rounds)
            return Model(inputs, _combine_trees(spark, trees, settings), mean)
        holdout_df = self.real(target, inputs, mean).filter("held_out")
        losses = []
        while not (stop := find_stopping_point(losses, settings)):
            best_round = (
                int(np.argmin(losses)) + 1
                if losses
                else round(_FIRST_GUESS / settings.learning_rate)
            )
            remaining_rounds = best_round + settings.patience - len(trees)
            add_trees(
                min(
                    max(remaining_rounds, _LEAST_INSTALMENT),
                    settings.max_rounds - len(trees),
                )
            )
            losses = list(
                _combine_trees(spark, trees, settings).evaluateEachIteration(
                    holdout_df, "squared"
                )
            )
        best_model, full_model = (
            _combine_trees(spark, trees[:rounds], settings) for rounds in stop
        )
        return Model(inputs, best_model, mean, losses[: stop[1]], full_model)


class _StageCacheMiss(Exception):
    """Raised when a stage has no cached model and requests training."""


def _train_jointly(
    rows: DataFrame, examples: _Examples, targets: Sequence[Target], stage: Stage
) -> dict[int, Model]:
    """Return models by index for targets with training rows, passing each to ``stage`` as soon as it is trained."""
    spark = rows.sparkSession
    settings = examples.settings

    def raise_cache_miss() -> Model:
        raise _StageCacheMiss

    def load_cached_model(index: int) -> Model | None:
        try:
            return stage(index, raise_cache_miss)
        except _StageCacheMiss:
            return None

    indices = [
        index for index, target in enumerate(targets) if examples.training_folds(target)
    ]
    models = dict(
        zip(indices, run_concurrently(spark, load_cached_model, indices), strict=True)
    )
    if not (
        missing := {index: targets[index] for index in indices if models[index] is None}
    ):
        return models
    # Compute bins from all targets so that a resumed run produces the same models as an uninterrupted one.
    holdout_folds = {targets[index].holdout_fold for index in indices}
    train_df = (
        rows.filter(~F.col("fold").eqNullSafe(*holdout_folds))
        if len(holdout_folds) == 1
        else rows
    )
    bins = Bins.of(
        train_df,
        examples.width,
        {pos for target in targets for pos in examples.inputs(target).positions},
    )
    splits = bins.splits()

    def train_group(group: Sequence[int]) -> None:
        learners = {index: examples.learner(targets[index], splits) for index in group}
        with closing(
            joint.ScoreCache(
                spark, binned_rdd, {index: learners[index].base for index in group}
            )
        ) as scores:
            for index, rounds in _run_boosting_rounds(
                scores, learners, missing, settings
            ):
                target, learner = targets[index], learners[index]
                trees = learner.trees(rounds, examples.mean(target), settings.classify)
                losses = (
                    learner.holdout_losses
                    if settings.patience and not target.rounds
                    else ()
                )
                model = JointModel(examples.inputs(target), trees, learner.base, losses)
                models[index] = stage(index, lambda model=model: model)

    with joint.coded(rows, examples.count, bins, settings.classify) as binned_rdd:
        histograms_per_model = (
            binned_rdd.getNumPartitions() * bins.columns * ceil(2**settings.depth / 4)
        )
        # Only models with the same seed sample the same rows and can share the root histogram pass.
        by_seed = sorted(missing, key=lambda index: missing[index].seed)
        run_concurrently(
            spark,
            train_group,
            batched(by_seed, _group_size(len(missing), histograms_per_model)),
            _get_max_parallel_fits(spark),
        )
    return models


def _group_size(num_models: int, histograms_per_model: int) -> int:
    max_size = max(_MODELS_PER_GROUP, _SUMS_PER_JOB // histograms_per_model)
    return (
        min(max_size, ceil(num_models / 2))
        if num_models * histograms_per_model >= _SUMS_FOR_TURNS
        else max_size
    )


def _run_boosting_rounds(
    scores: joint.ScoreCache,
    learners: Mapping[int, joint.Learner],
    targets: Mapping[int, Target],
    settings: Settings,
) -> Iterator[tuple[int, int]]:
    """Add one tree to each active model per round, yielding (model index, rounds to keep) as each model stops."""
    active_indices = list(learners)
    while active_indices:
        trees = {index: joint.TreeState(settings.depth) for index in active_indices}
        for level in range(settings.depth):
            requests = {
                index: learners[index].question._replace(
                    branches=tree.branches, nodes=tree.wanted
                )
                for index, tree in trees.items()
                if tree.wanted
            }
            if not requests:
                break
            for index, (histograms, losses) in scores.ask(
                requests, settings.row_share, settings.classify
            ).items():
                learner = learners[index]
                if level == 0:
                    learner.note(losses)
                    if rounds := _get_final_rounds(learner, targets[index], settings):
                        del trees[index]
                        yield index, rounds
                        continue
                learning_rate = (
                    settings.learning_rate if learner.grown else learner.first_rate
                )
                learner.split(
                    trees[index],
                    histograms,
                    learning_rate,
                    settings.min_leaf_rows,
                    settings.feature_share,
                )
        for index, tree in trees.items():
            tree.sums = None
            learners[index].grown.append(tree)
        if active_indices := list(trees):
            scores.add(trees)


def _get_final_rounds(
    learner: joint.Learner, target: Target, settings: Settings
) -> int | None:
    """Return the number of rounds to keep if training should stop now, or None to continue."""
    losses = learner.holdout_losses
    num_trees = len(learner.grown)
    if target.rounds or not losses:
        return (
            num_trees if num_trees == (target.rounds or settings.max_rounds) else None
        )
    if settings.patience:
        return stop[0] if (stop := find_stopping_point(losses, settings)) else None
    if num_trees > 1 and losses[-2] - losses[-1] < _MIN_GAIN * max(losses[-1], 0.01):
        return num_trees - 1
    return num_trees if num_trees == settings.max_rounds else None


def _get_max_parallel_fits(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.aislecast.parallelFits", "16"))


def _fitted(
    estimator: GBTRegressor | GBTClassifier, rows: DataFrame
) -> GBTRegressionModel | GBTClassificationModel:
    """Fit on a checkpoint, since Spark ML reads its input four times and serializes its plan for every tree level."""
    with temporary_checkpoint(rows) as checkpointed_df:
        return estimator.fit(checkpointed_df)


def _combine_trees(
    spark: SparkSession, trees: Sequence, settings: Settings
) -> GBTRegressionModel:
    """Combine trees from multiple fits into one model. The required constructor exists only on the JVM class."""
    gateway = spark.sparkContext._gateway
    package = "org.apache.spark.ml.regression"
    java_trees = gateway.new_array(
        getattr(gateway.jvm, f"{package}.DecisionTreeRegressionModel"), len(trees)
    )
    java_trees[:] = trees
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    getattr(gateway.jvm, "java.util.Arrays").fill(weights, settings.learning_rate / 2)
    model = getattr(gateway.jvm, f"{package}.GBTRegressionModel")(
        "instalments", java_trees, weights
    )
    model.setFeaturesCol("inputs").set(model.weightCol(), "weight")
    return GBTRegressionModel(model).setFeaturesCol("inputs")

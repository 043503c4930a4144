"""Tests for jointly trained boosting models: parity with Spark ML and cluster resource usage."""

import gc
import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislecast.models import boosting, histograms, joint
from aislecast.models.boosting import Ensemble, JointModel, Settings, Target
from aislecast.sources.files import list_names, materialize
from tests.test_boosting import (
    FEATURES,
    HOLDOUT_MASK,
    LABEL,
    ROWS,
    WEIGHT,
    predictions,
    squared_error,
    table,
)

# With no subsampling and no more distinct values than bins, the fitted model is uniquely determined.
NO_SAMPLING_SETTINGS = Settings(
    learning_rate=0.5, max_rounds=4, leaves=8, row_share=1, feature_share=1
)
SAMPLING_SETTINGS = Settings(learning_rate=0.5, max_rounds=3, leaves=4)
DISCRETIZED_FEATURES = np.floor(FEATURES * np.float32([20, 2, 8, 3, 20, 20]))


@pytest.fixture(scope="module")
def rows(spark):
    """Training data with 2 to 21 values per feature. Labels: signal, half-null signal, binary, noise and all-null."""
    masked_label = np.where(FEATURES[:, 3] < 0.5, LABEL, np.nan)
    noise = np.random.default_rng(1).random(ROWS)
    return table(
        spark,
        DISCRETIZED_FEATURES,
        np.column_stack(
            [LABEL, masked_label, LABEL > 3, noise, np.full(ROWS, np.nan)]
        ).tolist(),
    )


def in_step(df, targets, settings, *fit_args, fit=boosting.fit) -> Ensemble:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "_JOINT_FROM", 1)
        patch.setattr(joint, "_LEAST_ROWS", 1500)
        ensemble = fit(df, targets, settings, *fit_args)
    assert isinstance(ensemble.models[0], JointModel)
    return ensemble


def assert_matches_spark_ml(
    df, targets, settings, fit=boosting.fit
) -> tuple[Ensemble, Ensemble]:
    joint_ensemble = in_step(df, targets, settings, fit=fit)
    spark_ml_ensemble = fit(df, targets, settings)
    assert [model.rounds for model in joint_ensemble.models] == [
        model.rounds for model in spark_ml_ensemble.models
    ]
    np.testing.assert_allclose(
        predictions(joint_ensemble, df), predictions(spark_ml_ensemble, df), atol=1e-5
    )
    return joint_ensemble, spark_ml_ensemble


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def test_joint_early_stopping_and_refit_match_spark_ml(rows):
    targets = [
        Target(0),
        Target(0, features=[1, 2, 4]),
        Target(1),
        Target(3),
        Target(4),
    ]
    joint_ensemble, _ = assert_matches_spark_ml(
        rows, targets, NO_SAMPLING_SETTINGS, boosting.fit_on_all
    )
    assert joint_ensemble.models[3].rounds < joint_ensemble.models[0].rounds == 4


def predict_with_reference_tree(
    residuals: np.ndarray, node_mask: np.ndarray, depth: int
) -> np.ndarray:
    """Predict the rows in `node_mask` with an exact greedy tree that tries every feature and threshold at each node."""

    def mean_residual(mask: np.ndarray) -> float:
        return np.average(residuals, weights=WEIGHT * (mask & ~HOLDOUT_MASK))

    splits = [
        (node_mask & (x <= threshold), node_mask & (x > threshold))
        for x in np.nan_to_num(DISCRETIZED_FEATURES.T, nan=-1)
        for threshold in {*x}
    ]
    if not depth or not (
        splits := [
            split
            for split in splits
            if min((mask & ~HOLDOUT_MASK).sum() for mask in split) >= 20
        ]
    ):
        return node_mask * mean_residual(node_mask)
    best_split = max(
        splits,
        key=lambda split: sum(
            WEIGHT[mask & ~HOLDOUT_MASK].sum() * mean_residual(mask) ** 2
            for mask in split
        ),
    )
    return sum(
        predict_with_reference_tree(residuals, mask, depth - 1) for mask in best_split
    )


def test_joint_model_with_patience_matches_reference_tree_each_round(rows):
    ensemble = in_step(
        rows,
        [Target(0)],
        replace(NO_SAMPLING_SETTINGS, leaves=4, max_rounds=3, patience=2),
    )
    expected = np.full(ROWS, np.average(LABEL, weights=WEIGHT * ~HOLDOUT_MASK))
    holdout_losses = []
    training_losses = []
    for _ in range(3):
        expected += NO_SAMPLING_SETTINGS.learning_rate * predict_with_reference_tree(
            LABEL - expected, np.ones(ROWS, bool), 2
        )
        holdout_losses.append(squared_error(expected, HOLDOUT_MASK))
        training_losses.append(squared_error(expected, ~HOLDOUT_MASK))
    np.testing.assert_allclose(predictions(ensemble, rows)[:, 0], expected, atol=1e-4)
    np.testing.assert_allclose(
        ensemble.models[0].holdout_losses, holdout_losses, rtol=1e-4
    )
    np.testing.assert_allclose(
        ensemble.models[0].training_losses(), training_losses, rtol=1e-4
    )


def test_joint_classifier_probabilities_match_spark_ml(rows):
    categorical_df = materialize(
        rows.withColumn("categories", F.array((F.col("features")[2] % 3).cast("int")))
    )
    assert_matches_spark_ml(
        categorical_df,
        [Target(2)],
        replace(NO_SAMPLING_SETTINGS, leaves=4, max_rounds=3, classify=True),
    )


def test_many_models_share_spark_jobs_on_small_input(spark, rows):
    targets = [Target(0, seed=seed, rounds=2) for seed in range(48)]
    assert count_spark_jobs(
        spark, lambda: boosting.fit(rows, targets, SAMPLING_SETTINGS)
    ) < len(targets)


def test_models_with_small_histograms_share_one_job_per_tree_level(rows, monkeypatch):
    batch_sizes = []
    targets = [Target(0, seed=seed, rounds=1) for seed in range(40)]

    def record_batch_size(
        score_cache, requests, *args, original_ask=joint.ScoreCache.ask
    ):
        batch_sizes.append(len(requests))
        return original_ask(score_cache, requests, *args)

    monkeypatch.setattr(joint.ScoreCache, "ask", record_batch_size)
    single_batch_ensemble = boosting.fit(rows, targets, SAMPLING_SETTINGS)
    assert batch_sizes == [40, 40, 40]
    monkeypatch.setattr(boosting, "_SUMS_PER_JOB", 1)
    multi_batch_ensemble = boosting.fit(rows, targets, SAMPLING_SETTINGS)
    assert max(batch_sizes[3:]) == 16
    np.testing.assert_array_equal(
        predictions(single_batch_ensemble, rows),
        predictions(multi_batch_ensemble, rows),
    )


def test_workers_exclude_imported_modules_from_gc_scans(rows, monkeypatch):
    def compute_with_gc_check(*args, original_answers=histograms.answers):
        if any(obj is vars(np) for obj in gc.get_objects()):
            raise RuntimeError("the collector still walks through the modules")
        return original_answers(*args)

    monkeypatch.setattr(histograms, "answers", compute_with_gc_check)
    assert in_step(rows, [Target(0, rounds=2)], SAMPLING_SETTINGS).models[0].rounds == 2


def test_models_with_same_seed_share_spark_jobs(rows, monkeypatch):
    seeds_per_job = []

    def record_seeds(score_cache, requests, *args, original_ask=joint.ScoreCache.ask):
        seeds_per_job.append({request.seed for request in requests.values()})
        return original_ask(score_cache, requests, *args)

    monkeypatch.setattr(joint.ScoreCache, "ask", record_seeds)
    monkeypatch.setattr(boosting, "_SUMS_PER_JOB", 1)
    boosting.fit(
        rows,
        [Target(0, seed=seed, rounds=1) for _ in range(16) for seed in (1, 3, 5)],
        SAMPLING_SETTINGS,
    )
    assert sorted(map(list, seeds_per_job)) == [[1]] * 3 + [[3]] * 3 + [[5]] * 3


def test_models_with_large_histograms_train_in_batches_with_same_predictions(
    rows, monkeypatch
):
    batch_sizes = []
    targets = [Target(label, rounds=1) for label in range(4)]

    def record_batch_size(
        score_cache, requests, *args, original_ask=joint.ScoreCache.ask
    ):
        batch_sizes.append(len(requests))
        return original_ask(score_cache, requests, *args)

    single_batch_ensemble = in_step(rows, targets, SAMPLING_SETTINGS)
    monkeypatch.setattr(joint.ScoreCache, "ask", record_batch_size)
    monkeypatch.setattr(boosting, "_SUMS_FOR_TURNS", 1)
    multi_batch_ensemble = in_step(rows, targets, SAMPLING_SETTINGS)
    assert batch_sizes == [2] * 6
    np.testing.assert_array_equal(
        predictions(single_batch_ensemble, rows),
        predictions(multi_batch_ensemble, rows),
    )

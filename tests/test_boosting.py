"""Tests for multi-target gradient boosting, using analytical solutions and holdout data."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislecast.models import blocks, boosting
from aislecast.models.boosting import Ensemble, Settings, Target
from aislecast.sources.files import materialize

ROWS = 4000
RNG = np.random.default_rng(0)
FEATURES = RNG.random((ROWS, 6)).astype(np.float32)
FEATURES[::9, 4], FEATURES[::11, 5] = np.nan, np.inf
SIGNAL = (
    3 * FEATURES[:, 0]
    + 2 * (FEATURES[:, 1] > 0.5) * FEATURES[:, 2]
    + np.isnan(FEATURES[:, 4])
)
LABEL = (SIGNAL + RNG.normal(0, 0.3, ROWS)).astype(np.float32)
WEIGHT = RNG.choice([1.0, 1.25], ROWS)
HOLDOUT_MASK = np.arange(ROWS) % 4 == 0
FEATURE_NAMES = list("abcdef")
FAST_SETTINGS = Settings(learning_rate=0.5, max_rounds=5)


def table(spark, features, labels, **columns):
    inputs = {
        "features": list(features),
        "labels": pa.array(list(labels), from_pandas=True),
    }
    columns = {
        "id": np.arange(ROWS),
        "weight": WEIGHT,
        "fold": HOLDOUT_MASK.astype(np.int32),
        **inputs,
        **columns,
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


@pytest.fixture(scope="module")
def rows(spark):
    """Training data with six labels: noisy signal, half-null signal, binary, constant, all-null and pure noise."""
    masked_label = np.where(FEATURES[:, 0] < 0.5, LABEL, np.nan)
    labels = [
        LABEL,
        masked_label,
        LABEL > 3,
        np.full(ROWS, 2),
        np.full(ROWS, np.nan),
        RNG.random(ROWS),
    ]
    return table(spark, FEATURES, np.column_stack(labels).tolist())


def predictions(ensemble, df) -> np.ndarray:
    return np.stack(ensemble.predict(df).toPandas().sort_values("id").prediction)


def squared_error(predicted: np.ndarray, mask: np.ndarray) -> float:
    return np.average((predicted - LABEL)[mask] ** 2, weights=WEIGHT[mask])


SIGNS = np.array([[1, 1], [1, -1], [-1, 1], [-1, -1]] * (ROWS // 4), float)


def test_each_round_shrinks_residual_by_learning_rate(spark):
    """The first stump fully fits the larger of two effects. All later stumps fit the smaller one."""
    df = table(
        spark,
        SIGNS,
        SIGNS @ [[3], [1]],
        weight=np.ones(ROWS),
        fold=np.zeros(ROWS, np.int32),
    )
    settings = Settings(
        learning_rate=0.02, max_rounds=6, leaves=2, row_share=1, feature_share=1
    )
    ensemble = boosting.fit(df, [Target(0)], settings)
    expected_losses, (model,) = 0.98 ** (2 * np.arange(6)), ensemble.models
    assert model.training_losses() == pytest.approx(expected_losses)
    assert np.mean(
        (predictions(ensemble, df)[:, 0] - SIGNS @ [3, 1]) ** 2
    ) == pytest.approx(expected_losses[-1])
    assert dict(model.ranking(["large", "small"]))["large"] == pytest.approx(
        9 / (10 - expected_losses[-1])
    )


@pytest.mark.parametrize("leaves", [4, 31, 1024])
def test_incremental_training_matches_standard_boosting_from_mean(
    spark, leaves, monkeypatch
):
    """Every tree fits the residual exactly, so it must shrink by 10% per round across all three increments."""
    monkeypatch.setattr(boosting, "_LEAST_INSTALMENT", 2)
    monkeypatch.setattr(boosting, "_FIRST_GUESS", 0)
    fold = (np.arange(ROWS) < 400).astype(np.int32)
    df = table(spark, SIGNS, 50 + SIGNS @ [[3], [1]], weight=np.ones(ROWS), fold=fold)
    ensemble = boosting.fit(
        df,
        [Target(0)],
        Settings(0.1, 6, leaves, patience=1, row_share=1, feature_share=1),
    )
    expected_losses, (model,) = 10 * 0.81 ** np.arange(1, 7), ensemble.models
    assert model.holdout_losses == pytest.approx(expected_losses, rel=1e-4)
    assert model.training_losses() == pytest.approx(expected_losses, rel=1e-4)
    assert predictions(ensemble, df)[:, 0] == pytest.approx(
        50 + SIGNS @ [3, 1] * (1 - 0.9**6), abs=1e-3
    )
    assert dict(model.ranking(["large", "small"]))["large"] == pytest.approx(
        0.9, rel=1e-4
    )


def test_each_model_uses_its_own_seed_features_and_rows(rows):
    targets = [
        Target(0),
        Target(0, seed=1),
        Target(0, features=[1, 2, 3]),
        Target(1),
        Target(3),
        Target(4),
    ]
    ensemble = boosting.fit(
        rows, targets, replace(FAST_SETTINGS, max_rounds=10, patience=10)
    )
    baseline_model, _, subset_model, *_ = ensemble.models
    predicted = predictions(ensemble, rows)
    assert baseline_model.training_losses()[-1] == pytest.approx(
        squared_error(predicted[:, 0], ~HOLDOUT_MASK)
    )
    assert min(baseline_model.holdout_losses) == pytest.approx(
        squared_error(predicted[:, 0], HOLDOUT_MASK)
    )
    assert min(baseline_model.holdout_losses) < 0.1 * LABEL.var()
    assert 0 < np.abs(predicted[:, 0] - predicted[:, 1]).mean() < 0.2
    assert (
        baseline_model.ranking(FEATURE_NAMES)[0][0] == "a"
        and dict(baseline_model.ranking(FEATURE_NAMES))["e"] > 0.03
    )
    assert {
        name for name, importance in subset_model.ranking(FEATURE_NAMES) if importance
    } <= {"b", "c", "d"}
    assert predicted[:, 3].mean() < predicted[:, 0].mean() - 0.3
    assert predicted[:, 4] == pytest.approx(2) and (predicted[:, 5] == 0).all()


def test_early_stopping_keeps_trees_up_to_best_round(rows):
    settings = replace(FAST_SETTINGS, learning_rate=0.3, max_rounds=7, patience=2)
    improving_model, overfit_model = boosting.fit(
        rows, [Target(0), Target(5)], settings
    ).models
    assert improving_model.rounds == len(improving_model.holdout_losses) == 7
    assert improving_model.holdout_losses[0] > 0.7**2 * 0.95 * LABEL.var()
    assert (
        overfit_model.rounds
        == np.argmin(overfit_model.holdout_losses) + 1
        == len(overfit_model.holdout_losses) - 2
    )


def test_fit_without_patience_stops_before_first_non_improving_round(rows):
    settings = replace(FAST_SETTINGS, max_rounds=5000)
    signal_model, constant_model, noise_model = boosting.fit(
        rows, [Target(0), Target(3), Target(5)], settings
    ).models
    assert constant_model.rounds == 1 and noise_model.rounds < signal_model.rounds < 50
    (extra_round_model,) = boosting.fit(
        rows, [Target(0, rounds=signal_model.rounds + 1)], settings
    ).models
    columns = {"inputs": extra_round_model.inputs.vector(), "label": F.col("labels")[0]}
    holdout_df = boosting.prepare_features(rows.where("fold = 1")).withColumns(columns)
    loss_decreased = (
        np.diff(extra_round_model.trees.evaluateEachIteration(holdout_df, "squared"))
        < 0
    )
    assert loss_decreased.tolist() == [True] * (signal_model.rounds - 1) + [False]


def test_fit_on_all_selects_rounds_on_holdout_then_refits_on_all_rows(rows):
    settings = replace(FAST_SETTINGS, max_rounds=500)
    (validated_model,), (refit_model,) = (
        fit(rows, [Target(5)], settings).models
        for fit in (boosting.fit, boosting.fit_on_all)
    )
    assert refit_model.rounds == validated_model.rounds
    assert (validated_model.training.count(), refit_model.training.count()) == (
        (~HOLDOUT_MASK).sum(),
        ROWS,
    )


def test_classifier_learns_from_one_hot_indices(spark):
    category_indices = [[n % 7, None if n % 5 else 7] for n in range(ROWS)]
    is_positive = np.arange(ROWS) % 7 == 3
    df = table(
        spark, FEATURES, is_positive[:, None].astype(float), categories=category_indices
    )
    ensemble = boosting.fit(
        df,
        [Target(0)],
        replace(FAST_SETTINGS, max_rounds=2, feature_share=1, classify=True),
    )
    assert ((predictions(ensemble, df)[:, 0] > 0.5) == is_positive).all()


def test_model_is_independent_of_input_partitioning(rows, monkeypatch):
    monkeypatch.setattr(blocks, "_VALUES_PER_PARTITION", 10_000)
    settings = replace(FAST_SETTINGS, max_rounds=2)
    first, second = (
        boosting.fit(
            materialize(rows.repartition(num_partitions)), [Target(0)], settings
        )
        for num_partitions in (2, 5)
    )
    assert predictions(first, rows) == pytest.approx(predictions(second, rows))


def test_models_trained_on_empty_input_predict_zero(rows):
    ensemble = boosting.fit(rows.where("id < 0"), [Target(0), Target(1)], Settings())
    assert ensemble.predict(rows.limit(1)).first().prediction == [0, 0]


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 9), min_size=12, max_size=20))
def test_early_stopping_selects_earliest_best_round(losses):
    settings = Settings(max_rounds=12, patience=3)
    best_round, last_round = boosting.find_stopping_point(losses, settings)
    assert best_round == np.argmin(losses[:last_round]) + 1 and last_round == min(
        best_round + 3, 12
    )
    assert boosting.find_stopping_point(losses[: last_round - 1], settings) is None


def test_large_ensemble_predicts_in_model_order_with_bounded_plan_depth(
    rows, monkeypatch
):
    (model,) = boosting.fit(rows, [Target(0, rounds=2)], FAST_SETTINGS).models
    materialized_dfs = []
    monkeypatch.setattr(
        boosting,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )

    def get_max_plan_depth(num_models: int) -> int:
        scored_df = Ensemble(
            [replace(model, base=float(i)) for i in range(num_models)]
        ).predict(rows)
        predicted = np.stack(scored_df.toPandas().prediction)
        np.testing.assert_allclose(
            predicted - predicted[:, :1], np.tile(np.arange(num_models), (ROWS, 1))
        )
        return max(
            plan_depth(df._jdf.queryExecution().analyzed())
            for df in [scored_df, *materialized_dfs]
        )

    assert get_max_plan_depth(8) == get_max_plan_depth(80) < 25


def plan_depth(plan) -> int:
    children = plan.children()
    return 1 + max(
        (plan_depth(children.apply(i)) for i in range(children.size())), default=0
    )

"""Tests for cluster resource usage during training: memory, tasks and disk."""

import time

import numpy as np
import pyarrow as pa
import pytest

from aislecast.models import blocks, boosting, cache_room
from aislecast.models.boosting import Settings, Target
from aislecast.sources.files import list_names, materialize


@pytest.fixture(scope="module")
def rows(spark):
    array_exprs = (
        "array(float(id % 7), float(id % 11)) AS features",
        "array(float(id % 7)) AS labels",
    )
    return materialize(
        spark.range(1000).selectExpr(
            "id", "int(id % 4 = 0) AS fold", "1D AS weight", *array_exprs
        )
    )


@pytest.mark.parametrize(("capacity", "at_once"), [(1, 1), (400_000, 2)])
def test_fit_concurrency_is_limited_by_cache_capacity(
    spark, rows, monkeypatch, capacity, at_once
):
    active_estimators, concurrency_samples = [], []

    def record_concurrency(estimator, inputs):
        active_estimators.append(estimator)
        concurrency_samples.append(len(active_estimators))
        time.sleep(0.5)
        active_estimators.remove(estimator)

    assert cache_room.capacity(spark) > 10**8
    monkeypatch.setattr(cache_room, "capacity", lambda spark: capacity)
    monkeypatch.setattr(boosting, "_fitted", record_concurrency)
    boosting.fit(rows, [Target(0, seed=seed) for seed in range(4)], Settings())
    assert len(concurrency_samples) == 4 and max(concurrency_samples) == at_once


@pytest.mark.parametrize(("partition_bytes", "partitions"), [(10**8, 8), (16_800, 10)])
def test_training_partition_count_scales_with_cached_data_size(
    rows, monkeypatch, partition_bytes, partitions
):
    monkeypatch.setattr(blocks, "_VALUES_PER_PARTITION", 50)
    monkeypatch.setattr(boosting, "_BYTES_PER_PARTITION", partition_bytes)
    (model,) = boosting.fit(rows, [Target(0)], Settings(max_rounds=1)).models
    assert (model.training.rdd.getNumPartitions(), model.training.count()) == (
        partitions,
        750,
    )


@pytest.mark.parametrize("patience", [None, 1])
def test_fit_cleans_up_per_model_input_checkpoints(spark, rows, monkeypatch, patience):
    checkpoints = []

    def record_checkpoint(df, original_checkpoint=type(rows).checkpoint):
        checkpoints.append(result := original_checkpoint(df))
        return result

    monkeypatch.setattr(type(rows), "checkpoint", record_checkpoint)
    ensemble = boosting.fit(
        rows, [Target(0), Target(0, seed=1)], Settings(max_rounds=2, patience=patience)
    )
    remaining = list_names(spark, spark.sparkContext.getCheckpointDir())
    shared, *per_model = (
        f"rdd-{df._jdf.queryExecution().analyzed().rdd().id()}" in remaining
        for df in checkpoints
    )
    assert (
        shared and per_model == [False, False] and ensemble.models[0].training_losses()
    )

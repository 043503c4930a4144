"""Shared classifier utilities: bounded sampling of labelled texts and logistic calibration in Spark SQL."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.llm.rows import doc_id, text_or_empty

_MAX_NEWTON_STEPS = 50
_MIN_GAIN = 1e-4


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int
) -> DataFrame:
    """Sample up to ``max_labels`` documents by id hash, returning ``doc_id``, ``text`` and a boolean ``label``.

    Null ids, null labels and ids with conflicting labels are dropped. An id with multiple texts is
    deduplicated to its lexicographically smallest text.
    """
    sampled_labels = (
        _drop_conflicting_labels(labels, label_col)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    texts = docs.select(doc_id(), text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sample_distinct_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int
) -> DataFrame:
    """Sample up to ``max_labels`` distinct texts by digest, returning ``digest``, ``text`` and a boolean ``label``.

    Texts are deduplicated first so that duplicates cannot dominate the sample. Each text is labelled by majority
    vote and dropped on a tie. Null ids, null labels and ids with conflicting labels are also dropped.
    """
    texts = docs.select(
        doc_id(),
        F.xxhash64(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )
    grouped = (
        texts.drop("text")
        .join(_drop_conflicting_labels(labels, label_col), "doc_id")
        .groupBy("digest")
    )
    deduped = grouped.agg(
        F.min("doc_id").alias("doc_id"), F.expr("sum(if(label, 1, -1)) AS lead")
    ).filter("lead != 0")
    sampled = (
        deduped.selectExpr("doc_id", "digest", "lead > 0 AS label")
        .orderBy("digest")
        .limit(max_labels)
    )
    sampled_texts = texts.join(F.broadcast(sampled), ["doc_id", "digest"])
    return sampled_texts.groupBy("digest", "label").agg(F.min("text").alias("text"))


def logistic(weights: Sequence[float], features: Sequence[Column]) -> Column:
    """Return the probability predicted by a logistic model. The first weight is the intercept."""
    return 1 / (1 + F.exp(-_margin(weights, features)))


def fit_logistic(
    df: DataFrame,
    features: Sequence[Column],
    target: Column,
    prior: Sequence[float],
    pull: float,
) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method, running one aggregation over ``df`` per iteration.

    The weights are L2-regularised towards ``prior`` with strength ``pull``, so they stay finite for
    separable classes and equal the prior for empty input.
    """
    df = df.select(
        F.array(F.lit(1.0), *features).alias("x"), target.cast("double").alias("y")
    )
    indices = range(len(prior))
    agg_exprs = [
        "sum(greatest(z, 0) + log1p(exp(-abs(z))) - y * z)",
        *(f"sum((p - y) * x[{i}])" for i in indices),
        *(f"sum(p * (1 - p) * x[{i}] * x[{j}])" for i in indices for j in indices),
    ]
    weights = np.array(prior, float)
    step = np.zeros(len(prior))
    best_loss = np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = weights - step
        scored = df.withColumn(
            "z", _margin(candidate.tolist(), [F.col("x")[i] for i in indices[1:]])
        )
        totals = (
            scored.withColumn("p", F.expr("1 / (1 + exp(-z))"))
            .selectExpr(*agg_exprs)
            .fillna(0)
            .first()
        )
        (loss,), gradient, hessian = np.split(np.array(totals), [1, 1 + len(prior)])
        loss += pull * np.square(candidate - prior).sum() / 2
        if loss > best_loss:
            step /= 2
            continue
        weights, best_loss = candidate, loss
        gradient += pull * (weights - prior)
        step = np.linalg.solve(
            hessian.reshape(len(prior), -1) + pull * np.eye(len(prior)), gradient
        )
        if gradient @ step < _MIN_GAIN:
            break
    return tuple(weights.round(6).tolist())


def _drop_conflicting_labels(labels: DataFrame, label_col: str) -> DataFrame:
    grouped = (
        labels.select(doc_id(), (F.col(label_col).cast("int") != 0).alias("label"))
        .dropna()
        .groupBy("doc_id")
    )
    consistent = grouped.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    ).filter("label = highest")
    return consistent.select("doc_id", "label")


def _margin(weights: Sequence[float], features: Sequence[Column]) -> Column:
    return sum(
        (
            weight * feature
            for weight, feature in zip(weights[1:], features, strict=True)
        ),
        F.lit(weights[0]),
    )

"""Helpers shared by all model jobs for selecting training examples, reshaping predictions and publishing forecasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.functions import metrics
from aislecast.functions.scalar import or_zero, to_units
from aislecast.models.boosting import Ensemble, Target
from aislecast.plans.outputs import export_forecast
from aislecast.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS
from aislecast.sources.tables import Tables
from aislecast.sources.workspace import Workspace
from aislecast.timeline import HORIZON

HORIZON_TARGETS = tuple(Target(horizon) for horizon in range(HORIZON))


def filter_by_anchors(examples: DataFrame, anchors: Sequence[date]) -> DataFrame:
    return examples.filter(F.col("anchor").isin(list(anchors)))


def assign_training_folds(
    examples: DataFrame, anchors: Sequence[date], holdout: date
) -> DataFrame:
    """Return the examples at the ``holdout`` anchor as ``fold`` 1 and those at the other training anchors as fold 0."""
    return filter_by_anchors(examples, [*anchors, holdout]).withColumn(
        "fold", (F.col("anchor") == holdout).cast("int")
    )


def report_rounds(out: Workspace, ensemble: Ensemble, name: str = "rounds") -> None:
    """Report the number of boosting rounds selected for each model."""
    out.report(name, [model.rounds for model in ensemble.models])


def explode_predictions_by_day(predictions: DataFrame) -> DataFrame:
    """Explode predictions into one row per example and day, with ``pred_log`` and the label ``actual_log``."""
    daily_df = predictions.select(
        "*", F.posexplode("prediction").alias("horizon", "pred_log")
    )
    return daily_df.select(
        *PAIR_KEYS,
        F.date_add("anchor", "horizon").alias("salesdate"),
        "weight",
        F.col("labels")[F.col("horizon")].alias("actual_log"),
        "pred_log",
    )


def join_to_future_rows(
    future_df: DataFrame, predictions: DataFrame, max_units: float = 1000.0
) -> DataFrame:
    """Left-join predictions onto the future rows, adding a ``predicted`` flag and ``unit_sales`` (0 if unmatched)."""
    joined_df = future_df.join(
        predictions.select(*PAIR_DAY_KEYS, "pred_log"), PAIR_DAY_KEYS, "left"
    )
    return joined_df.withColumns(
        {
            "predicted": F.isnotnull("pred_log"),
            "unit_sales": to_units(or_zero("pred_log"), max_units),
        }
    ).drop("pred_log")


def publish_with_holdout(
    tables: Tables, out: Workspace, predictions: DataFrame
) -> DataFrame:
    """Store holdout and future predictions together, report the holdout error, and export both."""
    stored_df = out.store(
        "predictions", predictions.withColumn("unit_sales", to_units("pred_log"))
    )
    is_future = F.col("salesdate") >= tables.cycle.origin
    holdout = stored_df.filter(~is_future)
    mse = metrics.weighted_mse(F.col("pred_log"), F.col("actual_log"), F.col("weight"))
    out.report(
        "holdout",
        holdout.agg(mse.alias("weighted_mse"), F.sqrt(mse).alias("nwrmsle"))
        .first()
        .asDict(),
    )
    out.export(
        "holdout_predictions", holdout.select(*PAIR_DAY_KEYS, "unit_sales"), decimals=4
    )
    export_forecast(
        out,
        join_to_future_rows(tables.read("future_days"), stored_df.filter(is_future)),
        gzip=False,
    )
    return stored_df.drop("weight", "actual_log")

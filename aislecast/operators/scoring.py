"""Forecast evaluation against actual sales.

*Scored rows* have ``salesdate``, ``actual`` and ``pred_sales`` in units, and a ``weight``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.functions import metrics
from aislecast.functions.scalar import error_weight, log_units, clip_non_negative
from aislecast.operators.ranking import with_position
from aislecast.sources.schemas import PAIR_DAY_KEYS
from aislecast.timeline import HOLDOUT_START, add_days

# The first five holdout days are scored separately from the rest.
LATE_PERIOD_START = add_days(HOLDOUT_START, 5)


def with_weight(
    df: DataFrame, products: DataFrame, how: str = "left", also: Sequence[str] = ()
) -> DataFrame:
    """Add each item's error ``weight`` and the product columns in ``also``. An inner join drops unmatched items."""
    return df.join(products, "item_nbr", how).select(
        *df.columns, *also, error_weight().alias("weight")
    )


def with_actual(forecast: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``actual`` (0 for returns and days without a sales row) and ``recorded`` (whether a sales row exists)."""
    joined = forecast.join(
        sales.select(*PAIR_DAY_KEYS, F.col("unit_sales").alias("actual")),
        PAIR_DAY_KEYS,
        "left",
    )
    return joined.withColumns(
        {"recorded": F.isnotnull("actual"), "actual": clip_non_negative("actual")}
    )


def compute_scorecard(
    scored: DataFrame,
    split_date: date = LATE_PERIOD_START,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute error metrics and the extra aggregates in ``also`` for each segment.

    The segments are 'all' (every row), 'p1' (before ``split_date``) and 'p2' (the rest).
    """
    forecast = clip_non_negative("pred_sales").cast("double")
    actual = F.col("actual").cast("double")
    log_forecast = F.log1p(forecast)
    log_actual = F.log1p(actual)
    period = F.when(F.col("salesdate") < split_date, "p1").otherwise("p2")
    return (
        scored.withColumn("segment", F.explode(F.array(F.lit("all"), period)))
        .groupBy(*by, "segment")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("salesdate").alias("first_date"),
            F.max("salesdate").alias("last_date"),
            metrics.weighted_rmse(log_forecast, log_actual, F.col("weight")).alias(
                "nwrmsle"
            ),
            F.avg((log_forecast - log_actual) ** 2).alias("log_mse"),
            metrics.bias(log_forecast, log_actual).alias("log_bias"),
            metrics.bias(forecast, actual).alias("unit_bias"),
            metrics.wmape(forecast, actual).alias("wmape"),
            metrics.damped_wmape(log_forecast, log_actual).alias("log_wmape"),
            F.sum(log_forecast).alias("sum_log_pred"),
            F.avg(log_forecast).alias("mean_log_pred"),
            *also,
        )
    )


def compute_summary_metrics(
    scored: DataFrame, split_date: date = LATE_PERIOD_START
) -> dict:
    """Collect the row count, NWRMSLE and log bias per scorecard segment, for a job's report."""
    segments = compute_scorecard(scored, split_date).select(
        "segment", F.struct("n_rows", "nwrmsle", "log_bias")
    )
    return {segment: scores.asDict() for segment, scores in sorted(segments.collect())}


def compute_error_by_day(scored: DataFrame, origin: date) -> DataFrame:
    """Compute daily error metrics and the cumulative NWRMSLE through each day."""
    weight = F.col("weight")
    forecast = clip_non_negative("pred_sales").cast("double")
    actual = F.col("actual").cast("double")
    daily_errors = scored.groupBy("salesdate").agg(
        F.count("*").alias("n_rows"),
        F.sum(weight * (log_units(forecast) - log_units(actual)) ** 2).alias("squares"),
        F.sum(weight).alias("weight"),
        metrics.smape(forecast, actual, F.col("recorded")).alias("smape"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    window = Window.orderBy("salesdate")
    return daily_errors.select(
        "salesdate",
        F.datediff("salesdate", F.lit(origin)).alias("horizon"),
        "n_rows",
        F.sqrt(F.col("squares") / weight).alias("nwrmsle"),
        F.sqrt(F.sum("squares").over(window) / F.sum(weight).over(window)).alias(
            "nwrmsle_to_date"
        ),
        "smape",
    )


def compute_normalized_gini(
    df: DataFrame,
    score: Column,
    outcome: str,
    keys: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the normalized Gini per ``by`` group: how well ``score`` ranks ``outcome`` relative to a perfect ranking.

    Ties are broken by ``keys``. The area between the Lorenz curve and the diagonal equals the outcome-weighted
    distance of the ranks from the midpoint, so ranks replace the cumulative sum. The outcome must be
    an integer or decimal, which keeps the sums exact.
    """
    value = F.col(outcome)
    ranking = F.col("ranking")
    exploded = df.withColumn("ranking", F.explode(F.lit(["score", "outcome"]))).select(
        *by, *keys, outcome, "ranking", F.when(ranking == "score", score).alias("score")
    )
    order_by = [F.desc("score"), F.when(ranking == "outcome", value).desc(), *keys]
    ranked = with_position(exploded, order_by, within=[*by, "ranking"])
    moment = value * F.col("position").cast("decimal(19,0)")
    totals = ranked.groupBy(*by).agg(
        F.count_if(ranking == "score").alias("n_rows"),
        F.sum(F.when(ranking == "score", value)).cast("decimal(28,3)").alias("total"),
        *[
            F.sum(F.when(ranking == name, moment)).alias(f"{name}_moment")
            for name in ("score", "outcome")
        ],
    )

    def compute_gini(ranking_name: str) -> Column:
        n_rows, total = F.col("n_rows"), F.col("total")
        numerator = total * (n_rows - 1) - F.col(f"{ranking_name}_moment") * 2
        return F.try_divide(numerator.cast("double"), total.cast("double") * n_rows * 2)

    return totals.select(
        *by,
        "n_rows",
        compute_gini("score").alias("gini_forecast"),
        compute_gini("outcome").alias("gini_best"),
        F.try_divide(compute_gini("score"), compute_gini("outcome")).alias(
            "normalized_gini"
        ),
    )

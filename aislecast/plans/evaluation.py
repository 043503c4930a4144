"""Jobs that evaluate a supplied holdout forecast. A predicted day without a sales row counts as zero sales.

Set ``loads`` to the output directory of ``upsert_sales_feed`` to score against the history stored there.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislecast.functions import metrics
from aislecast.functions.scalar import is_true, log_units, clip_non_negative, or_zero
from aislecast.operators import lifecycle, scoring
from aislecast.operators.calendar import in_date_range_of
from aislecast.operators.overrides import zero_if
from aislecast.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS
from aislecast.sources.tables import Tables
from aislecast.timeline import FORECAST_START, HOLDOUT_START, ForecastCycle


def holdout_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute log error, bias and percentage error for items in ``products``: overall, first five days and later."""
    tables = Tables(spark, data_dir).with_loads(loads)
    eval_df = scoring.with_weight(
        _load_holdout_with_actuals(tables), tables.read("products"), "inner"
    )
    return scoring.compute_scorecard(
        eval_df, ForecastCycle(origin).moved(scoring.LATE_PERIOD_START)
    )


def holdout_error_by_horizon(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute daily and cumulative holdout error, to show how accuracy degrades over the horizon."""
    tables = Tables(spark, data_dir).with_loads(loads)
    eval_df = scoring.with_weight(
        _load_holdout_with_actuals(tables), tables.read("products"), "inner"
    )
    return scoring.compute_error_by_day(eval_df, ForecastCycle(origin).holdout_start)


def holdout_scorecard_by_family(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute the scorecard for each product family, to locate the sources of error and bias."""
    tables = Tables(spark, data_dir).with_loads(loads)
    group_columns = ["item_family"]
    eval_df = scoring.with_weight(
        _load_holdout_with_actuals(tables),
        tables.read("products"),
        "inner",
        also=group_columns,
    )
    return scoring.compute_scorecard(
        eval_df,
        ForecastCycle(origin).moved(scoring.LATE_PERIOD_START),
        by=group_columns,
    )


def forecast_gini(
    spark: SparkSession, data_dir: str, *, loads: str | None = None
) -> DataFrame:
    """Compute the normalized Gini coefficient of the holdout forecast, a scale-invariant rank metric; 1 is perfect."""
    tables = Tables(spark, data_dir).with_loads(loads)
    return scoring.compute_normalized_gini(
        _load_holdout_with_actuals(tables),
        clip_non_negative("pred_sales"),
        "actual",
        PAIR_DAY_KEYS,
    )


def zero_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = HOLDOUT_START,
    exempt: Sequence[tuple[int, int]] = lifecycle.STOP_EXEMPTIONS,
    loads: str | None = None,
) -> DataFrame:
    """Backtest each zeroing rule for idle and stopped pairs on the 16 days starting at ``origin``.

    Rules use only sales before the origin. ``gain`` is the error reduction relative to the baseline
    forecast, 'none'; ``missed_units`` is the actual sales of the pairs that the rule zeroed.
    """
    tables = Tables(spark, data_dir).with_loads(loads)
    cycle = ForecastCycle(origin)
    is_before_origin = F.col("salesdate") < origin
    stopped_pairs = lifecycle.find_stopped_sellers(
        tables.read("daily_sales").filter(is_before_origin), exempt, cycle
    )
    rules = {
        "none": F.lit(False),
        **{
            f"idle_{days}": lifecycle.is_discontinued(days, cycle)
            for days in lifecycle.DISCONTINUED_CUTOFFS
        },
        "stopped": F.isnotnull("band"),
    }
    rules["combined"] = rules["idle_30"] | rules["stopped"]
    rule_results = [
        F.struct(F.lit(name).alias("rule_name"), is_true(condition).alias("hit"))
        for name, condition in rules.items()
    ]

    predictions = tables.read("holdout_forecast").filter(
        F.col("salesdate").between(origin, cycle.end)
    )
    eval_df = scoring.with_actual(
        predictions.dropna(subset=["pred_sales"]),
        tables.sales_between(origin, cycle.end),
    )
    forecast = log_units(zero_if(F.col("hit"), "pred_sales"))
    actual = log_units("actual")
    hit = F.col("hit")
    # Explode to one row per rule only after the last join; partial aggregation reduces them before the next shuffle.
    scores = (
        scoring.with_weight(eval_df, tables.read("products"), "inner")
        .join(
            lifecycle.get_sale_date_range(
                tables.raw("daily_sales").filter(is_before_origin)
            ),
            PAIR_KEYS,
            "left",
        )
        .join(stopped_pairs.select(*PAIR_KEYS, "band"), PAIR_KEYS, "left")
        .select("pred_sales", "actual", "weight", F.inline(F.array(*rule_results)))
        .groupBy("rule_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(hit).alias("rows_hit"),
            or_zero(F.sum(F.when(hit, F.col("actual")))).alias("missed_units"),
            metrics.weighted_rmse(forecast, actual, F.col("weight")).alias("nwrmsle"),
            metrics.bias(forecast, actual).alias("log_bias"),
        )
    )
    # The unpartitioned window is safe because there is only one row per rule.
    baseline_error = F.max(F.when(F.col("rule_name") == "none", F.col("nwrmsle"))).over(
        Window.partitionBy()
    )
    return scores.withColumn("gain", baseline_error - F.col("nwrmsle"))


def _load_holdout_with_actuals(tables: Tables) -> DataFrame:
    sales = tables.read("daily_sales").filter(
        in_date_range_of(tables.raw("holdout_forecast"))
    )
    return scoring.with_actual(
        tables.read("holdout_forecast").dropna(subset=["pred_sales"]), sales
    )

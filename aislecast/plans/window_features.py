"""Jobs that each compute one group of window features per pair and anchor date.

Unless stated otherwise, a job covers pairs with sales in the current year. Features never use sales on or after
the anchor; they do use future promotions, which are planned in advance. Anchors are relative to ``origin``.
Set ``loads`` to the output directory of ``upsert_sales_feed`` to use the sales history stored there.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.features import channels, context, recent
from aislecast.features.channels import (
    PROMO_COUNT,
    PROMOTED,
    SALES,
    TOTAL_SALES,
    build_window_array_features,
    window_means,
    build_window_features,
)
from aislecast.functions.windows import Channel
from aislecast.operators.hierarchy import with_attributes, with_group_columns
from aislecast.operators.panel import get_active_pairs
from aislecast.operators.series import Features, select_features, series_at
from aislecast.sources.schemas import PAIR_KEYS
from aislecast.sources.tables import Tables
from aislecast.timeline import (
    FORECAST_START,
    HISTORY_END,
    HORIZON,
    YEAR_DAYS,
    ForecastCycle,
)


def trailing_distribution_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute averages, min/max, spread, decayed sum and slope over six windows, at the anchor and a week earlier."""
    features = {
        **build_window_array_features(
            partial(recent.distribution, SALES), recent.WINDOWS, "recent_"
        ),
        **build_window_array_features(
            partial(recent.distribution, SALES.shift(-7)), recent.WINDOWS, "prior_"
        ),
    }
    tables = Tables(spark, data_dir).with_loads(loads)
    return _compute_window_features(
        tables.raw_history(), recent.distribution_channels(SALES), 7, features, origin
    )


def shape_moment_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute higher moments of recent sales to distinguish steady demand from occasional spikes."""
    tables = Tables(spark, data_dir).with_loads(loads)
    return _compute_window_features(
        tables.raw_history(), [SALES, *recent.SHAPE_CHANNELS], 9, recent.shape(), origin
    )


def weekday_distribution_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute each pair's recent day-of-week sales statistics, with one row per day of the upcoming week."""
    cycle = ForecastCycle(origin)
    tables = Tables(spark, data_dir).with_loads(loads)
    series = recent.build_active_pair_series(
        tables.raw_history(), [SALES], cycle.recent_anchors(8), cycle
    )
    by_weekday = series.selectExpr("*", "explode(sequence(0, 6)) AS dow_index")
    return select_features(
        by_weekday,
        [*PAIR_KEYS, "anchor", "dow_index"],
        recent.weekday_distribution("dow_index"),
    )


def promo_conditional_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Summarize recent sales separately for promoted and non-promoted days, giving a model a baseline for each."""
    input_channels = recent.promo_conditional_channels(SALES)
    features = build_window_features(recent.promo_conditional, recent.WINDOWS)
    return _compute_window_features(
        Tables(spark, data_dir).with_loads(loads).raw_panel(),
        input_channels,
        7,
        features,
        origin,
    )


def promo_scale_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute each pair's multiplicative and additive promotion uplift, using only days with a sales record."""
    tables = Tables(spark, data_dir).with_loads(loads)
    return _compute_window_features(
        tables.raw_history(), recent.ROW_CHANNELS, 8, recent.promo_response(), origin
    )


def recency_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute the frequency and recency of each pair's sales and promotions, and count days with missing data."""
    input_channels = [
        channels.SOLD,
        PROMOTED,
        channels.HAS_SALES_RECORD,
        channels.HAS_PROMO_FLAG,
    ]
    features = build_window_features(
        recent.recency, recent.WINDOWS[1:]
    ) | build_window_features(recent.coverage, (7, 14, 30))
    return _compute_window_features(
        Tables(spark, data_dir).with_loads(loads).raw_panel(),
        input_channels,
        7,
        features,
        origin,
    )


def promo_outlook_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute promotion schedule features around the anchor: flags, duration and end day."""
    tables = Tables(spark, data_dir).with_loads(loads)
    return _compute_window_features(
        tables.raw_panel(), [PROMOTED], 7, recent.promo_timing_features(), origin
    )


def shifted_mean_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute each pair's sales lags and its rolling means as of each of the last 14 days."""
    return _compute_window_features(
        Tables(spark, data_dir).with_loads(loads).raw_history(),
        [SALES],
        9,
        recent.path(),
        origin,
    )


def two_year_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute seasonal features from one and two years before the anchor, for pairs with sales since May 2014."""
    # The two-year windows use a 729-day lag, and the seven-week profile starts 30 days before that.
    one_year_lag = SALES.shift(-YEAR_DAYS)
    two_year_lag = SALES.shift(-729)
    features = {
        **window_means(two_year_lag, (7, 14, 21, 30), "l2y_mean"),
        **{
            f"l2y_dow3w_{i}": two_year_lag.shift(i + 3 * 7).weekday_mean(3)
            for i in range(7)
        },
        **{
            f"l2y_dow8w_{i}": two_year_lag.shift(i + 7 * 7 - 30).weekday_mean(7)
            for i in range(7)
        },
        **{
            f"ly_next_{days}": one_year_lag.shift(days).mean(days)
            for days in (7, 14, 21)
        },
        "ly_day_share": f"try_divide({YEAR_DAYS} * {one_year_lag.on(0)}, {SALES.mean(YEAR_DAYS)})",
    }
    cycle = ForecastCycle(origin)
    history = Tables(spark, data_dir).with_loads(loads).raw_history()
    anchors = cycle.seasonal_anchors(years=1)
    series = series_at(
        history,
        PAIR_KEYS,
        [SALES],
        anchors,
        back=729 + 30,
        sold_since=cycle.moved(date(2014, 5, 7)),
    )
    return select_features(series, [*PAIR_KEYS, "anchor"], features)


def staged_horizon_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Build one training row per pair, anchor and horizon whose label is already known.

    Short horizons therefore get more recent anchors than long ones. Each row has promotion, weekday
    and prior-year features for its own target date only.
    """
    panel = Tables(spark, data_dir).with_loads(loads).raw_panel()
    cycle = ForecastCycle(origin)
    series = recent.build_active_pair_series(
        panel, [SALES, PROMOTED], cycle.staged_anchors(horizon=0), cycle, back=YEAR_DAYS
    )
    max_labeled_horizon = (
        f"least({HORIZON}, datediff(DATE '{cycle.moved(HISTORY_END)}', anchor)) - 1"
    )
    features = {
        "target_date": "date_add(anchor, horizon)",
        "label_log": SALES.shift("horizon").on(0),
        "promo": PROMOTED.shift("horizon").on(0),
        "ly_day": SALES.shift("horizon").on(-YEAR_DAYS),
        **window_means(SALES, (7, 30, 140)),
        **{
            f"dow_{weeks}": SALES.shift("horizon % 7").weekday_mean(weeks)
            for weeks in (4, 20, 52)
        },
    }
    by_horizon = series.selectExpr(
        "*", f"explode(sequence(0, {max_labeled_horizon})) AS horizon"
    )
    return select_features(by_horizon, [*PAIR_KEYS, "anchor", "horizon"], features)


def class_promo_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute sales and competing promotions in each pair's store and item class, for items in ``products``."""
    tables = Tables(spark, data_dir).with_loads(loads)
    cycle = ForecastCycle(origin)
    panel = tables.raw_panel()
    products = tables.read("products")
    anchors = cycle.recent_anchors(8)
    promo_flags = _compute_window_features(
        panel, [PROMOTED], 8, {"promo": PROMOTED.span(0, HORIZON)}, origin
    )
    pairs = promo_flags.join(products, "item_nbr").select(
        *promo_flags.columns, "item_class"
    )
    return context.with_shelf_competition(pairs, panel, products, anchors, cycle).drop(
        "item_class", "promo"
    )


def group_context_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute statistics of total sales for each pair's item, store-class and city-item groups.

    Aggregates over many pairs show a trend sooner than one pair's noisy daily sales. A pair whose item or store is
    missing from the dimension tables is kept, with nulls for the unmatched groups.
    """
    tables = Tables(spark, data_dir).with_loads(loads)
    cycle = ForecastCycle(origin)
    dimensions = tables.lists()
    anchors = cycle.recent_anchors(7)
    prefixes = {"item": "item", "store_class": "storeclass", "city_item": "cityitem"}
    feature_sets = [
        build_window_array_features(
            partial(recent.trailing_spread, TOTAL_SALES), recent.WINDOWS[:-1]
        ),
        {f"promo_{days}": PROMO_COUNT.total(days) for days in (14, 60, 140)},
        {
            f"dow_{weeks}": channels.weekday_profile(TOTAL_SALES, weeks)
            for weeks in (4, 20)
        },
    ]
    features = {
        name: sql for feature_set in feature_sets for name, sql in feature_set.items()
    }
    history = with_attributes(tables.history(["item_nbr"]), *dimensions)
    input_channels = [TOTAL_SALES, TOTAL_SALES.power(2), PROMO_COUNT]
    group_stats = context.group_features(
        history, list(prefixes), input_channels, anchors, features, cycle
    )
    pairs = with_attributes(
        get_active_pairs(tables.raw("daily_sales"), cycle), *dimensions
    )
    enriched_pairs = with_group_columns(
        pairs.withColumn("anchor", F.explode(F.lit(anchors))), group_stats, prefixes
    )
    feature_cols = [
        f"{prefix}_{name}"
        for feature_set in feature_sets
        for prefix in prefixes.values()
        for name in feature_set
    ]
    return enriched_pairs.selectExpr(*PAIR_KEYS, "anchor", *feature_cols)


def summer_month_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute calendar features and each pair's June and July averages for summer sales rows and future rows."""
    return context.summer_rows(
        Tables(spark, data_dir).with_loads(loads).panel(), origin
    ).drop("row_id")


def _compute_window_features(
    panel: DataFrame,
    input_channels: Sequence[Channel],
    weeks: int,
    features: Features,
    origin: date,
) -> DataFrame:
    cycle = ForecastCycle(origin)
    series = recent.build_active_pair_series(
        panel, input_channels, cycle.recent_anchors(weeks), cycle
    )
    return select_features(series, [*PAIR_KEYS, "anchor"], features)

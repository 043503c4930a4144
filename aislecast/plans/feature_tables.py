"""Jobs that build and store the feature tables of the daily and weekly models.

Set ``loads`` to the output directory of ``upsert_sales_feed`` to build them from the history stored there.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.features import daily, weekly
from aislecast.features.channels import MEAN_SALES
from aislecast.operators.calendar import NEARBY_DAYS, READINGS, weather_around
from aislecast.operators.promotions import clear_wednesday_flags
from aislecast.operators.series import select_features, series_at
from aislecast.plans.outputs import store_feature_tables, store_snapshot
from aislecast.session import run_concurrently
from aislecast.sources.tables import Tables
from aislecast.sources.workspace import Workspace
from aislecast.timeline import FORECAST_START, HORIZON, YEAR_DAYS, ForecastCycle


def store_item_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Write each pair's 118 features and 16 labels at every anchor, with Wednesday promotion flags cleaned."""
    tables = Tables(spark, data_dir, cycle=ForecastCycle(origin)).with_loads(loads)
    return _store_daily_features(
        tables,
        output_dir,
        "store_item_features",
        daily.pair_block(tables.raw_panel(), tables.cycle),
    )


def item_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Write the level, weekday profile and trends of each item's average sales per selling store."""
    tables = Tables(spark, data_dir, cycle=ForecastCycle(origin)).with_loads(loads)
    features_df = daily.ITEM.build(tables.history(["item_nbr"]), tables.cycle)
    return _store_daily_features(tables, output_dir, "item_features", features_df)


def store_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Write the level and weekday profile of each store's average sales per selling item."""
    tables = Tables(spark, data_dir, cycle=ForecastCycle(origin)).with_loads(loads)
    return _store_daily_features(
        tables,
        output_dir,
        "store_features",
        daily.STORE.build(tables.history(), tables.cycle),
    )


def store_family_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Write the level and weekday profile of each product family's average sales in each store."""
    tables = Tables(spark, data_dir, cycle=ForecastCycle(origin)).with_loads(loads)
    features_df = daily.FAMILY.build(_read_sales_with_products(tables), tables.cycle)
    return _store_daily_features(
        tables, output_dir, "store_family_features", features_df
    )


def class_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Write the level and weekday profile of each product class's average sales across all stores."""
    tables = Tables(spark, data_dir, cycle=ForecastCycle(origin)).with_loads(loads)
    return _store_daily_features(
        tables,
        output_dir,
        "class_features",
        daily.CLASS.build(_read_sales_with_products(tables), tables.cycle),
    )


def class_season_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Write seasonality features per class and forecast day, from the same day and week in the last two years."""
    tables = Tables(spark, data_dir, cycle=ForecastCycle(origin)).with_loads(loads)
    anchors = tables.cycle.seasonal_anchors(years=1)
    series = series_at(
        _read_sales_with_products(tables),
        ["item_class"],
        [MEAN_SALES],
        anchors,
        back=2 * YEAR_DAYS,
    )
    features = {}
    for prefix, years in (("ly", 1), ("l2y", 2)):
        lagged_sales = MEAN_SALES.shift(-YEAR_DAYS * years)
        features[f"{prefix}_sum"] = lagged_sales.shift(YEAR_DAYS).total(YEAR_DAYS)
        features[f"{prefix}_day"] = lagged_sales.shift("horizon").on(0)
        features[f"{prefix}_week"] = lagged_sales.shift(
            "horizon - horizon % 7 + 7"
        ).total(7)
    for period in ("day", "week"):
        features[f"{period}_share"] = (
            f"try_divide({features[f'ly_{period}']}, {features['ly_sum']})"
        )
    by_horizon = series.selectExpr(
        "*", f"explode(sequence(0, {HORIZON - 1})) AS horizon"
    )
    features_df = select_features(
        by_horizon, ["item_class", "anchor", "horizon"], features
    )
    return _store_daily_features(
        tables, output_dir, "class_season_features", features_df
    )


def weather_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    step: int = -1,
    origin: date = FORECAST_START,
) -> DataFrame:
    """Write weather features for the 16 days up to each anchor, latest first, with three days of lags and leads.

    Suffix 3 is the day itself, 0 is three days later and 6 is three days earlier. Missing readings default to 0.
    With ``step`` 1 the 16 days run forward instead, for a table that holds a weather forecast.
    """
    tables = Tables(spark, data_dir, cycle=ForecastCycle(origin))
    anchors = tables.cycle.seasonal_anchors(years=2)
    anchor_days = spark.range(HORIZON, numPartitions=1).select(
        F.explode(F.lit(anchors)).alias("anchor"),
        F.col("id").cast("int").alias("day_index"),
    )
    weather = weather_around(tables.read("weather_days"))
    readings = [
        f"coalesce({reading}_{suffix}, 0) AS {reading}_{index}"
        for reading in READINGS
        for index, suffix in enumerate(reversed(NEARBY_DAYS.values()))
    ]
    joined_df = anchor_days.join(
        weather,
        F.date_add("anchor", F.col("day_index") * step) == F.col("salesdate"),
        "left",
    )
    return _store_daily_features(
        tables,
        output_dir,
        "weather_features",
        joined_df.selectExpr("anchor", "day_index", *readings),
    )


def assemble_training_frame(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Join the pair, item, store and store-family feature blocks into the daily model's weighted training frame.

    The snapshot and the blocks are stored as intermediate stages, and a rerun reuses the completed ones.
    """
    out = Workspace(spark, output_dir)
    training_df = build_staged_training_frame(
        Tables(spark, data_dir, cycle=ForecastCycle(origin)).with_loads(loads), out
    )
    counts = training_df.groupBy(F.col("anchor").cast("string")).count()
    out.report("rows_per_anchor", dict(sorted(counts.collect())))
    return training_df


def build_staged_training_frame(tables: Tables, out: Workspace) -> DataFrame:
    """The daily model's frame, on top of whichever of its stages the workspace already holds."""
    out.insist_on("origin", tables.cycle.origin)
    panel = tables.panel()
    snapshot = out.load("snapshot", panel.schema)
    if snapshot is None:
        snapshot = store_snapshot(out, clear_wednesday_flags(panel, tables.cycle))
    return build_staged_frame_at_anchors(
        tables, out, snapshot, tables.cycle.seasonal_anchors()
    )


def build_staged_frame_at_anchors(
    tables: Tables, out: Workspace, panel: DataFrame, anchors: Sequence[date]
) -> DataFrame:
    """Stage a panel's four feature blocks at the given anchors and join them into the daily model's frame."""
    history = panel.filter(F.col("frame") == "train")
    products = tables.read("products")
    cycle = tables.cycle
    builders = {
        "pair_block": lambda: daily.pair_block(panel, cycle, anchors),
        "item_block": lambda: daily.ITEM.build(history, cycle, anchors),
        "store_block": lambda: daily.STORE.build(history, cycle, anchors),
        "family_block": lambda: daily.FAMILY.build(
            history.join(products, "item_nbr"), cycle, anchors
        ),
    }
    feature_blocks = run_concurrently(
        out.spark, lambda name: out.stage(name, builders[name]), builders
    )
    return daily.assemble(*feature_blocks, products, cycle)


def weekly_store_item_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Write each pair's weekly levels, trends, promoted weeks and two weekly labels per anchor week."""
    tables = Tables(spark, data_dir).with_loads(loads)
    cycle = weekly.WeeklyCycle.of(tables.read("fiscal_weeks"), ForecastCycle(origin))
    return _store_weekly_features(
        cycle,
        output_dir,
        "weekly_store_item_features",
        weekly.pair_block(tables.raw_panel(), cycle),
    )


def weekly_item_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Write the weekly levels and trends of each item's chain-wide sales per anchor week."""
    tables = Tables(spark, data_dir).with_loads(loads)
    cycle = weekly.WeeklyCycle.of(tables.read("fiscal_weeks"), ForecastCycle(origin))
    features_df = weekly.item_block(tables.history(["item_nbr"]), cycle)
    return _store_weekly_features(
        cycle, output_dir, "weekly_item_features", features_df
    )


def _read_sales_with_products(tables: Tables) -> DataFrame:
    return tables.history(["item_nbr"]).join(tables.read("products"), "item_nbr")


def _store_daily_features(
    tables: Tables, output_dir: str | None, name: str, features_df: DataFrame
) -> DataFrame:
    out = Workspace(tables.spark, output_dir)
    return store_feature_tables(
        out,
        name,
        features_df,
        "anchor",
        tables.cycle.holdout_start,
        tables.cycle.origin,
    )


def _store_weekly_features(
    cycle: weekly.WeeklyCycle, output_dir: str | None, name: str, features_df: DataFrame
) -> DataFrame:
    out = Workspace(features_df.sparkSession, output_dir)
    return store_feature_tables(
        out, name, features_df, "wknum", cycle.holdout, cycle.forecast
    )

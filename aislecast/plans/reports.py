"""Planning reports: assortment, promotions, trends and hierarchy rollups.

``origin`` is the first day of the forecast. "Current year" and the default dates of jobs that take an origin are
relative to it. Set ``loads`` to the output directory of ``upsert_sales_feed`` to use the sales history stored there.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.functions.scalar import (
    ascii_upper,
    log_units,
    mean_units,
    clip_non_negative,
    or_zero,
)
from aislecast.operators import calendar, hierarchy, lifecycle, overrides, promotions
from aislecast.operators.panel import get_active_pairs, get_distinct_pairs
from aislecast.session import run_concurrently
from aislecast.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS
from aislecast.sources.tables import Tables
from aislecast.sources.workspace import Workspace
from aislecast.timeline import FORECAST_START, ForecastCycle

# The hierarchy levels at which sales are aggregated.
SALES_GRAINS = [
    "store",
    "item",
    "class",
    "perishable",
    "family_item",
    "cluster_item",
    "state_item",
    "type_item",
    "city_item",
    "perishable_class",
    "type_class",
    "city_class",
    "state_class",
    "cluster_class",
    "state_cluster",
    "cluster_store",
    "class_store",
]
# The hierarchy levels at which store traffic is aggregated.
TRAFFIC_GRAINS = [
    "store",
    "family_item",
    "type_item",
    "cluster_item",
    "type_class",
    "perishable_class",
    "city_class",
    "state_class",
    "cluster_class",
    "cluster_store",
    "class_store",
]
# Offsets in fiscal periods before the origin. Each ratio compares the period at that offset with the preceding one.
PERIOD_RATIOS = {"ratio_ty_lm": 3, "ratio_ly_tm": 14}
# Base cycle defaults: the end of the uplift window, and the cutoffs for discontinued and recently launched pairs.
UPLIFT_UNTIL = date(2017, 5, 31)
SILENT_SINCE = date(2017, 5, 15)
RECENT_AFTER = date(2017, 7, 1)


def promo_uplift(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date | None = None,
    last: date | None = None,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute each pair's ratio of log sales on promoted days to non-promoted days within its lifetime."""
    cycle = ForecastCycle(origin)
    first = first or cycle.year_start
    last = last or cycle.moved(UPLIFT_UNTIL)
    return promotions.uplift(
        Tables(spark, data_dir).with_loads(loads).raw_panel(), first, last
    )


def fiscal_period_ratios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute each pair's period-over-period growth for the latest fiscal period and the upcoming period a year ago.

    Only non-null ratios are stored and exported; the returned DataFrame fills nulls with 0.
    """
    tables = Tables(spark, data_dir).with_loads(loads)
    workspace = Workspace(spark, output_dir)
    sales, days = tables.raw("daily_sales"), calendar.fiscal_days(
        tables.read("fiscal_weeks")
    )
    days, current_period = days.withColumn(
        "period", calendar.running_period()
    ), calendar.period_of(days, origin)

    def compute_and_export_ratio(name: str) -> DataFrame:
        periods = [
            current_period - PERIOD_RATIOS[name] - 1,
            current_period - PERIOD_RATIOS[name],
        ]
        period_sales = calendar.on_days(
            sales, days.filter(F.col("period").isin(periods))
        ).dropDuplicates([*PAIR_DAY_KEYS, "period"])
        earlier_total, later_total = (
            or_zero(F.sum(F.when(F.col("period") == period, log_units())))
            for period in periods
        )
        ratios = (
            period_sales.groupBy(*PAIR_KEYS)
            .agg(F.try_divide(later_total, earlier_total).alias(name))
            .dropna()
        )
        return workspace.export_and_read(name, workspace.store(name, ratios))

    pairs = get_distinct_pairs(sales)
    for ratio in run_concurrently(spark, compute_and_export_ratio, PERIOD_RATIOS):
        pairs = pairs.join(ratio, PAIR_KEYS, "left")
    return pairs.fillna(0.0, list(PERIOD_RATIOS))


def discontinued_series_report(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Return the forecasts and historical sales statistics of pairs with no sales after ``cutoff``."""
    tables = Tables(spark, data_dir).with_loads(loads)
    cutoff = cutoff or ForecastCycle(origin).moved(SILENT_SINCE)
    discontinued = lifecycle.compute_lifecycle_stats(tables.read("daily_sales")).filter(
        F.col("last_date") <= cutoff
    )
    total_units = F.col("total_units")
    lifecycle_cols = ["first_date", "last_date", "span_days", "total_units"]
    return (
        overrides.with_base_forecast(
            tables.read("future_days").join(discontinued, PAIR_KEYS),
            tables.read("forecast_files"),
        )
        .withColumnRenamed("base", "fcst")
        .select(
            "row_id",
            *PAIR_DAY_KEYS,
            "fcst",
            *lifecycle_cols,
            mean_units(total_units, F.col("span_days")).alias("avg_per_day"),
            mean_units(total_units, F.col("n_rows")).alias("avg_per_row"),
        )
    )


def assortment_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    recent_after: date | None = None,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Return the assortment's 'new', 'dropped' and 'recent' (recently launched) pairs with their lifetime units."""
    tables = Tables(spark, data_dir).with_loads(loads)
    recent_after = recent_after or ForecastCycle(origin).moved(RECENT_AFTER)
    forecast_pairs = get_distinct_pairs(tables.read("future_days")).withColumn(
        "on_offer", F.lit(True)
    )
    pairs = lifecycle.compute_lifecycle_stats(tables.read("daily_sales")).join(
        forecast_pairs, PAIR_KEYS, "full"
    )
    change_kinds = F.array(
        F.when(F.isnull("first_date"), "new"),
        F.when(F.isnull("on_offer"), "dropped"),
        F.when(F.col("first_date") > recent_after, "recent"),
    )
    return pairs.select(
        F.explode(F.array_compact(change_kinds)).alias("change_kind"),
        *PAIR_KEYS,
        "total_units",
    )


def family_forecast_review(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compare each family's daily log sales with its holdout and future forecasts to reveal level shifts."""
    tables = Tables(spark, data_dir).with_loads(loads)
    # Only days with sales or future rows are reported; days with only holdout forecasts are filtered out.
    is_reported = F.lit(True).alias("shown")
    item_day_keys = ["item_nbr", "salesdate"]
    actuals = tables.read("daily_sales").select(
        *item_day_keys, is_reported, log_units().alias("log_sales")
    )
    base_forecast = overrides.select_forecast_file(tables.read("forecast_files"))
    future = tables.read("future_days").join(base_forecast, "row_id", "left")
    forecasts = future.select(
        *item_day_keys, is_reported, F.col("unit_sales").alias("pred_sales")
    ).unionByName(
        tables.read("holdout_forecast").select(*item_day_keys, "pred_sales"),
        allowMissingColumns=True,
    )
    totals = (
        actuals.unionByName(forecasts, allowMissingColumns=True)
        .join(tables.read("products"), "item_nbr")
        .groupBy("item_family", "salesdate")
        .agg(
            F.max("shown").alias("shown"),
            or_zero(F.sum("log_sales")).alias("log_sales"),
            F.sum(F.when(F.isnotnull("pred_sales"), log_units("pred_sales"))).alias(
                "log_forecast"
            ),
        )
    )
    days = calendar.reporting_days(tables.read("fiscal_weeks"), ForecastCycle(origin))
    totals_with_calendar = totals.filter("shown").join(F.broadcast(days), "salesdate")
    calendar_cols = [
        "yearplusweekno",
        "fiscalyear",
        "fiscalperiod",
        "fiscalweek",
        "daynumber",
    ]
    return totals_with_calendar.select(
        "item_family", "salesdate", *calendar_cols, "log_sales", "log_forecast"
    )


def class_day_peak_report(
    spark: SparkSession,
    data_dir: str,
    *,
    family: str = "DRY PANTRY",
    first: date = date(2017, 7, 30),
    last: date = date(2017, 8, 2),
    loads: str | None = None,
) -> DataFrame:
    """Sum a family's daily units by class to explain a peak. ``family`` is matched ignoring case and trailing spaces."""
    tables = Tables(spark, data_dir).with_loads(loads)
    items = tables.read("products").filter(
        ascii_upper(F.rtrim("item_family")) == ascii_upper(F.rtrim(F.lit(family)))
    )
    sales = tables.sales_between(first, last).join(items, "item_nbr")
    return sales.groupBy("item_class", "salesdate").agg(
        F.sum("unit_sales").alias("total_units")
    )


def sales_month_crosstab(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2013,
    last_year: int = 2017,
    loads: str | None = None,
) -> DataFrame:
    """Pivot each pair's monthly units by year for the dashboard, excluding pairs missing from the dimension tables."""
    tables = Tables(spark, data_dir).with_loads(loads)
    sales = tables.sales_between(date(first_year, 1, 1), date(last_year, 12, 31))
    year_aggs = {
        f"units_{year}": F.sum(
            F.when(F.col("year_no") == year, clip_non_negative("unit_sales"))
        )
        for year in range(first_year, last_year + 1)
    }
    monthly_sales = (
        sales.withColumns(
            {"year_no": F.year("salesdate"), "month_no": F.month("salesdate")}
        )
        .groupBy(*PAIR_KEYS, "month_no")
        .agg(*[total.alias(name) for name, total in year_aggs.items()])
    )
    enriched_sales = hierarchy.with_attributes(monthly_sales, *tables.lists(), "inner")
    return enriched_sales.select(
        *PAIR_KEYS, "month_no", "city", "item_family", *year_aggs
    )


def hierarchy_sales_rollups(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Aggregate the current year's daily log sales and row counts at 17 hierarchy levels."""
    tables = Tables(spark, data_dir).with_loads(loads)
    sales = tables.history(["item_nbr"]).filter(
        F.col("salesdate") >= ForecastCycle(origin).year_start
    )
    enriched_sales = hierarchy.with_attributes(
        sales.withColumn("n_rows", F.lit(1)), *tables.lists()
    )
    return hierarchy.aggregate_daily_totals(
        enriched_sales, SALES_GRAINS, ["log_sales", "n_rows"]
    )


def hierarchy_traffic_rollups(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Aggregate the current year's daily store traffic exposure over each group's pairs at 11 hierarchy levels."""
    tables = Tables(spark, data_dir).with_loads(loads)
    members = hierarchy.with_attributes(
        get_active_pairs(tables.raw("daily_sales"), ForecastCycle(origin)),
        *tables.lists(),
    )
    traffic = tables.read("store_traffic").filter(
        F.col("salesdate") >= ForecastCycle(origin).year_start
    )
    return hierarchy.compute_traffic_exposure(members, traffic, TRAFFIC_GRAINS)


def sales_weather_context(
    spark: SparkSession, data_dir: str, *, loads: str | None = None
) -> DataFrame:
    """Join each store's daily log sales to the surrounding week's weather, keeping days with complete weather data."""
    tables = Tables(spark, data_dir).with_loads(loads)
    store_sales = (
        tables.read("daily_sales")
        .groupBy("store_nbr", "salesdate")
        .agg(F.sum(log_units()).alias("log_sales"))
    )
    weather = calendar.weather_around(tables.read("weather_days"))
    complete_weather = weather.filter(
        F.col("days_present") == len(calendar.NEARBY_DAYS)
    ).drop("days_present")
    return store_sales.join(complete_weather, "salesdate").selectExpr(
        *store_sales.columns, *complete_weather.drop("salesdate").columns
    )


def approx_assortment_counts(
    spark: SparkSession, data_dir: str, *, loads: str | None = None
) -> DataFrame:
    """Compute approximate distinct counts of items and pairs with sales, per family and month.

    Theta sketches are exact up to 16,384 values and within about 1% beyond. They depend only on the
    set of values, so duplicates and row order have no effect, and only the sketches are shuffled.
    """
    tables = Tables(spark, data_dir).with_loads(loads)
    sketch_inputs = {
        "approx_items": F.col("item_nbr"),
        "approx_pairs": F.xxhash64(*PAIR_KEYS),
    }
    return (
        tables.raw("daily_sales")
        .join(tables.read("products"), "item_nbr")
        .groupBy("item_family", F.trunc("salesdate", "month").alias("month_start"))
        .agg(
            *[
                F.theta_sketch_estimate(F.theta_sketch_agg(col, 14)).alias(name)
                for name, col in sketch_inputs.items()
            ]
        )
    )


def product_mix_report(
    spark: SparkSession, data_dir: str, *, loads: str | None = None
) -> DataFrame:
    """Summarize listed and selling items, pairs, rows and units by family and class to show where data is sparse."""
    tables = Tables(spark, data_dir).with_loads(loads)
    metric_cols = ["n_rows", "promo_rows", "total_units"]
    pair_stats = lifecycle.compute_lifecycle_stats(tables.read("daily_sales"))
    item_stats = pair_stats.groupBy("item_nbr").agg(
        F.count("*").alias("n_pairs"),
        *[F.sum(name).alias(name) for name in metric_cols],
    )
    return (
        tables.read("products")
        .join(item_stats, "item_nbr", "left")
        .groupBy("item_family", "item_class")
        .agg(
            F.count("*").alias("listed_items"),
            F.count("n_pairs").alias("selling_items"),
            *[or_zero(F.sum(name)).alias(name) for name in ("n_pairs", *metric_cols)],
        )
    )


def lifecycle_forecast_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Summarize pairs, future rows and base forecast by lifecycle code to show reliance on little or no history."""
    tables = Tables(spark, data_dir).with_loads(loads)
    base_forecast = overrides.with_base_forecast(
        tables.read("future_days"), tables.read("forecast_files")
    )
    forecasts = base_forecast.groupBy(*PAIR_KEYS).agg(
        F.sum("base").alias("units"), F.count_if(F.col("base") == 0).alias("zeros")
    )
    return (
        lifecycle.assign_lifecycle_codes(tables.raw_panel(), ForecastCycle(origin))
        .join(forecasts, PAIR_KEYS, "left")
        .groupBy("life")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("future_rows").alias("future_rows"),
            or_zero(F.sum("zeros")).alias("zero_rows"),
            or_zero(F.sum("units")).alias("forecast_units"),
        )
    )

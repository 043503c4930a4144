"""Transformations that reshape the sales panel from ``Tables.panel``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislecast.functions.scalar import is_true, log_units, clip_non_negative
from aislecast.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS, UNITS
from aislecast.timeline import DEFAULT_CYCLE, ForecastCycle


def deduplicate_pair_days(panel: DataFrame) -> DataFrame:
    """Deduplicate to one row per pair and day, keeping a promotion flag set in either frame."""
    deduplicated = panel.groupBy(*PAIR_DAY_KEYS).agg(
        *[F.max(name).alias(name) for name in ("unit_sales", "onpromotion")]
    )
    return deduplicated.withColumn(
        "log_sales", F.when(F.isnotnull("unit_sales"), log_units())
    )


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Fill in missing dates between each pair's first and last row, with ``units`` and ``promo`` set to 0.

    Each row is exploded into the dates up to the next row, so only the sparse input is shuffled.
    """
    next_date = F.lead("salesdate").over(
        Window.partitionBy(*PAIR_KEYS).orderBy("salesdate")
    )
    with_gaps = deduplicate_pair_days(panel).withColumn(
        "gap", F.coalesce(F.datediff(next_date, "salesdate") - 1, F.lit(0))
    )
    is_recorded = F.col("step") == 0
    return with_gaps.withColumn("step", F.explode(F.sequence(F.lit(0), "gap"))).select(
        *PAIR_KEYS,
        F.date_add("salesdate", "step").alias("salesdate"),
        clip_non_negative(F.when(is_recorded, F.col("unit_sales"))).alias("units"),
        (is_recorded & is_true("onpromotion")).cast("int").alias("promo"),
    )


def actual_and_forecast(
    sales: DataFrame, future: DataFrame, forecast: DataFrame, lifecycle_codes: DataFrame
) -> DataFrame:
    """Union actual sales with the future rows covered by ``forecast``, and join ``life`` from ``lifecycle_codes``."""
    zero = F.lit(0).cast(UNITS)
    actual_rows = sales.withColumns(
        {"kind": F.lit("actual"), "units": F.col("unit_sales"), "fcst": zero}
    )
    forecast_rows = future.join(forecast, "row_id").withColumns(
        {
            "kind": F.lit("forecast"),
            "units": zero,
            "fcst": F.round("unit_sales", 3).cast(UNITS),
        }
    )
    combined = actual_rows.unionByName(forecast_rows).join(
        lifecycle_codes.select(*PAIR_KEYS, "life"), PAIR_KEYS, "left"
    )
    return combined.select(
        "kind",
        *PAIR_DAY_KEYS,
        "units",
        "fcst",
        is_true("onpromotion").cast("int").alias("promo"),
        "life",
    )


def get_distinct_pairs(df: DataFrame) -> DataFrame:
    return df.select(*PAIR_KEYS).distinct()


def get_active_pairs(
    sales: DataFrame, cycle: ForecastCycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the pairs with at least one sales row in the cycle's year."""
    return get_distinct_pairs(sales.filter(F.col("salesdate") >= cycle.year_start))

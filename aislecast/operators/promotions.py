"""Promotion pattern detection and cleanup of uninformative promotion flags.

The point of sale only records a promotion together with a sale. A missing flag for an always-promoted pair
therefore suggests a day without sales, while a flag that is always set gives a model no signal.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.functions.scalar import WEDNESDAY, is_true, is_wednesday, or_zero
from aislecast.operators.lifecycle import compute_lifecycle_stats
from aislecast.operators.panel import deduplicate_pair_days
from aislecast.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS
from aislecast.timeline import DEFAULT_CYCLE, ForecastCycle, add_days

# Pairs first sold after this date have too little history to show a promotion response.
TOO_NEW_AFTER = date(2017, 5, 1)


def promoted_wednesday_predicate(cycle: ForecastCycle = DEFAULT_CYCLE) -> str:
    """The test of ``wednesday_promoted_pairs`` on one row of a panel, in SQL; null for a row that has no say."""
    is_eligible = f"log_sales IS NOT NULL AND salesdate > DATE '{cycle.year_start}' AND weekday(salesdate) = {WEDNESDAY}"
    return f"if({is_eligible}, onpromotion <=> true, NULL)"


def wednesday_promoted_pairs(
    sales: DataFrame, cycle: ForecastCycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the pairs promoted on every Wednesday they sold in the cycle's year, with their ``wednesday_rows``."""
    wednesday_sales = sales.filter(
        (F.col("salesdate") > cycle.year_start) & is_wednesday()
    ).dropDuplicates(PAIR_DAY_KEYS)
    always_promoted = compute_lifecycle_stats(wednesday_sales).filter(
        F.col("promo_rows") == F.col("n_rows")
    )
    return always_promoted.select(*PAIR_KEYS, F.col("n_rows").alias("wednesday_rows"))


def find_heavily_promoted_pairs(
    sales: DataFrame, cycle: ForecastCycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the pairs that were promoted on most of their selling days or have too little history to assess."""
    is_mostly_promoted = F.col("promo_rows") * 2 > F.col("n_rows")
    return (
        compute_lifecycle_stats(sales)
        .filter(is_mostly_promoted | (F.col("first_date") > cycle.moved(TOO_NEW_AFTER)))
        .select(*PAIR_KEYS)
    )


def clear_promo_flags(
    df: DataFrame, pairs: DataFrame, date_filter: Column | bool = True
) -> DataFrame:
    """Set ``onpromotion`` to false for ``pairs``. ``is_reset`` marks those rows; ``flag_before`` keeps the old flag."""
    is_reset = is_true("is_reset") & date_filter
    joined = df.join(
        pairs.select(*PAIR_KEYS, F.lit(True).alias("is_reset")), PAIR_KEYS, "left"
    )
    return joined.withColumns(
        {
            "is_reset": is_reset,
            "flag_before": F.col("onpromotion"),
            "onpromotion": F.when(is_reset, False).otherwise(F.col("onpromotion")),
        }
    )


def clear_wednesday_flags(
    panel: DataFrame, cycle: ForecastCycle = DEFAULT_CYCLE
) -> DataFrame:
    """Clear the Wednesday promotion flags of pairs that are promoted every Wednesday.

    The full history is scanned only once; the pairs are derived from the cycle's year alone.
    """
    pairs = wednesday_promoted_pairs(panel.filter(F.col("frame") == "train"), cycle)
    return clear_promo_flags(panel, pairs, is_wednesday()).drop("is_reset")


def find_wednesday_gaps(future: DataFrame, promoted_pairs: DataFrame) -> DataFrame:
    """Return the future Wednesdays on which an always-promoted pair has no promotion."""
    gaps = future.filter(is_wednesday() & ~F.col("onpromotion")).join(
        promoted_pairs, PAIR_KEYS
    )
    return gaps.select("row_id", *PAIR_DAY_KEYS, "wednesday_rows")


def continued_promotions(
    future: DataFrame, cycle: ForecastCycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return ``promo_start`` and ``promo_end`` for pairs promoted over most of the horizon, from its first days."""
    sale_date = F.col("salesdate")
    promo_periods = (
        future.filter("onpromotion")
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min(sale_date).alias("promo_start"),
            F.max(sale_date).alias("promo_end"),
            F.count_if(sale_date >= cycle.origin).alias("days"),
            F.count_if(
                sale_date.between(cycle.origin, add_days(cycle.origin, 2))
            ).alias("opening_days"),
        )
    )
    return promo_periods.filter(
        F.col("days").between(11, 15) & (F.col("opening_days") >= 2)
    ).drop("days", "opening_days")


def find_promotion_gaps(future: DataFrame, promo_periods: DataFrame) -> DataFrame:
    """Return the unpromoted future days that fall within a long-running promotion."""
    unpromoted = future.filter(~F.col("onpromotion")).join(promo_periods, PAIR_KEYS)
    in_period = F.col("salesdate").between(F.col("promo_start"), F.col("promo_end"))
    return unpromoted.filter(in_period).select(
        "row_id", *PAIR_DAY_KEYS, "promo_start", "promo_end"
    )


def uplift(panel: DataFrame, start: date, end: date) -> DataFrame:
    """Compute each pair's mean log sales on promoted and regular days, and their ratio, from ``start`` to ``end``.

    Missing dates within a pair's lifetime are regular days with zero sales. They are counted rather than generated.
    Rows outside the period only show that the lifetime extends beyond it, and are clamped to the day before or after.
    """
    sale_date = F.col("salesdate")
    clamped_date = F.least(
        F.greatest(sale_date, F.lit(add_days(start, -1))), F.lit(add_days(end, 1))
    )
    in_period = sale_date.between(start, end)
    is_promoted = is_true("onpromotion")
    totals = (
        deduplicate_pair_days(panel.withColumn("salesdate", clamped_date))
        .groupBy(*PAIR_KEYS)
        .agg(
            (
                F.datediff(
                    F.least(F.max(sale_date), F.lit(end)),
                    F.greatest(F.min(sale_date), F.lit(start)),
                )
                + 1
            ).alias("days"),
            F.count_if(in_period & is_promoted).alias("promo_days"),
            F.sum(F.when(in_period & is_promoted, or_zero("log_sales"))).alias(
                "promo_sales"
            ),
            F.sum(F.when(in_period & ~is_promoted, F.col("log_sales"))).alias(
                "regular_sales"
            ),
        )
    )
    means = totals.filter(
        (F.col("promo_days") > 0) & (F.col("regular_sales") > 0)
    ).select(
        *PAIR_KEYS,
        (F.col("regular_sales") / (F.col("days") - F.col("promo_days"))).alias(
            "avg_regular"
        ),
        (F.col("promo_sales") / F.col("promo_days")).alias("avg_promo"),
    )
    return means.withColumn("uplift", F.col("avg_promo") / F.col("avg_regular"))

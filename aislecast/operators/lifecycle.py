"""Lifecycle classification of store-item pairs by first and last sale date. Cutoffs shift with the forecast cycle."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.functions.scalar import mean_units
from aislecast.sources.schemas import PAIR_KEYS
from aislecast.timeline import DEFAULT_CYCLE, ForecastCycle

# Pairs first sold on or after this date get the "partial" lifecycle code.
PARTIAL_LIFE_FROM = date(2016, 8, 1)
# Pairs first sold on or before this date have the year of history that the mature segment's model needs.
MATURE_UNTIL = date(2016, 8, 10)
# Maps nominal days without a sale to the latest last-sale date that counts as discontinued.
DISCONTINUED_CUTOFFS = {
    90: date(2017, 5, 16),
    60: date(2017, 6, 16),
    45: date(2017, 7, 1),
    30: date(2017, 7, 15),
}


@dataclass(frozen=True)
class StopBand:
    """A last-sale date range that flags a pair as stopped if its mean sales exceed ``threshold``."""

    name: str
    last_sale_from: date
    last_sale_until: date
    threshold: int


# A shorter period of inactivity is only significant at a higher sales volume.
STOP_BANDS = (
    StopBand("early", date(2017, 7, 15), date(2017, 8, 3), 5),
    StopBand("late", date(2017, 8, 4), date(2017, 8, 9), 50),
)
STOP_EVIDENCE_AFTER = date(2017, 5, 1)
# (store, item) pairs that planners keep forecasting despite having no recent sales.
STOP_EXEMPTIONS = ((5, 30000001), (9, 30000001))
# An item that no store has sold after this date is idle.
ITEM_IDLE_AFTER = date(2017, 8, 10)


def get_sale_date_range(sales: DataFrame, is_sale: Column | None = None) -> DataFrame:
    """Return each pair's ``first_date`` and ``last_date``. ``sales`` may contain duplicates.

    If ``is_sale`` is given, the dates are computed from the matching rows and added to all rows with a window, which
    avoids a second scan for a join. As in a join, rows with a null store or item get null dates.
    """
    if is_sale is None:
        return sales.groupBy(*PAIR_KEYS).agg(
            F.min("salesdate").alias("first_date"),
            F.max("salesdate").alias("last_date"),
        )
    sale_date = F.when(
        is_sale & F.isnotnull("store_nbr") & F.isnotnull("item_nbr"), F.col("salesdate")
    )
    window = Window.partitionBy(*PAIR_KEYS)
    return sales.withColumns(
        {
            "first_date": F.min(sale_date).over(window),
            "last_date": F.max(sale_date).over(window),
        }
    )


def compute_lifecycle_stats(sales: DataFrame) -> DataFrame:
    """Compute each pair's date range, row counts and total units. ``sales`` must be deduplicated and may be a stream."""
    totals = sales.groupBy(*PAIR_KEYS).agg(
        F.min("salesdate").alias("first_date"),
        F.max("salesdate").alias("last_date"),
        F.count("*").alias("n_rows"),
        F.sum("unit_sales").alias("total_units"),
        F.count_if("onpromotion").alias("promo_rows"),
        # A bitmask counts distinct weekdays without a second shuffle, and works on streams.
        F.expr("bit_count(bit_or(shiftleft(1, weekday(salesdate))))").alias("weekdays"),
    )
    return totals.withColumn("span_days", F.datediff("last_date", "first_date") + 1)


def assign_lifecycle_codes(
    panel: DataFrame, cycle: ForecastCycle = DEFAULT_CYCLE
) -> DataFrame:
    """Assign each pair a ``life`` code: 'o' no longer offered, 'n' never sold, 'p' under a year old, 'm' mature."""
    in_history = F.col("frame") == "train"
    pairs = panel.groupBy(*PAIR_KEYS).agg(
        F.min(F.when(in_history, F.col("salesdate"))).alias("first_date"),
        F.count_if(in_history).alias("history_rows"),
        F.count_if(~in_history).alias("future_rows"),
    )
    lifecycle_code = (
        F.when(F.col("future_rows") == 0, "o")
        .when(F.col("history_rows") == 0, "n")
        .when(F.col("first_date") >= cycle.moved(PARTIAL_LIFE_FROM), "p")
        .otherwise("m")
    )
    return pairs.select(
        *PAIR_KEYS,
        lifecycle_code.alias("life"),
        "first_date",
        "history_rows",
        "future_rows"
    )


def with_segment(
    df: DataFrame, sales: DataFrame | Column, cycle: ForecastCycle = DEFAULT_CYCLE
) -> DataFrame:
    """Add the pair's modelling ``segment``: 'mature', 'partial' or 'new'.

    ``sales`` is the sales history or, if ``df`` already contains the full history, a predicate that selects it.
    """
    first_date = F.col("first_date")
    segment = (
        F.when(first_date.isNull(), "new")
        .when(first_date <= cycle.moved(MATURE_UNTIL), "mature")
        .otherwise("partial")
    )
    with_dates = (
        get_sale_date_range(df, sales)
        if isinstance(sales, Column)
        else df.join(get_sale_date_range(sales), PAIR_KEYS, "left")
    )
    return with_dates.select(*df.columns, segment.alias("segment"))


def is_discontinued(
    inactive_days: int = 30, cycle: ForecastCycle = DEFAULT_CYCLE
) -> Column:
    """Return whether ``last_date`` is roughly ``inactive_days`` or more days ago; null for pairs that never sold."""
    return F.col("last_date") <= cycle.moved(DISCONTINUED_CUTOFFS[inactive_days])


def find_stopped_sellers(
    sales: DataFrame,
    exempt_pairs: Sequence[tuple[int, int]] = STOP_EXEMPTIONS,
    cycle: ForecastCycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Return recent lifecycle statistics, ``band`` and ``avg_sales`` for high-volume pairs that stopped selling."""
    total_units = F.col("total_units")
    n_rows = F.col("n_rows")
    band_exprs = [
        F.when(
            F.col("last_date").between(
                cycle.moved(band.last_sale_from), cycle.moved(band.last_sale_until)
            )
            & (total_units > n_rows * band.threshold),
            band.name,
        )
        for band in STOP_BANDS
    ]
    recent_sales = sales.filter(F.col("salesdate") > cycle.moved(STOP_EVIDENCE_AFTER))
    for store, item in exempt_pairs:
        recent_sales = recent_sales.filter(
            (F.col("store_nbr") != store) | (F.col("item_nbr") != item)
        )
    stats = compute_lifecycle_stats(recent_sales).withColumns(
        {"band": F.coalesce(*band_exprs), "avg_sales": mean_units(total_units, n_rows)}
    )
    return stats.dropna(subset=["band"])


def compute_launch_totals(sales: DataFrame, since: date) -> DataFrame:
    """Compute ``total_units``, ``n_rows`` and ``n_pairs`` per item, over pairs first sold on or after ``since``.

    ``sales`` may contain duplicates: only the few rows in the launch period need to be deduplicated.
    """
    launched_pairs = get_sale_date_range(sales).filter(F.col("first_date") >= since)
    launch_sales = sales.filter(F.col("salesdate") >= since).dropDuplicates(
        [*PAIR_KEYS, "salesdate"]
    )
    pair_stats = compute_lifecycle_stats(launch_sales).join(
        launched_pairs, PAIR_KEYS, "left_semi"
    )
    return pair_stats.groupBy("item_nbr").agg(
        F.sum("total_units").alias("total_units"),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_pairs"),
    )


def with_idle_item(
    df: DataFrame, sales: DataFrame, cycle: ForecastCycle = DEFAULT_CYCLE
) -> DataFrame:
    """Add ``item_idle``, which is true if the item has no recent sales record in any store."""
    active_items = (
        sales.filter(F.col("salesdate") > cycle.moved(ITEM_IDLE_AFTER))
        .select("item_nbr")
        .distinct()
    )
    return df.join(
        active_items.withColumn("item_idle", F.lit(False)), "item_nbr", "left"
    ).fillna({"item_idle": True})

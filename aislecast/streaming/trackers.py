"""Streaming jobs. Each call processes the new files in ``inbox`` and returns the updated table.

Run them on a schedule with the same ``output_dir``, which holds the table and the streaming checkpoint.
Each row is counted exactly once, even if it is duplicated or late. The checkpoint fixes ``state_partitions`` on the
first call. The default is sized for the files present at that time, so set it explicitly if the data volume will
grow substantially: about one partition per two million sales rows, and at least one per core.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.functions import metrics
from aislecast.functions.scalar import log_units
from aislecast.operators import lifecycle, scoring
from aislecast.sources.files import materialize
from aislecast.sources.schemas import PAIR_KEYS, PAIR_DAY_KEYS
from aislecast.sources.tables import Tables
from aislecast.sources.workspace import Workspace
from aislecast.streaming.upkeep import (
    read_sales_stream,
    catch_up,
    deduplicate_sales_stream,
    create_stream_session,
)
from aislecast.timeline import FORECAST_START, ForecastCycle


def track_store_families(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str,
    files_per_batch: int = 1000,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update the daily average log sales per store and item family, used to build store-family features."""
    session = create_stream_session(spark, inbox, state_partitions)
    keys = ["store_nbr", "item_family", "salesdate"]
    totals_df = (
        deduplicate_sales_stream(
            read_sales_stream(session, inbox, files_per_batch).select(
                *PAIR_DAY_KEYS, "unit_sales"
            )
        )
        .join(Tables(session, data_dir).read("products"), "item_nbr")
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), F.sum(log_units()).alias("log_sales"))
        .withColumn("avg_log_sales", F.col("log_sales") / F.col("n_rows"))
    )
    return catch_up(totals_df, keys, Workspace(spark, output_dir), "store_family_days")


def track_series_life(
    spark: SparkSession,
    output_dir: str | None = None,
    *,
    inbox: str,
    files_per_batch: int = 1000,
    state_partitions: int | None = None,
    origin: date = FORECAST_START,
) -> DataFrame:
    """Update lifecycle statistics per store-item pair and flag the pairs discontinued as of ``origin``.

    The flag is computed at read time because a pair becomes inactive without any new row to trigger an update.
    """
    sales_df = read_sales_stream(
        create_stream_session(spark, inbox, state_partitions), inbox, files_per_batch
    )
    stats_df = lifecycle.compute_lifecycle_stats(
        deduplicate_sales_stream(sales_df.drop("row_id"))
    ).drop("span_days")
    stored_df = catch_up(
        stats_df, PAIR_KEYS, Workspace(spark, output_dir), "series_life"
    )
    return stored_df.withColumn(
        "discontinued", lifecycle.is_discontinued(cycle=ForecastCycle(origin))
    )


def track_forecast_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str,
    files_per_batch: int = 1000,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update the holdout forecast's NWRMSLE and log bias per store and day, based on the sales received so far."""
    session = create_stream_session(spark, inbox, state_partitions)
    tables = Tables(session, data_dir)
    keys = ["store_nbr", "salesdate"]
    forecast_df = tables.read("holdout_forecast").dropna(subset=["pred_sales"])
    weighted_df = materialize(
        scoring.with_weight(forecast_df, tables.read("products"), "inner")
    )
    forecast = log_units("pred_sales")
    actual = log_units()
    sales_df = read_sales_stream(session, inbox, files_per_batch).select(
        *PAIR_DAY_KEYS, "unit_sales"
    )
    errors_df = (
        # Join before deduplicating so that the state store holds only days with a forecast.
        deduplicate_sales_stream(sales_df.join(weighted_df, PAIR_DAY_KEYS))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            metrics.weighted_rmse(forecast, actual, F.col("weight")).alias("nwrmsle"),
            metrics.bias(forecast, actual).alias("log_bias"),
        )
    )
    return catch_up(errors_df, keys, Workspace(spark, output_dir), "forecast_error")

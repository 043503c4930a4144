"""Jobs that prepare sequence model inputs for the pairs to be forecast.

Set ``loads`` to the output directory of ``upsert_sales_feed`` to use the sales history stored there.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislecast.features import sequences
from aislecast.operators.hierarchy import (
    COPARTITIONED_JOIN_CONF,
    compute_group_means,
    with_attributes,
)
from aislecast.operators.panel import get_distinct_pairs
from aislecast.session import lent_settings
from aislecast.sources.files import materialize
from aislecast.sources.schemas import PAIR_KEYS
from aislecast.sources.tables import Tables
from aislecast.sources.workspace import Workspace
from aislecast.timeline import FORECAST_START, ForecastCycle


def dense_series_arrays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Store each pair as aligned daily arrays of units, log units, promotion codes and row IDs.

    Units are -1 on future days, and code 2 marks an unknown promotion status.
    """
    tables = Tables(spark, data_dir).with_loads(loads)
    input_channels = [
        sequences.UNITS,
        sequences.LOG_UNITS,
        sequences.PROMO_CODE,
        sequences.ROW_IDS,
    ]
    pair_series = sequences.offered_series(
        tables.raw_panel(), input_channels, ForecastCycle(origin)
    )
    series = sequences.with_discrete_flag(pair_series, tables.raw("daily_sales"))
    return Workspace(spark, output_dir).store("series_arrays", series)


def impute_promo_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = 0,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Impute missing promotion flags by seeded random sampling.

    Historical flags are known only on days with a sale. Without imputation, a model would learn that a
    promotion guarantees a sale, which does not hold for planned future promotions.
    """
    panel = Tables(spark, data_dir).with_loads(loads).raw_panel()
    series = materialize(
        sequences.offered_series(panel, [sequences.PROMO_CODE], ForecastCycle(origin))
    )
    return sequences.with_imputed_flags(series, seed).select(
        *PAIR_KEYS, "unknown_days", "promo"
    )


def lag_channels(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute each pair's daily lags of up to three years, zero-sales and return flags, age and centered sales."""
    return sequences.lagged_days(
        Tables(spark, data_dir).with_loads(loads).raw_panel(), ForecastCycle(origin)
    )


def group_mean_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loads: str | None = None,
) -> DataFrame:
    """Store daily mean log sales at 16 hierarchy levels, giving sparse pairs a more stable signal."""
    tables = Tables(spark, data_dir).with_loads(loads)
    members = with_attributes(
        get_distinct_pairs(tables.read("future_days")), *tables.lists()
    )
    series = compute_group_means(
        tables.distinct_sales(["item_nbr"], growth=2),
        materialize(members),
        sequences.CONTEXT_GRAINS,
    )
    with lent_settings(spark, COPARTITIONED_JOIN_CONF):
        return Workspace(spark, output_dir).store("group_mean_series", series)

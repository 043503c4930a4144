"""Jobs that encode attributes and scale features for models that require numeric input.

Set ``loads`` to the output directory of ``upsert_sales_feed`` to use the history stored there.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.features.channels import PROMOTED, SALES, window_means
from aislecast.features.recent import WINDOWS, build_active_pair_series
from aislecast.functions.scalar import log_units
from aislecast.operators.encoding import Codebook, standardize, with_target_means
from aislecast.operators.hierarchy import ATTRIBUTES, with_attributes
from aislecast.operators.panel import get_active_pairs, get_distinct_pairs
from aislecast.operators.series import select_features
from aislecast.sources.files import materialize
from aislecast.sources.schemas import PAIR_KEYS
from aislecast.sources.tables import Tables
from aislecast.timeline import FORECAST_START, ForecastCycle

ONE_HOT_ATTRIBUTES = ["store", "type", "cluster", "family", "class"]


def encode_series_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Compute label, frequency and one-hot encodings for the attributes of this year's active pairs.

    Pairs missing from the dimension tables are dropped. Frequencies count training rows: a pair appears
    once at each of the ten recent anchors.
    """
    tables = Tables(spark, data_dir).with_loads(loads)
    cycle = ForecastCycle(origin)
    attributes = [*ONE_HOT_ATTRIBUTES, "city", "state"]
    active_pairs = with_attributes(
        get_active_pairs(tables.raw("daily_sales"), cycle), *tables.lists(), "inner"
    )
    pairs = materialize(
        active_pairs.select(
            *PAIR_KEYS, *[F.col(ATTRIBUTES[name]).alias(name) for name in attributes]
        )
    )
    codebook = Codebook(pairs, attributes)
    positions, width = codebook.one_hot(ONE_HOT_ATTRIBUTES)
    anchor_count = len(cycle.recent_anchors(9))
    return codebook.encode(pairs).select(
        *PAIR_KEYS,
        *[f"{name}_code" for name in attributes],
        *[
            (F.col(f"{name}_count") * anchor_count).alias(f"{name}_count")
            for name in ONE_HOT_ATTRIBUTES
        ],
        F.lit(width).alias("hot_width"),
        positions.alias("hot_positions"),
    )


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: date = FORECAST_START,
    loads: str | None = None,
) -> DataFrame:
    """Standardize trailing means and promotion counts to z-scores, using the same scale for all anchors."""
    features = {
        **window_means(SALES, WINDOWS, "z_mean"),
        **{f"z_promo_{days}": PROMOTED.total(days) for days in (14, 60, 140)},
    }
    history = Tables(spark, data_dir).with_loads(loads).raw_history()
    cycle = ForecastCycle(origin)
    series = build_active_pair_series(
        history, [SALES, PROMOTED], cycle.recent_anchors(7), cycle
    )
    return standardize(
        select_features(series, [*PAIR_KEYS, "anchor"], features), list(features)
    )


def target_mean_encoding(
    spark: SparkSession, data_dir: str, *, loads: str | None = None
) -> DataFrame:
    """Target-encode the family, city, state and store type of each pair to forecast, using mean log sales per row."""
    tables = Tables(spark, data_dir).with_loads(loads)
    dimensions = tables.lists()
    attributes = {
        name: ATTRIBUTES[name] for name in ("family", "city", "state", "type")
    }
    totals = (
        tables.read("daily_sales")
        .groupBy(*PAIR_KEYS)
        .agg(F.sum(log_units()).alias("target_sum"), F.count("*").alias("target_count"))
    )
    future_pairs = with_attributes(
        get_distinct_pairs(tables.read("future_days")), *dimensions
    )
    encoded_df = with_target_means(
        future_pairs, list(attributes.values()), with_attributes(totals, *dimensions)
    )
    return encoded_df.selectExpr(
        *PAIR_KEYS,
        *[f"{column}_mean AS {name}_mean" for name, column in attributes.items()],
    )

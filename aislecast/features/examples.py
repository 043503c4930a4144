"""Assemble each forecasting model's feature set into training examples.

An *example* is a store-item pair at an anchor date, with ``features`` and ``labels`` float arrays and a ``weight``.
Examples cover all pairs with sales this year, even if the item or store is missing from its dimension table.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from aislecast.features import channels, context, recent
from aislecast.features.channels import (
    PROMO_COUNT,
    PROMOTED,
    SALES,
    TOTAL_SALES,
    window_means,
    build_window_features,
    weekday_means,
)
from aislecast.functions.scalar import error_weight
from aislecast.functions.windows import Channel, array
from aislecast.operators.encoding import Codebook
from aislecast.operators.hierarchy import with_attributes, with_group_columns
from aislecast.operators.panel import get_active_pairs, deduplicate_pair_days
from aislecast.operators.scoring import with_weight
from aislecast.operators.series import Features, select_features
from aislecast.sources.files import materialize, repartition_by_keys
from aislecast.sources.schemas import PAIR_KEYS
from aislecast.sources.tables import Tables
from aislecast.timeline import HORIZON

EXAMPLE = [*PAIR_KEYS, "anchor", "weight", "labels"]
_LABELS = {"labels": f"cast({SALES.span(0, HORIZON)} AS array<float>)"}
_TEXT_ATTRIBUTES = ["item_family", "city", "store_state", "store_type"]


def assemble_features(
    df: DataFrame, keep: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Concatenate numeric and array columns, in order, into a single ``features`` float array."""
    exprs = [
        name if isinstance(df.schema[name].dataType, ArrayType) else f"array({name})"
        for name in feature_cols
    ]
    return df.selectExpr(
        *keep, f"concat({', '.join(map(_cast_to_float_array, exprs))}) AS features"
    )


def compact_features() -> Features:
    """Return the 40 features that carry most of the signal: rolling means, weekday means and promotions."""
    return {
        **window_means(SALES, (1, *recent.WINDOWS)),
        **channels.promo_sums((14, 60, 140)),
        **weekday_means(SALES, (4, 20)),
        **channels.planned_promotions(),
    }


def compact(tables: Tables, anchors: Sequence[date]) -> DataFrame:
    return assemble_features(
        _own(tables, anchors, [], compact_features()), EXAMPLE, ["own"]
    )


def build_wide_examples(tables: Tables, anchors: Sequence[date]) -> DataFrame:
    """Build examples with several hundred pair, item and store-class statistics, plus encoded attributes."""
    # Treat each pair as a single-member group to compute all three grains in one pass. A group is promoted if any member is.
    grains = ["store_item", "item", "store_class"]
    input_channels = [
        *recent.distribution_channels(TOTAL_SALES),
        *recent.promo_conditional_channels(TOTAL_SALES),
        channels.SOLD,
        PROMO_COUNT,
    ]
    pairs_df = _load_pair_attributes(tables)
    df = (
        Codebook(pairs_df, _TEXT_ATTRIBUTES)
        .encode(pairs_df)
        .withColumn("anchor", F.explode(F.lit(list(anchors))))
    )
    df, array_cols = _join_group_features(
        df, tables, anchors, grains, input_channels, _window_statistics(), _LABELS
    )
    attribute_cols = [
        "item_class",
        "perishable",
        "store_cluster",
        *[f"{name}_code" for name in _TEXT_ATTRIBUTES],
    ]
    labelled_df = df.withColumns(
        {"weight": error_weight(), "labels": F.col("store_item_labels")}
    )
    return assemble_features(labelled_df, EXAMPLE, [*array_cols, *attribute_cols])


def build_moment_and_category_examples(
    tables: Tables, anchors: Sequence[date]
) -> DataFrame:
    """Build examples with compact features, higher moments, and one-hot and count encodings of five attributes."""
    category_cols = [
        "store_nbr",
        "store_type",
        "store_cluster",
        "item_family",
        "item_class",
    ]
    pairs_df = _load_pair_attributes(tables)
    codebook = Codebook(pairs_df, category_cols)
    count_cols = [f"{name}_count" for name in category_cols]
    encoded_df = materialize(
        codebook.encode(pairs_df).select(
            *PAIR_KEYS,
            *count_cols,
            codebook.one_hot(category_cols)[0].alias("categories"),
        )
    )
    df = _own(
        tables,
        anchors,
        recent.SHAPE_CHANNELS,
        {**compact_features(), **recent.mean_differences(), **recent.shape()},
    )
    return assemble_features(
        df.join(encoded_df, PAIR_KEYS), [*EXAMPLE, "categories"], ["own", *count_cols]
    )


def build_item_context_examples(tables: Tables, anchors: Sequence[date]) -> DataFrame:
    """Build examples with compact features, plus mean sales and planned promotions at item and city-item grain."""
    group_features = {
        **window_means(TOTAL_SALES, recent.WINDOWS),
        **weekday_means(TOTAL_SALES, (4, 20)),
        **{f"promo_{day}": PROMO_COUNT.on(day) for day in range(HORIZON)},
    }
    df = _own(tables, anchors, [], compact_features()).join(
        tables.read("stores"), "store_nbr", "left"
    )
    df, array_cols = _join_group_features(
        df,
        tables,
        anchors,
        ["item", "city_item"],
        [TOTAL_SALES, PROMO_COUNT],
        group_features,
    )
    return assemble_features(df, EXAMPLE, ["own", *array_cols])


def build_promotion_context_examples(
    tables: Tables, anchors: Sequence[date]
) -> DataFrame:
    """Build examples with compact features, rolling statistics, pair promotion uplift and store-class promotions."""
    pair_features = {
        **compact_features(),
        **build_window_features(
            partial(recent.trailing_spread, SALES), (7, 14, 28, 63, 140)
        ),
        **recent.mean_differences(),
        **recent.promo_response(),
    }
    products_df = tables.read("products")
    encoded_df = Codebook(products_df, ["item_family"]).encode(products_df)
    extra_channels = [SALES.power(2), *recent.ROW_CHANNELS]
    promo_flags = {"promo": PROMOTED.span(0, HORIZON)}
    pairs_df = _own(tables, anchors, extra_channels, pair_features, promo_flags).join(
        encoded_df, "item_nbr", "left"
    )
    df = context.with_shelf_competition(
        pairs_df, tables.raw_panel(), products_df, anchors, tables.cycle
    )
    competition_cols = df.columns[len(pairs_df.columns) :]
    return assemble_features(
        df,
        EXAMPLE,
        ["own", "item_family_code", "item_class", "perishable", *competition_cols],
    )


def _window_statistics() -> Features:
    return {
        **build_window_features(
            partial(recent.distribution, TOTAL_SALES), recent.WINDOWS
        ),
        **build_window_features(
            partial(recent.distribution, TOTAL_SALES.shift(-7)),
            recent.WINDOWS,
            "prior_",
        ),
        **build_window_features(recent.promo_conditional, recent.WINDOWS),
        **build_window_features(recent.recency, recent.WINDOWS[1:]),
        **weekday_means(TOTAL_SALES, (4, 20)),
        **recent.upcoming_promo_features(),
        **{f"lag_{lag}": TOTAL_SALES.on(-lag) for lag in range(1, HORIZON)},
        **{
            f"promo_{HORIZON + day}": PROMO_COUNT.on(day)
            for day in range(-HORIZON, HORIZON)
        },
    }


def _cast_to_float_array(values: str) -> str:
    return f"cast({values} AS array<float>)"


def _to_array_feature(name: str, features: Features) -> Features:
    """Combine features into one array column, which is far cheaper to plan, join and store than hundreds of columns."""
    helpers = {
        helper: sql for helper, sql in features.items() if helper.startswith("_")
    }
    return {
        **helpers,
        name: array(
            f"float({sql})"
            for feature, sql in features.items()
            if feature not in helpers
        ),
    }


def _load_pair_attributes(tables: Tables) -> DataFrame:
    return materialize(
        with_attributes(
            get_active_pairs(tables.raw("daily_sales"), tables.cycle), *tables.lists()
        )
    )


def _own(
    tables: Tables,
    anchors: Sequence[date],
    extra_channels: Sequence[Channel],
    features: Features,
    extra_cols: Features | None = None,
) -> DataFrame:
    """Build examples with pair-level features in the ``own`` array and any ``extra_cols`` as separate columns."""
    series_df = recent.build_active_pair_series(
        tables.raw_panel(), [SALES, PROMOTED, *extra_channels], anchors, tables.cycle
    )
    columns = {**_to_array_feature("own", features), **(extra_cols or {}), **_LABELS}
    return with_weight(
        select_features(series_df, [*PAIR_KEYS, "anchor"], columns),
        tables.read("products"),
    )


def _join_group_features(
    df: DataFrame,
    tables: Tables,
    anchors: Sequence[date],
    grains: Sequence[str],
    input_channels: Sequence[Channel],
    features: Features,
    extra_cols: Features | None = None,
) -> tuple[DataFrame, list[str]]:
    """Join a group feature array and any ``extra_cols`` per grain. Return the result and the array column names."""
    daily_df = with_attributes(
        deduplicate_pair_days(repartition_by_keys(tables.raw_panel(), ["item_nbr"])),
        *tables.lists(),
    )
    group_exprs = {**_to_array_feature("block", features), **(extra_cols or {})}
    groups_df = context.group_features(
        daily_df, grains, input_channels, anchors, group_exprs, tables.cycle
    )
    null_features = F.array_repeat(
        F.lit(None).cast("float"), sum(not name.startswith("_") for name in features)
    )
    columns = {
        f"{grain}_block": F.coalesce(f"{grain}_block", null_features)
        for grain in grains
    }
    return with_group_columns(
        df, groups_df, {grain: grain for grain in grains}
    ).withColumns(columns), list(columns)

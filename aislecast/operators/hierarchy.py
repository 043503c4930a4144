"""Joins and aggregations over the store and product hierarchy.

A *grain* names one or two attributes, such as ``family`` or ``store_class``. A group is identified by
``GROUP_COLUMNS``: its grain and the attribute values as strings. ``key_b`` is '' for a single-attribute grain.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislecast.functions.scalar import log_units
from aislecast.sources.files import materialize, repartition_by_keys
from aislecast.sources.schemas import PAIR_KEYS

ATTRIBUTES = {
    "store": "store_nbr",
    "item": "item_nbr",
    "family": "item_family",
    "class": "item_class",
    "perishable": "perishable",
    "city": "city",
    "state": "store_state",
    "type": "store_type",
    "cluster": "store_cluster",
}
GROUP_COLUMNS = ["grain", "key_a", "key_b"]
# Lets a join on the pair keys reuse an existing partitioning by item.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# A year of traffic in several thousand stores, which is still small enough to broadcast.
_MAX_BROADCAST_STORE_DAYS = 2_000_000
_EXPOSED_DAYS_PER_PARTITION = 500_000


def with_attributes(
    rows: DataFrame, products: DataFrame, stores: DataFrame, how: str = "left"
) -> DataFrame:
    """Join product and store attributes. Spark broadcasts a dimension table only if its estimated size is small."""
    return rows.join(products, "item_nbr", how).join(stores, "store_nbr", how)


def explode_to_groups(
    rows: DataFrame,
    grains: Sequence[str],
    keep: Sequence[str],
    per_grain_columns: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into one row per grain, skipping grains with null attributes.

    Each column in ``per_grain_columns`` takes its value from ``<grain>_<name>``.
    """
    group_exprs = (
        ", ".join(
            [
                f"'{grain}'",
                *_keys(grain),
                *(f"{grain}_{name}" for name in per_grain_columns),
            ]
        )
        for grain in grains
    )
    stacked = rows.selectExpr(
        f"stack({len(grains)}, {', '.join(group_exprs)}) AS ({', '.join([*GROUP_COLUMNS, *per_grain_columns])})",
        *keep,
    )
    return stacked.dropna(subset=["key_a", "key_b"])


def group_key(grain: str | None = None) -> Column:
    """Return a 64-bit hash of a row's ``GROUP_COLUMNS``, or of its group at ``grain``; null if an attribute is null."""
    grain_expr, key_a, key_b = (
        GROUP_COLUMNS if grain is None else (f"'{grain}'", *_keys(grain))
    )
    return F.expr(
        f"if({key_a} IS NULL OR {key_b} IS NULL, NULL, xxhash64({grain_expr}, {key_a}, {key_b}))"
    )


def aggregate_daily_totals(
    days: DataFrame, grains: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Roll up measures from one row per pair and day to daily group totals, at all grains at once.

    ``days`` should be partitioned by item, so that item-level grains aggregate without a shuffle. For the other
    grains, rows are pre-aggregated across items and repartitioned by date before they are exploded by grain.
    """
    sum_exprs = [F.sum(name).alias(name) for name in measures]

    def aggregate_grains(
        df: DataFrame, selected_grains: list[str], extra_keys: list[str]
    ) -> DataFrame:
        exploded = explode_to_groups(df, selected_grains, [*extra_keys, *measures])
        return (
            exploded.groupBy(*GROUP_COLUMNS, *extra_keys)
            .agg(*sum_exprs)
            .select(*GROUP_COLUMNS, "salesdate", *measures)
        )

    aggregates = []
    if item_grains := _get_item_grains(grains):
        aggregates.append(
            aggregate_grains(days, item_grains, ["item_nbr", "salesdate"])
        )
    if coarse_grains := [grain for grain in grains if grain not in item_grains]:
        attributes = sorted(
            {name for grain in coarse_grains for name in _get_grain_columns(grain)}
        )
        daily_totals = repartition_by_keys(
            days.groupBy(*attributes, "salesdate").agg(*sum_exprs), ["salesdate"]
        )
        aggregates.append(aggregate_grains(daily_totals, coarse_grains, ["salesdate"]))
    return reduce(DataFrame.unionByName, aggregates)


def compute_group_means(
    sales: DataFrame, members: DataFrame, grains: Sequence[str]
) -> DataFrame:
    """Compute each group's daily mean log sales over all its members, for days with at least one sale.

    Item-level grains produce several times as many rows as ``sales`` has, so their group sizes are added to
    ``members`` up front rather than joined to the result. With ``COPARTITIONED_JOIN_CONF``, ``sales`` that are
    partitioned by item are not reshuffled for these grains.
    """
    positive_sales = sales.filter(F.col("unit_sales") > 0).select(
        *PAIR_KEYS, "salesdate", log_units().alias("log_sales")
    )
    aggregates = []
    if item_grains := _get_item_grains(grains):
        sizes = {
            f"{grain}_n_members": F.count("*").over(
                Window.partitionBy(*_get_grain_columns(grain))
            )
            for grain in item_grains
        }
        sales_with_sizes = positive_sales.join(
            members.withColumns(sizes).hint("shuffle_hash"), PAIR_KEYS
        )
        exploded = explode_to_groups(
            sales_with_sizes,
            item_grains,
            ["item_nbr", "salesdate", "log_sales"],
            ["n_members"],
        )
        grouped = exploded.groupBy(*GROUP_COLUMNS, "item_nbr", "salesdate", "n_members")
        aggregates.append(grouped.agg(F.sum("log_sales").alias("log_sales")))
    if coarse_grains := [grain for grain in grains if grain not in item_grains]:
        sizes = (
            explode_to_groups(members, coarse_grains, [])
            .groupBy(*GROUP_COLUMNS)
            .agg(F.count("*").alias("n_members"))
        )
        totals = aggregate_daily_totals(
            positive_sales.join(members.hint("shuffle_hash"), PAIR_KEYS),
            coarse_grains,
            ["log_sales"],
        )
        aggregates.append(totals.join(sizes, GROUP_COLUMNS))
    columns = (
        *GROUP_COLUMNS,
        "salesdate",
        "n_members",
        (F.col("log_sales") / F.col("n_members")).alias("mean_log"),
    )
    return reduce(DataFrame.union, (df.select(*columns) for df in aggregates))


def compute_traffic_exposure(
    members: DataFrame, traffic: DataFrame, grains: Sequence[str]
) -> DataFrame:
    """Compute each group's daily ``txn_total``, to which every member contributes its store's transactions.

    Members are counted per group and store before the join with daily traffic. That leaves at most one row per
    group and store, so the counts can be repartitioned by group first and the daily aggregation needs no shuffle.
    The partition count is based on the expected row count after the join fans out.
    """
    member_counts = materialize(
        explode_to_groups(members, grains, ["store_nbr"])
        .groupBy(*GROUP_COLUMNS, "store_nbr")
        .count()
    )
    valid_traffic = traffic.dropna(subset=["txn_count"])
    n_store_days, n_days = valid_traffic.agg(
        F.count("*"), F.count_distinct("salesdate")
    ).first()
    n_partitions = ceil(member_counts.count() * n_days / _EXPOSED_DAYS_PER_PARTITION)
    partitioned = member_counts.repartition(
        max(n_partitions, members.sparkSession.sparkContext.defaultParallelism),
        *GROUP_COLUMNS,
    )
    joined = partitioned.join(
        (
            F.broadcast(valid_traffic)
            if n_store_days <= _MAX_BROADCAST_STORE_DAYS
            else valid_traffic
        ),
        "store_nbr",
    )
    return joined.groupBy(*GROUP_COLUMNS, "salesdate").agg(
        F.sum(F.col("count") * F.col("txn_count")).alias("txn_total")
    )


def with_group_columns(
    rows: DataFrame, groups: DataFrame, prefixes: Mapping[str, str]
) -> DataFrame:
    """Left-join group-level columns on group keys and anchor, prefixed by grain; null where no group matches."""
    value_columns = [
        name for name in groups.columns if name not in (*GROUP_COLUMNS, "anchor")
    ]
    for grain, prefix in prefixes.items():
        key_a, key_b = _keys(grain)
        alias_exprs = [f"{name} AS {prefix}_{name}" for name in value_columns]
        grain_groups = groups.filter(F.col("grain") == grain).selectExpr(
            "key_a", "key_b", "anchor", *alias_exprs
        )
        keyed = rows.selectExpr("*", f"{key_a} AS key_a", f"{key_b} AS key_b")
        rows = keyed.join(grain_groups, ["key_a", "key_b", "anchor"], "left").drop(
            "key_a", "key_b"
        )
    return rows


def _get_grain_columns(grain: str) -> list[str]:
    return [ATTRIBUTES[attribute] for attribute in grain.split("_")]


def _get_item_grains(grains: Sequence[str]) -> list[str]:
    return [grain for grain in grains if "item_nbr" in _get_grain_columns(grain)]


def _keys(grain: str) -> list[str]:
    """Return the SQL expressions for a grain's ``key_a`` and ``key_b``."""
    return [*(f"string({name})" for name in _get_grain_columns(grain)), "''"][:2]

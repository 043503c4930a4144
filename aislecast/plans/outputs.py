"""Shared writers for forecast files, feature tables and snapshots."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aislecast.operators import overrides
from aislecast.session import run_concurrently
from aislecast.sources.tables import Tables
from aislecast.sources.workspace import Workspace


def export_forecast(
    out: Workspace,
    rows: DataFrame,
    name: str = "forecast",
    value: Column | str = "unit_sales",
    *,
    decimals: int | None = 4,
    gzip: bool = True,
) -> None:
    """Write ``row_id`` and ``unit_sales`` as CSV, and report the row count, sum and mean observed during the write."""
    observation = Observation()
    units = F.col("unit_sales").cast("double")
    forecast = rows.select("row_id", value).toDF("row_id", "unit_sales")
    metric_exprs = (
        F.count("*").alias("rows"),
        F.sum(units).alias("sum"),
        F.avg(units).alias("mean"),
    )
    out.export(
        name, forecast.observe(observation, *metric_exprs), decimals=decimals, gzip=gzip
    )
    out.report(name, observation.get)


def export_variants(
    out: Workspace, rows: DataFrame, variants: Mapping[str, str], **options
) -> None:
    """Export several forecast columns, each under its own name."""
    run_concurrently(
        out.spark,
        lambda name: export_forecast(out, rows, name, variants[name], **options),
        variants,
    )


def apply_and_store_overrides(
    out: Workspace,
    tables: Tables,
    forecast: DataFrame,
    value: str,
    precomputed_rules: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Apply the zeroing rules to ``value`` and store the rows with ``rule_name`` and the final ``unit_sales``.

    ``forecast`` has a row per future day. The rule tables are exported and read back before use, so the
    files that planners review are exactly what was applied. ``precomputed_rules`` maps rule names to
    tables that the caller has already built, to avoid recomputing them.
    """
    future_df = tables.read("future_days")
    rules = overrides.build_zeroing_rules(
        tables.raw("daily_sales"), future_df, tables.cycle
    ) | dict(precomputed_rules or {})
    exported_rules = run_concurrently(
        out.spark, lambda name: out.export_and_read(f"rule_{name}", rules[name]), rules
    )
    flagged_df = overrides.with_first_matching_rule(
        forecast, dict(zip(rules, exported_rules, strict=True))
    )
    final_df = out.store(
        "overridden",
        flagged_df.withColumn(
            "unit_sales", overrides.zero_if(F.isnotnull("rule_name"), value)
        ),
    )
    out.report(
        "overrides",
        overrides.compute_control_totals(
            final_df, overrides.build_rule_steps(rules, value), future_df.count()
        ),
    )
    return final_df


def store_feature_tables(
    out: Workspace,
    name: str,
    features_df: DataFrame,
    origin_column: str,
    holdout_origin,
    forecast_origin,
) -> DataFrame:
    """Write a feature block to the ``split=train``, ``validation`` and ``test`` partitions in one pass.

    The training split includes every origin before the forecast origin, so holdout rows are written to
    both train and validation. The returned DataFrame contains each row once.
    """
    origin = F.col(origin_column)
    splits = (
        F.when(origin == forecast_origin, F.lit(["test"]))
        .when(origin == holdout_origin, F.lit(["train", "validation"]))
        .otherwise(F.lit(["train"]))
    )
    stored_df = out.store(
        name, features_df.withColumn("split", F.explode(splits)), partition_by=["split"]
    )
    return stored_df.filter(F.col("split") != "validation").drop("split")


def store_snapshot(out: Workspace, panel: DataFrame) -> DataFrame:
    """Write a panel with updated promotion flags to ``frame=train`` and ``frame=test``, and report the flag counts."""
    observation = Observation()
    metric_exprs = [
        F.expr(
            f"count_if(frame = '{frame}' AND {flag} <=> {value}) AS {frame}_{stage}_{value}"
        )
        for frame in ("train", "test")
        for stage, flag in (("before", "flag_before"), ("after", "onpromotion"))
        for value in ("true", "false", "null")
    ]
    stored_df = out.store(
        "snapshot",
        panel.observe(observation, *metric_exprs).drop("flag_before"),
        partition_by=["frame"],
    )
    out.report("promotion_flags", observation.get)
    return stored_df

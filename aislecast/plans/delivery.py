"""End-to-end job for new point-of-sale records: ingest the raw feed and produce an updated submission."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.functions.scalar import or_zero
from aislecast.models import moving_average
from aislecast.operators import lifecycle, overrides
from aislecast.plans import baseline, ingest
from aislecast.plans.outputs import export_forecast, apply_and_store_overrides
from aislecast.session import run_concurrently
from aislecast.sources import feed
from aislecast.sources.files import materialize
from aislecast.sources.schemas import PAIR_KEYS
from aislecast.sources.tables import Tables
from aislecast.sources.workspace import Workspace
from aislecast.timeline import FORECAST_START, ForecastCycle

# Checkpoint report recording the loads and the sales table version used by the last completed submission.
_SUBMISSION_BASIS_TABLE = "submission_basis"


def feed_to_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: date = FORECAST_START,
) -> DataFrame:
    """Load and upsert the feed, forecast from the stored history, apply the zeroing rules and export the result.

    Each row shows the effect of the new records: ``previous_units`` is its forecast without them, and
    ``changed_rows`` counts its pair's inserted and updated days. Records count as new until a run completes,
    so retrying an interrupted run gives the same result. Invalid records are exported as ``quarantine``.
    """
    tables = Tables(spark, data_dir, cycle=ForecastCycle(origin))
    out = Workspace(spark, output_dir)
    current_sales = ingest.sales_table(tables, out)
    if (checkpoint := out.last_report(_SUBMISSION_BASIS_TABLE)) is None:
        out.report(
            _SUBMISSION_BASIS_TABLE,
            checkpoint := {"loads": 0, "manifest": current_sales.manifest},
        )
    sales_before = replace(current_sales, manifest=checkpoint["manifest"])

    load_count = feed.load_new_lines(tables.read("sales_feed"), out)
    out.export("quarantine", feed.read_quarantined_lines(out, skip=checkpoint["loads"]))
    incoming_df = materialize(
        feed.get_latest_sales(feed.read_loaded_lines(out, skip=checkpoint["loads"]))
    )
    changes_df = ingest.changed_sales(sales_before, incoming_df)
    # An interrupted run may have upserted some of the records already.
    sales_after = current_sales.append(
        changes_df
        if current_sales == sales_before
        else ingest.changed_sales(current_sales, incoming_df)
    )

    histories = {"before_feed": sales_before, "after_feed": sales_after}
    date_extracts = {
        "before_feed": _get_date_extracts(replace(tables, sales=sales_before))
    }
    if current_sales == sales_before:
        # An upsert never deletes a day, so the changed rows can update the extracts without rescanning the history.
        date_extracts["after_feed"] = [
            df.union(changes_df.select(df.columns))
            for df in date_extracts["before_feed"]
        ]
    else:
        date_extracts["after_feed"] = _get_date_extracts(
            replace(tables, sales=sales_after)
        )
    promo_gaps = materialize(
        overrides.build_promo_gap_rule(tables.read("future_days"), tables.cycle)
    )

    def forecast_with_overrides(version: str) -> DataFrame:
        version_tables = replace(tables, sales=histories[version])
        last_sales, trading_days = date_extracts[version]
        forecast = baseline.future_units(version_tables, days=trading_days)
        precomputed_rules = {
            "discontinued": overrides.build_discontinued_rule(last_sales, tables.cycle),
            "promo_gap": promo_gaps,
        }
        return apply_and_store_overrides(
            out.within(version),
            version_tables,
            forecast,
            "model_units",
            precomputed_rules,
        )

    previous_df, updated_df = run_concurrently(
        spark, forecast_with_overrides, histories
    )
    comparison_df = updated_df.join(
        previous_df.select("row_id", F.col("unit_sales").alias("previous_units")),
        "row_id",
    )
    with_counts_df = comparison_df.join(
        changes_df.groupBy(*PAIR_KEYS).count(), PAIR_KEYS, "left"
    ).withColumn("changed_rows", or_zero("count"))
    columns = [
        "row_id",
        "changed_rows",
        "previous_units",
        "model_units",
        "rule_name",
        "unit_sales",
    ]
    final_df = out.store("forecast", with_counts_df.select(columns))
    steps = {
        "before_feed": "previous_units",
        "after_feed": "model_units",
        "after_rules": "unit_sales",
    }
    out.report("feed_steps", overrides.compute_control_totals(final_df, steps))
    export_forecast(out, final_df)
    out.report(
        _SUBMISSION_BASIS_TABLE, {"loads": load_count, "manifest": sales_after.manifest}
    )
    return final_df


def _get_date_extracts(tables: Tables) -> list[DataFrame]:
    """Materialize two small history extracts: each pair's last sale date and the lookback window's trading days."""
    last_sales = lifecycle.get_sale_date_range(tables.raw("daily_sales")).select(
        *PAIR_KEYS, F.col("last_date").alias("salesdate")
    )
    recent_sales = tables.raw_sales_since(
        tables.cycle.moved(moving_average.HISTORY_FROM)
    )
    return run_concurrently(
        tables.spark,
        materialize,
        [last_sales, recent_sales.select("salesdate").distinct()],
    )

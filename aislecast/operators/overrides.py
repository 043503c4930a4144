"""Business rules that override a forecast, and the control totals that planners check."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislecast.functions.scalar import or_zero
from aislecast.operators import lifecycle, promotions
from aislecast.sources.schemas import BASE_FORECAST_FILE, PAIR_KEYS, PAIR_DAY_KEYS
from aislecast.timeline import DEFAULT_CYCLE, ForecastCycle


def select_forecast_file(
    forecast_files: DataFrame, file_name: str = BASE_FORECAST_FILE
) -> DataFrame:
    return forecast_files.filter(F.col("file_name") == file_name).select(
        "row_id", "unit_sales"
    )


def with_base_forecast(future: DataFrame, forecast_files: DataFrame) -> DataFrame:
    """Add ``base``: the planners' base forecast for each future row, or 0 if missing."""
    base_forecast = select_forecast_file(forecast_files).withColumnRenamed(
        "unit_sales", "base"
    )
    return future.join(base_forecast, "row_id", "left").withColumn(
        "base", or_zero("base")
    )


def zero_if(condition: Column, value_column: str = "base") -> Column:
    return F.when(condition, 0).otherwise(F.col(value_column))


def build_zeroing_rules(
    sales: DataFrame, future: DataFrame, cycle: ForecastCycle = DEFAULT_CYCLE
) -> dict[str, DataFrame]:
    """Build the rules that zero the forecast, in order of precedence. Each holds distinct pairs or row ids.

    ``sales`` may contain duplicates.
    """
    always_promoted = promotions.wednesday_promoted_pairs(sales, cycle)
    return {
        "discontinued": build_discontinued_rule(sales, cycle),
        "wednesday": promotions.find_wednesday_gaps(future, always_promoted).select(
            "row_id"
        ),
        "promo_gap": build_promo_gap_rule(future, cycle),
        "stopped": lifecycle.find_stopped_sellers(
            sales.dropDuplicates(PAIR_DAY_KEYS), cycle=cycle
        ).select(*PAIR_KEYS),
    }


def build_discontinued_rule(
    sales: DataFrame, cycle: ForecastCycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the discontinued pairs. ``sales`` only needs to contain each pair's last sale date."""
    return (
        lifecycle.get_sale_date_range(sales)
        .filter(lifecycle.is_discontinued(cycle=cycle))
        .select(*PAIR_KEYS)
    )


def build_promo_gap_rule(
    future: DataFrame, cycle: ForecastCycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the row ids of gaps in long-running promotions, regardless of sales history."""
    return promotions.find_promotion_gaps(
        future, promotions.continued_promotions(future, cycle)
    ).select("row_id")


def with_first_matching_rule(
    df: DataFrame, rules: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``rule_name``: the first rule that matches the row, using each rule's columns as join keys."""
    joined = df
    # Join rules with the same join keys consecutively, so that they share a shuffle.
    for name, rule_df in sorted(rules.items(), key=lambda rule: rule[1].columns):
        joined = joined.join(
            rule_df.withColumn(f"hit_{name}", F.lit(name)), rule_df.columns, "left"
        )
    return joined.select(
        *df.columns, F.coalesce(*[f"hit_{name}" for name in rules]).alias("rule_name")
    )


def build_rule_steps(
    rules: Mapping[str, DataFrame], value_column: str
) -> dict[str, Column]:
    """Build expressions for the forecast before any rule and after each one. They require a ``rule_name`` column."""
    names = list(rules)
    steps = {
        name: zero_if(F.col("rule_name").isin(names[: i + 1]), value_column)
        for i, name in enumerate(names)
    }
    return {"before": F.col(value_column), **steps}


def compute_control_totals(
    df: DataFrame, steps: Mapping[str, Column | str], expected_rows: int | None = None
) -> dict:
    """Compute the row count and the forecast's sum and mean at each step, in a single pass.

    Overrides are outer joins and never drop rows, so a final count equal to ``expected_rows`` shows
    that no step introduced duplicates. Any other count raises ``ValueError``.
    """
    agg_exprs = [
        F.struct(F.sum(value).cast("double"), F.avg(value).cast("double"))
        for value in steps.values()
    ]
    n_rows, *totals = df.agg(F.count("*"), *agg_exprs).first()
    if expected_rows is not None and n_rows != expected_rows:
        raise ValueError(
            f"the overrides turned {expected_rows} forecast rows into {n_rows}"
        )
    step_totals = {
        step: {"sum": total, "mean": mean}
        for step, (total, mean) in zip(steps, totals, strict=True)
    }
    return {"rows": n_rows, "steps": step_totals}

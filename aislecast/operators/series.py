"""Day-aligned arrays per series, used to compute every window feature.

A feature set evaluates hundreds of expressions per series at about twenty anchors. Joining rows to
anchors would multiply the data by that number. Instead each series is packed once into arrays with
one element per day, together with their running totals, and each anchor just indexes into them:

1. Rows are aggregated to (series, week). Partial aggregation runs map-side, so duplicate rows, and
   groups as large as a whole store, are reduced to one row per week before the shuffle.
2. A window over each series' weeks computes the running totals and the gaps between weeks.
3. The weeks are concatenated, with no further shuffle. The date range bounds the size of each group.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.functions.windows import Channel, array
from aislecast.timeline import add_days

# Maps feature names to SQL expressions. A name that starts with "_" is an intermediate value:
# the other expressions may reference it, and it is excluded from the result.
type Features = Mapping[str, str]

_WEEK_DAY_OFFSETS = range(7)
# Approximate number of array lookups that fit in a generated method the JVM will still JIT-compile.
_LOOKUPS_PER_METHOD = 50


def pack_series(
    panel: DataFrame,
    keys: Sequence[str],
    channels: Sequence[Channel],
    start_date: date,
    end_date: date,
    flag_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per series, with each channel's daily arrays from ``start_date`` to ``end_date``.

    Panel rows with null ``log_sales`` are future days. Rows outside the date range still count towards
    ``first_sale`` and ``last_sale`` (the earliest and latest history dates) and ``on_offer`` (whether
    there is a future day). Spark prunes the arrays that a query does not use.

    ``flag_conditions`` maps column names to row-level SQL predicates. Each column is true if its predicate
    is true for at least one row of the series and false for none.
    """
    day_count, flag_conditions = (end_date - start_date).days + 1, flag_conditions or {}
    week_count = (day_count + 6) // 7
    weekly_df = _aggregate_to_weeks(
        panel, keys, channels, start_date, week_count, flag_conditions
    )
    filled_df = _fill_week_gaps(
        weekly_df, keys, channels, week_count, list(flag_conditions)
    )

    def concat_weeks(column: str, padding: str):
        flattened = (
            f"flatten(sort_array(collect_list(struct(week, {column}))).{column})"
        )
        return F.expr(
            f"slice(concat(array_repeat({padding}, 7 * min(week)), {flattened}), 1, {day_count}) AS {column}"
        )

    return filled_df.groupBy(*keys).agg(
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        F.max("on_offer").alias("on_offer"),
        *[F.min(name).eqNullSafe(True).alias(name) for name in flag_conditions],
        *[concat_weeks(channel.name, channel.empty) for channel in channels],
        *[concat_weeks(channel.running, "0") for channel in channels],
        *[concat_weeks(channel.running_by_weekday, "0") for channel in channels],
    )


def series_at(
    panel: DataFrame,
    keys: Sequence[str],
    channels: Sequence[Channel],
    anchors: Sequence[date],
    *,
    back: int,
    ahead: int = 0,
    sold_since: date | None = None,
    flag_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per series and ``anchor``, as input for the expressions in ``functions.windows``.

    The expressions may read ``back`` days before an anchor and ``ahead`` days starting at it. Every series
    with a history row (on or after ``sold_since``) gets every anchor, even those before its first sale.
    """
    # An extra leading week holds the running totals that the earliest windows start from.
    start_date = add_days(min(anchors), -back - 7)
    end_date = add_days(max(anchors), ahead - 1)
    has_sales = F.isnotnull("last_sale")
    if sold_since:
        panel = panel.filter(F.col("salesdate") >= min(start_date, sold_since))
        has_sales = F.col("last_sale") >= sold_since
    origins = array(
        f"struct(DATE '{anchor}' AS anchor, {(anchor - start_date).days} AS origin)"
        for anchor in anchors
    )
    series = pack_series(panel, keys, channels, start_date, end_date, flag_conditions)
    return series.filter(has_sales).selectExpr("*", f"inline({origins})")


def select_features(
    series: DataFrame, keep: Sequence[str], features: Features
) -> DataFrame:
    """Select the ``keep`` columns and the evaluated feature expressions."""
    intermediate_exprs = [
        f"{sql} AS {name}" for name, sql in features.items() if name.startswith("_")
    ]
    feature_exprs = [
        f"{sql} AS {name}" for name, sql in features.items() if not name.startswith("_")
    ]
    if sum(sql.count("origin") for sql in feature_exprs) > _LOOKUPS_PER_METHOD:
        keep = [*keep[:-1], _force_codegen_split(keep[-1])]
    return series.selectExpr("*", *intermediate_exprs).selectExpr(*keep, *feature_exprs)


def _force_codegen_split(column: str) -> str:
    """Wrap a column in a no-op that makes Spark split the enclosing projection into small methods.

    Whole-stage code generation emits one method per projection, and the JVM never JIT-compiles a method
    above 8 KB. A higher-order function opts the projection out; its other columns still use codegen.
    """
    return f"transform(array({column}), value -> value)[0] AS {column}"


def _aggregate_to_weeks(
    panel: DataFrame,
    keys: Sequence[str],
    channels: Sequence[Channel],
    start_date: date,
    week_count: int,
    flag_conditions: Mapping[str, str],
) -> DataFrame:
    """Aggregate to seven values per channel, series and week. Out-of-range rows go to a trailing overflow week."""
    day_offset = f"datediff(salesdate, DATE '{start_date}')"
    indexed_df = panel.selectExpr(
        "*",
        f"if({day_offset} >= 0 AND {day_offset} < {7 * week_count}, int({day_offset} div 7), {week_count}) AS week",
        f"pmod({day_offset}, 7) AS slot",
    )
    day_filters = [f"FILTER (WHERE slot = {slot})" for slot in _WEEK_DAY_OFFSETS]
    channel_aggs = [
        array(
            f"coalesce({channel.daily.format(day=day_filter)}, {channel.empty})"
            for day_filter in day_filters
        )
        + f" AS {channel.name}"
        for channel in channels
    ]
    metadata_aggs = [
        "min(salesdate) FILTER (WHERE log_sales IS NOT NULL) AS first_sale",
        "max(salesdate) FILTER (WHERE log_sales IS NOT NULL) AS last_sale",
        "max(log_sales IS NULL) AS on_offer",
        *[f"min({condition}) AS {name}" for name, condition in flag_conditions.items()],
    ]
    return indexed_df.groupBy(*keys, "week").agg(
        *map(F.expr, channel_aggs + metadata_aggs)
    )


def _fill_week_gaps(
    weekly_df: DataFrame,
    keys: Sequence[str],
    channels: Sequence[Channel],
    week_count: int,
    flag_columns: Sequence[str],
) -> DataFrame:
    """Pad each week over the missing weeks after it, using empty values and forward-filled running totals."""
    week_window = f"PARTITION BY {', '.join(keys)} ORDER BY week"
    over_prior_weeks = (
        f"OVER ({week_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    window_exprs = [
        f"lead(week, 1, {week_count + 1}) OVER ({week_window}) - week - 1 AS gap"
    ]
    padded_exprs = []
    for channel in channels:
        name = channel.name
        days = [f"{name}[{slot}]" for slot in _WEEK_DAY_OFFSETS]
        week_to_date = [
            f"({' + '.join(days[: slot + 1])})" for slot in _WEEK_DAY_OFFSETS
        ]
        window_exprs += [
            f"coalesce(sum({week_to_date[-1]}) {over_prior_weeks}, 0) AS {name}_before",
            array(f"coalesce(sum({day}) {over_prior_weeks}, 0)" for day in days)
            + f" AS {name}_before_by_weekday",
        ]
        # A week's closing total is summed in the same order as the next week's opening total, so a window
        # without sales sums to exactly 0.
        running = [f"{name}_before + {total}" for total in week_to_date]
        by_weekday = array(
            f"{name}_before_by_weekday[{slot}] + {days[slot]}"
            for slot in _WEEK_DAY_OFFSETS
        )
        padded_exprs += [
            f"concat({name}, array_repeat({channel.empty}, 7 * gap)) AS {name}",
            f"concat({array(running)}, array_repeat({running[-1]}, 7 * gap)) AS {channel.running}",
            f"flatten(array_repeat({by_weekday}, gap + 1)) AS {channel.running_by_weekday}",
        ]
    passthrough_columns = [
        *keys,
        _force_codegen_split("week"),
        "first_sale",
        "last_sale",
        "on_offer",
        *flag_columns,
    ]
    return weekly_df.selectExpr("*", *window_exprs).selectExpr(
        *passthrough_columns, *padded_exprs
    )

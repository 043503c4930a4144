"""Rolling statistics over the last 20 weeks of a series. Missing days are treated as zeros."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from aislecast.features.channels import (
    HAS_PROMO_FLAG,
    PLAIN_SALES,
    PROMO_SALES,
    PROMOTED,
    HAS_SALES_RECORD,
    SALES,
    SOLD,
    window_means,
    build_window_features,
    split_by_promotion,
)
from aislecast.functions import windows
from aislecast.functions.windows import Channel, array
from aislecast.operators.series import Features, series_at
from aislecast.sources.schemas import PAIR_KEYS
from aislecast.timeline import DEFAULT_CYCLE, HORIZON, ForecastCycle

# Trailing window lengths, in days.
WINDOWS = (3, 7, 14, 30, 60, 140)
# Covers the longest window plus a one-week lag.
LOOKBACK_DAYS = 147

# The harmonic mean needs 1 / (y + 1). Store its complement, y / (y + 1), because that is 0 on missing days.
_SATURATED = SALES.derived("saturated", "{} / ({} + 1)")
SHAPE_CHANNELS = (*(SALES.power(exponent) for exponent in (2, 3, 4)), _SATURATED)

# Historical sales and row counts by promotion flag, excluding rows where the flag is null.
ROW_CHANNELS = PROMO_ROW_SALES, PROMO_ROWS, NORMAL_ROW_SALES, NORMAL_ROWS = (
    Channel("promo_row_sales", "max(if(onpromotion, log_sales, NULL)) {day}"),
    Channel("promo_rows", "max(int(onpromotion AND log_sales IS NOT NULL)) {day}", "0"),
    Channel("normal_row_sales", "max(if(NOT onpromotion, log_sales, NULL)) {day}"),
    Channel(
        "normal_rows", "max(int(NOT onpromotion AND log_sales IS NOT NULL)) {day}", "0"
    ),
)


def build_active_pair_series(
    panel_df: DataFrame,
    channels: Sequence[Channel],
    anchors: Sequence[date],
    cycle: ForecastCycle = DEFAULT_CYCLE,
    back: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build a series at each anchor date for every store-item pair with sales this year."""
    return series_at(
        panel_df,
        PAIR_KEYS,
        channels,
        anchors,
        back=back,
        ahead=HORIZON,
        sold_since=cycle.year_start,
    )


def summary_statistics(values: str, size: int, mean: str) -> dict[str, str]:
    """Return the mean, median, min, max and standard deviation of a window."""
    return {
        "mean": mean,
        "median": windows.median(values, size),
        "min": f"array_min({values})",
        "max": f"array_max({values})",
        "std": windows.deviation(values, size, mean),
    }


def trailing_spread(channel: Channel, days: int) -> dict[str, str]:
    """Return summary statistics for a trailing window. Requires the channel's ``power(2)``."""
    return {
        **summary_statistics(channel.last(days), days, channel.mean(days)),
        "std": channel.deviation(days),
    }


def distribution_channels(sales: Channel) -> list[Channel]:
    return [sales, sales.power(2), sales.compounded]


def promo_conditional_channels(sales: Channel) -> list[Channel]:
    return [
        PROMOTED,
        *(
            channel
            for split in split_by_promotion(sales)
            for channel in (split, split.compounded)
        ),
    ]


def distribution(channel: Channel, days: int) -> dict[str, str]:
    """Return summary statistics, the exponentially decayed sum and the mean daily change for a trailing window."""
    return {
        **trailing_spread(channel, days),
        "decay": channel.decayed_total(days),
        "diff": f"({channel.on(-1)} - {channel.on(-days)}) / {days - 1}",
    }


def weekday_distribution(weekday_offset: int | str) -> Features:
    """Return trailing sales statistics for one day of the week (0 = the anchor's weekday)."""
    channel = SALES.shift(weekday_offset)
    windows_by_stat = {
        "mean": (4, 10, 20),
        "median": (4, 8, 13, 20),
        "min": (4, 20),
        "max": (4, 20),
        "std": (4, 20),
    }

    def slice_last_weeks(weeks: int) -> str:
        return f"slice(_weekdays, -{weeks}, {weeks})"

    return {
        "_weekdays": channel.weekdays(20),
        **{
            f"{name}_{weeks}": summary_statistics(
                slice_last_weeks(weeks), weeks, channel.weekday_mean(weeks)
            )[name]
            for name in windows_by_stat
            for weeks in windows_by_stat[name]
        },
        **{
            f"zeros_{weeks}": windows.zero_count(slice_last_weeks(weeks), weeks)
            for weeks in (4, 20)
        },
        "weekday_share": f"try_divide({channel.weekday_mean(4)}, {SALES.mean(28)})",
    }


def shape() -> Features:
    """Return variance, and biased and bias-corrected skewness and excess kurtosis; 0 for a constant window."""

    def skew(n: int) -> str:
        return f"sqrt({n}) * _sums_{n}.s3 / pow(_sums_{n}.s2, 1.5)"

    def kurtosis(n: int) -> str:
        return f"({n} * _sums_{n}.s4 / pow(_sums_{n}.s2, 2) - 3)"

    def corrected_kurtosis(n: int) -> str:
        return f"({n + 1} * {kurtosis(n)} + 6) * {n - 1} / {(n - 2) * (n - 3)}"

    base_windows = (3, 7, 14, 28, 63, 140)
    corrected_windows = (3, 7, 14, 28, 60, 140)
    return {
        **{
            f"_sums_{n}": windows.central_moment_sums(SALES.last(n), n)
            for n in sorted({*base_windows, *corrected_windows})
        },
        **{f"var_{n}": f"coalesce(_sums_{n}.s2 / {n - 1}, 0)" for n in base_windows},
        **{f"hmean_{n}": f"{n} / ({n} - {_SATURATED.total(n)})" for n in base_windows},
        **{f"skew_{n}": f"coalesce({skew(n)}, 0)" for n in base_windows[1:]},
        **{f"kurt_{n}": f"coalesce({kurtosis(n)}, 0)" for n in base_windows[1:]},
        **{
            f"adj_skew_{n}": f"coalesce({skew(n)} * sqrt({n * (n - 1)}) / {n - 2}, 0)"
            for n in corrected_windows
        },
        # Weights decay from the oldest day, so this sum reflects the sales level at the start of the window.
        **{
            f"exp_sum_{n}": windows.decayed_sum(
                f"reverse({SALES.last(n)})", math.exp(-1 / 5)
            )
            for n in corrected_windows
        },
        **{
            f"adj_kurt_{n}": f"coalesce({corrected_kurtosis(n)}, 0)"
            for n in corrected_windows[1:]
        },
    }


def promo_conditional(days: int) -> dict[str, str]:
    """Return the mean and decayed sum of sales on promoted and non-promoted days. A mean is null if no days match."""
    promoted_days = PROMOTED.total(days)
    return {
        "promo_mean": f"try_divide({PROMO_SALES.total(days)}, {promoted_days})",
        "promo_decay": PROMO_SALES.decayed_total(days),
        "plain_mean": f"try_divide({PLAIN_SALES.total(days)}, {days} - {promoted_days})",
        "plain_decay": PLAIN_SALES.decayed_total(days),
    }


def promo_response() -> Features:
    """Return promotion uplift as a ratio (floored at 1) and a difference, using recorded rows only."""

    def build_uplift_stats(days: int) -> dict[str, str]:
        promo_mean = (
            f"try_divide({PROMO_ROW_SALES.total(days)}, {PROMO_ROWS.total(days)})"
        )
        baseline_mean = (
            f"try_divide({NORMAL_ROW_SALES.total(days)}, {NORMAL_ROWS.total(days)})"
        )
        uplift = f"{promo_mean} / ({baseline_mean} + 1e-6)"
        return {
            "promo_mean": promo_mean,
            "norm_mean": baseline_mean,
            "scale": f"if({uplift} < 1, 1, {uplift})",
            "gap": f"{promo_mean} - {baseline_mean}",
        }

    return build_window_features(build_uplift_stats, (28, 63, 140))


def recency(days: int) -> dict[str, str]:
    """Return counts of sale and promotion days in a trailing window, and days since the first and last of each."""
    return {
        "sale_days": f"int({SOLD.total(days)})",
        "zero_days": f"int({days} - {SOLD.total(days)})",
        "last_sale": windows.days_since_last(SOLD.last(days), days),
        "first_sale": windows.days_since_first(SOLD.last(days), days),
        "promo_days": f"int({PROMOTED.total(days)})",
        "last_promo": windows.days_since_last(PROMOTED.last(days), days),
        "first_promo": windows.days_since_first(PROMOTED.last(days), days),
    }


def coverage(days: int) -> dict[str, str]:
    """Count the days in a trailing window with no sales record, and those with no known promotion flag."""
    return {
        "absent_days": f"int({days} - {HAS_SALES_RECORD.total(days)})",
        "unflagged_days": f"int({days} - {HAS_PROMO_FLAG.total(days)})",
    }


def upcoming_promo_features() -> Features:
    """Return counts of planned promotion days after the anchor, and the positions of the first and last."""
    days_ahead = HORIZON - 1
    flags = PROMOTED.span(1, days_ahead)
    return {
        **{
            f"ahead_{n}": f"int({PROMOTED.shift(n + 1).total(n)})"
            for n in (3, 7, 14, days_ahead)
        },
        "first_ahead": windows.days_since_first(flags, days_ahead),
        # Count down from the longest trailing window to match the scale of ``last_promo_140``.
        "last_ahead": f"{WINDOWS[-1] + 1} - greatest({windows.days_since_first(f'reverse({flags})', days_ahead)}, 1)",
        **{
            f"off_{n}": f"int({n} - {PROMOTED.shift(HORIZON).total(n)})"
            for n in (16, 11)
        },
    }


def promo_timing_features() -> Features:
    """Return promotion flags around the anchor, plus promotion-ending and post-promotion scores per forecast day."""

    def build_promo_end_score(day: int) -> str:
        remaining = HORIZON - 1 - day
        if remaining == 0:
            return "0D"
        return f"{PROMOTED.on(day)} * ({remaining} - {PROMOTED.shift(HORIZON).total(remaining)}) / {remaining}"

    return {
        "promo": PROMOTED.span(0, HORIZON),
        "back": f"reverse({PROMOTED.last(HORIZON)})",
        **upcoming_promo_features(),
        "later_off": array(build_promo_end_score(day) for day in range(HORIZON)),
        # A non-promoted day scores 255 per promoted day in the 14 days before the anchor.
        "after_promo": f"transform({PROMOTED.span(0, HORIZON)}, flag -> int(255 * (1 - flag) * {PROMOTED.total(14)}))",
    }


def mean_differences() -> Features:
    """Return short-window minus long-window means. Positive values indicate rising sales."""
    return {
        f"gap_{a}_{b}": f"{SALES.mean(a)} - {SALES.mean(b)}"
        for a, b in ((7, 14), (14, 28), (28, 63))
    }


def path() -> Features:
    """Return daily sales lags, three-day moving averages and lagged rolling means."""
    return {
        "lags": f"reverse({SALES.last(15)})",
        "slides": array(SALES.shift(-lag).mean(3) for lag in range(13, -1, -1)),
        **window_means(
            SALES, [days for days in range(1, 14) if days != 7], "since_dow"
        ),
        **{
            f"shift_{lag}": array(
                SALES.shift(-lag).mean(n) for n in (3, 7, 14, 28, 60, 130)
            )
            for lag in range(1, 15)
        },
        **mean_differences(),
    }

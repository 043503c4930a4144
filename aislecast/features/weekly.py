"""Features at fiscal-week grain.

Week offsets are computed in seven-day steps from the anchor week's start date, never by subtracting week
numbers, so windows handle year boundaries and 53-week years correctly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.features.channels import PROMOTED, SALES, TOTAL_SALES
from aislecast.features.daily import ACTIVE_SINCE
from aislecast.functions.windows import Channel, growth_ratio
from aislecast.operators.calendar import week_start
from aislecast.operators.series import Features, select_features, series_at
from aislecast.sources.schemas import PAIR_KEYS
from aislecast.timeline import DEFAULT_CYCLE, ForecastCycle

# Fiscal forecast week of the default cycle, as yyyyww.
_BASE_WEEK = 201733
HORIZON_WEEKS = 2
_LOOKBACK_WEEKS = 20


@dataclass(frozen=True)
class WeeklyCycle:
    """A forecast cycle on the fiscal calendar, with its ``forecast`` week number and the prior year's week count."""

    fiscal_weeks: DataFrame
    days: ForecastCycle = DEFAULT_CYCLE
    forecast: int = _BASE_WEEK
    weeks_last_year: int = 52

    @staticmethod
    def of(calendar_df: DataFrame, cycle: ForecastCycle) -> "WeeklyCycle":
        """Create a weekly cycle. A non-default origin is looked up in the calendar and must start a fiscal week."""
        if cycle == DEFAULT_CYCLE:
            return WeeklyCycle(calendar_df)
        year_week = F.col("yearplusweekno")
        (forecast_week,) = (
            calendar_df.filter(week_start() == cycle.origin)
            .agg(F.min(year_week))
            .first()
        )
        if forecast_week is None:
            raise ValueError(f"no fiscal week starts on {cycle.origin}")
        leap_weeks = calendar_df.filter(
            year_week == 100 * (forecast_week // 100 - 1) + 53
        ).count()
        return WeeklyCycle(calendar_df, cycle, forecast_week, 52 + leap_weeks)

    @property
    def holdout(self) -> int:
        return self._week_of(self.days.holdout_start)

    def anchors(self) -> DataFrame:
        """Return ``wknum`` and start date (``anchor``) for recent anchor weeks and the same season in three prior years.

        The season is a four-week window starting two weeks before the forecast week number, clamped to the fiscal
        year. The result has at most 22 rows.
        """
        year, week = divmod(self.forecast, 100)
        start_week = min(max(week - 2, 1), 49)
        seasonal_weeks = [
            100 * (year - lag) + n
            for lag in (3, 2, 1)
            for n in range(start_week, start_week + 4)
        ]
        recent_weeks = map(self._week_of, self.days.recent_anchors(9))
        weeks_df = self.fiscal_weeks.filter(
            F.col("yearplusweekno").isin(*seasonal_weeks, *recent_weeks)
        )
        return weeks_df.select(
            F.col("yearplusweekno").alias("wknum"), week_start().alias("anchor")
        )

    def _week_of(self, anchor: date) -> int:
        """Return the fiscal week (yyyyww) starting on ``anchor``, which must be less than a year before the origin."""
        year, week = divmod(self.forecast, 100)
        week -= (self.days.origin - anchor).days // 7
        return (
            100 * year + week
            if week > 0
            else 100 * (year - 1) + self.weeks_last_year + week
        )


def pair_block(panel_df: DataFrame, cycle: WeeklyCycle) -> DataFrame:
    """Build weekly means, trend ratios, promotion features and two labels per store-item pair and anchor week."""

    def build_promo_flag(end_offset: int | str) -> str:
        return f"int({PROMOTED.shift(end_offset).total(7)} > 0)"

    features = {
        "_promoted": f"transform(sequence(0, {_LOOKBACK_WEEKS - 1}), ago -> {build_promo_flag('-7 * ago')})",
        **_weekly_means(SALES, ""),
        **{
            f"promo_sum_{n}": f"size(array_remove(slice(_promoted, 1, {n}), 0))"
            for n in (1, 2, 3, 6, 10, 20)
        },
        **_trend_ratios(SALES, ""),
        **{
            f"promo_{week}": build_promo_flag(7 * week + 7)
            for week in range(HORIZON_WEEKS)
        },
        **{
            f"label_{week}": f"if(wknum = {cycle.forecast}, NULL, {SALES.shift(7 * week + 7).total(7)})"
            for week in range(HORIZON_WEEKS)
        },
    }
    return _build_anchor_week_features(
        panel_df, PAIR_KEYS, [SALES, PROMOTED], cycle, features
    )


def item_block(history_df: DataFrame, cycle: WeeklyCycle) -> DataFrame:
    """Build weekly means and trend ratios of each item's chain-wide sales. Requires deduplicated panel rows."""
    features = {
        **_weekly_means(TOTAL_SALES, "item_"),
        **_trend_ratios(TOTAL_SALES, "item_"),
    }
    return _build_anchor_week_features(
        history_df,
        ["item_nbr"],
        [TOTAL_SALES],
        cycle,
        features,
        cycle.days.moved(ACTIVE_SINCE),
    )


def _weekly_means(channel: Channel, prefix: str) -> Features:
    return {
        f"{prefix}mean_{n}": f"{channel.total(7 * n)} / {n}"
        for n in (1, 2, 3, 4, 5, 6, 8, 10, 12, 16, 20)
    }


def _trend_ratios(channel: Channel, prefix: str) -> Features:
    """Return ratios of the preceding n weeks' total to the latest n weeks'. Values above 1 indicate falling sales."""
    return {
        f"{prefix}ratio_{n}": growth_ratio(
            channel.shift(-7 * n).total(7 * n), channel.total(7 * n)
        )
        for n in (1, 2, 3, 5, 10)
    }


def _build_anchor_week_features(
    panel_df: DataFrame,
    keys: Sequence[str],
    channels: Sequence[Channel],
    cycle: WeeklyCycle,
    features: Features,
    sold_since: date | None = None,
) -> DataFrame:
    weeks_df = cycle.anchors()
    # With no anchor weeks the join returns no rows, so the fallback date is arbitrary.
    anchors = sorted({row.anchor for row in weeks_df.collect()}) or [cycle.days.origin]
    series_df = series_at(
        panel_df,
        keys,
        channels,
        anchors,
        back=7 * _LOOKBACK_WEEKS,
        ahead=7 * HORIZON_WEEKS,
        sold_since=sold_since,
    )
    return select_features(
        series_df.join(F.broadcast(weeks_df), "anchor"), [*keys, "wknum"], features
    )

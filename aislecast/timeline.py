"""Key dates of the forecast cycle.

An *anchor* is a forecast origin: the first day to be predicted. Features cover the days before it,
and labels cover the days from it onwards. Anchors are Wednesdays, a week apart, so that horizon ``h`` falls
on the same weekday in training and in production.

Date constants, both here and in the business rules, refer to the *base cycle*, whose origin is
``FORECAST_START``. A ``ForecastCycle`` shifts them all to another origin.
"""

from dataclasses import dataclass
from datetime import date, timedelta

HISTORY_START = date(2013, 1, 1)
YEAR_START = date(2017, 1, 1)
HOLDOUT_START = date(2017, 7, 26)
FORECAST_START = date(2017, 8, 16)

HORIZON = 16
# Exactly 52 weeks, so that a one-year lag falls on the same weekday.
YEAR_DAYS = 364


def add_days(day: date, days: int) -> date:
    return day + timedelta(days=days)


HISTORY_END = add_days(FORECAST_START, -1)
HOLDOUT_END = add_days(HOLDOUT_START, HORIZON - 1)
FORECAST_END = add_days(FORECAST_START, HORIZON - 1)


def weekly(start: date, count: int) -> list[date]:
    """Return ``count`` weekly anchors beginning at ``start``."""
    return [add_days(start, 7 * week) for week in range(count)]


@dataclass(frozen=True)
class ForecastCycle:
    """A forecast origin (the first day to predict) and the dates derived from it."""

    origin: date = FORECAST_START

    def moved(self, base_date: date) -> date:
        """Shift a base cycle date to the corresponding date in this cycle."""
        return base_date + (self.origin - FORECAST_START)

    @property
    def end(self) -> date:
        return self.moved(FORECAST_END)

    @property
    def holdout_start(self) -> date:
        return self.moved(HOLDOUT_START)

    @property
    def holdout_end(self) -> date:
        return self.moved(HOLDOUT_END)

    @property
    def year_start(self) -> date:
        """Start of the year-to-date window. Its offset from the origin is fixed, so it never spans only a few days."""
        return self.moved(YEAR_START)

    def weekly(self, start: date, count: int) -> list[date]:
        """Return ``count`` weekly anchors from the base cycle date ``start``, shifted to this cycle."""
        return weekly(self.moved(start), count)

    def recent_anchors(self, num_weeks: int) -> list[date]:
        """Return ``num_weeks`` weekly anchors ending at the holdout start, followed by the origin."""
        return [
            *weekly(add_days(self.holdout_start, -7 * (num_weeks - 1)), num_weeks),
            self.origin,
        ]

    def seasonal_anchors(self, years: int = 3) -> list[date]:
        """Return four anchors around the forecast season of each prior year, followed by the recent anchors."""
        season_starts = [
            add_days(self.origin, -YEAR_DAYS * years_ago - 14)
            for years_ago in range(years, 0, -1)
        ]
        return [
            anchor for start in season_starts for anchor in weekly(start, 4)
        ] + self.recent_anchors(9)

    def staged_anchors(
        self, horizon: int, start: date = date(2017, 6, 7)
    ) -> list[date]:
        """Return weekly anchors from base cycle date ``start`` whose day ``horizon`` precedes the last observed day."""
        return self.weekly(start, ((HISTORY_END - start).days - horizon - 1) // 7 + 1)


DEFAULT_CYCLE = ForecastCycle()

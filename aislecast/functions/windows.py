"""SQL expressions over the day-aligned arrays built by ``operators.series``.

Feature sets contain hundreds of expressions, so they are written as SQL strings and sent to the JVM in one
``selectExpr`` call; composing them from ``Column`` objects would take seconds per query.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from aislecast.timeline import FORECAST_START

DAILY_DECAY = 0.9
# A double has 16 significant digits, so a difference of at least this fraction of its operands retains 10.
_PRECISION_THRESHOLD = "1e-5"


@dataclass(frozen=True)
class Channel:
    """A daily variable of a time series, indexed relative to an anchor date.

    ``daily`` is the SQL expression that aggregates one day's rows, with a ``{day}`` placeholder
    after each aggregate call. ``empty`` is the fill value for days without rows. Day offsets in the
    methods are relative to the anchor: 0 is the anchor itself and -1 the last day of known sales.
    """

    name: str
    daily: str
    empty: str = "0D"
    origin: str = "origin"
    offset: int = 0

    @property
    def running(self) -> str:
        """Name of the cumulative sum column, which gives any window's sum in two lookups."""
        return f"{self.name}_running"

    @property
    def running_by_weekday(self) -> str:
        """Name of the column holding cumulative sums by day of week."""
        return f"{self.name}_running_by_weekday"

    def derived(self, suffix: str, template: str) -> Channel:
        """Derive a channel by substituting the daily value for ``{}`` in ``template``, which must map 0 to 0."""
        return replace(
            self,
            name=f"{self.name}_{suffix}",
            daily=template.replace("{}", f"({self.daily})"),
        )

    def power(self, exponent: int) -> Channel:
        return self.derived(f"power{exponent}", " * ".join(["{}"] * exponent))

    @property
    def compounded(self) -> Channel:
        """The channel decayed to a fixed reference date at ``DAILY_DECAY``, so decayed sums reduce to plain sums."""
        return self.derived(
            "compounded", f"{{}} * max({_decay_weight('salesdate')}) {{day}}"
        )

    def shift(self, days: int | str) -> Channel:
        """Return the channel with its anchor shifted forward by ``days``, which may be a SQL expression."""
        if isinstance(days, str):
            return replace(self, origin=f"{self.origin} + {days}")
        return replace(self, offset=self.offset + days)

    def on(self, day: int) -> str:
        return f"{self.name}[{self._index(day)}]"

    def span(self, start_day: int, length: int) -> str:
        """Return an array of ``length`` values starting at ``start_day``."""
        return f"slice({self.name}, {self._index(start_day + 1)}, {length})"

    def last(self, days: int) -> str:
        """Return an array of the last ``days`` values before the anchor, oldest first."""
        return self.span(-days, days)

    def total(self, days: int) -> str:
        return self.on(-1) if days == 1 else self._growth(self.running, -days - 1, -1)

    def mean(self, days: int) -> str:
        return f"({self.total(days)} / {days})"

    def decayed_total(self, days: int) -> str:
        """Return the trailing sum with weights decaying by ``DAILY_DECAY`` from 1 at day -1. Requires ``compounded``."""
        previous_date = f"date_add(anchor, {self._index(-1)} - origin)"
        return f"({self.compounded.total(days)} / {_decay_weight(previous_date)})"

    def deviation(self, days: int) -> str:
        """Return the sample standard deviation over a trailing window. Requires ``power(2)``."""
        sum_squares = (
            f"({self.power(2).total(days)} - pow({self.total(days)}, 2) / {days})"
        )
        exact_stddev = deviation(self.last(days), days, self.mean(days))
        return f"if({self.power(2)._resolves(sum_squares)}, sqrt({sum_squares} / {days - 1}), {exact_stddev})"

    def weekdays(self, weeks: int) -> str:
        """Return an array of the values on the anchor's weekday over the last ``weeks`` weeks."""
        return array(self.on(-7 * lag) for lag in range(weeks, 0, -1))

    def weekday_total(self, weeks: int) -> str:
        return self._growth(self.running_by_weekday, -7 * weeks - 7, -7)

    def weekday_mean(self, weeks: int) -> str:
        return self.on(-7) if weeks == 1 else f"({self.weekday_total(weeks)} / {weeks})"

    def _resolves(self, difference: str) -> str:
        """Check whether a difference of cumulative sums is large enough to retain 10 significant digits.

        Near-constant windows suffer catastrophic cancellation and must be computed from their daily values instead.
        """
        return (
            f"{difference} > {_PRECISION_THRESHOLD} * {self.running}[{self._index(-1)}]"
        )

    def _index(self, day: int) -> str:
        return f"{self.origin} + {self.offset + day}"

    def _growth(self, cumsum_col: str, start_exclusive: int, end_inclusive: int) -> str:
        return f"({cumsum_col}[{self._index(end_inclusive)}] - {cumsum_col}[{self._index(start_exclusive)}])"


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def growth_ratio(numerator: str, denominator: str) -> str:
    """Divide non-negative values, returning 0 if both are 0 and infinity if only the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), if({numerator} = 0, 0D, double('Infinity')))"


def median(values: str, size: int) -> str:
    sorted_values = f"sort_array({values})"
    return f"(({sorted_values}[{(size - 1) // 2}] + {sorted_values}[{size // 2}]) / 2)"


def is_constant(values: str) -> str:
    return f"array_min({values}) = array_max({values})"


def deviation(values: str, size: int, mean: str) -> str:
    """Return the sample standard deviation; exactly 0 for a constant window, despite rounding error in the mean."""
    # The one-element transform evaluates the mean once instead of once per day.
    sum_squares = f"transform(array({mean}), m -> aggregate({values}, 0D, (s, v) -> s + (v - m) * (v - m)))[0]"
    return f"if({is_constant(values)}, 0D, sqrt({sum_squares} / {size - 1}))"


def central_moment_sums(values: str, size: int) -> str:
    """Return a struct of summed 2nd, 3rd and 4th powers of deviations from the mean; null for a constant window."""
    moment_sums = (
        f"aggregate(transform({values}, v -> v - total / {size}), struct(0D AS s2, 0D AS s3, 0D AS s4), "
        "(a, d) -> struct(a.s2 + d * d AS s2, a.s3 + d * d * d AS s3, a.s4 + d * d * d * d AS s4))"
    )
    return f"if({is_constant(values)}, NULL, aggregate({values}, 0D, (s, v) -> s + v, total -> {moment_sums}))"


def decayed_sum(values: str, decay: float) -> str:
    """Return an exponentially weighted sum: the last value has weight 1, multiplied by ``decay`` for each step back."""
    return f"aggregate({values}, 0D, (s, v) -> s * {decay!r}D + v)"


def zero_count(values: str, size: int) -> str:
    return f"({size} - size(array_remove({values}, 0D)))"


def days_since_last(flags: str, size: int) -> str:
    """Return days since the last set flag (1 = the window's final day), or ``size`` if none is set."""
    return f"int(coalesce(nullif(array_position(reverse({flags}), 1), 0), {size}))"


def days_since_first(flags: str, size: int) -> str:
    """Return days since the first set flag (1 = the window's final day), or 0 if none is set."""
    return f"int(coalesce({size + 1} - nullif(array_position({flags}, 1), 0), 0))"


def _decay_weight(date_expr: str) -> str:
    """Return a date's decay weight relative to ``FORECAST_START``. Fits in a double for 18 years either side."""
    return f"pow({DAILY_DECAY}D, datediff(DATE '{FORECAST_START}', {date_expr}))"

"""Daily input channels for feature computation, and helpers that build named feature families."""

from collections.abc import Callable, Sequence

from aislecast.functions.windows import Channel, array
from aislecast.timeline import HORIZON

# Store-item pair channels. These aggregate with max, so duplicate rows and dates present in both the
# history and future DataFrames need no separate deduplication.
SALES = Channel("sales", "max(log_sales) {day}")
PROMOTED = Channel("promoted", "max(int(onpromotion)) {day}", "0")
SOLD = Channel("sold", "max(int(log_sales > 0)) {day}", "0")
HAS_SALES_RECORD = Channel("recorded", "max(int(log_sales IS NOT NULL)) {day}", "0")
HAS_PROMO_FLAG = Channel(
    "flagged", "max(int(log_sales IS NOT NULL AND onpromotion IS NOT NULL)) {day}", "0"
)

# Group-level channels. These require deduplicated input.
MEAN_SALES = Channel("sales", "avg(log_sales) {day}")
TOTAL_SALES = Channel("sales", "sum(log_sales) {day}")
PROMO_COUNT = Channel("promo_count", "sum(int(onpromotion)) {day}", "0L")

type WindowStatistics = Callable[[int], dict[str, str]]


def split_by_promotion(sales: Channel) -> tuple[Channel, Channel]:
    """Split a sales channel into promoted and non-promoted sales channels."""
    promo_flag = f"coalesce({PROMOTED.daily}, 0)"
    return (
        Channel("promo_sales", f"{sales.daily} * {promo_flag}"),
        Channel("plain_sales", f"{sales.daily} * (1 - {promo_flag})"),
    )


PROMO_SALES, PLAIN_SALES = split_by_promotion(SALES)


def build_window_features(
    stats_fn: WindowStatistics, windows: Sequence[int], prefix: str = ""
) -> dict[str, str]:
    """Build a ``<prefix><statistic>_<window>`` feature for each statistic and window size."""
    return {
        f"{prefix}{name}_{size}": stats_fn(size)[name]
        for name in stats_fn(windows[0])
        for size in windows
    }


def build_window_array_features(
    stats_fn: WindowStatistics, windows: Sequence[int], prefix: str = ""
) -> dict[str, str]:
    """Build a ``<prefix><statistic>`` array feature for each statistic, with one element per window size."""
    return {
        f"{prefix}{name}": array(stats_fn(size)[name] for size in windows)
        for name in stats_fn(windows[0])
    }


def window_means(
    channel: Channel, windows: Sequence[int], prefix: str = "mean"
) -> dict[str, str]:
    return {f"{prefix}_{days}": channel.mean(days) for days in windows}


def weekday_means(
    channel: Channel, windows: Sequence[int], prefix: str = "dow"
) -> dict[str, str]:
    """Build ``<prefix>_<weeks>_<i>`` features: the trailing mean for the weekday of horizon day ``i``."""
    return {
        f"{prefix}_{weeks}_{i}": channel.shift(i).weekday_mean(weeks)
        for weeks in windows
        for i in range(7)
    }


def weekday_profile(channel: Channel, weeks: int) -> str:
    """Return an array of the seven weekday means over the last ``weeks`` weeks, starting on the anchor's weekday."""
    return array(channel.shift(i).weekday_mean(weeks) for i in range(7))


def promo_sums(windows: Sequence[int]) -> dict[str, str]:
    return {f"promo_sum_{days}": f"int({PROMOTED.total(days)})" for days in windows}


def planned_promotions() -> dict[str, str]:
    """Return the promotion flag for each forecast day. These flags are known in advance."""
    return {f"promo_{day}": PROMOTED.on(day) for day in range(HORIZON)}

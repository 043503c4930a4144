"""Row-level expressions. All of them are safe under ANSI mode."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

PERISHABLE_WEIGHT = 1.25
WEDNESDAY = 2


def clip_non_negative(value: Column | str) -> Column:
    """Replace negative values (product returns) and nulls with zero, preserving the data type."""
    return F.greatest(value, F.lit(0))


def log_units(units: Column | str = "unit_sales") -> Column:
    """Return ln(1 + units), the scale used for features, models and error metrics."""
    return F.log1p(clip_non_negative(units))


def to_units(log_value: Column | str, max_units: float = 1000.0) -> Column:
    """Convert from log scale to units, clipped to a plausible range for a store's daily sales."""
    return F.least(clip_non_negative(F.expm1(log_value)), F.lit(max_units))


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def is_true(flag: Column | str) -> Column:
    """Return the flag with nulls treated as false."""
    return F.coalesce(flag, F.lit(False))


def is_wednesday(date_col: Column | str = "salesdate") -> Column:
    return F.weekday(date_col) == WEDNESDAY


def is_in_summer(first_year: int, last_year: int) -> Column:
    """Match June to August of the given years. The explicit date range enables predicate pushdown."""
    date_col = F.col("salesdate")
    return date_col.between(date(first_year, 6, 1), date(last_year, 8, 31)) & F.month(
        date_col
    ).between(6, 8)


def error_weight() -> Column:
    """Return the error weight, which is higher for perishable items. Unknown items are treated as non-perishable."""
    return F.when(F.col("perishable") == 1, PERISHABLE_WEIGHT).otherwise(1.0)


def mean_units(total: Column, count: Column) -> Column:
    """Divide a total with three decimal places by a count, rounding only once so equal means give identical doubles."""
    return (total * 1000).cast("double") / (count * 1000.0)


def ascii_upper(text: Column | str) -> Column:
    """Convert only a-z to uppercase, leaving accented letters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def uniform_draw(seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1) by hashing the seed and key columns.

    Unlike ``rand``, this is independent of partitioning and row order, so reruns and task retries are reproducible.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)

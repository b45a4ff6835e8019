"""Arithmetic on returns. Returns are fractions, and undefined results are null, never NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks an undefined log return in the stored daily table, where null already means "no return reported".
LOG_RETURN_SENTINEL = -99.999999


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(F.abs(value) < float("inf"), value)


def clip(value: Column, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``. Null stays null, and NaN and infinities become null."""
    return F.when(
        finite_or_null(value).isNotNull(),
        F.greatest(F.lit(-limit), F.least(F.lit(limit), value)),
    )


def simple_to_log(simple_return: Column) -> Column:
    """Compute the log return ``ln(1 + r)``; null at or below -1, which also covers missing-value codes such as -99."""
    return F.log(1 + simple_return)


def log_to_simple(log_return: Column) -> Column:
    """Compute the simple return ``exp(x) - 1``."""
    return F.exp(log_return) - 1


def log_return_or_sentinel(simple_return: Column) -> Column:
    """Like ``simple_to_log``, but map returns at or below -1 to ``LOG_RETURN_SENTINEL``."""
    return F.when(simple_return <= -1, LOG_RETURN_SENTINEL).otherwise(
        simple_to_log(simple_return)
    )


def total_return(simple_return: Column, delisting_return: Column) -> Column:
    """Compound a daily return with its delisting return, falling back to whichever is valid.

    A daily return is valid above -1. A delisting return is also valid at -1, which represents a total loss.
    """
    valid_daily = F.when(simple_return > -1, simple_return)
    valid_delisting = F.when(delisting_return >= -1, delisting_return)
    return F.coalesce(
        (1 + valid_daily) * (1 + valid_delisting) - 1, valid_daily, valid_delisting
    )


def price_return(price: Column, prev_price: Column) -> Column:
    """Compute the simple return between two prices; null if either is null or the previous price is 0."""
    return F.try_divide(price, prev_price) - 1


def price_log_return(price: Column, prev_price: Column) -> Column:
    """Compute the log return between two prices; null unless both are positive."""
    return F.log(price) - F.log(prev_price)


def to_fixed_point(value: Column, decimals: int) -> Column:
    """Convert a value to whole units of ``10 ** -decimals`` so comparisons ignore floating-point summation error.

    The result sorts like ``round(value, decimals)`` but avoids the per-row decimal conversion that ``round`` performs.
    """
    return F.rint(value * 10.0**decimals)

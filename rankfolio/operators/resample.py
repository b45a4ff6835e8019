"""Resample returns and prices to longer periods, filling gaps within each series' own date range.

Rows are aggregated to periods before any window function runs, so a series may be of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.functions.periods import (
    DAILY,
    MONTHLY,
    QUARTERLY,
    WEEKLY,
    YEARLY,
    Frequency,
    PerRowFrequency,
)
from rankfolio.functions.returns import price_log_return, price_return
from rankfolio.operators.bars import ohlcv_aggregates
from rankfolio.operators.calendar import fill_missing_periods
from rankfolio.operators.reshape import explode_variants

RETURN_TYPES = ("log", "simple")
# Supported lengths of resampled bars, as (number of periods, base frequency).
BAR_LENGTHS = {
    "day": (1, DAILY),
    "week": (1, WEEKLY),
    "month": (1, MONTHLY),
    "quarter": (1, QUARTERLY),
    "six_months": (6, MONTHLY),
    "year": (1, YEARLY),
}


def sum_returns_by_period(
    df: DataFrame,
    frequency: Frequency | PerRowFrequency,
    by: Sequence[str],
    time_col: str,
    column: str = "log_return",
) -> DataFrame:
    """Return the summed log return and latest timestamp per series and non-empty ``period``."""
    grouped = df.groupBy(*by, frequency.period_of(time_col).alias("period"))
    return grouped.agg(F.sum(column).alias(column), F.max(time_col).alias(time_col))


def resample_returns(
    df: DataFrame,
    frequency: Frequency | PerRowFrequency,
    by: Sequence[str],
    time_col: str,
    column: str = "log_return",
) -> DataFrame:
    """Sum log returns per series and calendar period. Periods with no returns are filled with 0."""
    filled = fill_missing_periods(
        sum_returns_by_period(df, frequency, by, time_col, column).drop(time_col), by
    )
    return filled.fillna(0.0, column).withColumn(
        "period_end", frequency.end_of(F.col("period"))
    )


def resample_returns_anchored(
    df: DataFrame,
    months: int,
    by: Sequence[str],
    time_col: str,
    column: str = "log_return",
) -> DataFrame:
    """Sum log returns over periods of ``months`` months, anchored so the first ends with the series' first month."""
    monthly = df.groupBy(*by, MONTHLY.period_of(time_col).alias("month")).agg(
        F.sum(column).alias(column)
    )
    anchored = monthly.withColumn(
        "anchor", F.min("month").over(Window.partitionBy(*by))
    )
    period = F.ceil((F.col("month") - F.col("anchor")) / months).cast("int")
    totals = anchored.groupBy(*by, "anchor", period.alias("period")).agg(
        F.sum(column).alias(column)
    )
    filled = fill_missing_periods(totals, by, carry=["anchor"]).fillna(0.0, column)
    return filled.select(
        *by,
        MONTHLY.end_of(F.col("anchor") + F.col("period") * months).alias("period_end"),
        column,
    )


def period_return(
    price_col: str, return_type: str, by: Sequence[str], order_by: str = "period"
) -> Column:
    """Compute the return between consecutive rows of a series with at most one row per day.

    A ``simple`` return forward-fills missing prices. A ``log`` return is null if either price is missing.
    """
    if return_type not in RETURN_TYPES:
        raise ValueError(
            f"unknown return type {return_type!r}; use 'log', 'simple' or none"
        )
    ordered_window = Window.partitionBy(*by).orderBy(order_by)
    if return_type == "log":
        return price_log_return(F.col(price_col), F.lag(price_col).over(ordered_window))
    previous_price = F.last(price_col, ignorenulls=True).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return price_return(F.coalesce(price_col, previous_price), previous_price)


def resample_prices(
    df: DataFrame,
    frequency: Frequency | PerRowFrequency,
    by: Sequence[str],
    time_col: str,
    price_col: str = "adj_close",
    return_types: Sequence[str] | str | None = "log",
) -> DataFrame:
    """Take each period's last non-null price, and add ``<price_col>_<type>_return`` for each of ``return_types``."""
    requested_types = (
        [return_types] if isinstance(return_types, str) else return_types or ()
    )
    returns = [
        period_return(price_col, kind, by).alias(f"{price_col}_{kind}_return")
        for kind in requested_types
    ]
    filled = fill_missing_periods(
        get_last_prices(df, frequency, by, time_col, price_col).drop(time_col), by
    )
    return filled.select(
        *by, frequency.end_of(F.col("period")).alias("period_end"), price_col, *returns
    )


def get_last_prices(
    df: DataFrame,
    frequency: Frequency | PerRowFrequency,
    by: Sequence[str],
    time_col: str,
    price_col: str,
) -> DataFrame:
    """Return the last non-null price and latest timestamp per series and non-empty ``period``."""
    valid_price_time = F.when(F.col(price_col).isNotNull(), F.col(time_col))
    grouped = df.groupBy(*by, frequency.period_of(time_col).alias("period"))
    return grouped.agg(
        F.max_by(price_col, valid_price_time).alias(price_col),
        F.max(time_col).alias(time_col),
    )


def resample_bars(bars: DataFrame, frequencies: Sequence[str]) -> DataFrame:
    """Resample deduplicated bars with a ``log_return`` to one bar per ticker, ``frequency`` and ``period``.

    ``frequencies`` must be keys of ``BAR_LENGTHS``. Multi-period bars are anchored so that a ticker's first bar ends
    with its first calendar period. The ``bars`` column counts the source bars, and ``summed_log_return`` is 0 for a
    period with no returns.
    """
    if not frequencies or set(frequencies) - set(BAR_LENGTHS):
        raise ValueError(
            f"unsupported frequencies {list(frequencies)}; choose from {', '.join(BAR_LENGTHS)}"
        )
    bar_lengths = {name: BAR_LENGTHS[name] for name in frequencies}
    base_frequency = PerRowFrequency(
        "frequency", {name: unit for name, (_, unit) in bar_lengths.items()}
    )
    aggregates = (
        F.count("*").alias("bars"),
        *ohlcv_aggregates(),
        F.sum("log_return").alias("log_return"),
    )
    daily_bars = (
        bars.groupBy("ticker", F.to_date("bar_time").alias("day"))
        .agg(*aggregates)
        .withColumnRenamed("day", "bar_time")
    )
    with_first_time = daily_bars.withColumn(
        "first_time", F.min("bar_time").over(Window.partitionBy("ticker"))
    )
    exploded = explode_variants(
        with_first_time,
        [{"frequency": name, "step": step} for name, (step, _) in bar_lengths.items()],
    )

    anchor = base_frequency.period_of("first_time")
    period = F.ceil(
        (base_frequency.period_of("bar_time") - anchor) / F.col("step")
    ).cast("int")
    resampled = exploded.groupBy(
        "ticker", "frequency", "step", anchor.alias("anchor"), period.alias("period")
    ).agg(
        F.sum("bars").alias("bars"),
        *ohlcv_aggregates(),
        F.sum("log_return").alias("summed_log_return"),
    )
    filled = fill_missing_periods(
        resampled, ["ticker", "frequency"], carry=["step", "anchor"]
    )
    period_end = base_frequency.end_of(
        F.col("anchor") + F.col("period") * F.col("step")
    )
    return filled.fillna(0, ["bars", "summed_log_return"]).withColumn(
        "period_end", period_end
    )

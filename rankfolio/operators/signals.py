"""Signals and screens over a panel with ``period`` and ``log_return`` columns.

``partition_cols`` lists the columns that identify one asset's time series. A missing row is treated as a missing
return. Compute signals before filtering on any screen, or the lookback window will have gaps.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rankfolio.settings import Screens, TrendSignal


def _period_window(partition_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("period")


def with_trends(
    panel: DataFrame, partition_cols: Sequence[str], signals: Mapping[str, TrendSignal]
) -> DataFrame:
    """Add a column per trend signal. A signal is null if any lookback return is missing, including skipped periods.

    The panel must have a row, even an empty one, for each of the ``lag`` periods after a return. Each lagged return
    is computed once and shared by all signals, which is cheaper than a sliding window per signal and keeps the
    summation order deterministic.
    """
    window = _period_window(partition_cols)
    lag_cols = {}
    trend_cols = {}

    def register_lag(column: str, periods: int) -> str:
        name = f"_{column}_{periods}"
        if name not in lag_cols:
            lag_cols[name] = (
                F.lag(column, periods).over(window) if periods else F.col(column)
            )
        return name

    for name, signal in signals.items():
        max_lag = signal.lag + signal.lookback - 1
        return_cols = [
            register_lag("log_return", periods)
            for periods in range(max_lag, signal.lag - 1, -1)
        ]
        term_count = signal.lookback - signal.skip
        conditions = [
            f"{register_lag('period', max_lag)} = period - {max_lag}",
            *[f"isnotnull({c})" for c in return_cols[term_count:]],
        ]
        trend_cols[name] = F.when(
            F.expr(" AND ".join(conditions)),
            F.expr(" + ".join(return_cols[:term_count])),
        )
    return panel.withColumns(lag_cols).withColumns(trend_cols).drop(*lag_cols)


def trailing_volatility(partition_cols: Sequence[str], periods: int) -> Column:
    """Compute the sample standard deviation of non-null log returns over the last ``periods``, not annualized."""
    return F.stddev_samp("log_return").over(
        _period_window(partition_cols).rangeBetween(1 - periods, 0)
    )


def forward_return(partition_cols: Sequence[str], periods: int) -> Column:
    """Get the single-period log return ``periods`` ahead. To avoid look-ahead bias, never use it for selection."""
    return F.first("log_return").over(
        _period_window(partition_cols).rangeBetween(periods, periods)
    )


def meets_min_age(screens: Screens) -> Column:
    """Check whether ``first_listed`` precedes ``period_end`` by at least the minimum age."""
    return F.col("first_listed") <= F.add_months("period_end", -screens.min_age_months)


def meets_min_price(screens: Screens) -> Column:
    """Check whether the forward-filled ``price`` meets the minimum. A null price does not pass."""
    return F.col("price") >= screens.min_price


def passes_screens(screens: Screens) -> Column:
    """Check whether a panel row passes both the age and price screens."""
    return meets_min_age(screens) & meets_min_price(screens)

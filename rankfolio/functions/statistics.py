"""Sample statistics that are safe on constant series.

Merging partial aggregates can leave a constant series with a tiny nonzero variance due to rounding error, and dividing
by it gives meaningless results. These expressions detect constant series by comparing the min and max instead.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def varies(values: Column | str, window: WindowSpec | None = None) -> Column:
    """Check whether a group or window frame has at least two distinct values."""
    return _apply_window(F.min(values), window) < _apply_window(F.max(values), window)


def sample_stddev(values: Column | str) -> Column:
    """Compute the sample standard deviation: exactly 0 for a constant series, null for fewer than two values."""
    return F.when(varies(values), F.stddev_samp(values)).when(F.count(values) > 1, 0.0)


def correlation(
    left: Column | str, right: Column | str, window: WindowSpec | None = None
) -> Column:
    """Compute the Pearson correlation; null if either column is constant. Both must be null on the same rows."""
    stddev_product = _apply_window(F.stddev_samp(left), window) * _apply_window(
        F.stddev_samp(right), window
    )
    covariance = _apply_window(F.covar_samp(left, right), window)
    return F.when(
        varies(left, window) & varies(right, window),
        F.try_divide(covariance, stddev_product),
    )


def beta(returns: Column | str, market_returns: Column | str) -> Column:
    """Compute the regression slope on market returns: 0 if the market is constant, null for fewer than two pairs."""
    slope = F.try_divide(
        F.covar_samp(returns, market_returns), F.var_samp(market_returns)
    )
    return F.when(varies(market_returns), slope).when(F.count(market_returns) > 1, 0.0)


def risk_adjusted_ratio(reward: Column, risk: Column) -> Column:
    """Compute ``reward / risk``, as in the Sharpe and information ratios: 0 for zero risk, null if either is null."""
    return F.when(reward.isNotNull() & (risk == 0), 0.0).otherwise(
        F.try_divide(reward, risk)
    )

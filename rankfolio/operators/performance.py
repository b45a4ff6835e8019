"""Growth, risk and benchmark-relative metrics for return series.

``by`` names the columns that identify a series, such as a strategy or a security. A series has one row per
``period``, so every window partition here is bounded by the number of calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rankfolio.functions.returns import log_to_simple, simple_to_log
from rankfolio.functions.statistics import (
    beta,
    correlation,
    sample_stddev,
    risk_adjusted_ratio,
)

INDEX_COLUMNS = ("portfolio_log_return", "cumulative_log_return", "index_level")
RISK_METRIC_COLUMNS = (
    "periods",
    "annualized_return",
    "annualized_volatility",
    "sharpe_ratio",
    "max_drawdown",
)


def _expanding_window(by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _rolling_window(by: Sequence[str], window_rows: int) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("period").rowsBetween(1 - window_rows, 0)


def trim_warm_up(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop the periods before a series' first non-zero ``portfolio_simple_return``."""
    has_started = F.bool_or(F.col("portfolio_simple_return") != 0).over(
        _expanding_window(by)
    )
    return (
        series.withColumn("_started", has_started).filter("_started").drop("_started")
    )


def with_cumulative_index(
    series: DataFrame, by: Sequence[str], start_index: float = 100.0
) -> DataFrame:
    """Compound ``portfolio_log_return`` into ``cumulative_log_return`` and ``index_level``.

    Both are null for a period with a null log return, after which the index resumes from its previous level.
    """
    running_total = F.when(
        F.isnotnull("portfolio_log_return"),
        F.sum("portfolio_log_return").over(_expanding_window(by)),
    )
    compounded = series.withColumn("cumulative_log_return", running_total)
    return compounded.withColumn(
        "index_level", start_index * F.exp("cumulative_log_return")
    )


def cumulative_growth(column: str, by: Sequence[str]) -> Column:
    """Return the cumulative growth factor of a series' simple returns up to each period."""
    return F.product(1 + F.col(column)).over(_expanding_window(by))


def with_drawdown(
    series: DataFrame, by: Sequence[str], column: str = "portfolio_simple_return"
) -> DataFrame:
    """Add ``wealth``, ``peak_wealth`` and ``drawdown``. Initial wealth does not count as a peak.

    Wealth is a product rather than a sum of logs, so it can go negative when a leveraged loss exceeds the capital.
    """
    with_wealth = series.withColumn("wealth", cumulative_growth(column, by))
    with_peak = with_wealth.withColumn(
        "peak_wealth", F.max("wealth").over(_expanding_window(by))
    )
    return with_peak.withColumn("drawdown", F.try_divide("wealth", "peak_wealth") - 1)


def rolling_volatility(
    by: Sequence[str], periods_per_year: int, column: str = "portfolio_simple_return"
) -> Column:
    """Return annualized volatility over the trailing year of rows, or null without a full year of returns."""
    year_window = _rolling_window(by, periods_per_year)
    has_full_window = F.count(column).over(year_window) == periods_per_year
    return F.when(
        has_full_window, F.stddev_samp(column).over(year_window) * periods_per_year**0.5
    )


def log_return_statistics(log_return: Column) -> list[Column]:
    """Build holding-period return aggregates: count, mean (as a log and a simple return) and standard deviation."""
    return [
        F.count("*").alias("periods"),
        F.avg(log_return).alias("mean_log_return"),
        log_to_simple(F.avg(log_return)).alias("mean_simple_return"),
        sample_stddev(log_return).alias("log_return_stddev"),
    ]


def summarize_performance(
    series: DataFrame,
    by: Sequence[str],
    periods_per_year: Column | int,
    *,
    column: str = "portfolio_simple_return",
    risk_free_rate: float = 0.0,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute one row of return and risk metrics per series of simple returns, plus the aggregates in ``also``.

    The annualized return is geometric. It is null if final wealth is negative, since there is no real root.
    """
    returns = F.col(column)
    annualization_factor = F.lit(periods_per_year)
    final_wealth = F.max_by("wealth", "period")
    annualized_return = F.when(
        final_wealth >= 0, F.pow(final_wealth, annualization_factor / F.count("*")) - 1
    )
    volatility = sample_stddev(returns) * F.sqrt(annualization_factor)
    grouped = with_drawdown(series, by, column).groupBy(*by)
    return grouped.agg(
        *log_return_statistics(simple_to_log(returns)),
        annualized_return.alias("annualized_return"),
        volatility.alias("annualized_volatility"),
        risk_adjusted_ratio(annualized_return - risk_free_rate, volatility).alias(
            "sharpe_ratio"
        ),
        F.min("drawdown").alias("max_drawdown"),
        *also,
    )


def align_with_benchmarks(series: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Join every strategy to every benchmark on ``period``, keeping periods in which both have a return."""
    strategy_returns = series.withColumnsRenamed(
        {"portfolio_simple_return": "strategy_return", "index_level": "strategy_index"}
    )
    benchmark_returns = benchmarks.select(
        "benchmark_name", "period", F.col("simple_return").alias("benchmark_return")
    )
    return strategy_returns.join(benchmark_returns, "period").dropna(
        subset=["strategy_return", "benchmark_return"]
    )


def with_benchmark_curves(
    aligned: DataFrame, window_rows: int = 12, start_index: float = 100.0
) -> DataFrame:
    """Add ``benchmark_index``, compounded over the shared periods only, and a full-window ``rolling_correlation``."""
    pair_key = ["strategy", "benchmark_name"]
    trailing_window = _rolling_window(pair_key, window_rows)
    rolling_correlation = correlation(
        "strategy_return", "benchmark_return", trailing_window
    )
    return aligned.withColumns(
        {
            "benchmark_index": start_index
            * F.product(1 + F.col("benchmark_return")).over(
                _expanding_window(pair_key)
            ),
            "rolling_correlation": F.when(
                F.count("*").over(trailing_window) == window_rows, rolling_correlation
            ),
        }
    )


def summarize_relative_performance(
    aligned: DataFrame, periods_per_year: int, risk_free_rate: float = 0.0
) -> DataFrame:
    """Compute alpha, beta, correlation, tracking error and information ratio per strategy and benchmark.

    The annual returns here compound the arithmetic mean, as the capital asset pricing model expects. They are
    higher than the geometric annualized return from ``summarize_performance``.
    """
    strategy = F.col("strategy_return")
    benchmark = F.col("benchmark_return")
    strategy_annual = F.pow(1 + F.avg(strategy), periods_per_year) - 1
    benchmark_annual = F.pow(1 + F.avg(benchmark), periods_per_year) - 1
    strategy_beta = beta(strategy, benchmark)
    tracking_error = sample_stddev(strategy - benchmark) * periods_per_year**0.5
    return aligned.groupBy("strategy", "benchmark_name").agg(
        F.count("*").alias("periods"),
        strategy_annual.alias("strategy_annual_return"),
        benchmark_annual.alias("benchmark_annual_return"),
        strategy_beta.alias("beta"),
        correlation(strategy, benchmark).alias("correlation"),
        (
            strategy_annual
            - risk_free_rate
            - strategy_beta * (benchmark_annual - risk_free_rate)
        ).alias("alpha"),
        tracking_error.alias("tracking_error"),
        risk_adjusted_ratio(strategy_annual - benchmark_annual, tracking_error).alias(
            "information_ratio"
        ),
    )

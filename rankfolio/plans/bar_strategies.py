"""Trend and reversal strategies on the stored price bars.

The bar table contains only tickers that could still be fetched, so these results are subject to survivorship bias.
The backtests on the security database are not.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.functions.statistics import risk_adjusted_ratio
from rankfolio.operators.bar_backtest import (
    compute_grid_performance,
    compute_grid_weights,
    build_ticker_grid,
)
from rankfolio.operators.performance import INDEX_COLUMNS, log_return_statistics
from rankfolio.operators.universe import Assets, filter_assets
from rankfolio.plans.universes import ESTABLISHED_START_DATE, established_tickers
from rankfolio.settings import LATEST_RETURN, BarBacktestConfig
from rankfolio.sources.scratch import materialize
from rankfolio.sources.tables import read_table
from rankfolio.sources.warehouse import Warehouse

__all__ = [
    "daily_reversal_backtest",
    "established_ticker_report",
    "holding_period_statistics",
    "reversal_backtest",
    "reversal_weights",
    "unscreened_trend_backtest",
    "unscreened_trend_weights",
    "zero_filled_panel",
]

TREND_SETTINGS = BarBacktestConfig()
REVERSAL_SETTINGS = BarBacktestConfig(signal=LATEST_RETURN)
DAILY_REVERSAL_SETTINGS = replace(REVERSAL_SETTINGS, frequency="daily", zero_fill=False)


def _read_bars(spark: SparkSession, data_dir: str, tickers: Assets = None) -> DataFrame:
    return filter_assets(read_table(spark, data_dir, "price_bars"), "ticker", tickers)


def _build_series(bars: DataFrame, settings: BarBacktestConfig) -> DataFrame:
    return compute_grid_performance(build_ticker_grid(bars, settings), settings).select(
        "strategy", "period_end", *INDEX_COLUMNS
    )


def _build_weights(
    bars: DataFrame, settings: BarBacktestConfig, signal_name: str
) -> DataFrame:
    grid = build_ticker_grid(bars, settings)
    weights = grid.calendar.with_period_end(compute_grid_weights(grid, settings))
    return weights.select(
        "period_end",
        "ticker",
        "strategy",
        F.col("signal").alias(signal_name),
        "rank_pos",
        "weight",
    )


def zero_filled_panel(
    spark: SparkSession, data_dir: str, *, settings: BarBacktestConfig = TREND_SETTINGS
) -> DataFrame:
    """Build the dense ticker-by-month grid of log returns, filling missing values with 0."""
    grid = build_ticker_grid(_read_bars(spark, data_dir), settings)
    return grid.calendar.with_period_end(grid.parts.rows()).select(
        "ticker", "period_end", "log_return"
    )


def unscreened_trend_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BarBacktestConfig = TREND_SETTINGS,
    tickers: Assets = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Backtest 12-minus-1 trend percentile bands over all tickers, ranked descending, and save their performance."""
    series = _build_series(_read_bars(spark, data_dir, tickers), settings)
    return Warehouse(spark, store_dir).save("unscreened_trend_performance", series)


def reversal_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BarBacktestConfig = REVERSAL_SETTINGS,
    tickers: Assets = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Backtest short-term reversal using percentile bands of last month's return, and save their performance."""
    series = _build_series(_read_bars(spark, data_dir, tickers), settings)
    return Warehouse(spark, store_dir).save("reversal_performance", series)


def daily_reversal_backtest(
    spark: SparkSession, data_dir: str, *, tickers: Assets = None
) -> DataFrame:
    """Backtest deciles of the previous trading day's return, ranking null returns last."""
    return _build_series(_read_bars(spark, data_dir, tickers), DAILY_REVERSAL_SETTINGS)


def unscreened_trend_weights(
    spark: SparkSession, data_dir: str, *, settings: BarBacktestConfig = TREND_SETTINGS
) -> DataFrame:
    """Return the tickers and equal weights for each trend percentile band computed from price bars."""
    return _build_weights(_read_bars(spark, data_dir), settings, "trend")


def reversal_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BarBacktestConfig = REVERSAL_SETTINGS,
) -> DataFrame:
    """Return the tickers and equal weights for each percentile band of the latest month's return."""
    return _build_weights(_read_bars(spark, data_dir), settings, "last_return")


def holding_period_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and standard deviation of monthly returns across the trend and reversal deciles."""
    grid = build_ticker_grid(_read_bars(spark, data_dir), TREND_SETTINGS)
    series = compute_grid_performance(
        grid,
        TREND_SETTINGS,
        {"trend": TREND_SETTINGS.signal, "reversal": REVERSAL_SETTINGS.signal},
    )
    return series.groupBy("signal_name", "strategy").agg(
        *log_return_statistics(F.col("portfolio_log_return"))
    )


def established_ticker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly and monthly trend deciles for tickers with ten years of history, excluding penny stocks."""
    bars = _read_bars(
        spark,
        data_dir,
        materialize(established_tickers(spark, data_dir).select("ticker"), "tickers"),
    )
    settings = replace(TREND_SETTINGS, start=ESTABLISHED_START_DATE)
    grid = build_ticker_grid(bars, settings, ["monthly", "weekly"])
    summary = (
        compute_grid_performance(grid, settings)
        .groupBy("frequency", "strategy")
        .agg(
            *log_return_statistics(F.col("portfolio_log_return")),
            F.max_by("index_level", "period").alias("final_index_level"),
        )
    )
    mean = F.col("mean_log_return")
    stddev = F.col("log_return_stddev")
    sharpe = (
        risk_adjusted_ratio(mean, stddev) * F.sqrt(grid.calendar.periods_per_year)
    ).alias("approximate_sharpe")
    return summary.select(
        "frequency", "strategy", "periods", mean, stddev, sharpe, "final_index_level"
    )

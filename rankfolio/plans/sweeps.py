"""Parameter and scenario sweeps for the trend backtest.

All variants are rows of one DataFrame, identified by a run column. They share one shuffle of the daily rows and
one ranking sort instead of running sequentially.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfolio.functions.periods import MONTHLY, get_frequency
from rankfolio.functions.returns import simple_to_log
from rankfolio.operators import signals
from rankfolio.operators.calendar import (
    Calendar,
    build_calendar,
    build_combined_calendar,
)
from rankfolio.operators.formation import Formation, Sweep, materialize_panel
from rankfolio.operators.panel import (
    totals_to_daily_schema,
    partition_days_by_security,
    aggregate_period_totals,
)
from rankfolio.operators.performance import RISK_METRIC_COLUMNS, summarize_performance
from rankfolio.operators.reshape import explode_variants, map_lookup
from rankfolio.operators.security_backtest import (
    compute_band_returns,
    build_performance_series,
    score,
    build_trading_panel,
)
from rankfolio.plans.panels import DEFAULT_SETTINGS, read_security_tables
from rankfolio.plans.trend import SERIES_COLUMNS
from rankfolio.settings import Screens, TrendSignal

__all__ = [
    "parameter_sweep",
    "rebalance_frequency_sweep",
    "survivorship_bias",
    "trend_start_dates",
]

ERA_STARTS = (date(1970, 1, 1), date(2000, 1, 1), date(2015, 1, 1))
FREQUENCY_SIGNALS = {
    "daily": TrendSignal(lookback=12, skip=1),
    "weekly": TrendSignal(lookback=12, skip=1),
    "monthly": TrendSignal(lookback=12, skip=1),
    "quarterly": TrendSignal(lookback=4, skip=1),
    "half_yearly": TrendSignal(lookback=2, skip=0),
    "yearly": TrendSignal(lookback=1, skip=0),
}


def _build_decile_series(formation: Formation, calendar: Calendar) -> DataFrame:
    return build_performance_series(
        compute_band_returns(formation, DEFAULT_SETTINGS),
        calendar.last,
        DEFAULT_SETTINGS,
        formation.runs,
    )


def _build_trend_series(
    totals: DataFrame, calendar: Calendar, runs: Sequence[str]
) -> DataFrame:
    scored = score(
        build_trading_panel(totals, calendar, DEFAULT_SETTINGS, runs),
        DEFAULT_SETTINGS,
        runs,
    )
    return _build_decile_series(Formation.of(scored, runs), calendar)


def _build_trend_panel(
    totals: DataFrame, calendar: Calendar, trends: Mapping[str, TrendSignal]
) -> DataFrame:
    max_lag_settings = replace(
        DEFAULT_SETTINGS, signal=max(trends.values(), key=lambda signal: signal.lag)
    )
    panel = build_trading_panel(totals, calendar, max_lag_settings, calendar.runs)
    return signals.with_trends(panel, ["permno", *calendar.runs], trends)


def trend_start_dates(
    spark: SparkSession, data_dir: str, *, starts: Sequence[date] = ERA_STARTS
) -> DataFrame:
    """Run the decile backtest from several start dates to measure its sensitivity to the sample period."""
    daily_stats, days = partition_days_by_security(
        *read_security_tables(spark, data_dir), min(starts)
    )
    calendar = build_calendar(daily_stats, MONTHLY)
    runs = ["start_date"]
    # A mid-month start date splits that month into two segments.
    segment_id = sum((F.col("trade_date") > start).cast("int") for start in starts)
    segment_totals = totals_to_daily_schema(
        aggregate_period_totals(
            days.withColumn("piece", segment_id), calendar, ["piece"]
        )
    )
    run_segments = explode_variants(
        segment_totals, [{"start_date": start} for start in sorted(set(starts))]
    ).filter("trade_date > start_date")
    series = _build_trend_series(
        aggregate_period_totals(run_segments, calendar, runs), calendar, runs
    )
    return calendar.with_period_end(series).select(*runs, *SERIES_COLUMNS)


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in each decile's return from excluding delisting returns, and from also excluding non-survivors."""
    daily_stats, days = partition_days_by_security(
        *read_security_tables(spark, data_dir), DEFAULT_SETTINGS.start
    )
    calendar = build_calendar(daily_stats, MONTHLY)
    runs = ["universe"]
    monthly_totals = aggregate_period_totals(
        days,
        calendar,
        also=[F.sum(simple_to_log(F.col("simple_return"))).alias("unadjusted")],
    )
    universes = [
        {"universe": name}
        for name in ("full", "no_delisting_returns", "survivors_only")
    ]
    is_full_universe = F.col("universe") == "full"
    log_return = F.when(is_full_universe, F.col("log_return")).otherwise(
        F.col("unadjusted")
    )
    totals = (
        explode_variants(monthly_totals, universes)
        .withColumn("log_return", log_return)
        .drop("unadjusted")
    )
    is_survivor = (
        F.max("period").over(Window.partitionBy("permno", *runs)) == calendar.last
    )
    constituents = totals.withColumn("survives", is_survivor).filter(
        "survives OR universe != 'survivors_only'"
    )
    series = _build_trend_series(constituents.drop("survives"), calendar, runs)

    mean_holdings = F.avg("num_holdings").alias("mean_holdings")
    summary = summarize_performance(
        series, [*runs, "strategy"], calendar.periods_per_year, also=[mean_holdings]
    )
    annualized = F.col("annualized_return")
    bias = annualized - F.max(F.when(is_full_universe, annualized)).over(
        Window.partitionBy("strategy")
    )
    return summary.select(
        *runs, "strategy", "periods", "mean_holdings", annualized, bias.alias("bias")
    )


def rebalance_frequency_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    frequency_signals: Mapping[str, TrendSignal] = FREQUENCY_SIGNALS,
) -> DataFrame:
    """Compare decile return and risk across rebalancing frequencies, from daily to yearly."""
    frequencies = [get_frequency(name) for name in frequency_signals]
    daily_stats, days = partition_days_by_security(
        *read_security_tables(spark, data_dir), DEFAULT_SETTINGS.start
    )
    calendar = build_combined_calendar(daily_stats, frequencies)
    runs = calendar.runs
    panel = _build_trend_panel(
        aggregate_period_totals(days, calendar, runs), calendar, frequency_signals
    )
    signal = F.coalesce(
        *[F.when(F.col("frequency") == name, F.col(name)) for name in frequency_signals]
    )
    scored = score(panel.withColumn("signal", signal), DEFAULT_SETTINGS, runs)
    series = _build_decile_series(Formation.of(scored, runs), calendar)
    summary = summarize_performance(
        series, [*runs, "strategy"], calendar.periods_per_year
    )
    return summary.select(*runs, "strategy", *RISK_METRIC_COLUMNS)


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    lookbacks: Sequence[int] = (6, 12),
    skips: Sequence[int] = (0, 1),
    lags: Sequence[int] = (0, 1),
    min_ages: Sequence[int] = (12, 60),
    min_prices: Sequence[float] = (1, 5),
) -> DataFrame:
    """Backtest the deciles for every combination of lookback, skip, signal lag, minimum age and minimum price."""
    trends = {
        f"trend_{i}": TrendSignal(*values)
        for i, values in enumerate(product(lookbacks, skips, lags))
    }
    screens = {
        f"passes_{i}": Screens(*values)
        for i, values in enumerate(product(min_ages, min_prices))
    }
    daily_stats, days = partition_days_by_security(
        *read_security_tables(spark, data_dir), DEFAULT_SETTINGS.start
    )
    calendar = build_calendar(daily_stats, MONTHLY)

    # Materialize each signal and screen once, and combine them into runs only after ranking.
    sweep_columns = [*trends, *screens]
    panel = _build_trend_panel(
        aggregate_period_totals(days, calendar), calendar, trends
    )
    materialized = materialize_panel(
        panel.withColumns(
            {name: signals.passes_screens(screen) for name, screen in screens.items()}
        ),
        sweep_columns,
    )
    series = _build_decile_series(
        Formation(materialized, ["run"], Sweep(list(trends), list(screens))), calendar
    )

    grid = list(product(lookbacks, skips, lags, min_ages, min_prices))
    param_names = (
        "lookback",
        "skip_months",
        "signal_lag",
        "min_age_months",
        "min_price",
    )
    param_columns = [
        map_lookup("run", dict(enumerate(values))).alias(name)
        for name, values in zip(param_names, zip(*grid))
    ]
    summary = summarize_performance(
        series, ["run", "strategy"], calendar.periods_per_year
    )
    return summary.select(*param_columns, "strategy", *RISK_METRIC_COLUMNS)

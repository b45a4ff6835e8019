"""Long/short trend strategy backtests, with absolute and benchmark-relative performance."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.functions.periods import get_frequency
from rankfolio.operators import performance, signals
from rankfolio.operators.benchmarks import resample_benchmarks
from rankfolio.operators.calendar import Calendar
from rankfolio.operators.options import aggregate_monthly_option_metrics
from rankfolio.operators.performance import INDEX_COLUMNS, RISK_METRIC_COLUMNS
from rankfolio.operators.portfolio import compute_net_weights
from rankfolio.operators.reshape import map_lookup
from rankfolio.operators.security_backtest import (
    holding_return,
    compute_long_short_returns,
    build_performance_series,
)
from rankfolio.operators.universe import Assets, filter_assets
from rankfolio.plans.benchmarks import (
    FUND_TICKER,
    INDEX_BENCHMARKS,
    MARKET_NAME,
    STUDY_START,
    BenchmarkNames,
    BenchmarkStore,
    read_benchmarks,
    read_fund_benchmark,
)
from rankfolio.plans.trend import form_bands
from rankfolio.plans.universes import listing_universe
from rankfolio.settings import (
    LONG_SHORT_MIXES,
    LOSERS_FIRST,
    Band,
    LongShort,
    SecurityBacktestConfig,
)
from rankfolio.sources.scratch import materialize
from rankfolio.sources.tables import read_table
from rankfolio.sources.warehouse import Warehouse, format_percentage, format_ratio

__all__ = [
    "band_width_sweep",
    "benchmark_comparison",
    "long_short_backtest",
    "long_short_summary",
    "long_short_weights",
    "loss_floor_backtest",
    "relative_summary",
    "universe_benchmark_study",
    "volatility_scaled_exposure",
]

STUDY_SETTINGS = SecurityBacktestConfig(start=STUDY_START)
SERIES_COLUMNS = ("strategy", "period_end", "portfolio_simple_return", *INDEX_COLUMNS)


def build_long_short_series(
    spark: SparkSession,
    data_dir: str,
    mixes: Sequence[LongShort] = LONG_SHORT_MIXES,
    settings: SecurityBacktestConfig = STUDY_SETTINGS,
    securities: Assets = None,
) -> DataFrame:
    """Build the performance series of each long/short strategy from a single shared ranking."""
    calendar, formation = form_bands(spark, data_dir, settings, securities=securities)
    returns = compute_long_short_returns(formation, mixes, settings)
    return calendar.with_period_end(
        build_performance_series(returns, calendar.last, settings)
    )


def long_short_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    mixes: Sequence[LongShort] = LONG_SHORT_MIXES,
    settings: SecurityBacktestConfig = STUDY_SETTINGS,
    securities: Assets = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Backtest buying winners and shorting losers (at 100%, 20% and 0% by default), and save the performance series."""
    series = build_long_short_series(spark, data_dir, mixes, settings, securities)
    return Warehouse(spark, store_dir).save(
        "long_short_performance", series.select(*SERIES_COLUMNS)
    )


def loss_floor_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: float = -0.999,
    securities: Assets = None,
) -> DataFrame:
    """Backtest the long/short strategies with floored returns, so the index stays positive after a total loss."""
    series = build_long_short_series(
        spark,
        data_dir,
        settings=replace(STUDY_SETTINGS, loss_floor=floor),
        securities=securities,
    )
    return series.select(*SERIES_COLUMNS, "is_floored")


def long_short_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    mixes: Sequence[LongShort] = LONG_SHORT_MIXES,
    settings: SecurityBacktestConfig = STUDY_SETTINGS,
    securities: Assets = None,
) -> DataFrame:
    """Return the net weights of the long/short strategies on every formation date."""
    calendar, formation = form_bands(spark, data_dir, settings, securities=securities)
    weights = calendar.with_period_end(
        compute_net_weights(formation.ranked(), mixes, LOSERS_FIRST)
    )
    return weights.select("strategy", "period_end", "permno", "weight")


def long_short_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    mixes: Sequence[LongShort] = LONG_SHORT_MIXES,
    settings: SecurityBacktestConfig = STUDY_SETTINGS,
    securities: Assets = None,
    risk_free_rate: float = 0.0,
) -> DataFrame:
    """Compute return and risk metrics for the long/short strategies, whose single-period losses can exceed 100%."""
    periods_per_year = get_frequency(settings.frequency).periods_per_year
    series = build_long_short_series(spark, data_dir, mixes, settings, securities)
    return performance.summarize_performance(
        series, ["strategy"], periods_per_year, risk_free_rate=risk_free_rate
    )


def band_width_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[float] = (10, 20, 30, 40, 50),
    securities: Assets = None,
) -> DataFrame:
    """Compare winners-minus-losers strategies across percentile band widths."""
    mixes = [
        LongShort(long=Band(100 - width, 100), short=Band(0, width)) for width in widths
    ]
    summary = long_short_summary(spark, data_dir, mixes=mixes, securities=securities)
    width = map_lookup("strategy", {mix.name: float(mix.short.high) for mix in mixes})
    return summary.select(width.alias("band_width"), "strategy", *RISK_METRIC_COLUMNS)


def _align_with_benchmark_days(
    series: DataFrame, daily_benchmarks: DataFrame, settings: SecurityBacktestConfig
) -> DataFrame:
    benchmark_returns = resample_benchmarks(
        daily_benchmarks, get_frequency(settings.frequency), settings.start
    )
    return performance.align_with_benchmarks(series, benchmark_returns)


def benchmark_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    mixes: Sequence[LongShort] = LONG_SHORT_MIXES,
    settings: SecurityBacktestConfig = STUDY_SETTINGS,
    securities: Assets = None,
    benchmarks: BenchmarkNames = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Align each long/short strategy with each benchmark, and add both growth curves and their rolling correlation.

    Defaults to the market and the index fund. Pass ``benchmarks`` to use benchmarks stored in ``store_dir`` instead.
    """
    daily_benchmarks = read_benchmarks(spark, data_dir, benchmarks, store_dir)
    aligned = _align_with_benchmark_days(
        build_long_short_series(spark, data_dir, mixes, settings, securities),
        daily_benchmarks,
        settings,
    )
    curves = performance.with_benchmark_curves(
        aligned, start_index=settings.start_index
    )
    metric_columns = (
        "strategy_return",
        "benchmark_return",
        "strategy_index",
        "benchmark_index",
        "rolling_correlation",
    )
    return curves.select("strategy", "benchmark_name", "period_end", *metric_columns)


def relative_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    mixes: Sequence[LongShort] = LONG_SHORT_MIXES,
    settings: SecurityBacktestConfig = STUDY_SETTINGS,
    securities: Assets = None,
    risk_free_rate: float = 0.0,
    benchmarks: BenchmarkNames = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the market and index fund benchmarks, backtest the long/short strategies, and report relative performance.

    If ``benchmarks`` is given, those benchmarks are read from ``store_dir`` instead and the load step is skipped.
    """
    warehouse = Warehouse(spark, store_dir)
    if benchmarks is None:
        store = BenchmarkStore(warehouse)
        store.table.upsert(read_fund_benchmark(spark, data_dir))
        store.load_index(read_table(spark, data_dir, "market_index"))
        daily_benchmarks = store.read([MARKET_NAME, FUND_TICKER])
    else:
        daily_benchmarks = read_benchmarks(spark, data_dir, benchmarks, store_dir)

    aligned = _align_with_benchmark_days(
        build_long_short_series(spark, data_dir, mixes, settings, securities),
        daily_benchmarks,
        settings,
    )
    periods_per_year = get_frequency(settings.frequency).periods_per_year
    summary = performance.summarize_relative_performance(
        aligned, periods_per_year, risk_free_rate
    )
    saved_summary = warehouse.save("relative_summary", summary)
    report_columns = {
        "annual alpha": format_percentage("alpha"),
        "market beta": format_ratio("beta"),
        "correlation": format_ratio("correlation"),
        "tracking error": format_percentage("tracking_error"),
        "information ratio": format_ratio("information_ratio"),
        "strategy return": format_percentage("strategy_annual_return"),
        "benchmark return": format_percentage("benchmark_annual_return"),
    }
    warehouse.write_report(
        "relative_summary",
        saved_summary,
        ["strategy", "benchmark_name"],
        report_columns,
    )
    return saved_summary


def universe_benchmark_study(
    spark: SparkSession,
    data_dir: str,
    *,
    securities: Assets = None,
    benchmark: str = "MARKET_EW",
    mixes: Sequence[LongShort] = LONG_SHORT_MIXES,
    settings: SecurityBacktestConfig = STUDY_SETTINGS,
    risk_free_rate: float = 0.0,
    store_dir: str | None = None,
) -> DataFrame:
    """Backtest the long/short strategies on a universe, and report absolute and benchmark-relative performance.

    The universe defaults to ``listing_universe``, and ``benchmark`` is read from the store. The two market indices are
    loaded first if missing; existing rows are not modified. An empty universe or an unknown benchmark returns no rows.
    """
    store = BenchmarkStore(Warehouse(spark, store_dir))
    for name, return_column in INDEX_BENCHMARKS.items():
        if store.read(name).isEmpty():
            store.load_index(
                read_table(spark, data_dir, "market_index"), name, return_column
            )
    if securities is None:
        securities = materialize(
            listing_universe(spark, data_dir).select("permno"), "universe"
        )

    periods_per_year = get_frequency(settings.frequency).periods_per_year
    series = materialize(
        build_long_short_series(spark, data_dir, mixes, settings, securities), "series"
    )
    absolute_metrics = performance.summarize_performance(
        series, ["strategy"], periods_per_year, risk_free_rate=risk_free_rate
    )
    aligned = _align_with_benchmark_days(series, store.read(benchmark), settings)
    relative_metrics = performance.summarize_relative_performance(
        aligned, periods_per_year, risk_free_rate
    )
    key_columns = relative_metrics.columns[:2]
    relative_columns = relative_metrics.columns[2:]
    return relative_metrics.join(absolute_metrics.drop("periods"), "strategy").select(
        *key_columns, *RISK_METRIC_COLUMNS[1:], *relative_columns
    )


def _holdings_with_realized_volatility(
    spark: SparkSession,
    data_dir: str,
    settings: SecurityBacktestConfig,
    securities: Assets,
) -> tuple[Calendar, DataFrame]:
    def with_volatility(panel: DataFrame) -> DataFrame:
        period_volatility = signals.trailing_volatility(
            ["permno"], settings.signal.lookback
        )
        return panel.withColumn(
            "volatility",
            period_volatility
            * get_frequency(settings.frequency).periods_per_year ** 0.5,
        )

    calendar, formation = form_bands(
        spark,
        data_dir,
        settings,
        securities=securities,
        enrich=with_volatility,
        keep=("volatility",),
    )
    return calendar, formation.held()


def _holdings_with_implied_volatility(
    spark: SparkSession,
    data_dir: str,
    settings: SecurityBacktestConfig,
    securities: Assets,
) -> tuple[Calendar, DataFrame]:
    settings.require_monthly()
    quotes = filter_assets(
        read_table(spark, data_dir, "option_quotes"), "permno", securities
    )
    implied_volatility = aggregate_monthly_option_metrics(quotes).selectExpr(
        "permno", "period AS formed", "volatility"
    )
    calendar, formation = form_bands(spark, data_dir, settings, securities=securities)
    return calendar, formation.held().join(
        implied_volatility, ["permno", "formed"], "left"
    )


_VOLATILITY_SOURCES = {
    "realized": _holdings_with_realized_volatility,
    "implied": _holdings_with_implied_volatility,
}


def volatility_scaled_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    mixes: Sequence[LongShort] = LONG_SHORT_MIXES,
    settings: SecurityBacktestConfig = STUDY_SETTINGS,
    securities: Assets = None,
    volatility: str = "realized",
    target_volatility: float = 0.3,
    max_exposure: float = 2.0,
) -> DataFrame:
    """Backtest the long/short strategies with exposure scaled inversely to the volatility of their holdings.

    ``holdings_volatility`` is the mean annualized volatility of the holdings, weighted by position size. It is either
    ``realized`` over the lookback ending on the formation date, or ``implied`` by the formation month's option quotes,
    so there is no look-ahead bias. Securities with null volatility are excluded from the mean. All weights are
    multiplied by ``exposure``: ``target_volatility`` divided by that mean and capped at ``max_exposure``, or 1 if the
    mean is null. ``unscaled_return`` is the return before scaling. Periods without holdings have zero exposure.
    """
    if volatility not in _VOLATILITY_SOURCES:
        raise ValueError(
            f"unknown volatility {volatility!r}; choose from {', '.join(_VOLATILITY_SOURCES)}"
        )
    calendar, band_holdings = _VOLATILITY_SOURCES[volatility](
        spark, data_dir, settings, securities
    )
    position_size = F.when(F.isnotnull("volatility"), F.abs("weight"))
    holdings = compute_net_weights(band_holdings, mixes, LOSERS_FIRST)
    period_metrics = holdings.groupBy("strategy", "period").agg(
        F.count("*").alias("num_holdings"),
        F.try_divide(
            F.sum(position_size * F.col("volatility")), F.sum(position_size)
        ).alias("holdings_volatility"),
        F.sum(F.col("weight") * holding_return(settings)).alias("unscaled_return"),
    )
    capped_exposure = F.least(
        F.try_divide(F.lit(target_volatility), "holdings_volatility"),
        F.lit(float(max_exposure)),
    )
    exposure = F.when(F.isnull("holdings_volatility"), 1.0).otherwise(capped_exposure)
    scaled_returns = period_metrics.withColumns(
        {
            "exposure": exposure,
            "portfolio_simple_return": exposure * F.col("unscaled_return"),
        }
    )
    series = calendar.with_period_end(
        build_performance_series(scaled_returns, calendar.last, settings)
    )
    return series.select(
        *SERIES_COLUMNS,
        "num_holdings",
        "holdings_volatility",
        "exposure",
        "unscaled_return",
    )

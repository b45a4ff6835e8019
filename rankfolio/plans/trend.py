"""Trend backtest on securities, its variants, and the related position and risk reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.functions.periods import get_frequency
from rankfolio.functions.returns import log_to_simple
from rankfolio.operators import performance
from rankfolio.operators.calendar import Calendar
from rankfolio.operators.formation import Formation
from rankfolio.operators.performance import INDEX_COLUMNS
from rankfolio.operators.portfolio import compute_band_weights
from rankfolio.operators.securities import (
    RATIO_COLUMNS,
    deduplicate_ratios,
    with_latest_ratios,
)
from rankfolio.operators.security_backtest import (
    PanelTransform,
    compute_band_returns,
    holding_return,
    build_performance_series,
    build_scored_panel,
    compute_study_totals,
)
from rankfolio.operators.universe import Assets
from rankfolio.plans.panels import DEFAULT_SETTINGS, PanelStore, read_security_tables
from rankfolio.settings import LOSERS_FIRST, TAIL_BANDS, Band, SecurityBacktestConfig
from rankfolio.sources.tables import read_table
from rankfolio.sources.warehouse import Warehouse, format_percentage, format_ratio

__all__ = [
    "clipped_returns_backtest",
    "held_positions",
    "missing_return_penalty",
    "performance_summary",
    "rolling_risk_series",
    "total_loss_backtest",
    "trend_backtest",
    "trend_tail_backtest",
    "trend_weights",
    "value_signal_backtest",
    "weekly_trend_backtest",
]

SERIES_COLUMNS = (
    "strategy",
    "period_end",
    "portfolio_simple_return",
    *INDEX_COLUMNS,
    "num_holdings",
)


def form_bands(
    spark: SparkSession,
    data_dir: str,
    settings: SecurityBacktestConfig,
    *,
    securities: Assets = None,
    enrich: PanelTransform | None = None,
    keep: tuple[str, ...] = (),
    panel_dir: str | None = None,
) -> tuple[Calendar, Formation]:
    """Read the daily tables and select the eligible securities for each formation date.

    If ``panel_dir`` is set, read the monthly panel maintained there by ``merge_panel_delivery`` instead.
    See ``build_scored_panel`` for ``enrich``.
    """
    if panel_dir is None:
        calendar, totals = compute_study_totals(
            *read_security_tables(spark, data_dir, securities), settings
        )
    else:
        calendar, totals = PanelStore(Warehouse(spark, panel_dir)).totals(
            settings, securities
        )
    return calendar, Formation.of(
        build_scored_panel(calendar, totals, settings, enrich), keep=keep
    )


def build_band_series(
    spark: SparkSession,
    data_dir: str,
    settings: SecurityBacktestConfig,
    *,
    securities: Assets = None,
    enrich: PanelTransform | None = None,
    panel_dir: str | None = None,
) -> DataFrame:
    """Build each band's performance series, including all count columns reported by the backtest options."""
    calendar, formation = form_bands(
        spark,
        data_dir,
        settings,
        securities=securities,
        enrich=enrich,
        panel_dir=panel_dir,
    )
    return calendar.with_period_end(
        build_performance_series(
            compute_band_returns(formation, settings), calendar.last, settings
        )
    )


def trend_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS,
    securities: Assets = None,
    panel_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Backtest equal-weight bands of the 12-minus-1 trend (monthly deciles by default) and save their series."""
    series_df = build_band_series(
        spark, data_dir, settings, securities=securities, panel_dir=panel_dir
    )
    return Warehouse(spark, store_dir).save(
        "trend_performance", series_df.select(*SERIES_COLUMNS)
    )


def trend_tail_backtest(
    spark: SparkSession, data_dir: str, *, bands: tuple[Band, ...] = TAIL_BANDS
) -> DataFrame:
    """Backtest the most extreme 1%, 5% and 10% of past losers and winners, as overlapping bands."""
    return build_band_series(
        spark, data_dir, replace(DEFAULT_SETTINGS, bands=bands)
    ).select(*SERIES_COLUMNS)


def weekly_trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend deciles with a 12-week lookback and weekly rebalancing."""
    return build_band_series(
        spark, data_dir, replace(DEFAULT_SETTINGS, frequency="weekly")
    ).select(*SERIES_COLUMNS)


def clipped_returns_backtest(
    spark: SparkSession, data_dir: str, *, limit: float = 0.8
) -> DataFrame:
    """Backtest the trend deciles on clipped monthly log returns so that outliers do not dominate."""
    series_df = build_band_series(
        spark, data_dir, replace(DEFAULT_SETTINGS, clip_limit=limit)
    )
    return series_df.select(*SERIES_COLUMNS, "clipped_holdings")


def missing_return_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend deciles, conservatively treating a holding's missing return as a total loss."""
    series_df = build_band_series(
        spark, data_dir, replace(DEFAULT_SETTINGS, penalize_missing=True)
    )
    return series_df.select(
        *SERIES_COLUMNS, F.col("missing_returns").alias("penalized_holdings")
    )


def total_loss_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend deciles, applying a -100% return to holdings that are delisted as worthless."""
    series_df = build_band_series(
        spark, data_dir, replace(DEFAULT_SETTINGS, charge_total_losses=True)
    )
    return series_df.select(*SERIES_COLUMNS, "total_losses")


def value_signal_backtest(
    spark: SparkSession, data_dir: str, *, ratio: str = "book_to_market_ratio"
) -> DataFrame:
    """Backtest deciles of the latest published value of a financial ratio, for comparison with the trend signal."""
    if ratio not in RATIO_COLUMNS:
        raise ValueError(
            f"unknown ratio {ratio!r}; choose from {', '.join(RATIO_COLUMNS)}"
        )
    ratios_df = deduplicate_ratios(read_table(spark, data_dir, "firm_ratios"))
    signal_df = ratios_df.select("permno", "public_date", F.col(ratio).alias("signal"))
    series_df = build_band_series(
        spark,
        data_dir,
        DEFAULT_SETTINGS,
        enrich=lambda panel_df: with_latest_ratios(panel_df, signal_df),
    )
    return series_df.select(*SERIES_COLUMNS)


def trend_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each band's constituents and their equal weights for every formation date."""
    calendar, formation = form_bands(spark, data_dir, settings)
    weights_df = calendar.with_period_end(
        compute_band_weights(formation.ranked(), settings.bands, LOSERS_FIRST)
    )
    return weights_df.select(
        "strategy",
        "period_end",
        "permno",
        F.col("signal").alias("trend"),
        "rank_pos",
        "weight",
    )


def held_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each band's holdings per period after the execution lag, with their return contributions."""
    calendar, formation = form_bands(spark, data_dir, settings, keep=("period_end",))
    holdings_df = compute_band_weights(
        formation.held(), settings.bands, LOSERS_FIRST
    ).withColumnRenamed("period_end", "formed_on")
    return calendar.with_period_end(holdings_df).select(
        "strategy",
        "period_end",
        "permno",
        "formed_on",
        "weight",
        log_to_simple(F.col("log_return")).alias("asset_return"),
        (F.col("weight") * holding_return(settings)).alias("contribution"),
    )


def performance_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS,
    securities: Assets = None,
    panel_dir: str | None = None,
    risk_free_rate: float = 0.0,
    store_dir: str | None = None,
) -> DataFrame:
    """Save each band's return, volatility, Sharpe ratio and maximum drawdown as a table and a formatted report."""
    periods_per_year = get_frequency(settings.frequency).periods_per_year
    series_df = build_band_series(
        spark, data_dir, settings, securities=securities, panel_dir=panel_dir
    )
    summary_df = performance.summarize_performance(
        series_df, ["strategy"], periods_per_year, risk_free_rate=risk_free_rate
    )
    warehouse = Warehouse(spark, store_dir)
    saved_df = warehouse.save("trend_summary", summary_df)
    report_metrics = {
        "annual return": format_percentage("annualized_return"),
        "annual volatility": format_percentage("annualized_volatility"),
        "Sharpe ratio": format_ratio("sharpe_ratio"),
        "max drawdown": format_percentage("max_drawdown"),
    }
    warehouse.write_report("trend_summary", saved_df, ["strategy"], report_metrics)
    return saved_df


def rolling_risk_series(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each band's wealth, drawdown and rolling one-year volatility per period."""
    volatility = performance.rolling_volatility(
        ["strategy"], get_frequency(settings.frequency).periods_per_year
    )
    series_df = performance.with_drawdown(
        build_band_series(spark, data_dir, settings), ["strategy"]
    )
    rolling_volatility = volatility.alias("rolling_volatility")
    return series_df.select(
        "strategy",
        "period_end",
        "wealth",
        "peak_wealth",
        "drawdown",
        rolling_volatility,
    )

"""Operators for the screened backtest on security returns.

Daily rows are read once and aggregated into a scored panel. Later steps operate on one row per security and period:
eligible securities are ranked and held in the next formation period, and their returns are averaged by band.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.functions.periods import get_frequency
from rankfolio.functions.returns import (
    clip,
    finite_or_null,
    log_to_simple,
    simple_to_log,
)
from rankfolio.operators import signals
from rankfolio.operators.calendar import Calendar, build_calendar, fill_missing_periods
from rankfolio.operators.formation import Formation
from rankfolio.operators.panel import (
    build_panel,
    partition_days_by_security,
    aggregate_period_totals,
)
from rankfolio.operators.performance import trim_warm_up, with_cumulative_index
from rankfolio.operators.portfolio import compute_band_weights
from rankfolio.operators.reshape import explode_variants
from rankfolio.settings import LOSERS_FIRST, LongShort, SecurityBacktestConfig

PanelTransform = Callable[[DataFrame], DataFrame]


def build_trading_panel(
    totals: DataFrame,
    calendar: Calendar,
    settings: SecurityBacktestConfig,
    run_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the panel of periods in which a security can be selected or earn a return, clipping returns if configured."""
    padding_periods = max(settings.price_fill_limit, settings.signal.lag)
    panel = calendar.with_period_end(
        build_panel(
            totals,
            calendar.last,
            settings.price_fill_limit,
            run_cols,
            reach=padding_periods,
        )
    )
    if settings.clip_limit is None:
        return panel.withColumn("is_clipped", F.lit(False))
    log_return = F.col("log_return")
    return panel.withColumns(
        {
            "is_clipped": F.abs(log_return) > settings.clip_limit,
            "log_return": clip(log_return, settings.clip_limit),
        }
    )


def score(
    panel: DataFrame, settings: SecurityBacktestConfig, run_cols: Sequence[str] = ()
) -> DataFrame:
    """Set ``signal`` to null on rows that fail the screens. Use the trend signal if the panel has no such column."""
    if "signal" not in panel.columns:
        panel = signals.with_trends(
            panel, ["permno", *run_cols], {"signal": settings.signal}
        )
    return panel.withColumn(
        "signal",
        F.when(
            signals.passes_screens(settings.screens), finite_or_null(F.col("signal"))
        ),
    )


def compute_study_totals(
    daily: DataFrame, delistings: DataFrame, settings: SecurityBacktestConfig
) -> tuple[Calendar, DataFrame]:
    """Return the backtest calendar and the per-security totals from ``aggregate_period_totals``."""
    census, by_security = partition_days_by_security(daily, delistings, settings.start)
    calendar = build_calendar(census, get_frequency(settings.frequency))
    return calendar, aggregate_period_totals(by_security, calendar)


def build_scored_panel(
    calendar: Calendar,
    totals: DataFrame,
    settings: SecurityBacktestConfig,
    enrich: PanelTransform | None = None,
) -> DataFrame:
    """Build and score the backtest panel from the output of ``compute_study_totals``.

    ``enrich`` may add columns to the panel before it is screened. If it adds ``signal``, securities are ranked on
    that column instead of the trend signal.
    """
    panel = build_trading_panel(totals, calendar, settings)
    return score(enrich(panel) if enrich else panel, settings)


def holding_return(settings: SecurityBacktestConfig) -> Column:
    """Compute a holding's simple return for a period. A missing return counts as 0 unless the settings penalize it."""
    simple_return = F.coalesce(
        log_to_simple(F.col("log_return")),
        F.lit(-1.0 if settings.penalize_missing else 0.0),
    )
    return (
        F.when(F.col("is_total_loss"), -1.0).otherwise(simple_return)
        if settings.charge_total_losses
        else simple_return
    )


def compute_band_returns(
    formation: Formation, settings: SecurityBacktestConfig
) -> DataFrame:
    """Compute each band's mean simple return and holding counts for every period in which it has holdings."""
    holdings = compute_band_weights(formation.held(), settings.bands, LOSERS_FIRST)
    return holdings.groupBy(*formation.runs, "strategy", "period").agg(
        F.avg(holding_return(settings)).alias("portfolio_simple_return"),
        F.count("*").alias("num_holdings"),
        F.count_if(F.isnull("log_return")).alias("missing_returns"),
        F.count_if("is_clipped").alias("clipped_holdings"),
        F.count_if("is_total_loss").alias("total_losses"),
    )


def compute_long_short_returns(
    formation: Formation,
    strategies: Sequence[LongShort],
    settings: SecurityBacktestConfig,
) -> DataFrame:
    """Compute each long/short strategy's return as the weighted sum of its legs. Shared bands are computed once."""
    legs = [
        (name, band, scale)
        for name, strategy in {s.name: s for s in strategies}.items()
        for band, scale in strategy.legs
    ]
    band_returns = compute_band_returns(
        formation, replace(settings, bands=tuple(band for _, band, _ in legs))
    )
    variants = [
        {"mix": name, "leg": LOSERS_FIRST.name(band), "scale": float(scale)}
        for name, band, scale in legs
    ]
    leg_returns = explode_variants(band_returns, variants).filter("strategy = leg")
    return leg_returns.groupBy(
        *formation.runs, F.col("mix").alias("strategy"), "period"
    ).agg(
        F.sum(F.col("scale") * F.col("portfolio_simple_return")).alias(
            "portfolio_simple_return"
        )
    )


def build_performance_series(
    returns: DataFrame,
    last_period: Column | int,
    settings: SecurityBacktestConfig,
    run_cols: Sequence[str] = (),
) -> DataFrame:
    """Compound each strategy from its first non-zero return through ``last_period``, filling missing periods with 0."""
    key_cols = [*run_cols, "strategy"]
    series = trim_warm_up(
        fill_missing_periods(returns, key_cols, last=last_period).fillna(0), key_cols
    )
    simple_return = F.col("portfolio_simple_return")
    if settings.loss_floor is not None:
        floor = F.lit(settings.loss_floor)
        floored_return = F.greatest(simple_return, floor)
        series = series.withColumns(
            {
                "is_floored": simple_return < floor,
                "portfolio_simple_return": floored_return,
            }
        )
    return with_cumulative_index(
        series.withColumn("portfolio_log_return", simple_to_log(simple_return)),
        key_cols,
        settings.start_index,
    )

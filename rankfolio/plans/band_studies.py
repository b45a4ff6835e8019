"""Trend band analytics: turnover, missing returns, forward and daily returns, financial ratios and option metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfolio.functions.returns import log_to_simple
from rankfolio.functions.statistics import sample_stddev
from rankfolio.operators import signals
from rankfolio.operators.options import aggregate_monthly_option_metrics
from rankfolio.operators.ordering import exact_quantiles
from rankfolio.operators.panel import partition_days_by_security
from rankfolio.operators.portfolio import (
    compute_band_weights,
    shift_to_holding_period,
    compute_turnover,
)
from rankfolio.operators.securities import (
    HISTORY_START,
    RATIO_COLUMNS,
    deduplicate_ratios,
    with_latest_ratios,
)
from rankfolio.operators.security_backtest import (
    compute_band_returns,
    build_performance_series,
)
from rankfolio.operators.valuation import compute_daily_gains, compute_daily_index
from rankfolio.plans.panels import DEFAULT_SETTINGS, read_security_tables
from rankfolio.plans.trend import SERIES_COLUMNS, form_bands
from rankfolio.settings import LOSERS_FIRST, SecurityBacktestConfig
from rankfolio.sources.tables import read_table

__all__ = [
    "band_option_metrics",
    "band_ratio_distribution",
    "band_transitions",
    "daily_band_valuation",
    "forward_returns_by_band",
    "net_of_cost_backtest",
    "penalty_diagnostics",
    "portfolio_turnover",
]

UNRANKED = "In no band"
QUARTILES = {"lower_quartile": 0.25, "median_value": 0.5, "upper_quartile": 0.75}


def portfolio_turnover(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each band's turnover at every rebalancing date."""
    calendar, formation = form_bands(spark, data_dir, settings)
    weights = compute_band_weights(formation.ranked(), settings.bands, LOSERS_FIRST)
    schedule = formation.schedule()
    turnover = calendar.with_period_end(
        compute_turnover(weights, schedule, "permno").join(
            schedule, "period", "left_semi"
        )
    )
    return turnover.select(
        "strategy", "period_end", "entries", "exits", "stays", "turnover"
    )


def net_of_cost_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS,
    cost_rate: float = 0.002
) -> DataFrame:
    """Backtest the bands net of transaction costs, charging ``cost_rate`` on every purchase and sale.

    The trades that establish a period's holdings, including the initial purchase, are charged to that period as
    ``trading_cost``. Selections that are never held incur no cost, and weights do not drift between rebalancing dates.
    """
    calendar, formation = form_bands(spark, data_dir, settings)
    weights = compute_band_weights(formation.ranked(), settings.bands, LOSERS_FIRST)
    schedule = formation.schedule()
    turnover = (
        compute_turnover(weights, schedule, "permno")
        .withColumnRenamed("period", "formed")
        .join(schedule, "formed")
    )
    gross_return = F.col("portfolio_simple_return")
    cost = 2 * cost_rate * F.col("turnover")
    net_returns = (
        compute_band_returns(formation, settings)
        .join(turnover, ["strategy", "period"])
        .withColumns(
            {
                "gross_return": gross_return,
                "trading_cost": cost,
                "portfolio_simple_return": gross_return - cost,
            }
        )
    )
    series = calendar.with_period_end(
        build_performance_series(net_returns, calendar.last, settings)
    )
    return series.select(*SERIES_COLUMNS, "gross_return", "trading_cost")


def band_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS
) -> DataFrame:
    """Count transitions between bands on consecutive formation dates to measure rank persistence."""
    _, formation = form_bands(spark, data_dir, settings)
    members = compute_band_weights(
        formation.ranked(), settings.bands, LOSERS_FIRST
    ).select("permno", "period", "strategy")
    next_members = members.withColumnRenamed("strategy", "next_strategy")
    transitions = shift_to_holding_period(members, next_members, "permno").fillna(
        UNRANKED, "next_strategy"
    )
    counts = transitions.groupBy("strategy", "next_strategy").agg(
        F.count("*").alias("moves")
    )
    return counts.withColumn(
        "share", F.col("moves") / F.sum("moves").over(Window.partitionBy("strategy"))
    )


def penalty_diagnostics(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how often each band holds securities that have no return in the holding period."""
    calendar, formation = form_bands(spark, data_dir, settings)
    missing_rate = F.col("missing_returns") / F.col("num_holdings")
    by_strategy = compute_band_returns(formation, settings).groupBy("strategy")
    return by_strategy.agg(
        F.avg("num_holdings").alias("mean_held"),
        F.sum("missing_returns").alias("total_penalties"),
        F.try_divide(
            F.sum(missing_rate), F.lit(calendar.last - calendar.first + 1)
        ).alias("mean_penalty_share"),
        F.max(missing_rate).alias("max_penalty_share"),
    )


def forward_returns_by_band(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS,
    horizons: int = 12
) -> DataFrame:
    """Compute each band's mean return at each horizon after formation to measure signal decay."""
    forward_returns = F.array(
        *[
            signals.forward_return(["permno"], horizon)
            for horizon in range(1, horizons + 1)
        ]
    )
    calendar, formation = form_bands(
        spark,
        data_dir,
        settings,
        enrich=lambda panel: panel.withColumn("ahead", forward_returns),
        keep=("ahead",),
    )
    weights = compute_band_weights(formation.ranked(), settings.bands, LOSERS_FIRST)
    exploded = weights.select(
        "strategy",
        "period",
        "weight",
        F.posexplode("ahead").alias("step", "log_return"),
    )
    observed = exploded.withColumn("horizon", F.col("step") + 1).filter(
        F.col("period") + F.col("horizon") <= calendar.last
    )
    returns_by_formation = observed.groupBy("strategy", "horizon", "period").agg(
        F.sum(F.col("weight") * F.zeroifnull(log_to_simple(F.col("log_return")))).alias(
            "forward_return"
        ),
        F.count_if(F.isnull("log_return")).alias("missing_returns"),
    )
    return returns_by_formation.groupBy("strategy", "horizon").agg(
        F.count("*").alias("formations"),
        F.avg("forward_return").alias("mean_return"),
        sample_stddev("forward_return").alias("return_stddev"),
        F.sum("missing_returns").alias("missing_returns"),
    )


def band_ratio_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute yearly quartiles of each band's financial ratios, using the latest values published as of formation."""
    ratios = deduplicate_ratios(
        read_table(spark, data_dir, "firm_ratios").filter(
            F.col("public_date") >= HISTORY_START
        )
    )
    calendar, formation = form_bands(spark, data_dir, settings)
    enriched = with_latest_ratios(calendar.with_period_end(formation.ranked()), ratios)
    holdings = compute_band_weights(enriched, settings.bands, LOSERS_FIRST).withColumn(
        "formation_year", F.year("period_end")
    )
    unpivoted = holdings.unpivot(
        ["strategy", "formation_year", "permno"],
        list(RATIO_COLUMNS),
        "ratio_name",
        "value",
    )
    quartiles = exact_quantiles(
        unpivoted,
        ["strategy", "formation_year", "ratio_name"],
        "value",
        QUARTILES,
        ["permno"],
    )
    return quartiles.withColumnsRenamed(
        {"row_count": "holdings", "value_count": "covered"}
    )


def band_option_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate option metrics by band for each formation month: implied volatility, skew and put/call ratio.

    Means are equal-weighted across securities. ``covered`` and ``skew_covered`` count the securities with non-null
    volatility and skew, respectively.
    """
    settings.require_monthly()
    calendar, formation = form_bands(spark, data_dir, settings)
    option_metrics = aggregate_monthly_option_metrics(
        read_table(spark, data_dir, "option_quotes")
    )
    enriched = formation.ranked().join(option_metrics, ["permno", "period"], "left")
    holdings = calendar.with_period_end(
        compute_band_weights(enriched, settings.bands, LOSERS_FIRST)
    )
    put_volume = F.zeroifnull(F.sum("put_volume"))
    call_volume = F.zeroifnull(F.sum("call_volume"))
    return holdings.groupBy("strategy", "period_end").agg(
        F.count("*").alias("holdings"),
        F.count("volatility").alias("covered"),
        F.avg("volatility").alias("mean_implied_vol"),
        F.count("skew").alias("skew_covered"),
        F.avg("skew").alias("mean_skew"),
        put_volume.alias("put_volume"),
        call_volume.alias("call_volume"),
        F.try_divide(put_volume, call_volume).alias("put_call_ratio"),
    )


def daily_band_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS
) -> DataFrame:
    """Value each band on every trading day to capture intra-month volatility and drawdowns."""
    settings.require_monthly()
    calendar, formation = form_bands(spark, data_dir, settings)
    series = build_performance_series(
        compute_band_returns(formation, settings), calendar.last, settings
    )
    holdings = compute_band_weights(formation.held(), settings.bands, LOSERS_FIRST)
    census, daily = partition_days_by_security(
        *read_security_tables(spark, data_dir), settings.start
    )
    gains = compute_daily_gains(
        calendar.with_period(daily, "trade_date"), holdings, census.row_count
    )
    trading_days = calendar.with_period(census.days.toDF("trade_date"), "trade_date")
    daily_index = compute_daily_index(series, trading_days, gains, settings.start_index)
    return daily_index.withColumnRenamed(
        "period_to_date_return", "month_to_date_return"
    )

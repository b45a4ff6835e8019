"""Models of returns: macro correlations and regressions, cross-sectional regressions, and a trained forecast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfolio.functions.periods import MONTHLY
from rankfolio.functions.returns import log_to_simple
from rankfolio.functions.statistics import correlation
from rankfolio.operators import signals
from rankfolio.operators.benchmarks import resample_benchmarks
from rankfolio.operators.forecast import fit_forecast, forecast
from rankfolio.operators.regression import fit_least_squares
from rankfolio.operators.securities import deduplicate_ratios, with_latest_ratios
from rankfolio.operators.security_backtest import (
    build_scored_panel,
    compute_study_totals,
)
from rankfolio.plans.benchmarks import STUDY_START, read_market_benchmark
from rankfolio.plans.long_short import build_long_short_series
from rankfolio.plans.panels import DEFAULT_SETTINGS, read_security_tables
from rankfolio.sources import macro
from rankfolio.sources.scratch import materialize
from rankfolio.sources.tables import read_table
from rankfolio.sources.warehouse import Warehouse

__all__ = [
    "cross_sectional_regression",
    "macro_correlations",
    "macro_regression",
    "return_forecast",
]

# Round away floating-point noise so that a series with equal increments has a constant change.
CHANGE_DECIMALS = 9
MIN_CORRELATION_PAIRS = 3
MIN_MACRO_MONTHS = 12
MIN_CROSS_SECTION = 5


def _with_macro_changes(
    spark: SparkSession, data_dir: str, monthly: DataFrame
) -> DataFrame:
    """Join monthly strategy rows to the same month's change (``macro``) in each macroeconomic series."""
    observations = macro.get_current_observations(
        read_table(spark, data_dir, "macro_files")
    ).filter("obs_value IS NOT NULL")
    series_keys = ["download_id", "series_id"]
    levels = observations.groupBy(
        *series_keys, MONTHLY.period_of("obs_date").alias("period")
    ).agg(F.max_by("obs_value", "obs_date").alias("level"))
    change = F.col("level") - F.lag("level").over(
        Window.partitionBy(*series_keys).orderBy("period")
    )
    changes = levels.withColumn("macro", F.round(change, CHANGE_DECIMALS)).filter(
        "macro IS NOT NULL"
    )
    # Safe to broadcast: one row per strategy and month, regardless of the number of securities and series.
    return changes.join(F.broadcast(monthly), "period")


def macro_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the long/short strategies' monthly returns with the changes in each macroeconomic series."""
    returns = build_long_short_series(spark, data_dir).select(
        "strategy", "period", "portfolio_simple_return"
    )
    pair_count = F.count("*")
    coefficient = F.when(
        pair_count >= MIN_CORRELATION_PAIRS,
        correlation("portfolio_simple_return", "macro"),
    )
    grouped = _with_macro_changes(spark, data_dir, returns).groupBy(
        "strategy", "series_id"
    )
    return grouped.agg(pair_count.alias("pairs"), coefficient.alias("correlation"))


def macro_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress long/short returns on the changes in each macroeconomic series, controlling for the market return."""
    market = resample_benchmarks(
        read_market_benchmark(spark, data_dir), MONTHLY, STUDY_START
    )
    returns = build_long_short_series(spark, data_dir).select(
        "strategy", "period", "portfolio_simple_return"
    )
    monthly = returns.join(
        market.select("period", F.col("simple_return").alias("market")), "period"
    )
    regression_input = _with_macro_changes(spark, data_dir, monthly)
    fits = fit_least_squares(
        regression_input,
        ["strategy", "series_id"],
        "portfolio_simple_return",
        ["market", "macro"],
    )
    return fits.filter(F.col("observations") >= MIN_MACRO_MONTHS).drop("market_t")


def _build_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features and the next month's ``realized_return`` for each panel row with a non-null trend.

    ``signal`` is non-null only for rows that also pass the screens.
    """
    features = {
        "volatility": signals.trailing_volatility(
            ["permno"], DEFAULT_SETTINGS.signal.lookback
        ),
        "realized_return": log_to_simple(signals.forward_return(["permno"], 1)),
    }

    def with_features(panel: DataFrame) -> DataFrame:
        trends = dict.fromkeys(("trend", "signal"), DEFAULT_SETTINGS.signal)
        return signals.with_trends(panel.withColumns(features), ["permno"], trends)

    scored = build_scored_panel(
        *compute_study_totals(*read_security_tables(spark, data_dir), DEFAULT_SETTINGS),
        DEFAULT_SETTINGS,
        with_features
    )
    return scored.filter("trend IS NOT NULL")


def cross_sectional_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress next-month returns on trend for each month, controlling for valuation and profitability."""
    eligible = _build_monthly_features(spark, data_dir).filter("signal IS NOT NULL")
    ratios = deduplicate_ratios(read_table(spark, data_dir, "firm_ratios"))
    controls = ratios.select(
        "permno", "public_date", F.col("book_to_market_ratio").alias("bm"), "roe"
    )
    regression_input = with_latest_ratios(eligible, controls)
    fits = fit_least_squares(
        regression_input, ["period_end"], "realized_return", ["trend", "bm", "roe"]
    )
    return fits.filter(F.col("observations") >= MIN_CROSS_SECTION).drop(
        "trend_t", "bm_t", "roe_t"
    )


def return_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2022, 12, 31),
    store_dir: str | None = None
) -> DataFrame:
    """Train and save a ranking model on returns realized up to ``cutoff``, and score eligible securities after it.

    The training set also includes securities that fail the minimum age screen, since they add years of observations.
    """
    ratios = deduplicate_ratios(read_table(spark, data_dir, "firm_ratios"))
    price_screened = _build_monthly_features(spark, data_dir).filter(
        signals.meets_min_price(DEFAULT_SETTINGS.screens)
    )
    features = materialize(with_latest_ratios(price_screened, ratios), "features")
    label_date = MONTHLY.end_of(F.col("period") + 1)
    fitted_model = fit_forecast(
        features.filter(label_date <= cutoff), "realized_return"
    )
    model = Warehouse(spark, store_dir).save("forecast_model", fitted_model)
    out_of_sample = features.filter(
        (F.col("period_end") > cutoff) & F.isnotnull("signal")
    )
    return out_of_sample.select(
        "permno", "period_end", forecast(model).alias("forecast"), "realized_return"
    )

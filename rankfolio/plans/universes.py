"""Universes: lists of assets that a backtest can be restricted to."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.functions.periods import MONTHLY
from rankfolio.operators import universe
from rankfolio.operators.bars import counted_bars
from rankfolio.operators.calendar import build_calendar
from rankfolio.operators.census import take_census
from rankfolio.operators.securities import filter_main_exchanges
from rankfolio.sources.tables import read_table

__all__ = [
    "average_price_universe",
    "distinct_assets",
    "established_tickers",
    "history_length_universe",
    "listing_universe",
]

ESTABLISHED_HISTORY_MONTHS = 120
ESTABLISHED_START_DATE = date(2016, 2, 1)
MIN_PRICE = 5.0


def _build_ticker_profiles(
    spark: SparkSession,
    data_dir: str,
    months: int = ESTABLISHED_HISTORY_MONTHS,
    start: date = ESTABLISHED_START_DATE,
) -> DataFrame:
    bars_df = read_table(spark, data_dir, "price_bars")
    bar_stats = take_census(bars_df, "ticker", "bar_time")
    last_month = build_calendar(bar_stats, MONTHLY).last
    split_bars = counted_bars(bars_df, census=bar_stats)
    return split_bars.each(
        lambda df: universe.build_ticker_profiles(df, last_month, months, start)
    ).rows()


def history_length_universe(
    spark: SparkSession, data_dir: str, *, months: int = ESTABLISHED_HISTORY_MONTHS
) -> DataFrame:
    """Select the tickers with a price in each of the last ``months`` months of data (ten years by default)."""
    full_history_df = _build_ticker_profiles(spark, data_dir, months).filter(
        F.col("priced_months") == months
    )
    return full_history_df.select("ticker", "first_bar_date", "priced_bars")


def average_price_universe(
    spark: SparkSession,
    data_dir: str,
    *,
    min_price: float = MIN_PRICE,
    start: date = ESTABLISHED_START_DATE,
) -> DataFrame:
    """Select the tickers with an average close of at least ``min_price``, to exclude penny stocks."""
    eligible_df = _build_ticker_profiles(spark, data_dir, start=start).filter(
        universe.meets_min_average_price(min_price)
    )
    return eligible_df.select(
        "ticker", "average_close", F.col("closes").alias("priced_bars")
    )


def established_tickers(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = ESTABLISHED_HISTORY_MONTHS,
    min_price: float = MIN_PRICE,
    start: date = ESTABLISHED_START_DATE,
) -> DataFrame:
    """Select the tickers with a continuous history and an average close of at least ``min_price``, in one pass."""
    is_established = (
        F.col("priced_months") == months
    ) & universe.meets_min_average_price(min_price)
    established_df = _build_ticker_profiles(spark, data_dir, months, start).filter(
        is_established
    )
    return established_df.select("ticker", "first_bar_date", "average_close")


def listing_universe(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2019, 2, 1),
    min_price: float = MIN_PRICE,
) -> DataFrame:
    """Select the securities listed before ``cutoff`` with an initial price of at least ``min_price``."""
    return universe.select_listed_before(
        filter_main_exchanges(read_table(spark, data_dir, "security_daily")),
        cutoff,
        min_price,
    )


def distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select every security that ever traded on a main exchange. This is the default backtest universe."""
    return (
        filter_main_exchanges(read_table(spark, data_dir, "security_daily"))
        .select("permno")
        .distinct()
    )

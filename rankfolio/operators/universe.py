"""Asset universe selection."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.functions.periods import MONTHLY, start_of_day
from rankfolio.operators.census import Split, take_census
from rankfolio.operators.tasks import repartition_if_large, get_partition_count

# Round average prices before comparing, so floating-point summation order cannot change the result at the threshold.
PRICE_DECIMALS = 9

Assets = DataFrame | Collection | str | int | None


def filter_assets(df: DataFrame, asset_col: str, assets: Assets) -> DataFrame:
    """Filter to ``assets``: a DataFrame containing ``asset_col``, a single ID, a list of IDs, or ``None`` for all.

    A list filter is pushed down to the scan. A DataFrame is semi-joined, so it can be of any size.
    """
    if assets is None:
        return df
    if isinstance(assets, DataFrame):
        return _join_members(df, asset_col, assets.select(asset_col))
    return df.filter(
        F.col(asset_col).isin(
            [assets] if isinstance(assets, str | int) else list(assets)
        )
    )


def _join_members(df: DataFrame, asset_col: str, members: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``members`` on ``asset_col``.

    The join is sized by repartitioning ``members``, so ``df`` is shuffled only if ``members`` cannot be broadcast.
    Spark does not split hot keys in a shuffle with an explicit partition count, so those keys are joined separately.
    """

    def semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, asset_col, "left_semi").select(*df.columns)

    if not get_partition_count(df.sparkSession, df.count()):
        return semi_join(df, members)
    census = take_census(df, asset_col)
    skew_split = census.split(df)
    non_skewed = semi_join(
        skew_split.ordinary,
        repartition_if_large(members, census.ordinary_rows, asset_col),
    )
    return Split(
        non_skewed,
        None if skew_split.heavy is None else semi_join(skew_split.heavy, members),
    ).rows()


def build_ticker_profiles(
    bars: DataFrame, last_month: int, lookback_months: int, price_start: date
) -> DataFrame:
    """Compute per-ticker statistics for universe selection. Expects one row per ticker and ``bar_time``.

    ``priced_months`` and ``priced_bars`` cover the ``lookback_months`` ending with the monthly period ``last_month``.
    ``closes`` and ``average_close`` are the count and mean of closing prices after ``price_start``. Spark prunes any
    unused aggregates.
    """
    close = F.when(F.col("bar_time") > start_of_day(price_start), F.col("close_price"))
    monthly = bars.groupBy("ticker", MONTHLY.period_of("bar_time").alias("month")).agg(
        F.min("bar_time").alias("first_bar"),
        F.count("adj_close").alias("priced_bars"),
        F.count(close).alias("closes"),
        F.sum(close).alias("close_total"),
    )
    priced_in_window = F.when(
        F.col("month").between(last_month - lookback_months + 1, last_month),
        F.col("priced_bars"),
    )
    return monthly.groupBy("ticker").agg(
        F.to_date(F.min("first_bar")).alias("first_bar_date"),
        F.count_if(priced_in_window > 0).alias("priced_months"),
        F.sum(priced_in_window).alias("priced_bars"),
        F.sum("closes").alias("closes"),
        F.try_divide(F.sum("close_total"), F.sum("closes")).alias("average_close"),
    )


def meets_min_average_price(min_price: float) -> Column:
    """Check whether a profile's ``average_close`` is at least ``min_price``."""
    return F.round("average_close", PRICE_DECIMALS) >= min_price


def select_listed_before(
    daily: DataFrame, cutoff: date, min_first_price: float
) -> DataFrame:
    """Select securities first traded before ``cutoff`` whose first non-null price is at least ``min_first_price``."""
    priced_date = F.when(F.col("prc").isNotNull(), F.col("trade_date"))
    listings = daily.groupBy("permno").agg(
        F.min("trade_date").alias("first_listed"),
        F.abs(F.min_by("prc", priced_date)).alias("first_price"),
    )
    return listings.filter(
        (F.col("first_listed") < cutoff) & (F.col("first_price") >= min_first_price)
    )

"""Data quality checks that detect issues in the stored data that would distort a study."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.functions.returns import to_fixed_point
from rankfolio.functions.statistics import varies
from rankfolio.operators.census import take_census
from rankfolio.operators.securities import with_security_names
from rankfolio.operators.tasks import (
    repartition_by_key,
    repartition_if_large,
    pre_aggregate_duplicates,
)

DEFECT_COUNT_COLUMNS = (
    "stored_rows",
    "bars",
    "restated_bars",
    "missing_prices",
    "nonpositive_prices",
    "inverted_ranges",
)
STILL_LISTED_CODE = 100
# Differences between the two sources are rounded to this many decimals before being compared with the tolerance.
DIFFERENCE_DECIMALS = 9


def _sum_duplicate_counts(bars: DataFrame, key: Sequence[str]) -> DataFrame:
    return bars.groupBy(*key).agg(F.sum("copies").alias("copies"))


def _flag_bar_defects(bars: DataFrame) -> DataFrame:
    """Return one row per ticker and bar time, with its ``day`` and a count for each of ``DEFECT_COUNT_COLUMNS``."""
    price = F.min_by("adj_close", "loaded_at")
    defect_conditions = {
        "restated_bars": varies("adj_close")
        | F.count("adj_close").between(1, F.count("*") - 1),
        "missing_prices": price.isNull(),
        "nonpositive_prices": price <= 0,
        "inverted_ranges": F.min_by("is_inverted", "loaded_at"),
    }
    defect_counts = bars.groupBy("ticker", "bar_time").agg(
        F.to_date("bar_time").alias("day"),
        F.sum("copies").alias("stored_rows"),
        F.lit(1).alias("bars"),
        *[
            F.when(is_defect, 1).otherwise(0).alias(name)
            for name, is_defect in defect_conditions.items()
        ],
    )
    return defect_counts.drop("bar_time")


def summarize_bar_defects(bars: DataFrame, loaded_tickers: DataFrame) -> DataFrame:
    """Summarize duplicates, restatements, invalid prices, inverted ranges, longest gap and load status per ticker."""
    audit_rows = bars.selectExpr(
        "ticker",
        "bar_time",
        "loaded_at",
        "adj_close",
        "high_price < low_price AS is_inverted",
    )
    census = take_census(bars, "ticker")
    parts = census.split(audit_rows.withColumn("copies", F.lit(1)))
    sum_exprs = [F.sum(name).alias(name) for name in DEFECT_COUNT_COLUMNS]

    def aggregate_by_ticker(defect_counts: DataFrame) -> DataFrame:
        gap = F.date_diff(
            "day", F.lag("day").over(Window.partitionBy("ticker").orderBy("day"))
        )
        longest_gap = F.coalesce(F.max("gap"), F.when(F.sum("bars") > 1, 0))
        return (
            defect_counts.withColumn("gap", gap)
            .groupBy("ticker")
            .agg(*sum_exprs, longest_gap.alias("longest_gap_days"))
        )

    summary = aggregate_by_ticker(
        _flag_bar_defects(
            repartition_by_key(parts.ordinary, census.ordinary_rows, "ticker")
        )
    )
    if parts.heavy is not None:
        pre_aggregated = pre_aggregate_duplicates(
            parts.heavy, census.heavy_rows, audit_rows.columns, _sum_duplicate_counts
        )
        defect_counts = _flag_bar_defects(
            repartition_if_large(
                pre_aggregated, census.heavy_rows, "ticker", "bar_time"
            )
        )
        summary = summary.unionByName(
            aggregate_by_ticker(defect_counts.groupBy("ticker", "day").agg(*sum_exprs))
        )
    flagged = summary.join(
        loaded_tickers.select("ticker", F.lit(True).alias("is_loaded")),
        "ticker",
        "left",
    )
    return flagged.fillna(False, "is_loaded").select(
        "ticker", "is_loaded", *DEFECT_COUNT_COLUMNS, "longest_gap_days"
    )


def classify_delistings(delistings: DataFrame, daily: DataFrame) -> DataFrame:
    """Classify each extracted delisting by whether its return is applied to the ``daily`` rows, and if not, why."""
    delisted = delistings.filter(~F.col("dlstcd").eqNullSafe(STILL_LISTED_CODE))
    # Aggregate trading days into a monthly bitmask to shrink and deduplicate the daily table map-side before the join.
    day_bit = F.expr("shiftleft(1L, day(trade_date) - 1)")
    monthly_masks = daily.groupBy(
        F.col("permno").alias("traded_permno"),
        F.trunc("trade_date", "month").alias("month"),
    ).agg(F.bit_or(day_bit).alias("days"))
    joined = delisted.join(
        monthly_masks,
        F.expr("permno = traded_permno AND month <= delisting_date"),
        "left",
    )
    listed_days_mask = F.expr(
        "days & (shiftleft(2L, least(date_diff(delisting_date, month), 30)) - 1)"
    )
    latest_day = F.when(
        listed_days_mask > 0, F.date_add("month", F.length(F.bin(listed_days_mask)) - 1)
    )
    by_delisting = joined.groupBy("permno", "delisting_date", "dlstcd", "dlret")
    with_last_trade = by_delisting.agg(F.max(latest_day).alias("last_trade_date"))
    status = (
        F.when(
            ~F.col("last_trade_date").eqNullSafe(F.col("delisting_date")),
            "no_daily_row",
        )
        .when(F.col("dlret").isNull(), "missing_return")
        .when(F.col("dlret") < -1, "invalid_return")
        .when(F.col("dlret") == -1, "total_loss")
        .otherwise("applied")
    )
    return with_last_trade.withColumn("fate", status)


def compute_name_coverage(trading_days: DataFrame, names: DataFrame) -> DataFrame:
    """Count, per security, the distinct ``trading_days`` with no name or multiple names, and its distinct tickers."""
    matches = with_security_names(trading_days.select("permno", "trade_date"), names)
    day_window = Window.partitionBy("permno", "trade_date").orderBy("named_since")
    numbered = matches.withColumn("match_no", F.row_number().over(day_window))
    is_unnamed = F.isnull("named_since")
    is_second_name = F.col("match_no") == 2
    return numbered.groupBy("permno").agg(
        F.count_if(F.col("match_no") == 1).alias("trading_days"),
        F.count_if(is_unnamed).alias("unnamed_days"),
        F.count_if(is_second_name).alias("multiplied_days"),
        F.min(F.when(is_unnamed | is_second_name, F.col("trade_date"))).alias(
            "first_bad_date"
        ),
        F.count_distinct("ticker").alias("ticker_count"),
    )


def reconcile_returns(
    security_returns: DataFrame,
    bar_returns: DataFrame,
    tolerance: float,
    row_count: int = 0,
) -> DataFrame:
    """Reconcile each security's daily returns against the first bar with the same ticker and date.

    ``row_count`` is the row count of the larger table and is used to size the join partitions.
    """
    join_keys = ["ticker", "trade_date"]
    partitioned_bars = repartition_if_large(
        bar_returns.withColumn("trade_date", F.to_date("bar_time")),
        row_count,
        *join_keys,
    )
    first_bar_returns = partitioned_bars.groupBy(*join_keys).agg(
        F.min_by("daily_return", "bar_time").alias("daily_return")
    )
    valid_returns = security_returns.filter(
        "ticker IS NOT NULL AND simple_return > -1"
    ).select("permno", *join_keys, "simple_return")
    joined = valid_returns.distinct().join(first_bar_returns, join_keys, "left")
    difference = F.abs(F.col("simple_return") - F.col("daily_return"))
    is_mismatch = to_fixed_point(difference, DIFFERENCE_DECIMALS) > to_fixed_point(
        F.lit(tolerance), DIFFERENCE_DECIMALS
    )
    return joined.groupBy("permno", "ticker").agg(
        F.count("*").alias("security_days"),
        F.count("daily_return").alias("matched_days"),
        F.count_if(is_mismatch).alias("mismatched_days"),
        F.max(difference).alias("max_difference"),
    )

"""Approximate aggregations using mergeable sketches, which need a single pass and fixed memory per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.operators.security_backtest import (
    build_scored_panel,
    compute_study_totals,
)
from rankfolio.plans.panels import DEFAULT_SETTINGS, read_security_tables
from rankfolio.plans.prices import bar_returns
from rankfolio.sources.tables import read_table

__all__ = [
    "approx_band_breakpoints",
    "approx_coverage_counts",
    "approx_return_quantiles",
]

BAND_EDGES = (1, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 99)
RETURN_PER_MILLES = (1, 10, 50, 250, 500, 750, 950, 990, 999)
# The relative rank error of a quantile is at most 1 / accuracy.
BREAKPOINT_ACCURACY = 4_000
RETURN_QUANTILE_ACCURACY = 20_000
# Retaining the 2 ** 14 smallest hashes gives distinct counts a standard error of 0.8%, regardless of row order.
DISTINCT_PRECISION_BITS = 14


def _approx_quantiles(
    rows: DataFrame,
    group_column: str,
    column: str,
    points: Sequence[int],
    scale: int,
    accuracy: int,
) -> DataFrame:
    """Return one row per group and point, with the exact non-null count and estimated ``point / scale`` quantile."""
    estimates = F.percentile_approx(
        column, [point / scale for point in points], accuracy
    )
    aggregated = (
        rows.filter(F.isnotnull(column))
        .groupBy(group_column)
        .agg(F.count("*").alias("size"), estimates.alias("estimates"))
    )
    estimates_by_point = F.map_from_arrays(F.lit(list(points)), "estimates")
    exploded = aggregated.select(
        group_column, "size", F.explode(estimates_by_point).alias("point", "estimate")
    )
    return exploded.select(group_column, "point", "size", "estimate")


def approx_band_breakpoints(
    spark: SparkSession, data_dir: str, *, edges: Sequence[int] = BAND_EDGES
) -> DataFrame:
    """Estimate the monthly trend breakpoints between percentile bands without ranking the universe."""
    scored_panel = build_scored_panel(
        *compute_study_totals(*read_security_tables(spark, data_dir), DEFAULT_SETTINGS),
        DEFAULT_SETTINGS,
    )
    quantiles = _approx_quantiles(
        scored_panel, "period_end", "signal", edges, 100, BREAKPOINT_ACCURACY
    )
    return quantiles.toDF("period_end", "band_edge", "eligible", "breakpoint")


def approx_return_quantiles(
    spark: SparkSession, data_dir: str, *, per_milles: Sequence[int] = RETURN_PER_MILLES
) -> DataFrame:
    """Estimate central and tail quantiles of each year's bar-to-bar log returns, to help set outlier thresholds."""
    returns = bar_returns(spark, data_dir).withColumn("bar_year", F.year("bar_time"))
    quantiles = _approx_quantiles(
        returns, "bar_year", "log_return", per_milles, 1000, RETURN_QUANTILE_ACCURACY
    )
    return quantiles.toDF("bar_year", "per_mille", "return_count", "approx_log_return")


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct securities in the daily data, by year and exchange and in total.

    Totals are computed by merging the (year, exchange) sketches, so daily rows are aggregated once, not once per total.
    """
    daily = read_table(spark, data_dir, "security_daily")
    sketches = daily.groupBy(F.year("trade_date").alias("year"), "hexcd").agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg("permno", DISTINCT_PRECISION_BITS).alias("sketch"),
    )
    labels = {
        "year_label": F.format_string("%04d", "year"),
        "exchange_label": F.coalesce(F.col("hexcd").cast("string"), F.lit("unknown")),
    }
    security_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", DISTINCT_PRECISION_BITS)
    )
    cube = sketches.withColumns(labels).cube(*labels)
    counts = cube.agg(
        F.sum("row_count").alias("row_count"), security_count.alias("approx_securities")
    )
    return counts.filter("row_count > 0").fillna("all", list(labels))

"""Build a panel with one row per security and period from daily security data.

``runs`` names the columns that distinguish variants of a study within one table, such as different start dates.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.functions.returns import simple_to_log, total_return
from rankfolio.operators.calendar import Calendar, fill_missing_periods
from rankfolio.operators.census import TableStats, take_census
from rankfolio.operators.securities import filter_main_exchanges
from rankfolio.operators.tasks import repartition_by_key


def filter_study_rows(daily: DataFrame, start: date) -> DataFrame:
    """Filter to the rows used by a study: main-exchange rows dated strictly after ``start``."""
    return filter_main_exchanges(daily, start + timedelta(days=1))


def _union_daily_and_delistings(
    daily: DataFrame, delistings: DataFrame, start: date
) -> DataFrame:
    """Union the study's daily rows with its delistings. Delisting rows have a null exchange code."""
    study_delistings = delistings.filter(F.col("dlstdt") > start).selectExpr(
        "permno", "dlstdt AS trade_date", "dlret"
    )
    return filter_study_rows(daily, start).unionByName(
        study_delistings, allowMissingColumns=True
    )


def _merge_daily_and_delistings(records: DataFrame) -> DataFrame:
    """Deduplicate daily rows and attach same-day delistings in a single aggregation, avoiding a join."""
    aggregates = [F.max(name).alias(name) for name in ("ret", "prc", "hexcd", "dlret")]
    days = records.groupBy("permno", "trade_date").agg(*aggregates)
    return days.filter("hexcd IS NOT NULL").select(
        "permno",
        "trade_date",
        F.col("ret").alias("simple_return"),
        simple_to_log(total_return(F.col("ret"), F.col("dlret"))).alias("log_return"),
        F.abs("prc").alias("price"),
        F.col("dlret").eqNullSafe(-1.0).alias("is_total_loss"),
    )


def build_adjusted_days(
    daily: DataFrame, delistings: DataFrame, start: date
) -> DataFrame:
    """Return one row per security and trading day in the study, with a delisting-adjusted ``log_return``.

    ``price`` drops the negative sign that marks a bid/ask midpoint. ``is_total_loss`` flags a -100% delisting return.
    """
    return _merge_daily_and_delistings(
        _union_daily_and_delistings(daily, delistings, start)
    )


def partition_days_by_security(
    daily: DataFrame, delistings: DataFrame, start: date
) -> tuple[TableStats, DataFrame]:
    """Return table statistics for the study's rows, and the ``build_adjusted_days`` result partitioned by security.

    This is the only shuffle of daily rows in a study. Period totals, gap filling and signals reuse its partitioning.
    """
    records = _union_daily_and_delistings(daily, delistings, start)
    stats = take_census(
        records, "permno", F.when(F.isnotnull("hexcd"), F.col("trade_date"))
    )
    return stats, _merge_daily_and_delistings(
        repartition_by_key(stats.thin(records), stats.row_count, "permno")
    )


def aggregate_period_totals(
    days: DataFrame,
    calendar: Calendar,
    runs: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate adjusted days by period, without filling gaps. ``log_return`` is null, not 0, if no day has one."""
    grouped = calendar.with_period(days, "trade_date").groupBy(
        "permno", *runs, "period"
    )
    return grouped.agg(
        F.sum("log_return").alias("log_return"),
        F.max_by(
            "price", F.when(F.col("price").isNotNull(), F.col("trade_date"))
        ).alias("last_price"),
        F.min("trade_date").alias("first_date"),
        F.bool_or("is_total_loss").alias("is_total_loss"),
        *also,
    )


def totals_to_daily_schema(totals: DataFrame) -> DataFrame:
    """Convert ``aggregate_period_totals`` output to the daily schema, for re-aggregation in place of the daily rows."""
    return totals.drop("period").withColumnsRenamed(
        {"first_date": "trade_date", "last_price": "price"}
    )


def build_panel(
    totals: DataFrame,
    last_period: Column | int,
    fill_limit: int,
    runs: Sequence[str] = (),
    *,
    reach: int | None = None
) -> DataFrame:
    """Fill gaps in period totals, and add ``first_listed`` and a ``price`` forward-filled up to ``fill_limit`` periods.

    A security remains for ``fill_limit`` periods after its last row, capped at ``last_period``. This avoids look-ahead
    bias: its exit is not yet known on those dates, so it can still be selected. ``reach``, which should be at least
    ``fill_limit``, caps how far longer gaps are filled. Rows beyond it would have no price and could not be selected,
    and omitting them makes a daily panel much smaller.
    """
    security_key = ["permno", *runs]
    ordered_window = Window.partitionBy(*security_key).orderBy("period")
    expanding_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    with_first_listed = totals.withColumn(
        "first_listed", F.min("first_date").over(expanding_window)
    ).drop("first_date")
    filled = fill_missing_periods(
        with_first_listed,
        security_key,
        carry=["first_listed"],
        last=F.least(F.col("period") + fill_limit, F.lit(last_period)),
        reach=reach,
    )
    fill_window = ordered_window.rangeBetween(-fill_limit, 0)
    return filled.withColumn(
        "price", F.last("last_price", ignorenulls=True).over(fill_window)
    )

"""Streaming jobs that process daily security rows and delistings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.functions.periods import MONTHLY
from rankfolio.operators import securities
from rankfolio.operators.calendar import Calendar, RegularCalendar
from rankfolio.operators.incremental import (
    MONTH_KEY,
    MONTH_SCHEMA,
    merge_days_into_months,
)
from rankfolio.operators.panel import build_adjusted_days, filter_study_rows
from rankfolio.operators.portfolio import compute_band_weights, rank_assets
from rankfolio.operators.security_backtest import score, build_trading_panel
from rankfolio.settings import LOSERS_FIRST, SecurityBacktestConfig
from rankfolio.sources.partitioning import (
    partition_by_calendar_year,
    partition_by_month,
    by_period,
)
from rankfolio.sources.scratch import materialize
from rankfolio.sources.tables import read_table
from rankfolio.sources.warehouse import Warehouse
from rankfolio.streaming.runner import Pacing

__all__ = ["stream_delisting_merge", "stream_monthly_returns", "stream_trend_ranks"]


def _filter_to_trade_dates(
    days: DataFrame, events: DataFrame, date_column: str
) -> DataFrame:
    """Filter events to the trade dates in ``days``. Distinct dates are bounded by the calendar, so broadcasting is safe."""
    dates = days.select(F.col("trade_date").alias(date_column)).distinct()
    return events.join(F.broadcast(dates), date_column, "left_semi")


class TotalReturns:
    """Maintains correct daily total returns whether a daily row or its delisting record arrives first."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.delistings = warehouse.table(
            "arrived_delistings",
            "permno bigint, delisting_date date, dlret double, dlretx double, dlstcd int, dlprc double",
            ["permno", "delisting_date"],
            partition_by_calendar_year("delisting_date"),
        )
        self.days = warehouse.table(
            "daily_total_returns",
            "permno bigint, trade_date date, simple_return double, dlret double, dlstcd int, "
            "total_return double, total_log_return double",
            ["permno", "trade_date"],
            partition_by_month("trade_date"),
        )

    def merge(self, batch: DataFrame) -> None:
        """Merge a micro-batch of daily rows and delisting records; a non-null ``dlstdt`` marks a delisting."""
        batch_delistings = securities.extract_delistings(batch).select(
            *self.delistings.schema.names
        )
        self.delistings.insert_missing(batch_delistings)
        columns = (*self.days.key, "simple_return")
        matched_days = self.days.matching(
            batch_delistings.withColumnRenamed("delisting_date", "trade_date")
        ).select(*columns)
        batch_days = (
            securities.filter_main_exchanges(batch)
            .withColumnRenamed("ret", "simple_return")
            .select(*columns)
        )
        affected_days = batch_days.unionByName(matched_days).dropDuplicates(
            self.days.key
        )
        dates = batch.select(F.coalesce("trade_date", "dlstdt").alias("trade_date"))
        stored_delistings = _filter_to_trade_dates(
            dates,
            self.delistings.beside(dates.toDF("delisting_date")),
            "delisting_date",
        )
        self.days.upsert(
            securities.with_total_returns(affected_days, stored_delistings)
        )


class MonthlyTotals:
    """Maintains each security's monthly return and last price. A bitmask of processed days avoids storing daily rows."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        delistings: DataFrame,
        settings: SecurityBacktestConfig,
    ) -> None:
        self.table = warehouse.table(name, MONTH_SCHEMA, MONTH_KEY, by_period("period"))
        self.delistings = delistings
        self.settings = settings

    def merge(self, batch: DataFrame) -> None:
        """Merge a micro-batch into the monthly totals, skipping days that were already processed."""
        study_rows = filter_study_rows(batch, self.settings.start)
        if periods := self.table.partitions_of(
            study_rows.select(MONTHLY.period_of("trade_date").alias("period"))
        ):
            delistings = self.delistings.filter(
                MONTHLY.period_of("dlstdt").between(min(periods), max(periods))
            )
            days = build_adjusted_days(batch, delistings, self.settings.start)
            self.table.revise(
                periods, lambda months: merge_days_into_months(months, days)
            )


class FirstDates:
    """Tracks each security's first trade date so its age can be computed without scanning its history."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.change_log(
            "first_dates", "permno bigint, first_date date", "permno"
        )

    def merge(self, days: DataFrame) -> None:
        """Upsert only new securities and those whose late-arriving rows predate the stored first date."""
        batch_first_dates = materialize(
            days.groupBy("permno").agg(F.min("trade_date").alias("first_date")),
            "first_dates",
        )
        joined = batch_first_dates.join(
            self.table.beside(batch_first_dates).toDF("permno", "stored"),
            "permno",
            "left",
        )
        self.table.upsert(joined.filter("stored IS NULL OR first_date < stored"))


class TrendRanks:
    """Maintains the bands for the latest formation date, which are the target holdings for the next rebalance."""

    def __init__(
        self,
        warehouse: Warehouse,
        delistings: DataFrame,
        settings: SecurityBacktestConfig,
    ) -> None:
        settings.require_monthly()
        self.settings = settings
        self.months = MonthlyTotals(warehouse, "trend_months", delistings, settings)
        self.first_dates = FirstDates(warehouse)
        self.published = warehouse.table(
            "current_trend_bands",
            "strategy string, permno bigint, period_end date, trend double, rank_pos bigint, weight double",
        )

    def merge(self, batch: DataFrame) -> None:
        """Merge a micro-batch into the monthly totals, then atomically replace the published bands."""
        self.months.merge(batch)
        self.first_dates.merge(filter_study_rows(batch, self.settings.start))
        periods = self.months.table.partitions()
        calendar = RegularCalendar(
            self.published.spark,
            MONTHLY,
            min(periods, default=0),
            max(periods, default=-1),
        )
        eligible = self._latest_qualifiers(calendar)
        ranked = rank_assets(
            eligible, "permno", LOSERS_FIRST, most_assets=eligible.count()
        )
        bands = compute_band_weights(ranked, self.settings.bands, LOSERS_FIRST)
        self.published.replace(bands.withColumnRenamed("signal", "trend"))

    def _latest_qualifiers(self, calendar: RegularCalendar) -> DataFrame:
        """Score the latest month from its lookback window, falling back to the full history if no security is eligible."""
        signal = self.settings.signal
        monthly_table = self.months.table
        in_lookback = F.col("period") >= calendar.last - max(
            signal.lookback + signal.lag, self.settings.price_fill_limit
        )
        lookback_months = monthly_table.beside(
            calendar.periods.filter(in_lookback)
        ).filter(in_lookback)
        enriched_months = lookback_months.drop("first_date").join(
            self.first_dates.table.read(), "permno"
        )
        latest_eligible = materialize(
            self._qualifiers(enriched_months, calendar).filter(
                F.col("period") == calendar.last
            ),
            "qualifiers",
        )
        if not latest_eligible.isEmpty():
            return latest_eligible
        all_eligible = materialize(
            self._qualifiers(monthly_table.read(), calendar), "qualifiers"
        )
        return all_eligible.filter(
            F.col("period") == all_eligible.agg(F.max("period")).scalar()
        )

    def _qualifiers(self, months: DataFrame, calendar: Calendar) -> DataFrame:
        scored = score(
            build_trading_panel(months, calendar, self.settings), self.settings
        )
        return scored.filter("signal IS NOT NULL").select(
            "permno", "period", "period_end", "signal"
        )


def stream_delisting_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Incrementally update daily total returns from the daily and delisting streams, regardless of arrival order."""
    warehouse = Warehouse(spark, store_dir)
    target = TotalReturns(warehouse)
    daily, delistings = (
        pacing.read(warehouse, data_dir, table)
        for table in ("security_daily", "security_delistings")
    )
    pacing.run(
        warehouse,
        "total_returns",
        daily.unionByName(delistings, allowMissingColumns=True),
        target.merge,
    )
    return target.days.read()


def stream_monthly_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Incrementally update each security's monthly total return and last price from a stream of daily rows."""
    warehouse = Warehouse(spark, store_dir)
    delistings = read_table(spark, data_dir, "security_delistings")
    target = MonthlyTotals(
        warehouse, "monthly_returns", delistings, SecurityBacktestConfig()
    )
    pacing.run(
        warehouse,
        "monthly_returns",
        pacing.read(warehouse, data_dir, "security_daily"),
        target.merge,
    )
    return target.table.read().select(
        "permno",
        MONTHLY.end_of(F.col("period")).alias("period_end"),
        F.bit_count("day_mask").cast("bigint").alias("trading_days"),
        "log_return",
        "last_price",
    )


def stream_trend_ranks(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = SecurityBacktestConfig(),
    store_dir: str | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Refresh the current trend deciles (the target holdings for the next rebalance) as daily rows arrive."""
    warehouse = Warehouse(spark, store_dir)
    target = TrendRanks(
        warehouse, read_table(spark, data_dir, "security_delistings"), settings
    )
    pacing.run(
        warehouse,
        "trend_bands",
        pacing.read(warehouse, data_dir, "security_daily"),
        target.merge,
    )
    return target.published.read()

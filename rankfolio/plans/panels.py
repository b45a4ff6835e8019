"""Build and incrementally update the monthly security panel, and derive signals and statistics from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfolio.functions.periods import MONTHLY
from rankfolio.functions.returns import log_to_simple
from rankfolio.functions.statistics import beta, correlation
from rankfolio.operators import signals
from rankfolio.operators.benchmarks import resample_benchmarks
from rankfolio.operators.calendar import Calendar, RegularCalendar, build_calendar
from rankfolio.operators.incremental import (
    MONTH_KEY,
    PANEL_SCHEMA,
    compute_panel_upserts,
)
from rankfolio.operators.outliers import sigma_clip
from rankfolio.operators.panel import build_panel, partition_days_by_security
from rankfolio.operators.performance import RISK_METRIC_COLUMNS, summarize_performance
from rankfolio.operators.security_backtest import compute_study_totals
from rankfolio.operators.tasks import repartition_if_large, get_partition_count
from rankfolio.operators.universe import Assets, filter_assets
from rankfolio.plans.benchmarks import STUDY_START, read_market_benchmark
from rankfolio.settings import SecurityBacktestConfig, TrendSignal
from rankfolio.sources.partitioning import partition_by_period_year
from rankfolio.sources.scratch import materialize, scratch_scope
from rankfolio.sources.tables import read_table
from rankfolio.sources.warehouse import Warehouse

__all__ = [
    "eligible_universe",
    "extreme_return_bounds",
    "merge_panel_delivery",
    "monthly_panel",
    "panel_scan",
    "security_risk_summary",
    "trend_signals",
]

DEFAULT_SETTINGS = SecurityBacktestConfig()
PANEL_COLUMNS = ("permno", "period_end", "log_return", "price", "first_listed")


def read_security_tables(
    spark: SparkSession, data_dir: str, securities: Assets = None
) -> tuple[DataFrame, DataFrame]:
    """Read the inputs of every security study: the daily table filtered to ``securities``, and the delistings."""
    daily = filter_assets(
        read_table(spark, data_dir, "security_daily"), "permno", securities
    )
    return daily, read_table(spark, data_dir, "security_delistings")


def _load_panel(
    spark: SparkSession,
    data_dir: str,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS,
    securities: Assets = None,
) -> tuple[Calendar, DataFrame]:
    calendar, totals = compute_study_totals(
        *read_security_tables(spark, data_dir, securities), settings
    )
    return calendar, calendar.with_period_end(
        build_panel(totals, calendar.last, settings.price_fill_limit)
    )


def _load_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the panel's non-null monthly log returns directly, since they need no calendar or gap filling."""
    _, daily_returns = partition_days_by_security(
        *read_security_tables(spark, data_dir), DEFAULT_SETTINGS.start
    )
    grouped = daily_returns.groupBy(
        "permno", MONTHLY.period_of("trade_date").alias("period")
    )
    return grouped.agg(F.sum("log_return").alias("log_return")).filter(
        "log_return IS NOT NULL"
    )


def panel_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    securities: Assets = None,
    start: date = DEFAULT_SETTINGS.start,
) -> DataFrame:
    """Export a study's daily input rows: total log returns, absolute prices and each security's first trade date."""
    _, daily_returns = partition_days_by_security(
        *read_security_tables(spark, data_dir, securities), start
    )
    first_listed = F.min("trade_date").over(Window.partitionBy("permno"))
    return daily_returns.select(
        "permno",
        "trade_date",
        "log_return",
        "price",
        first_listed.alias("first_listed"),
    )


def monthly_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    securities: Assets = None,
    start: date = DEFAULT_SETTINGS.start,
) -> DataFrame:
    """Aggregate daily data into a gap-free monthly panel of total returns, forward-filled prices and listing dates."""
    _, panel = _load_panel(
        spark, data_dir, SecurityBacktestConfig(start=start), securities
    )
    return panel.select(*PANEL_COLUMNS)


class PanelStore:
    """A stored monthly panel, updated from batches of daily rows that may overlap or arrive out of order."""

    def __init__(
        self,
        warehouse: Warehouse,
        start: date = DEFAULT_SETTINGS.start,
        fill_limit: int = DEFAULT_SETTINGS.price_fill_limit,
    ) -> None:
        schema = f"{PANEL_SCHEMA}, added_by int, changed_by int"
        self.table = warehouse.table(
            "monthly_panel", schema, MONTH_KEY, partition_by_period_year("period")
        )
        self.start = start
        self.fill_limit = fill_limit

    def merge(self, daily: DataFrame, delistings: DataFrame) -> DataFrame:
        """Upsert the months affected by a batch, and return the full panel with inserted rows flagged as ``is_new``.

        The upsert is atomic. Each batch that changes data gets a sequential ID, and each row records the batch that
        inserted it and the batch that last updated it. This makes the merge idempotent, including the ``is_new`` flag.
        """
        existing = self.table.read()
        panel_end, last_batch_id = existing.agg(
            F.max("period"), F.zeroifnull(F.max("changed_by"))
        ).first()
        with scratch_scope(self.table.spark):
            daily_stats, daily_returns = partition_days_by_security(
                daily, delistings, self.start
            )
            batch_calendar = build_calendar(daily_stats, MONTHLY)
            changes = compute_panel_upserts(
                existing,
                daily_returns,
                batch_calendar,
                panel_end,
                self.fill_limit,
                daily_stats.row_count,
            )
            changes = materialize(changes, "changes")
            if change_count := changes.count():
                last_batch_id += 1
                row_count = change_count + self.table.count_beside(changes)
                insert_batch_ids = repartition_if_large(
                    self.table.beside(changes).select(*MONTH_KEY, "added_by"),
                    row_count,
                    *MONTH_KEY,
                )
                upserts = changes.join(insert_batch_ids, MONTH_KEY, "left").withColumn(
                    "changed_by", F.lit(last_batch_id)
                )
                self.table.upsert(
                    upserts.fillna(last_batch_id, "added_by"),
                    get_partition_count(self.table.spark, row_count),
                )

        derived_columns = {
            "period_end": MONTHLY.end_of(F.col("period")),
            "is_new": F.col("added_by") == last_batch_id,
        }
        return (
            self.table.read()
            .withColumns(derived_columns)
            .select(*PANEL_COLUMNS, "is_new")
        )

    def totals(
        self, settings: SecurityBacktestConfig, securities: Assets = None
    ) -> tuple[Calendar, DataFrame]:
        """Return a study's calendar and period totals (see ``aggregate_period_totals``) without scanning daily rows."""
        settings.require_monthly()
        if settings.start != self.start or settings.charge_total_losses:
            raise ValueError(
                f"the stored panel starts on {self.start} and does not record total losses"
            )
        observed_months = filter_assets(self.table.read(), "permno", securities).filter(
            "day_mask IS NOT NULL"
        )
        first_period, last_period = observed_months.agg(
            F.expr("coalesce(min(period), 0)"), F.expr("coalesce(max(period), -1)")
        ).first()
        value_exprs = (
            "log_return",
            "last_price",
            "first_listed AS first_date",
            "false AS is_total_loss",
        )
        return RegularCalendar(
            self.table.spark, MONTHLY, first_period, last_period
        ), observed_months.selectExpr(*MONTH_KEY, *value_exprs)


def merge_panel_delivery(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the batch of daily rows in ``data_dir`` into the stored monthly panel."""
    return PanelStore(Warehouse(spark, store_dir)).merge(
        *read_security_tables(spark, data_dir)
    )


def trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing returns, and the 12-minus-1 trend with and without an extra one-month lag."""
    _, panel = _load_panel(spark, data_dir)
    trends = {
        f"trailing_{months}": TrendSignal.trailing(months) for months in (3, 6, 12)
    }
    trends.update(trend_lagged=TrendSignal(lag=1), trend_unlagged=TrendSignal(lag=0))
    return signals.with_trends(panel, ["permno"], trends).select(
        "permno", "period_end", *trends
    )


def eligible_universe(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count, for each period, the securities that have a signal and how many of them pass each screen."""
    calendar, panel = _load_panel(spark, data_dir, settings)
    with_signal = signals.with_trends(
        panel, ["permno"], {"signal": settings.signal}
    ).filter("signal IS NOT NULL")
    counts = with_signal.groupBy("period").agg(
        F.count("*").alias("with_signal"),
        F.count_if(signals.meets_min_age(settings.screens)).alias("old_enough"),
        F.count_if(signals.meets_min_price(settings.screens)).alias("priced"),
        F.count_if(signals.passes_screens(settings.screens)).alias("eligible"),
    )
    funnel = calendar.periods.join(counts, "period", "left").fillna(0).drop("period")
    return funnel.withColumn("is_formation_date", F.col("eligible") > 0)


def security_risk_summary(
    spark: SparkSession, data_dir: str, *, risk_free_rate: float = 0.0
) -> DataFrame:
    """Compute return and risk metrics, market beta and market correlation for each security."""
    market = resample_benchmarks(
        read_market_benchmark(spark, data_dir), MONTHLY, STUDY_START
    )
    # Safe to broadcast: the market series has only one row per month.
    market_returns = F.broadcast(
        market.select("period", F.col("simple_return").alias("market_return"))
    )
    returns = _load_monthly_returns(spark, data_dir).withColumn(
        "simple_return", log_to_simple(F.col("log_return"))
    )
    paired_return = F.when(F.isnotnull("market_return"), F.col("simple_return"))
    market_metrics = [
        F.count("market_return").alias("paired_periods"),
        beta(paired_return, "market_return").alias("beta"),
        correlation(paired_return, "market_return").alias("correlation"),
    ]
    summary = summarize_performance(
        returns.join(market_returns, "period", "left"),
        ["permno"],
        MONTHLY.periods_per_year,
        column="simple_return",
        risk_free_rate=risk_free_rate,
        also=market_metrics,
    )
    return summary.select(
        "permno", *RISK_METRIC_COLUMNS, "paired_periods", "beta", "correlation"
    )


def extreme_return_bounds(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Compute each year's outlier bounds by sigma clipping monthly log returns until convergence."""
    year = F.year(MONTHLY.end_of(F.col("period")))
    returns = _load_monthly_returns(spark, data_dir).withColumn("return_year", year)
    return sigma_clip(returns, "return_year", "log_return", deviations)

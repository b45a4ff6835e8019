"""Data quality audits for the stored price bars and the security database."""

from pyspark.sql import DataFrame, SparkSession

from rankfolio.operators import audits, securities
from rankfolio.operators.lineage import ticker_families
from rankfolio.plans.prices import bar_returns
from rankfolio.sources.tables import read_table

__all__ = [
    "bar_quality_audit",
    "delisting_audit",
    "name_history_audit",
    "source_reconciliation",
    "ticker_lineage",
]


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in each ticker's stored bars, and flag tickers missing from ``loaded_tickers``."""
    return audits.summarize_bar_defects(
        read_table(spark, data_dir, "price_bars"),
        read_table(spark, data_dir, "loaded_tickers"),
    )


def delisting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delisting return is applied in the backtests, and the reason if it is not."""
    delistings = securities.extract_delistings(
        read_table(spark, data_dir, "security_delistings")
    )
    daily = securities.filter_main_exchanges(
        read_table(spark, data_dir, "security_daily")
    )
    return audits.classify_delistings(delistings, daily)


def name_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each security's name history for gaps and overlaps on its trading days."""
    daily = securities.deduplicate_days(
        securities.filter_main_exchanges(read_table(spark, data_dir, "security_daily"))
    )
    return audits.compute_name_coverage(
        daily, read_table(spark, data_dir, "security_names")
    )


def source_reconciliation(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile each security's daily returns against the price bars for its point-in-time ticker."""
    daily = read_table(spark, data_dir, "security_daily")
    names = read_table(spark, data_dir, "security_names")
    row_count = max(daily.count(), read_table(spark, data_dir, "price_bars").count())
    daily_with_names = securities.extract_daily(daily, names)
    return audits.reconcile_returns(
        daily_with_names, bar_returns(spark, data_dir), tolerance, row_count
    )


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group securities that share or reuse tickers, where a history keyed by ticker would mix companies."""
    return ticker_families(read_table(spark, data_dir, "security_names"))

"""Jobs that build the security database: daily returns, delistings, total returns and financial ratios."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.operators import securities
from rankfolio.operators.reshape import union_with_label
from rankfolio.operators.securities import HISTORY_START
from rankfolio.sources.scratch import materialize
from rankfolio.sources.tables import read_table
from rankfolio.sources.warehouse import Warehouse

__all__ = [
    "delistings_extract",
    "ratios_extract",
    "rows_per_asset",
    "security_daily_extract",
    "security_returns_build",
]


def _load_daily_extract(spark: SparkSession, data_dir: str, start: date) -> DataFrame:
    daily = read_table(spark, data_dir, "security_daily")
    names = read_table(spark, data_dir, "security_names")
    return securities.extract_daily(daily, names, start)


def _count_rows_per_security(table: DataFrame) -> DataFrame:
    return table.groupBy("permno").agg(F.count("*").alias("row_count"))


def security_daily_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    store_dir: str | None = None,
) -> DataFrame:
    """Write daily returns and prices for the main exchanges, with point-in-time tickers and company names."""
    return Warehouse(spark, store_dir).save(
        "daily_returns", _load_daily_extract(spark, data_dir, start)
    )


def delistings_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    store_dir: str | None = None,
) -> DataFrame:
    """Write delisting events: date, returns with and without dividends, reason code and post-delisting price."""
    delistings = securities.extract_delistings(
        read_table(spark, data_dir, "security_delistings"), start
    )
    return Warehouse(spark, store_dir).save("delistings", delistings)


def ratios_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    store_dir: str | None = None,
) -> DataFrame:
    """Write five financial ratios for the securities in the daily extract."""
    daily = securities.filter_main_exchanges(
        read_table(spark, data_dir, "security_daily"), start
    )
    ratios = securities.extract_ratios(
        read_table(spark, data_dir, "firm_ratios"), daily, start
    )
    return Warehouse(spark, store_dir).save("ratios", ratios)


def _rebuild_tables(
    spark: SparkSession, data_dir: str, start: date, store_dir: str | None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Overwrite the four tables and their per-security row count report. Return the tables and the report."""
    warehouse = Warehouse(spark, store_dir)
    daily_extract = _load_daily_extract(spark, data_dir, start)
    delistings = delistings_extract(
        spark, data_dir, start=start, store_dir=warehouse.root
    )
    # Project the daily table from the merged table, which has the same rows, to shuffle the source only once.
    merged = warehouse.save(
        "total_returns", securities.with_total_returns(daily_extract, delistings)
    )
    daily = warehouse.save("daily_returns", merged.select(*daily_extract.columns))
    daily_counts = materialize(_count_rows_per_security(merged), "loaded")
    all_ratios = read_table(spark, data_dir, "firm_ratios")
    ratios = warehouse.save(
        "ratios", securities.extract_ratios(all_ratios, daily_counts, start)
    )

    tables = {
        "daily": daily,
        "delistings": delistings,
        "ratios": ratios,
        "merged": merged,
    }
    counts = {
        name: _count_rows_per_security(table) for name, table in tables.items()
    } | {"daily": daily_counts, "merged": daily_counts}
    return tables, warehouse.save(
        "rows_per_security", union_with_label(counts, "table_name")
    )


def security_returns_build(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the full security database and return daily total returns, including delisting returns."""
    tables, _ = _rebuild_tables(spark, data_dir, start, store_dir)
    return tables["merged"]


def rows_per_asset(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the security database, preview each table, and return row counts by table and security."""
    tables, counts = _rebuild_tables(spark, data_dir, start, store_dir)
    for name, table in tables.items():
        print(f"{name}: {', '.join(table.columns)}")
        table.show(1)
    return counts

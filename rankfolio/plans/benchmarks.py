"""Load and query the benchmark table, which stores daily returns for any number of named benchmarks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.functions.periods import get_frequency
from rankfolio.operators.benchmarks import (
    resample_benchmarks,
    compute_fund_returns,
    extract_index_returns,
)
from rankfolio.operators.securities import HISTORY_START
from rankfolio.operators.universe import filter_assets
from rankfolio.sources.partitioning import partition_by_name
from rankfolio.sources.tables import find_missing_columns, read_table
from rankfolio.sources.warehouse import Warehouse

__all__ = ["benchmark_from_index", "benchmark_from_prices", "benchmark_period_returns"]

MARKET_NAME = "MARKET_VW"
MARKET_COLUMN = "vwretd"
FUND_TICKER = "MKTFUND"
HISTORY_END = date(2026, 1, 1)
STUDY_START = date(2000, 1, 1)
# Maps each benchmark name to its return column in the market index table.
INDEX_BENCHMARKS = {MARKET_NAME: MARKET_COLUMN, "MARKET_EW": "ewretd"}

BenchmarkNames = Sequence[str] | str | None


def _in_date_range(start: date, end: date) -> Column:
    return (F.col("trade_date") >= start) & (F.col("trade_date") < end)


class BenchmarkStore:
    """The benchmark table, created on first write. Writing one benchmark never modifies another's files."""

    def __init__(self, warehouse: Warehouse) -> None:
        schema = "benchmark_name string, trade_date date, simple_return double, log_return double"
        self.table = warehouse.table(
            "benchmark_returns",
            schema,
            ["benchmark_name"],
            partition_by_name("benchmark_name"),
        )

    def read(self, names: BenchmarkNames = None) -> DataFrame:
        """Read the named benchmarks, or all by default. Names are case-sensitive; unknown names match no rows."""
        stored_returns = (
            self.table.read()
            if names is None
            else self.table.beside(self._listed(names))
        )
        return filter_assets(stored_returns, "benchmark_name", names)

    def load_index(
        self,
        market_index: DataFrame,
        name: str = MARKET_NAME,
        return_column: str = MARKET_COLUMN,
        start: date = HISTORY_START,
        end: date = HISTORY_END,
    ) -> None:
        """Atomically replace a benchmark's rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        returns = extract_index_returns(
            market_index.filter(_in_date_range(start, end)), name, return_column
        )
        self.table.replace_where(
            (F.col("benchmark_name") == name) & _in_date_range(start, end),
            returns,
            self._listed(name),
        )

    def load_fund(self, bars: DataFrame, ticker: str = FUND_TICKER) -> None:
        """Replace all rows of the benchmark named ``ticker``. Raise before writing if bars or prices are missing."""
        fund_bars = bars.filter(F.col("ticker") == ticker)
        returns = compute_fund_returns(fund_bars)
        if fund_bars.isEmpty():
            raise ValueError(f"there are no bars for the ticker {ticker!r}")
        self.table.upsert(returns)

    def _listed(self, names: Sequence[str] | str) -> DataFrame:
        names_array = F.lit([names] if isinstance(names, str) else list(names)).cast(
            "array<string>"
        )
        return self.table.spark.range(0, 1, 1, 1).select(
            F.explode(names_array).alias("benchmark_name")
        )


def benchmark_from_index(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = MARKET_NAME,
    return_column: str = MARKET_COLUMN,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Load a date range of a market index into the benchmark table and return that benchmark's stored rows."""
    store = BenchmarkStore(Warehouse(spark, store_dir))
    store.load_index(
        read_table(spark, data_dir, "market_index"), name, return_column, start, end
    )
    return store.read(name)


def benchmark_from_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str = FUND_TICKER,
    store_dir: str | None = None,
) -> DataFrame:
    """Load a fund's daily returns into the benchmark table and return that benchmark's stored rows."""
    store = BenchmarkStore(Warehouse(spark, store_dir))
    bars = read_table(spark, data_dir, "price_bars").drop(
        *find_missing_columns(spark, data_dir, "price_bars")
    )
    store.load_fund(bars, ticker)
    return store.read(ticker)


def read_market_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily value-weighted market returns directly from the source table."""
    market_index = read_table(spark, data_dir, "market_index").filter(
        _in_date_range(HISTORY_START, HISTORY_END)
    )
    return extract_index_returns(market_index, MARKET_NAME, MARKET_COLUMN)


def read_fund_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily index fund returns directly from the source table."""
    return compute_fund_returns(
        read_table(spark, data_dir, "price_bars").filter(F.col("ticker") == FUND_TICKER)
    )


def read_benchmarks(
    spark: SparkSession, data_dir: str, names: BenchmarkNames, store_dir: str | None
) -> DataFrame:
    """Read daily returns for the stored benchmarks in ``names``, or for the market and index fund if it is None."""
    if names is None:
        return read_market_benchmark(spark, data_dir).unionByName(
            read_fund_benchmark(spark, data_dir)
        )
    if store_dir is None:
        raise ValueError(
            "benchmarks are chosen by name from a store, so a store_dir is needed"
        )
    return BenchmarkStore(Warehouse(spark, store_dir)).read(names)


def benchmark_period_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = STUDY_START,
    frequency: str = "monthly",
    benchmarks: BenchmarkNames = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Resample the market and index fund, or the stored ``benchmarks``, to period returns since ``start``."""
    daily_returns = read_benchmarks(spark, data_dir, benchmarks, store_dir)
    period_returns = resample_benchmarks(daily_returns, get_frequency(frequency), start)
    return period_returns.select(
        "benchmark_name", "period_end", "log_return", "simple_return"
    )

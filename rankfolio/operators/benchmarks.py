"""Benchmark return series derived from an index or from fund prices."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.functions.periods import Frequency
from rankfolio.functions.returns import log_to_simple, simple_to_log
from rankfolio.operators.resample import period_return, resample_returns


def _to_benchmark_schema(returns: DataFrame) -> DataFrame:
    log_return = simple_to_log(F.col("simple_return"))
    return returns.select(
        "benchmark_name", "trade_date", "simple_return", log_return.alias("log_return")
    )


def extract_index_returns(
    index_df: DataFrame, benchmark_name: str, return_col: str
) -> DataFrame:
    """Extract an index return column as a named benchmark. Missing-value codes are kept, with a null log return."""
    return _to_benchmark_schema(
        index_df.withColumns(
            {
                "benchmark_name": F.lit(benchmark_name),
                "simple_return": F.col(return_col),
            }
        )
    )


def compute_fund_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns from the first bar of each day, using the ticker as the benchmark name.

    Uses ``adj_close``, falling back to ``close_price`` only if that column is absent from the schema.
    """
    price_col = next(
        (column for column in ("adj_close", "close_price") if column in bars.columns),
        None,
    )
    if price_col is None:
        raise ValueError("the bars have neither an adj_close nor a close_price column")
    sort_key = F.struct(
        *[column for column in ("bar_time", "loaded_at") if column in bars.columns]
    )
    daily_prices = bars.groupBy(
        F.col("ticker").alias("benchmark_name"),
        F.to_date("bar_time").alias("trade_date"),
    ).agg(F.min_by(price_col, sort_key).alias("price"))
    simple_return = period_return("price", "simple", ["benchmark_name"], "trade_date")
    return _to_benchmark_schema(daily_prices.withColumn("simple_return", simple_return))


def resample_benchmarks(
    benchmarks: DataFrame, frequency: Frequency, start: date
) -> DataFrame:
    """Resample daily returns strictly after ``start`` to ``frequency``. Periods with no valid day return 0."""
    daily_returns = benchmarks.filter(F.col("trade_date") > start)
    resampled = resample_returns(
        daily_returns, frequency, ["benchmark_name"], "trade_date"
    )
    return resampled.withColumn("simple_return", log_to_simple(F.col("log_return")))

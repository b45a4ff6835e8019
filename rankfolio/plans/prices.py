"""Jobs that inspect and deduplicate the price store and compute returns from its bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.functions.periods import MONTHLY, QUARTERLY, YEARLY, PerRowFrequency
from rankfolio.operators import matrix, resample
from rankfolio.operators.bars import (
    counted_bars,
    deduplicate_bars,
    with_bar_returns,
    compute_max_drawdowns,
)
from rankfolio.operators.census import Split
from rankfolio.operators.ordering import with_group_rank
from rankfolio.operators.reshape import explode_variants, union_with_label
from rankfolio.operators.universe import filter_assets
from rankfolio.sources.schemas import BAR_VALUE_COLUMNS, STORED_BAR_SCHEMA
from rankfolio.sources.tables import read_table
from rankfolio.sources.warehouse import Warehouse

__all__ = [
    "available_history",
    "available_tickers",
    "bar_returns",
    "calendar_period_returns",
    "dedupe_keep_first",
    "packed_panel",
    "period_price_returns",
    "resampled_bars",
    "semiannual_returns",
    "table_row_counts",
    "ticker_drawdowns",
    "ticker_history",
    "wide_panel",
]

RETURN_COLUMNS = ("daily_return", "log_return")
CALENDAR_PERIODS = PerRowFrequency(
    "frequency", {"month": MONTHLY, "quarter": QUARTERLY, "year": YEARLY}
)
PREVIEW_ROWS = {"price_bars": 2, "loaded_tickers": 1, "failed_tickers": 1}


def _read_stored_bars(
    spark: SparkSession, data_dir: str, only_loaded: bool = False
) -> DataFrame:
    bars = read_table(spark, data_dir, "price_bars")
    return filter_assets(
        bars,
        "ticker",
        read_table(spark, data_dir, "loaded_tickers") if only_loaded else None,
    )


def _count_bars(bars: DataFrame, column: str = "adj_close") -> Split:
    return counted_bars(bars.select("ticker", "bar_time", column, "loaded_at"))


def _get_bar_values(bars: DataFrame, column: str) -> DataFrame:
    """Return one stored value or derived return per ticker and bar time, using the first version of each bar."""
    if column not in (*BAR_VALUE_COLUMNS, *RETURN_COLUMNS):
        raise ValueError(
            f"unknown bar column {column!r}; choose from {', '.join((*BAR_VALUE_COLUMNS, *RETURN_COLUMNS))}"
        )
    values = (
        with_bar_returns(_count_bars(bars)).rows()
        if column in RETURN_COLUMNS
        else deduplicate_bars(bars, [column])
    )
    return values.select("ticker", "bar_time", column)


def _load_bar_returns(spark: SparkSession, data_dir: str) -> Split:
    return with_bar_returns(_count_bars(_read_stored_bars(spark, data_dir)))


def _explode_frequencies(months: DataFrame) -> DataFrame:
    return explode_variants(
        months, [{"frequency": name} for name in CALENDAR_PERIODS.frequencies]
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the bar table and both load status tables, and return their row and distinct ticker counts."""
    counts = {}
    for name, preview_rows in PREVIEW_ROWS.items():
        table = read_table(spark, data_dir, name)
        print(name)
        table.show(preview_rows)
        counts[name] = table.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ticker").alias("ticker_count"),
        )
    return union_with_label(counts, "table_name")


def available_tickers(
    spark: SparkSession, data_dir: str, *, preview_rows: int = 30
) -> DataFrame:
    """Return the successfully loaded tickers numbered in sorted order, and print a preview and the total count."""
    ranked = with_group_rank(
        read_table(spark, data_dir, "loaded_tickers"), [], ["ticker"]
    )
    preview = ranked.orderBy("ticker").take(preview_rows)
    print(
        f"{preview[0].group_size if preview else 0} loaded tickers: {', '.join(row.ticker for row in preview)}"
    )
    return ranked.select("ticker", (F.col("rank_pos") + 1).alias("sort_no"))


def ticker_history(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str = "mktfund",
    stored_returns: bool = False,
) -> DataFrame:
    """Return all stored rows for ``ticker`` (case-insensitive), numbered in chronological order.

    ``stored_returns`` includes the return columns written when the bars were loaded into the data directory.
    """
    bars = read_table(
        spark,
        data_dir,
        "price_bars",
        schema=STORED_BAR_SCHEMA if stored_returns else None,
    )
    # Use the scan position as a tiebreaker so the sort can spread a heavily duplicated bar across partitions.
    ticker_bars = bars.filter(F.col("ticker") == ticker.upper()).withColumn(
        "scan_position", F.monotonically_increasing_id()
    )
    ranked = with_group_rank(
        ticker_bars, [], ["bar_time", "loaded_at", "scan_position"]
    )
    return ranked.select((F.col("rank_pos") + 1).alias("row_no"), *bars.columns)


def available_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bars for tickers recorded as successfully loaded."""
    return _read_stored_bars(spark, data_dir, only_loaded=True)


def dedupe_keep_first(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated bar table, keeping the first stored version of each bar."""
    return Warehouse(spark, store_dir).save(
        "clean_price_bars", deduplicate_bars(_read_stored_bars(spark, data_dir))
    )


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar-to-bar simple and log returns for each ticker."""
    return _load_bar_returns(spark, data_dir).rows()


def wide_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "daily_return",
    only_loaded: bool = False,
    tickers: Sequence[str] | None = None,
    strict: bool = False,
    width: int = 32,
) -> DataFrame:
    """Pivot one bar column into a time-by-ticker matrix.

    Passing ``tickers`` produces one named column per ticker. Otherwise all tickers are exported in the sheet layout of
    ``matrix.pivot_ticker_sheets``. Duplicate bars resolve to the first version, or fail the job if ``strict`` is set.
    """
    bars = filter_assets(
        _read_stored_bars(spark, data_dir, only_loaded), "ticker", tickers
    )
    values = _get_bar_values(
        matrix.require_unique_bars(bars) if strict else bars, column
    )
    if tickers is None:
        return matrix.pivot_ticker_sheets(values, column, width)
    return matrix.pivot_tickers(
        values, column, [tickers] if isinstance(tickers, str) else tickers
    )


def packed_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "adj_close",
    only_loaded: bool = True,
) -> DataFrame:
    """Export one bar column in sparse form: one row per bar time, listing only the tickers with a bar at that time."""
    return matrix.pack_by_time(
        _get_bar_values(_read_stored_bars(spark, data_dir, only_loaded), column), column
    )


def calendar_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's log returns by calendar month, quarter and year."""

    def resample_to_periods(returns: DataFrame) -> DataFrame:
        monthly_returns = _explode_frequencies(
            resample.sum_returns_by_period(returns, MONTHLY, ["ticker"], "bar_time")
        )
        return resample.resample_returns(
            monthly_returns, CALENDAR_PERIODS, ["ticker", "frequency"], "bar_time"
        )

    return (
        _load_bar_returns(spark, data_dir)
        .each(resample_to_periods)
        .rows()
        .select("ticker", "frequency", "period_end", "log_return")
    )


def semiannual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's log returns into six-month periods anchored at that ticker's first month."""
    returns = _load_bar_returns(spark, data_dir)
    return returns.each(
        lambda df: resample.resample_returns_anchored(df, 6, ["ticker"], "bar_time")
    ).rows()


def period_price_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    price: str = "adj_close",
    return_types: Sequence[str] | str | None = resample.RETURN_TYPES,
) -> DataFrame:
    """Compute each ticker's last price per month, quarter and year, and the period-over-period returns."""

    def resample_to_periods(bars: DataFrame) -> DataFrame:
        monthly_prices = _explode_frequencies(
            resample.get_last_prices(bars, MONTHLY, ["ticker"], "bar_time", price)
        )
        series_keys = ["ticker", "frequency"]
        return resample.resample_prices(
            monthly_prices,
            CALENDAR_PERIODS,
            series_keys,
            "bar_time",
            price,
            return_types,
        )

    return (
        _count_bars(_read_stored_bars(spark, data_dir), price)
        .each(resample_to_periods)
        .rows()
    )


def resampled_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    frequencies: Sequence[str] | str = ("week", "six_months"),
    price: str = "adj_close",
    return_type: str | None = "log",
    return_column: str = "period_return",
) -> DataFrame:
    """Resample each ticker's bars by day, week, month, quarter, six_months or year, and compute their returns.

    ``return_column`` holds the period-over-period ``log`` or ``simple`` return of ``price``, and is omitted when
    ``return_type`` is ``none``. ``summed_log_return`` is the sum of the bar-to-bar log returns in each period.
    """
    if price not in BAR_VALUE_COLUMNS:
        raise ValueError(
            f"unknown price column {price!r}; choose from {', '.join(BAR_VALUE_COLUMNS)}"
        )
    series_keys = ["ticker", "frequency"]
    return_exprs = (
        []
        if return_type in (None, "none")
        else [resample.period_return(price, return_type, series_keys)]
    )
    columns = [
        *series_keys,
        "period_end",
        "bars",
        *BAR_VALUE_COLUMNS,
        *(expr.alias(return_column) for expr in return_exprs),
    ]
    frequency_names = [frequencies] if isinstance(frequencies, str) else frequencies
    bars = with_bar_returns(counted_bars(_read_stored_bars(spark, data_dir)))
    return bars.each(
        lambda df: resample.resample_bars(df, frequency_names).select(
            *columns, "summed_log_return"
        )
    ).rows()


def ticker_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and when it recovered."""
    return compute_max_drawdowns(_count_bars(_read_stored_bars(spark, data_dir)))

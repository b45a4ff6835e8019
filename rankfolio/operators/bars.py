"""Time series transformations on price bars.

Regular tickers use a single window partitioned by ticker. Skewed (heavy) tickers are partitioned by ticker and day
instead, and state from earlier days comes from a second window over daily aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rankfolio.functions.returns import to_fixed_point, price_log_return, price_return
from rankfolio.operators.census import TableStats, Split, take_census
from rankfolio.operators.ordering import keep_first_per_key, with_group_rank
from rankfolio.operators.tasks import (
    repartition_by_key,
    repartition_if_large,
    get_partition_count,
    pre_aggregate_duplicates,
)
from rankfolio.sources.schemas import BAR_VALUE_COLUMNS

# Drawdowns are compared at this decimal precision. Ties resolve to the earliest one.
DRAWDOWN_DECIMALS = 12

_TICKER_KEY = ["ticker"]
_DAY_KEY = ["ticker", "_day"]
_BAR_KEY = ["ticker", "bar_time"]


def _ordered_window(
    partition_cols: Sequence[str], time_col: str = "bar_time"
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(time_col)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def deduplicate_bars(
    bars: DataFrame, columns: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Deduplicate on ticker and ``bar_time``, keeping the values with the earliest ``loaded_at``, even if null.

    ``stored_copies`` counts the input rows per key. For time-ordered processing, use ``counted_bars`` instead.
    """

    def keep_earliest_version(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *[F.min_by(column, "loaded_at").alias(column) for column in columns],
            F.min("loaded_at").alias("loaded_at"),
            F.sum("stored_copies").alias("stored_copies"),
        )

    stats = take_census(bars, "ticker")
    versions = bars.select(
        *_BAR_KEY, *columns, "loaded_at", F.lit(1).alias("stored_copies")
    )
    if get_partition_count(bars.sparkSession, stats.heavy_rows):
        split = stats.split(versions.filter("ticker IS NOT NULL"))
        skewed = (
            None
            if split.heavy is None
            else pre_aggregate_duplicates(
                split.heavy, stats.heavy_rows, _BAR_KEY, keep_earliest_version
            )
        )
        versions = (
            Split(split.ordinary, skewed)
            .rows()
            .unionByName(versions.filter("ticker IS NULL"))
        )
    return keep_earliest_version(
        repartition_if_large(versions, stats.row_count, *_BAR_KEY), _BAR_KEY
    )


def ohlcv_aggregates() -> list[Column]:
    """Return OHLCV aggregate expressions for bars with distinct times. Each is null only if all its inputs are."""

    def time_if_not_null(column: str) -> Column:
        return F.when(F.isnotnull(column), F.col("bar_time"))

    return [
        F.min_by("open_price", time_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", time_if_not_null("close_price")).alias("close_price"),
        F.sum("volume").alias("volume"),
        F.max_by("adj_close", time_if_not_null("adj_close")).alias("adj_close"),
    ]


def counted_bars(
    bars: DataFrame,
    precedence: Sequence[str] = ("loaded_at",),
    census: TableStats | None = None,
    grows_to: int = 0,
) -> Split:
    """Deduplicate on ticker and time, keeping the first row by the ``precedence`` columns, then drop those columns.

    Regular bars are returned partitioned by ticker, and skewed bars by ticker and day. If downstream steps add rows
    to the regular tickers, pass the expected row count as ``grows_to`` to size their partitions.
    """
    census = census or take_census(bars, "ticker")
    split = census.split(bars)
    by_ticker = repartition_if_large(
        split.ordinary, max(census.ordinary_rows, grows_to), "ticker"
    )
    previous_time = F.lag("bar_time").over(
        Window.partitionBy("ticker").orderBy("bar_time", *precedence)
    )
    flagged = by_ticker.withColumn(
        "_repeats", previous_time.eqNullSafe(F.col("bar_time"))
    )
    regular = flagged.filter("NOT _repeats").drop("_repeats", *precedence)
    if split.heavy is None:
        return Split(regular)
    pre_aggregated = pre_aggregate_duplicates(
        split.heavy,
        census.heavy_rows,
        _BAR_KEY,
        lambda df, key_cols: keep_first_per_key(df, key_cols, precedence),
    )
    # Daily aggregates are joined back on these keys. Filtering out null keys here keeps the plans of both join
    # sides identical, so Spark shuffles the bars once and reuses the exchange.
    bars_with_day = pre_aggregated.withColumn("_day", F.to_date("bar_time")).filter(
        "ticker IS NOT NULL AND _day IS NOT NULL"
    )
    deduplicated = keep_first_per_key(
        repartition_if_large(bars_with_day, census.heavy_rows, *_DAY_KEY),
        [*_DAY_KEY, "bar_time"],
        precedence,
    )
    return Split(
        regular,
        repartition_by_key(
            deduplicated.drop(*precedence), census.heavy_rows, *_DAY_KEY
        ),
    )


def with_bar_row_numbers(bars: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` per ticker, ordered by ``bar_time`` and ``loaded_at``, including duplicates."""
    stats = take_census(bars, "ticker")
    split = stats.split(bars)
    order_cols = ["bar_time", "loaded_at"]
    row_no = (
        F.row_number()
        .over(Window.partitionBy("ticker").orderBy(*order_cols))
        .cast("bigint")
    )
    regular = repartition_if_large(
        split.ordinary, stats.ordinary_rows, "ticker"
    ).withColumn("row_no", row_no)
    if split.heavy is None:
        return regular
    # Using the scan position as a tiebreaker lets the sort spread a heavily duplicated bar across partitions.
    indexed = split.heavy.withColumn("_scan_position", F.monotonically_increasing_id())
    skewed = with_group_rank(
        indexed,
        _TICKER_KEY,
        [*order_cols, "_scan_position"],
        row_count=stats.heavy_rows,
    )
    return Split(regular, skewed.withColumn("row_no", F.col("rank_pos") + 1)).rows()


def with_bar_returns(bars: Split, price_col: str = "adj_close") -> Split:
    """Add bar-to-bar ``daily_return`` and ``log_return`` to the output of ``counted_bars``.

    The simple return forward-fills missing prices, so it is 0 during a gap and the next price captures the full
    change. The log return does not: it is null for a bar with a missing or non-positive price and for the next bar.
    """

    def with_previous_prices(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        last_known_price = F.last(price_col, ignorenulls=True).over(
            _preceding_rows_window(_ordered_window(partition_cols))
        )
        return df.withColumns(
            {
                "_previous": F.lag(price_col).over(_ordered_window(partition_cols)),
                "_known": last_known_price,
            }
        )

    lagged = Split(with_previous_prices(bars.ordinary, _TICKER_KEY))
    if bars.heavy is not None:
        daily_closes = bars.heavy.groupBy(*_DAY_KEY).agg(
            F.max_by(price_col, "bar_time").alias("closing"),
            F.max_by(
                price_col, F.when(F.isnotnull(price_col), F.col("bar_time"))
            ).alias("known"),
        )
        day_window = _ordered_window(_TICKER_KEY, "_day")
        prior_closes = daily_closes.select(
            *_DAY_KEY,
            F.lag("closing").over(day_window).alias("_inherited"),
            F.last("known", ignorenulls=True)
            .over(_preceding_rows_window(day_window))
            .alias("_inherited_known"),
        )
        is_first_bar_of_day = F.lag("bar_time").over(_ordered_window(_DAY_KEY)).isNull()
        intraday = with_previous_prices(bars.heavy, _DAY_KEY).withColumn(
            "_opens_day", is_first_bar_of_day
        )
        boundary_fills = {
            "_previous": F.when(F.col("_opens_day"), F.col("_inherited")).otherwise(
                F.col("_previous")
            ),
            "_known": F.coalesce("_known", "_inherited_known"),
        }
        lagged = Split(
            lagged.ordinary,
            intraday.join(prior_closes, _DAY_KEY, "left").withColumns(boundary_fills),
        )
    simple_return = price_return(
        F.coalesce(price_col, "_known"), F.col("_known")
    ).alias("daily_return")
    log_return = price_log_return(F.col(price_col), F.col("_previous")).alias(
        "log_return"
    )
    return lagged.each(
        lambda df: df.select(*bars.ordinary.columns, simple_return, log_return)
    )


def _with_running_peak(bars: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    running_window = _ordered_window(partition_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return bars.filter("adj_close > 0").withColumn(
        "peak", F.max("adj_close").over(running_window)
    )


def _summarize_drawdowns(bars: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Compute each group's maximum drawdown and the surrounding peak times. Requires a ``peak`` column."""
    drawdown = price_return(F.col("adj_close"), F.col("peak"))
    trough_sort_key = F.struct(
        to_fixed_point(drawdown, DRAWDOWN_DECIMALS).alias("depth"),
        F.col("bar_time").alias("time"),
    )
    full_window = _ordered_window(partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peak_time = F.when(F.col("adj_close") == F.col("peak"), F.col("bar_time"))
    grouped = bars.withColumn("fall", F.min(trough_sort_key).over(full_window)).groupBy(
        *partition_cols, "fall"
    )
    return grouped.agg(
        F.min(drawdown).alias("drawdown"),
        F.min(peak_time).alias("first_peak"),
        F.max(peak_time).alias("last_peak"),
        F.max(F.when(peak_time < F.col("fall.time"), peak_time)).alias("peak_before"),
        F.min(F.when(peak_time > F.col("fall.time"), peak_time)).alias("peak_after"),
    ).drop("_day")


def compute_max_drawdowns(bars: Split) -> DataFrame:
    """Compute each ticker's maximum drawdown of ``adj_close``, with its peak, trough and recovery times.

    Expects the output of ``counted_bars`` and ignores bars without a positive price. The drawdown starts at the last
    bar at the running peak before the trough, and recovers at the first such bar after it.
    """
    drawdowns = _summarize_drawdowns(
        _with_running_peak(bars.ordinary, _TICKER_KEY), _TICKER_KEY
    )
    if bars.heavy is not None:
        daily_highs = (
            bars.heavy.filter("adj_close > 0")
            .groupBy(*_DAY_KEY)
            .agg(F.max("adj_close").alias("high"))
        )
        prior_peaks = daily_highs.select(
            *_DAY_KEY,
            F.max("high")
            .over(_preceding_rows_window(_ordered_window(_TICKER_KEY, "_day")))
            .alias("inherited"),
        )
        peaks = _with_running_peak(bars.heavy, _DAY_KEY).join(
            prior_peaks, _DAY_KEY, "left"
        )
        drawdowns = drawdowns.unionByName(
            _summarize_drawdowns(
                peaks.withColumn("peak", F.greatest("peak", "inherited")), _DAY_KEY
            )
        )

    drawdowns_with_worst = drawdowns.withColumn(
        "worst", F.min("fall").over(Window.partitionBy("ticker"))
    )
    has_trough = F.col("fall") == F.col("worst")
    trough_time = F.col("worst.time")
    peak_before = F.when(has_trough, F.col("peak_before")).when(
        F.col("last_peak") < trough_time, F.col("last_peak")
    )
    peak_after = F.when(has_trough, F.col("peak_after")).when(
        F.col("first_peak") > trough_time, F.col("first_peak")
    )
    has_drawdown = F.min("drawdown") < 0
    return drawdowns_with_worst.groupBy("ticker").agg(
        F.min("drawdown").alias("max_drawdown"),
        F.when(has_drawdown, F.max(peak_before)).alias("peak_time"),
        F.when(has_drawdown, F.min(trough_time)).alias("trough_time"),
        F.when(has_drawdown, F.min(peak_after)).alias("recovery_time"),
    )

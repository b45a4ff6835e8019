"""Export one bar column as a time-by-ticker matrix. The rest of the library uses long-format tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.operators.bars import deduplicate_bars
from rankfolio.operators.ordering import with_group_rank
from rankfolio.sources.scratch import materialize

# The populated cells of each sheet row are tracked in a single bigint bitmask.
MAX_SHEET_WIDTH = 64

_DUPLICATE_KEY_MESSAGE = (
    "the matrix has room for one bar per ticker and time, but there are several at "
)


def _raise_on_duplicate(value: Column, is_unique: Column) -> Column:
    return F.when(is_unique, value).otherwise(
        F.raise_error(F.concat(F.lit(_DUPLICATE_KEY_MESSAGE), F.col("bar_time")))
    )


def require_unique_bars(bars: DataFrame) -> DataFrame:
    """Return the bars unchanged, failing at execution time on any duplicate (ticker, time) key."""
    return (
        deduplicate_bars(bars)
        .filter(_raise_on_duplicate(F.lit(True), F.col("stored_copies") == 1))
        .select(*bars.columns)
    )


def pivot_tickers(bars: DataFrame, column: str, tickers: Sequence[str]) -> DataFrame:
    """Pivot to one row per ``bar_time`` and one column per ticker, in the given order.

    Duplicate (ticker, time) keys fail the query. To pivot all tickers of a large table, use ``pivot_ticker_sheets``.
    """
    unique_tickers = list(dict.fromkeys(tickers))
    selected_bars = bars.filter(F.col("ticker").isin(unique_tickers))
    cells = selected_bars.groupBy("ticker", "bar_time").agg(
        _raise_on_duplicate(F.max(column), F.count("*") == 1).alias("cell")
    )
    return cells.groupBy("bar_time").pivot("ticker", unique_tickers).agg(F.max("cell"))


def _assign_sheet_slots(bars: DataFrame, width: int) -> DataFrame:
    """Return each ticker's ``sheet``, its ``slot`` within that sheet, and the ``sheet_width``."""
    span_days = F.date_diff(F.max("bar_time"), F.min("bar_time")) + 1
    ticker_stats = bars.groupBy("ticker").agg(
        (F.count("*") > span_days).alias("is_intraday"), F.count("*").alias("rows")
    )
    position = F.col("rank_pos")
    sheet = F.when(F.col("is_intraday"), position).otherwise(F.floor(position / width))
    assignments = with_group_rank(
        ticker_stats, [], ["is_intraday", "rows", "ticker"]
    ).select("ticker", sheet.alias("sheet"))
    sheet_window = Window.partitionBy("sheet")
    slot = F.row_number().over(sheet_window.orderBy("ticker")) - 1
    return materialize(
        assignments.withColumns(
            {"slot": slot, "sheet_width": F.count("*").over(sheet_window)}
        ),
        "slots",
    )


def pivot_ticker_sheets(bars: DataFrame, column: str, width: int = 32) -> DataFrame:
    """Pivot any number of tickers into sheets of up to ``width`` tickers each, keeping row size bounded.

    Each ``sheet`` has a header row with a null ``bar_time`` and its sorted ``tickers``, plus a data row for each time
    at which any of them has a bar, with one value per ticker in ``cells``. To reduce sparsity, tickers with similar
    bar counts share a sheet, and each intraday ticker (more bars than days) gets its own.
    Duplicate (ticker, time) keys fail the query.
    """
    if not 1 <= width <= MAX_SHEET_WIDTH:
        raise ValueError(f"width must lie between 1 and {MAX_SHEET_WIDTH}, not {width}")
    values = materialize(bars.select("ticker", "bar_time", column), "values")
    slots = _assign_sheet_slots(values, width)
    headers = slots.groupBy("sheet").agg(
        F.sort_array(F.collect_list("ticker")).alias("tickers")
    )

    # Shuffle the narrow rows before pivoting. Partial aggregation would shuffle wide, mostly null rows.
    slotted_values = (
        values.join(slots, "ticker").drop("ticker").repartition("sheet", "bar_time")
    )
    row_values = F.array(
        *[F.max(F.when(F.col("slot") == slot, F.col(column))) for slot in range(width)]
    )
    is_unique = F.bit_count(F.bit_or(F.expr("shiftleft(1L, slot)"))) == F.count("*")
    cells = _raise_on_duplicate(
        F.slice(row_values, 1, F.max("sheet_width").cast("int")), is_unique
    )
    data_rows = slotted_values.groupBy("sheet", "bar_time").agg(cells.alias("cells"))
    return data_rows.unionByName(headers, allowMissingColumns=True).select(
        "bar_time", "sheet", "tickers", "cells"
    )


def pack_by_time(bars: DataFrame, column: str) -> DataFrame:
    """Return one row per ``bar_time`` with the sorted ``tickers`` that have a bar and their values in ``<column>s``.

    The input must have one row per ticker and time. Each output row takes about 30 bytes per ticker; if that is too
    large, use ``pivot_ticker_sheets``.
    """
    packed = bars.groupBy("bar_time").agg(
        F.sort_array(F.collect_list(F.struct("ticker", column))).alias("cells")
    )
    return packed.select(
        "bar_time",
        F.array_size("cells").alias("ticker_count"),
        F.col("cells.ticker").alias("tickers"),
        F.col(f"cells.{column}").alias(f"{column}s"),
    )

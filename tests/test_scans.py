"""Check that jobs reuse results from earlier passes instead of rescanning their input."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from rankfolio.operators import census
from rankfolio.operators.bar_backtest import build_ticker_grid
from rankfolio.plans.bar_strategies import DAILY_REVERSAL_SETTINGS
from rankfolio.sources.tables import read_table
from rankfolio.sources.warehouse import Warehouse
from rankfolio.streaming import bar_streams
from tests.support import assert_rows, make_bar, write_source_tables, collect_rows
from tests.test_small_writes import measure_bytes_read

# Synthetic bars: duplicates, a null ticker, a null timestamp, a null price, and timestamps on either side of midnight.
EDGE_CASE_BARS = [
    *[make_bar("A", "2020-01-02 23:59", 1.0)] * 3,
    *[make_bar("B", "2020-01-03 00:00", None)] * 3,
    make_bar("C", "2019-12-31 10:00", 2.0),
    make_bar(None, "2020-01-07 10:00", 3.0),
    ("D", None, *make_bar("D", "2020-01-01", 4.0)[2:]),
]


def make_hourly_bars(tickers: range, hours: range) -> list[tuple]:
    bar_times = [datetime(2020, 1, 2) + timedelta(hours=hour) for hour in hours]
    return [
        make_bar(f"T{ticker}", str(bar_time), 1.0)
        for ticker in tickers
        for bar_time in bar_times
    ]


def test_daily_grid_finds_tickers_and_trading_days_in_one_scan(spark, tmp_path):
    session = spark.newSession()
    bars_df = read_table(
        session,
        write_source_tables(
            tmp_path, price_bars=make_hourly_bars(range(3), range(5_000))
        ),
        "price_bars",
    )
    census_only_bytes = measure_bytes_read(
        session,
        lambda: build_ticker_grid(
            bars_df, replace(DAILY_REVERSAL_SETTINGS, frequency="monthly")
        ),
    )
    assert (
        0
        < measure_bytes_read(
            session, lambda: build_ticker_grid(bars_df, DAILY_REVERSAL_SETTINGS)
        )
        < 1.1 * census_only_bytes
    )


@pytest.mark.parametrize("most_named", [2, 1])
@pytest.mark.parametrize(
    "rows", [EDGE_CASE_BARS, EDGE_CASE_BARS[6:7], []], ids=["odd", "unused", "empty"]
)
def test_census_with_days_matches_lazy_census(
    splitting_spark, tmp_path, monkeypatch, rows, most_named
):
    monkeypatch.setattr(census, "MAX_NAMED_HEAVY_ASSETS", most_named)
    write_source_tables(tmp_path, price_bars=rows[::2])
    bars_df = read_table(
        splitting_spark,
        write_source_tables(tmp_path, price_bars=rows[1::2]),
        "price_bars",
    )
    time_col = F.when(F.year("bar_time") >= 2020, F.col("bar_time"))
    lazy = census.take_census(bars_df, "ticker", time_col)
    eager = census.take_census_with_days(bars_df, "ticker", time_col)
    for attribute in ("assets", "first_day", "last_day", "row_count", "heavy_rows"):
        assert getattr(eager, attribute) == getattr(lazy, attribute)
    assert eager.day_count == lazy.days.count()
    assert_rows(eager.days, collect_rows(lazy.days))
    assert_rows(
        eager.split(bars_df).ordinary, collect_rows(lazy.split(bars_df).ordinary)
    )


def test_daily_bar_rebuild_does_not_rescan_batch_or_existing_log(spark, tmp_path):
    def make_batch(name: str, hours: range):
        return read_table(
            spark,
            write_source_tables(
                tmp_path / name, price_bars=make_hourly_bars(range(1), hours)
            ),
            "price_bars",
        )

    target = bar_streams.DailyBars(Warehouse(spark))
    target.merge(make_batch("history", range(30)))
    late_df = make_batch("late", range(29, 32))
    upstream_files = {*late_df.inputFiles(), *target.log.read().inputFiles()}
    with patch.object(
        bar_streams, "counted_bars", wraps=bar_streams.counted_bars
    ) as counted_bars_spy:
        target.merge(late_df)
    assert upstream_files.isdisjoint(counted_bars_spy.call_args.args[0].inputFiles())
    assert_rows(
        target.days.read().select("trade_date", "bars"),
        [(date(2020, 1, 2), 24), (date(2020, 1, 3), 8)],
    )


@pytest.mark.parametrize(
    "later",
    [[*EDGE_CASE_BARS, make_bar("A", "2020-01-02 23:59", 5.0, "2029-01-01")], []],
)
def test_resumed_stream_handles_duplicates_null_keys_and_empty_file(
    spark, tmp_path, later
):
    for rows in (EDGE_CASE_BARS, later):
        source_dir = write_source_tables(tmp_path / "data", price_bars=rows)
        daily_df = bar_streams.stream_daily_bars(
            spark, source_dir, store_dir=str(tmp_path / "store")
        )
    ticker_rows = [("A", 5.0 if later else 1.0, 1), ("B", None, 1), ("C", 2.0, 1)]
    # A null ticker never matches a stored row, so each batch containing one inserts another daily row.
    null_ticker_rows = [(None, 3.0, 1)] * (2 if later else 1)
    assert_rows(
        daily_df.select("ticker", "close_price", "bars"), ticker_rows + null_ticker_rows
    )

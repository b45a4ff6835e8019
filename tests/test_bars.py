"""Known-answer tests for bar returns, resampling, drawdowns, pivots and heavy-asset detection."""

from datetime import date, datetime
from math import log

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rankfolio.operators import census, matrix, resample
from rankfolio.plans import prices
from rankfolio.sources.tables import read_table
from tests.support import (
    assert_rows,
    make_bar,
    create_df,
    write_source_tables,
    collect_rows,
)


def test_only_simple_returns_forward_fill_null_prices(either_spark, tmp_path):
    bars = [
        make_bar("A", "2020-01-01 10:00", 100.0),
        make_bar("A", "2020-01-02 10:00", None, loaded_at="2020-01-03"),
        make_bar("A", "2020-01-02 10:00", 105.0),
        make_bar("A", "2020-01-09 10:00", None),
        make_bar("A", "2020-01-09 11:00", 110.0),
        make_bar("A", "2020-03-01 10:00", 55.0),
    ]
    returns = prices.bar_returns(
        either_spark, write_source_tables(tmp_path, price_bars=bars)
    )
    expected = [(None, None), (0.0, None), (0.0, None), (0.1, None), (-0.5, log(0.5))]
    times = sorted({row[1] for row in bars})
    assert_rows(
        returns.drop("ticker", "adj_close"),
        [(time, *pair) for time, pair in zip(times, expected)],
    )


def test_drawdown_spans_latest_tied_peak_to_first_recovery(either_spark, tmp_path):
    closes = [10.0, 9.0, 10.0, 5.0, 0.0, 7.0, 5.0, 10.0, 12.0, 6.0]
    times = [
        datetime(2020, 1, 1 + step // 2, 10 + step % 2) for step in range(len(closes))
    ]
    bars = [
        make_bar("A", time.isoformat(), close) for time, close in zip(times, closes)
    ] + [make_bar("B", "2020-01-01", 1.0)]
    result = prices.ticker_drawdowns(
        either_spark, write_source_tables(tmp_path, price_bars=bars)
    )
    assert_rows(
        result,
        [("A", -0.5, times[2], times[3], times[7]), ("B", 0.0, None, None, None)],
    )


def test_semiannual_periods_are_anchored_at_first_month(spark):
    days = [
        (date(2020, 2, 10), 1.0),
        (date(2020, 3, 5), 2.0),
        (date(2020, 8, 31), 4.0),
        (date(2021, 3, 1), 8.0),
    ]
    df = create_df(
        spark,
        [("A", *day) for day in days],
        "ticker string, day date, log_return double",
    )
    semiannual_df = resample.resample_returns_anchored(df, 6, ["ticker"], "day").drop(
        "ticker"
    )
    period_ends = [
        date(2020, 2, 29),
        date(2020, 8, 31),
        date(2021, 2, 28),
        date(2021, 8, 31),
    ]
    assert_rows(semiannual_df, zip(period_ends, [1.0, 6.0, 0.0, 8.0]))


def test_period_price_returns_validates_return_types(spark, odd_dir):
    assert (
        prices.period_price_returns(spark, odd_dir, return_types=None).columns[-1]
        == "adj_close"
    )
    with pytest.raises(ValueError, match="return type"):
        prices.period_price_returns(spark, odd_dir, return_types="excess")


def test_ticker_history_is_case_insensitive_and_empty_for_unknown_ticker(
    spark, odd_dir
):
    assert collect_rows(
        prices.ticker_history(spark, odd_dir, ticker="a^b").select("ticker").distinct()
    ) == [("A^B",)]
    assert prices.ticker_history(spark, odd_dir, ticker="unknown").isEmpty()


@pytest.fixture
def three_bars(spark, tmp_path):
    bars = [
        make_bar("B.C", "2020-01-01", 1.0),
        make_bar("A", "2020-01-01", 2.0),
        make_bar("D", "2020-01-02", 3.0),
    ]
    return read_table(
        spark, write_source_tables(tmp_path, price_bars=bars), "price_bars"
    )


def test_wide_panel_has_one_column_per_ticker_for_any_list_size(
    spark, three_bars, tmp_path
):
    wide_df = prices.wide_panel(
        spark, str(tmp_path), column="adj_close", tickers=["D", "B.C", "NONE"]
    )
    assert wide_df.columns == ["bar_time", "D", "B.C", "NONE"]
    assert_rows(
        wide_df,
        [
            (datetime(2020, 1, 1), None, 1.0, None),
            (datetime(2020, 1, 2), 3.0, None, None),
        ],
    )
    very_wide_df = prices.wide_panel(
        spark, str(tmp_path), column="adj_close", tickers=[*map(str, range(2_000)), "D"]
    )
    assert_rows(very_wide_df, [(datetime(2020, 1, 2), *[None] * 2_000, 3.0)])


def test_wide_panel_splits_into_sheets_and_separates_intraday_tickers(
    spark, three_bars, tmp_path
):
    jan_1 = datetime(2020, 1, 1)
    jan_2 = datetime(2020, 1, 2)
    noon = datetime(2020, 1, 1, 12)
    source_dir = write_source_tables(
        tmp_path,
        price_bars=[
            make_bar("AA", "2020-01-01", 7.0),
            make_bar("AA", "2020-01-01 12:00", 8.0),
        ],
    )
    headers = [
        (None, 0, ["A", "B.C"], None),
        (None, 1, ["D"], None),
        (None, 3, ["AA"], None),
    ]
    rows = [
        (jan_1, 0, None, [2.0, 1.0]),
        (jan_2, 1, None, [3.0]),
        (jan_1, 3, None, [7.0]),
        (noon, 3, None, [8.0]),
    ]
    assert_rows(
        prices.wide_panel(spark, source_dir, column="adj_close", width=2),
        headers + rows,
    )


def test_both_pivots_reject_duplicate_keys(three_bars):
    duplicated_df = three_bars.union(three_bars.filter("ticker = 'D'"))
    for pivoted_df in (
        matrix.pivot_tickers(duplicated_df, "adj_close", ["D"]),
        matrix.pivot_ticker_sheets(duplicated_df, "adj_close"),
    ):
        with pytest.raises(PySparkException, match="one bar per ticker and time"):
            pivoted_df.collect()


@pytest.mark.parametrize("tickers", [None, ["D"]])
def test_wide_panel_rejects_restated_bar_only_in_strict_mode(
    spark, three_bars, tmp_path, tickers
):
    expected = collect_rows(
        prices.wide_panel(spark, str(tmp_path), tickers=tickers, strict=True)
    )
    source_dir = write_source_tables(
        tmp_path, price_bars=[make_bar("D", "2020-01-02", 4.0, loaded_at="2031-01-01")]
    )
    assert_rows(prices.wide_panel(spark, source_dir, tickers=tickers), expected)
    with pytest.raises(PySparkException, match="one bar per ticker and time"):
        prices.wide_panel(spark, source_dir, tickers=tickers, strict=True).collect()


@pytest.mark.parametrize("most_named", [2, 1])
def test_census_isolates_only_heavy_assets_regardless_of_count(
    splitting_spark, monkeypatch, most_named
):
    monkeypatch.setattr(census, "MAX_NAMED_HEAVY_ASSETS", most_named)
    asset = F.floor(F.col("id") / 3).alias("asset")
    df = splitting_spark.range(8).select(
        asset, F.expr("date_from_unix_date(int(id)) day")
    )
    stats = census.take_census(df, "asset", "day")
    assert (stats.assets, stats.first_day, stats.last_day) == (3, 0, 7)
    skew_split = stats.split(df)
    assert {row.asset for row in skew_split.heavy.collect()} == {0, 1}
    assert skew_split.rows().count() == 8

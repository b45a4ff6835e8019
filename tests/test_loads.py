"""Idempotency and recovery tests: rerunning or resuming a load must not lose or duplicate rows."""

from datetime import date, datetime
from pathlib import Path

import pytest

from rankfolio.plans import (
    audits,
    benchmarks,
    ingest,
    macro,
    panels_sql,
    prices,
    securities,
    trend,
    trend_sql,
)
from rankfolio.plans.panels import (
    PanelStore,
    merge_panel_delivery,
    read_security_tables,
)
from rankfolio.settings import SecurityBacktestConfig
from rankfolio.sources.tables import read_table
from rankfolio.sources.warehouse import Warehouse
from tests.odd_market import make_chart_body
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_bar,
    run_checks_concurrently,
    write_source_tables,
    collect_rows,
    stopping_at,
)


def test_price_load_is_idempotent(spark, odd_dir, tmp_path):
    store = ingest.PriceStore.open(Warehouse(spark, str(tmp_path)), odd_dir)
    assert not ingest.incremental_ingest(
        spark, odd_dir, store_dir=str(tmp_path)
    ).isEmpty()
    ledgers = collect_rows(store.ledgers())
    coverage = collect_rows(store.coverage())
    assert ingest.incremental_ingest(spark, odd_dir, store_dir=str(tmp_path)).isEmpty()
    assert_rows(store.ledgers(), ledgers)
    assert_rows(store.coverage(), coverage)


@pytest.fixture(scope="module")
def finished_store(spark, odd_dir):
    store = ingest.PriceStore.open(Warehouse(spark), odd_dir)
    ingest.load_landed_prices(spark, odd_dir, store)
    return store


def check_resumed_load(spark, odd_dir, store_path, finished_store, table):
    store = ingest.PriceStore.open(Warehouse(spark, str(store_path)), odd_dir)
    store.bars.append(
        finished_store.bars.read().filter("ticker = 'NEW' AND hour(bar_time) = 14")
    )
    with stopping_at(store_path, table):
        ingest.incremental_ingest(spark, odd_dir, store_dir=str(store_path))
    ingest.incremental_ingest(spark, odd_dir, store_dir=str(store_path))
    assert_rows(store.coverage(), collect_rows(finished_store.coverage()))
    assert_rows(store.ledgers(), collect_rows(finished_store.ledgers()))


@pytest.fixture(scope="module")
def resumed_loads(request, spark, odd_dir, tmp_path_factory, finished_store):
    root = tmp_path_factory.mktemp("loads")
    yield from run_checks_concurrently(
        request,
        lambda table: check_resumed_load(
            spark, odd_dir, root / table, finished_store, table
        ),
        "table",
    )


@pytest.mark.parametrize("table", ["price_bars", "loaded_tickers", "failed_tickers"])
def test_price_load_resumes_after_failure_at_any_table(resumed_loads, table):
    resumed_loads[table].result()


def test_load_into_source_dir_is_visible_to_downstream_jobs(
    spark, odd_tables, tmp_path, finished_store
):
    source_dir = write_source_tables(tmp_path, **odd_tables)
    for _ in range(2):
        ingest.incremental_ingest(spark, source_dir, store_dir=source_dir)
    columns = ("ticker", "stored_rows", "is_loaded")
    expected = collect_rows(finished_store.coverage().select(*columns))
    assert_rows(audits.bar_quality_audit(spark, source_dir).select(*columns), expected)
    assert_rows(
        ingest.PriceStore.open(Warehouse(spark, source_dir), source_dir)
        .coverage()
        .select(*columns),
        expected,
    )
    assert ingest.incremental_ingest(spark, source_dir).isEmpty()


def test_load_without_input_creates_empty_tables(spark, tmp_path):
    assert ingest.ingest_ledgers(
        spark, str(tmp_path / "nothing"), store_dir=str(tmp_path)
    ).isEmpty()
    assert {path.name for path in tmp_path.iterdir()} == {
        "price_bars",
        "loaded_tickers",
        "failed_tickers",
    }


def test_series_is_replaced_only_by_newer_valid_download(spark, tmp_path):
    def load_downloads(batch_name: str, *downloads):
        rows = [
            (file_id, series, label, datetime(2025, 1, file_id), body)
            for file_id, series, label, body in downloads
        ]
        source_dir = write_source_tables(tmp_path / batch_name, macro_files=rows)
        return macro.macro_series_load(
            spark, source_dir, store_dir=str(tmp_path / "store")
        )

    load_downloads(
        "first",
        (2, "A", "a", "DATE,A\n2024-01-01,1\n2024-02-01,2"),
        (3, "B", "b", "DATE,B\n2024-01-01,3"),
    )
    updates = [
        (4, "A", None, "DATE,A\n2024-02-01,9"),
        (1, "B", "stale", "DATE,B\n2024-01-01,0"),
        (5, "B", "x", "DATE,B"),
    ]
    with stopping_at(tmp_path / "store", "macro_series_names"):
        load_downloads("stopped", *updates)
    expected = [("A", date(2024, 2, 1), 9.0, None), ("B", date(2024, 1, 1), 3.0, "b")]
    assert_rows(load_downloads("second", *updates), expected)
    assert_rows(load_downloads("again", *updates), expected)


def test_rebuild_overwrites_previous_extract(spark, odd_dir, tmp_path):
    securities.delistings_extract(spark, odd_dir, store_dir=str(tmp_path))
    recent_df = securities.delistings_extract(
        spark, odd_dir, start=date(2025, 12, 1), store_dir=str(tmp_path)
    )
    assert_rows(
        Warehouse(spark, str(tmp_path)).table("delistings", recent_df.schema).read(),
        collect_rows(recent_df),
    )


def test_benchmark_load_overwrites_only_matching_name_and_date_range(spark, tmp_path):
    days = [date(2020, 1, day) for day in (1, 2, 3)]
    later_bar = make_bar("FUND", "2020-01-02 11:00", 1.0)
    bars = [
        make_bar("FUND", "2020-01-01 10:00", 10.0),
        make_bar("FUND", "2020-01-02 10:00", 15.0),
        later_bar,
    ]
    source_dir = write_source_tables(
        tmp_path / "data",
        market_index=[(day, 0.1, 0.2) for day in days],
        price_bars=bars,
    )
    store_dir = str(tmp_path / "store")
    benchmarks.benchmark_from_index(
        spark, source_dir, name="M", return_column="ewretd", store_dir=store_dir
    )
    for _ in range(2):
        benchmarks.benchmark_from_prices(
            spark, source_dir, ticker="FUND", store_dir=store_dir
        )
        benchmarks.benchmark_from_index(
            spark, source_dir, name="M", start=days[1], end=days[2], store_dir=store_dir
        )
    market_rows = [("M", days[0], 0.2), ("M", days[1], 0.1), ("M", days[2], 0.2)]
    fund_rows = [("FUND", days[0], None), ("FUND", days[1], 0.5)]
    assert_rows(
        benchmarks.BenchmarkStore(Warehouse(spark, store_dir))
        .read()
        .drop("log_return"),
        market_rows + fund_rows,
    )


def test_fund_benchmark_falls_back_to_close_price_and_fails_without_prices(
    spark, tmp_path
):
    rows = [
        make_bar("MKTFUND", "2020-01-01", 10.0),
        make_bar("MKTFUND", "2020-01-02", 12.0),
    ]
    source_dir = write_source_tables(tmp_path / "data", price_bars=rows)
    bars = read_table(spark, source_dir, "price_bars")
    store_dir = str(tmp_path / "store")
    bars.drop("adj_close").write.parquet(f"{tmp_path}/closes/price_bars.parquet")
    bars.drop("adj_close", "close_price").write.parquet(
        f"{tmp_path}/unpriced/price_bars.parquet"
    )
    with pytest.raises(ValueError, match="no bars"):
        benchmarks.benchmark_from_prices(
            spark, source_dir, ticker="mktfund", store_dir=store_dir
        )
    with pytest.raises(ValueError, match="close_price"):
        benchmarks.benchmark_from_prices(
            spark, f"{tmp_path}/unpriced", store_dir=store_dir
        )
    assert not Path(store_dir).exists()
    fallback_df = benchmarks.benchmark_from_prices(spark, f"{tmp_path}/closes")
    assert_rows(fallback_df.select("simple_return"), [(None,), (0.2,)])


ARRIVAL_ORDERS = {
    "in order": [
        "trade_date < '2020-07-16'",
        "year(trade_date) = 2020",
        "trade_date > '2020-12-31'",
    ],
    "middle last": [
        "year(trade_date) < 2016",
        "year(trade_date) > 2023",
        "year(trade_date) BETWEEN 2016 AND 2023",
    ],
    "scattered": [
        "trade_date > '2022-05-15' AND permno < 12",
        "day(trade_date) > 15",
        "day(trade_date) < 25",
    ],
    "across a halt": ["trade_date < '2021-03-01'", "trade_date >= '2021-03-01'"],
    "after decades": [
        "year(trade_date) < 2000 OR permno > 1",
        "year(trade_date) > 2000 AND permno = 1",
    ],
}


@pytest.fixture(scope="module")
def merged_panels(request, spark, odd_dir):
    def check_incremental_merge(order: str) -> None:
        daily, delistings = read_security_tables(spark, odd_dir)
        store = PanelStore(Warehouse(spark))
        for batch_filter in ARRIVAL_ORDERS[order]:
            merged_df = store.merge(daily.filter(batch_filter), delistings)
        assert_matches_sql(merged_df.drop("is_new"), panels_sql.MONTHLY_PANEL, odd_dir)
        assert_rows(
            store.merge(daily.filter(batch_filter), delistings), collect_rows(merged_df)
        )

    yield from run_checks_concurrently(request, check_incremental_merge, "order")


@pytest.mark.parametrize("order", ARRIVAL_ORDERS)
def test_incremental_panel_merge_matches_full_rebuild(merged_panels, order):
    merged_panels[order].result()


def test_merge_flags_only_inserted_months_as_new(spark, tmp_path):
    def merge_batch(batch_name: str, *days):
        source_dir = write_source_tables(
            tmp_path / batch_name,
            security_daily=[(1, day, 0.0, price, 1) for day, price in days],
        )
        write_source_tables(tmp_path / batch_name, security_delistings=[])
        return merge_panel_delivery(
            spark, source_dir, store_dir=str(tmp_path / "store")
        )

    merge_batch("first", (date(2020, 1, 10), 7.0))
    for batch_name in ("second", "second again"):
        merged_df = merge_batch(
            batch_name,
            (date(2020, 1, 10), 7.0),
            (date(2020, 1, 20), -8.0),
            (date(2020, 2, 3), None),
        )
        expected = [(date(2020, 1, 31), 8.0, False), (date(2020, 2, 29), 8.0, True)]
        assert_rows(merged_df.select("period_end", "price", "is_new"), expected)


def test_backtest_runs_from_stored_panel_without_daily_rows(spark, odd_dir, tmp_path):
    merge_panel_delivery(spark, odd_dir, store_dir=str(tmp_path))
    series = trend.trend_backtest(
        spark, str(tmp_path / "nothing"), panel_dir=str(tmp_path)
    )
    assert_matches_sql(series, trend_sql.TREND_BACKTEST, odd_dir)
    with pytest.raises(ValueError, match="starts on 1970"):
        trend.trend_backtest(
            spark,
            odd_dir,
            settings=SecurityBacktestConfig(start=date(2020, 1, 1)),
            panel_dir=str(tmp_path),
        )


def test_history_includes_stored_returns_when_requested(spark, tmp_path):
    source_dir = write_source_tables(
        tmp_path,
        price_bars=[make_bar("A", "1970-01-01", 5.0)],
        symbol_files=[("all.txt", "all", "txt", "A")],
        chart_payloads=[
            (1, "A", 0, datetime(2025, 1, 1), make_chart_body([0, 60], [10.0, 15.0]))
        ],
    )
    columns = ("row_no", "adj_close", "daily_return")
    expected = [(1, 5.0, None), (2, 15.0, 0.5)]
    assert ingest.stored_history(
        spark, source_dir, ticker="b", store_dir=source_dir
    ).isEmpty()
    assert_rows(
        ingest.stored_history(
            spark, source_dir, ticker="a", store_dir=source_dir
        ).select(*columns),
        expected,
    )
    assert_rows(
        prices.ticker_history(
            spark, source_dir, ticker="a", stored_returns=True
        ).select(*columns),
        expected,
    )
    assert (
        "daily_return"
        not in prices.ticker_history(spark, source_dir, ticker="a").columns
    )

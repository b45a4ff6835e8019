"""Check that small batches read and write only data for the affected keys, regardless of store size."""

from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rankfolio.functions.periods import MONTHLY
from rankfolio.operators.calendar import RegularCalendar
from rankfolio.operators.incremental import (
    MONTH_KEY,
    PANEL_SCHEMA,
    compute_panel_upserts,
)
from rankfolio.plans import benchmarks, ingest
from rankfolio.plans.macro import MacroStore
from rankfolio.plans.maintenance import compact_store
from rankfolio.settings import SecurityBacktestConfig
from rankfolio.sources.partitioning import (
    BUCKET_BYTES_SETTING,
    partition_by_period_year,
)
from rankfolio.sources.schemas import BAR_VALUE_COLUMNS, SOURCE_SCHEMAS
from rankfolio.sources.store import MAX_PUSHDOWN_KEYS, StoredTable, filter_by_keys
from rankfolio.sources.warehouse import Warehouse
from rankfolio.streaming.bar_streams import LatestReturns, PayloadBars
from rankfolio.streaming.security_streams import FirstDates, MonthlyTotals, TotalReturns
from tests.odd_market import make_chart_body
from tests.support import (
    assert_rows,
    make_bar,
    create_df,
    write_source_tables,
    collect_rows,
)


def measure_bytes_read(spark, action: Callable[[], object]) -> int:
    """Return the bytes read during `action` through Hadoop file systems, which Spark uses for all table reads."""

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    # Vectored reads bypass these counters.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    bytes_before = get_total_bytes_read()
    action()
    return get_total_bytes_read() - bytes_before


def count_rows_written(output_dir: Path | str, action: Callable[[], object]) -> int:
    existing_files = set(Path(output_dir).rglob("part-*.parquet"))
    action()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(output_dir).rglob("part-*.parquet")) - existing_files
    )


def make_source_df(spark, table_name: str, *rows: tuple):
    return create_df(spark, rows, SOURCE_SCHEMAS[table_name])


@pytest.fixture
def session(spark):
    return spark.newSession()


def write_market_data(spark, source_dir: Path, n_tickers: int) -> str:
    """Write 1,000 unclustered bars per ticker, plus payloads for two tickers missing from the loaded-ticker ledger."""
    ticker = F.concat(F.lit("T"), F.col("id") % n_tickers).alias("ticker")
    bar_time = F.expr(
        f"timestamp_ntz '2000-01-01' + make_dt_interval(int(id div {n_tickers}), 0, 0, rand(0) * 999)"
    )
    value_cols = [
        (F.col("id") if name == "volume" else F.lit(1.0)).alias(name)
        for name in BAR_VALUE_COLUMNS
    ]
    bars_df = spark.range(1_000 * n_tickers).select(
        ticker, bar_time.alias("bar_time"), *value_cols, bar_time.alias("loaded_at")
    )
    bars_df.write.parquet(f"{source_dir}/price_bars.parquet")
    spark.range(1, n_tickers).filter("id != 9").select(ticker).write.parquet(
        f"{source_dir}/loaded_tickers.parquet"
    )
    payloads = [
        (i, f"T{i}", 0, datetime(2025, 1, 1), make_chart_body([0, 60], [1.0, 2.0]))
        for i in (0, 9)
    ]
    return write_source_tables(
        source_dir,
        symbol_files=[("all.txt", "all", "txt", "T0\nT9")],
        chart_payloads=payloads,
    )


def test_ingest_into_compacted_store_reads_similar_bytes_at_10x_size(session, tmp_path):
    def load(source_dir: str, store_dir: str | None) -> None:
        assert (
            ingest.incremental_ingest(session, source_dir, store_dir=store_dir).count()
            == 4
        )

    small_dir = write_market_data(session, tmp_path / "small", 200)
    large_dir = write_market_data(session, tmp_path / "large", 2_000)
    uncompacted_bytes = measure_bytes_read(session, lambda: load(large_dir, None))
    for source_dir in (small_dir, large_dir):
        compact_store(session, source_dir, store_dir=source_dir)
    small_bytes, large_bytes = (
        measure_bytes_read(session, lambda: load(source_dir, source_dir))
        for source_dir in (small_dir, large_dir)
    )
    # Both loads read one Parquet page per ticker, or two if its bars span a page boundary.
    assert large_bytes < 2 * small_bytes and large_bytes < uncompacted_bytes / 5


@pytest.mark.parametrize("n_new", [1, 50])
def test_insert_into_large_ledger_avoids_full_scan(session, tmp_path, n_new):
    def make_tickers(*bounds: int):
        return session.range(*bounds).selectExpr("md5(string(id)) AS ticker")

    ledger = ingest.PriceStore.open(
        Warehouse(session, str(tmp_path)), str(tmp_path)
    ).loaded
    ledger.append(make_tickers(1_500_000))
    full_scan_bytes = measure_bytes_read(
        session, lambda: ledger.read().agg(F.sum(F.length("ticker"))).collect()
    )
    inserted = []
    insert_scan_bytes = measure_bytes_read(
        session,
        lambda: inserted.extend(
            collect_rows(ledger.insert_missing(make_tickers(-n_new, 1)))
        ),
    )
    assert_rows(make_tickers(-n_new, 0), inserted)
    assert insert_scan_bytes < full_scan_bytes / (20 if n_new == 1 else 4)


def test_rejected_payload_and_delisting_lookups_prune_partitions(session, tmp_path):
    session.conf.set(BUCKET_BYTES_SETTING, "20000")
    warehouse = Warehouse(session, str(tmp_path))
    rejected = PayloadBars(warehouse).rejected
    delistings = TotalReturns(warehouse).delistings
    rejected.append(
        session.range(30_000).selectExpr(
            "id AS payload_id", "'A' ticker", "'' status", "'' reason"
        )
    )
    value_exprs = "0D AS dlret", "0D AS dlretx", "0 AS dlstcd", "0D AS dlprc"
    delistings.append(
        session.range(9).selectExpr(
            "id permno", "make_date(2000 + id, 1, 1) delisting_date", *value_exprs
        )
    )
    for table in (rejected, delistings):
        existing_df = table.read().filter(F.col(table.key[0]) == 5)
        assert (
            len(table.partitions()) > 4
            and len(table.beside(existing_df).inputFiles()) == 1
        )
        assert (
            count_rows_written(table.path, lambda: table.insert_missing(existing_df))
            == 0
        )


def test_revising_one_series_writes_one_name_one_log_entry_and_one_bucket(
    session, tmp_path
):
    def make_download(download_id: int, series_number: int, day: int) -> tuple:
        lines = [
            f"2024-{month:02}-01,{download_id + month / 7}" for month in range(1, 11)
        ]
        return (
            download_id,
            f"S{series_number}",
            f"name {download_id}",
            datetime(2025, 1, day),
            "\n".join(["DATE,S", *lines]),
        )

    session.conf.set(BUCKET_BYTES_SETTING, "7000")
    store = MacroStore(Warehouse(session, str(tmp_path)))
    store.load(
        make_source_df(
            session, "macro_files", *[make_download(i, i, 1) for i in range(1_000)]
        )
    )
    rows_written = count_rows_written(
        tmp_path,
        lambda: store.load(
            make_source_df(session, "macro_files", make_download(5_000, 7, 2))
        ),
    )
    bucket_files = store.observations.beside(
        create_df(session, [("S7",)], "series_id string")
    ).inputFiles()
    assert rows_written == 2 + session.read.parquet(*bucket_files).count() < 10_000 / 5
    assert store.series().count() == 10_000
    assert_rows(
        store.series().filter("series_id = 'S7'").select("series_name"),
        [("name 5000",)] * 10,
    )


def test_latest_returns_are_written_only_for_changed_tickers(session, tmp_path):
    latest_returns = LatestReturns(Warehouse(session, str(tmp_path)))
    history = [
        make_bar(f"T{i}", day, 10.0)
        for i in range(500)
        for day in ("2020-01-02", "2020-01-03")
    ]
    latest_returns.merge(make_source_df(session, "price_bars", *history))
    incoming_bars = [
        make_bar("T1", "2020-01-04", 15.0),
        make_bar("NEW", "2020-01-04", 1.0),
        make_bar("T2", "2020-01-01", 1.0),
        *history[:99],
    ]
    assert (
        count_rows_written(
            tmp_path,
            lambda: latest_returns.merge(
                make_source_df(session, "price_bars", *incoming_bars)
            ),
        )
        == 2
    )
    assert (
        count_rows_written(
            tmp_path,
            lambda: latest_returns.merge(
                make_source_df(session, "price_bars", *incoming_bars)
            ),
        )
        == 0
    )
    assert_rows(
        latest_returns.table.read().groupBy("simple_return").count(),
        [(0.0, 499), (0.5, 1), (None, 1)],
    )


def test_daily_merge_rewrites_only_affected_month_and_changed_first_dates(
    session, tmp_path
):
    def make_daily_df(*dates: date, n_securities: int = 50):
        rows = [
            (permno, day, 0.0, 9.0, 1)
            for permno in range(n_securities)
            for day in dates
        ]
        return make_source_df(session, "security_daily", *rows)

    warehouse = Warehouse(session, str(tmp_path))
    monthly_totals = MonthlyTotals(
        warehouse,
        "months",
        make_source_df(session, "security_delistings"),
        SecurityBacktestConfig(),
    )
    first_dates = FirstDates(warehouse)
    for target in (monthly_totals, first_dates):
        target.merge(make_daily_df(*[date(2020, month, 1) for month in range(1, 13)]))
    assert (
        count_rows_written(
            tmp_path, lambda: monthly_totals.merge(make_daily_df(date(2020, 12, 2)))
        )
        == 50
    )
    assert (
        count_rows_written(
            tmp_path,
            lambda: first_dates.merge(
                make_daily_df(date(2020, 12, 2), n_securities=51)
            ),
        )
        == 1
    )
    assert (
        count_rows_written(
            tmp_path,
            lambda: first_dates.merge(make_daily_df(date(2019, 1, 1), n_securities=3)),
        )
        == 3
    )
    expected = [(date(2019, 1, 1), 3), (date(2020, 1, 1), 47), (date(2020, 12, 2), 1)]
    assert_rows(first_dates.table.read().groupBy("first_date").count(), expected)


@pytest.mark.parametrize("n_keys", [0, 3, MAX_PUSHDOWN_KEYS + 1])
def test_filter_by_keys_returns_each_match_once_below_and_above_pushdown_limit(
    session, n_keys
):
    keys_df = (
        session.range(2 * n_keys)
        .selectExpr("id div 2 AS id")
        .union(create_df(session, [(None,)], "id bigint"))
    )
    assert_rows(
        filter_by_keys(session.range(5_000), keys_df), [(key,) for key in range(n_keys)]
    )


def test_panel_upsert_reads_similar_bytes_with_one_or_ten_years_of_history(
    session, tmp_path
):
    n_listed = 5_000
    listing_date = date(2010, 1, 4)
    trade_date = date(2020, 1, 2)
    securities_df = session.range(n_listed + 1).selectExpr(
        "id AS permno", "0D AS log_return", "9D AS price"
    )
    daily_df = securities_df.withColumn("trade_date", F.lit(trade_date))
    (period,) = daily_df.select(MONTHLY.period_of("trade_date")).first()

    def measure_upsert_bytes_read(n_months: int) -> int:
        key_exprs = (
            f"id % {n_listed} AS permno",
            f"int({period} - 1 - id div {n_listed}) AS period",
        )
        value_cols = {
            name: F.rand(seed)
            for seed, name in enumerate(("log_return", "price", "last_price"))
        }
        metadata_cols = {
            "first_listed": F.lit(listing_date),
            "price_date": F.lit(listing_date),
            "day_mask": F.lit(1),
        }
        panel = StoredTable(
            session,
            f"{tmp_path}/{n_months}",
            PANEL_SCHEMA,
            MONTH_KEY,
            partition_by_period_year("period"),
        )
        panel.append(
            session.range(n_listed * n_months)
            .selectExpr(*key_exprs)
            .withColumns(value_cols | metadata_cols)
        )

        def check_upserts() -> None:
            batch_calendar = RegularCalendar(session, MONTHLY, period, period)
            upserts_df = compute_panel_upserts(
                panel.read(), daily_df, batch_calendar, period - 1, fill_limit=2
            )
            expected = [(period, listing_date, n_listed), (period, trade_date, 1)]
            assert_rows(upserts_df.groupBy("period", "first_listed").count(), expected)

        return measure_bytes_read(session, check_upserts)

    assert measure_upsert_bytes_read(120) < 1.25 * measure_upsert_bytes_read(12)


@pytest.mark.parametrize(
    "first, end, left", [(2, 3, [1, 3]), (1, 9, []), (8, 9, [1, 2, 3])]
)
def test_empty_reload_clears_date_range_without_rewriting_other_benchmarks(
    session, tmp_path, first, end, left
):
    def open_store() -> benchmarks.BenchmarkStore:
        return benchmarks.BenchmarkStore(Warehouse(session, str(tmp_path)))

    index_df = make_source_df(
        session, "market_index", *[(date(2020, 1, day), 0.1, 0.2) for day in (1, 2, 3)]
    )
    for name in ("M", "m", "A/B=*"):
        open_store().load_index(index_df, name)
    original_files = sorted(open_store().read(["m", "A/B=*"]).inputFiles())
    empty_reload_args = (
        make_source_df(session, "market_index"),
        "M",
        "vwretd",
        date(2020, 1, first),
        date(2020, 1, end),
    )
    assert count_rows_written(
        tmp_path, lambda: open_store().load_index(*empty_reload_args)
    ) == len(left)
    assert_rows(
        open_store().read("M").select(F.day("trade_date")), [(day,) for day in left]
    )
    assert (
        len(original_files) == 2
        and sorted(open_store().read(["m", "A/B=*"]).inputFiles()) == original_files
    )
    assert open_store().read().count() == 6 + len(left)


def test_compaction_preserves_rows_and_subsequent_load_results(
    session, odd_dir, tmp_path
):
    uncompacted, compacted = (
        ingest.PriceStore.open(Warehouse(session, f"{tmp_path}/{name}"), odd_dir)
        for name in "ab"
    )
    compact_store(session, odd_dir, store_dir=f"{tmp_path}/b", buckets=3)
    assert [
        table.layout().buckets
        for table in (compacted.bars, compacted.loaded, compacted.failed)
    ] == [3, 3, 3]
    for store in (uncompacted, compacted):
        ingest.load_landed_prices(session, odd_dir, store)
    assert_rows(compacted.coverage(), collect_rows(uncompacted.coverage()))
    assert_rows(compacted.ledgers(), collect_rows(uncompacted.ledgers()))
    with pytest.raises(ValueError, match="unknown table 'bars'"):
        compact_store(session, odd_dir, tables="bars")

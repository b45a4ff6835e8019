"""Tests that streaming output is independent of arrival order, micro-batch size and restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from rankfolio.plans.ingest import PriceStore, incremental_ingest
from rankfolio.sources import filesystem
from rankfolio.sources.schemas import STORED_BAR_SCHEMA
from rankfolio.sources.scratch import get_scratch_root
from rankfolio.sources.warehouse import Warehouse
from rankfolio.streaming import (
    bar_streams,
    bar_streams_sql,
    macro_streams,
    macro_streams_sql,
    security_streams,
    security_streams_sql,
)
from rankfolio.streaming.runner import Pacing
from tests.odd_market import make_chart_body
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_bar,
    run_checks_concurrently,
    create_df,
    write_source_tables,
    stopping_at,
)

BARS = "price_bars"
DAILY = "security_daily"
DELISTINGS = "security_delistings"

# Maps each job to its reference SQL, its streaming source tables, and the last table it writes in a micro-batch.
STREAMS = {
    bar_streams.stream_daily_bars: (bar_streams_sql.DAILY_BARS, [BARS], "daily_bars"),
    bar_streams.stream_latest_returns: (
        bar_streams_sql.LATEST_RETURNS,
        [BARS],
        "latest_returns",
    ),
    bar_streams.stream_payload_ingest: (
        bar_streams_sql.PAYLOAD_BARS,
        ["chart_payloads"],
        "rejected_payloads",
    ),
    macro_streams.stream_macro_refresh: (
        macro_streams_sql.REFRESHED_SERIES,
        ["macro_files"],
        "macro_series_names",
    ),
    security_streams.stream_delisting_merge: (
        security_streams_sql.TOTAL_RETURNS,
        [DAILY, DELISTINGS],
        "daily_total_returns",
    ),
    security_streams.stream_monthly_returns: (
        security_streams_sql.MONTHLY_RETURNS,
        [DAILY],
        "monthly_returns",
    ),
    security_streams.stream_trend_ranks: (
        security_streams_sql.CURRENT_TREND_BANDS,
        [DAILY],
        "current_trend_bands",
    ),
}


def check_stream(spark, tmp_path, odd_tables, job):
    sql, source_tables, last_output_table = STREAMS[job]
    data_dir = tmp_path / "data"
    store_dir = str(tmp_path / "store")
    shuffled_tables = {
        name: random.Random(7).sample(odd_tables[name], len(odd_tables[name]))
        for name in source_tables
    }
    batches = [
        {name: rows[offset::3] for name, rows in shuffled_tables.items()}
        for offset in range(3)
    ]
    if DELISTINGS not in source_tables:
        write_source_tables(data_dir, security_delistings=odd_tables[DELISTINGS])

    source_dir = write_source_tables(data_dir, **batches[0])
    assert_matches_sql(job(spark, source_dir, store_dir=store_dir), sql, source_dir)
    for batch in batches[1:]:
        write_source_tables(data_dir, **batch)
    with stopping_at(store_dir, last_output_table):
        job(spark, source_dir, store_dir=store_dir, pacing=Pacing(files_per_batch=1))
    result_df = job(
        spark, source_dir, store_dir=store_dir, pacing=Pacing(files_per_batch=1)
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, sql, source_dir)


@pytest.fixture(scope="module")
def stream_checks(request, spark, tmp_path_factory, odd_tables):
    root = tmp_path_factory.mktemp("streams")
    yield from run_checks_concurrently(
        request, lambda job: check_stream(spark, root / job.__name__, odd_tables, job)
    )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_handles_out_of_order_data_small_batches_and_restart(stream_checks, job):
    stream_checks[job].result()


def test_late_delisting_updates_stored_daily_return(spark, tmp_path, odd_tables):
    data_dir = tmp_path / "data"
    store_dir = str(tmp_path / "store")
    source_dir = write_source_tables(
        data_dir, security_daily=odd_tables[DAILY], security_delistings=[]
    )
    uncorrected_df = security_streams.stream_delisting_merge(
        spark, source_dir, store_dir=store_dir
    )
    assert uncorrected_df.filter("dlret IS NOT NULL").isEmpty()
    write_source_tables(data_dir, security_delistings=odd_tables[DELISTINGS])
    corrected_df = security_streams.stream_delisting_merge(
        spark, source_dir, store_dir=store_dir
    )
    assert_matches_sql(corrected_df, security_streams_sql.TOTAL_RETURNS, source_dir)


def test_published_bands_fall_back_to_last_month_with_eligible_securities(
    spark, tmp_path, odd_tables
):
    rows_through_halt_year = [row for row in odd_tables[DAILY] if row[1].year <= 2021]
    source_dir = write_source_tables(
        tmp_path,
        security_daily=rows_through_halt_year,
        security_delistings=odd_tables[DELISTINGS],
    )
    published_df = security_streams.stream_trend_ranks(spark, source_dir)
    assert published_df.first().period_end.isoformat() == "2021-03-31"
    assert_matches_sql(
        published_df, security_streams_sql.CURRENT_TREND_BANDS, source_dir
    )


def test_invalid_payload_is_quarantined_once(spark, tmp_path, odd_tables):
    data_dir = tmp_path / "data"
    store_dir = str(tmp_path / "store")
    payloads = [row for row in odd_tables["chart_payloads"] if row[1] == "HOLE"]
    for _ in range(2):
        bar_streams.stream_payload_ingest(
            spark,
            write_source_tables(data_dir, chart_payloads=payloads),
            store_dir=store_dir,
        )
    rejected_df = bar_streams.PayloadBars(Warehouse(spark, store_dir)).rejected.read()
    expected = [("provider_error", "Slow down"), ("malformed", "Malformed payload")]
    assert_rows(rejected_df.select("status", "reason"), expected)


def test_running_stream_processes_new_files(spark, tmp_path):
    session = spark.newSession()
    store_dir = str(tmp_path / "store")
    table = bar_streams.LatestReturns(Warehouse(session, store_dir)).table
    source_dir = write_source_tables(
        tmp_path / "data", price_bars=[make_bar("A", "2020-01-01", 10.0)]
    )
    staging_dir = write_source_tables(
        tmp_path / "late", price_bars=[make_bar("A", "2020-01-02", 15.0)]
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        trigger = Pacing(interval="1 second")
        future = pool.submit(
            bar_streams.stream_latest_returns,
            session,
            source_dir,
            store_dir=store_dir,
            pacing=trigger,
        )
        while not future.done() and not session.streams.active:
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            Path(staging_dir, "price_bars.parquet/part-0.parquet").rename(
                Path(source_dir, "price_bars.parquet/late.parquet")
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(table.read().select("ticker", "simple_return"), [("A", 0.5)])


def test_resumed_streams_read_newly_ingested_bars_and_leave_no_scratch_files(
    spark, tmp_path
):
    source_dir = str(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    write_source_tables(
        tmp_path / "data",
        price_bars=[make_bar("OLD", "2020-01-01", 5.0)],
        symbol_files=[("all.txt", "all", "txt", "NEW")],
        chart_payloads=[
            (1, "NEW", 0, datetime(2025, 1, 1), make_chart_body([0, 60], [10.0, 15.0]))
        ],
    )
    jobs = bar_streams.stream_daily_bars, bar_streams.stream_latest_returns
    for job in jobs:
        assert_rows(
            job(spark, source_dir, store_dir=store_dir).select("ticker"), [("OLD",)]
        )
    incremental_ingest(spark, source_dir, store_dir=source_dir)

    scratch_dir = Path(get_scratch_root(spark))
    paths_before = set(scratch_dir.iterdir())
    for job in jobs:
        resumed_df = job(spark, source_dir, store_dir=store_dir)
        assert_rows(
            resumed_df.select("ticker", "adj_close"), [("OLD", 5.0), ("NEW", 15.0)]
        )
    assert set(scratch_dir.iterdir()) == paths_before


class BarLoadHarness:
    """Test harness with an appendable bar table and a stream that records the ticker of each bar it processes."""

    def __init__(self, spark, root: Path) -> None:
        self.spark, self.root = spark, root
        self.folder = write_source_tables(
            root / "data", price_bars=[make_bar("OLD", "2020-01-01", 5.0)]
        )
        self.bars = PriceStore.open(Warehouse(spark, self.folder), self.folder).bars

    def rows(self, *tickers: str):
        bar_rows = [
            (*make_bar(ticker, "2020-01-02", 1.0), None, None) for ticker in tickers
        ]
        return create_df(self.spark, bar_rows, STORED_BAR_SCHEMA)

    def newly_streamed(self) -> list[str]:
        streamed_rows = []
        warehouse = Warehouse(self.spark, str(self.root / "store"))
        Pacing().run_on_bars(
            warehouse,
            "tickers",
            self.folder,
            lambda batch_df: streamed_rows.extend(batch_df.collect()),
        )
        return sorted(row.ticker for row in streamed_rows)


def test_stream_reads_only_committed_appends_and_ignores_compaction(spark, tmp_path):
    harness = BarLoadHarness(spark, tmp_path)
    no_marker_writer = harness.rows("LOST").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{harness.bars.path}/_version=1/_change=append")
    assert harness.newly_streamed() == ["OLD"]
    harness.bars.append(harness.rows("A", "B"))
    assert harness.newly_streamed() == ["A", "B"]

    harness.bars.append(harness.rows("C"))
    harness.bars.compact(buckets=3)
    harness.bars.append(harness.rows("D"))
    assert harness.newly_streamed() == ["C", "D"]


def test_append_that_failed_to_publish_is_streamed_after_retry(spark, tmp_path):
    harness = BarLoadHarness(spark, tmp_path)
    with patch.object(filesystem, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        harness.bars.append(harness.rows("A"))
    harness.bars.insert_missing(harness.rows("A"))
    assert harness.newly_streamed() == ["A", "OLD"]


def test_lagging_stream_loses_no_bars_after_retention_cleanup(spark, tmp_path):
    harness = BarLoadHarness(spark, tmp_path)
    harness.bars.append(harness.rows("A"))
    harness.bars.compact()
    for path in harness.bars.superseded_paths():
        shutil.rmtree(path.removeprefix("file:"))
    assert set(harness.newly_streamed()) == {"A", "OLD"}

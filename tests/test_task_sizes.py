"""However few shuffle partitions a session has, no task gets more than a bounded number of rows from a shuffle."""

import json
import random
from collections import Counter
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from multiprocessing import get_context
from pathlib import Path

import pytest

from rankfolio.operators.census import MAX_GROUP_ROWS_SETTING
from rankfolio.operators.securities import (
    RATIO_COLUMNS,
    deduplicate_ratios,
    extract_ratios,
)
from rankfolio.operators.tasks import TASK_ROWS_SETTING
from rankfolio.operators.universe import filter_assets
from rankfolio.plans import (
    audits,
    band_studies,
    bar_strategies,
    long_short,
    panels,
    prices,
    securities,
    sweeps,
    trend,
)
from rankfolio.session import build_session
from rankfolio.sources.followed import FollowedTable
from rankfolio.sources.partitioning import partition_by_period_year
from rankfolio.sources.schemas import SOURCE_SCHEMAS
from rankfolio.sources.store import StoredTable
from rankfolio.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    make_bar,
    run_checks_concurrently,
    create_df,
    write_source_tables,
    collect_rows,
)

TASK_ROWS = 2_000
ASSETS = range(1, 121)
# The early first day makes every security old enough for the screens.
DAYS = [
    date(2001, 1, 2),
    *(date(2019, 1, 1) + timedelta(days=2 * number) for number in range(399)),
]


def overlapping_deliveries(spark, data_dir):
    daily, delistings = panels.read_security_tables(spark, data_dir)
    store = panels.PanelStore(Warehouse(spark))
    store.merge(daily.filter("trade_date < '2020-07-16'"), delistings)
    return store.merge(daily.filter("trade_date >= '2020-06-10'"), delistings)


def daily_ratios(spark, data_dir):
    daily, _ = panels.read_security_tables(spark, data_dir)
    figures = [f"prc AS {name}" for name in RATIO_COLUMNS.values()]
    return extract_ratios(
        daily.selectExpr("permno", "trade_date AS public_date", *figures),
        daily.filter("permno < 99"),
    )


JOBS = [
    sweeps.rebalance_frequency_sweep,
    audits.source_reconciliation,
    bar_strategies.daily_reversal_backtest,
    sweeps.trend_start_dates,
    audits.bar_quality_audit,
    panels.extreme_return_bounds,
    trend.weekly_trend_backtest,
    panels.security_risk_summary,
    panels.trend_signals,
    sweeps.survivorship_bias,
    prices.resampled_bars,
    prices.dedupe_keep_first,
    band_studies.daily_band_valuation,
    audits.name_history_audit,
    panels.panel_scan,
    overlapping_deliveries,
    prices.period_price_returns,
    long_short.universe_benchmark_study,
    securities.rows_per_asset,
    securities.security_returns_build,
    daily_ratios,
]


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory) -> str:
    """A market made up for the test: 48,000 days, a ticker with 20,000 bars, and a bar that is stored 2,000 times."""
    draw = random.Random(0)
    quotes = [
        (asset, day, draw.gauss(0, 0.02), draw.uniform(10, 20))
        for asset in ASSETS
        for day in DAYS
    ]
    times = [datetime(2020, 1, 1) + timedelta(hours=number) for number in range(20_000)]
    bars = [make_bar(f"T{asset}", str(day), price) for asset, day, _, price in quotes]
    bars += [make_bar("HOURLY", str(time), draw.uniform(10, 20)) for time in times]
    folder = tmp_path_factory.mktemp("market")
    write_source_tables(
        folder,
        price_bars=[
            make_bar("HOURLY", str(time), 7.0, "2029-01-01")
            for time in times[:50] + times[:1] * 2_000
        ],
    )
    return write_source_tables(
        folder,
        price_bars=bars,
        loaded_tickers=[(f"T{asset}",) for asset in ASSETS],
        security_daily=[(*quote, 1) for quote in quotes + quotes[:1] * 2_000],
        security_names=[
            (asset, f"T{asset}", f"Firm {asset}", DAYS[0], DAYS[-1]) for asset in ASSETS
        ],
        security_delistings=[(1, DAYS[-1], -0.5, -0.5, 500, 5.0)],
        firm_ratios=[(asset, DAYS[0], 1.0, 1.0, 1.0, 1.0, 1.0) for asset in ASSETS],
        market_index=[(day, draw.gauss(0, 0.01), draw.gauss(0, 0.01)) for day in DAYS],
    )


def run_in_small_tasks(jobs: list, data_dir: str, folder: Path) -> None:
    """Run jobs in a new session that has one shuffle partition. Its event log and their results go to a folder."""
    settings = {
        TASK_ROWS_SETTING: str(TASK_ROWS),
        MAX_GROUP_ROWS_SETTING: "1000",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.driver.memory": "3g",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "1",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[4]", settings) as spark, ThreadPoolExecutor(
        max_workers=4
    ) as pool:

        def run(job) -> None:
            spark.sparkContext.setLocalProperty("job", job.__name__)
            job(spark, data_dir).write.parquet(str(folder / job.__name__))

        list(pool.map(run, jobs))


def get_max_task_shuffle_rows(event_log: Path) -> Counter:
    """Per job, the most rows that any task read from shuffles."""
    job_of_stage, most_rows = {}, Counter()
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            job_of_stage.update(
                dict.fromkeys(event["Stage IDs"], event["Properties"].get("job"))
            )
        elif "Task Metrics" in event:
            job = job_of_stage[event["Stage ID"]]
            most_rows[job] = max(
                most_rows[job],
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"],
            )
    return most_rows


@pytest.fixture(scope="module")
def small_tasks(request, tmp_path_factory, market_dir) -> tuple[Path, Counter]:
    """The selected jobs' folder and fullest tasks. A running session cannot start an event log, hence the process."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    folder = tmp_path_factory.mktemp("small_tasks")
    with ProcessPoolExecutor(max_workers=1, mp_context=get_context("spawn")) as process:
        process.submit(run_in_small_tasks, jobs, market_dir, folder).result()
    return folder, get_max_task_shuffle_rows(next(folder.glob("local-*")))


@pytest.fixture(scope="module")
def usual_rows(request, spark, market_dir):
    yield from run_checks_concurrently(
        request, lambda job: collect_rows(job(spark, market_dir))
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_job_keeps_its_tasks_small_and_its_result(
    spark, usual_rows, small_tasks, job
):
    folder, most_rows = small_tasks
    # A ranking takes four times the usual rows, and hashing is not quite even.
    assert 0 < most_rows[job.__name__] <= 6 * TASK_ROWS
    expected = usual_rows[job].result()
    assert expected
    assert_rows(spark.read.parquet(str(folder / job.__name__)), expected)


def test_first_versions_in_small_tasks_count_all_copies_and_keep_a_null_ticker(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "2")
    session.conf.set(MAX_GROUP_ROWS_SETTING, "2")
    first = make_bar("A", "2020-01-01", None, "2029-01-01")
    restated = make_bar("A", "2020-01-01", 2.0)
    other = make_bar("B", "2020-01-01", 3.0)
    unnamed = make_bar(None, "2020-01-01", 4.0)
    write_source_tables(tmp_path, price_bars=[restated, restated, other, unnamed])
    data_dir = write_source_tables(
        tmp_path, price_bars=[restated, first, first, unnamed]
    )
    assert_rows(
        prices.dedupe_keep_first(session, data_dir),
        [(*first, 5), (*other, 1), (*unnamed, 2)],
    )


@pytest.mark.parametrize("kind", [StoredTable, FollowedTable])
def test_an_upsert_in_several_tasks_splits_a_partition_and_leaves_the_others(
    spark, tmp_path, kind
):
    schema = "permno bigint, period int, price double"
    table = kind(
        spark,
        str(tmp_path / "table"),
        schema,
        ["permno", "period"],
        partition_by_period_year("period"),
    )
    first = [(asset, period, 1.0) for asset in ASSETS for period in (0, 12)]
    revised = [(1, 12, 2.0), (999, 13, 3.0)]
    table.upsert(create_df(spark, first, schema), tasks=4)
    assert table.count_beside(create_df(spark, revised, schema)) == len(ASSETS)
    table.upsert(create_df(spark, revised, schema), tasks=4)
    assert_rows(table.read(), [*(row for row in first if row[:2] != (1, 12)), *revised])
    assert (
        len([path for path in table.read().inputFiles() if "/_version=2/" in path]) == 4
    )


def test_a_universe_in_small_tasks_keeps_each_row_of_its_members_once(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "2")
    session.conf.set(MAX_GROUP_ROWS_SETTING, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    kept = [*[(0.1, 1)] * 5, (0.2, 2), (0.3, 2)]
    others = [*[(0.4, 3)] * 5, (0.5, 4), (0.6, None)]
    members = create_df(
        session, [(1,), (1,), (2,), (2,), (5,), (None,)], "permno bigint"
    )
    assert_rows(
        filter_assets(
            create_df(session, kept + others, "ret double, permno bigint"),
            "permno",
            members,
        ),
        kept,
    )


def test_ratios_in_small_tasks_lose_their_copies_and_keep_null_keys(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "2")
    keys = [(1, DAYS[0]), (1, DAYS[1]), (1, None), (2, DAYS[0]), (None, DAYS[0])]
    ratios = [
        (*key, float(number), None, 1.0, 2.0, 3.0) for number, key in enumerate(keys)
    ]
    stored = create_df(session, ratios * 3, SOURCE_SCHEMAS["firm_ratios"])
    assert_rows(deduplicate_ratios(stored.union(stored)), ratios)


def test_a_build_in_small_tasks_stores_the_loaded_ratios_once_in_several_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "200")
    ratios = [
        (asset, day, float(asset), 1.0, 2.0, 3.0, None)
        for asset in ASSETS
        for day in DAYS[:5]
    ]
    daily = [(asset, DAYS[0], 0.1, 10.0, 1) for asset in ASSETS[1:]]
    data_dir = write_source_tables(
        tmp_path,
        security_daily=daily,
        security_names=[],
        security_delistings=[],
        firm_ratios=ratios * 2,
    )
    securities.security_returns_build(
        session, data_dir, store_dir=str(tmp_path / "store")
    )
    schema = ", ".join(
        [
            "permno bigint",
            "public_date date",
            *[f"{name} double" for name in RATIO_COLUMNS],
        ]
    )
    stored = Warehouse(session, str(tmp_path / "store")).table("ratios", schema).read()
    assert_rows(stored, [row for row in ratios if row[0] != ASSETS[0]])
    assert len(stored.inputFiles()) > 1

"""Check physical plans for properties that jobs need to scale to large datasets."""

import pytest

from rankfolio.plans import audits, bar_strategies, ingest, panels, prices


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_panel_shuffles_daily_rows_once_and_pushes_down_filters(
    spark, data_dir, plan_of
):
    plan = plan_of(panels.trend_signals(spark, data_dir))
    shuffles = [
        line
        for line in plan.splitlines()
        if "Exchange" in line and "dlstdt" not in line
    ]
    assert len(shuffles) == 1 and "Join" not in plan
    assert "GreaterThanOrEqual(trade_date,1970-01-02)" in plan and "In(hexcd" in plan


def test_bar_returns_shuffles_once_and_prunes_columns(spark, data_dir, plan_of):
    plan = plan_of(prices.bar_returns(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert (
        "struct<ticker:string,bar_time:timestamp_ntz,adj_close:double,loaded_at:timestamp_ntz>"
        in plan
    )


def test_payload_is_parsed_once(spark, data_dir, plan_of):
    assert plan_of(ingest.chart_payload_bars(spark, data_dir)).count("from_json") == 1


def test_large_cross_section_is_not_ranked_in_one_task(
    splitting_spark, odd_dir, plan_of
):
    assert "row_number" not in plan_of(
        bar_strategies.reversal_weights(splitting_spark, odd_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        bar_strategies.zero_filled_panel,
        panels.eligible_universe,
        audits.delisting_audit,
        audits.source_reconciliation,
    ],
    ids=lambda job: job.__name__,
)
def test_grids_and_interval_joins_avoid_cross_joins_and_single_partitions(
    splitting_spark, odd_dir, plan_of, job
):
    plan = plan_of(job(splitting_spark, odd_dir))
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "SinglePartition", "Python")
        if node in plan
    ]

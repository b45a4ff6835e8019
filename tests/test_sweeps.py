"""Tests that sweep runs share one shuffle and ranking while producing the same holdings as independent runs."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from rankfolio.operators.census import MAX_GROUP_ROWS_SETTING
from rankfolio.operators.formation import Formation, Sweep, materialize_panel
from rankfolio.operators.tasks import TASK_ROWS_SETTING
from rankfolio.plans.sweeps import parameter_sweep
from tests.support import assert_rows, create_df

SWEEP = Sweep(["fast", "slow"], ["loose", "strict", "never"])
SCHEMA = "permno bigint, period int, log_return double, fast double, slow double, price double"
PLAN_SETTINGS = {
    "few_rows": {},
    "by_period": {TASK_ROWS_SETTING: "20"},
    "by_signal": {TASK_ROWS_SETTING: "5"},
    "in_blocks": {MAX_GROUP_ROWS_SETTING: "3"},
}


def make_session(spark, settings: dict[str, str]):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_edge_case_panel(cheap_period: int) -> list[tuple]:
    """Generate synthetic panel rows with ties, nulls and a null ID. Prices in ``cheap_period`` are null or below 5."""
    rng = random.Random(3)
    rows = []
    for permno, period in product([None, *range(1, 12)], range(1, 6)):
        fast, slow = (rng.choice([None, -0.1, 0.0, 0.1, 0.2]) for _ in range(2))
        price = rng.choice([None, 0.5, 2.0, 2.0] + [9.0] * 4 * (period != cheap_period))
        rows.append(
            (permno, period, rng.choice([None, rng.random()]), fast, slow, price)
        )
    return rows


def reference_sweep_holdings(rows: list[tuple], skips_a_date: bool) -> list[tuple]:
    """Compute expected holdings per run. If a date is skipped, returns are joined by ID, so null IDs get no return."""
    returns = {row[:2]: row[2] for row in rows if row[0] or not skips_a_date}
    holdings = []
    for run, (signal_index, min_price) in enumerate(product((3, 4), (1, 5, 99))):
        eligible_rows = [
            row
            for row in rows
            if row[signal_index] is not None and (row[5] or 0) >= min_price
        ]
        eligible_rows.sort(key=lambda row: (row[signal_index], row[0] or 0))
        periods = sorted({row[1] for row in eligible_rows})
        for formation_period, holding_period in zip(periods, periods[1:]):
            ranked_ids = [row[0] for row in eligible_rows if row[1] == formation_period]
            for rank, permno in enumerate(ranked_ids):
                holdings.append(
                    (
                        run,
                        formation_period,
                        holding_period,
                        rank,
                        len(ranked_ids),
                        permno,
                        returns.get((permno, holding_period)),
                    )
                )
    return holdings


@pytest.mark.parametrize(
    ("plan", "skips_a_date"), [*product(PLAN_SETTINGS, [False]), ("few_rows", True)]
)
def test_runs_have_independent_ranks_and_dates_with_ties_and_nulls(
    spark, plan, skips_a_date
):
    rows = make_edge_case_panel(cheap_period=3 if skips_a_date else 5)
    price = F.col("price")
    panel_df = create_df(make_session(spark, PLAN_SETTINGS[plan]), rows, SCHEMA)
    screened_df = panel_df.withColumns(
        {"loose": price >= 1, "strict": price >= 5, "never": price >= 99}
    )
    flagged_df = screened_df.withColumns(
        {"is_clipped": F.lit(False), "is_total_loss": F.lit(False)}
    )
    holdings_df = Formation(
        materialize_panel(flagged_df, [*SWEEP.signals, *SWEEP.screens]), ["run"], SWEEP
    ).held()
    columns = (
        "run",
        "formed",
        "period",
        "rank_pos",
        "group_size",
        "permno",
        "log_return",
    )
    assert_rows(
        holdings_df.select(*columns), reference_sweep_holdings(rows, skips_a_date)
    )


@pytest.mark.parametrize(
    "settings", [{}, {TASK_ROWS_SETTING: "2000"}], ids=["few_rows", "by_period"]
)
def test_panel_is_shuffled_before_exploding_into_runs(
    spark, data_dir, capsys, settings
):
    parameter_sweep(make_session(spark, settings), data_dir).explain()
    band_returns_input_plan = capsys.readouterr().out.rpartition("partial_avg")[2]
    assert band_returns_input_plan.count("Exchange") == 1
    assert "Generate" not in band_returns_input_plan.partition("Exchange")[2]

"""Known-answer and property tests for signals, bands, holdings and performance metrics."""

from collections import Counter
from dataclasses import replace
from datetime import date
from math import log

import pytest
from pyspark.sql import functions as F

from rankfolio.operators import performance, portfolio, signals
from rankfolio.operators.formation import Formation
from rankfolio.operators.panel import build_panel
from rankfolio.operators.security_backtest import (
    compute_band_returns,
    build_performance_series,
)
from rankfolio.plans import (
    bar_strategies,
    bar_strategies_sql,
    long_short,
    long_short_sql,
    panels_sql,
    trend,
    trend_sql,
)
from rankfolio.settings import (
    DECILES,
    LOSERS_FIRST,
    WINNERS_FIRST,
    Band,
    LongShort,
    Screens,
    SecurityBacktestConfig,
    TrendSignal,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    write_source_tables,
    collect_rows,
    run_sql,
)

WHOLE_MARKET_CONFIG = SecurityBacktestConfig(bands=[(0, 100)])


def rank(spark, signal_values, ranking):
    candidates_df = create_df(
        spark,
        [(1, *row) for row in enumerate(signal_values)],
        "period int, asset int, signal double",
    )
    return portfolio.rank_assets(
        candidates_df, "asset", ranking, most_assets=len(signal_values)
    )


def make_formation(spark, rows):
    panel_df = create_df(
        spark, rows, "permno bigint, period int, signal double, log_return double"
    )
    return Formation.of(
        panel_df.withColumns(
            {"is_clipped": F.lit(False), "is_total_loss": F.lit(False)}
        )
    )


def series(spark, returns):
    rows = [("s", *row) for row in enumerate(returns)]
    return create_df(
        spark, rows, "strategy string, period int, portfolio_simple_return double"
    )


def test_trend_requires_full_lookback_window(spark):
    rows = [(1, t, t / 100) for t in [*range(1, 15), 16]]
    panel_df = create_df(spark, rows, "asset int, period int, log_return double")
    trends_df = signals.with_trends(
        panel_df,
        ["asset"],
        {"lagged": TrendSignal(lag=1), "unlagged": TrendSignal(lag=0)},
    )
    assert_rows(
        trends_df.filter("period > 10").select("period", "lagged", "unlagged"),
        [
            (11, None, None),
            (12, None, 0.66),
            (13, 0.66, 0.77),
            (14, 0.77, 0.88),
            (16, None, None),
        ],
    )


def test_price_is_forward_filled_for_two_periods(spark):
    totals_df = create_df(
        spark,
        [(1, 1, 7.0, date(2020, 1, 9)), (1, 5, 9.0, date(2020, 5, 1))],
        "permno bigint, period int, last_price double, first_date date",
    )
    panel_df = build_panel(totals_df, last_period=6, fill_limit=2)
    assert_rows(
        panel_df.select("period", "price"),
        enumerate([7.0, 7.0, 7.0, None, 9.0, 9.0], start=1),
    )


def test_decile_boundaries_round_down(either_spark):
    weights = portfolio.compute_band_weights(
        rank(either_spark, [0.0] * 13, LOSERS_FIRST), DECILES, LOSERS_FIRST
    ).collect()
    sizes = Counter(row.strategy for row in weights)
    assert [sizes[LOSERS_FIRST.name(band)] for band in DECILES] == [
        1,
        1,
        1,
        2,
        1,
        1,
        2,
        1,
        1,
        2,
    ]
    assert all(
        row.rank_pos == row.asset and row.weight == 1 / sizes[row.strategy]
        for row in weights
    )


@pytest.mark.parametrize(
    ("ranking", "expected"),
    [
        (LOSERS_FIRST, [("Percentile 0% to 10%", 0), ("Percentile 10% to 20%", 0)]),
        (WINNERS_FIRST, [("Top 20% / Bottom 10%", 4)]),
    ],
)
def test_empty_band_widening_depends_on_ranking(spark, ranking, expected):
    weights_df = portfolio.compute_band_weights(
        rank(spark, [1.0, 2.0, 3.0, 4.0, 5.0], ranking), DECILES[:2], ranking
    )
    assert_rows(weights_df.select("strategy", "asset"), expected)


def test_ranking_ignores_float_noise_and_sorts_nulls_last(either_spark):
    ranked_df = rank(either_spark, [None, -1e-17, 0.0, 1e-17, 0.2], WINNERS_FIRST)
    assert_rows(ranked_df.select("rank_pos", "asset"), enumerate([4, 1, 2, 3, 0]))


def test_asset_in_both_legs_is_netted(spark):
    mixes = [LongShort(Band(0, 100), Band(0, 50), short_weight=-0.5)]
    weights_df = portfolio.compute_net_weights(
        rank(spark, [1.0, 2.0], LOSERS_FIRST), mixes, LOSERS_FIRST
    )
    assert_rows(weights_df.select("asset", "weight"), [(1, 0.5)])


def test_positions_are_held_on_next_formation_date_not_next_period(spark):
    rows = [
        (1, 1, 1.0, 0.1),
        (1, 2, 1.0, 0.2),
        (1, 3, None, 0.3),
        (1, 4, 1.0, 0.4),
        (1, 5, None, 0.5),
    ]
    formation = make_formation(spark, rows)
    assert_rows(
        formation.held().select("formed", "period", "log_return"),
        [(1, 2, 0.2), (2, 4, 0.4)],
    )


@pytest.mark.parametrize(("penalize", "expected"), [(False, 0.05), (True, -0.45)])
def test_missing_return_does_not_reweight_portfolio(spark, penalize, expected):
    rows = [
        (1, 1, 1.0, 0.0),
        (2, 1, 1.0, 0.0),
        (1, 2, 1.0, log(1.1)),
        (2, 3, None, 9.0),
        (1, 3, None, 9.0),
    ]
    returns_df = compute_band_returns(
        make_formation(spark, rows),
        replace(WHOLE_MARKET_CONFIG, penalize_missing=penalize),
    )
    assert_rows(
        returns_df.select("period", "portfolio_simple_return", "num_holdings"),
        [(2, expected, 2)],
    )


@pytest.mark.parametrize(
    ("floor", "levels"),
    [(None, [110.0, None, 121.0, 121.0]), (-0.9, [110.0, 11.0, 12.1, 12.1])],
)
def test_index_skips_or_floors_total_loss(spark, floor, levels):
    performance_df = build_performance_series(
        series(spark, [0.0, 0.1, -1.2, 0.1]),
        4,
        replace(WHOLE_MARKET_CONFIG, loss_floor=floor),
    )
    assert_rows(
        performance_df.select("period", "index_level"), enumerate(levels, start=1)
    )


@pytest.mark.parametrize(
    ("returns", "expected"),
    [
        ([0.1, -0.2, 0.05], (3, -0.271067, 0.556776, -0.486850, -0.2)),
        ([-0.5, 0.1], (2, -0.972319, 1.469694, -0.661579, 0.0)),
        ([0.01], (1, 0.126825, None, None, 0.0)),
        ([0.01, 0.01], (2, 0.126825, 0.0, 0.0, 0.0)),
        ([0.1, -1.5], (2, None, 3.919184, None, -1.5)),
        ([-1.0, 0.5], (2, -1.0, 3.674235, -0.272166, None)),
    ],
)
def test_performance_metrics(spark, returns, expected):
    summary_df = performance.summarize_performance(
        series(spark, returns), ["strategy"], 12
    )
    assert_rows(
        summary_df.select(*performance.RISK_METRIC_COLUMNS), [expected], tolerance=1e-6
    )


@pytest.mark.parametrize(
    ("market", "expected"),
    [
        ([0.01, -0.02, 0.04], (2.0, 1.0, 0.014592, 0.103923, 1.360783)),
        ([0.01], (None,) * 5),
    ],
)
def test_relative_metrics_for_strategy_with_double_benchmark_returns(
    spark, market, expected
):
    aligned_df = create_df(
        spark,
        [("s", "b", 2 * value, value) for value in market],
        "strategy string, benchmark_name string, strategy_return double, benchmark_return double",
    )
    summary_df = performance.summarize_relative_performance(aligned_df, 12)
    assert_rows(
        summary_df.select(
            "beta", "correlation", "alpha", "tracking_error", "information_ratio"
        ),
        [expected],
        1e-6,
    )


def test_weights_have_no_lookahead_bias(spark, odd_dir, odd_tables, tmp_path):
    pre_cutoff_rows = [
        row for row in odd_tables["security_daily"] if row[1].year < 2023
    ]
    source_dir = write_source_tables(
        tmp_path,
        security_daily=pre_cutoff_rows,
        security_delistings=odd_tables["security_delistings"],
    )
    expected_df = trend.trend_weights(spark, odd_dir).filter("year(period_end) < 2023")
    assert_rows(trend.trend_weights(spark, source_dir), collect_rows(expected_df))


def test_backtest_applies_custom_settings(spark, odd_dir):
    bands = [(50, 0), (30, 100)]
    settings = SecurityBacktestConfig(
        date(2015, 6, 12), "quarterly", bands, TrendSignal(5, 2, 0), Screens(24, 8)
    )
    securities_sql = "(FROM security_daily WHERE permno <= 12)"
    signals_sql = trend_sql.with_trend_sql(
        panels_sql.panel_sql("2015-06-12", "quarterly", securities_sql),
        lookback=5,
        skip=2,
        lag=0,
    )
    sql = trend_sql.backtest_sql(
        signals_sql,
        bands="FROM (VALUES (0, 50), (30, 100)) bounds(lo, hi)",
        min_age=24,
        min_price=8,
    )
    assert_matches_sql(
        trend.trend_backtest(
            spark, odd_dir, settings=settings, securities=range(1, 13)
        ),
        sql,
        odd_dir,
    )


def test_long_short_return_is_weighted_sum_of_legs(spark, odd_dir):
    mix = LongShort(Band(60, 100), Band(0, 70), long_weight=1.3, short_weight=-0.3)
    settings = SecurityBacktestConfig(
        bands=[mix.long, mix.short], signal=TrendSignal(6, 0), screens=Screens(12, 1)
    )
    leg_weight = F.when(
        F.col("strategy") == LOSERS_FIRST.name(mix.long), 1.3
    ).otherwise(-0.3)
    legs_by_period = trend.trend_backtest(spark, odd_dir, settings=settings).groupBy(
        "period_end"
    )
    long_short_df = long_short.long_short_backtest(
        spark, odd_dir, mixes=[mix], settings=settings
    )
    expected = collect_rows(
        legs_by_period.agg(F.sum(leg_weight * F.col("portfolio_simple_return")))
    )
    assert_rows(long_short_df.select("period_end", "portfolio_simple_return"), expected)


def test_bar_backtest_filters_by_ticker_dataframe(spark, odd_dir, odd_tables, tmp_path):
    tickers = ["H", "K", "NULL"]
    source_dir = write_source_tables(
        tmp_path,
        price_bars=[row for row in odd_tables["price_bars"] if row[0] in tickers],
    )
    universe_df = create_df(spark, [(ticker,) for ticker in tickers], "ticker string")
    result_df = bar_strategies.reversal_backtest(spark, odd_dir, tickers=universe_df)
    assert_matches_sql(result_df, bar_strategies_sql.REVERSAL_BACKTEST, source_dir)


def test_summaries_use_risk_free_rate_and_write_reports(spark, odd_dir, tmp_path):
    absolute = trend.performance_summary(
        spark, odd_dir, risk_free_rate=0.02, store_dir=str(tmp_path)
    ).first()
    assert absolute.sharpe_ratio == pytest.approx(
        (absolute.annualized_return - 0.02) / absolute.annualized_volatility
    )
    relative = long_short.relative_summary(
        spark, odd_dir, risk_free_rate=0.02, store_dir=str(tmp_path)
    ).first()
    expected_return = 0.02 + relative.beta * (relative.benchmark_annual_return - 0.02)
    assert relative.alpha == pytest.approx(
        relative.strategy_annual_return - expected_return
    )
    reports = "".join(path.read_text() for path in tmp_path.glob("reports/*/*/*.txt"))
    assert (
        f"{absolute.annualized_return:.2%}" in reports
        and f"{relative.alpha:.2%}" in reports
    )


@pytest.mark.parametrize(
    ("sql", "condition"),
    [
        (trend_sql.TREND_BACKTEST, "num_holdings = 0"),
        (trend_sql.CLIPPED_BACKTEST, "clipped_holdings > 0"),
        (trend_sql.PENALIZED_BACKTEST, "index_level IS NULL"),
        (trend_sql.TOTAL_LOSS_BACKTEST, "total_losses > 0"),
        (trend_sql.HELD_POSITIONS, "period_end - formed_on > 31"),
        (long_short_sql.FLOORED_BACKTEST, "is_floored"),
    ],
    ids=[
        "idle month",
        "clipped",
        "wiped out",
        "total loss",
        "skipped formation date",
        "floored",
    ],
)
def test_synthetic_market_covers_edge_cases(odd_dir, sql, condition):
    assert run_sql(f"FROM ({sql}) WHERE {condition}", odd_dir).fetchall()

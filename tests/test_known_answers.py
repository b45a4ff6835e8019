"""End-to-end job tests on synthetic market data small enough to verify by hand."""

from calendar import monthrange
from dataclasses import replace
from datetime import date
from math import log, sqrt

import pytest
from pyspark.sql import functions as F

from rankfolio.operators import performance
from rankfolio.plans import (
    audits,
    band_studies,
    bar_strategies,
    benchmarks,
    ingest,
    long_short,
    prices,
    securities,
    sweeps,
    trend,
    universes,
)
from rankfolio.settings import (
    Band,
    LongShort,
    Screens,
    SecurityBacktestConfig,
    TrendSignal,
)
from rankfolio.sources.schemas import SOURCE_SCHEMAS
from rankfolio.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    make_bar,
    create_df,
    write_source_tables,
    collect_rows,
)

LOSERS = "Percentile 0% to 50%"
WINNERS = "Percentile 50% to 100%"
MEDIAN_SPLIT_CONFIG = SecurityBacktestConfig(
    bands=[(0, 50), (50, 100)], signal=TrendSignal(1, 0, 0), screens=Screens(0, 0)
)
WINNERS_MINUS_LOSERS_KWARGS = {
    "mixes": [LongShort(long=Band(50, 100), short=Band(0, 50))],
    "settings": MEDIAN_SPLIT_CONFIG,
}


def end_of(month: int, year: int = 2020) -> date:
    return date(year, month, monthrange(year, month)[1])


JAN, FEB, MAR, APR = map(end_of, range(1, 5))
# Ranked by same-month return, the winners are 3 and 4 in January, 2 and 4 in February, and 1 and 3 in March.
RETURNS = {
    1: (0.01, -0.1, 0.3, 0.1),
    2: (0.02, 0.2, -0.2, 0.4),
    3: (0.03, 0.0, 0.1, None),
    4: (0.04, 0.4, -0.1, -0.2),
}


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    daily = [
        (permno, *month, 10.0, 1)
        for permno, row in RETURNS.items()
        for month in zip((JAN, FEB, MAR, APR), row)
    ]
    quotes = [
        *[("P", 0.5, -0.2, 30)] * 2,
        ("C", 0.2, 0.2, 10),
        ("C", 0.8, 0.5, None),
        ("C", -99.0, 0.1, 5),
    ]
    options = [
        (3, JAN, APR, option_type, delta, volatility, delta, volume)
        for option_type, volatility, delta, volume in quotes
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("market"),
        security_daily=daily,
        security_delistings=[],
        market_index=[
            (date(1949, 1, 31), 0.5, 0.5),
            (FEB, 0.1, 0.075),
            (MAR, 0.0, -0.175),
            (APR, 0.2, -0.025),
        ],
        price_bars=[],
        option_quotes=[*options, (4, JAN, APR, "C", 1.0, 0.1, 0.3, 0)],
    )


def select_winners(df, *columns):
    return df.filter(f"strategy = '{WINNERS}'").select(*columns)


def test_turnover_counts_entries_exits_and_stays(spark, market):
    turnover = band_studies.portfolio_turnover(
        spark, market, settings=MEDIAN_SPLIT_CONFIG
    )
    expected = [(FEB, 1, 1, 1, 0.5), (MAR, 2, 2, 0, 1.0), (APR, 1, 1, 1, 0.5)]
    assert_rows(
        select_winners(turnover, "period_end", "entries", "exits", "stays", "turnover"),
        expected,
    )


def test_trading_costs_are_charged_to_each_holding_month_including_the_first(
    spark, market
):
    net_returns = band_studies.net_of_cost_backtest(
        spark, market, settings=MEDIAN_SPLIT_CONFIG, cost_rate=0.002
    )
    expected = [
        (FEB, 0.2, 0.002, 0.198),
        (MAR, -0.15, 0.002, -0.152),
        (APR, 0.05, 0.004, 0.046),
    ]
    assert_rows(
        select_winners(
            net_returns,
            "period_end",
            "gross_return",
            "trading_cost",
            "portfolio_simple_return",
        ),
        expected,
    )


def test_winners_transition_to_either_band_or_unranked(spark, market):
    transitions = select_winners(
        band_studies.band_transitions(spark, market, settings=MEDIAN_SPLIT_CONFIG),
        "next_strategy",
        "moves",
        "share",
    )
    assert_rows(
        transitions,
        [(WINNERS, 2, 1 / 3), (LOSERS, 3, 0.5), (band_studies.UNRANKED, 1, 1 / 6)],
    )


def test_penalty_shares_average_over_all_months(spark, market):
    diagnostics = band_studies.penalty_diagnostics(
        spark, market, settings=MEDIAN_SPLIT_CONFIG
    )
    assert_rows(
        diagnostics, [(LOSERS, 2.0, 0, 0.0, 0.0), (WINNERS, 2.0, 1, 0.5 / 4, 0.5)]
    )


def test_forward_returns_average_over_formations_per_horizon(spark, market):
    forward_returns = band_studies.forward_returns_by_band(
        spark, market, settings=MEDIAN_SPLIT_CONFIG
    )
    expected = [
        (1, 3, (0.2 - 0.15 + 0.05) / 3, 1),
        (2, 2, (0.0 + 0.1) / 2, 0),
        (3, 1, -0.1, 1),
    ]
    assert_rows(
        select_winners(
            forward_returns, "horizon", "formations", "mean_return", "missing_returns"
        ),
        expected,
    )


def test_option_metrics_weight_securities_equally(spark, market):
    metrics = band_studies.band_option_metrics(
        spark, market, settings=MEDIAN_SPLIT_CONFIG
    ).filter(f"period_end = '{JAN}'")
    expected = [
        (WINNERS, 2, 2, 0.3, 1, 0.3, 30, 15, 2.0),
        (LOSERS, 2, 0, None, 0, None, 0, 0, None),
    ]
    assert_rows(metrics.drop("period_end"), expected)


def test_daily_valuation_captures_intramonth_drawdown(spark, tmp_path):
    trough = date(2020, 2, 10)
    recovery = date(2020, 2, 20)
    days = [
        (1, JAN, 0.0),
        (2, JAN, 0.0),
        (1, date(2020, 2, 3), 0.2),
        (2, trough, -0.5),
        (2, recovery, 1.0),
        (1, MAR, 0.1),
    ]
    source_dir = write_source_tables(
        tmp_path,
        security_daily=[(*day, 10.0, 1) for day in days],
        security_delistings=[],
    )
    valuations = band_studies.daily_band_valuation(
        spark, source_dir, settings=replace(MEDIAN_SPLIT_CONFIG, bands=[(0, 100)])
    )
    assert_rows(
        valuations.drop("strategy"),
        [
            (date(2020, 2, 3), 0.1, 110.0, 0.1, 0.0),
            (trough, -0.15, 85.0, 85 / 110 - 1, 85 / 110 - 1),
            (recovery, 0.1, 110.0, 110 / 85 - 1, 0.0),
            (MAR, 0.05, 115.5, 0.05, 0.0),
        ],
    )


def test_exposure_scales_inversely_with_holdings_volatility(spark, market):
    settings = replace(MEDIAN_SPLIT_CONFIG, signal=TrendSignal(2, 0, 0))
    scaled_df = long_short.volatility_scaled_exposure(
        spark, market, **WINNERS_MINUS_LOSERS_KWARGS | {"settings": settings}
    )
    # The sample stddev of two returns is |a - b| / sqrt(2). All four securities are held at equal absolute weight.
    volatility = (
        sum(
            abs(log((1 + feb_ret) / (1 + jan_ret)))
            for jan_ret, feb_ret, *_ in RETURNS.values()
        )
        / 4
        * sqrt(6)
    )
    march_df = scaled_df.filter(f"period_end = '{MAR}'").select(
        "holdings_volatility", "portfolio_simple_return"
    )
    assert_rows(march_df, [(volatility, (-0.15 - 0.2) * 0.3 / volatility)])


def test_implied_volatility_uses_formation_month_without_lookahead(spark, tmp_path):
    daily = [
        (permno, *month, 10.0, 1)
        for permno, row in RETURNS.items()
        for month in zip((JAN, FEB, MAR, APR), row)
    ]
    quotes = [
        (1, JAN, 0.8),
        (4, date(2020, 1, 1), 0.3),
        (4, JAN, 0.5),
        (2, JAN, -99.0),
        (1, date(2020, 2, 1), 0.1),
    ]
    options = [
        (permno, day, APR, "C", 9.0, implied_vol, 0.5, 1)
        for permno, day, implied_vol in [*quotes, (1, APR, 5.0)]
    ]
    source_dir = write_source_tables(
        tmp_path, security_daily=daily, security_delistings=[], option_quotes=options
    )
    scaled_df = long_short.volatility_scaled_exposure(
        spark, source_dir, volatility="implied", **WINNERS_MINUS_LOSERS_KWARGS
    )
    # February's low volatility implies 3x exposure in March (capped at 2x). March has no quotes, so April is unscaled.
    expected = [(FEB, 0.6, 0.5, 0.075), (MAR, 0.1, 2.0, -0.7), (APR, 0.0, 1.0, -0.05)]
    assert_rows(
        scaled_df.select(
            "period_end", "holdings_volatility", "exposure", "portfolio_simple_return"
        ),
        expected,
    )
    with pytest.raises(ValueError, match="unknown volatility"):
        long_short.volatility_scaled_exposure(spark, source_dir, volatility="guessed")


def test_bar_backtests_support_dates_after_year_9999(spark, tmp_path):
    closes = {"A": (1.0, 2.0, 6.0), "B": (4.0, 2.0, 1.0)}
    bars = [
        make_bar(ticker, f"2020-0{n + 1}-15", price)
        for ticker, row in closes.items()
        for n, price in enumerate(row)
    ]
    bars_df = create_df(spark, bars, SOURCE_SCHEMAS["price_bars"])
    shifted_df = bars_df.withColumn(
        "bar_time", F.expr("bar_time + INTERVAL '7979-10' YEAR TO MONTH")
    )
    shifted_df.write.parquet(f"{tmp_path}/price_bars.parquet")

    period_ends = "9999-11-30", "9999-12-31", "+10000-01-31"
    panel = bar_strategies.zero_filled_panel(spark, str(tmp_path)).filter(
        "ticker = 'A'"
    )
    assert_rows(
        panel.selectExpr("string(period_end)", "log_return"),
        zip(period_ends, (0.0, log(2), log(3))),
    )
    settings = replace(bar_strategies.REVERSAL_SETTINGS, bands=[(0, 50)])
    series = bar_strategies.reversal_backtest(spark, str(tmp_path), settings=settings)
    assert_rows(
        series.selectExpr("string(period_end)", "index_level"),
        zip(period_ends, (100.0, 200.0, 600.0)),
    )
    assert bar_strategies.unscreened_trend_backtest(
        spark, str(tmp_path)
    ).count() == 10 * len(period_ends)


def test_universe_filters_long_short_backtest_and_performance_summary(spark, market):
    series = long_short.long_short_backtest(
        spark, market, securities=[1, 2], **WINNERS_MINUS_LOSERS_KWARGS
    )
    assert_rows(
        series.select("period_end", "portfolio_simple_return"),
        [(FEB, 0.3), (MAR, -0.5), (APR, -0.3)],
    )
    summary = trend.performance_summary(
        spark, market, settings=MEDIAN_SPLIT_CONFIG, securities=[1, 2]
    )
    assert_rows(
        select_winners(summary, "annualized_return", "max_drawdown"),
        [((1.2 * 0.8 * 1.1) ** 4 - 1, -0.2)],
    )


def test_reports_select_benchmark_by_name_and_preserve_stored_rows(
    spark, market, tmp_path
):
    store_dir = str(tmp_path)
    start_date = date(1940, 1, 1)
    benchmarks.benchmark_from_index(
        spark, market, start=start_date, store_dir=store_dir
    )
    benchmarks.benchmark_from_index(
        spark, market, name="Mine", return_column="ewretd", store_dir=store_dir
    )
    store = benchmarks.BenchmarkStore(Warehouse(spark, store_dir))
    rows_before = collect_rows(store.read())
    study_kwargs = {"store_dir": store_dir, **WINNERS_MINUS_LOSERS_KWARGS}

    assert_rows(
        long_short.relative_summary(spark, market, **study_kwargs).select(
            "benchmark_name"
        ),
        [("MARKET_VW",)],
    )
    # The strategy returns are 0.15, -0.35 and -0.05, twice those of this benchmark.
    summary = long_short.relative_summary(
        spark, market, benchmarks=["Mine", "mine"], **study_kwargs
    )
    assert_rows(
        summary.select("benchmark_name", "periods", "beta", "correlation"),
        [("Mine", 3, 2.0, 1.0)],
    )
    curve = long_short.benchmark_comparison(
        spark, market, benchmarks="Mine", **study_kwargs
    ).select("benchmark_index")
    assert_rows(curve, [(107.5,), (107.5 * 0.825,), (107.5 * 0.825 * 0.975,)])
    monthly_returns = benchmarks.benchmark_period_returns(
        spark, market, benchmarks=["Mine"], store_dir=store_dir
    )
    assert_rows(
        monthly_returns.select("period_end", "simple_return"),
        [(FEB, 0.075), (MAR, -0.175), (APR, -0.025)],
    )
    assert_rows(store.read(), rows_before)


def test_study_ignores_duplicate_and_invalid_ids_and_is_empty_for_unknown_benchmark(
    spark, market
):
    ids = create_df(
        spark, [(permno,) for permno in (1, 2, 3, 4, 4, None, 99)], "permno bigint"
    )
    study_kwargs = {"securities": ids, **WINNERS_MINUS_LOSERS_KWARGS}
    report = long_short.universe_benchmark_study(spark, market, **study_kwargs)
    assert_rows(
        report.select("benchmark_name", "beta", "max_drawdown"),
        [("MARKET_EW", 2.0, 0.65 * 0.95 - 1)],
    )
    assert long_short.universe_benchmark_study(
        spark, market, benchmark="market_ew", **study_kwargs
    ).isEmpty()


def test_survivorship_bias_measures_omitted_delisting_loss(spark, tmp_path):
    months = [
        end_of(month, year) for year in range(2010, 2016) for month in range(1, 13)
    ][:63]
    survivor = [(1, day, 0.01, 10.0, 1) for day in months]
    delisted = [(2, day, 0.02, 10.0, 1) for day in months[:62]]
    delisting = 2, months[61], -0.5, -0.5, 500, 1.0
    source_dir = write_source_tables(
        tmp_path, security_daily=survivor + delisted, security_delistings=[delisting]
    )
    # The top decile holds the delisted security in the last two months. Its return is missing in the final month.
    top_decile = sweeps.survivorship_bias(spark, source_dir).filter(
        "strategy = 'Percentile 90% to 100%'"
    )
    growth_factors = {
        "full": 0.51**6,
        "no_delisting_returns": 1.02**6,
        "survivors_only": 1.01**12,
    }
    expected = [
        (universe, 2, growth - 1, growth - growth_factors["full"])
        for universe, growth in growth_factors.items()
    ]
    assert_rows(
        top_decile.select("universe", "periods", "annualized_return", "bias"), expected
    )


def test_rolling_metrics_are_null_until_window_is_full(spark):
    rows = [
        ("s", "b", *row)
        for row in zip(range(4), (0.1, 0.2, 0.3, 0.1), (0.0, 0.1, 0.2, 0.3))
    ]
    schema = "strategy string, benchmark_name string, period int, strategy_return double, benchmark_return double"
    curves = performance.with_benchmark_curves(
        create_df(spark, rows, schema), window_rows=3
    )
    volatility = performance.rolling_volatility(["strategy"], 3, "strategy_return")
    assert_rows(
        curves.select("period", volatility, "rolling_correlation", "benchmark_index"),
        [
            (0, None, None, 100.0),
            (1, None, None, 110.0),
            (2, sqrt(0.03), 1.0, 132.0),
            (3, sqrt(0.03), -0.5, 171.6),
        ],
    )


@pytest.fixture(scope="module")
def renamed(tmp_path_factory) -> str:
    """Write one security whose name ranges overlap on day 2, have a gap on day 4 and a null end date from day 5."""
    days = [date(2020, 1, day) for day in range(1, 7)]
    names = [
        (1, "OLD", "Old", days[0], days[1]),
        (1, "NEW", "New", days[1], days[2]),
        (1, "OPEN", "", days[4], None),
    ]
    delisting_returns = (None, -55.0, -1.0, -0.3, 0.0, -0.1)
    return write_source_tables(
        tmp_path_factory.mktemp("renamed"),
        security_daily=[(1, day, 0.1, 10.0, 1) for day in days[:5]],
        security_names=names * 2,
        security_delistings=[
            (1, day, ret, ret, 500 if ret != 0 else 100, 1.0)
            for day, ret in zip(days, delisting_returns)
        ],
        price_bars=[
            make_bar("NEW", str(day), price)
            for day, price in zip(days, (100.0, 111.0, 166.5))
        ],
    )


def test_name_range_overlaps_duplicate_rows_and_gaps_give_null_ticker(spark, renamed):
    daily_tickers = securities.security_daily_extract(spark, renamed).selectExpr(
        "day(trade_date)", "ticker"
    )
    assert_rows(
        daily_tickers,
        [(1, "OLD"), (2, "OLD"), (2, "NEW"), (3, "NEW"), (4, None), (5, None)],
    )
    assert_rows(
        audits.name_history_audit(spark, renamed), [(1, 5, 2, 1, date(2020, 1, 2), 2)]
    )


def test_delisting_audit_classifies_each_outcome(spark, renamed):
    outcomes = audits.delisting_audit(spark, renamed).selectExpr(
        "day(delisting_date)", "fate"
    )
    expected = {
        1: "missing_return",
        2: "invalid_return",
        3: "total_loss",
        4: "applied",
        6: "no_daily_row",
    }
    assert_rows(outcomes, expected.items())


def test_reconciliation_flags_only_differences_above_one_percentage_point(
    spark, renamed
):
    assert_rows(
        audits.source_reconciliation(spark, renamed),
        [(1, "OLD", 2, 0, 0, None), (1, "NEW", 2, 2, 1, 0.4)],
    )


@pytest.fixture(scope="module")
def quoted(tmp_path_factory) -> str:
    closes = {"A": {1: 4.0, 2: 8.0, 3: 2.0, 4: 6.0}, "B": {1: 2.0, 3: 4.0, 4: 8.0}}
    return write_source_tables(
        tmp_path_factory.mktemp("quoted"),
        price_bars=[
            make_bar(ticker, f"2020-0{month}-15", close)
            for ticker in closes
            for month, close in closes[ticker].items()
        ],
        loaded_tickers=[("B",), ("a",)],
        failed_tickers=[("B", "Slow"), ("C", "Gone")],
        symbol_files=[
            ("all.txt", "all", "txt", "A\nB\nC\nA"),
            ("east.txt", "east", "txt", "D"),
        ],
    )


def test_ledgers_determine_available_and_pending_tickers(spark, quoted):
    assert_rows(prices.available_history(spark, quoted).select("ticker"), [("B",)] * 3)
    assert_rows(
        ingest.pending_symbols(spark, quoted), [("A", False, None), ("C", True, "Gone")]
    )


def test_only_simple_period_returns_forward_fill_missing_month(spark, quoted):
    monthly_returns = prices.period_price_returns(spark, quoted).filter(
        "ticker = 'B' AND frequency = 'month'"
    )
    expected = [
        (JAN, 2.0, None, None),
        (FEB, None, None, 0.0),
        (MAR, 4.0, None, 1.0),
        (APR, 8.0, log(2), 1.0),
    ]
    assert_rows(monthly_returns.drop("ticker", "frequency"), expected)


def test_resampling_supports_multiple_frequencies_and_custom_return_column(
    spark, quoted
):
    options = {"price": "open_price", "return_type": "simple", "return_column": "gain"}
    resampled_df = prices.resampled_bars(
        spark, quoted, frequencies=["quarter", "six_months", "year"], **options
    )
    assert_rows(
        resampled_df.filter("ticker = 'A'").select(
            "frequency", "period_end", "bars", "high_price", "adj_close", "gain"
        ),
        [
            ("quarter", MAR, 3, 8.0, 2.0, None),
            ("quarter", end_of(6), 1, 6.0, 6.0, 0.5),
            ("six_months", JAN, 1, 4.0, 4.0, None),
            ("six_months", end_of(7), 3, 8.0, 6.0, 1.0),
            ("year", end_of(12), 4, 8.0, 6.0, None),
        ],
    )
    daily_bars = prices.resampled_bars(
        spark, quoted, frequencies="day", return_type="none"
    )
    assert "period_return" not in daily_bars.columns and daily_bars.count() == 2 * 92
    for invalid_kwargs in (
        {"return_type": "percent"},
        {"frequencies": "fortnight"},
        {"price": "bid"},
    ):
        with pytest.raises(ValueError):
            prices.resampled_bars(spark, quoted, **invalid_kwargs)


def test_bar_backtest_averages_log_returns_and_includes_warmup_period(spark, quoted):
    settings = replace(bar_strategies.REVERSAL_SETTINGS, bands=[(0, 100)])
    series = bar_strategies.reversal_backtest(spark, quoted, settings=settings)
    expected = [
        (JAN, 0.0, 100.0),
        (FEB, log(2) / 2, 100 * sqrt(2)),
        (MAR, log(0.5) / 2, 100.0),
    ]
    last_row = (APR, log(6) / 2, 100 * sqrt(6))
    assert_rows(
        series.select("period_end", "portfolio_log_return", "index_level"),
        [*expected, last_row],
    )


def test_universes_filter_by_continuous_history_average_price_or_listing_date(
    spark, quoted, tmp_path
):
    assert_rows(
        universes.history_length_universe(spark, quoted, months=3),
        [("A", date(2020, 1, 15), 3)],
    )
    assert_rows(universes.average_price_universe(spark, quoted), [("A", 5.0, 4)])
    days = [
        (1, JAN, -5.0),
        (1, FEB, 1.0),
        (2, JAN, 4.9),
        (2, FEB, 50.0),
        (3, FEB, 50.0),
    ]
    source_dir = write_source_tables(
        tmp_path,
        security_daily=[(permno, day, 0.0, price, 1) for permno, day, price in days],
    )
    assert_rows(
        universes.listing_universe(spark, source_dir, cutoff=FEB), [(1, JAN, 5.0)]
    )

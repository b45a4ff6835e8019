"""Compare every job expressible in SQL with its reference query, run by DuckDB on the same tables."""

import pytest

from rankfolio.plans import (
    audits,
    audits_sql,
    band_studies,
    band_studies_sql,
    bar_strategies,
    bar_strategies_sql,
    benchmarks,
    benchmarks_sql,
    ingest,
    ingest_sql,
    long_short,
    long_short_sql,
    macro,
    macro_sql,
    maintenance,
    maintenance_sql,
    models,
    models_sql,
    panels,
    panels_sql,
    prices,
    prices_sql,
    securities,
    securities_sql,
    size_studies,
    size_studies_sql,
    sweeps,
    sweeps_sql,
    trend,
    trend_sql,
    universes,
    universes_sql,
)
from rankfolio.streaming import (
    bar_streams,
    bar_streams_sql,
    macro_streams,
    macro_streams_sql,
    security_streams,
    security_streams_sql,
)
from tests.support import assert_matches_sql, run_checks_concurrently

JOBS = {
    ingest.symbol_lists: ingest_sql.SYMBOL_LISTS,
    ingest.pending_symbols: ingest_sql.PENDING_SYMBOLS,
    ingest.chart_payload_status: ingest_sql.PAYLOAD_STATUS,
    ingest.chart_payload_bars: ingest_sql.PAYLOAD_BARS,
    ingest.merge_chunks: ingest_sql.MERGED_CHUNKS,
    ingest.incremental_ingest: ingest_sql.APPENDED_BARS,
    ingest.ingest_ledgers: ingest_sql.LEDGERS,
    ingest.stored_history: ingest_sql.STORED_HISTORY,
    macro.macro_series_load: macro_sql.STORED_SERIES,
    macro.macro_series_catalog: macro_sql.SERIES_CATALOG,
    securities.security_daily_extract: securities_sql.DAILY_EXTRACT,
    securities.delistings_extract: securities_sql.DELISTINGS_EXTRACT,
    securities.ratios_extract: securities_sql.RATIOS_EXTRACT,
    securities.security_returns_build: securities_sql.TOTAL_RETURNS,
    securities.rows_per_asset: securities_sql.ROWS_PER_ASSET,
    benchmarks.benchmark_from_index: benchmarks_sql.INDEX_BENCHMARK,
    benchmarks.benchmark_from_prices: benchmarks_sql.FUND_BENCHMARK,
    benchmarks.benchmark_period_returns: benchmarks_sql.MONTHLY_BENCHMARK_RETURNS,
    prices.table_row_counts: prices_sql.TABLE_ROW_COUNTS,
    prices.available_tickers: prices_sql.AVAILABLE_TICKERS,
    prices.ticker_history: prices_sql.TICKER_HISTORY,
    prices.available_history: prices_sql.AVAILABLE_HISTORY,
    prices.dedupe_keep_first: prices_sql.CLEAN_BARS,
    prices.bar_returns: prices_sql.BAR_RETURNS,
    prices.wide_panel: prices_sql.WIDE_PANEL,
    prices.packed_panel: prices_sql.PACKED_PANEL,
    prices.calendar_period_returns: prices_sql.CALENDAR_PERIOD_RETURNS,
    prices.semiannual_returns: prices_sql.SEMIANNUAL_RETURNS,
    prices.period_price_returns: prices_sql.PERIOD_PRICE_RETURNS,
    prices.resampled_bars: prices_sql.RESAMPLED_BARS,
    prices.ticker_drawdowns: prices_sql.TICKER_DRAWDOWNS,
    universes.history_length_universe: universes_sql.CONTINUOUS_HISTORY,
    universes.average_price_universe: universes_sql.AVERAGE_PRICE,
    universes.listing_universe: universes_sql.EARLY_LISTINGS,
    universes.established_tickers: universes_sql.ESTABLISHED_TICKERS,
    universes.distinct_assets: universes_sql.DISTINCT_ASSETS,
    audits.bar_quality_audit: audits_sql.BAR_QUALITY,
    audits.delisting_audit: audits_sql.DELISTING_OUTCOMES,
    audits.name_history_audit: audits_sql.NAME_COVERAGE,
    audits.source_reconciliation: audits_sql.SOURCE_RECONCILIATION,
    audits.ticker_lineage: audits_sql.TICKER_FAMILIES,
    panels.panel_scan: panels_sql.DAILY_PANEL,
    panels.monthly_panel: panels_sql.MONTHLY_PANEL,
    panels.trend_signals: panels_sql.TREND_SIGNALS,
    panels.eligible_universe: panels_sql.ELIGIBLE_UNIVERSE,
    panels.security_risk_summary: panels_sql.SECURITY_RISK,
    trend.trend_backtest: trend_sql.TREND_BACKTEST,
    trend.trend_tail_backtest: trend_sql.TAIL_BACKTEST,
    trend.weekly_trend_backtest: trend_sql.WEEKLY_BACKTEST,
    trend.clipped_returns_backtest: trend_sql.CLIPPED_BACKTEST,
    trend.missing_return_penalty: trend_sql.PENALIZED_BACKTEST,
    trend.total_loss_backtest: trend_sql.TOTAL_LOSS_BACKTEST,
    trend.value_signal_backtest: trend_sql.VALUE_BACKTEST,
    trend.trend_weights: trend_sql.TREND_WEIGHTS,
    trend.held_positions: trend_sql.HELD_POSITIONS,
    trend.performance_summary: trend_sql.PERFORMANCE_SUMMARY,
    trend.rolling_risk_series: trend_sql.ROLLING_RISK,
    band_studies.portfolio_turnover: band_studies_sql.TURNOVER,
    band_studies.net_of_cost_backtest: band_studies_sql.NET_OF_COST_BACKTEST,
    band_studies.band_transitions: band_studies_sql.BAND_TRANSITIONS,
    band_studies.penalty_diagnostics: band_studies_sql.PENALTY_DIAGNOSTICS,
    band_studies.forward_returns_by_band: band_studies_sql.FORWARD_RETURNS,
    band_studies.band_ratio_distribution: band_studies_sql.RATIO_DISTRIBUTION,
    band_studies.band_option_metrics: band_studies_sql.OPTION_METRICS,
    band_studies.daily_band_valuation: band_studies_sql.DAILY_VALUATION,
    sweeps.trend_start_dates: sweeps_sql.START_DATES,
    sweeps.survivorship_bias: sweeps_sql.SURVIVORSHIP_BIAS,
    sweeps.rebalance_frequency_sweep: sweeps_sql.FREQUENCY_SWEEP,
    sweeps.parameter_sweep: sweeps_sql.PARAMETER_SWEEP,
    long_short.long_short_backtest: long_short_sql.LONG_SHORT_BACKTEST,
    long_short.loss_floor_backtest: long_short_sql.FLOORED_BACKTEST,
    long_short.long_short_weights: long_short_sql.NET_WEIGHTS,
    long_short.long_short_summary: long_short_sql.LONG_SHORT_SUMMARY,
    long_short.band_width_sweep: long_short_sql.BAND_WIDTH_SWEEP,
    long_short.benchmark_comparison: long_short_sql.BENCHMARK_COMPARISON,
    long_short.relative_summary: long_short_sql.RELATIVE_SUMMARY,
    long_short.universe_benchmark_study: long_short_sql.UNIVERSE_STUDY,
    long_short.volatility_scaled_exposure: long_short_sql.VOLATILITY_SCALED_BACKTEST,
    bar_strategies.zero_filled_panel: bar_strategies_sql.ZERO_FILLED_PANEL,
    bar_strategies.unscreened_trend_backtest: bar_strategies_sql.TREND_BACKTEST,
    bar_strategies.reversal_backtest: bar_strategies_sql.REVERSAL_BACKTEST,
    bar_strategies.daily_reversal_backtest: bar_strategies_sql.DAILY_REVERSAL_BACKTEST,
    bar_strategies.unscreened_trend_weights: bar_strategies_sql.TREND_WEIGHTS,
    bar_strategies.reversal_weights: bar_strategies_sql.REVERSAL_WEIGHTS,
    bar_strategies.holding_period_statistics: bar_strategies_sql.HOLDING_PERIOD_STATISTICS,
    bar_strategies.established_ticker_report: bar_strategies_sql.ESTABLISHED_TICKER_REPORT,
    size_studies.band_market_cap_distribution: size_studies_sql.CAP_DISTRIBUTION,
    size_studies.size_trend_study: size_studies_sql.RETURNS_BY_SIZE,
    maintenance.compact_store: maintenance_sql.STORE_INVENTORY,
    models.macro_correlations: models_sql.MACRO_CORRELATIONS,
    bar_streams.stream_payload_ingest: bar_streams_sql.PAYLOAD_BARS,
    bar_streams.stream_daily_bars: bar_streams_sql.DAILY_BARS,
    bar_streams.stream_latest_returns: bar_streams_sql.LATEST_RETURNS,
    macro_streams.stream_macro_refresh: macro_streams_sql.REFRESHED_SERIES,
    security_streams.stream_delisting_merge: security_streams_sql.TOTAL_RETURNS,
    security_streams.stream_monthly_returns: security_streams_sql.MONTHLY_RETURNS,
    security_streams.stream_trend_ranks: security_streams_sql.CURRENT_TREND_BANDS,
}


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_dir):
    yield from run_checks_concurrently(
        request,
        lambda job: assert_matches_sql(job(spark, data_dir), JOBS[job], data_dir),
    )


@pytest.fixture(scope="module")
def on_odd_tables(request, splitting_spark, odd_dir):
    yield from run_checks_concurrently(
        request,
        lambda job: assert_matches_sql(
            job(splitting_spark, odd_dir), JOBS[job], odd_dir
        ),
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(on_sample_tables, job):
    on_sample_tables[job].result()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_on_edge_cases_with_forced_group_splitting(
    on_odd_tables, job
):
    on_odd_tables[job].result()

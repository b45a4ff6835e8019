"""Unscreened backtest on price bars: every ticker is ranked in every period, and log returns are averaged."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.functions.periods import DAILY, get_frequency, start_of_day
from rankfolio.operators.bars import counted_bars, with_bar_returns
from rankfolio.operators.calendar import (
    Calendar,
    build_calendar,
    build_combined_calendar,
    fill_missing_periods,
)
from rankfolio.operators.census import (
    Split,
    get_max_group_rows,
    take_census,
    take_census_with_days,
)
from rankfolio.operators.performance import with_cumulative_index
from rankfolio.operators.portfolio import compute_band_weights, rank_assets
from rankfolio.operators.reshape import explode_variants
from rankfolio.operators.signals import with_trends
from rankfolio.operators.tasks import repartition_if_large
from rankfolio.settings import WINNERS_FIRST, BarBacktestConfig, TrendSignal
from rankfolio.sources.scratch import materialize


@dataclass(frozen=True)
class TickerGrid:
    """A dense ticker-by-period grid of ``log_return``, covering all tickers and periods spanned by the in-range bars."""

    parts: Split
    calendar: Calendar
    most_tickers: int


def build_ticker_grid(
    bars: DataFrame, config: BarBacktestConfig, frequencies: Sequence[str] = ()
) -> TickerGrid:
    """Build the grid at the configured frequency, or at each of ``frequencies`` if given."""
    prices = bars.select("ticker", "bar_time", "adj_close", "loaded_at")
    is_in_range = F.col("bar_time") > start_of_day(config.start)
    census_fn = (
        take_census_with_days
        if DAILY.name in (frequencies or [config.frequency])
        else take_census
    )
    census = census_fn(prices, "ticker", F.when(is_in_range, F.col("bar_time")))
    if frequencies:
        calendar = build_combined_calendar(
            census, [get_frequency(name) for name in frequencies]
        )
    else:
        calendar = build_calendar(census, get_frequency(config.frequency))
    series_keys = ["ticker", *calendar.runs]

    def resample_to_grid(returns: DataFrame) -> DataFrame:
        in_range_returns = calendar.with_period(returns.filter(is_in_range), "bar_time")
        period_returns = in_range_returns.groupBy(*series_keys, "period").agg(
            F.sum("log_return").alias("log_return")
        )
        dense_returns = fill_missing_periods(
            period_returns, series_keys, first=calendar.first, last=calendar.last
        )
        return (
            dense_returns.fillna(0.0, "log_return")
            if config.zero_fill
            else dense_returns
        )

    prepared_bars = counted_bars(
        prices, census=census, grows_to=census.assets * calendar.period_count
    )
    return TickerGrid(
        with_bar_returns(prepared_bars).each(resample_to_grid), calendar, census.assets
    )


def compute_grid_weights(
    grid: TickerGrid,
    config: BarBacktestConfig,
    signals: Mapping[str, TrendSignal] | None = None,
) -> DataFrame:
    """Compute each band's holdings for every period after the warm-up, with their ``signal`` and ``next_return``.

    Every such period is a formation date, so positions are always held in the next period, and precomputing its return
    avoids a join. ``signals`` overrides the configured signal with one run per entry, identified by ``signal_name``.
    """
    series_keys = ["ticker", *grid.calendar.runs]
    signals_by_name = signals or {"": config.signal}
    next_return = F.lead("log_return").over(
        Window.partitionBy(*series_keys).orderBy("period")
    )
    signal_columns = {
        f"_signal_{name}": signal for name, signal in signals_by_name.items()
    }
    with_next_return = grid.parts.each(
        lambda df: df.withColumn("next_return", next_return)
    )
    trends = with_next_return.each(
        lambda df: with_trends(df, series_keys, signal_columns)
    ).rows()
    variants = [
        {
            "signal_name": name,
            "signal": F.col(f"_signal_{name}"),
            "_warm_up": signal.lookback + signal.lag - 1,
        }
        for name, signal in signals_by_name.items()
    ]
    scored = explode_variants(trends, variants)
    run_columns = _get_run_columns(grid, signals)
    candidates = scored.filter(
        F.col("period") - F.col("_warm_up") >= grid.calendar.first
    ).select("ticker", *run_columns, "period", "signal", "next_return")
    if grid.most_tickers > get_max_group_rows(candidates.sparkSession):
        # The distributed sort samples its input first, so materialize it to avoid running the window functions twice.
        candidates = materialize(candidates, "candidates")
    row_count = grid.most_tickers * grid.calendar.period_count * len(signals_by_name)
    ranked = rank_assets(
        candidates, "ticker", WINNERS_FIRST, run_columns, grid.most_tickers, row_count
    )
    return compute_band_weights(ranked, config.bands, WINNERS_FIRST)


def compute_grid_performance(
    grid: TickerGrid,
    config: BarBacktestConfig,
    signals: Mapping[str, TrendSignal] | None = None,
) -> DataFrame:
    """Compound each band's mean log return over all periods. Periods without holdings, such as the warm-up, earn 0."""
    strategy_keys = [*_get_run_columns(grid, signals), "strategy"]
    grouped_holdings = compute_grid_weights(grid, config, signals).groupBy(
        *strategy_keys, "period"
    )
    forward_returns = grouped_holdings.agg(
        F.avg(F.zeroifnull("next_return")).alias("portfolio_log_return")
    )
    realized_returns = forward_returns.withColumn("period", F.col("period") + 1)
    period_spine = explode_variants(
        grid.calendar.periods,
        [{"strategy": WINNERS_FIRST.name(band)} for band in config.bands],
    )
    if signals:
        period_spine = explode_variants(
            period_spine, [{"signal_name": name} for name in signals]
        )
    join_keys = [*strategy_keys, "period"]
    row_count = (
        grid.calendar.period_count
        * len(config.bands)
        * (len(signals) if signals else 1)
    )
    returns = period_spine.join(
        repartition_if_large(realized_returns, row_count, *join_keys), join_keys, "left"
    ).fillna(0.0, "portfolio_log_return")
    return with_cumulative_index(returns, strategy_keys, config.start_index)


def _get_run_columns(
    grid: TickerGrid, signals: Mapping[str, TrendSignal] | None
) -> list[str]:
    return [*grid.calendar.runs, *(["signal_name"] if signals else [])]

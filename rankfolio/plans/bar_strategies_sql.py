"""DuckDB SQL equivalents of the ``bar_strategies`` plans."""

from rankfolio.plans.panels_sql import lagged_sum_sql
from rankfolio.plans.prices_sql import BAR_RETURNS
from rankfolio.plans.trend_sql import DECILE_BOUNDS
from rankfolio.plans.universes_sql import ESTABLISHED_TICKERS


def _grid_sql(
    start: str = "2020-01-01", unit: str = "month", condition: str = "true"
) -> str:
    return f"""
        WITH kept AS (
            SELECT *, date_trunc('{unit}', bar_time) AS period_start
            FROM ({BAR_RETURNS}) WHERE bar_time > TIMESTAMP '{start}' AND {condition}
        ),
        periods AS (
            SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 {unit})) AS period_start
            FROM kept
        ),
        slots AS (FROM periods, (SELECT DISTINCT ticker FROM kept))
        SELECT ticker, (period_start + INTERVAL 1 {unit})::DATE - 1 AS period_end,
               coalesce(sum(log_return), 0) AS log_return
        FROM slots LEFT JOIN kept USING (ticker, period_start) GROUP BY ALL
    """


def _weights_sql(grid_query: str, signal: str, warm_up: int) -> str:
    return f"""
        WITH scored AS (
            SELECT ticker, period_end, {signal} AS signal FROM ({grid_query})
            WINDOW w AS (PARTITION BY ticker ORDER BY period_end) QUALIFY row_number() OVER w > {warm_up}
        ),
        ranked AS (
            SELECT *, count(*) OVER (PARTITION BY period_end) AS n,
                   row_number() OVER (PARTITION BY period_end ORDER BY round(signal, 12) DESC NULLS LAST, ticker) - 1
                   AS rank_pos
            FROM scored
        )
        SELECT period_end, ticker, 'Top ' || hi || '% / Bottom ' || lo || '%' AS strategy, signal, rank_pos,
               1 / count(*) OVER (PARTITION BY period_end, lo) AS weight
        FROM ranked, ({DECILE_BOUNDS}) WHERE rank_pos >= lo * n // 100 AND rank_pos < hi * n // 100
    """


def _backtest_sql(grid_query: str, signal: str, warm_up: int) -> str:
    return f"""
        WITH grid AS MATERIALIZED ({grid_query}),
        slots AS (
            SELECT 'Top ' || hi || '% / Bottom ' || lo || '%' AS strategy, period_end,
                   lag(period_end) OVER (PARTITION BY lo ORDER BY period_end) AS formed_on
            FROM (SELECT DISTINCT period_end FROM grid), ({DECILE_BOUNDS})
        ),
        chosen AS (SELECT strategy, period_end AS formed_on, ticker FROM ({_weights_sql("FROM grid", signal, warm_up)})),
        earned AS (
            SELECT strategy, period_end, avg(coalesce(log_return, 0)) AS portfolio_log_return
            FROM slots LEFT JOIN chosen USING (strategy, formed_on) LEFT JOIN grid USING (ticker, period_end)
            GROUP BY ALL
        )
        SELECT *, sum(portfolio_log_return) OVER (PARTITION BY strategy ORDER BY period_end) AS cumulative_log_return,
               100 * exp(cumulative_log_return) AS index_level
        FROM earned
    """


_TREND_PARAMS = {"signal": lagged_sum_sql(11, 1), "warm_up": 11}
_REVERSAL_PARAMS = {"signal": "log_return", "warm_up": 0}

ZERO_FILLED_PANEL = _grid_sql()

TREND_WEIGHTS = f"SELECT * RENAME (signal AS trend) FROM ({_weights_sql(ZERO_FILLED_PANEL, **_TREND_PARAMS)})"

REVERSAL_WEIGHTS = f"SELECT * RENAME (signal AS last_return) FROM ({_weights_sql(ZERO_FILLED_PANEL, **_REVERSAL_PARAMS)})"

TREND_BACKTEST = _backtest_sql(ZERO_FILLED_PANEL, **_TREND_PARAMS)

REVERSAL_BACKTEST = _backtest_sql(ZERO_FILLED_PANEL, **_REVERSAL_PARAMS)

_DAILY_GRID = f"""
    WITH kept AS (SELECT *, bar_time::DATE AS period_end FROM ({BAR_RETURNS}) WHERE bar_time > TIMESTAMP '2020-01-01'),
    slots AS (FROM (SELECT DISTINCT ticker FROM kept), (SELECT DISTINCT period_end FROM kept))
    SELECT ticker, period_end, sum(log_return) AS log_return
    FROM slots LEFT JOIN kept USING (ticker, period_end) GROUP BY ALL
"""

DAILY_REVERSAL_BACKTEST = _backtest_sql(_DAILY_GRID, **_REVERSAL_PARAMS)

HOLDING_PERIOD_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{signal_name}' AS signal_name, strategy, count(*) AS periods, avg(portfolio_log_return) AS mean_log_return,
               exp(mean_log_return) - 1 AS mean_simple_return, stddev_samp(portfolio_log_return) AS log_return_stddev
        FROM ({backtest_query}) GROUP BY strategy"""
    for signal_name, backtest_query in (
        ("trend", TREND_BACKTEST),
        ("reversal", REVERSAL_BACKTEST),
    )
)

_IS_ESTABLISHED = f"ticker IN (SELECT ticker FROM ({ESTABLISHED_TICKERS}))"

ESTABLISHED_TICKER_REPORT = " UNION ALL ".join(
    f"""SELECT '{unit}ly' AS frequency, strategy, count(*) AS periods, avg(portfolio_log_return) AS mean_log_return,
               stddev_samp(portfolio_log_return) AS log_return_stddev,
               if(log_return_stddev = 0, 0, mean_log_return / log_return_stddev * sqrt({periods_per_year}))
               AS approximate_sharpe,
               arg_max(index_level, period_end) AS final_index_level
        FROM ({_backtest_sql(_grid_sql("2016-02-01", unit, _IS_ESTABLISHED), **_TREND_PARAMS)}) GROUP BY strategy"""
    for unit, periods_per_year in (("month", 12), ("week", 52))
)

"""DuckDB SQL equivalents of the jobs in ``trend``."""

from rankfolio.plans.panels_sql import (
    MONTHLY_PANEL,
    lagged_sum_sql,
    panel_sql,
    performance_summary_sql,
)

DECILE_BOUNDS = "SELECT lo, lo + 10 AS hi FROM range(0, 100, 10) bounds(lo)"
_TAIL_BOUNDS = "FROM (VALUES (0, 1), (0, 5), (0, 10), (90, 100), (95, 100), (99, 100)) bounds(lo, hi)"
_HOLDING_RETURN = "coalesce(exp(log_return) - 1, 0)"


def with_trend_sql(
    panel_query: str, lookback: int = 12, skip: int = 1, lag: int = 1
) -> str:
    """Build a query that adds the trend to a panel as the ``signal`` column."""
    max_lag = lookback + lag - 1
    return f"""
        SELECT *, CASE WHEN ({lagged_sum_sql(max_lag, lag)}) IS NOT NULL THEN {lagged_sum_sql(max_lag, lag + skip)} END AS signal
        FROM ({panel_query}) WINDOW w AS (PARTITION BY permno ORDER BY t)
    """


def weights(
    scored_query: str, bands: str = DECILE_BOUNDS, min_age: int = 60, min_price: int = 5
) -> str:
    """Build a query that screens a panel, ranks it by ``signal`` and assigns equal-weight bands."""
    return f"""
        WITH ranked AS (
            SELECT *, row_number() OVER (PARTITION BY t ORDER BY round(signal, 12), permno) - 1 AS rank_pos,
                   count(*) OVER (PARTITION BY t) AS n
            FROM ({scored_query})
            WHERE signal IS NOT NULL AND price >= {min_price} AND first_listed <= period_end - INTERVAL {min_age} MONTH
        )
        SELECT 'Percentile ' || lo || '% to ' || hi || '%' AS strategy, period_end, permno, signal AS trend, rank_pos,
               1 / count(*) OVER (PARTITION BY lo, hi, t) AS weight
        FROM ranked, ({bands})
        WHERE rank_pos = lo * n // 100 OR (rank_pos > lo * n // 100 AND rank_pos < hi * n // 100)
    """


def compound_returns_sql(returns_query: str) -> str:
    """Build a query that drops the warm-up periods from strategy returns and adds the index columns."""
    return f"""
        WITH started AS (
            SELECT *, CASE WHEN portfolio_simple_return > -1 THEN ln(1 + portfolio_simple_return) END AS logged
            FROM ({returns_query})
            QUALIFY period_end >= min(period_end) FILTER (portfolio_simple_return <> 0) OVER (PARTITION BY strategy)
        )
        SELECT strategy, period_end, portfolio_simple_return, logged AS portfolio_log_return,
               CASE WHEN logged IS NOT NULL THEN sum(logged) OVER (PARTITION BY strategy ORDER BY period_end) END
               AS cumulative_log_return,
               100 * exp(cumulative_log_return) AS index_level,
               * EXCLUDE (strategy, period_end, portfolio_simple_return, logged)
        FROM started
    """


def band_returns_sql(
    scored_query: str,
    earned: str = _HOLDING_RETURN,
    counted: str = "",
    **selection_options,
) -> str:
    """Build a query for each band's return per period.

    ``earned`` is the SQL expression for a holding's return, and ``counted`` holds extra aggregate expressions.
    """
    return f"""
        WITH scored AS MATERIALIZED ({scored_query}),
        chosen AS MATERIALIZED ({weights("FROM scored", **selection_options)}),
        schedule AS (
            SELECT period_end AS formed_on, lead(period_end) OVER (ORDER BY period_end) AS held_in
            FROM (SELECT DISTINCT period_end FROM chosen)
        ),
        held AS (
            SELECT strategy, permno, held_in AS period_end FROM chosen JOIN schedule ON period_end = formed_on
        ),
        slots AS (FROM (SELECT DISTINCT strategy FROM chosen), (SELECT DISTINCT period_end FROM scored))
        SELECT strategy, period_end, coalesce(avg({earned}) FILTER (permno IS NOT NULL), 0) AS portfolio_simple_return,
               count(permno) AS num_holdings, {counted}
        FROM slots LEFT JOIN held USING (strategy, period_end) LEFT JOIN scored USING (permno, period_end) GROUP BY ALL
    """


def backtest_sql(scored_query: str, **options) -> str:
    """Build a query for each band's performance series from a panel with a ``signal`` column."""
    return compound_returns_sql(band_returns_sql(scored_query, **options))


_TREND_PANEL = with_trend_sql(panel_sql())

TREND_WEIGHTS = weights(_TREND_PANEL)

TREND_BACKTEST = backtest_sql(_TREND_PANEL)

TAIL_BACKTEST = backtest_sql(_TREND_PANEL, bands=_TAIL_BOUNDS)

WEEKLY_BACKTEST = backtest_sql(with_trend_sql(panel_sql(frequency="weekly")))

_CLIPPED_PANEL = f"""
    SELECT * REPLACE (CASE WHEN abs(log_return) > 0.8 THEN sign(log_return) * 0.8 ELSE log_return END AS log_return),
           abs(log_return) > 0.8 AS clipped
    FROM ({panel_sql()})
"""

CLIPPED_BACKTEST = backtest_sql(
    with_trend_sql(_CLIPPED_PANEL),
    counted="count(*) FILTER (clipped) AS clipped_holdings",
)

PENALIZED_BACKTEST = backtest_sql(
    _TREND_PANEL,
    earned="coalesce(exp(log_return) - 1, -1)",
    counted="count(permno) FILTER (log_return IS NULL) AS penalized_holdings",
)

TOTAL_LOSS_BACKTEST = backtest_sql(
    _TREND_PANEL,
    earned=f"if(wiped_out, -1, {_HOLDING_RETURN})",
    counted="count(*) FILTER (wiped_out) AS total_losses",
)

VALUE_BACKTEST = backtest_sql(f"""
    SELECT p.*, r.bm AS signal FROM ({panel_sql()}) p
    ASOF LEFT JOIN (SELECT DISTINCT * FROM firm_ratios) r ON p.permno = r.permno AND period_end >= public_date
""")

HELD_POSITIONS = f"""
    WITH chosen AS ({TREND_WEIGHTS}),
    held AS (
        SELECT strategy, (SELECT min(period_end) FROM chosen later WHERE later.period_end > c.period_end) AS period_end,
               permno, c.period_end AS formed_on, weight
        FROM chosen c
    )
    SELECT held.*, exp(log_return) - 1 AS asset_return, coalesce(weight * asset_return, 0) AS contribution
    FROM held LEFT JOIN ({MONTHLY_PANEL}) USING (permno, period_end) WHERE period_end IS NOT NULL
"""

PERFORMANCE_SUMMARY = performance_summary_sql(TREND_BACKTEST)

ROLLING_RISK = f"""
    WITH grown AS (
        SELECT *, product(1 + portfolio_simple_return) OVER (PARTITION BY strategy ORDER BY period_end) AS wealth
        FROM ({TREND_BACKTEST})
    )
    SELECT strategy, period_end, wealth, max(wealth) OVER w AS peak_wealth, wealth / peak_wealth - 1 AS drawdown,
           CASE WHEN row_number() OVER w >= 12
                THEN stddev_samp(portfolio_simple_return) OVER (w ROWS 11 PRECEDING) * sqrt(12)
                END AS rolling_volatility
    FROM grown WINDOW w AS (PARTITION BY strategy ORDER BY period_end)
"""

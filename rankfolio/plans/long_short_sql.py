"""DuckDB SQL equivalents of the ``long_short`` plans."""

from rankfolio.plans.benchmarks_sql import (
    MONTHLY_BENCHMARK_RETURNS,
    monthly_benchmark_sql,
    index_benchmark_sql,
)
from rankfolio.plans.panels_sql import (
    RISK_METRIC_COLUMNS_SQL,
    correlation_sql,
    panel_sql,
    performance_summary_sql,
)
from rankfolio.plans.trend_sql import (
    band_returns_sql,
    compound_returns_sql,
    weights,
    with_trend_sql,
)
from rankfolio.plans.universes_sql import EARLY_LISTINGS

_SCORED_PANEL = with_trend_sql(panel_sql("2000-01-01"))

_LEGS = """
    SELECT 'L: (90, 100)% (1.0x) / S: (0, 10)% (' || short || 'x)' AS mix, strategy,
           if(is_long, 1, short::DOUBLE) AS scale
    FROM (VALUES ('-1.0'), ('-0.2'), ('-0.0')) shorts(short),
         (VALUES ('Percentile 90% to 100%', true), ('Percentile 0% to 10%', false)) legs(strategy, is_long)
"""


def _mix_returns_sql(scored_query: str) -> str:
    return f"""
        SELECT mix AS strategy, period_end, sum(scale * portfolio_simple_return) AS portfolio_simple_return,
               sum(scale * portfolio_simple_return) < -0.999 AS is_floored
        FROM ({band_returns_sql(scored_query)}) JOIN ({_LEGS}) USING (strategy) GROUP BY mix, period_end
    """


def _relative_summary_sql(comparison_query: str) -> str:
    return f"""
        SELECT strategy, benchmark_name, count(*) AS periods,
               pow(1 + avg(strategy_return), 12) - 1 AS strategy_annual_return,
               pow(1 + avg(benchmark_return), 12) - 1 AS benchmark_annual_return,
               CASE WHEN var_samp(benchmark_return) = 0 THEN 0
                    ELSE covar_samp(strategy_return, benchmark_return) / var_samp(benchmark_return) END AS beta,
               {correlation_sql("strategy_return", "benchmark_return")} AS correlation,
               strategy_annual_return - beta * benchmark_annual_return AS alpha,
               stddev_samp(strategy_return - benchmark_return) * sqrt(12) AS tracking_error,
               CASE WHEN tracking_error = 0 THEN 0
                    ELSE (strategy_annual_return - benchmark_annual_return) / tracking_error END AS information_ratio
        FROM ({comparison_query}) GROUP BY strategy, benchmark_name
    """


_MIX_RETURNS = _mix_returns_sql(_SCORED_PANEL)

LONG_SHORT_BACKTEST = (
    f"SELECT * EXCLUDE (is_floored) FROM ({compound_returns_sql(_MIX_RETURNS)})"
)

FLOORED_BACKTEST = compound_returns_sql(
    f"SELECT * REPLACE (greatest(portfolio_simple_return, -0.999) AS portfolio_simple_return) FROM ({_MIX_RETURNS})"
)

NET_WEIGHTS = f"""
    SELECT mix AS strategy, period_end, permno, sum(scale * chosen.weight) AS weight
    FROM ({weights(_SCORED_PANEL)}) chosen JOIN ({_LEGS}) USING (strategy)
    GROUP BY mix, period_end, permno HAVING sum(scale * chosen.weight) <> 0
"""

LONG_SHORT_SUMMARY = performance_summary_sql(LONG_SHORT_BACKTEST)

_WIDTHS = "range(10, 60, 10) widths(width)"
_WIDE_BOUNDS = (
    f"SELECT unnest([0, 100 - width]) AS lo, unnest([width, 100]) AS hi FROM {_WIDTHS}"
)
_WIDE_MIX_RETURNS = f"""
    SELECT width::DOUBLE AS band_width,
           'L: (' || 100 - width || ', 100)% (1.0x) / S: (0, ' || width || ')% (-1.0x)' AS strategy, period_end,
           sum(CASE bands.strategy WHEN 'Percentile 0% to ' || width || '%' THEN -1
                                   WHEN 'Percentile ' || 100 - width || '% to 100%' THEN 1 END
               * portfolio_simple_return) AS portfolio_simple_return
    FROM ({band_returns_sql(_SCORED_PANEL, bands=_WIDE_BOUNDS)}) bands, {_WIDTHS} GROUP BY width, period_end
"""

BAND_WIDTH_SWEEP = f"""
    SELECT band_width, strategy, {RISK_METRIC_COLUMNS_SQL} FROM ({performance_summary_sql(compound_returns_sql(_WIDE_MIX_RETURNS), "band_width, strategy")})
"""

BENCHMARK_COMPARISON = f"""
    SELECT strategy, benchmark_name, period_end, portfolio_simple_return AS strategy_return,
           simple_return AS benchmark_return, index_level AS strategy_index,
           100 * product(1 + simple_return) OVER w AS benchmark_index,
           CASE WHEN row_number() OVER w >= 12
                THEN {correlation_sql("portfolio_simple_return", "simple_return", "OVER (w ROWS 11 PRECEDING)")}
                END AS rolling_correlation
    FROM ({LONG_SHORT_BACKTEST}) JOIN ({MONTHLY_BENCHMARK_RETURNS}) USING (period_end)
    WINDOW w AS (PARTITION BY strategy, benchmark_name ORDER BY period_end)
"""

RELATIVE_SUMMARY = _relative_summary_sql(BENCHMARK_COMPARISON)

_EARLY_LISTING_DAYS = (
    f"(FROM security_daily SEMI JOIN ({EARLY_LISTINGS}) USING (permno))"
)
_EQUAL_WEIGHT_COMPARISON = f"""
    SELECT strategy, benchmark_name, portfolio_simple_return AS strategy_return, simple_return AS benchmark_return
    FROM study JOIN ({monthly_benchmark_sql(index_benchmark_sql("MARKET_EW", "ewretd"))}) USING (period_end)
"""

UNIVERSE_STUDY = f"""
    WITH study AS ({compound_returns_sql(_mix_returns_sql(with_trend_sql(panel_sql("2000-01-01", daily=_EARLY_LISTING_DAYS))))})
    SELECT strategy, benchmark_name, annualized_return, annualized_volatility, sharpe_ratio, max_drawdown,
           compared.* EXCLUDE (strategy, benchmark_name)
    FROM ({performance_summary_sql("FROM study")}) JOIN ({_relative_summary_sql(_EQUAL_WEIGHT_COMPARISON)}) compared USING (strategy)
"""

VOLATILITY_SCALED_BACKTEST = compound_returns_sql(f"""
    WITH risk AS (
        SELECT *, stddev_samp(log_return) OVER (PARTITION BY permno ORDER BY t ROWS 11 PRECEDING) * sqrt(12)
               AS volatility
        FROM ({panel_sql("2000-01-01")})
    ),
    schedule AS (
        SELECT period_end, lead(period_end) OVER (ORDER BY period_end) AS held_in
        FROM (SELECT DISTINCT period_end FROM ({weights(_SCORED_PANEL)}))
    ),
    held AS (
        SELECT strategy, held_in AS period_end, count(*) AS size,
               sum(abs(weight) * formed.volatility) / sum(abs(weight)) AS level,
               if(level = 0, 2, least(0.3 / level, 2)) AS scale,
               coalesce(sum(weight * (exp(later.log_return) - 1)), 0) AS earned
        FROM ({NET_WEIGHTS}) chosen JOIN schedule USING (period_end) JOIN risk formed USING (permno, period_end)
        LEFT JOIN risk later ON later.permno = chosen.permno AND later.period_end = held_in
        GROUP BY strategy, held_in
    ),
    slots AS (FROM (SELECT DISTINCT strategy FROM held), (SELECT DISTINCT period_end FROM risk))
    SELECT strategy, period_end, coalesce(scale * earned, 0) AS portfolio_simple_return,
           coalesce(size, 0) AS num_holdings, coalesce(level, 0) AS holdings_volatility,
           coalesce(scale, 0) AS exposure, coalesce(earned, 0) AS unscaled_return
    FROM slots LEFT JOIN held USING (strategy, period_end)
""")

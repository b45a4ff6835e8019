"""DuckDB SQL equivalents of the correlations and regression inputs in ``models``."""

from rankfolio.plans.benchmarks_sql import MONTHLY_BENCHMARK_RETURNS
from rankfolio.plans.long_short_sql import LONG_SHORT_BACKTEST
from rankfolio.plans.macro_sql import STORED_SERIES
from rankfolio.plans.panels_sql import MONTHLY_PANEL, correlation_sql
from rankfolio.plans.trend_sql import TREND_WEIGHTS

_MACRO_PAIRS = f"""
    WITH levels AS (
        SELECT series_id, last_day(obs_date) AS period_end, arg_max(obs_value, obs_date) AS level
        FROM ({STORED_SERIES}) WHERE obs_value IS NOT NULL GROUP BY ALL
    ),
    changes AS (
        SELECT *, round(level - lag(level) OVER (PARTITION BY series_id ORDER BY period_end), 9) AS macro FROM levels
    )
    SELECT strategy, series_id, period_end, macro, portfolio_simple_return AS strategy_return
    FROM changes JOIN ({LONG_SHORT_BACKTEST}) USING (period_end) WHERE macro IS NOT NULL
"""

MACRO_CORRELATIONS = f"""
    SELECT strategy, series_id, count(*) AS pairs,
           CASE WHEN count(*) >= 3 THEN {correlation_sql("strategy_return", "macro")} END AS correlation
    FROM ({_MACRO_PAIRS}) GROUP BY strategy, series_id
"""

MACRO_REGRESSION_ROWS = f"""
    SELECT strategy, series_id, strategy_return, simple_return AS market, macro
    FROM ({_MACRO_PAIRS}) JOIN ({MONTHLY_BENCHMARK_RETURNS}) USING (period_end) WHERE benchmark_name = 'MARKET_VW'
"""

QUALIFIER_OUTCOMES = f"""
    SELECT DISTINCT q.permno, q.period_end, trend, exp(log_return) - 1 AS realized_return
    FROM ({TREND_WEIGHTS}) q LEFT JOIN ({MONTHLY_PANEL}) p
         ON p.permno = q.permno AND p.period_end = last_day(q.period_end + 1)
"""

CROSS_SECTION_ROWS = f"""
    SELECT period_end, realized_return, trend, bm, roe FROM ({QUALIFIER_OUTCOMES}) q
    ASOF LEFT JOIN (SELECT DISTINCT * FROM firm_ratios) r ON q.permno = r.permno AND period_end >= public_date
"""

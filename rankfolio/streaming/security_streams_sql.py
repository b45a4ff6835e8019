"""DuckDB batch queries equivalent to the final outputs of ``security_streams``."""

from rankfolio.plans.securities_sql import MAIN_EXCHANGE_DAYS, TOTAL_RETURN_COLUMNS
from rankfolio.plans.trend_sql import TREND_WEIGHTS

TOTAL_RETURNS = f"""
    SELECT d.permno, trade_date, ret AS simple_return, dlret, dlstcd, {TOTAL_RETURN_COLUMNS}
    FROM ({MAIN_EXCHANGE_DAYS}) d LEFT JOIN (SELECT DISTINCT * FROM security_delistings) e
         ON d.permno = e.permno AND trade_date = dlstdt
"""

MONTHLY_RETURNS = f"""
    SELECT permno, last_day(trade_date) AS period_end, count(*) AS trading_days, sum(total_log_return) AS log_return,
           abs(arg_max(prc, trade_date)) AS last_price
    FROM ({TOTAL_RETURNS}) JOIN ({MAIN_EXCHANGE_DAYS}) USING (permno, trade_date)
    WHERE trade_date > DATE '1970-01-01' GROUP BY ALL
"""

CURRENT_TREND_BANDS = f"""
    SELECT strategy, permno, period_end, trend, rank_pos, weight
    FROM ({TREND_WEIGHTS}) QUALIFY period_end = max(period_end) OVER ()
"""

"""DuckDB SQL equivalents of the jobs in ``universes``."""

from rankfolio.plans.prices_sql import CLEAN_BARS
from rankfolio.plans.securities_sql import MAIN_EXCHANGE_DAYS

CONTINUOUS_HISTORY = f"""
    WITH bars AS (
        SELECT *, adj_close IS NOT NULL AND date_diff('month', bar_time, max(bar_time) OVER ()) < 120 AS counts
        FROM ({CLEAN_BARS})
    )
    SELECT ticker, min(bar_time)::DATE AS first_bar_date, count(*) FILTER (counts) AS priced_bars
    FROM bars GROUP BY ticker HAVING count(DISTINCT last_day(bar_time)) FILTER (counts) = 120
"""

AVERAGE_PRICE = f"""
    SELECT ticker, avg(close_price) AS average_close, count(close_price) AS priced_bars
    FROM ({CLEAN_BARS}) WHERE bar_time > TIMESTAMP '2016-02-01' GROUP BY ticker HAVING round(average_close, 9) >= 5
"""

EARLY_LISTINGS = f"""
    SELECT permno, min(trade_date) AS first_listed, abs(arg_min(prc, trade_date)) AS first_price
    FROM ({MAIN_EXCHANGE_DAYS}) GROUP BY permno HAVING first_listed < DATE '2019-02-01' AND first_price >= 5
"""

ESTABLISHED_TICKERS = f"""
    SELECT ticker, first_bar_date, average_close FROM ({CONTINUOUS_HISTORY}) JOIN ({AVERAGE_PRICE}) USING (ticker)
"""

DISTINCT_ASSETS = f"SELECT DISTINCT permno FROM ({MAIN_EXCHANGE_DAYS})"

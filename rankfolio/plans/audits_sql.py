"""DuckDB reference queries for the ``audits`` jobs."""

from rankfolio.plans.prices_sql import BAR_RETURNS, CLEAN_BARS
from rankfolio.plans.securities_sql import (
    DAILY_EXTRACT,
    DELISTINGS_EXTRACT,
    MAIN_EXCHANGE_DAYS,
)

BAR_QUALITY = f"""
    WITH versions AS (SELECT ticker, bar_time, count(DISTINCT [adj_close]) AS prices FROM price_bars GROUP BY ALL),
    counted AS (
        SELECT *, bar_time::DATE - lag(bar_time::DATE) OVER (PARTITION BY ticker ORDER BY bar_time) AS gap
        FROM ({CLEAN_BARS}) JOIN versions USING (ticker, bar_time)
    )
    SELECT ticker, ticker IN (SELECT ticker FROM loaded_tickers) AS is_loaded,
           sum(stored_copies)::BIGINT AS stored_rows, count(*) AS bars, count(*) FILTER (prices > 1) AS restated_bars,
           count(*) FILTER (adj_close IS NULL) AS missing_prices,
           count(*) FILTER (adj_close <= 0) AS nonpositive_prices,
           count(*) FILTER (high_price < low_price) AS inverted_ranges, max(gap)::INT AS longest_gap_days
    FROM counted GROUP BY ticker
"""

DELISTING_OUTCOMES = f"""
    SELECT e.permno, delisting_date, dlstcd, dlret, trade_date AS last_trade_date,
           CASE WHEN trade_date IS DISTINCT FROM delisting_date THEN 'no_daily_row'
                WHEN dlret IS NULL THEN 'missing_return' WHEN dlret < -1 THEN 'invalid_return'
                WHEN dlret = -1 THEN 'total_loss' ELSE 'applied' END AS fate
    FROM ({DELISTINGS_EXTRACT}) e
    ASOF LEFT JOIN ({MAIN_EXCHANGE_DAYS}) d ON e.permno = d.permno AND delisting_date >= trade_date
    WHERE dlstcd IS DISTINCT FROM 100
"""

NAME_COVERAGE = f"""
    WITH days AS (
        SELECT d.permno, trade_date, count(namedt) AS matches, list(ticker) AS tickers
        FROM ({MAIN_EXCHANGE_DAYS}) d LEFT JOIN (SELECT DISTINCT * FROM security_names) n
             ON d.permno = n.permno AND trade_date BETWEEN namedt AND nameenddt
        GROUP BY ALL
    )
    SELECT permno, count(*) AS trading_days, count(*) FILTER (matches = 0) AS unnamed_days,
           count(*) FILTER (matches > 1) AS multiplied_days, min(trade_date) FILTER (matches <> 1) AS first_bad_date,
           list_unique(flatten(list(tickers)))::BIGINT AS ticker_count
    FROM days GROUP BY permno
"""

SOURCE_RECONCILIATION = f"""
    WITH days AS (
        SELECT DISTINCT permno, ticker, trade_date, simple_return
        FROM ({DAILY_EXTRACT}) WHERE ticker IS NOT NULL AND simple_return > -1
    ),
    quotes AS (
        SELECT ticker, bar_time::DATE AS trade_date, first(daily_return ORDER BY bar_time) AS daily_return
        FROM ({BAR_RETURNS}) GROUP BY ALL
    )
    SELECT permno, ticker, count(*) AS security_days, count(daily_return) AS matched_days,
           count(*) FILTER (round(abs(simple_return - daily_return), 9) > 0.01) AS mismatched_days,
           max(abs(simple_return - daily_return)) AS max_difference
    FROM days LEFT JOIN quotes USING (ticker, trade_date) GROUP BY ALL
"""

TICKER_FAMILIES = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.permno AS source, b.permno AS target
        FROM security_names a JOIN security_names b USING (ticker) WHERE ticker <> ''
    ),
    reached(permno, other) AS (
        SELECT permno, permno FROM security_names
        UNION SELECT permno, target FROM reached JOIN links ON other = source
    ),
    members AS (SELECT permno, min(other) AS family_id FROM reached GROUP BY permno),
    families AS (
        SELECT family_id, count(DISTINCT permno) AS family_size, count(DISTINCT nullif(ticker, '')) AS family_tickers
        FROM members JOIN security_names USING (permno) GROUP BY family_id
    )
    SELECT permno, family_id, family_size, family_tickers FROM members JOIN families USING (family_id)
"""

"""DuckDB SQL equivalents of ``securities``."""

MAIN_EXCHANGE_DAYS = """
    SELECT DISTINCT * FROM security_daily WHERE trade_date >= DATE '1950-01-01' AND hexcd IN (1, 2, 3)
"""

TOTAL_RETURN_COLUMNS = """
    CASE WHEN simple_return > -1 AND dlret >= -1 THEN (1 + simple_return) * (1 + dlret) - 1
         WHEN simple_return > -1 THEN simple_return WHEN dlret >= -1 THEN dlret END AS total_return,
    CASE WHEN total_return > -1 THEN ln(1 + total_return) END AS total_log_return
"""

DAILY_EXTRACT = f"""
    SELECT d.permno, n.ticker, n.comnam AS company_name, trade_date, ret AS simple_return, prc AS price,
           hexcd AS exchange_code,
           CASE WHEN ret > -1 THEN ln(1 + ret) WHEN ret IS NOT NULL THEN -99.999999 END AS log_return
    FROM ({MAIN_EXCHANGE_DAYS}) d LEFT JOIN (SELECT DISTINCT * FROM security_names) n
         ON d.permno = n.permno AND trade_date BETWEEN namedt AND nameenddt
"""

DELISTINGS_EXTRACT = """
    SELECT DISTINCT permno, dlstdt AS delisting_date, dlret, dlretx, dlstcd, dlprc
    FROM security_delistings WHERE dlstdt >= DATE '1950-01-01'
"""

RATIOS_EXTRACT = f"""
    SELECT DISTINCT permno, public_date, pe_exi AS pe_ratio, bm AS book_to_market_ratio, roe, capital_ratio,
           ps AS price_to_sales_ratio
    FROM firm_ratios WHERE public_date >= DATE '1950-01-01' AND permno IN (SELECT permno FROM ({MAIN_EXCHANGE_DAYS}))
"""

TOTAL_RETURNS = f"""
    SELECT d.*, dlret, dlretx, dlstcd, dlprc, {TOTAL_RETURN_COLUMNS}
    FROM ({DAILY_EXTRACT}) d LEFT JOIN ({DELISTINGS_EXTRACT}) e ON d.permno = e.permno AND trade_date = delisting_date
"""

_STORED_TABLES = {
    "daily": DAILY_EXTRACT,
    "delistings": DELISTINGS_EXTRACT,
    "ratios": RATIOS_EXTRACT,
    "merged": TOTAL_RETURNS,
}
ROWS_PER_ASSET = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, permno, count(*) AS row_count FROM ({query}) GROUP BY permno"
    for name, query in _STORED_TABLES.items()
)

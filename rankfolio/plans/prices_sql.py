"""DuckDB SQL equivalents of ``prices``."""

BAR_VALUE_COLUMNS = "open_price, high_price, low_price, close_price, volume, adj_close"


def with_returns_sql(bars_sql: str) -> str:
    """Add bar-to-bar returns to a query with one row per ticker and timestamp."""
    return f"""
        WITH filled AS (
            SELECT *, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY bar_time) AS padded
            FROM ({bars_sql})
        )
        SELECT * EXCLUDE (padded),
               padded / nullif(lag(padded) OVER w, 0) - 1 AS daily_return,
               CASE WHEN adj_close > 0 AND lag(adj_close) OVER w > 0
                    THEN ln(adj_close) - ln(lag(adj_close) OVER w) END AS log_return
        FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY bar_time)
    """


CLEAN_BARS = """
    SELECT *, count(*) OVER (PARTITION BY ticker, bar_time) AS stored_copies
    FROM price_bars QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY loaded_at) = 1
"""

BAR_RETURNS = with_returns_sql(
    f"SELECT ticker, bar_time, adj_close FROM ({CLEAN_BARS})"
)

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count FROM {table}"
    for table in ("price_bars", "loaded_tickers", "failed_tickers")
)

AVAILABLE_TICKERS = (
    "SELECT ticker, row_number() OVER (ORDER BY ticker) AS sort_no FROM loaded_tickers"
)

TICKER_HISTORY = """
    SELECT row_number() OVER (ORDER BY bar_time, loaded_at) AS row_no, * FROM price_bars WHERE ticker = 'MKTFUND'
"""

AVAILABLE_HISTORY = (
    "SELECT * FROM price_bars WHERE ticker IN (SELECT ticker FROM loaded_tickers)"
)

PACKED_PANEL = f"""
    SELECT bar_time, count(*)::INT AS ticker_count,
           list(ticker ORDER BY ticker) AS tickers, list(adj_close ORDER BY ticker) AS adj_closes
    FROM ({CLEAN_BARS}) WHERE ticker IN (SELECT ticker FROM loaded_tickers) GROUP BY bar_time
"""

WIDE_PANEL = f"""
    WITH bars AS ({BAR_RETURNS}),
    profiles AS (
        SELECT ticker, count(*) AS size, size > max(bar_time)::DATE - min(bar_time)::DATE + 1 AS is_intraday
        FROM bars GROUP BY ticker
    ),
    sheets AS (
        SELECT ticker, (row_number() OVER (ORDER BY is_intraday, size, ticker) - 1) // if(is_intraday, 1, 32) AS sheet
        FROM profiles
    ),
    times AS (SELECT DISTINCT sheet, bar_time FROM bars JOIN sheets USING (ticker))
    SELECT bar_time, sheet, NULL::VARCHAR[] AS tickers, list(daily_return ORDER BY ticker) AS cells
    FROM times JOIN sheets USING (sheet) LEFT JOIN bars USING (ticker, bar_time) GROUP BY bar_time, sheet
    UNION ALL SELECT NULL, sheet, list(ticker ORDER BY ticker), NULL FROM sheets GROUP BY sheet
"""

RESAMPLED_BARS = f"""
    WITH dated AS (
        SELECT *, min(bar_time) OVER (PARTITION BY ticker) AS first_time,
               if(frequency = 'week', date_diff('day', date_trunc('week', first_time), bar_time) // 7,
                  (date_diff('month', first_time, bar_time) + 5) // 6) AS step
        FROM ({with_returns_sql(CLEAN_BARS)}), (VALUES ('week'), ('six_months')) lengths(frequency)
    ),
    grid AS (
        SELECT ticker, frequency, first_time, unnest(generate_series(0, max(step))) AS step
        FROM dated GROUP BY ticker, frequency, first_time
    ),
    merged AS (
        SELECT ticker, frequency,
               if(frequency = 'week', date_trunc('week', first_time)::DATE + (7 * step + 6)::INT,
                  last_day(first_time + to_months(6 * step))) AS period_end,
               count(bar_time) AS bars, arg_min(open_price, bar_time) AS open_price, max(high_price) AS high_price,
               min(low_price) AS low_price, arg_max(close_price, bar_time) AS close_price,
               sum(volume)::BIGINT AS volume, arg_max(adj_close, bar_time) AS adj_close,
               coalesce(sum(log_return), 0) AS summed_log_return
        FROM grid LEFT JOIN dated USING (ticker, frequency, first_time, step) GROUP BY ALL
    )
    SELECT * EXCLUDE (summed_log_return),
           CASE WHEN adj_close > 0 AND lag(adj_close) OVER w > 0
                THEN ln(adj_close / lag(adj_close) OVER w) END AS period_return, summed_log_return
    FROM merged WINDOW w AS (PARTITION BY ticker, frequency ORDER BY period_end)
"""

_CALENDAR_PERIODS = f"""
    WITH bars AS (
        SELECT *, date_trunc(frequency, bar_time) AS period_start
        FROM ({BAR_RETURNS}), (VALUES ('month', 1), ('quarter', 3), ('year', 12)) f(frequency, months)
    ),
    grid AS (
        SELECT ticker, frequency, months,
               unnest(generate_series(min(period_start), max(period_start), to_months(months))) AS period_start
        FROM bars GROUP BY ticker, frequency, months
    )
    SELECT ticker, frequency, (period_start + to_months(months))::DATE - 1 AS period_end,
           coalesce(sum(log_return), 0) AS log_return, arg_max(adj_close, bar_time) AS adj_close
    FROM grid LEFT JOIN bars USING (ticker, frequency, months, period_start) GROUP BY ALL
"""

CALENDAR_PERIOD_RETURNS = (
    f"SELECT ticker, frequency, period_end, log_return FROM ({_CALENDAR_PERIODS})"
)

PERIOD_PRICE_RETURNS = f"""
    WITH filled AS (
        SELECT *, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker, frequency ORDER BY period_end) AS padded
        FROM ({_CALENDAR_PERIODS})
    )
    SELECT ticker, frequency, period_end, adj_close,
           CASE WHEN adj_close > 0 AND lag(adj_close) OVER w > 0
                THEN ln(adj_close / lag(adj_close) OVER w) END AS adj_close_log_return,
           padded / nullif(lag(padded) OVER w, 0) - 1 AS adj_close_simple_return
    FROM filled WINDOW w AS (PARTITION BY ticker, frequency ORDER BY period_end)
"""

SEMIANNUAL_RETURNS = f"""
    WITH bars AS (
        SELECT *, date_trunc('month', min(bar_time) OVER (PARTITION BY ticker)) AS anchor,
               (date_diff('month', anchor, bar_time) + 5) // 6 AS half
        FROM ({BAR_RETURNS})
    ),
    grid AS (SELECT ticker, anchor, unnest(generate_series(0, max(half))) AS half FROM bars GROUP BY ticker, anchor)
    SELECT ticker, last_day(anchor + to_months(6 * half)) AS period_end, coalesce(sum(log_return), 0) AS log_return
    FROM grid LEFT JOIN bars USING (ticker, anchor, half) GROUP BY ALL
"""

TICKER_DRAWDOWNS = f"""
    WITH bars AS (
        SELECT ticker, bar_time, adj_close, max(adj_close) OVER (PARTITION BY ticker ORDER BY bar_time) AS peak,
               adj_close / peak - 1 AS drawdown
        FROM ({CLEAN_BARS}) WHERE adj_close > 0
    ),
    troughs AS (
        SELECT * FROM bars WHERE drawdown < 0
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(drawdown, 12), bar_time) = 1
    )
    SELECT ticker, min(b.drawdown) AS max_drawdown,
           max(b.bar_time) FILTER (b.bar_time < t.bar_time AND b.adj_close = t.peak) AS peak_time,
           any_value(t.bar_time) AS trough_time,
           min(b.bar_time) FILTER (b.bar_time > t.bar_time AND b.adj_close >= t.peak) AS recovery_time
    FROM bars b LEFT JOIN troughs t USING (ticker) GROUP BY ticker
"""

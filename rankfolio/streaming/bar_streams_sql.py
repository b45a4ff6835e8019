"""Batch DuckDB SQL equivalents of the ``bar_streams`` output tables."""

from rankfolio.plans.ingest_sql import DEDUPLICATED_PAYLOAD_BARS
from rankfolio.plans.prices_sql import CLEAN_BARS

PAYLOAD_BARS = DEDUPLICATED_PAYLOAD_BARS

DAILY_BARS = f"""
    SELECT ticker, bar_time::DATE AS trade_date, arg_min(open_price, bar_time) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, bar_time) AS close_price,
           sum(volume)::BIGINT AS volume, arg_max(adj_close, bar_time) AS adj_close, count(*) AS bars
    FROM ({CLEAN_BARS}) GROUP BY ALL
"""

LATEST_RETURNS = """
    WITH bars AS (
        SELECT ticker, bar_time, arg_min(adj_close, loaded_at) AS adj_close
        FROM price_bars WHERE adj_close > 0 GROUP BY ALL
    )
    SELECT *, lag(bar_time) OVER w AS previous_time, lag(adj_close) OVER w AS previous_adj_close,
           adj_close / previous_adj_close - 1 AS simple_return, ln(adj_close / previous_adj_close) AS log_return
    FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY bar_time) QUALIFY lead(bar_time) OVER w IS NULL
"""

"""DuckDB SQL equivalents of the ``maintenance`` plans."""

STORE_INVENTORY = """
    WITH stored AS (
        SELECT 'price_bars' AS table_name, ticker FROM price_bars
        UNION ALL SELECT 'loaded_tickers', ticker FROM loaded_tickers
        UNION ALL SELECT 'failed_tickers', ticker FROM failed_tickers
    )
    SELECT table_name, 'ticker' AS key_column, sum(size)::BIGINT AS row_count, count(*) AS key_count,
           max(size) AS largest_key_rows
    FROM (SELECT table_name, ticker, count(*) AS size FROM stored GROUP BY ALL) GROUP BY table_name
"""

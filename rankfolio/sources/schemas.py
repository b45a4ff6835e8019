"""Declared schemas of the source tables. Every ``timestamp_ntz`` is in UTC."""

BAR_VALUE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "adj_close",
)
BAR_VALUE_FIELDS = "open_price double, high_price double, low_price double, close_price double, volume bigint, adj_close double"

SOURCE_SCHEMAS = {
    "price_bars": f"ticker string, bar_time timestamp_ntz, {BAR_VALUE_FIELDS}, loaded_at timestamp_ntz",
    "chart_payloads": "payload_id bigint, ticker string, chunk_no int, fetched_at timestamp_ntz, body string",
    "loaded_tickers": "ticker string",
    "failed_tickers": "ticker string, error_text string",
    "symbol_files": "file_path string, list_name string, file_type string, body string",
    "security_daily": "permno bigint, trade_date date, ret double, prc double, hexcd int",
    "security_names": "permno bigint, ticker string, comnam string, namedt date, nameenddt date",
    "security_delistings": "permno bigint, dlstdt date, dlret double, dlretx double, dlstcd int, dlprc double",
    "firm_ratios": (
        "permno bigint, public_date date, pe_exi double, bm double, roe double, capital_ratio double, ps double"
    ),
    "market_index": "trade_date date, vwretd double, ewretd double",
    "macro_files": "download_id bigint, series_id string, series_name string, fetched_at timestamp_ntz, body string",
    "option_quotes": (
        "permno bigint, quote_date date, expiry_date date, option_type string, strike double, implied_vol double, "
        "delta double, volume bigint"
    ),
    "security_shares": "permno bigint, shares_date date, shares_outstanding bigint",
}

# Load jobs store each bar with returns computed over the series it was fetched in.
STORED_BAR_SCHEMA = (
    f"{SOURCE_SCHEMAS['price_bars']}, daily_return double, log_return double"
)

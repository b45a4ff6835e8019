"""DuckDB SQL equivalents of the ``ingest`` plans."""

from rankfolio.plans.prices_sql import BAR_VALUE_COLUMNS, with_returns_sql

SYMBOL_LISTS = r"""
    WITH files AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM symbol_files),
    lists AS (
        SELECT file_path, list_name,
               CASE WHEN file_type = 'txt' THEN regexp_split_to_array(body, '\r\n|\r|\n')
                    WHEN file_type = 'json' AND json_type(document) = 'ARRAY'
                         AND list_has_all(['VARCHAR', 'NULL'], json_type(document, '$[*]'))
                    THEN json_extract_string(document, '$[*]') END AS entries
        FROM files
    ),
    entries AS (
        SELECT file_path, list_name, generate_subscripts(entries, 1) AS place,
               regexp_replace(unnest(entries), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS symbol
        FROM lists
    )
    SELECT file_path, (row_number() OVER (PARTITION BY file_path ORDER BY place))::INT AS entry_no, list_name, symbol,
           (count(DISTINCT nullif(list_name, 'all')) OVER (PARTITION BY symbol))::INT AS exchange_count
    FROM entries WHERE symbol <> ''
"""

PENDING_SYMBOLS = f"""
    SELECT DISTINCT s.symbol AS ticker, f.ticker IS NOT NULL AS is_retry, f.error_text AS first_error
    FROM ({SYMBOL_LISTS}) s JOIN symbol_files USING (file_path, list_name)
    LEFT JOIN failed_tickers f ON f.ticker = s.symbol
    WHERE list_name = 'all' AND file_type = 'txt' AND s.symbol NOT IN (SELECT ticker FROM loaded_tickers)
"""

_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_NUMERIC_TYPES = f"{_INTEGER_TYPES}, 'DOUBLE'"
_ARRAY_FIELDS = {
    "seconds": ("timestamp", "BIGINT"),
    "open_price": ("indicators.quote[0].open", "DOUBLE"),
    "high_price": ("indicators.quote[0].high", "DOUBLE"),
    "low_price": ("indicators.quote[0].low", "DOUBLE"),
    "close_price": ("indicators.quote[0].close", "DOUBLE"),
    "volume": ("indicators.quote[0].volume", "BIGINT"),
    "adjusted": ("indicators.adjclose[0].adjclose", "DOUBLE"),
}
_ELEMENT_TYPES_VALID = " AND ".join(
    f"list_has_all(['NULL', {_INTEGER_TYPES if element_type == 'BIGINT' else _NUMERIC_TYPES}], "
    f"json_type(document, '$.chart.result[*].{path.replace('[0]', '[*]')}[*]'))"
    for path, element_type in _ARRAY_FIELDS.values()
)
_EXTRACTED_ARRAYS = ", ".join(
    f"TRY_CAST(document -> '$.chart.result[0].{path}' AS {element_type}[]) AS {name}"
    for name, (path, element_type) in _ARRAY_FIELDS.items()
)

_PARSED_PAYLOADS = f"""
    WITH documents AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM chart_payloads),
    arrays AS (SELECT *, {_EXTRACTED_ARRAYS} FROM documents)
    SELECT *,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' OR NOT ({_ELEMENT_TYPES_VALID}) THEN 'malformed'
                WHEN json_type(document, '$.chart.error') = 'OBJECT' THEN 'provider_error'
                WHEN coalesce(len(seconds), 0) = 0 THEN 'empty'
                WHEN list_min(seconds) < -9223372036 OR list_max(seconds) > 9223372036 THEN 'malformed'
                WHEN list_bool_or([n <> len(seconds) FOR n IN [len(open_price), len(high_price), len(low_price),
                                   len(close_price), len(volume), nullif(len(adjusted), 0)]]) THEN 'malformed'
                ELSE 'ok' END AS status,
           CASE status WHEN 'malformed' THEN 'Malformed payload' WHEN 'empty' THEN 'Empty result'
                WHEN 'provider_error'
                THEN coalesce(nullif(document ->> '$.chart.error.description', ''), 'Provider error') END AS reason
    FROM arrays
"""

PAYLOAD_STATUS = f"""
    SELECT payload_id, ticker, status, reason, if(status = 'ok', len(seconds), 0)::INT AS raw_bars
    FROM ({_PARSED_PAYLOADS})
"""

PAYLOAD_BARS = f"""
    WITH places AS (
        SELECT payload_id, ticker, generate_subscripts(seconds, 1) AS place, unnest(seconds) AS second,
               unnest(open_price) AS open_price, unnest(high_price) AS high_price, unnest(low_price) AS low_price,
               unnest(close_price) AS close_price, unnest(volume) AS volume,
               unnest(if(len(adjusted) > 0, adjusted, close_price)) AS adj_close
        FROM ({_PARSED_PAYLOADS}) WHERE status = 'ok'
    )
    SELECT payload_id, ticker, make_timestamp(second * 1000000) AS bar_time, {BAR_VALUE_COLUMNS}
    FROM places WHERE second IS NOT NULL QUALIFY row_number() OVER (PARTITION BY payload_id, second ORDER BY place) = 1
"""

DEDUPLICATED_PAYLOAD_BARS = f"""
    SELECT ticker, bar_time, {BAR_VALUE_COLUMNS}, chunk_no, payload_id
    FROM ({PAYLOAD_BARS}) JOIN chart_payloads USING (payload_id, ticker)
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY chunk_no, payload_id) = 1
"""

_INVALID_PAYLOAD_TICKERS = f"""
    SELECT ticker, first(reason ORDER BY chunk_no, payload_id) AS reason
    FROM ({_PARSED_PAYLOADS}) WHERE status IN ('malformed', 'provider_error') GROUP BY ticker
"""

MERGED_CHUNKS = with_returns_sql(
    f"SELECT ticker, bar_time, {BAR_VALUE_COLUMNS} FROM ({DEDUPLICATED_PAYLOAD_BARS}) ANTI JOIN ({_INVALID_PAYLOAD_TICKERS}) USING (ticker)"
)

APPENDED_BARS = f"""
    SELECT * FROM ({MERGED_CHUNKS}) SEMI JOIN ({PENDING_SYMBOLS}) USING (ticker)
    ANTI JOIN price_bars USING (ticker, bar_time)
"""

STORED_HISTORY = f"""
    SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY bar_time, loaded_at) AS row_no, bar_time,
           {BAR_VALUE_COLUMNS}, daily_return, log_return
    FROM (FROM price_bars UNION ALL BY NAME FROM ({APPENDED_BARS}))
"""

LEDGERS = f"""
    WITH outcomes AS (
        SELECT ticker, if(ticker IN (SELECT ticker FROM ({MERGED_CHUNKS})), 'succeeded', 'failed') AS result,
               coalesce(reason, 'Empty result') AS reason
        FROM ({PENDING_SYMBOLS}) LEFT JOIN ({_INVALID_PAYLOAD_TICKERS}) USING (ticker)
    )
    SELECT ticker,
           l.ticker IS NOT NULL OR result IS NOT DISTINCT FROM 'succeeded' AS is_loaded,
           f.ticker IS NOT NULL OR result IS NOT DISTINCT FROM 'failed' AS is_failed,
           coalesce(result, 'untouched') AS outcome,
           CASE WHEN f.ticker IS NOT NULL THEN f.error_text WHEN result = 'failed' THEN reason END AS error_text
    FROM loaded_tickers l FULL JOIN failed_tickers f USING (ticker) FULL JOIN outcomes USING (ticker)
"""

"""DuckDB SQL equivalents of the ``macro`` plans."""

_VALID_ROWS = r"""
    WITH lines AS (
        SELECT * EXCLUDE (body), unnest(regexp_split_to_array(body, '\r?\n')) AS line,
               generate_subscripts(regexp_split_to_array(body, '\r?\n'), 1) AS line_no
        FROM macro_files WHERE starts_with(body, 'DATE,')
    ),
    fields AS (
        SELECT *, TRY_CAST(regexp_extract(line, '^(\d{4}-\d\d-\d\d)(,|$)', 1) AS DATE) AS obs_date,
               regexp_extract(split_part(line, ',', 2),
                              '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS number
        FROM lines
    )
    SELECT download_id, series_id, series_name, fetched_at, obs_date, TRY_CAST(number AS DOUBLE) AS obs_value
    FROM fields WHERE obs_date > fetched_at::DATE - 3650 AND obs_date <= fetched_at::DATE
    QUALIFY row_number() OVER (PARTITION BY download_id, obs_date ORDER BY line_no) = 1
"""

CURRENT_OBSERVATIONS = f"""
    SELECT series_id, obs_date, obs_value, series_name, download_id FROM ({_VALID_ROWS})
    QUALIFY rank() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, download_id DESC) = 1
"""

STORED_SERIES = f"SELECT * EXCLUDE (download_id) FROM ({CURRENT_OBSERVATIONS})"

SERIES_CATALOG = f"""
    WITH judged AS (
        SELECT series_id,
               CASE WHEN download_id IN (SELECT download_id FROM ({_VALID_ROWS})) THEN 'stored'
                    WHEN starts_with(body, 'DATE,') THEN 'empty' ELSE 'failed' END AS outcome
        FROM macro_files
    ),
    coverage AS (
        SELECT series_id, series_name, download_id, count(*) AS size,
               min(obs_date) AS first_obs_date, max(obs_date) AS last_obs_date
        FROM ({CURRENT_OBSERVATIONS}) GROUP BY ALL
    )
    SELECT series_id, series_name, download_id AS current_download_id,
           count(*) FILTER (outcome = 'stored') AS stored_downloads,
           count(*) FILTER (outcome = 'empty') AS empty_downloads,
           count(*) FILTER (outcome = 'failed') AS failed_downloads,
           coalesce(size, 0) AS observations, first_obs_date, last_obs_date
    FROM judged LEFT JOIN coverage USING (series_id) GROUP BY ALL
"""

"""Load raw files saved by a fetcher as rows of the corresponding source tables.

=================  ===========================================  =========================================
Table              Layout under the table directory             Example
=================  ===========================================  =========================================
symbol_files       ``**/<list name>_<anything>.txt`` or .json   ``east/east_symbols.json``
chart_payloads     ``<ticker>/<chunk number><anything>.json``   ``ABC%2FB/0.json`` for the ticker ABC/B
macro_files        ``<series id>/**/<series name>.csv``         ``GDP/2025-01-31/Real output.csv``
=================  ===========================================  =========================================

Names may be percent-encoded. A file's modification time is used as its fetch time, and its ID is a hash of its relative
path and modification time.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rankfolio.functions.periods import to_utc_timestamp_ntz

FILE_PATTERNS = {
    "symbol_files": "*.{txt,json}",
    "chart_payloads": "*.json",
    "macro_files": "*.csv",
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _extract_path_component(file_path: Column, pattern: str) -> Column:
    """Extract and percent-decode the path component captured by ``pattern``, preserving plus signs."""
    component = F.regexp_extract(file_path, pattern, 1)
    return F.coalesce(
        F.try_url_decode(F.replace(component, F.lit("+"), F.lit("%2B"))), component
    )


def load_files(
    reader: DataFrameReader | DataStreamReader, base_uri: str, table: str
) -> DataFrame:
    """Load one row per file under the fully qualified ``base_uri``, with the columns of all file-based tables."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": FILE_PATTERNS[table]}
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
        .load(base_uri)
    )
    file_path = F.regexp_replace("path", f"^{re.escape(base_uri)}/", "")
    file_id = F.xxhash64(file_path, "modificationTime")
    top_level_dir = _extract_path_component(file_path, r"^([^/]*)/")
    return files_df.withColumns(
        {
            "file_path": file_path,
            "file_type": _extract_path_component(file_path, r"\.([^./]+)$"),
            "list_name": _extract_path_component(file_path, r"(?:^|/)([^/_.]*)[^/]*$"),
            "payload_id": file_id,
            "ticker": top_level_dir,
            "chunk_no": F.zeroifnull(
                _extract_path_component(file_path, r"/(\d+)[^/]*$").try_cast("int")
            ),
            "download_id": file_id,
            "series_id": top_level_dir,
            "series_name": _extract_path_component(file_path, r"([^/]*)\.csv$"),
            "fetched_at": to_utc_timestamp_ntz(F.col("modificationTime")),
            "body": F.make_valid_utf8(F.col("content").cast("string")),
        }
    )

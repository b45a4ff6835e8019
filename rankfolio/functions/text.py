"""Cleaning and strict parsing of raw ingested text."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected_text",
}
_WRAPPER_KEYS = [secrets.token_hex(8), secrets.token_hex(8)]


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    return F.regexp_replace(text, _EDGE_WHITESPACE_PATTERN, "")


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double; null for anything else, including ``NaN`` and ``1d``, which a cast accepts."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; null for anything else."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_json_document(text: Column, data_type: str) -> Column:
    """Parse text as a single JSON value of type ``data_type``. Pass the result to ``extract_valid_document``.

    Spark stops parsing after the first value and ignores trailing content. To detect that, the text is wrapped in an
    array that must have exactly one element, inside a map that must have exactly its two random keys. Input that
    closes the array or map early cannot recreate that structure.
    """
    first_key, last_key = _WRAPPER_KEYS
    wrapped = F.concat(
        F.lit(f'{{"wrapper":{{"{first_key}":['), text, F.lit(f'],"{last_key}":[]}}}}')
    )
    return F.from_json(
        wrapped,
        f"wrapper map<string, array<{data_type}>>, rejected_text string",
        _STRICT_JSON_OPTIONS,
    )


def extract_valid_document(parsed: Column) -> Column:
    """Unwrap a ``parse_json_document`` result; null for truncated input, trailing content or a schema mismatch."""
    documents = F.get(F.map_values(parsed["wrapper"]), 0)
    is_wrapper_intact = (F.map_keys(parsed["wrapper"]) == F.lit(_WRAPPER_KEYS)) & (
        F.array_size(documents) == 1
    )
    return F.when(
        is_wrapper_intact & parsed["rejected_text"].isNull(), F.get(documents, 0)
    )


def is_json_string_or_null(value: Column) -> Column:
    """Check that a ``variant`` field is a string or null. A ``string`` field would also accept numbers and objects."""
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")

"""Parse chart payloads: JSON responses from a quote provider, each holding one ticker's bars as parallel arrays."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.functions.periods import fits_timestamp, from_epoch_seconds
from rankfolio.functions.text import (
    is_json_string_or_null,
    parse_json_document,
    extract_valid_document,
)
from rankfolio.sources.schemas import BAR_VALUE_COLUMNS

PAYLOAD_TYPE = """struct<chart: struct<
    error: struct<description: variant>,
    result: array<struct<
        timestamp: array<bigint>,
        indicators: struct<
            quote: array<struct<
                open: array<double>, high: array<double>, low: array<double>, close: array<double>,
                volume: array<bigint>>>,
            adjclose: array<struct<adjclose: array<double>>>>>>>>"""

# Maps each bar column to its source array in the quote struct.
_QUOTE_FIELD_BY_COLUMN = {
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "volume": "volume",
}

# Payload statuses, and the reasons recorded for rejected payloads.
OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
PROVIDER_ERROR = "provider_error"
EMPTY_REASON = "Empty result"
MALFORMED_REASON = "Malformed payload"
PROVIDER_ERROR_REASON = "Provider error"

# Sort order for deduplicating bars with the same timestamp; the first row is kept.
PRECEDENCE_COLUMNS = ("chunk_no", "payload_id", "position")

_ID_COLUMNS = ("payload_id", "ticker", "chunk_no")


def _extract_payload_fields(payloads: DataFrame) -> DataFrame:
    """Extract the error and the first result's arrays from each JSON body."""
    # Filters are not pushed through a generator, so each body is parsed once however often its fields are used.
    parsed_body = F.explode(F.array(parse_json_document(F.col("body"), PAYLOAD_TYPE)))
    chart = F.col("document.chart")
    result = F.get(chart["result"], 0)
    quote = F.get(result["indicators"]["quote"], 0)
    adj_close = F.get(result["indicators"]["adjclose"], 0)["adjclose"]
    description = chart["error"]["description"]
    document = extract_valid_document(F.col("parsed"))
    documents_df = payloads.select(
        *_ID_COLUMNS, parsed_body.alias("parsed")
    ).withColumn("document", document)
    return documents_df.select(
        *_ID_COLUMNS,
        (F.isnotnull("document") & is_json_string_or_null(description)).alias(
            "is_well_formed"
        ),
        chart["error"].isNotNull().alias("has_error"),
        description.try_cast("string").alias("description"),
        result["timestamp"].alias("seconds"),
        *[
            quote[field].alias(column)
            for column, field in _QUOTE_FIELD_BY_COLUMN.items()
        ],
        # Fall back to the close only when the whole adjusted series is missing, never for individual nulls.
        F.when(F.array_size(adj_close) > 0, adj_close)
        .otherwise(quote["close"])
        .alias("adj_close"),
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse and validate each payload without raising on invalid input.

    Each row keeps its ID columns and gains ``status``, ``reason``, ``raw_bars``, the ``seconds`` array, and one array
    per bar value column. A timestamp outside the years 1677 to 2262 marks the whole payload as malformed, so no bar is
    silently dropped.
    """
    bar_count = F.array_size("seconds")
    has_length_mismatch = reduce(
        or_, [F.array_size(column) != bar_count for column in BAR_VALUE_COLUMNS]
    )
    has_invalid_timestamp = ~fits_timestamp(F.array_min("seconds")) | ~fits_timestamp(
        F.array_max("seconds")
    )
    status = (
        F.when(~F.col("is_well_formed"), MALFORMED)
        .when(F.col("has_error"), PROVIDER_ERROR)
        .when(bar_count.isNull() | (bar_count == 0), EMPTY)
        .when(has_length_mismatch | has_invalid_timestamp, MALFORMED)
        .otherwise(OK)
    )
    provider_reason = F.when(
        F.col("description") != "", F.col("description")
    ).otherwise(PROVIDER_ERROR_REASON)
    reason = (
        F.when(F.col("status") == PROVIDER_ERROR, provider_reason)
        .when(F.col("status") == MALFORMED, MALFORMED_REASON)
        .when(F.col("status") == EMPTY, EMPTY_REASON)
    )
    raw_bars = F.when(F.col("status") == OK, bar_count).otherwise(0)
    validated_df = _extract_payload_fields(payloads).withColumn("status", status)
    return validated_df.select(
        *_ID_COLUMNS,
        "status",
        reason.alias("reason"),
        raw_bars.alias("raw_bars"),
        "seconds",
        *BAR_VALUE_COLUMNS,
    )


def explode_bars(parsed_df: DataFrame) -> DataFrame:
    """Explode valid payloads into one bar per ``position`` with a non-null timestamp, without deduplicating."""
    exploded_df = parsed_df.filter(F.col("status") == OK).select(
        *_ID_COLUMNS,
        *BAR_VALUE_COLUMNS,
        F.posexplode("seconds").alias("position", "second"),
    )
    return exploded_df.filter("second IS NOT NULL").select(
        *_ID_COLUMNS,
        "position",
        from_epoch_seconds(F.col("second")).alias("bar_time"),
        *[F.get(column, "position").alias(column) for column in BAR_VALUE_COLUMNS],
    )


def find_failed_tickers(parsed_df: DataFrame) -> DataFrame:
    """Return tickers with a history gap from a malformed chunk or provider error, with the first failure reason."""
    failed_df = parsed_df.filter(F.col("status").isin(MALFORMED, PROVIDER_ERROR))
    return failed_df.groupBy("ticker").agg(
        F.min_by("reason", F.struct("chunk_no", "payload_id")).alias("reason")
    )


def add_ticker_errors(parsed_df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return each ticker with ``error_text``: why its history is missing or incomplete, or null if it is complete."""
    has_bar = F.exists("seconds", lambda second: second.isNotNull())
    valid_df = parsed_df.filter((F.col("status") == OK) & has_bar)
    has_bars_df = valid_df.select("ticker", F.lit(True).alias("has_bars")).distinct()
    joined_df = tickers.join(find_failed_tickers(parsed_df), "ticker", "left").join(
        has_bars_df, "ticker", "left"
    )
    return joined_df.select(
        "ticker",
        F.coalesce("reason", F.when(F.isnull("has_bars"), EMPTY_REASON)).alias(
            "error_text"
        ),
    )

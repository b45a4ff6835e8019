"""Parse symbol lists: text files with one symbol per line, or JSON arrays of strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.functions.text import (
    is_json_string_or_null,
    parse_json_document,
    trim_white_space,
    extract_valid_document,
)
from rankfolio.operators.skew import skew_join

# The list that spans all exchanges. Every other list name is an exchange.
COMBINED_LIST_NAME = "all"


def _with_entries(files: DataFrame) -> DataFrame:
    """Add an ``entries`` column with each file's raw entries, or null if the file cannot be parsed."""
    is_json = F.col("file_type") == "json"
    parsed_df = files.withColumn(
        "parsed", parse_json_document(F.when(is_json, F.col("body")), "array<variant>")
    )
    elements = extract_valid_document(F.col("parsed"))
    entries = F.when(F.col("file_type") == "txt", F.split("body", r"\r\n|\r|\n")).when(
        F.forall(elements, is_json_string_or_null), elements.cast("array<string>")
    )
    return parsed_df.withColumn("entries", entries)


def parse_symbols(files: DataFrame) -> DataFrame:
    """Return one row per trimmed, non-blank entry, numbered from 1 per file, without deduplicating or casting."""
    symbols = F.filter(
        F.transform("entries", trim_white_space), lambda symbol: symbol != ""
    )
    exploded_df = _with_entries(files).select(
        "file_path", "list_name", F.posexplode(symbols).alias("position", "symbol")
    )
    return exploded_df.select(
        "file_path", (F.col("position") + 1).alias("entry_no"), "list_name", "symbol"
    )


def find_unparseable_files(files: DataFrame) -> DataFrame:
    """Return the files that cannot be parsed, each with its failure reason."""
    reason = (
        F.when(F.col("body").isNull(), "No content")
        .when(F.col("file_type") == "json", "Not a JSON array of strings")
        .otherwise("Unknown file type")
    )
    return (
        _with_entries(files)
        .filter("entries IS NULL")
        .select("file_path", "list_name", reason.alias("reason"))
    )


def with_exchange_count(symbols: DataFrame) -> DataFrame:
    """Add the number of exchanges that list each symbol."""
    listings = symbols.filter(F.col("list_name") != COMBINED_LIST_NAME)
    counts = listings.groupBy("symbol").agg(
        F.count_distinct("list_name").cast("int").alias("exchange_count")
    )
    return skew_join(symbols, counts, ["symbol"], "left").fillna(0, "exchange_count")


def get_listed_tickers(files: DataFrame) -> DataFrame:
    """Return the distinct tickers in the combined text lists, which determine the tickers a price load requests."""
    combined_df = files.filter(
        (F.col("list_name") == COMBINED_LIST_NAME) & (F.col("file_type") == "txt")
    )
    return parse_symbols(combined_df).select(F.col("symbol").alias("ticker")).distinct()

"""Parse economic series downloads. Each CSV body is a snapshot of a series' full history as of its fetch time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.functions.text import parse_decimal, parse_iso_date, trim_white_space

HEADER_PREFIX = "DATE,"
LINE_SCHEMA = "date_text string, value_text string"
HISTORY_DAYS = 3650

# Download outcomes.
STORED = "stored"
EMPTY = "empty"
FAILED = "failed"

_UNQUOTED_CSV_OPTIONS = {"quote": "", "lineSep": "\n"}


def _split_body_lines() -> Column:
    return F.split("body", r"\r?\n")


def _fields(line: Column) -> Column:
    return F.from_csv(
        F.substring_index(line, ",", 2), LINE_SCHEMA, _UNQUOTED_CSV_OPTIONS
    )


def _is_in_history_window(obs_date: Column, history_days: int) -> Column:
    return F.date_diff(F.to_date("fetched_at"), obs_date).between(0, history_days - 1)


def classify_downloads(
    downloads_df: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Replace the ``body`` column with an ``outcome`` column.

    The outcome is ``failed`` if the header is missing, ``empty`` if no date falls in the history window, and
    ``stored`` otherwise.
    """
    has_header = F.col("body").startswith(HEADER_PREFIX)
    has_rows = F.exists(
        _split_body_lines(),
        lambda line: _is_in_history_window(
            parse_iso_date(F.substring_index(line, ",", 1)), history_days
        ),
    )
    outcome = (
        F.when(has_header & has_rows, STORED).when(has_header, EMPTY).otherwise(FAILED)
    )
    return downloads_df.withColumn("outcome", outcome).drop("body")


def get_latest_valid_downloads(classified_df: DataFrame) -> DataFrame:
    """Return the latest valid, non-empty download per series by fetch time, breaking ties by download ID."""
    latest_first_window = Window.partitionBy("series_id").orderBy(
        F.desc("fetched_at"), F.desc("download_id")
    )
    valid_df = classified_df.filter(F.col("outcome") == STORED)
    return (
        valid_df.withColumn("age", F.row_number().over(latest_first_window))
        .filter("age = 1")
        .drop("age")
    )


def parse_observations(
    downloads_df: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Parse CSV bodies into one row per download and date, limited to the ``history_days`` ending on the fetch date.

    Lines without a valid date are dropped, and dates are deduplicated by keeping the first line. Non-numeric values,
    such as the ``.`` placeholder for holidays, become null.
    """
    # Repartition the compact text before exploding it, to parallelize parsing and avoid shuffling the exploded rows.
    bodies_df = downloads_df.filter(
        F.col("body").startswith(HEADER_PREFIX)
    ).repartition("download_id")
    lines_df = bodies_df.select(
        "download_id",
        "series_id",
        "fetched_at",
        F.posexplode(_split_body_lines()).alias("line_no", "line"),
    )
    fields_df = lines_df.select("*", F.inline(F.array(_fields(F.col("line")))))
    typed_df = fields_df.withColumns(
        {
            "obs_date": parse_iso_date(F.col("date_text")),
            "obs_value": parse_decimal(trim_white_space(F.col("value_text"))),
        }
    )
    in_window_df = typed_df.filter(
        _is_in_history_window(F.col("obs_date"), history_days)
    )
    return in_window_df.groupBy("download_id", "series_id", "obs_date").agg(
        F.min_by("obs_value", "line_no").alias("obs_value")
    )


def get_current_observations(
    downloads_df: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Parse each series' latest valid download. Superseded bodies are neither shuffled nor exploded."""
    latest_df = get_latest_valid_downloads(
        classify_downloads(downloads_df, history_days)
    )
    return parse_observations(
        downloads_df.join(latest_df, "download_id", "left_semi"), history_days
    )

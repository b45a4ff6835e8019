"""Batch and streaming reads of the source tables, always with their declared schemas.

A table consists of ``<data_dir>/<name>.parquet`` (a single file or a directory) plus any rows that load jobs have
written under ``<data_dir>/<name>``. The three raw-file tables can instead be read from a landing directory
``<data_dir>/<name>`` that contains the files themselves; see ``files``.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rankfolio.sources import files, filesystem
from rankfolio.sources.schemas import SOURCE_SCHEMAS
from rankfolio.sources.store import StoredTable, create_empty_df


def _load_raw_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    data_dir: str,
    name: str,
) -> DataFrame | None:
    table_dir = filesystem.join(data_dir, name)
    has_raw_files = name in files.FILE_PATTERNS and filesystem.exists(spark, table_dir)
    if not has_raw_files or filesystem.exists(spark, f"{table_dir}.parquet"):
        return None
    columns = StructType.fromDDL(SOURCE_SCHEMAS[name]).names
    return files.load_files(
        reader, filesystem.qualify_path(spark, table_dir), name
    ).select(*columns)


def read_original(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    missing_ok: bool = False,
    schema: str | None = None,
) -> DataFrame:
    """Read a source table like ``read_table``, excluding rows written by load jobs."""
    raw_df = _load_raw_files(spark, spark.read, data_dir, name)
    if raw_df is not None:
        return raw_df
    path = filesystem.join(data_dir, f"{name}.parquet")
    schema = schema or SOURCE_SCHEMAS[name]
    if missing_ok and not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    missing_ok: bool = False,
    schema: str | None = None,
) -> DataFrame:
    """Read a source table. Declared columns that are missing from its files are read as null.

    Args:
        missing_ok: Return an empty DataFrame if the table does not exist.
        schema: Overrides the declared schema, e.g. ``STORED_BAR_SCHEMA`` to read bars with their stored returns.
    """
    table_dir = filesystem.join(data_dir, name)
    if name in files.FILE_PATTERNS or not filesystem.exists(spark, table_dir):
        return read_original(
            spark, data_dir, name, missing_ok=missing_ok, schema=schema
        )
    original_df = read_original(spark, data_dir, name, missing_ok=True, schema=schema)
    return StoredTable(
        spark, table_dir, original_df.schema, inherited=original_df
    ).read()


def find_missing_columns(spark: SparkSession, data_dir: str, name: str) -> set[str]:
    """Return the declared columns that are missing from a table's original Parquet files."""
    path = filesystem.join(data_dir, f"{name}.parquet")
    if not filesystem.exists(spark, path):
        return set()
    return set(StructType.fromDDL(SOURCE_SCHEMAS[name]).names) - set(
        spark.read.parquet(path).columns
    )


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that picks up files regardless of their age."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream. To stream rows written by load jobs, see ``FollowedTable``."""
    raw_df = _load_raw_files(
        spark, stream_reader(spark, files_per_batch), data_dir, name
    )
    if raw_df is not None:
        return raw_df
    # A file stream rejects a literal path to a single file or a missing directory, but accepts a glob that matches it.
    pattern = filesystem.join(data_dir, f"{{{name}.parquet}}")
    return (
        stream_reader(spark, files_per_batch)
        .schema(SOURCE_SCHEMAS[name])
        .parquet(pattern)
    )

"""Helpers for reading corpus tables and looking up documents by a key that tolerates null and duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.operators.ordering import keep_first_per_key
from rankfolio.sources import filesystem

# A Parquet file up to this size usually has a single row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20
_BYTES_PER_TASK = 1 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a single small file to parallelize costly text processing."""
    path = filesystem.join(data_dir, f"{name}.parquet")
    df = spark.read.parquet(path)
    file_size = filesystem.get_file_size(spark, path) or 0
    n_partitions = min(
        file_size // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and file_size <= _ROW_GROUP_BYTES
        else df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def doc_key() -> Column:
    """Build ``doc_key``, a non-null join key shared only by rows with the same id and text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return F.struct("*").alias("row")


def select_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``doc_key`` in ``keys_df``. Duplicates are dropped map-side to avoid key skew.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    # A materialized key has nullable fields. Cast up front, since a cast in the join would reshuffle the texts.
    join_key = doc_key().cast(keys_df.schema["doc_key"].dataType).alias("doc_key")
    deduped_df = keep_first_per_key(
        docs.select(join_key, pack_row()), ["doc_key"], [tiebreaker]
    )
    return deduped_df.join(keys_df.select("doc_key"), "doc_key", "left_semi").select(
        "row.*"
    )

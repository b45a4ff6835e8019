"""Helpers that size shuffles by row count, so per-task memory stays bounded as the data grows.

Adaptive query execution (AQE) only coalesces the session's shuffle partitions, based on compressed size. Market data
compresses well, and a task buffers each row in several sorts and aggregations at once, so AQE-sized tasks become far
too large.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS_SETTING = "spark.rankfolio.taskRows"
DEFAULT_TASK_ROWS = 500_000


def get_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count, rounded up to a multiple of the core count, or ``None`` if the rows fit in one task."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if row_count <= rows_per_task:
        return None
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(row_count / (rows_per_task * cores)) * cores


def repartition_by_key(df: DataFrame, row_count: int, *key_cols: str) -> DataFrame:
    """Repartition by ``key_cols``, sized for about ``row_count`` rows, so later steps can reuse the partitioning."""
    num_partitions = get_partition_count(df.sparkSession, row_count)
    return (
        df.repartition(num_partitions, *key_cols)
        if num_partitions
        else df.repartition(*key_cols)
    )


def repartition_if_large(df: DataFrame, row_count: int, *key_cols: str) -> DataFrame:
    """Repartition ahead of a join, window or aggregation on ``key_cols``. Small inputs are returned unchanged."""
    num_partitions = get_partition_count(df.sparkSession, row_count)
    return df.repartition(num_partitions, *key_cols) if num_partitions else df


def pre_aggregate_duplicates(
    df: DataFrame,
    row_count: int,
    key_cols: Sequence[str],
    aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Reduce to one row per key and input partition, so duplicate keys cannot skew ``repartition_if_large``.

    ``aggregate_fn`` must return one row per distinct combination of the given columns. Spark's map-side aggregation
    does the same, but buffers an entire input partition when most keys are unique. Small inputs are returned unchanged.
    """
    if not get_partition_count(df.sparkSession, row_count):
        return df
    salted_key = [*key_cols, "_piece"]
    return aggregate_fn(
        repartition_if_large(
            df.withColumn("_piece", F.spark_partition_id()), row_count, *salted_key
        ),
        salted_key,
    ).drop("_piece")

"""Partitioning schemes for stored tables. Directory names encode the scheme, so readers can infer it."""

import math
import re
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.sources.filesystem import get_input_size_bytes

KEY_BUCKETS_SETTING = "spark.rankfolio.keyBuckets"
BUCKET_BYTES_SETTING = "spark.rankfolio.bucketBytes"
DEFAULT_BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16

_BUCKET_NAME_PATTERN = re.compile(r"_(?P<column>\w+)_bucket_of_(?P<buckets>\d+)")


class Partitioning(NamedTuple):
    """A partition column name and the SQL expression that derives its integer value from the key columns.

    Hash partitioning also sets ``hashed`` (the bucketing column) and ``buckets`` (the bucket count).
    """

    name: str
    expression: str
    hashed: str | None = None
    buckets: int = 0

    def number(self) -> Column:
        """Return the expression for a row's partition value."""
        return F.zeroifnull(F.expr(self.expression))

    def is_in(self, partitions: Collection[int]) -> Column:
        """Return a predicate matching rows in ``partitions``, which must not be empty.

        Unlike ``isin``, this avoids a JVM call per value.
        """
        return F.expr(
            f"zeroifnull({self.expression}) IN ({', '.join(map(str, partitions))})"
        )


UNPARTITIONED = Partitioning("", "0")


def partition_by_month(date_column: str) -> Partitioning:
    """Partition by calendar month. Intended for daily data."""
    return Partitioning(
        f"_{date_column}_month", f"year({date_column}) * 100 + month({date_column})"
    )


def partition_by_calendar_year(date_column: str) -> Partitioning:
    """Partition by calendar year. Intended for events that are sparse compared with daily data."""
    return Partitioning(f"_{date_column}_year", f"year({date_column})")


def by_period(period_column: str) -> Partitioning:
    """Partition by period index."""
    return Partitioning(f"_{period_column}", period_column)


def partition_by_period_year(period_column: str) -> Partitioning:
    """Partition by the calendar year of a monthly period index."""
    return Partitioning(f"_{period_column}_year", f"{period_column} div 12")


def partition_by_name(column: str) -> Partitioning:
    """Partition by a low-cardinality name column. Values are hashed because they may not be valid in a path."""
    return Partitioning(f"_{column}_hash", f"xxhash64({column})")


def partition_by_fixed_buckets(column: str, num_buckets: int) -> Partitioning:
    """Hash-partition by a column into a fixed number of buckets."""
    if not 1 <= num_buckets <= MAX_BUCKETS:
        raise ValueError(
            f"a table can have 1 to {MAX_BUCKETS} buckets, not {num_buckets}"
        )
    return Partitioning(
        f"_{column}_bucket_of_{num_buckets}",
        f"pmod(xxhash64({column}), {num_buckets})",
        column,
        num_buckets,
    )


def partition_by_hash(spark: SparkSession, column: str) -> Partitioning:
    """Hash buckets that multiply as the table grows. ``spark.rankfolio.keyBuckets`` (1) is the number to start with."""
    return partition_by_fixed_buckets(
        column, int(spark.conf.get(KEY_BUCKETS_SETTING, "1"))
    )


def estimate_bucket_count(df: DataFrame) -> int:
    """How many buckets of ``spark.rankfolio.bucketBytes`` the files that a query reads from would fill."""
    bucket_bytes = int(
        df.sparkSession.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
    )
    return min(math.ceil(get_input_size_bytes(df) / bucket_bytes), MAX_BUCKETS)


def detect_partitioning(data_dir: str, declared: Partitioning) -> Partitioning:
    """Infer a table's partitioning from the name of one of its data directories.

    Accepts the declared scheme, hash partitioning with any bucket count, or an unpartitioned layout.
    """
    partition_column = data_dir.rpartition("/")[2].partition("=")[0]
    if bucket_match := _BUCKET_NAME_PATTERN.fullmatch(partition_column):
        return partition_by_fixed_buckets(
            bucket_match["column"], int(bucket_match["buckets"])
        )
    if partition_column == "_change":
        return UNPARTITIONED
    if partition_column != declared.name:
        raise ValueError(
            f"{data_dir} is not partitioned by {declared.name or 'nothing'}"
        )
    return declared

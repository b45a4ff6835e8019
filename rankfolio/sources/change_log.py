"""A merge-on-read table with one row per key, where upserts write only the changed rows.

These tables are small relative to their source data, but nearly every batch touches every bucket. Rewriting the
affected buckets would rewrite the whole table, so new rows are appended instead and reads select the latest row per
key. A bucket that accumulates many updates is compacted to remove superseded rows.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.sources.store import StoredTable


class ChangeLog(StoredTable):
    """A stored table with last-write-wins semantics per key. Keys must be unique within each write."""

    def upsert(self, df: DataFrame, tasks: int | None = None) -> None:
        """Upsert rows by appending them, without reading or rewriting existing rows."""
        self.append(df, tasks)

    def _scan(self, data_dirs: Collection[str]) -> DataFrame:
        partitions = {
            data_dir.rpartition("/_change=")[2].partition("/")[2]
            for data_dir in data_dirs
        }
        if len(partitions) == len(data_dirs):
            return super()._scan(data_dirs)
        # Setting basePath to the table root lets Spark discover _version as a partition column.
        versioned_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*data_dirs)
        )
        version_rank = F.row_number().over(
            Window.partitionBy(*self._required_key()).orderBy(F.desc("_version"))
        )
        return (
            versioned_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .select(*self.schema.names)
        )

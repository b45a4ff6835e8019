"""Output tables and reports that jobs store under a single root directory."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.sources import filesystem
from rankfolio.sources.change_log import ChangeLog
from rankfolio.sources.partitioning import Partitioning, partition_by_hash
from rankfolio.sources.scratch import new_scratch_path
from rankfolio.sources.store import StoredTable

_LABEL_WIDTH = 48


class Warehouse:
    """A directory of stored tables. Uses a new scratch directory if ``store_dir`` is not given."""

    def __init__(self, spark: SparkSession, store_dir: str | None = None) -> None:
        self.spark = spark
        self.root = store_dir or new_scratch_path(spark, "warehouse")

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return filesystem.join(self.root, *parts)

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        partitioning: Partitioning | None = None,
    ) -> StoredTable:
        """Return a handle to a warehouse table, which need not exist yet."""
        return StoredTable(self.spark, self.path(name), schema, key, partitioning)

    def change_log(self, name: str, schema: str, key: str) -> ChangeLog:
        """Return a change log table with one row per ``key``, where updates write only the changed rows."""
        return ChangeLog(
            self.spark,
            self.path(name),
            schema,
            [key],
            partition_by_hash(self.spark, key),
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows, read back from storage."""
        return StoredTable(self.spark, self.path(name), df.schema).replace(df)

    def write_report(
        self,
        name: str,
        df: DataFrame,
        labels: Sequence[str],
        metrics: Mapping[str, Column],
    ) -> str:
        """Write a summary with one row per strategy as an aligned text table in a new directory, and return its path.

        ``labels`` are the columns that identify a row, and ``metrics`` maps each column header to a formatted value.
        """
        row_format = "  ".join(
            [f"%-{_LABEL_WIDTH}s"] * len(labels)
            + [f"%{len(header)}s" for header in metrics]
        )
        cells = [F.coalesce(metric, F.lit("n/a")) for metric in metrics.values()]
        body_df = df.select(
            F.lit(1).alias("section"),
            F.format_string(row_format, *labels, *cells).alias("line"),
        )
        header_df = self.spark.range(1, numPartitions=1).select(
            F.lit(0), F.lit(row_format % (*labels, *metrics))
        )
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
        path = self.path("reports", name, f"{timestamp}-{uuid.uuid4().hex[:8]}")
        body_df.union(header_df).repartition(1).sortWithinPartitions(
            "section", "line"
        ).select("line").write.text(path)
        return path


def format_percentage(column: str) -> Column:
    """Format a fraction as a percentage with two decimal places."""
    return F.when(
        F.col(column).isNotNull(), F.format_string("%.2f%%", F.col(column) * 100)
    )


def format_ratio(column: str) -> Column:
    """Format a number with two decimal places."""
    return F.when(F.col(column).isNotNull(), F.format_string("%.2f", column))

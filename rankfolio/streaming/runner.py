"""Run streaming queries that pass each micro-batch to a merge function."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rankfolio.sources import filesystem
from rankfolio.sources.followed import FollowedTable
from rankfolio.sources.schemas import SOURCE_SCHEMAS
from rankfolio.sources.scratch import scratch_scope
from rankfolio.sources.tables import stream_reader, stream_table
from rankfolio.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pacing:
    """Trigger and micro-batch size settings for a streaming job.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval for a long-running job, such as ``"1 minute"``. By default the job
            processes the files available at startup and then stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, warehouse: Warehouse, data_dir: str, table: str) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        return stream_table(
            warehouse.spark, data_dir, table, files_per_batch=self.files_per_batch
        )

    def run(
        self,
        warehouse: Warehouse,
        job_name: str,
        stream_df: DataFrame,
        merge: Callable[[DataFrame], None],
    ) -> None:
        """Call ``merge`` on each micro-batch, resuming from the checkpoint for ``job_name`` in the warehouse."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope(warehouse.spark):
                merge(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        writer.option(
            "checkpointLocation", warehouse.path("offsets", job_name)
        ).start().awaitTermination()

    def run_on_bars(
        self,
        warehouse: Warehouse,
        job_name: str,
        data_dir: str,
        merge: Callable[[DataFrame], None],
    ) -> None:
        """Call ``run`` on the price bars in ``data_dir``, including both incoming files and completed loads."""
        spark, table = warehouse.spark, "price_bars"
        bars_table = FollowedTable(
            spark, filesystem.join(data_dir, table), SOURCE_SCHEMAS[table]
        )
        stream_df = bars_table.with_receipts(
            self.read(warehouse, data_dir, table),
            stream_reader(spark, self.files_per_batch),
        )
        self.run(
            warehouse,
            job_name,
            stream_df,
            lambda batch_df: merge(bars_table.redeem(batch_df)),
        )

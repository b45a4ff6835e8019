"""A stored table whose committed appends can be read as a stream.

Streaming the data files directly would ingest uncommitted writes and reprocess all data after each compaction.
Spark's file source also ignores ``_SUCCESS`` markers. Instead, each committed append gets a small commit marker
(``receipt.json``). The stream reads these markers, and each micro-batch resolves them to the appended rows.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from rankfolio.sources import filesystem
from rankfolio.sources.store import StoredTable

_COMMIT_MARKER_FILE = "receipt.json"
_COMMIT_MARKER_SCHEMA = "receipt struct<version: bigint, folders: int>"


class FollowedTable(StoredTable):
    """A stored table that can be used as a streaming source."""

    def append(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        """Append rows and write their commit marker, backfilling any markers missed by an interrupted writer."""
        appended_df = super().append(df, tasks)
        marked_version_dirs = {
            path.split("/")[-2]
            for path in filesystem.glob_paths(self.spark, self._receipt_path("*"))
        }
        for version, data_dirs in self._snapshot().appends.items():
            if data_dirs and f"_version={version}" not in marked_version_dirs:
                marker_json = json.dumps(
                    {"receipt": {"version": version, "folders": len(data_dirs)}}
                )
                filesystem.publish(self.spark, self._receipt_path(version), marker_json)
        return appended_df

    def with_receipts(
        self, stream_df: DataFrame, reader: DataStreamReader
    ) -> DataFrame:
        """Union a stream with this table's commit markers, as rows with only the ``receipt`` column populated."""
        markers_df = reader.schema(_COMMIT_MARKER_SCHEMA).json(self._receipt_path("*"))
        return stream_df.unionByName(markers_df, allowMissingColumns=True)

    def redeem(self, batch_df: DataFrame) -> DataFrame:
        """Replace the commit markers in a micro-batch (one per append) with the appended rows.

        If a retention policy has deleted some of the appended data after a compaction, fall back to reading the full
        table. Consumers must therefore be idempotent.
        """
        data_df = batch_df.filter("receipt IS NULL").drop("receipt")
        if not (appends := self._snapshot().appends):
            return data_df
        markers = batch_df.filter("receipt IS NOT NULL").select("receipt.*").collect()
        expected_dir_counts = {
            version: dir_count for version, dir_count in markers if version in appends
        }
        data_dirs = [
            data_dir for version in expected_dir_counts for data_dir in appends[version]
        ]
        appended_df = (
            self._scan(data_dirs)
            if len(data_dirs) == sum(expected_dir_counts.values())
            else self.read()
        )
        return data_df.unionByName(appended_df.select(*data_df.columns))

    def _receipt_path(self, version: int | str) -> str:
        return filesystem.join(self.path, f"_version={version}", _COMMIT_MARKER_FILE)

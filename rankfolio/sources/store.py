"""Partitioned Parquet tables with atomic replace, append and upsert.

Spark's overwrite mode deletes the old data before writing the new, and cannot read the data it overwrites. Instead,
each write goes to a new directory ``<table>/_version=N/_change=<kind>`` and is committed once Spark writes its
``_SUCCESS`` marker. An ``append`` adds rows, a ``rewrite`` supersedes the partitions it contains, and a ``replace``
supersedes the whole table. ``merge`` and ``rebucket`` work like ``rewrite`` and ``replace``, but apply only to the
table's own directories and leave inherited rows unchanged. A read is therefore a plain scan of the active directories.
Nothing is deleted, and a single writer per table is assumed.

Files within a partition are sorted by key, so Parquet can skip most of the data when looking up a few keys.
"""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankfolio.sources import filesystem
from rankfolio.sources.partitioning import (
    UNPARTITIONED,
    Partitioning,
    estimate_bucket_count,
    partition_by_fixed_buckets,
    detect_partitioning,
)
from rankfolio.sources.scratch import materialize, scratch_scope

# A partition is compacted into one directory once appends have spread it over more than this many.
MAX_FOLDERS_PER_PARTITION = 32
# Maximum number of keys to push down as an IN filter. Larger lookups scan their partitions in full.
MAX_PUSHDOWN_KEYS = 1_000

_VERSION_DIR_PATTERN = re.compile(
    r"(?P<path>.*/_version=(?P<number>\d+)/_change=(?P<change>\w+))"
)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single-column ``keys_df``. Small key sets are pushed down as a filter."""
    (column,), distinct_keys_df = keys_df.columns, keys_df.distinct()
    key_values = [key for (key,) in distinct_keys_df.take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        return df.filter(F.col(column).isin(key_values))
    return df.join(distinct_keys_df, column, "left_semi")


def _data_skipping_options(column: str) -> dict[str, object]:
    """Return Parquet writer options for small row groups that support data skipping on a sorted column.

    Short IN lists are checked against row group and page min/max statistics. Long lists are checked against
    dictionaries or, for high-cardinality columns, against Bloom filters, which are sized down for small files.
    """
    return {
        "parquet.block.row.count.limit": 100_000,
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 0.001,
        f"parquet.bloom.filter.candidates.number#{column}": 9,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 256 << 10,
    }


class _Version(NamedTuple):
    number: int
    change: str
    path: str


class _Snapshot:
    """The active directories of each partition as of the last commit. An unpartitioned table uses partition 0."""

    def __init__(self) -> None:
        self.folders: dict[int, list[str]] = {}
        self.appends: dict[int, list[str]] = {}
        self.superseded: list[str] = []
        self.rewritten: set[int] = set()
        self.was_replaced = False
        self.version = 0

    def apply(self, version: _Version, folders: dict[int, str]) -> None:
        overwrite_scope = {
            "append": {},
            "rewrite": folders,
            "merge": folders,
            "replace": self.folders,
            "rebucket": self.folders,
        }
        for partition in list(overwrite_scope[version.change]):
            self.superseded += self.folders.pop(partition, [])
        for partition, folder in folders.items():
            self.folders.setdefault(partition, []).append(folder)
        if version.change == "append":
            self.appends[version.number] = list(folders.values())
        elif version.change == "rewrite":
            self.rewritten.update(folders)
        self.was_replaced |= version.change == "replace"
        self.version = version.number


class StoredTable:
    """A versioned Parquet table with a fixed schema. It is created on first write, even if that write is empty.

    Args:
        key: The join key columns used by ``matching``, ``missing``, ``upsert`` and ``insert_missing``.
        partitioning: Limits those methods to the partitions that the input rows belong to. Not needed for small
            tables. A hash-partitioned table is rebucketed once it needs more than twice its current bucket count.
        inherited: The table's initial rows. They are read in place rather than copied, but every lookup scans them
            until ``compact`` has written them into partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partitioning: Partitioning | None = None,
        inherited: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.key = list(key)
        self.partitioning = partitioning or UNPARTITIONED
        self.inherited = inherited
        self._known = _Snapshot()

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes are not visible in it. A missing table reads as empty."""
        return self._read(None)

    def layout(self) -> Partitioning:
        """Return the current partitioning, inferred from directory names so that it is consistent across sessions."""
        folder = next(
            (folders[0] for folders in self._snapshot().folders.values()), None
        )
        return (
            detect_partitioning(folder, self.partitioning)
            if folder
            else self.partitioning
        )

    def partitions(self) -> list[int]:
        """Return the IDs of the stored partitions in ascending order."""
        return sorted(self._snapshot().folders)

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Collect the partition IDs of ``rows``, bounded by the date range, a small name set or ``MAX_BUCKETS``."""
        if (layout := self.layout()) == UNPARTITIONED:
            return [0]
        return [
            partition
            for (partition,) in self._cast(rows)
            .select(layout.number())
            .distinct()
            .collect()
        ]

    def beside(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match ``rows`` on partition and first key column.

        All other partitions are pruned. Small key sets are also pushed down to skip row groups and pages.
        """
        if not self._snapshot().folders:
            return self.read()
        if self.key and self.key[0] in rows.columns:
            lookups = (
                self._cast(rows)
                .select(self.layout().number(), self.key[0])
                .distinct()
                .take(MAX_PUSHDOWN_KEYS + 1)
            )
            if len(lookups) <= MAX_PUSHDOWN_KEYS:
                partitions, keys = ({lookup[i] for lookup in lookups} for i in range(2))
                return self._read(partitions).filter(F.col(self.key[0]).isin(keys))
        return self._read(self.partitions_of(rows))

    def count_beside(self, rows: DataFrame) -> int:
        """Count the stored rows in the partitions that an ``upsert`` of ``rows`` would rewrite."""
        return (
            0 if self._holds_nothing() else self._read(self.partitions_of(rows)).count()
        )

    def matching(self, rows: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows that match ``rows`` on the key, or on the key prefix ``on`` if given."""
        join_keys = list(on) or self._required_key()
        return self.beside(rows).join(
            rows.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the input rows whose key is not in the table."""
        return rows.join(self.beside(rows), self._required_key(), "left_anti")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the written rows, read back from storage."""
        written_df = self._write(rows, "replace", self.layout())
        self._keep_in_shape()
        return written_df

    def replace_where(
        self, condition: Column, rows: DataFrame, within: DataFrame | None = None
    ) -> None:
        """Atomically replace the stored rows that match ``condition`` with ``rows``, which may be empty.

        If ``within`` is given, the condition applies only to the partitions of ``within`` and ``rows``. Files in all
        other partitions are left untouched.
        """
        if self._holds_nothing():
            self.append(rows)
        elif within is None:
            self.replace(
                self.read()
                .filter(~condition.eqNullSafe(True))
                .unionByName(self._typed(rows))
            )
        else:
            partitions = self.partitions_of(
                within.unionByName(rows, allowMissingColumns=True)
            )
            unmatched_df = self._read(partitions).filter(~condition.eqNullSafe(True))
            self._write(
                unmatched_df.unionByName(self._typed(rows)),
                "rewrite",
                self.layout(),
                partitions,
            )

    def append(self, rows: DataFrame, tasks: int | None = None) -> DataFrame:
        """Append rows, matching columns by name, and read them back from storage. For ``tasks``, see ``upsert``."""
        appended_df = self._write(rows, "append", self.layout(), tasks=tasks)
        self._keep_in_shape()
        return appended_df

    def insert_missing(self, rows: DataFrame) -> DataFrame:
        """Insert the rows whose key is not yet in the table, leaving existing records unchanged."""
        return self.append(self.missing(rows))

    def upsert(self, rows: DataFrame, tasks: int | None = None) -> None:
        """Insert ``rows``, replacing all stored rows with the same key and rewriting only the affected partitions.

        If ``tasks`` is set, the work is spread evenly over that many tasks. Otherwise Spark splits by compressed size.
        """
        key = self._required_key()
        if self._holds_nothing():
            self.append(rows, tasks)
            return
        with scratch_scope(self.spark):
            staged_df = materialize(self._typed(rows), "upsert")
            keys_df = (
                staged_df.select(*key).repartition(tasks, *key)
                if tasks
                else staged_df.select(*key)
            )
            unmatched_df = self._read(self.partitions_of(staged_df)).join(
                keys_df.distinct(), key, "left_anti"
            )
            self._write(
                unmatched_df.unionByName(staged_df),
                "rewrite",
                self.layout(),
                tasks=tasks,
            )
        self._keep_in_shape()

    def revise(
        self, partitions: Collection[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to their rows.

        Unlike ``upsert``, this runs as a single query with no staging. An output row outside ``partitions`` would
        overwrite its own partition too, so it fails the write and leaves the table unchanged.
        """
        if not partitions:
            return
        layout = self.layout()
        column = self.schema.names[0]
        updated_df = self._typed(transform(self._read(partitions)))
        error = F.raise_error(
            f"a revised row of {self.path} lies outside the partitions under revision"
        )
        validated_df = updated_df.withColumn(
            column, F.when(layout.is_in(partitions), F.col(column)).otherwise(error)
        )
        overwrite_partitions = (
            partitions
            if self.inherited is not None
            else self._snapshot().folders.keys() & partitions
        )
        self._write(validated_df, "rewrite", layout, overwrite_partitions)
        self._keep_in_shape()

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the table as one sorted version that includes the inherited rows, whose source is no longer read.

        A hash-partitioned table uses the given number of ``buckets``, or else a count estimated from its size.
        """
        df = self.read()
        hash_key = self.partitioning.hashed
        layout = (
            partition_by_fixed_buckets(hash_key, buckets)
            if hash_key and buckets is not None
            else self._fitting_layout(df)
        )
        self._write(df, "replace", layout)

    def superseded_paths(self) -> list[str]:
        """Return the directories superseded by later writes, for a retention policy to delete."""
        return list(self._snapshot().superseded)

    def _required_key(self) -> list[str]:
        if not self.key:
            raise ValueError(f"the table at {self.path} needs a key for this")
        return self.key

    def _holds_nothing(self) -> bool:
        return self.inherited is None and not self._snapshot().folders

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema)

    def _cast(self, rows: DataFrame) -> DataFrame:
        """Cast the key columns present in ``rows`` to the table's types, because hash values depend on the type."""
        key_columns = [name for name in self.key if name in rows.columns]
        return rows.withColumns(
            {name: F.col(name).cast(self.schema[name].dataType) for name in key_columns}
        )

    def _fitting_layout(self, df: DataFrame) -> Partitioning:
        if not self.partitioning.hashed:
            return self.partitioning
        return partition_by_fixed_buckets(
            self.partitioning.hashed,
            max(self.partitioning.buckets, estimate_bucket_count(df)),
        )

    def _grown_layout(self) -> Partitioning | None:
        """Return a layout with more buckets if needed. Table size is checked only if a just-written bucket is too big."""
        snapshot, layout = self._snapshot(), self.layout()
        written_partitions = [
            n
            for n, folders in snapshot.folders.items()
            if f"/_version={snapshot.version}/" in folders[-1]
        ]
        if (
            not layout.hashed
            or estimate_bucket_count(self._own_rows(written_partitions[:1])) <= 2
        ):
            return None
        target_layout = self._fitting_layout(self._own_rows(None))
        return target_layout if target_layout.buckets > 2 * layout.buckets else None

    def _keep_in_shape(self) -> None:
        """Rebucket the table if it needs more buckets; otherwise compact any fragmented partitions."""
        snapshot = self._snapshot()
        new_layout = self._grown_layout()
        fragmented = [
            n
            for n, folders in snapshot.folders.items()
            if len(folders) > MAX_FOLDERS_PER_PARTITION
        ]
        overrides_inherited = (
            self.inherited is not None
            and snapshot.rewritten
            and not snapshot.was_replaced
        )
        if (new_layout or fragmented) and overrides_inherited:
            # The directories about to be superseded are the only record of which inherited rows were overwritten.
            self.compact()
        elif new_layout:
            self._write(self._own_rows(None), "rebucket", new_layout)
        elif fragmented:
            self._write(self._own_rows(fragmented), "merge", self.layout())

    def _versions(self, *marker: str) -> list[_Version]:
        paths = filesystem.glob_paths(
            self.spark, filesystem.join(self.path, "_version=*", "_change=*", *marker)
        )
        matches = [_VERSION_DIR_PATTERN.match(path) for path in paths]
        return sorted(
            _Version(int(match["number"]), match["change"], match["path"])
            for match in matches
        )

    def _partition_folders(self, version: _Version) -> dict[int, str]:
        if folders := filesystem.glob_paths(
            self.spark, filesystem.join(version.path, "_*=*")
        ):
            return {int(folder.rpartition("=")[2]): folder for folder in folders}
        has_files = filesystem.glob_paths(
            self.spark, filesystem.join(version.path, "part-00000*")
        )
        return {0: version.path} if has_files else {}

    def _is_taken(self, version_id: int) -> bool:
        pattern = filesystem.join(self.path, f"_version={version_id}", "_change=*")
        return bool(filesystem.glob_paths(self.spark, pattern))

    def _snapshot(self) -> _Snapshot:
        """Return the cached snapshot. Versions are listed once, and again only if another writer has added one."""
        snapshot = self._known
        next_version_path = filesystem.join(
            self.path, f"_version={snapshot.version + 1}"
        )
        if not snapshot.version or filesystem.exists(self.spark, next_version_path):
            for version in self._versions("_SUCCESS"):
                if version.number > snapshot.version:
                    snapshot.apply(version, self._partition_folders(version))
        return snapshot

    def _scan(self, folders: Collection[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, self.schema)
        )

    def _own_rows(self, partitions: Collection[int] | None) -> DataFrame:
        folders = self._snapshot().folders
        selected_partitions = folders if partitions is None else partitions
        return self._scan(
            [
                folder
                for partition in selected_partitions
                for folder in folders.get(partition, [])
            ]
        )

    def _read(self, partitions: Collection[int] | None) -> DataFrame:
        df = self._own_rows(partitions)
        snapshot = self._known
        if self.inherited is None or snapshot.was_replaced:
            return df
        inherited_df = self.inherited
        if snapshot.rewritten:
            inherited_df = inherited_df.filter(
                ~self.layout().number().isin(snapshot.rewritten)
            )
        if partitions is not None:
            inherited_df = inherited_df.filter(
                self.layout().number().isin(list(partitions))
            )
        return df.unionByName(inherited_df, allowMissingColumns=True).select(
            *self.schema.names
        )

    def _writer(
        self, rows: DataFrame, layout: Partitioning, tasks: int | None
    ) -> DataFrameWriter:
        if layout == UNPARTITIONED:
            return rows.write
        # Range partitioning and rebalancing both write few files for small partitions and split large ones across tasks.
        df = rows.withColumn(layout.name, layout.number())
        sort_columns = [layout.name, *self.key]
        repartitioned_df = (
            df.repartitionByRange(tasks, *sort_columns)
            if tasks
            else df.hint("rebalance", layout.name)
        )
        writer = repartitioned_df.sortWithinPartitions(*sort_columns).write.partitionBy(
            layout.name
        )
        return (
            writer.options(**_data_skipping_options(self.key[0]))
            if self.key
            else writer
        )

    def _write(
        self,
        rows: DataFrame,
        change: str,
        layout: Partitioning,
        overwrite_partitions: Collection[int] = (),
        tasks: int | None = None,
    ) -> DataFrame:
        """Write a new version. It includes ``overwrite_partitions`` even if they receive no rows."""
        snapshot = self._snapshot()
        version_id = snapshot.version + 1
        while self._is_taken(version_id):
            version_id += 1
        version = _Version(
            version_id,
            change,
            filesystem.join(self.path, f"_version={version_id}", f"_change={change}"),
        )

        writer = self._writer(self._typed(rows), layout, tasks)
        if overwrite_partitions and layout != UNPARTITIONED:
            for partition in overwrite_partitions:
                filesystem.make_dirs(
                    self.spark,
                    filesystem.join(version.path, f"{layout.name}={partition}"),
                )
            writer = writer.mode("append")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(version.path)

        folders = self._partition_folders(version)
        snapshot.apply(version, folders)
        return self._scan(folders.values())

"""Table compaction, which keeps incremental loads cheap as a store grows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.operators.reshape import union_with_label
from rankfolio.plans.benchmarks import BenchmarkStore
from rankfolio.plans.ingest import PriceStore
from rankfolio.plans.macro import MacroStore
from rankfolio.sources.store import StoredTable, create_empty_df
from rankfolio.sources.warehouse import Warehouse
from rankfolio.streaming.bar_streams import LatestReturns, PayloadBars
from rankfolio.streaming.security_streams import FirstDates, TotalReturns

__all__ = ["compact_store"]

logger = logging.getLogger(__name__)

_INVENTORY_SCHEMA = "table_name string, key_column string, row_count bigint, key_count bigint, largest_key_rows bigint"


def get_keyed_tables(warehouse: Warehouse, data_dir: str) -> dict[str, StoredTable]:
    """Return the tables that batch loads and streams query by key (ticker, ID or name), indexed by table name."""
    prices = PriceStore.open(warehouse, data_dir)
    macro = MacroStore(warehouse)
    payloads = PayloadBars(warehouse)
    tables = [
        *(prices.bars, prices.loaded, prices.failed),
        *(macro.observations, macro.names),
        *(payloads.bars, payloads.rejected),
        *(
            store_cls(warehouse).table
            for store_cls in (BenchmarkStore, LatestReturns, FirstDates)
        ),
        TotalReturns(warehouse).delistings,
    ]
    return {table.path.rpartition("/")[2]: table for table in tables}


def _compute_key_stats(table: StoredTable) -> DataFrame:
    return (
        table.read()
        .groupBy(table.key[0])
        .count()
        .agg(
            F.lit(table.key[0]).alias("key_column"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("key_count"),
            F.max("count").alias("largest_key_rows"),
        )
    )


def compact_store(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    tables: Sequence[str] | str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Repartition a store's tables by key so loads can prune partitions, and return row and key counts per table.

    Run it once to migrate the bars and ticker status tables inherited from ``data_dir`` into the store. The source
    files are kept but no longer read, so new bars must be ingested through loads. Each table is rewritten atomically
    with its rows unchanged, and streams do not reprocess any data. Empty tables are skipped.

    Args:
        tables: Names of the tables to compact. Defaults to all tables from ``get_keyed_tables``.
        buckets: Number of buckets for hash-partitioned tables. Defaults to a count based on each table's size.
    """
    keyed_tables = get_keyed_tables(Warehouse(spark, store_dir), data_dir)
    names = (
        [tables]
        if isinstance(tables, str)
        else list(keyed_tables if tables is None else tables)
    )
    if unknown_names := [name for name in names if name not in keyed_tables]:
        raise ValueError(
            f"unknown table {unknown_names[0]!r}; choose from {', '.join(keyed_tables)}"
        )
    non_empty_tables = {
        name: keyed_tables[name]
        for name in names
        if not keyed_tables[name].read().isEmpty()
    }
    for name, table in non_empty_tables.items():
        table.compact(buckets)
        logger.info("%s now has %d partitions", name, len(table.partitions()))
    key_stats = {
        name: _compute_key_stats(table) for name, table in non_empty_tables.items()
    }
    return (
        union_with_label(key_stats, "table_name")
        if key_stats
        else create_empty_df(spark, _INVENTORY_SCHEMA)
    )

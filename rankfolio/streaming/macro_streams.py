"""Streaming ingestion of macroeconomic series downloads."""

from pyspark.sql import DataFrame, SparkSession

from rankfolio.plans.macro import MacroStore
from rankfolio.sources.warehouse import Warehouse
from rankfolio.streaming.runner import Pacing

__all__ = ["stream_macro_refresh"]


def stream_macro_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pacing: Pacing = Pacing()
) -> DataFrame:
    """Incrementally update the macroeconomic series from revised downloads, which may arrive out of order."""
    warehouse = Warehouse(spark, store_dir)
    store = MacroStore(warehouse)
    pacing.run(
        warehouse,
        "macro_series",
        pacing.read(warehouse, data_dir, "macro_files"),
        store.load,
    )
    return store.series()

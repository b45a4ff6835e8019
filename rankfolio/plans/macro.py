"""Load macroeconomic series. Revisions cover a whole series, so its latest valid download overwrites all its rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.sources import macro
from rankfolio.sources.partitioning import partition_by_hash, partition_by_month
from rankfolio.sources.scratch import materialize
from rankfolio.sources.tables import read_table
from rankfolio.sources.warehouse import Warehouse

__all__ = ["macro_series_catalog", "macro_series_load"]

logger = logging.getLogger(__name__)

_DOWNLOAD_FIELDS = (
    "series_id string, series_name string, download_id bigint, fetched_at timestamp_ntz"
)


class MacroStore:
    """Tables for macroeconomic observations, series metadata (name and source download) and download outcomes."""

    def __init__(
        self, warehouse: Warehouse, history_days: int = macro.HISTORY_DAYS
    ) -> None:
        self.history_days = history_days
        observation_schema = "series_id string, obs_date date, obs_value double"
        partitioning = partition_by_hash(warehouse.spark, "series_id")
        self.observations = warehouse.table(
            "macro_observations", observation_schema, ["series_id"], partitioning
        )
        self.names = warehouse.change_log(
            "macro_series_names", _DOWNLOAD_FIELDS, "series_id"
        )
        log_schema = f"{_DOWNLOAD_FIELDS}, outcome string"
        log_key = ["download_id", "fetched_at"]
        self.log = warehouse.table(
            "macro_downloads", log_schema, log_key, partition_by_month("fetched_at")
        )

    def load(self, downloads: DataFrame) -> None:
        """Load downloads idempotently, in any order. The first load creates the tables.

        The names table tracks each series' current version and is written last, so an interrupted load reruns in full.
        """
        classified = materialize(
            macro.classify_downloads(downloads, self.history_days), "judged"
        )
        self.log.insert_missing(classified)
        invalid_count = classified.filter(F.col("outcome") != macro.STORED).count()
        if invalid_count:
            logger.warning(
                "%d downloads failed or were empty; see %s",
                invalid_count,
                self.log.path,
            )
        new_downloads = materialize(
            self._newer_than_stored(macro.get_latest_valid_downloads(classified)),
            "downloads",
        )
        payloads = downloads.join(new_downloads, "download_id", "left_semi")
        self.observations.upsert(macro.parse_observations(payloads, self.history_days))
        self.names.upsert(new_downloads)

    def series(self) -> DataFrame:
        """Return all stored observations with their series name and download ID."""
        joined = self.observations.read().join(self.names.read(), "series_id")
        return joined.select(
            "series_id", "obs_date", "obs_value", "series_name", "download_id"
        )

    def catalog(self) -> DataFrame:
        """Return one row per logged series, with its current name, download counts by outcome and coverage."""
        count_columns = {
            f"{outcome}_downloads": outcome
            for outcome in (macro.STORED, macro.EMPTY, macro.FAILED)
        }
        outcome_counts = (
            self.log.read()
            .groupBy("series_id")
            .agg(
                *[
                    F.count_if(F.col("outcome") == outcome).alias(name)
                    for name, outcome in count_columns.items()
                ]
            )
        )
        coverage = (
            self.observations.read()
            .groupBy("series_id")
            .agg(
                F.count("*").alias("observations"),
                F.min("obs_date").alias("first_obs_date"),
                F.max("obs_date").alias("last_obs_date"),
            )
        )
        joined = outcome_counts.join(self.names.read(), "series_id", "left").join(
            coverage, "series_id", "left"
        )
        current_download_id = F.col("download_id").alias("current_download_id")
        catalog = joined.fillna(0, "observations")
        return catalog.select(
            "series_id",
            "series_name",
            current_download_id,
            *count_columns,
            *coverage.columns[1:],
        )

    def _newer_than_stored(self, latest_downloads: DataFrame) -> DataFrame:
        version = F.struct("fetched_at", "download_id")
        stored_versions = self.names.beside(latest_downloads).select(
            "series_id", version.alias("stored")
        )
        joined = latest_downloads.join(stored_versions, "series_id", "left")
        return joined.filter(F.isnull("stored") | (version > F.col("stored"))).drop(
            "stored"
        )


def _load_macro_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> MacroStore:
    store = MacroStore(Warehouse(spark, store_dir))
    store.load(read_table(spark, data_dir, "macro_files"))
    return store


def macro_series_load(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load the raw macroeconomic downloads, and return the stored observations with their series names."""
    return _load_macro_store(spark, data_dir, store_dir).series().drop("download_id")


def macro_series_catalog(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load the raw macroeconomic downloads, and list each series with its name, coverage and download outcomes."""
    return _load_macro_store(spark, data_dir, store_dir).catalog()

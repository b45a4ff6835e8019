"""Ingest price histories from landed symbol lists and chart payloads into the bar table and its two ledgers."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.functions.periods import to_utc_timestamp_ntz
from rankfolio.operators.bars import (
    counted_bars,
    with_bar_row_numbers,
    with_bar_returns,
)
from rankfolio.operators.census import take_census
from rankfolio.operators.ordering import keep_first_per_key
from rankfolio.sources import filesystem, payloads, symbols
from rankfolio.sources.followed import FollowedTable
from rankfolio.sources.partitioning import partition_by_hash
from rankfolio.sources.schemas import (
    BAR_VALUE_COLUMNS,
    SOURCE_SCHEMAS,
    STORED_BAR_SCHEMA,
)
from rankfolio.sources.scratch import materialize
from rankfolio.sources.store import StoredTable
from rankfolio.sources.tables import read_original, read_table
from rankfolio.sources.warehouse import Warehouse

__all__ = [
    "chart_payload_bars",
    "chart_payload_status",
    "incremental_ingest",
    "ingest_ledgers",
    "merge_chunks",
    "pending_symbols",
    "stored_history",
    "symbol_lists",
]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PriceStore:
    """The bar table and two ledgers that track loaded tickers and each ticker's first failure.

    Each load fetches full histories for a subset of tickers, so all three tables are bucketed and sorted by ticker.
    """

    bars: FollowedTable
    loaded: StoredTable
    failed: StoredTable

    @classmethod
    def open(cls, warehouse: Warehouse, data_dir: str) -> "PriceStore":
        """Open the store. The first load creates its tables, even if it has no rows to write.

        The tables use existing data in ``data_dir`` as their initial contents, without copying it. If the warehouse
        root is ``data_dir``, loaded rows are visible to all other jobs; otherwise ``data_dir`` is not modified.
        """
        spark = warehouse.spark
        is_in_place = filesystem.qualify_path(
            spark, warehouse.root
        ) == filesystem.qualify_path(spark, data_dir)
        read_existing = read_original if is_in_place else read_table

        def open_table(
            table_class: type[StoredTable], name: str, schema: str, *key_columns: str
        ) -> StoredTable:
            existing_rows = read_existing(
                spark, data_dir, name, missing_ok=True, schema=schema
            )
            return table_class(
                spark,
                warehouse.path(name),
                schema,
                key_columns,
                partition_by_hash(spark, "ticker"),
                existing_rows,
            )

        return cls(
            bars=open_table(
                FollowedTable, "price_bars", STORED_BAR_SCHEMA, "ticker", "bar_time"
            ),
            loaded=open_table(
                StoredTable,
                "loaded_tickers",
                SOURCE_SCHEMAS["loaded_tickers"],
                "ticker",
            ),
            failed=open_table(
                StoredTable,
                "failed_tickers",
                SOURCE_SCHEMAS["failed_tickers"],
                "ticker",
            ),
        )

    def ledgers(self) -> DataFrame:
        """Return one row per ticker in either ledger. A ticker that failed and later succeeded is in both."""
        loaded = self.loaded.read().withColumn("is_loaded", F.lit(True))
        failed = self.failed.read().withColumn("is_failed", F.lit(True))
        return loaded.join(failed, "ticker", "full").fillna(
            False, ["is_loaded", "is_failed"]
        )

    def coverage(self) -> DataFrame:
        """Return the row count, distinct bar count, time range and load status of each ticker in the bar table."""
        ticker_stats = (
            self.bars.read()
            .groupBy("ticker")
            .agg(
                F.count("*").alias("stored_rows"),
                F.count_distinct("bar_time").alias("distinct_bars"),
                F.min("bar_time").alias("first_bar"),
                F.max("bar_time").alias("last_bar"),
            )
        )
        loaded = self.loaded.read().withColumn("is_loaded", F.lit(True))
        return ticker_stats.join(loaded, "ticker", "left").fillna(False, "is_loaded")


@dataclass(frozen=True)
class PriceLoadResult:
    """The result of one load: the ``appended`` bars, and ``outcomes`` with each attempted ticker's error, if any."""

    appended: DataFrame
    outcomes: DataFrame


def merge_histories(parsed_payloads: DataFrame) -> DataFrame:
    """Merge parsed chunks into one history per ticker, computing returns across chunk boundaries.

    Tickers with any failed chunk are excluded, because the gap would be mistaken for one long holding period.
    """
    valid_payloads = parsed_payloads.join(
        payloads.find_failed_tickers(parsed_payloads), "ticker", "left_anti"
    )
    ticker_sizes = take_census(parsed_payloads, "ticker", size=F.sum("raw_bars"))
    return with_bar_returns(
        counted_bars(
            payloads.explode_bars(valid_payloads),
            payloads.PRECEDENCE_COLUMNS,
            ticker_sizes,
        )
    ).rows()


def load_prices(
    store: PriceStore, symbol_files: DataFrame, chart_payloads: DataFrame
) -> PriceLoadResult:
    """Load every listed ticker missing from the success ledger and record each ticker's outcome.

    Only new bars are appended, and they are written before the ledgers. An interrupted load is therefore safe to
    rerun: unrecorded tickers remain pending, and their stored bars are not duplicated.
    """
    pending_tickers = store.loaded.missing(symbols.get_listed_tickers(symbol_files))
    parsed_payloads = materialize(
        payloads.parse_payloads(
            chart_payloads.join(pending_tickers, "ticker", "left_semi")
        ),
        "payloads",
    )
    outcomes = materialize(
        payloads.add_ticker_errors(parsed_payloads, pending_tickers), "outcomes"
    )
    successful_tickers = outcomes.filter("error_text IS NULL").select("ticker")

    existing_keys = (
        store.bars.matching(successful_tickers, ["ticker"])
        .select(*store.bars.key)
        .distinct()
    )
    new_bars = merge_histories(parsed_payloads).join(
        existing_keys, store.bars.key, "left_anti"
    )
    appended = store.bars.append(
        new_bars.withColumn("loaded_at", to_utc_timestamp_ntz(F.current_timestamp()))
    )
    store.loaded.insert_missing(successful_tickers)
    store.failed.insert_missing(outcomes.filter("error_text IS NOT NULL"))
    return PriceLoadResult(appended, outcomes)


def load_landed_prices(
    spark: SparkSession, data_dir: str, store: PriceStore
) -> PriceLoadResult:
    """Run ``load_prices`` on the landed data in ``data_dir``. No tickers are loaded if there is no symbol list."""
    symbol_files = read_table(spark, data_dir, "symbol_files", missing_ok=True)
    return load_prices(
        store,
        symbol_files,
        read_table(spark, data_dir, "chart_payloads", missing_ok=True),
    )


def incremental_ingest(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Ingest listed tickers that have not been loaded into the price store yet, and return the appended bars."""
    store = PriceStore.open(Warehouse(spark, store_dir), data_dir)
    return load_landed_prices(spark, data_dir, store).appended.drop("loaded_at")


def ingest_ledgers(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run a price load and return both updated ledgers, joined with each ticker's outcome for this load."""
    store = PriceStore.open(Warehouse(spark, store_dir), data_dir)
    outcome = F.when(F.isnull("error_text"), "succeeded").otherwise("failed")
    outcomes = load_landed_prices(spark, data_dir, store).outcomes.select(
        "ticker", outcome.alias("outcome")
    )
    entries = (
        store.ledgers().join(outcomes, "ticker", "left").fillna("untouched", "outcome")
    )
    return entries.select("ticker", "is_loaded", "is_failed", "outcome", "error_text")


def stored_history(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str | None = None,
    store_dir: str | None = None
) -> DataFrame:
    """Run a price load and read back all stored bars and their stored returns, numbered per ticker in time order.

    ``ticker`` (case-insensitive) filters to a single history. Bars that existed before the first load have no returns.
    """
    store = PriceStore.open(Warehouse(spark, store_dir), data_dir)
    load_landed_prices(spark, data_dir, store)
    if ticker is None:
        bars = store.bars.read()
    else:
        requested_ticker = F.lit(ticker.upper())
        bars = store.bars.beside(
            spark.range(1).select(requested_ticker.alias("ticker"))
        ).filter(F.col("ticker") == requested_ticker)
    return with_bar_row_numbers(bars).select(
        "ticker", "row_no", "bar_time", *BAR_VALUE_COLUMNS, "daily_return", "log_return"
    )


def symbol_lists(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Read all symbol lists into one table, with the number of exchanges each symbol is listed on.

    Unparseable files are logged and saved to the ``unreadable_symbol_files`` table.
    """
    files = read_table(spark, data_dir, "symbol_files")
    warehouse = Warehouse(spark, store_dir)
    unparseable_count = warehouse.save(
        "unreadable_symbol_files", symbols.find_unparseable_files(files)
    ).count()
    if unparseable_count:
        report_path = warehouse.path("unreadable_symbol_files")
        logger.warning(
            "%d symbol files cannot be parsed; see %s", unparseable_count, report_path
        )
    return symbols.with_exchange_count(symbols.parse_symbols(files))


def pending_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers to request in the next fetch, with the first error for any that previously failed."""
    listed_tickers = symbols.get_listed_tickers(
        read_table(spark, data_dir, "symbol_files", missing_ok=True)
    )
    pending_tickers = listed_tickers.join(
        read_table(spark, data_dir, "loaded_tickers", missing_ok=True),
        "ticker",
        "left_anti",
    )
    failures = read_table(spark, data_dir, "failed_tickers", missing_ok=True).select(
        "ticker",
        F.lit(True).alias("is_retry"),
        F.col("error_text").alias("first_error"),
    )
    return pending_tickers.join(failures, "ticker", "left").fillna(False, "is_retry")


def _read_parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_payloads(read_table(spark, data_dir, "chart_payloads"))


def chart_payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed chart payload as ok, empty, a provider error or malformed."""
    return _read_parsed_payloads(spark, data_dir).select(
        "payload_id", "ticker", "status", "reason", "raw_bars"
    )


def chart_payload_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid chart payload into bars, deduplicated by timestamp within the payload."""
    bars = payloads.explode_bars(_read_parsed_payloads(spark, data_dir))
    return keep_first_per_key(bars, ["payload_id", "bar_time"], ["position"]).drop(
        "chunk_no", "position"
    )


def merge_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each ticker's overlapping payloads into one history with simple and log returns."""
    return merge_histories(
        materialize(_read_parsed_payloads(spark, data_dir), "payloads")
    )

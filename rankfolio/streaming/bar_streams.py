"""Streaming jobs for price bars and chart payloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfolio.functions.returns import price_log_return, price_return
from rankfolio.operators.bars import counted_bars, deduplicate_bars, ohlcv_aggregates
from rankfolio.operators.ordering import keep_first_per_key
from rankfolio.sources import payloads
from rankfolio.sources.partitioning import partition_by_hash, partition_by_month
from rankfolio.sources.schemas import BAR_VALUE_FIELDS, SOURCE_SCHEMAS
from rankfolio.sources.scratch import materialize
from rankfolio.sources.warehouse import Warehouse
from rankfolio.streaming.runner import Pacing

__all__ = ["stream_daily_bars", "stream_latest_returns", "stream_payload_ingest"]


class DailyBars:
    """Maintains one aggregated bar per ticker and day.

    All incoming bars are appended to a log, since any of them may be superseded later. Duplicates in the log,
    including those from a replayed batch, are removed when a day is recomputed.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        key_columns = ["ticker", "trade_date"]
        log_schema = f"{SOURCE_SCHEMAS['price_bars']}, trade_date date"
        self.log = warehouse.table(
            "bar_log", log_schema, key_columns, partition_by_month("trade_date")
        )
        schema = f"ticker string, trade_date date, {BAR_VALUE_FIELDS}, bars bigint"
        self.days = warehouse.table(
            "daily_bars", schema, key_columns, partition_by_month("trade_date")
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Recompute the daily bars affected by a micro-batch."""
        incoming_df = batch_df.withColumn("trade_date", F.to_date("bar_time"))
        existing_df = self.log.matching(incoming_df)
        if self.log.partitions():
            # Materialize so that each pass over the bars does not rescan and rejoin the batch and the log partitions.
            existing_df = materialize(existing_df, "earlier")
        clean_bars = counted_bars(self.log.append(incoming_df).unionByName(existing_df))
        self.days.upsert(clean_bars.each(self._summarize).rows())

    def _summarize(self, bars: DataFrame) -> DataFrame:
        return bars.groupBy(*self.days.key).agg(
            *ohlcv_aggregates(), F.count("*").alias("bars")
        )


class LatestReturns:
    """Maintains one row per ticker with its two latest positive prices. Older bars are never needed and are dropped."""

    def __init__(self, warehouse: Warehouse) -> None:
        schema = (
            "ticker string, bar_time timestamp_ntz, adj_close double, previous_time timestamp_ntz, "
            "previous_adj_close double, simple_return double, log_return double, "
            "loaded_at timestamp_ntz, previous_loaded_at timestamp_ntz"
        )
        self.table = warehouse.change_log("latest_returns", schema, "ticker")

    def merge(self, batch_df: DataFrame) -> None:
        """Select each ticker's two latest bars from the incoming and stored bars, and upsert the changed rows."""
        incoming_df = batch_df.filter("adj_close > 0").select(
            "ticker", "bar_time", "adj_close", "loaded_at"
        )
        existing_df = self.table.matching(incoming_df)
        unpivoted_df = existing_df.selectExpr(
            "ticker",
            "stack(2, bar_time, adj_close, loaded_at, previous_time, previous_adj_close, previous_loaded_at)"
            " AS (bar_time, adj_close, loaded_at)",
        )
        bars = deduplicate_bars(
            incoming_df.unionByName(unpivoted_df.filter("bar_time IS NOT NULL")),
            ["adj_close"],
        )
        # Spark applies the row_number limit before the shuffle, so each task shuffles at most two bars per ticker.
        recency_window = Window.partitionBy("ticker").orderBy(F.desc("bar_time"))
        latest_df = bars.withColumn("age", F.row_number().over(recency_window)).filter(
            "age <= 2"
        )
        lag_columns = {
            "previous_time": "bar_time",
            "previous_adj_close": "adj_close",
            "previous_loaded_at": "loaded_at",
        }
        pairs_df = latest_df.groupBy("ticker").agg(
            *[F.min_by(name, "age").alias(name) for name in lag_columns.values()],
            *[
                F.max(F.when(F.col("age") == 2, F.col(name))).alias(alias)
                for alias, name in lag_columns.items()
            ],
        )
        prices = F.col("adj_close"), F.col("previous_adj_close")
        returns = {
            "simple_return": price_return(*prices),
            "log_return": price_log_return(*prices),
        }
        self.table.upsert(
            pairs_df.subtract(existing_df.select(*pairs_df.columns)).withColumns(
                returns
            )
        )


class PayloadBars:
    """Maintains a table of bars from valid payloads and a quarantine table of rejected payloads."""

    def __init__(self, warehouse: Warehouse) -> None:
        schema = f"ticker string, bar_time timestamp_ntz, {BAR_VALUE_FIELDS}, chunk_no int, payload_id bigint"
        self.bars = warehouse.table(
            "payload_bars",
            schema,
            ["ticker", "bar_time"],
            partition_by_hash(warehouse.spark, "ticker"),
        )
        rejected_schema = (
            "payload_id bigint, ticker string, status string, reason string"
        )
        rejected_partitioning = partition_by_hash(warehouse.spark, "payload_id")
        self.rejected = warehouse.table(
            "rejected_payloads", rejected_schema, ["payload_id"], rejected_partitioning
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert bars that are new or come from an earlier chunk or payload, and record rejected payloads."""
        parsed_df = materialize(payloads.parse_payloads(batch_df), "payloads")
        origin = F.struct("chunk_no", "payload_id")
        existing_df = self.bars.matching(parsed_df, ["ticker"]).select(
            *self.bars.key, origin.alias("stored_origin")
        )
        incoming_df = keep_first_per_key(
            payloads.explode_bars(parsed_df), self.bars.key, payloads.PRECEDENCE_COLUMNS
        )
        joined_df = incoming_df.join(existing_df, self.bars.key, "left")
        self.bars.upsert(
            joined_df.filter(
                F.isnull("stored_origin") | (origin < F.col("stored_origin"))
            )
        )
        self.rejected.insert_missing(parsed_df.filter(F.col("status") != payloads.OK))


def stream_daily_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Incrementally aggregate intraday bars into daily bars per ticker, handling late and duplicate data."""
    warehouse = Warehouse(spark, store_dir)
    target = DailyBars(warehouse)
    pacing.run_on_bars(warehouse, "daily_bars", data_dir, target.merge)
    return target.days.read()


def stream_latest_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Maintain each ticker's latest price and return, handling out-of-order bars."""
    warehouse = Warehouse(spark, store_dir)
    target = LatestReturns(warehouse)
    pacing.run_on_bars(warehouse, "latest_returns", data_dir, target.merge)
    return target.table.read().drop("loaded_at", "previous_loaded_at")


def stream_payload_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Ingest chart payloads into a bar table as they arrive, quarantining invalid ones with a rejection reason."""
    warehouse = Warehouse(spark, store_dir)
    target = PayloadBars(warehouse)
    pacing.run(
        warehouse,
        "payload_bars",
        pacing.read(warehouse, data_dir, "chart_payloads"),
        target.merge,
    )
    return target.bars.read()

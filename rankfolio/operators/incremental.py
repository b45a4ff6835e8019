"""Incrementally merge daily batches into stored monthly aggregates without reprocessing earlier batches.

Each monthly row has a ``day_mask`` bitmask with one bit per day already merged. Days whose bit is set are skipped,
so merges are idempotent and overlapping batches are not double-counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.functions.periods import MONTHLY
from rankfolio.operators.calendar import RegularCalendar
from rankfolio.operators.ordering import keep_first_per_key
from rankfolio.operators.panel import build_panel
from rankfolio.operators.tasks import repartition_by_key, repartition_if_large
from rankfolio.sources.scratch import materialize
from rankfolio.sources.store import filter_by_keys

MONTH_KEY = ["permno", "period"]
MONTH_VALUE_COLUMNS = (
    "log_return",
    "last_price",
    "price_date",
    "first_date",
    "day_mask",
)
MONTH_SCHEMA = "permno bigint, period int, log_return double, last_price double, price_date date, first_date date, day_mask int"
PANEL_VALUE_COLUMNS = (
    "log_return",
    "price",
    "first_listed",
    "last_price",
    "price_date",
    "day_mask",
)
PANEL_SCHEMA = (
    "permno bigint, period int, log_return double, price double, first_listed date, "
    "last_price double, price_date date, day_mask int"
)


def _to_month_schema(daily_df: DataFrame) -> DataFrame:
    """Convert each daily row to a single-day partial aggregate in the monthly schema."""
    return daily_df.select(
        "permno",
        MONTHLY.period_of("trade_date").alias("period"),
        "log_return",
        F.col("price").alias("last_price"),
        F.when(F.isnotnull("price"), F.col("trade_date")).alias("price_date"),
        F.col("trade_date").alias("first_date"),
        F.expr("shiftleft(1, day(trade_date) - 1)").alias("day_mask"),
    )


def merge_days_into_months(
    monthly_df: DataFrame, daily_df: DataFrame, row_count: int = 0
) -> DataFrame:
    """Merge deduplicated, adjusted daily rows into the stored monthly aggregates, adding new months as needed.

    Returns the ``MONTH_SCHEMA`` columns plus ``is_changed``, which flags months that received a new day.
    ``row_count`` is the number of rows in ``daily_df`` and is used to size the join partitions.
    """
    stored_masks = monthly_df.select(*MONTH_KEY, F.col("day_mask").alias("stored_mask"))
    incoming = repartition_if_large(_to_month_schema(daily_df), row_count, *MONTH_KEY)
    new_days = incoming.join(stored_masks, MONTH_KEY, "left").filter(
        "day_mask & coalesce(stored_mask, 0) = 0"
    )
    existing = monthly_df.select(
        *MONTH_KEY, *MONTH_VALUE_COLUMNS, F.lit(False).alias("is_changed")
    )
    combined = existing.unionByName(
        new_days.drop("stored_mask").withColumn("is_changed", F.lit(True))
    )
    return combined.groupBy(*MONTH_KEY).agg(
        F.sum("log_return").alias("log_return"),
        F.max_by("last_price", "price_date").alias("last_price"),
        F.max("price_date").alias("price_date"),
        F.min("first_date").alias("first_date"),
        F.bit_or("day_mask").alias("day_mask"),
        F.bool_or("is_changed").alias("is_changed"),
    )


def _get_changed_months(
    monthly_df: DataFrame, daily_df: DataFrame, row_count: int = 0
) -> DataFrame:
    return (
        merge_days_into_months(monthly_df, daily_df, row_count)
        .filter("is_changed")
        .drop("is_changed")
    )


def compute_panel_upserts(
    panel: DataFrame,
    daily_df: DataFrame,
    batch_calendar: RegularCalendar,
    panel_end: int | None,
    fill_limit: int,
    row_count: int = 0,
) -> DataFrame:
    """Compute the rows to upsert into a stored monthly ``panel`` for a batch of daily rows, in ``PANEL_SCHEMA``.

    ``batch_calendar`` covers ``daily_df``, and ``panel_end`` is the panel's last period, or None if it is empty. Only
    months from the start of the batch onward are recomputed. Earlier history is read only for the few securities that
    are new or resume trading. Their latest stored row provides the listing date and the values to fill any gap.
    ``row_count`` is the number of rows in ``daily_df``.
    """
    monthly_df = panel.withColumnRenamed("first_listed", "first_date")
    if panel_end is None:
        return build_panel(
            _get_changed_months(monthly_df, daily_df), batch_calendar.last, fill_limit
        )

    recompute_start = min(batch_calendar.first, panel_end + 1)
    is_recent = F.col("period") >= recompute_start - fill_limit
    changed_months = materialize(
        _get_changed_months(
            monthly_df.filter(F.col("period") >= recompute_start), daily_df, row_count
        ),
        "months",
    )
    active_months = panel.filter(is_recent & F.isnotnull("day_mask"))
    history = filter_by_keys(
        panel.filter(~is_recent),
        changed_months.join(active_months, "permno", "left_anti").select("permno"),
    )
    latest_history = materialize(
        keep_first_per_key(history, ["permno"], [F.desc("period")]), "anchors"
    )
    existing = latest_history.unionByName(panel.filter(is_recent))

    # A merged month's mask is a strict superset of its stored mask, so the larger mask identifies the newer row.
    base_months = existing.filter(
        ~is_recent | F.isnotnull("day_mask")
    ).withColumnRenamed("first_listed", "first_date")
    month_count = (
        active_months.select("period").union(changed_months.select("period")).count()
    )
    versions = repartition_by_key(
        base_months.select(*changed_months.columns).unionByName(changed_months),
        month_count,
        "permno",
    )
    latest_versions = keep_first_per_key(
        versions, MONTH_KEY, [F.desc_nulls_last("day_mask")]
    )
    recomputed = build_panel(
        latest_versions, max(panel_end, batch_calendar.last), fill_limit
    )

    # Stored rows before recompute_start are already correct, so only rows that fill a new gap can be missing.
    values = F.struct(*PANEL_VALUE_COLUMNS)
    stored_values = existing.select(*MONTH_KEY, values.alias("stored"))
    joined = repartition_if_large(recomputed, month_count, *MONTH_KEY).join(
        stored_values, MONTH_KEY, "left"
    )
    is_updated = (F.col("period") >= recompute_start) & ~values.eqNullSafe(
        F.col("stored")
    )
    return joined.filter(F.isnull("stored") | is_updated).select(
        *MONTH_KEY, *PANEL_VALUE_COLUMNS
    )

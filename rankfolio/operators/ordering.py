"""Deduplication, exact ranks and exact quantiles that scale to groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfolio.operators.census import get_max_group_rows
from rankfolio.operators.tasks import repartition_if_large, get_partition_count
from rankfolio.sources.scratch import materialize

# A ranking task buffers each row in only one sort, so it handles this multiple of the usual rows per task.
_RANKING_LOAD_FACTOR = 4


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Spark also applies the limit before the shuffle, so hot keys are safe."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def explode_subsets(df: DataFrame, subsets: Sequence[str]) -> DataFrame:
    """Emit each row once per boolean column in ``subsets`` that is true, with that column's index as ``subset_no``."""
    exploded = df.select(
        "*", F.posexplode(F.array(*subsets)).alias("subset_no", "_is_member")
    )
    return exploded.filter("_is_member").drop("_is_member", *subsets)


def get_ranking_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for a ``with_group_rank`` sort of ``row_count`` rows. See ``get_partition_count``."""
    return get_partition_count(spark, row_count // _RANKING_LOAD_FACTOR)


def with_group_rank(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    max_group_size: int | None = None,
    row_count: int = 0,
    subsets: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_pos``, each row's zero-based position within its group, and ``group_size``.

    A window sorts each group in a single task, so it is used only if ``max_group_size`` is known and small enough.
    ``by`` must have bounded cardinality, such as periods or strategies. ``row_count`` determines the partition count.

    With ``subsets``, ``explode_subsets`` is applied after the shuffle and rows are ranked within each subset.
    """
    if max_group_size is None or max_group_size > get_max_group_rows(df.sparkSession):
        return _rank_across_partitions(
            df,
            by,
            order_by,
            get_ranking_partition_count(df.sparkSession, row_count),
            subsets,
        )
    partitioned = repartition_if_large(df, row_count // _RANKING_LOAD_FACTOR, *by)
    ordered_window = Window.partitionBy(*by).orderBy(*order_by)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    if not subsets:
        position = F.row_number().over(ordered_window).cast("bigint") - 1
        return partitioned.withColumns(
            {"rank_pos": position, "group_size": F.count("*").over(group_window)}
        )
    expanding_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    rank_columns = {
        "rank_pos": F.array(
            *[F.count_if(name).over(expanding_window) - 1 for name in subsets]
        ),
        "group_size": F.array(
            *[F.count_if(name).over(group_window) for name in subsets]
        ),
    }
    exploded = explode_subsets(partitioned.withColumns(rank_columns), subsets)
    return exploded.withColumns(
        {name: F.get(name, "subset_no") for name in rank_columns}
    )


def _rank_across_partitions(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    num_partitions: int | None,
    subsets: Sequence[str],
) -> DataFrame:
    """Rank rows with one range-partitioned sort, which balances partitions regardless of group skew.

    A block is the part of a group within one partition. A row's rank is its position in its block plus the row count
    of the group's earlier blocks. There are fewer blocks than groups plus shuffle partitions, so their offsets are
    broadcast. The sorted rows are materialized because recomputing them could produce different range boundaries.
    """
    sort_keys = [*by, *order_by]
    partitioned = (
        df.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else df.repartitionByRange(*sort_keys)
    )
    if subsets:
        partitioned = explode_subsets(partitioned, subsets)
        by = [*by, "subset_no"]
    sorted_df = partitioned.sortWithinPartitions(*by, *order_by)
    id_columns = {
        "_block": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    materialized = materialize(sorted_df.withColumns(id_columns), "sorted")

    blocks = materialized.groupBy(*by, "_block").agg(
        F.min("_serial").alias("_first"), F.count("*").alias("_rows")
    )
    expanding_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = expanding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = blocks.select(
        F.struct(*by, "_block").alias("_key"),
        (
            F.sum("_rows").over(expanding_window) - F.col("_rows") - F.col("_first")
        ).alias("_offset"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    with_offsets = materialized.withColumn("_key", F.struct(*by, "_block")).join(
        F.broadcast(offsets), "_key", "left"
    )
    return with_offsets.select(
        *partitioned.columns,
        (F.col("_serial") + F.col("_offset")).alias("rank_pos"),
        "group_size",
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    shares: Mapping[str, float],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count``, non-null ``value_count`` and linearly interpolated quantiles per group.

    ``shares`` maps output column names to probabilities. Spark's ``percentile`` collects a group's values in one task,
    so this ranks them with ``with_group_rank`` and selects the required positions instead. ``tie_break`` names extra
    sort columns that let a heavily repeated value be split across partitions.
    """
    flagged = df.select(
        *by, column, *tie_break, F.isnotnull(column).alias("_has_value")
    )
    ranked = with_group_rank(flagged, [*by, "_has_value"], [column, *tie_break])

    def quantile(probability: float) -> Column:
        position = (F.col("group_size") - 1) * probability
        lower = F.max(F.when(F.col("rank_pos") == F.floor(position), F.col(column)))
        upper = F.max(F.when(F.col("rank_pos") == F.ceil(position), F.col(column)))
        return lower + (upper - lower) * ((F.count(column) - 1) * probability % 1)

    return ranked.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.count(column).alias("value_count"),
        *[quantile(probability).alias(name) for name, probability in shares.items()],
    )

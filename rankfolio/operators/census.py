"""Table statistics and skew detection from one cheap scan of the key and time columns, used to choose a plan.

Most assets have a few thousand rows, so the cheapest plan is a single shuffle by asset. However, intraday data or
heavily duplicated rows can give one asset a large share of a table. This module detects these skewed (heavy) assets
so that their rows can be pre-aggregated and split before they are shuffled to a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankfolio.operators.skew import skew_join
from rankfolio.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.rankfolio.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
# Up to this many skewed assets go in an IN filter that is pushed down to the scan. Above that, a join is used.
MAX_NAMED_HEAVY_ASSETS = 1_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per asset, or per ranked period, to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class Split:
    """A DataFrame split into regular (``ordinary``) assets and skewed (``heavy``) assets, if any.

    Keeping them separate preserves the regular rows' partitioning by asset across transformations.
    """

    ordinary: DataFrame
    heavy: DataFrame | None = None

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "Split":
        """Apply a per-asset transformation to both DataFrames."""
        return Split(
            transform(self.ordinary),
            None if self.heavy is None else transform(self.heavy),
        )

    def rows(self) -> DataFrame:
        """Union both DataFrames, using the columns of ``ordinary``."""
        return (
            self.ordinary
            if self.heavy is None
            else self.ordinary.union(self.heavy.select(*self.ordinary.columns))
        )


@dataclass(frozen=True)
class TableStats:
    """A table's asset count, date range, distinct ``days`` (evaluated lazily) and skewed (``heavy``) assets.

    The range is in days since 1970-01-01 because Spark supports a wider date range than Python. ``row_count`` counts
    all rows, and ``heavy_rows`` those of skewed assets. ``day_count`` is set only if the days have been collected.
    """

    asset: str
    assets: int
    first_day: int | None
    last_day: int | None
    days: DataFrame
    heavy: list | DataFrame
    row_count: int
    heavy_rows: int
    day_count: int | None = None

    @property
    def ordinary_rows(self) -> int:
        """The row count excluding skewed assets."""
        return self.row_count - self.heavy_rows

    def split(self, rows: DataFrame) -> Split:
        """Split ``rows`` into regular and skewed assets."""
        if isinstance(self.heavy, DataFrame):
            return Split(
                *(
                    skew_join(rows, self.heavy, [self.asset], how)
                    for how in ("left_anti", "left_semi")
                )
            )
        is_skewed = F.col(self.asset).isin(self.heavy)
        return (
            Split(rows.filter(~is_skewed), rows.filter(is_skewed))
            if self.heavy
            else Split(rows)
        )

    def thin(self, rows: DataFrame) -> DataFrame:
        """Drop exact duplicate rows of skewed assets using map-side aggregation."""
        split = self.split(rows)
        return (
            rows
            if split.heavy is None
            else split.ordinary.union(split.heavy.distinct())
        )


def take_census(
    rows: DataFrame,
    asset: str,
    time: Column | str | None = None,
    size: Column | None = None,
) -> TableStats:
    """Compute table statistics from per-asset row counts or a ``size`` aggregate. Date statistics require ``time``."""
    time = F.lit(None).cast("date") if time is None else time
    time_bounds = F.min(time).alias("first"), F.max(time).alias("last")
    asset_stats = rows.groupBy(asset).agg(
        (F.count("*") if size is None else size).alias("size"), *time_bounds
    )
    first_day = F.expr("unix_date(date(min(first))) AS first")
    last_day = F.expr("unix_date(date(max(last))) AS last")
    is_skewed = F.col("size") > get_max_group_rows(rows.sparkSession)
    count_aggs = F.sum("size").alias("row_count"), F.sum(
        F.when(is_skewed, F.col("size"))
    ).alias("heavy_rows")
    summary_aggs = [F.count("*").alias("assets"), first_day, last_day, *count_aggs]
    by_skewed_asset = asset_stats.groupBy(
        F.when(is_skewed, F.col(asset)).alias("heavy")
    ).agg(*summary_aggs)
    groups = by_skewed_asset.take(MAX_NAMED_HEAVY_ASSETS + 2)
    skewed_assets = [group.heavy for group in groups if group.heavy is not None]
    if len(skewed_assets) > MAX_NAMED_HEAVY_ASSETS:
        materialized = materialize(asset_stats, "census")
        groups, skewed_assets = materialized.agg(*summary_aggs).collect(), materialize(
            materialized.filter(is_skewed).select(asset), "heavy"
        )
    return TableStats(
        asset=asset,
        assets=sum(group.assets for group in groups),
        first_day=min(
            (group.first for group in groups if group.first is not None), default=None
        ),
        last_day=max(
            (group.last for group in groups if group.last is not None), default=None
        ),
        days=rows.select(F.to_date(time).alias("day"))
        .filter("day IS NOT NULL")
        .distinct(),
        heavy=skewed_assets,
        row_count=sum(group.row_count or 0 for group in groups),
        heavy_rows=sum(group.heavy_rows or 0 for group in groups),
    )


def take_census_with_days(
    rows: DataFrame, asset: str, time: Column | str
) -> TableStats:
    """Run ``take_census`` and collect the distinct ``days`` in the same scan. The date range bounds their count."""
    observation = Observation()
    asset_days = rows.select(asset, F.to_date(time).alias("day"))
    stats = take_census(
        asset_days.observe(
            observation, F.collect_set(F.unix_date("day")).alias("days")
        ),
        asset,
        "day",
    )
    # Spark may drop the observation from the plan of an empty table.
    epoch_days = [] if stats.first_day is None else observation.get["days"]
    # A SQL expression avoids the per-element JVM call that ``lit`` makes.
    days_array = F.expr(f"cast(array({', '.join(map(str, epoch_days))}) AS array<int>)")
    days = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(days_array).alias("number")
    )
    return replace(
        stats,
        days=days.select(F.date_from_unix_date("number").alias("day")),
        day_count=len(epoch_days),
    )

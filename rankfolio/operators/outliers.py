"""Data-driven outlier bounds computed by iterative sigma clipping."""

from collections.abc import Mapping
from math import inf
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rankfolio.functions.statistics import sample_stddev
from rankfolio.operators.reshape import map_lookup
from rankfolio.sources.scratch import materialize


class _Interval(NamedTuple):
    low: float
    high: float


def _collect_group_stats(values: DataFrame) -> dict[Any, Row]:
    stats = values.groupBy("group").agg(
        F.count("value").alias("size"),
        F.avg("value").alias("mean"),
        sample_stddev("value").alias("stddev"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    return {row.group: row for row in stats.collect()}


def _filter_to_intervals(
    values: DataFrame, intervals: Mapping[Any, _Interval]
) -> DataFrame:
    low = map_lookup(
        "group", {group: interval.low for group, interval in intervals.items()}
    )
    high = map_lookup(
        "group", {group: interval.high for group, interval in intervals.items()}
    )
    return values.filter(F.col("value").between(low, high))


def sigma_clip(
    df: DataFrame, by: str, column: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Sigma-clip each group to convergence and return summary statistics of the remaining values.

    Each iteration drops values more than ``num_stddevs`` standard deviations from the mean. The retained values always
    form an interval, so no rows are rewritten: an iteration is one filtered aggregation over the unconverged groups.
    One summary row per group is collected to the driver, so ``by`` must have bounded cardinality, such as years.
    """
    values = materialize(
        df.select(F.col(by).alias("group"), F.col(column).alias("value")).dropna(),
        "values",
    )
    active_stats = _collect_group_stats(values)
    initial_stats = dict(active_stats)
    final_stats = dict(active_stats)
    intervals = dict.fromkeys(active_stats, _Interval(-inf, inf))
    iterations = dict.fromkeys(active_stats, 0)
    while active_stats:
        updated_intervals = {}
        for group, stats in active_stats.items():
            threshold = num_stddevs * (stats.stddev or inf)
            low = stats.mean - threshold
            high = stats.mean + threshold
            if stats.least < low or stats.greatest > high:
                updated_intervals[group] = _Interval(
                    max(low, intervals[group].low), min(high, intervals[group].high)
                )
                iterations[group] += 1
        intervals.update(updated_intervals)
        active_stats = (
            _collect_group_stats(_filter_to_intervals(values, updated_intervals))
            if updated_intervals
            else {}
        )
        final_stats.update(active_stats)

    summary = {
        by: list(final_stats),
        "total_values": [initial_stats[group].size for group in final_stats],
        "kept_values": [stats.size for stats in final_stats.values()],
        "rounds": [iterations[group] for group in final_stats],
        "kept_mean": [stats.mean for stats in final_stats.values()],
        "kept_stddev": [stats.stddev for stats in final_stats.values()],
    }
    schema = (
        f"{by} {df.schema[by].dataType.simpleString()}, total_values bigint, kept_values bigint, rounds int, "
        "kept_mean double, kept_stddev double"
    )
    mean = F.col("kept_mean")
    threshold = F.col("kept_stddev") * num_stddevs
    summary_df = df.sparkSession.createDataFrame(pa.table(summary), schema)
    return summary_df.withColumns(
        {"lower_bound": mean - threshold, "upper_bound": mean + threshold}
    )

"""Joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, allowing hot keys to be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. A lookup
    aggregated by the join key is already partitioned, so a plain join would send all rows for a key to one task.
    Null-safe equality uses a different partitioning, which forces the lookup to be shuffled. As a result, null keys
    match each other.
    """
    aliases = {column: f"_lookup_{column}" for column in on}
    join_conditions = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )

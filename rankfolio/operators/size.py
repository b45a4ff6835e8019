"""Firm size operators: point-in-time market capitalization and small/large classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.operators.ordering import with_group_rank
from rankfolio.operators.securities import with_latest_ratios

SMALL, LARGE = "small", "large"


def with_market_cap(panel: DataFrame, shares: DataFrame) -> DataFrame:
    """Add ``cap``: ``price`` times the latest share count as of ``period_end``, with no staleness limit.

    Null counts, zeros and missing-value codes are ignored. The cap is null if no valid count exists by that date.
    """
    share_counts = (
        shares.filter("shares_outstanding > 0")
        .distinct()
        .withColumnRenamed("shares_date", "public_date")
    )
    with_shares = with_latest_ratios(
        panel, share_counts.select("permno", "public_date", "shares_outstanding")
    )
    return with_shares.select(
        *panel.columns, (F.col("price") * F.col("shares_outstanding")).alias("cap")
    )


def with_size_group(ranked: DataFrame, max_assets: int | None = None) -> DataFrame:
    """Drop rows with a null ``cap`` and add ``size_group``, a median split on ``cap`` within each ``period``.

    Ties are broken by ``permno``. With an odd count, the middle security is classified as large. ``max_assets`` is an
    upper bound on the number of rows per period.
    """
    rank_aliases = {"rank_pos": "_rank_pos", "group_size": "_group_size"}
    with_cap = ranked.filter("cap IS NOT NULL").withColumnsRenamed(rank_aliases)
    ranked_by_cap = with_group_rank(with_cap, ["period"], ["cap", "permno"], max_assets)
    classified = ranked_by_cap.withColumn(
        "size_group",
        F.when(F.expr("rank_pos < group_size div 2"), SMALL).otherwise(LARGE),
    )
    return classified.drop(*rank_aliases).withColumnsRenamed(
        {alias: name for name, alias in rank_aliases.items()}
    )

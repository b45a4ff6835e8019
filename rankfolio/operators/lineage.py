"""Group securities into families: connected components linked by shared or reused tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.operators.components import connected_components
from rankfolio.operators.skew import skew_join


def _min_permno_per_ticker(names: DataFrame) -> DataFrame:
    return (
        names.filter(F.col("ticker") != "")
        .groupBy("ticker")
        .agg(F.min("permno").alias("least_user"))
    )


def ticker_links(names: DataFrame) -> DataFrame:
    """Build an edge from each security to its ticker's minimum ``permno``, connecting them without all-pairs edges."""
    security_tickers = names.filter(F.col("ticker") != "").select("permno", "ticker")
    return skew_join(
        security_tickers, _min_permno_per_ticker(names), ["ticker"]
    ).select("permno", "least_user")


def ticker_families(names: DataFrame) -> DataFrame:
    """Return each security's family ID (the minimum ``permno``) and the family's security and ticker counts."""
    roots = connected_components(ticker_links(names)).withColumnRenamed(
        "node", "permno"
    )
    ticker_counts = (
        _min_permno_per_ticker(names)
        .groupBy(F.col("least_user").alias("permno"))
        .agg(F.count("*").alias("tickers"))
    )
    securities = (
        names.select("permno")
        .distinct()
        .join(roots, "permno", "left")
        .join(ticker_counts, "permno", "left")
    )
    members = securities.withColumn("family_id", F.coalesce("root", "permno"))
    family_stats = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"),
        F.sum(F.zeroifnull("tickers")).alias("family_tickers"),
    )
    return skew_join(members, family_stats, ["family_id"]).select(
        "permno", "family_id", "family_size", "family_tickers"
    )

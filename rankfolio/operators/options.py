"""Monthly per-security metrics derived from option quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.functions.periods import MONTHLY


def aggregate_monthly_option_metrics(quotes: DataFrame) -> DataFrame:
    """Compute mean ``volatility``, ``skew``, ``put_volume`` and ``call_volume`` per security and monthly ``period``.

    Quotes are deduplicated. Only positive volatilities and volumes are used, which also excludes missing-value codes.
    Skew is the mean volatility of out-of-the-money (OTM) puts minus that of OTM calls, or null if either is missing.
    """
    is_put = F.col("option_type") == "P"
    is_call = F.col("option_type") == "C"
    delta = F.col("delta")

    def mean_volatility(condition: Column) -> Column:
        return F.avg(
            F.when(condition & (F.col("implied_vol") > 0), F.col("implied_vol"))
        )

    def total_volume(condition: Column) -> Column:
        return F.sum(F.when(condition & (F.col("volume") > 0), F.col("volume")))

    is_otm_put = is_put & (delta > -0.5) & (delta < 0)
    is_otm_call = is_call & (delta > 0) & (delta < 0.5)
    return (
        quotes.distinct()
        .groupBy("permno", MONTHLY.period_of("quote_date").alias("period"))
        .agg(
            mean_volatility(F.lit(True)).alias("volatility"),
            (mean_volatility(is_otm_put) - mean_volatility(is_otm_call)).alias("skew"),
            total_volume(is_put).alias("put_volume"),
            total_volume(is_call).alias("call_volume"),
        )
    )

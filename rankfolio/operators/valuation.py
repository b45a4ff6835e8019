"""Daily portfolio valuation between rebalancing dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.functions.returns import log_to_simple
from rankfolio.operators.tasks import repartition_if_large


def compute_daily_gains(
    daily: DataFrame, holdings: DataFrame, row_count: int = 0
) -> DataFrame:
    """Compute the ``gain`` per strategy and ``trade_date`` as a fraction of start-of-period capital.

    A holding's value changes only on days when it has a return, so summing the changes avoids a cross join of holdings
    and dates. ``row_count`` is the number of rows in ``daily``, used to size the join and aggregation shuffles.
    """
    preceding_window = (
        Window.partitionBy("permno", "period")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change = F.exp(
        F.zeroifnull(F.sum("log_return").over(preceding_window))
    ) * log_to_simple(F.col("log_return"))
    changes = daily.filter("log_return IS NOT NULL").select(
        "permno", "period", "trade_date", change.alias("change")
    )
    join_keys = ["permno", "period"]
    joined = repartition_if_large(changes, row_count, *join_keys).join(
        holdings.select(*join_keys, "strategy", "weight"), join_keys
    )
    group_cols = ["strategy", "trade_date"]
    gains = joined.select(
        *group_cols, (F.col("weight") * F.col("change")).alias("gain")
    )
    return (
        repartition_if_large(gains, row_count, *group_cols)
        .groupBy(*group_cols)
        .agg(F.sum("gain").alias("gain"))
    )


def compute_daily_index(
    series: DataFrame, trading_days: DataFrame, gains: DataFrame, start_index: float
) -> DataFrame:
    """Expand a performance series to daily frequency using the output of ``compute_daily_gains``.

    Each period opens at the last preceding ``index_level``. ``start_index`` does not count as a peak for drawdown.
    """
    preceding_window = (
        Window.partitionBy("strategy")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_level = F.coalesce(
        F.last("index_level", ignorenulls=True).over(preceding_window),
        F.lit(start_index),
    ).alias("opening")
    # Safe to broadcast: the number of trading days is bounded by the calendar.
    date_spine = series.select("strategy", "period", opening_level).join(
        F.broadcast(trading_days), "period"
    )

    period_window = Window.partitionBy("strategy", "period").orderBy("trade_date")
    cumulative_return = F.sum(F.zeroifnull("gain")).over(period_window)
    levels = date_spine.join(gains, ["strategy", "trade_date"], "left").withColumns(
        {
            "period_to_date_return": cumulative_return,
            "index_level": F.col("opening") * (1 + cumulative_return),
        }
    )
    strategy_window = Window.partitionBy("strategy").orderBy("trade_date")
    return levels.select(
        "strategy",
        "trade_date",
        "period_to_date_return",
        "index_level",
        (
            F.try_divide(
                "index_level",
                F.lag("index_level", 1, start_index).over(strategy_window),
            )
            - 1
        ).alias("daily_return"),
        (
            F.try_divide("index_level", F.max("index_level").over(strategy_window)) - 1
        ).alias("drawdown"),
    )

"""Portfolio construction: rank assets once, split them into bands, and hold them in the next formation period.

Weights are sparse: only selected assets have a row. All bands are derived from the same ranking.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.functions.returns import to_fixed_point
from rankfolio.operators.ordering import with_group_rank
from rankfolio.operators.reshape import explode_variants
from rankfolio.operators.tasks import repartition_if_large
from rankfolio.settings import Band, LongShort, Ranking

# Signals equal to this many decimal places are tied. Ties are broken by asset ID.
SIGNAL_DECIMALS = 12


def rank_assets(
    candidates: DataFrame,
    asset_col: str,
    ranking: Ranking,
    runs: Sequence[str] = (),
    most_assets: int | None = None,
    row_count: int = 0,
    screens: Sequence[str] = (),
) -> DataFrame:
    """Rank candidates by ``signal`` within each ``period``, adding ``rank_pos`` and ``group_size``.

    Null signals rank last. If known, ``most_assets`` is an upper bound on candidates per period and ``row_count`` on
    candidates across all periods. Each boolean column in ``screens`` is ranked separately, as one of the subsets of
    ``with_group_rank``.
    """
    signal = to_fixed_point(F.col("signal"), SIGNAL_DECIMALS)
    signal_order = (
        signal.desc_nulls_last() if ranking.descending else signal.asc_nulls_last()
    )
    return with_group_rank(
        candidates,
        ["period", *runs],
        [signal_order, asset_col],
        most_assets,
        row_count,
        screens,
    )


def _equal_weight(low: Column, high: Column, ranking: Ranking) -> Column:
    """Return a ranked asset's weight in a band, or null outside it. Unlike ``ntile``, bands may overlap or be empty."""
    group_size = F.col("group_size")
    position = F.col("rank_pos")
    start = F.floor(low * group_size / 100)
    stop = F.floor(high * group_size / 100)
    if ranking.widen_empty_bands:
        stop = F.greatest(stop, start + 1)
    return F.when((position >= start) & (position < stop), 1 / (stop - start))


def in_any_band(bands: Sequence[Band], ranking: Ranking) -> Column:
    """Return whether a ranked asset falls in at least one of ``bands``."""
    return reduce(
        or_,
        [
            _equal_weight(F.lit(band.low), F.lit(band.high), ranking).isNotNull()
            for band in bands
        ],
    )


def compute_band_weights(
    ranked: DataFrame, bands: Sequence[Band], ranking: Ranking
) -> DataFrame:
    """Return one row per band and constituent asset, with the band name as ``strategy`` and an equal ``weight``."""
    bounds = [
        {
            "strategy": ranking.name(band),
            "_low": float(band.low),
            "_high": float(band.high),
        }
        for band in bands
    ]
    weighted = explode_variants(ranked, bounds).withColumn(
        "weight", _equal_weight(F.col("_low"), F.col("_high"), ranking)
    )
    return weighted.filter("weight IS NOT NULL").drop("_low", "_high")


def compute_net_weights(
    ranked: DataFrame, strategies: Sequence[LongShort], ranking: Ranking
) -> DataFrame:
    """Return one row per long/short ``strategy`` and asset with a non-zero ``weight``, netted across both legs."""

    def leg_weight(band: Band, scale: float) -> Column:
        return F.coalesce(
            _equal_weight(F.lit(band.low), F.lit(band.high), ranking) * scale,
            F.lit(0.0),
        )

    variants = [
        {
            "strategy": name,
            "weight": reduce(
                add, [leg_weight(band, scale) for band, scale in strategy.legs]
            ),
        }
        for name, strategy in {
            strategy.name: strategy for strategy in strategies
        }.items()
    ]
    return explode_variants(ranked, variants).filter("weight != 0")


def build_rebalance_schedule(
    candidates: DataFrame, runs: Sequence[str] = ()
) -> DataFrame:
    """Map each formation period (``formed``) to the next one (``period``), regardless of any gap between them.

    There is at most one row per run and calendar period, so the schedule is marked for broadcast.
    """
    formation_periods = candidates.groupBy(*runs).agg(
        F.sort_array(F.collect_set("period")).alias("periods")
    )
    exploded = formation_periods.select(
        *runs, "periods", F.posexplode("periods").alias("step", "formed")
    )
    schedule = exploded.select(
        *runs, "formed", F.get("periods", F.col("step") + 1).alias("period")
    )
    return F.broadcast(schedule.filter("period IS NOT NULL"))


def shift_to_holding_period(
    candidates: DataFrame,
    outcomes: DataFrame,
    asset_col: str,
    runs: Sequence[str] = (),
    row_count: int = 0,
) -> DataFrame:
    """Shift candidates to their holding period (the next formation period) and left-join their ``outcomes``.

    The original period becomes ``formed``. Candidates from the final formation period are dropped. Assets with no
    match in ``outcomes`` are kept with nulls. ``row_count``, the size of the larger table, determines the join's
    partition count.
    """
    schedule = build_rebalance_schedule(candidates, runs)
    holdings = candidates.withColumnRenamed("period", "formed").join(
        schedule, [*runs, "formed"]
    )
    shared_runs = [run for run in runs if run in outcomes.columns]
    join_keys = [asset_col, *shared_runs, "period"]
    return repartition_if_large(holdings, row_count, *join_keys).join(
        outcomes, join_keys, "left"
    )


def compute_turnover(
    weights: DataFrame, schedule: DataFrame, asset_col: str
) -> DataFrame:
    """Compute entries, exits, retained positions and turnover per strategy and formation ``period``.

    Turnover is half the total absolute change in weight. Each position is bought on its formation date and sold on
    the next, and trades are netted per asset and period. The first period has only buys.
    """
    scheduled_weights = weights.withColumnRenamed("period", "formed").join(
        schedule, "formed", "left"
    )
    trades_expr = (
        "stack(2, formed, weight, 1, period, -weight, -1) AS (period, amount, side)"
    )
    trades = scheduled_weights.selectExpr("strategy", asset_col, trades_expr).filter(
        "period IS NOT NULL"
    )
    by_asset = trades.groupBy("strategy", "period", asset_col)
    net_trades = by_asset.agg(
        F.sum("amount").alias("amount"), F.sum("side").alias("side")
    )
    return net_trades.groupBy("strategy", "period").agg(
        F.count_if(F.col("side") > 0).alias("entries"),
        F.count_if(F.col("side") < 0).alias("exits"),
        F.count_if(F.col("side") == 0).alias("stays"),
        (F.sum(F.abs("amount")) / 2).alias("turnover"),
    )

"""Jobs that analyze market capitalization by trend band and how the trend effect varies with firm size."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.operators.calendar import Calendar
from rankfolio.operators.formation import Formation
from rankfolio.operators.ordering import exact_quantiles
from rankfolio.operators.performance import cumulative_growth
from rankfolio.operators.portfolio import compute_band_weights, in_any_band
from rankfolio.operators.security_backtest import holding_return
from rankfolio.operators.size import with_market_cap, with_size_group
from rankfolio.operators.universe import Assets, filter_assets
from rankfolio.plans.panels import DEFAULT_SETTINGS
from rankfolio.plans.trend import form_bands
from rankfolio.settings import LOSERS_FIRST, SecurityBacktestConfig
from rankfolio.sources.scratch import materialize
from rankfolio.sources.tables import read_table

__all__ = ["band_market_cap_distribution", "size_trend_study"]

ALL_SIZES = "all"
CAP_QUANTILES = {
    "min_cap": 0.0,
    "lower_quartile": 0.25,
    "median_cap": 0.5,
    "upper_quartile": 0.75,
    "max_cap": 1.0,
}


def _form_bands_with_caps(
    spark: SparkSession,
    data_dir: str,
    settings: SecurityBacktestConfig,
    securities: Assets,
) -> tuple[Calendar, Formation]:
    shares = filter_assets(
        read_table(spark, data_dir, "security_shares"), "permno", securities
    )
    enrich = partial(with_market_cap, shares=shares)
    return form_bands(
        spark, data_dir, settings, securities=securities, enrich=enrich, keep=("cap",)
    )


def band_market_cap_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS,
    securities: Assets = None,
) -> DataFrame:
    """Compute point-in-time market cap statistics for each band and formation date.

    ``covered`` counts holdings with shares outstanding data; the statistics are null if there are none. ``cap_share``
    is the band's fraction of the market cap of all selected securities, counting each once even if bands overlap.
    """
    calendar, formation = _form_bands_with_caps(spark, data_dir, settings, securities)
    selected = materialize(
        formation.ranked().filter(in_any_band(settings.bands, LOSERS_FIRST)), "chosen"
    )
    holdings = compute_band_weights(selected, settings.bands, LOSERS_FIRST)
    band_keys = ["strategy", "period"]
    band_totals = holdings.groupBy(*band_keys).agg(
        F.sum("cap").alias("total_cap"), F.avg("cap").alias("mean_cap")
    )
    market_totals = selected.groupBy("period").agg(F.sum("cap").alias("market_cap"))
    band_stats = exact_quantiles(
        holdings, band_keys, "cap", CAP_QUANTILES, ["permno"]
    ).join(band_totals, band_keys)
    return calendar.with_period_end(band_stats.join(market_totals, "period")).select(
        "strategy",
        "period_end",
        F.col("row_count").alias("holdings"),
        F.col("value_count").alias("covered"),
        "total_cap",
        "mean_cap",
        *CAP_QUANTILES,
        F.try_divide("total_cap", "market_cap").alias("cap_share"),
    )


def size_trend_study(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SecurityBacktestConfig = DEFAULT_SETTINGS,
    securities: Assets = None,
) -> DataFrame:
    """Compute equal- and value-weighted returns and indexes for the small, large and all-size groups of each band.

    Size groups and weights are set on the formation date, using a median split of the selected securities across all
    bands. Securities without shares outstanding data are excluded, as are periods in which a group has no holdings.
    """
    calendar, formation = _form_bands_with_caps(spark, data_dir, settings, securities)
    selected = formation.held().filter(in_any_band(settings.bands, LOSERS_FIRST))
    holdings = compute_band_weights(
        with_size_group(selected, formation.most_qualifiers),
        settings.bands,
        LOSERS_FIRST,
    )
    exploded = holdings.withColumn(
        "size_group", F.explode(F.array("size_group", F.lit(ALL_SIZES)))
    )
    series_keys = ["strategy", "size_group"]
    asset_return = holding_return(settings)
    cap = F.col("cap")
    means = {
        "equal_weighted": F.avg(asset_return),
        "value_weighted": F.try_divide(F.sum(asset_return * cap), F.sum(cap)),
    }
    returns = exploded.groupBy(*series_keys, "period").agg(
        F.count("*").alias("num_holdings"),
        *[mean.alias(f"{name}_return") for name, mean in means.items()],
    )
    indexes = [
        (settings.start_index * cumulative_growth(f"{name}_return", series_keys)).alias(
            f"{name}_index"
        )
        for name in means
    ]
    return calendar.with_period_end(returns).select(
        *series_keys, "period_end", *returns.columns[3:], *indexes
    )

"""DuckDB SQL equivalents of ``sweeps``, running each variant as a separate backtest."""

from itertools import product

from rankfolio.plans.panels_sql import (
    RISK_METRIC_COLUMNS_SQL,
    panel_sql,
    performance_summary_sql,
)
from rankfolio.plans.trend_sql import backtest_sql, with_trend_sql

START_DATES = " UNION ALL ".join(
    f"SELECT DATE '{start}' AS start_date, * FROM ({backtest_sql(with_trend_sql(panel_sql(start)))})"
    for start in ("1970-01-01", "2000-01-01", "2015-01-01")
)

_FREQUENCIES = {
    "daily": (12, 1, 252),
    "weekly": (12, 1, 52),
    "monthly": (12, 1, 12),
    "quarterly": (4, 1, 4),
    "half_yearly": (2, 0, 2),
    "yearly": (1, 0, 1),
}
FREQUENCY_SWEEP = " UNION ALL ".join(
    f"""SELECT '{name}' AS frequency, strategy, {RISK_METRIC_COLUMNS_SQL}
        FROM ({performance_summary_sql(backtest_sql(with_trend_sql(panel_sql(frequency=name), lookback, skip)), per_year=per_year)})"""
    for name, (lookback, skip, per_year) in _FREQUENCIES.items()
)

PARAMETER_SWEEP = f"WITH monthly AS MATERIALIZED ({panel_sql()}) " + " UNION ALL ".join(
    f"""SELECT {lookback} AS lookback, {skip} AS skip_months, {lag} AS signal_lag, {age} AS min_age_months,
               {price} AS min_price, strategy, {RISK_METRIC_COLUMNS_SQL}
        FROM ({performance_summary_sql(backtest_sql(with_trend_sql("FROM monthly", lookback, skip, lag), min_age=age, min_price=price))})"""
    for lookback, skip, lag, age, price in product(
        (6, 12), (0, 1), (0, 1), (12, 60), (1, 5)
    )
)

_NO_DELISTINGS = "(FROM security_delistings WHERE false)"
_SURVIVORS = """(
    FROM security_daily WHERE trade_date > DATE '1970-01-01' AND hexcd IN (1, 2, 3)
    QUALIFY last_day(max(trade_date) OVER (PARTITION BY permno)) = last_day(max(trade_date) OVER ())
)"""
_UNIVERSES = {
    "full": panel_sql(),
    "no_delisting_returns": panel_sql(delistings=_NO_DELISTINGS),
    "survivors_only": panel_sql(daily=_SURVIVORS, delistings=_NO_DELISTINGS),
}
_UNIVERSE_SERIES = " UNION ALL ".join(
    f"SELECT '{name}' AS universe, * FROM ({backtest_sql(with_trend_sql(query))})"
    for name, query in _UNIVERSES.items()
)
SURVIVORSHIP_BIAS = f"""
    WITH runs AS (
        SELECT universe, strategy, count(*) AS periods, avg(num_holdings) AS mean_holdings,
               pow(product(1 + portfolio_simple_return), 12 / count(*)) - 1 AS annualized_return
        FROM ({_UNIVERSE_SERIES}) GROUP BY ALL
    )
    SELECT runs.*, runs.annualized_return - base.annualized_return AS bias
    FROM runs LEFT JOIN (FROM runs WHERE universe = 'full') base USING (strategy)
"""

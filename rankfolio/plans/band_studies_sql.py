"""DuckDB reference queries for the ``band_studies`` jobs."""

from rankfolio.plans.panels_sql import DAILY_PANEL, MONTHLY_PANEL, panel_sql
from rankfolio.plans.securities_sql import RATIOS_EXTRACT
from rankfolio.plans.trend_sql import (
    HELD_POSITIONS,
    TREND_BACKTEST,
    TREND_WEIGHTS,
    band_returns_sql,
    compound_returns_sql,
    with_trend_sql,
)

TURNOVER = f"""
    WITH chosen AS (SELECT *, dense_rank() OVER (ORDER BY period_end) AS step FROM ({TREND_WEIGHTS})),
    changes AS (
        SELECT strategy, step, now.weight AS new, earlier.weight AS old
        FROM chosen now
        FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM chosen) earlier USING (strategy, step, permno)
    )
    SELECT strategy, period_end, count(*) - count(old) AS entries, count(*) - count(new) AS exits,
           count(old + new) AS stays, sum(abs(coalesce(new, 0) - coalesce(old, 0))) / 2 AS turnover
    FROM changes JOIN (SELECT DISTINCT step, period_end FROM chosen) USING (step) WHERE step > 1 GROUP BY ALL
"""

NET_OF_COST_BACKTEST = compound_returns_sql(f"""
    WITH costs AS (
        SELECT strategy, period_end,
               0.002 * lag(2 * turnover, 1, 1) OVER (PARTITION BY strategy ORDER BY period_end) AS paid
        FROM ({TURNOVER})
    )
    SELECT strategy, period_end, gross.portfolio_simple_return - coalesce(paid, 0) AS portfolio_simple_return,
           num_holdings, gross.portfolio_simple_return AS gross_return, coalesce(paid, 0) AS trading_cost
    FROM ({band_returns_sql(with_trend_sql(panel_sql()))}) gross LEFT JOIN costs USING (strategy, period_end)
""")

BAND_TRANSITIONS = f"""
    WITH chosen AS (SELECT *, dense_rank() OVER (ORDER BY period_end) AS step FROM ({TREND_WEIGHTS}))
    SELECT now.strategy, coalesce(later.strategy, 'In no band') AS next_strategy, count(*) AS moves,
           count(*) / sum(count(*)) OVER (PARTITION BY now.strategy) AS share
    FROM chosen now LEFT JOIN chosen later ON later.permno = now.permno AND later.step = now.step + 1
    WHERE now.step < (SELECT max(step) FROM chosen) GROUP BY now.strategy, later.strategy
"""

PENALTY_DIAGNOSTICS = f"""
    WITH months AS (
        SELECT strategy, count(*) AS held, count(*) - count(asset_return) AS penalized
        FROM ({HELD_POSITIONS}) GROUP BY strategy, period_end
    )
    SELECT strategy, avg(held) AS mean_held, sum(penalized)::BIGINT AS total_penalties,
           sum(penalized / held)
           / (SELECT date_diff('month', min(period_end), max(period_end)) + 1 FROM ({MONTHLY_PANEL}))
           AS mean_penalty_share,
           max(penalized / held) AS max_penalty_share
    FROM months GROUP BY strategy
"""

FORWARD_RETURNS = f"""
    WITH panel AS ({MONTHLY_PANEL}),
    ahead AS (
        SELECT strategy, period_end AS formed_on, permno, weight, horizon::INT AS horizon,
               last_day(period_end + to_months(horizon)) AS period_end
        FROM ({TREND_WEIGHTS}), range(1, 13) horizons(horizon)
    ),
    formed AS (
        SELECT strategy, horizon, formed_on, coalesce(sum(weight * (exp(log_return) - 1)), 0) AS earned,
               count(*) - count(log_return) AS missing
        FROM ahead LEFT JOIN panel USING (permno, period_end)
        WHERE period_end <= (SELECT max(period_end) FROM panel) GROUP BY ALL
    )
    SELECT strategy, horizon, count(*) AS formations, avg(earned) AS mean_return, stddev_samp(earned) AS return_stddev,
           sum(missing)::BIGINT AS missing_returns
    FROM formed GROUP BY ALL
"""

RATIO_DISTRIBUTION = f"""
    WITH described AS (
        SELECT strategy, year(period_end)::INT AS formation_year, r.* FROM ({TREND_WEIGHTS}) w
        ASOF LEFT JOIN ({RATIOS_EXTRACT}) r ON w.permno = r.permno AND period_end >= public_date
    )
    SELECT strategy, formation_year, ratio_name, count(*) AS holdings, count(figure) AS covered,
           quantile_cont(figure, 0.25) AS lower_quartile, quantile_cont(figure, 0.5) AS median_value,
           quantile_cont(figure, 0.75) AS upper_quartile
    FROM described UNPIVOT INCLUDE NULLS (
        figure FOR ratio_name IN (pe_ratio, book_to_market_ratio, roe, capital_ratio, price_to_sales_ratio)
    )
    GROUP BY ALL
"""

OPTION_METRICS = f"""
    WITH figures AS (
        SELECT permno, last_day(quote_date) AS period_end, avg(vol) AS volatility,
               avg(vol) FILTER (option_type = 'P' AND delta > -0.5 AND delta < 0)
               - avg(vol) FILTER (option_type = 'C' AND delta > 0 AND delta < 0.5) AS skew,
               sum(volume) FILTER (option_type = 'P' AND volume > 0) AS puts,
               sum(volume) FILTER (option_type = 'C' AND volume > 0) AS calls
        FROM (SELECT DISTINCT *, if(implied_vol > 0, implied_vol, NULL) AS vol FROM option_quotes) GROUP BY ALL
    )
    SELECT strategy, period_end, count(*) AS holdings, count(volatility) AS covered,
           avg(volatility) AS mean_implied_vol, count(skew) AS skew_covered, avg(skew) AS mean_skew,
           coalesce(sum(puts), 0)::BIGINT AS put_volume, coalesce(sum(calls), 0)::BIGINT AS call_volume,
           put_volume / nullif(call_volume, 0) AS put_call_ratio
    FROM ({TREND_WEIGHTS}) LEFT JOIN figures USING (permno, period_end) GROUP BY strategy, period_end
"""

DAILY_VALUATION = f"""
    WITH used AS (SELECT *, last_day(trade_date) AS period_end FROM ({DAILY_PANEL})),
    dates AS (SELECT DISTINCT trade_date, period_end FROM used),
    positions AS (
        SELECT strategy, trade_date, weight,
               exp(sum(used.log_return) OVER (PARTITION BY strategy, permno, period_end ORDER BY trade_date)) AS worth
        FROM ({HELD_POSITIONS}) JOIN dates USING (period_end) LEFT JOIN used USING (permno, period_end, trade_date)
    ),
    months AS (
        SELECT strategy, period_end, lag(index_level, 1, 100) OVER (PARTITION BY strategy ORDER BY period_end) AS base
        FROM ({TREND_BACKTEST})
    ),
    levels AS (
        SELECT strategy, trade_date, coalesce(sum(weight * (worth - 1)), 0) AS month_to_date_return,
               base * (1 + month_to_date_return) AS index_level
        FROM months JOIN dates USING (period_end) LEFT JOIN positions USING (strategy, trade_date)
        GROUP BY strategy, trade_date, base
    )
    SELECT *, index_level / lag(index_level, 1, 100) OVER w - 1 AS daily_return,
           index_level / max(index_level) OVER w - 1 AS drawdown
    FROM levels WINDOW w AS (PARTITION BY strategy ORDER BY trade_date)
"""

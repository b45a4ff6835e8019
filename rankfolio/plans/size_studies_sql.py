"""DuckDB SQL equivalents of ``size_studies``."""

from rankfolio.plans.panels_sql import MONTHLY_PANEL
from rankfolio.plans.trend_sql import HELD_POSITIONS, TREND_WEIGHTS

_CAPS = f"""
    SELECT chosen.permno, period_end, price * shares_outstanding AS cap
    FROM (SELECT DISTINCT permno, period_end FROM ({TREND_WEIGHTS})) chosen
    JOIN ({MONTHLY_PANEL}) USING (permno, period_end)
    ASOF JOIN (FROM security_shares WHERE shares_outstanding > 0) counts
         ON chosen.permno = counts.permno AND period_end >= shares_date
"""

CAP_DISTRIBUTION = f"""
    WITH caps AS (SELECT *, sum(cap) OVER (PARTITION BY period_end) AS market_cap FROM ({_CAPS}))
    SELECT strategy, period_end, count(*) AS holdings, count(cap) AS covered, sum(cap) AS total_cap,
           avg(cap) AS mean_cap, min(cap) AS min_cap, quantile_cont(cap, 0.25) AS lower_quartile,
           quantile_cont(cap, 0.5) AS median_cap, quantile_cont(cap, 0.75) AS upper_quartile, max(cap) AS max_cap,
           total_cap / max(market_cap) AS cap_share
    FROM ({TREND_WEIGHTS}) LEFT JOIN caps USING (permno, period_end) GROUP BY strategy, period_end
"""

RETURNS_BY_SIZE = f"""
    WITH sized AS (
        SELECT permno, period_end AS formed_on, cap,
               if(2 * row_number() OVER (formed ORDER BY cap, permno) <= count(*) OVER formed, 'small', 'large') AS half
        FROM ({_CAPS}) WINDOW formed AS (PARTITION BY period_end)
    ),
    held AS (
        SELECT strategy, unnest([half, 'all']) AS size_group, period_end, cap, coalesce(asset_return, 0) AS earned
        FROM ({HELD_POSITIONS}) JOIN sized USING (permno, formed_on)
    ),
    months AS (
        SELECT strategy, size_group, period_end, count(*) AS num_holdings, avg(earned) AS equal_weighted_return,
               sum(cap * earned) / sum(cap) AS value_weighted_return
        FROM held GROUP BY ALL
    )
    SELECT *, 100 * product(1 + equal_weighted_return) OVER so_far AS equal_weighted_index,
           100 * product(1 + value_weighted_return) OVER so_far AS value_weighted_index
    FROM months WINDOW so_far AS (PARTITION BY strategy, size_group ORDER BY period_end)
"""

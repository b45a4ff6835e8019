"""DuckDB SQL equivalents of ``panels``, plus shared query builders for the backtest SQL."""

from rankfolio.plans.benchmarks_sql import MONTHLY_BENCHMARK_RETURNS
from rankfolio.plans.securities_sql import TOTAL_RETURNS

_PERIOD_ENDS = {
    "daily": "trade_date",
    "weekly": "date_trunc('week', trade_date)::DATE + 6",
    "monthly": "last_day(trade_date)",
    "quarterly": "last_day(date_trunc('quarter', trade_date) + INTERVAL 2 MONTH)",
    "half_yearly": "last_day(make_date(year(trade_date), if(month(trade_date) <= 6, 6, 12), 1))",
    "yearly": "make_date(year(trade_date), 12, 31)",
}


def panel_sql(
    start: str = "1970-01-01",
    frequency: str = "monthly",
    daily: str = "security_daily",
    delistings: str = "security_delistings",
) -> str:
    """Build the gap-filled panel query. ``t`` is the period index and ``wiped_out`` flags a -100% delisting return.

    A period with no securities is kept as one row with a null ``permno``.
    """
    period_end = _PERIOD_ENDS[frequency]
    date_spine = "SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date"
    dates = "days" if frequency == "daily" else f"({date_spine} FROM days)"
    return f"""
        WITH days AS (
            SELECT DISTINCT d.permno, trade_date, prc, dlret, {period_end} AS period_end,
                   CASE WHEN ret > -1 AND dlret >= -1 THEN (1 + ret) * (1 + dlret)
                        WHEN ret > -1 THEN 1 + ret WHEN dlret >= -1 THEN 1 + dlret END AS growth
            FROM {daily} d LEFT JOIN {delistings} e ON d.permno = e.permno AND trade_date = dlstdt
            WHERE trade_date > DATE '{start}' AND hexcd IN (1, 2, 3)
        ),
        calendar AS (
            SELECT period_end, row_number() OVER (ORDER BY period_end) AS t
            FROM (SELECT DISTINCT {period_end} AS period_end FROM {dates})
        ),
        totals AS (
            SELECT permno, t, sum(CASE WHEN growth > 0 THEN ln(growth) END) AS log_return,
                   abs(arg_max(prc, trade_date)) AS last_price, min(trade_date) AS first_date,
                   bool_or(dlret = -1) AS wiped_out
            FROM days JOIN calendar USING (period_end) GROUP BY ALL
        ),
        grid AS (
            SELECT permno, min(first_date) AS first_listed, unnest(generate_series(min(t), max(t) + 2)) AS t
            FROM totals GROUP BY permno
        )
        SELECT permno, t, period_end, log_return, first_listed, coalesce(wiped_out, false) AS wiped_out,
               coalesce(last_price, lag(last_price) OVER w, lag(last_price, 2) OVER w) AS price
        FROM calendar LEFT JOIN grid USING (t) LEFT JOIN totals USING (permno, t)
        WINDOW w AS (PARTITION BY permno ORDER BY t)
    """


def lagged_sum_sql(max_lag: int, min_lag: int) -> str:
    """Build the sum of log returns at lags ``max_lag`` through ``min_lag`` over window ``w``; null if any is null."""
    return " + ".join(
        f"lag(log_return, {offset}) OVER w"
        for offset in range(max_lag, min_lag - 1, -1)
    )


def performance_summary_sql(
    returns_sql: str,
    group_by: str = "strategy",
    per_year: int = 12,
    column: str = "portfolio_simple_return",
) -> str:
    """Build a query for each series' return and risk metrics from simple returns keyed by ``period_end``."""
    return f"""
        WITH grown AS (
            SELECT {group_by}, period_end, {column} AS r, CASE WHEN r > -1 THEN ln(1 + r) END AS logged,
                   product(1 + r) OVER (PARTITION BY {group_by} ORDER BY period_end) AS wealth
            FROM ({returns_sql})
        ),
        peaks AS (SELECT *, max(wealth) OVER (PARTITION BY {group_by} ORDER BY period_end) AS peak FROM grown)
        SELECT {group_by}, count(*) AS periods, avg(logged) AS mean_log_return, exp(avg(logged)) - 1 AS mean_simple_return,
               stddev_samp(logged) AS log_return_stddev,
               CASE WHEN product(1 + r) >= 0 THEN pow(product(1 + r), {per_year} / count(*)) - 1 END
               AS annualized_return,
               stddev_samp(r) * sqrt({per_year}) AS annualized_volatility,
               CASE WHEN annualized_volatility = 0 THEN 0 * annualized_return
                    ELSE annualized_return / annualized_volatility END AS sharpe_ratio,
               min(wealth / nullif(peak, 0) - 1) AS max_drawdown
        FROM peaks GROUP BY {group_by}
    """


def correlation_sql(left: str, right: str, over: str = "") -> str:
    """Build a Pearson correlation expression that is null if either input is constant."""
    return f"""
        CASE WHEN min({left}) {over} < max({left}) {over} AND min({right}) {over} < max({right}) {over}
             THEN corr({left}, {right}) {over} END
    """


RISK_METRIC_COLUMNS_SQL = (
    "periods, annualized_return, annualized_volatility, sharpe_ratio, max_drawdown"
)

DAILY_PANEL = f"""
    SELECT DISTINCT permno, trade_date, total_log_return AS log_return, abs(price) AS price,
           min(trade_date) OVER (PARTITION BY permno) AS first_listed
    FROM ({TOTAL_RETURNS}) WHERE trade_date > DATE '1970-01-01'
"""

MONTHLY_PANEL = f"SELECT permno, period_end, log_return, price, first_listed FROM ({panel_sql()}) WHERE permno IS NOT NULL"

TREND_SIGNALS = f"""
    SELECT permno, period_end, {lagged_sum_sql(2, 0)} AS trailing_3, {lagged_sum_sql(5, 0)} AS trailing_6,
           {lagged_sum_sql(11, 0)} AS trailing_12,
           CASE WHEN lag(log_return) OVER w IS NOT NULL THEN {lagged_sum_sql(12, 2)} END AS trend_lagged,
           CASE WHEN log_return IS NOT NULL THEN {lagged_sum_sql(11, 1)} END AS trend_unlagged
    FROM ({MONTHLY_PANEL}) WINDOW w AS (PARTITION BY permno ORDER BY period_end)
"""

ELIGIBLE_UNIVERSE = f"""
    WITH tested AS (
        SELECT period_end, ({lagged_sum_sql(12, 1)}) IS NOT NULL AS has_signal,
               first_listed <= period_end - INTERVAL 60 MONTH AS is_old, price >= 5 AS is_priced
        FROM ({MONTHLY_PANEL}) WINDOW w AS (PARTITION BY permno ORDER BY period_end)
    ),
    months AS (
        SELECT last_day(unnest(generate_series(date_trunc('month', min(period_end)),
                                               max(period_end), INTERVAL 1 MONTH)))
               AS period_end
        FROM tested
    )
    SELECT period_end, count(*) FILTER (has_signal) AS with_signal,
           count(*) FILTER (has_signal AND is_old) AS old_enough,
           count(*) FILTER (has_signal AND is_priced) AS priced,
           count(*) FILTER (has_signal AND is_old AND is_priced) AS eligible, eligible > 0 AS is_formation_date
    FROM months LEFT JOIN tested USING (period_end) GROUP BY period_end
"""

_SECURITY_RETURNS = f"""
    SELECT permno, period_end, exp(log_return) - 1 AS own FROM ({MONTHLY_PANEL}) WHERE log_return IS NOT NULL
"""

SECURITY_RISK = f"""
    WITH paired AS (
        SELECT permno, count(*) AS pairs, {correlation_sql("own", "simple_return")} AS correlation,
               CASE WHEN var_samp(simple_return) = 0 THEN 0
                    ELSE covar_samp(own, simple_return) / var_samp(simple_return) END AS beta
        FROM ({_SECURITY_RETURNS}) JOIN ({MONTHLY_BENCHMARK_RETURNS}) USING (period_end)
        WHERE benchmark_name = 'MARKET_VW' GROUP BY permno
    )
    SELECT permno, {RISK_METRIC_COLUMNS_SQL}, coalesce(pairs, 0) AS paired_periods, beta, correlation
    FROM ({performance_summary_sql(_SECURITY_RETURNS, "permno", column="own")}) LEFT JOIN paired USING (permno)
"""

"""DuckDB SQL equivalents of the ``benchmarks`` plans."""


def index_benchmark_sql(name: str, return_column: str) -> str:
    """Build a query that selects one return column of the market index as a benchmark."""
    return f"""
        SELECT '{name}' AS benchmark_name, trade_date, {return_column} AS simple_return,
               CASE WHEN {return_column} > -1 THEN ln(1 + {return_column}) END AS log_return
        FROM market_index WHERE trade_date >= DATE '1950-01-01' AND trade_date < DATE '2026-01-01'
    """


def monthly_benchmark_sql(daily_query: str) -> str:
    """Build a query that aggregates daily benchmark returns to monthly returns."""
    return f"""
        WITH days AS (
            SELECT *, date_trunc('month', trade_date) AS month FROM ({daily_query}) WHERE trade_date > DATE '2000-01-01'
        ),
        grid AS (
            SELECT benchmark_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
            FROM days GROUP BY benchmark_name
        )
        SELECT benchmark_name, last_day(month) AS period_end, coalesce(sum(days.log_return), 0) AS log_return,
               exp(coalesce(sum(days.log_return), 0)) - 1 AS simple_return
        FROM grid LEFT JOIN days USING (benchmark_name, month) GROUP BY ALL
    """


INDEX_BENCHMARK = index_benchmark_sql("MARKET_VW", "vwretd")

FUND_BENCHMARK = """
    WITH days AS (
        SELECT bar_time::DATE AS trade_date, first(adj_close ORDER BY bar_time, loaded_at) AS price
        FROM price_bars WHERE ticker = 'MKTFUND' GROUP BY 1
    ),
    filled AS (SELECT trade_date, last_value(price IGNORE NULLS) OVER (ORDER BY trade_date) AS price FROM days)
    SELECT 'MKTFUND' AS benchmark_name, trade_date,
           price / nullif(lag(price) OVER (ORDER BY trade_date), 0) - 1 AS simple_return,
           CASE WHEN simple_return > -1 THEN ln(1 + simple_return) END AS log_return
    FROM filled
"""

MONTHLY_BENCHMARK_RETURNS = monthly_benchmark_sql(
    f"({INDEX_BENCHMARK}) UNION ALL ({FUND_BENCHMARK})"
)

"""Security database operators: daily returns by permanent ID, with names, delistings and financial ratios.

The source tables contain duplicates. After deduplication, a security has at most one row per calendar day, so
per-security work is bounded regardless of input skew.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.functions.returns import (
    log_return_or_sentinel,
    simple_to_log,
    total_return,
)
from rankfolio.operators.census import take_census
from rankfolio.operators.tasks import (
    repartition_by_key,
    repartition_if_large,
    pre_aggregate_duplicates,
)

HISTORY_START = date(1950, 1, 1)
MAIN_EXCHANGES = (1, 2, 3)

# Maps each financial ratio's output column to its source column.
RATIO_COLUMNS = {
    "pe_ratio": "pe_exi",
    "book_to_market_ratio": "bm",
    "roe": "roe",
    "capital_ratio": "capital_ratio",
    "price_to_sales_ratio": "ps",
}


def filter_main_exchanges(daily: DataFrame, start: date = HISTORY_START) -> DataFrame:
    """Filter to main-exchange rows on or after ``start``. Both predicates are pushed down to the scan."""
    return daily.filter(
        (F.col("trade_date") >= start) & F.col("hexcd").isin(*MAIN_EXCHANGES)
    )


def deduplicate_days(daily: DataFrame) -> DataFrame:
    """Return one row per security and day, with ``simple_return``, the signed ``price`` and ``exchange_code``.

    The output is partitioned by security, so the downstream join with the name history can reuse the partitioning.
    """
    census = take_census(daily, "permno", "trade_date")
    by_security = repartition_by_key(census.thin(daily), census.row_count, "permno")
    column_mapping = {"ret": "simple_return", "prc": "price", "hexcd": "exchange_code"}
    agg_exprs = [F.max(source).alias(name) for source, name in column_mapping.items()]
    return by_security.groupBy("permno", "trade_date").agg(*agg_exprs)


def with_security_names(daily: DataFrame, names: DataFrame) -> DataFrame:
    """Add the ``ticker``, ``company_name`` and ``named_since`` in effect on each trade date.

    A row that matches no validity interval gets nulls. A row that matches several appears once per interval.
    """
    intervals = names.dropDuplicates(["permno", "namedt"]).withColumnsRenamed(
        {"permno": "named_permno", "comnam": "company_name", "namedt": "named_since"}
    )
    join_condition = F.expr(
        "permno = named_permno AND named_since <= trade_date AND trade_date <= nameenddt"
    )
    return daily.join(intervals, join_condition, "left").drop(
        "named_permno", "nameenddt"
    )


def extract_daily(
    daily: DataFrame, names: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Extract daily returns and prices for the main exchanges, with point-in-time tickers and company names."""
    with_names = with_security_names(
        deduplicate_days(filter_main_exchanges(daily, start)), names
    )
    columns = (
        "permno",
        "ticker",
        "company_name",
        "trade_date",
        "simple_return",
        "price",
        "exchange_code",
    )
    return with_names.select(
        *columns, log_return_or_sentinel(F.col("simple_return")).alias("log_return")
    )


def extract_delistings(delistings: DataFrame, start: date = HISTORY_START) -> DataFrame:
    """Return one record per security and ``delisting_date`` on or after ``start``, with values unchanged."""
    deduplicated = delistings.filter(F.col("dlstdt") >= start).dropDuplicates(
        ["permno", "dlstdt"]
    )
    return deduplicated.withColumnRenamed("dlstdt", "delisting_date")


def deduplicate_ratios(ratios: DataFrame) -> DataFrame:
    """Return one row of financial ratios per security and ``public_date``, renamed per ``RATIO_COLUMNS``.

    Large inputs are repartitioned by security, so a downstream join on that key can reuse the partitioning.
    """
    key_cols = ["permno", "public_date"]
    row_count = ratios.count()
    pre_aggregated = pre_aggregate_duplicates(
        ratios, row_count, key_cols, lambda df, columns: df.dropDuplicates(columns)
    )
    by_security = repartition_if_large(pre_aggregated, row_count, "permno")
    ratio_cols = [F.col(source).alias(name) for name, source in RATIO_COLUMNS.items()]
    return by_security.dropDuplicates(key_cols).select(*key_cols, *ratio_cols)


def extract_ratios(
    ratios: DataFrame, loaded_securities: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Extract the ratios published on or after ``start`` for the securities in ``loaded_securities``."""
    recent_ratios = deduplicate_ratios(ratios.filter(F.col("public_date") >= start))
    return recent_ratios.join(
        loaded_securities.select("permno").distinct(), "permno", "left_semi"
    )


def with_total_returns(daily: DataFrame, delistings: DataFrame) -> DataFrame:
    """Join same-day records from ``extract_delistings`` and add ``total_return`` and ``total_log_return``.

    Delistings with no daily row on their date are dropped. A total loss has a return of -1 and a null log return.
    """
    # The security is the only equi-join key, which avoids reshuffling daily rows already partitioned by security.
    join_condition = F.expr(
        "permno = delisted_permno AND date_diff(trade_date, delisting_date) = 0"
    )
    joined = daily.join(
        delistings.withColumnRenamed("permno", "delisted_permno"),
        join_condition,
        "left",
    )
    return_expr = total_return(F.col("simple_return"), F.col("dlret"))
    returns = joined.select(
        *daily.columns,
        "dlret",
        "dlretx",
        "dlstcd",
        "dlprc",
        return_expr.alias("total_return")
    )
    return returns.withColumn("total_log_return", simple_to_log(F.col("total_return")))


def with_latest_ratios(df: DataFrame, ratios: DataFrame) -> DataFrame:
    """Add the latest ratios from ``deduplicate_ratios`` published on or before each row's ``period_end``.

    This as-of join unions both inputs, sorts them by date within each security and forward-fills the latest record,
    which avoids joining each row to all earlier records. The record is filled as a single struct, so its null fields
    are not replaced with older values.
    """
    ratio_cols = [
        name for name in ratios.columns if name not in ("permno", "public_date")
    ]
    records = ratios.select(
        "permno",
        F.col("public_date").alias("period_end"),
        F.struct(*ratio_cols).alias("_record"),
    )
    combined = df.unionByName(records, allowMissingColumns=True)
    is_left_row = F.col("_record").isNull()
    as_of_window = (
        Window.partitionBy("permno")
        .orderBy("period_end", is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = combined.withColumn(
        "_latest", F.last("_record", ignorenulls=True).over(as_of_window)
    )
    return forward_filled.filter(is_left_row).select(*df.columns, "_latest.*")

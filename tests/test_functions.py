"""Known-answer tests for column functions and settings."""

from datetime import date, datetime
from math import log

import pytest
from pyspark.sql import functions as F

from rankfolio.functions import returns, statistics, text
from rankfolio.functions.periods import FREQUENCIES, fits_timestamp, from_epoch_seconds
from rankfolio.settings import (
    LONG_SHORT_MIXES,
    LOSERS_FIRST,
    WINNERS_FIRST,
    Band,
    SecurityBacktestConfig,
    TrendSignal,
)
from tests.support import assert_rows, create_df, collect_rows


def test_total_return_compounds_only_valid_returns(spark):
    cases = [
        (0.1, -0.5, -0.45, log(0.55)),
        (0.1, None, 0.1, log(1.1)),
        (0.1, -55.0, 0.1, log(1.1)),
        (None, -0.3, -0.3, log(0.7)),
        (-1.0, -0.3, -0.3, log(0.7)),
        (0.1, -1.0, -1.0, None),
        (-1.0, None, None, None),
        (None, None, None, None),
    ]
    df = create_df(spark, [case[:2] for case in cases], "ret double, dlret double")
    total = returns.total_return(F.col("ret"), F.col("dlret"))
    assert_rows(df.select("*", total, returns.simple_to_log(total)), cases)


def test_sentinel_distinguishes_undefined_log_return_from_null(spark):
    cases = [(None, None), (-1.0, -99.999999), (-66.0, -99.999999), (0.0, 0.0)]
    df = create_df(spark, [case[:1] for case in cases], "ret double")
    assert_rows(df.select("ret", returns.log_return_or_sentinel(F.col("ret"))), cases)


def test_clip_returns_null_for_null_and_non_finite_values(spark):
    values = [-2.0, 0.3, 2.0, None, float("inf"), float("nan")]
    clipped = create_df(spark, [(value,) for value in values], "x double").select(
        returns.clip(F.col("x"), 0.8)
    )
    assert collect_rows(clipped) == [(-0.8,), (0.3,), (0.8,), (None,), (None,), (None,)]


@pytest.mark.parametrize(
    ("name", "ends"),
    [
        ("daily", ["1969-12-29", "2020-02-09", "2020-07-01"]),
        ("weekly", ["1970-01-04", "2020-02-09", "2020-07-05"]),
        ("monthly", ["1969-12-31", "2020-02-29", "2020-07-31"]),
        ("quarterly", ["1969-12-31", "2020-03-31", "2020-09-30"]),
        ("half_yearly", ["1969-12-31", "2020-06-30", "2020-12-31"]),
        ("yearly", ["1969-12-31", "2020-12-31", "2020-12-31"]),
    ],
)
def test_periods_end_on_their_last_calendar_day(spark, name, ends):
    frequency = FREQUENCIES[name]
    days = [date(1969, 12, 29), date(2020, 2, 9), date(2020, 7, 1)]
    period = frequency.period_of("day")
    result = create_df(spark, [(day,) for day in days], "day date").select(
        period, frequency.end_of(period)
    )
    periods = [frequency.period_on((day - date(1970, 1, 1)).days) for day in days]
    assert collect_rows(result) == list(zip(periods, map(date.fromisoformat, ends)))


def test_spark_and_python_period_indexes_match_beyond_python_date_range(spark):
    days = [
        -100_000_000,
        -719_529,
        -719_163,
        -1,
        0,
        2_932_896,
        2_932_897,
        19_676_925,
        100_000_000,
    ]
    dates = create_df(spark, [(day,) for day in days], "day int").select(
        F.date_from_unix_date("day").alias("day")
    )
    periods = dates.select(
        *[frequency.period_of("day") for frequency in FREQUENCIES.values()]
    )
    assert collect_rows(periods) == [
        tuple(frequency.period_on(day) for frequency in FREQUENCIES.values())
        for day in days
    ]


def test_epoch_seconds_convert_to_utc_without_overflow(splitting_spark):
    seconds = create_df(
        splitting_spark, [(-1,), (4_102_497_000,), (2**63 - 1,)], "second bigint"
    )
    timestamps = seconds.select(
        F.when(fits_timestamp(F.col("second")), from_epoch_seconds(F.col("second")))
    )
    assert collect_rows(timestamps) == [
        (datetime(1969, 12, 31, 23, 59, 59),),
        (datetime(2100, 1, 1, 14, 30),),
        (None,),
    ]


def test_constant_series_gives_zero_stddev_null_correlation_and_zero_beta(spark):
    range_df = spark.range(1000, numPartitions=7)
    df = range_df.select(
        F.lit(0.1).alias("flat"), F.col("id").cast("double").alias("rising")
    )
    stats = df.agg(
        statistics.sample_stddev("flat"),
        statistics.correlation("flat", "rising"),
        statistics.beta("rising", "flat"),
    )
    assert collect_rows(stats) == [(0.0, None, 0.0)]


def test_parsers_accept_only_decimals_and_valid_iso_dates(spark):
    cases = [
        ("-1.5e2", -150.0, None),
        (".5", 0.5, None),
        ("2020", 2020.0, None),
        ("2020-02-29", None, date(2020, 2, 29)),
        *[
            (invalid, None, None)
            for invalid in (
                ".",
                "",
                "NaN",
                "1d",
                "0x10",
                "2021-02-29",
                "2020-2-9",
                "2020-02-29 ",
            )
        ],
    ]
    df = create_df(spark, [case[:1] for case in cases], "field string")
    assert_rows(
        df.select(
            "field",
            text.parse_decimal(F.col("field")),
            text.parse_iso_date(F.col("field")),
        ),
        cases,
    )


def test_strategy_names_are_derived_from_bands():
    assert Band(10, 0) == Band(0, 10)
    assert LOSERS_FIRST.name(Band(100, 99.5)) == "Percentile 99.5% to 100%"
    assert WINNERS_FIRST.name(Band(10, 20)) == "Top 20% / Bottom 10%"
    assert LONG_SHORT_MIXES[2].name == "L: (90, 100)% (1.0x) / S: (0, 10)% (-0.0x)"
    assert SecurityBacktestConfig(bands=[(0, 5), (5, 0), Band(1, 2)]).bands == (
        Band(0, 5),
        Band(1, 2),
    )


@pytest.mark.parametrize(
    ("kind", "arguments"),
    [
        (TrendSignal, {"skip": -1}),
        (TrendSignal, {"lookback": 3, "skip": 3}),
        (TrendSignal, {"lag": -1}),
        (Band, {"low": 0, "high": 101}),
        (SecurityBacktestConfig, {"frequency": "hourly"}),
        (SecurityBacktestConfig, {"bands": ()}),
        (SecurityBacktestConfig, {"clip_limit": 0}),
    ],
)
def test_invalid_settings_are_rejected(kind, arguments):
    with pytest.raises(ValueError):
        kind(**arguments)

"""Tests for market capitalizations and size groups, using a synthetic market small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest

from rankfolio.plans.size_studies import band_market_cap_distribution, size_trend_study
from tests.support import assert_rows, write_source_tables
from tests.test_known_answers import (
    APR,
    FEB,
    MEDIAN_SPLIT_CONFIG,
    JAN,
    LOSERS,
    MAR,
    RETURNS,
    WINNERS,
    select_winners,
)

# All prices are 10. Market caps for securities 1 to 4 are unknown, 100, 100 and 300 in January, then 500, 100, 100 and
# 900 from February. Share counts dated February 1 do not apply to January, and the missing-value sentinel is ignored.
SHARES = [
    (1, date(2020, 2, 1), 50),
    *[(2, date(1940, 1, 1), 10)] * 3,
    (3, JAN, 10),
    (3, FEB, -99),
    (4, date(2020, 1, 5), 30),
    (4, date(2020, 1, 9), None),
    (4, date(2020, 2, 1), 90),
]


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    daily_rows = [
        (permno, *observation, -10.0, 1)
        for permno, returns in RETURNS.items()
        for observation in zip((JAN, FEB, MAR, APR), returns)
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("market"),
        security_daily=daily_rows,
        security_delistings=[],
        security_shares=SHARES,
    )


def test_market_caps_are_point_in_time_and_overlapping_bands_share_market_total(
    spark, market
):
    settings = replace(
        MEDIAN_SPLIT_CONFIG, bands=[(0, 25), (0, 50), (50, 100), (75, 100)]
    )
    january_df = band_market_cap_distribution(spark, market, settings=settings).filter(
        f"period_end = '{JAN}'"
    )
    expected = [
        ("Percentile 0% to 25%", 1, 0, *[None] * 8),
        (LOSERS, 2, 1, *[100.0] * 7, 0.2),
        (WINNERS, 2, 2, 400.0, 200.0, 100.0, 150.0, 200.0, 250.0, 300.0, 0.8),
        ("Percentile 75% to 100%", 1, 1, *[300.0] * 7, 0.6),
    ]
    assert_rows(january_df.drop("period_end"), expected)


def test_size_groups_and_value_weights_use_formation_date_market_caps(
    either_spark, market
):
    study_df = size_trend_study(either_spark, market, settings=MEDIAN_SPLIT_CONFIG)
    # Of January's three known caps, only security 2 is small (tie broken by ID). Security 3 has no April return.
    expected = [
        ("large", FEB, 2, 0.2, 0.3, 120.0, 130.0),
        ("all", FEB, 2, 0.2, 0.3, 120.0, 130.0),
        ("small", MAR, 1, -0.2, -0.2, 80.0, 80.0),
        ("large", MAR, 1, -0.1, -0.1, 108.0, 117.0),
        ("all", MAR, 2, -0.15, -0.11, 102.0, 115.7),
        ("small", APR, 1, 0.0, 0.0, 80.0, 80.0),
        ("large", APR, 1, 0.1, 0.1, 118.8, 128.7),
        ("all", APR, 2, 0.05, 0.5 / 6, 107.1, 115.7 * 6.5 / 6),
    ]
    assert_rows(select_winners(study_df, *study_df.columns[1:]), expected)

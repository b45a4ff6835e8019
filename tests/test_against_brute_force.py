"""Validate results that have no SQL reference, using plain Python, NumPy or held-out months."""

import math
import os
import random
from datetime import date

import numpy as np
import pytest

from rankfolio.operators.lineage import ticker_families
from rankfolio.operators.ordering import exact_quantiles, with_group_rank
from rankfolio.operators.outliers import sigma_clip
from rankfolio.operators.regression import fit_least_squares
from rankfolio.plans import (
    estimates,
    models,
    models_sql,
    panels,
    panels_sql,
    prices_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    write_source_tables,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fit(pdf, target, features):
    """Fit OLS on a pandas DataFrame and return coefficients, t-values and R squared (all None if rank-deficient)."""
    design = np.column_stack([np.ones(len(pdf)), pdf[features]])
    y = pdf[target].to_numpy()
    if np.linalg.matrix_rank(design) < design.shape[1]:
        return [None] * design.shape[1], [None], None
    coefficients = np.linalg.lstsq(design, y)[0]
    rss = ((y - design @ coefficients) ** 2).sum()
    std_errors = np.sqrt(
        rss / (len(pdf) - design.shape[1]) * np.diag(np.linalg.inv(design.T @ design))
    )
    r_squared = 1 - rss / ((y - y.mean()) ** 2).sum()
    return coefficients.tolist(), (coefficients / std_errors).tolist(), float(r_squared)


def clip_until_stable(values):
    inliers, iterations = np.array(values), 0
    while (
        len(inliers) > 1
        and (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any()
    ):
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    mean = float(inliers.mean())
    if len(inliers) == 1:
        return len(values), 1, iterations, mean, None, None, None
    stddev = float(inliers.std(ddof=1))
    return (
        len(values),
        len(inliers),
        iterations,
        mean,
        stddev,
        mean - 3 * stddev,
        mean + 3 * stddev,
    )


def assert_within_rank_error(approx_rows, values_by_group, scale, relative_error):
    assert {row[0] for row in approx_rows} == set(values_by_group)
    for group, quantile, size, estimate in approx_rows:
        values = sorted(values_by_group[group])
        target_rank = quantile * size / scale
        rank_tolerance = relative_error * size + 1
        min_rank = max(math.floor(target_rank - rank_tolerance), 1)
        max_rank = min(math.ceil(target_rank + rank_tolerance), size)
        assert (
            size == len(values)
            and values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
        )
    assert sorted(approx_rows) == sorted(
        approx_rows, key=lambda row: (row[0], row[3], row[1])
    )


def test_group_rank_handles_skew_and_ties_across_partitions(splitting_spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 0, 0, 0, 1, None]), rng.choice([0.0, 0.0, rng.random()]), asset)
        for asset in range(600)
    ]
    df = create_df(splitting_spark, rows, "period int, signal double, asset int")
    groups = [
        sorted(row for row in rows if row[0] == period) for period in (0, 1, None)
    ]
    expected = [
        (*row, rank, len(group)) for group in groups for rank, row in enumerate(group)
    ]
    assert_rows(with_group_rank(df, ["period"], ["signal", "asset"]), expected)


def test_exact_quantiles_interpolate_like_numpy(splitting_spark):
    groups = {
        "many": [round(random.Random(seed).gauss(0, 1), 1) for seed in range(102)],
        "one": [4.0],
        "none": [],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_df(splitting_spark, rows, "name string, value double")
    expected = [
        (
            name,
            len(values) + 1,
            len(values),
            *(np.quantile(values, [0.25, 0.999]).tolist() if values else [None, None]),
        )
        for name, values in groups.items()
    ]
    assert_rows(
        exact_quantiles(df, ["name"], "value", {"low": 0.25, "high": 0.999}), expected
    )


def test_ticker_families_handle_long_chains_and_hot_keys(spark):
    chain = random.Random(5).sample(range(1, 151), 150)
    rows = [
        (permno, f"T{index + offset}")
        for index, permno in enumerate(chain)
        for offset in (0, 1)
    ]
    singletons = [(500, None), (501, ""), (502, ""), (503, "shared")]
    rows += [(permno, "SHARED") for permno in range(200, 400)] * 2 + singletons
    expected = [(permno, 1, 150, 151) for permno in chain] + [
        (permno, 200, 200, 1) for permno in range(200, 400)
    ]
    expected += [(500, 500, 1, 0), (501, 501, 1, 0), (502, 502, 1, 0), (503, 503, 1, 1)]
    assert_rows(
        ticker_families(create_df(spark, rows, "permno bigint, ticker string")),
        expected,
    )


def test_sigma_clip_iterates_until_convergence(either_spark):
    growing_outliers = [(-5.0) ** power for power in range(12)]
    groups = {
        1: [0.0, 0.1] * 15 + growing_outliers,
        2: [0.5] * 40,
        3: [7.0],
        4: [0.25] * 30 + [9.0],
    }
    rows = [
        (year, value) for year, values in groups.items() for value in [*values, None]
    ]
    clipped_df = sigma_clip(
        create_df(either_spark, rows, "year int, value double"), "year", "value"
    )
    assert_rows(
        clipped_df,
        [(year, *clip_until_stable(values)) for year, values in groups.items()],
    )


def test_extreme_return_bounds(spark, folder):
    from_clause = f"FROM ({panels_sql.MONTHLY_PANEL}) WHERE log_return NOTNULL"
    sql = f"SELECT year(period_end), list(log_return) {from_clause} GROUP BY 1"
    expected = [
        (year, *clip_until_stable(values))
        for year, values in run_sql(sql, folder).fetchall()
    ]
    assert_rows(panels.extreme_return_bounds(spark, folder), expected)


def test_least_squares_returns_nulls_for_degenerate_fits(spark):
    points = [(0.1, 0.7), (0.2, 0.3), (0.4, 0.9), (0.7, 0.2), (0.9, 0.6)]
    rows = [("perfect", a, b, 1 + 2 * a - 3 * b) for a, b in points] + [
        ("perfect", None, 1.0, 1.0)
    ]
    rows += [("flat target", a, b, 0.3) for a, b in points]
    rows += [("flat feature", a, 0.1, b) for a, b in points] + [
        ("collinear", a, 0.3 * a + 0.1, b) for a, b in points
    ]
    df = create_df(spark, rows, "name string, a double, b double, y double")
    fits_df = fit_least_squares(df, ["name"], "y", ["a", "b"])
    assert_rows(
        fits_df.select(
            "name",
            "observations",
            "intercept",
            "a_slope",
            "b_slope",
            "b_t",
            "r_squared",
        ),
        [
            ("perfect", 5, 1.0, 2.0, -3.0, None, 1.0),
            ("flat target", 5, 0.3, 0.0, 0.0, None, None),
            ("flat feature", 5, *[None] * 5),
            ("collinear", 5, *[None] * 5),
        ],
    )


def test_cross_sectional_regression(spark, folder):
    expected = []
    for month, pdf in (
        run_sql(models_sql.CROSS_SECTION_ROWS, folder)
        .df()
        .dropna()
        .groupby("period_end")
    ):
        if len(pdf) >= 5:
            coefficients, _, r_squared = fit(
                pdf, "realized_return", ["trend", "bm", "roe"]
            )
            expected.append((month.date(), len(pdf), *coefficients, r_squared))
    assert expected
    assert_rows(
        models.cross_sectional_regression(spark, folder), expected, tolerance=1e-8
    )


def test_macro_regression(spark, folder):
    expected = []
    for key, pdf in (
        run_sql(models_sql.MACRO_REGRESSION_ROWS, folder)
        .df()
        .groupby(["strategy", "series_id"])
    ):
        if len(pdf) >= 12:
            coefficients, t_values, r_squared = fit(
                pdf, "strategy_return", ["market", "macro"]
            )
            expected.append((*key, len(pdf), *coefficients, t_values[-1], r_squared))
    assert expected
    assert_rows(models.macro_regression(spark, folder), expected, tolerance=1e-8)


def test_band_breakpoints_are_within_rank_error(spark, folder):
    trends = run_sql(
        f"SELECT period_end, list(trend) FROM ({models_sql.QUALIFIER_OUTCOMES}) GROUP BY 1",
        folder,
    )
    approx_rows = collect_rows(estimates.approx_band_breakpoints(spark, folder))
    assert_within_rank_error(approx_rows, dict(trends.fetchall()), 100, 0.001)


def test_return_quantiles_are_within_rank_error(spark, folder):
    sql = f"SELECT year(bar_time), list(log_return) FROM ({prices_sql.BAR_RETURNS}) WHERE log_return NOTNULL GROUP BY 1"
    approx_rows = collect_rows(estimates.approx_return_quantiles(spark, folder))
    assert_within_rank_error(
        approx_rows, dict(run_sql(sql, folder).fetchall()), 1000, 0.0002
    )


def test_coverage_counts_are_within_five_percent(spark, folder):
    sql = """
        SELECT coalesce(year, 'all'), coalesce(exchange, 'all'), count(*), count(DISTINCT permno)
        FROM (SELECT permno, year(trade_date)::TEXT AS year, coalesce(hexcd::TEXT, 'unknown') AS exchange
              FROM security_daily)
        GROUP BY CUBE (year, exchange)
    """
    approx_rows = sorted(collect_rows(estimates.approx_coverage_counts(spark, folder)))
    exact_rows = sorted(run_sql(sql, folder).fetchall())
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert [row[3] for row in approx_rows] == pytest.approx(
        [row[3] for row in exact_rows], rel=0.05
    )


def test_forecast_scores_all_eligible_securities_after_cutoff(spark, folder):
    forecasts_df = models.return_forecast(spark, folder)
    sql = f"SELECT * EXCLUDE (trend) FROM ({models_sql.QUALIFIER_OUTCOMES}) WHERE year(period_end) > 2022"
    assert_matches_sql(forecasts_df.drop("forecast"), sql, folder)
    values = [row.forecast for row in forecasts_df.collect()]
    assert all(map(math.isfinite, values)) and len(set(values)) > 1


def test_forecast_has_no_lookahead_bias(spark, odd_dir, odd_tables, tmp_path):
    dated_tables = ("security_daily", "security_delistings", "firm_ratios")
    tables_as_of_june = {
        name: {row for row in odd_tables[name] if row[1] <= date(2023, 6, 30)}
        for name in dated_tables
    }
    point_in_time_df = models.return_forecast(
        spark, write_source_tables(tmp_path, **tables_as_of_june)
    ).drop("realized_return")
    full_history_df = (
        models.return_forecast(spark, odd_dir)
        .where("period_end <= '2023-06-30'")
        .drop("realized_return")
    )
    assert_rows(full_history_df, collect_rows(point_in_time_df))


def test_forecast_falls_back_to_trend_prior_without_training_data(spark, odd_dir):
    forecasts_df = models.return_forecast(spark, odd_dir, cutoff=date(1960, 1, 31))
    prior_expr = "exp(0.01 * greatest(least(trend / 1.5, 1), -1)) - 1"
    sql = f"SELECT permno, period_end, {prior_expr} AS forecast FROM ({models_sql.QUALIFIER_OUTCOMES})"
    assert_matches_sql(forecasts_df.drop("realized_return"), sql, odd_dir)


def test_forecast_holdout_rank_correlation_is_comparable_to_trend(spark):
    def mean_rank_correlation(pdf, column):
        ranks = (
            pdf.dropna()
            .set_index("period_end")
            .groupby("period_end")[[column, "realized_return"]]
            .rank()
        )
        return (
            ranks.groupby("period_end")
            .corr()[column]
            .xs("realized_return", level=1)
            .mean()
        )

    largest_data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    holdout_pdf = (
        run_sql(models_sql.QUALIFIER_OUTCOMES, largest_data_dir)
        .df()
        .query("period_end > '2023'")
    )
    trend_corr = mean_rank_correlation(holdout_pdf, "trend")
    forecast_corr = mean_rank_correlation(
        models.return_forecast(spark, largest_data_dir).toPandas(), "forecast"
    )
    assert forecast_corr >= 0.75 * trend_corr > 0

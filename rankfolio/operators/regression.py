"""Per-group ordinary least squares from a single covariance aggregation, without collecting any group's rows."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.functions.statistics import varies

# A variable is treated as collinear with others when less than this fraction of its variance is unexplained.
COLLINEARITY_TOLERANCE = 1e-12


def _matrix_cell_name(row: int, column: int) -> str:
    return f"_cell_{min(row, column)}_{max(row, column)}"


def _matrix_cell(row: int, column: int) -> Column:
    return F.col(_matrix_cell_name(row, column))


def _sweep(matrices: DataFrame, pivot: int, size: int) -> DataFrame:
    """Apply the sweep operator (Goodnight, 1979) to each row's symmetric matrix, regressing on variable ``pivot``."""
    has_residual_variance = (
        _matrix_cell(pivot, pivot)
        > F.col(f"_variance_{pivot}") * COLLINEARITY_TOLERANCE
    )
    inverse = F.when(
        has_residual_variance, F.try_divide(F.lit(1.0), _matrix_cell(pivot, pivot))
    )
    swept = {"_is_unique": F.col("_is_unique") & has_residual_variance}
    for row, column in combinations_with_replacement(range(size), 2):
        if row == column == pivot:
            swept[_matrix_cell_name(row, column)] = -inverse
        elif pivot in (row, column):
            swept[_matrix_cell_name(row, column)] = _matrix_cell(row, column) * inverse
        else:
            swept[_matrix_cell_name(row, column)] = (
                _matrix_cell(row, column)
                - _matrix_cell(row, pivot) * _matrix_cell(pivot, column) * inverse
            )
    return matrices.withColumns(swept)


def fit_least_squares(
    df: DataFrame, by: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Regress ``target`` on ``features`` and an intercept per group, dropping rows with a null in any variable.

    Returns ``observations``, ``intercept``, ``<feature>_slope``, ``<feature>_t`` and ``r_squared``. All but the
    first are null if the fit is not unique. The t-values are null for a perfect fit, and ``r_squared`` is null for a
    constant target.
    """
    variables = [*features, target]
    size, target_index = len(variables), len(features)
    pairs = combinations_with_replacement(enumerate(variables), 2)
    grouped = df.dropna(subset=variables).groupBy(*by)
    matrices = grouped.agg(
        F.count("*").alias("observations"),
        reduce(and_, map(varies, features)).alias("_is_unique"),
        varies(target).alias("_target_varies"),
        *[F.avg(name).alias(f"_mean_{index}") for index, name in enumerate(variables)],
        *[
            F.covar_pop(name, name).alias(f"_variance_{index}")
            for index, name in enumerate(variables)
        ],
        *[
            F.covar_pop(left, right).alias(_matrix_cell_name(row, column))
            for (row, left), (column, right) in pairs
        ],
    )
    for pivot in range(target_index):
        matrices = _sweep(matrices, pivot, size)

    unexplained_fraction = F.when(
        F.col("_target_varies"),
        F.try_divide(
            _matrix_cell(target_index, target_index), f"_variance_{target_index}"
        ),
    )
    error_variance = F.try_divide(
        _matrix_cell(target_index, target_index), F.col("observations") - size
    )
    explained_mean = sum(
        _matrix_cell(index, target_index) * F.col(f"_mean_{index}")
        for index in range(target_index)
    )
    estimates = {"intercept": F.col(f"_mean_{target_index}") - explained_mean}
    for index, feature in enumerate(features):
        t_value = F.try_divide(
            _matrix_cell(index, target_index),
            F.sqrt(error_variance * -_matrix_cell(index, index)),
        )
        estimates[f"{feature}_slope"] = _matrix_cell(index, target_index)
        estimates[f"{feature}_t"] = F.when(
            unexplained_fraction > COLLINEARITY_TOLERANCE, t_value
        )
    estimates["r_squared"] = 1 - unexplained_fraction
    output_columns = [
        F.when(F.col("_is_unique"), estimate).alias(name)
        for name, estimate in estimates.items()
    ]
    return matrices.select(*by, "observations", *output_columns)

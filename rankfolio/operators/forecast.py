"""A linear forecast of next month's return from past returns and financial ratios.

The model is a ridge regression with month fixed effects, so it learns cross-sectional differences between securities
rather than market-wide moves. Spark aggregates the training data into a single feature covariance matrix, and only
the resulting linear system is solved on the driver.

The model is fitted on log returns because mean simple returns would favour volatile securities with rare jumps. Price
level is excluded as a feature: prices are not split-adjusted, and their relation to returns is not stable over time.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.functions.returns import clip, log_to_simple, simple_to_log


class Feature(NamedTuple):
    """A model feature: a SQL expression centred near 0, its clipping limit and its prior weight."""

    expression: str
    limit: float
    prior_weight: float = 0.0

    def value(self) -> Column:
        """Return the feature clipped and scaled to [-1, 1], with nulls imputed as 0 (the typical value)."""
        return F.zeroifnull(clip(F.expr(self.expression), self.limit) / self.limit)


FEATURES = {
    "trend": Feature("trend", 1.5, prior_weight=0.01),
    "latest_return": Feature("log_return", 0.5),
    "volatility": Feature("volatility - 0.1", 0.25),
    "value": Feature("ln(book_to_market_ratio / 0.6)", 2.5),
    "profitability": Feature("roe - 0.08", 0.5),
    "earnings_yield": Feature("try_divide(1, pe_ratio) - 0.05", 0.3),
}
INTERCEPT = "intercept"
MODEL_SCHEMA = "term string, weight double"

# Training returns are clipped to this limit so that outliers such as short squeezes do not dominate the fit.
TARGET_LIMIT = 0.4
# Strength of shrinkage towards the prior weights, equivalent to about 3,000 rows of a typical feature.
RIDGE_PENALTY = 250.0
# Weights are rounded so that forecasts do not depend on floating-point summation order.
WEIGHT_DECIMALS = 9


def fit_forecast(training_df: DataFrame, target_col: str) -> DataFrame:
    """Fit the model on rows with a non-null simple return in ``target_col``, and return its terms and weights."""
    names = [*FEATURES, "target"]
    exprs = [feature.value() for feature in FEATURES.values()] + [
        clip(simple_to_log(F.col(target_col)), TARGET_LIMIT)
    ]
    labelled = training_df.filter(F.isnotnull(target_col))
    samples = labelled.select(
        "period", *[expr.alias(name) for name, expr in zip(names, exprs)]
    )
    pairs = {
        f"{left}_by_{right}": (left, right)
        for left, right in combinations_with_replacement(names, 2)
    }
    monthly_stats = samples.groupBy("period").agg(
        F.count("*").alias("size"),
        *[F.sum(name).alias(name) for name in names],
        *[
            (F.covar_pop(*pair) * F.count("*")).alias(name)
            for name, pair in pairs.items()
        ],
    )
    totals = monthly_stats.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in ("size", *names, *pairs)]
    ).first()

    scatter = np.zeros((len(names), len(names)))
    scatter[np.triu_indices(len(names))] = [totals[name] for name in pairs]
    scatter += np.triu(scatter, 1).T
    means = np.array([totals[name] for name in names]) / max(totals["size"], 1)
    priors = np.array([feature.prior_weight for feature in FEATURES.values()])
    regularized_scatter = scatter[:-1, :-1] + RIDGE_PENALTY * np.eye(len(FEATURES))
    weights = np.linalg.solve(
        regularized_scatter, scatter[:-1, -1] + RIDGE_PENALTY * priors
    )
    intercept = means[-1] - means[:-1] @ weights
    model = {
        "term": [INTERCEPT, *FEATURES],
        "weight": np.round([intercept, *weights], WEIGHT_DECIMALS),
    }
    return training_df.sparkSession.createDataFrame(pa.table(model), MODEL_SCHEMA)


def forecast(model: DataFrame) -> Column:
    """Build the forecast column expression from a fitted model with one row per term."""
    weights = dict(model.select("term", "weight").collect())
    terms = [feature.value() * weights[name] for name, feature in FEATURES.items()]
    return log_to_simple(weights[INTERCEPT] + sum(terms))

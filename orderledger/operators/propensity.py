"""Logistic regression model of a customer's propensity to buy again within 30 days.

Spark builds each customer's history at several past cutoff dates and aggregates the binned features into counts per
cell of a fixed grid. Fitting needs only this grid, whose size is independent of the number of customers. Because the
counts are integers, a rerun produces a bit-identical model.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderledger.functions.dates import date_literal
from orderledger.functions.money import sum_money
from orderledger.operators.customers import purchases

HORIZON_DAYS = 30

# Each feature as (expression, bin width, maximum). Features are non-negative, so the grid has under 250,000 cells.
_FEATURES = {
    "root_recency": ("sqrt(recency_days)", 0.5, 20),
    "log_orders": ("ln(n_orders)", 0.2, 4),
    "root_span": ("sqrt(span_days)", 1.0, 20),
    "log_order_value": ("log1p(greatest(double(spend) / n_orders, 0))", 1.0, 12),
}
_RIDGE_PENALTY = 10.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class PropensityModel:
    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the repurchase probability, computed from the columns of ``build_customer_histories``."""
        terms = (
            f"{weight!r}D * least({_FEATURES[name][0]}, {_FEATURES[name][2]})"
            for name, weight in self.weights.items()
        )
        return F.expr(f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(terms)})))")

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> PropensityModel:
        return cls(**json.loads(text))


# The default without training data, and the prior that fitting shrinks towards: recent, frequent buyers score higher.
PRIOR_MODEL = PropensityModel(
    -1.0,
    {"root_recency": -0.1, "log_orders": 0.5, "root_span": 0.0, "log_order_value": 0.0},
)


def build_customer_histories(
    orders: DataFrame, cutoff: date, periods_back: range = range(1)
) -> DataFrame:
    """Build customer features and the ``bought_again`` label as of ``periods_back`` horizons before ``cutoff``."""
    cutoffs = F.array(
        *[
            F.date_sub(date_literal(cutoff), HORIZON_DAYS * offset)
            for offset in periods_back
        ]
    )
    purchases_by_cutoff = (
        purchases(orders)
        .withColumn("cutoff", F.explode(cutoffs))
        .withColumn("age", F.datediff("cutoff", "order_date"))
    )
    return (
        purchases_by_cutoff.where(f"age >= -{HORIZON_DAYS}")
        .groupBy("customer_key", "cutoff")
        .agg(
            F.expr("min(IF(age >= 0, age, NULL)) AS recency_days"),
            F.expr("max(age) - min(IF(age >= 0, age, NULL)) AS span_days"),
            F.expr("count_if(age >= 0) AS n_orders"),
            sum_money(F.expr("IF(age >= 0, amount_inc_vat, NULL)")).alias("spend"),
            F.expr("bool_or(age < 0) AS bought_again"),
        )
        .where("n_orders > 0")
    )


def fit(orders: DataFrame, cutoff: date, periods: int) -> PropensityModel:
    """Fit the model on the last ``periods`` horizons ending on or before ``cutoff``, ignoring later orders."""
    if periods < 1:
        raise ValueError("at least one training period is needed")
    binned_features = [
        F.expr(
            f"rint(least({expr}, {max_value}) / {bin_width}) * {bin_width} AS {name}"
        )
        for name, (expr, bin_width, max_value) in _FEATURES.items()
    ]
    training = build_customer_histories(orders, cutoff, range(1, periods + 1))
    cells = (
        training.groupBy(*binned_features)
        .agg(F.count("*"), F.count_if("bought_again"))
        .toArrow()
    )
    counts = np.column_stack(
        [
            column.to_numpy()
            for column in cells.sort_by([(name, "ascending") for name in _FEATURES])
        ]
    )
    design_matrix = np.column_stack([np.ones(len(counts)), counts[:, :-2]])
    trials, successes = counts[:, -2], counts[:, -1]

    prior = np.array([PRIOR_MODEL.intercept, *PRIOR_MODEL.weights.values()])
    penalty = np.diag([0.1, *[_RIDGE_PENALTY] * len(_FEATURES)])
    coefficients = np.zeros_like(prior)
    for _ in range(_NEWTON_STEPS):
        probability = 0.5 * (1 + np.tanh(design_matrix @ coefficients / 2))
        gradient = design_matrix.T @ (successes - trials * probability) - penalty @ (
            coefficients - prior
        )
        neg_hessian = (
            design_matrix.T * (trials * probability * (1 - probability))
        ) @ design_matrix + penalty
        coefficients += np.linalg.solve(neg_hessian, gradient)
    intercept, *weights = coefficients.round(8).tolist()
    return PropensityModel(intercept, dict(zip(_FEATURES, weights)))


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of ``score`` and of the frequency-only and recency-only baselines.

    Customers are first counted per distinct value of each ranking, with scores rounded to five decimal places.
    """
    rankings = """stack(3, 'score', round(score, 5), 'n_orders', double(n_orders), 'low_recency', double(-recency_days))
                  AS (ranking, level)"""
    level_counts = (
        scored.selectExpr("bought_again", rankings)
        .groupBy("ranking", "level")
        .agg(
            F.expr("count_if(bought_again) AS buyers"),
            F.expr("count_if(NOT bought_again) AS others"),
        )
    )
    cumulative_negatives = F.sum("others").over(
        Window.partitionBy("ranking").orderBy("level")
    )
    return (
        level_counts.withColumn("outranked", cumulative_negatives - F.col("others") / 2)
        .groupBy("ranking")
        .agg(
            F.expr(
                "try_divide(sum(buyers * outranked), double(sum(buyers)) * sum(others)) AS auc"
            ),
            F.sum("buyers").alias("bought_again"),
            F.sum("others").alias("did_not"),
        )
    )

"""Binary logistic regression for a small number of features, using Newton's method.

A single aggregation computes the loss, gradient and Hessian. A fit takes three to six such passes,
whereas MLlib's quasi-Newton solver needs two or three times as many for the same accuracy. The first
pass also checkpoints the training examples.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import quote_identifier, sql_array, sql_number
from prevalens.functions.labels import threshold_label
from prevalens.models.linear import LinearModel
from prevalens.models.solver_input import prepare_binary_examples

# Stop after a step whose predicted relative loss reduction is below this; the remaining error is about its square.
_CONVERGENCE_TOLERANCE = 1e-7


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str | None = None,
    penalty: float = 0.0,
    max_iterations: int = 100,
) -> LinearModel:
    """Minimise the total weighted log loss plus ``penalty * sum(w * w) / 2``. The intercept is not regularised.

    Scores are log odds. If only one class is present, they are infinite in favour of that class.
    Constant features get a weight of 0.
    """
    has_variance = F.expr(
        sql_array(
            f"min({name}) < max({name})" for name in map(quote_identifier, features)
        )
    )
    examples = prepare_binary_examples(
        df,
        features,
        label,
        weight,
        varies=has_variance,
        at_zero=_derivative_aggregate(features, "0D", "0.5D"),
    )
    min_label = examples.metrics["lowest"]
    max_label = examples.metrics["highest"]
    if min_label == max_label:
        log_odds = (
            0.0 if min_label is None else math.copysign(math.inf, min_label - 0.5)
        )
        return LinearModel(log_odds, dict.fromkeys(features, 0.0), is_unique=False)

    active_features = [
        name
        for name, is_active in zip(features, examples.metrics["varies"])
        if is_active
    ]
    ridge = np.diag([0.0] + [penalty] * len(active_features))
    loss, gradient, hessian = map(np.array, examples.metrics["at_zero"])
    active_mask = np.array([True, *examples.metrics["varies"]], bool)
    initial_stats = loss, gradient[active_mask], hessian[active_mask][:, active_mask]
    solution = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_loss = math.inf
    for iteration in range(max_iterations):
        candidate = solution + step
        loss, gradient, hessian = (
            _compute_loss_and_derivatives(examples.table, active_features, candidate)
            if iteration
            else initial_stats
        )
        loss = loss + candidate @ ridge @ candidate / 2
        gradient = gradient + ridge @ candidate
        if loss > best_loss:
            step /= 2
            continue
        solution = candidate
        best_loss = loss
        step = -np.linalg.lstsq(hessian + ridge, gradient)[0]
        # The loss tends to zero on linearly separable data, so apply a floor in the convergence check.
        if -(gradient @ step) <= _CONVERGENCE_TOLERANCE * max(
            loss, 1e-3 * examples.metrics["total"]
        ):
            break
    intercept, *weights = (solution + step).tolist()
    return LinearModel(
        intercept, dict.fromkeys(features, 0.0) | dict(zip(active_features, weights))
    )


def _compute_loss_and_derivatives(
    examples_df: DataFrame, features: Sequence[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted log loss, gradient and Hessian at ``coefficients`` (intercept first)."""
    terms = ["1D", *map(quote_identifier, features)]
    # Pass the coefficients as a generated row rather than literals, so every pass reuses the same compiled code.
    struct_fields = ", ".join(
        f"{sql_number(value)} AS _w{i}" for i, value in enumerate(coefficients)
    )
    scored_df = (
        examples_df.selectExpr("*", f"inline(array(struct({struct_fields})))")
        .selectExpr(
            "*",
            f"{' + '.join(f'_w{i} * {term}' for i, term in enumerate(terms))} AS _odds",
        )
        .selectExpr("*", "1 / (1 + exp(-_odds)) AS _chance")
    )
    [[(loss, gradient, hessian)]] = scored_df.select(
        _derivative_aggregate(features, "_odds", "_chance")
    ).collect()
    return loss, np.array(gradient), np.array(hessian)


def _derivative_aggregate(
    features: Sequence[str], log_odds: str, probability: str
) -> Column:
    """Build the aggregate expression for :func:`_compute_loss_and_derivatives`.

    ``log_odds`` and ``probability`` are per-row SQL expressions for the positive class.
    """
    terms = ["1D", *map(quote_identifier, features)]
    loss = f"sum(weight * (greatest({log_odds}, 0) + log1p(exp(-abs({log_odds}))) - label * {log_odds}))"
    gradient = sql_array(
        f"sum(weight * ({probability} - label) * {term})" for term in terms
    )
    weighted_variance = f"weight * {probability} * (1 - {probability})"
    hessian = sql_array(
        sql_array(f"sum({weighted_variance} * {term} * {other})" for other in terms)
        for term in terms
    )
    return F.expr(f"struct({loss}, {gradient}, {hessian})")


def predict_logistic(
    df: DataFrame, model: LinearModel, threshold: float = 0.5
) -> DataFrame:
    """Add the positive-class ``probability`` and a ``prediction`` that is 1 when it exceeds ``threshold``."""
    scored_df = df.withColumn("probability", 1 / (1 + F.exp(-model.score())))
    return scored_df.withColumn("prediction", threshold_label("probability", threshold))

"""Ridge logistic regression on a few features, solved to a given gradient tolerance.

MLlib's solver stops on the change in loss, which cannot guarantee a gradient near the limits of
double precision. Newton's method converges in a few passes, each a single aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

MAX_PASSES = 100


def fit_logistic(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float,
    tolerance: float,
) -> list[float] | None:
    """Return the intercept and one weight per feature, or None if either 0/1 class is absent.

    Minimises the mean logistic loss plus ``penalty`` times the sum of the squared weights, until
    no component of the gradient exceeds ``tolerance``. The intercept is not penalised.
    """
    positive_rate = df.agg(avg(label_col)).first()[0]
    if positive_rate in (None, 0, 1):
        return None
    ridge = np.array([0.0, *[2 * penalty] * len(feature_cols)])
    weights = np.array(
        [math.log(positive_rate / (1 - positive_rate)), *[0.0] * len(feature_cols)]
    )
    step, best_loss = np.zeros_like(weights), math.inf
    for _ in range(MAX_PASSES):
        candidate = weights - step
        loss, gradient, hessian = _loss_and_derivatives(
            df, ["1D", *feature_cols], label_col, candidate
        )
        loss += ridge @ candidate**2 / 2
        gradient += ridge * candidate
        if np.abs(gradient).max() <= tolerance:
            return candidate.tolist()
        if loss > best_loss + 1e-12:
            step /= 2
        else:
            weights, best_loss = candidate, loss
            step = np.linalg.solve(hessian + np.diag(ridge), gradient)
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_PASSES} passes"
    )


def _loss_and_derivatives(
    df: DataFrame, inputs: Sequence[str], label_col: str, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    margin_sql = " + ".join(
        f"{weight!r}D * {x}" for weight, x in zip(weights.tolist(), inputs)
    )
    scored_df = df.selectExpr(
        "*", f"{margin_sql} AS _margin", "1 / (1 + exp(-_margin)) AS _p"
    )
    upper_indices = np.triu_indices(len(inputs))
    loss, *derivatives = scored_df.selectExpr(
        f"avg(greatest(_margin, 0D) + log1p(exp(-abs(_margin))) - {label_col} * _margin)",
        *(f"avg((_p - {label_col}) * {x})" for x in inputs),
        *(
            f"avg(_p * (1 - _p) * {inputs[i]} * {inputs[j]})"
            for i, j in zip(*upper_indices)
        ),
    ).first()
    hessian = np.zeros((len(inputs), len(inputs)))
    hessian[upper_indices] = hessian.T[upper_indices] = derivatives[len(inputs) :]
    return loss, np.array(derivatives[: len(inputs)]), hessian

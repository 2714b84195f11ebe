"""Fit the blend weights that minimise log loss.

The loss is convex in the weights. Each Newton step is one aggregation that returns a few dozen sums, and
the solver stops when the optimality gap, bounded using convexity, is within tolerance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from visitcast.core.storage import materialize
from visitcast.functions import models, sql
from visitcast.model.members import EPSILON
from visitcast.operators.scoring import proba_column

# Line search step sizes along the Newton direction, all evaluated in one pass. Staying below a full step
# keeps every weight positive, where the loss is smooth.
STEP_SIZES = (0.9999, 0.9, 0.5, 0.1, 0.01)
MAX_STEPS = 50

# If the solver stalls before converging, its result is still accepted within this multiple of the tolerance.
STALL_ALLOWANCE = 10


@dataclass(frozen=True)
class BlendFit:
    """Fitted weights, the loss of their blend and the loss of each member alone."""

    n_rows: int
    weights: dict[str, float]
    loss: float
    member_losses: dict[str, float]


@dataclass(frozen=True)
class _LossEvaluation:
    weights: np.ndarray
    n_rows: int
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    @property
    def possible_gain(self) -> float:
        """An upper bound on the optimality gap, from the tangent plane (the Frank-Wolfe gap)."""
        return self.gradient @ self.weights - self.gradient.min()


def fit_weights(
    df: DataFrame, members: Sequence[str], tolerance: float = 1e-6
) -> BlendFit | None:
    """Fit non-negative weights that sum to 1, from ``converted`` and the members' probability columns.

    Iterates until the loss is provably within ``tolerance`` of the minimum, and raises
    ``ArithmeticError`` if it fails to converge. Returns None if ``df`` is empty.
    """
    proba_cols = [proba_column(member) for member in members]
    df = materialize(df.select("converted", *proba_cols), "member-probabilities")
    initial_points = _evaluate_candidates(
        df, proba_cols, [np.full(len(members), 1 / len(members)), *np.eye(len(members))]
    )
    if not initial_points:
        return None
    best, *single_member_points = initial_points
    for _ in range(MAX_STEPS):
        if best.possible_gain <= tolerance:
            break
        direction = _solve_newton_subproblem(best) - best.weights
        trials = _evaluate_candidates(
            df,
            proba_cols,
            [best.weights + step_size * direction for step_size in STEP_SIZES],
        )
        best_trial = min(trials, key=lambda point: point.loss)
        if best_trial.loss >= best.loss:
            break
        best = best_trial
    lower_bound = max(
        0.0,
        *(point.loss - point.possible_gain for point in (best, *single_member_points)),
    )
    best = min([best, *single_member_points], key=lambda point: point.loss)
    if best.loss - lower_bound > STALL_ALLOWANCE * tolerance:
        raise ArithmeticError(
            f"the weights did not converge: their loss may be {best.loss - lower_bound:.2g} above the least"
        )
    return BlendFit(
        n_rows=best.n_rows,
        weights=dict(zip(members, best.weights.tolist())),
        loss=best.loss,
        member_losses={
            member: point.loss for member, point in zip(members, single_member_points)
        },
    )


def _evaluate_candidates(
    df: DataFrame, proba_cols: Sequence[str], candidates: Sequence[np.ndarray]
) -> list[_LossEvaluation]:
    """Compute the loss, gradient and Hessian at each candidate in one pass over the data."""
    blend_exprs = ", ".join(
        " + ".join(
            f"{sql.double(weight)} * {name}"
            for weight, name in zip(weights, proba_cols)
        )
        for weights in candidates
    )
    # Each member's probability of the true label, relative to the blend's.
    ratios = [
        f"(IF(converted = 1, {name}, 1 - {name}) / likelihood)" for name in proba_cols
    ]
    clamped_blend = models.clamp("blend", EPSILON, 1 - EPSILON)
    aggregates = (
        df.selectExpr("*", f"posexplode(array({blend_exprs})) AS (candidate, blend)")
        .selectExpr(
            "*",
            f"IF(converted = 1, {clamped_blend}, 1 - {clamped_blend}) AS likelihood",
        )
        .groupBy("candidate")
        .agg(
            *sql.columns(
                "count(*) AS n_rows",
                "-avg(ln(likelihood)) AS loss",
                f"array({', '.join(f'-avg({ratio})' for ratio in ratios)}) AS gradient",
                f"array({', '.join(f'avg({ratio_i} * {ratio_j})' for ratio_i in ratios for ratio_j in ratios)}) AS hessian",
            )
        )
    )
    hessian_shape = (len(proba_cols), len(proba_cols))
    return [
        _LossEvaluation(
            candidates[row.candidate],
            row.n_rows,
            row.loss,
            np.array(row.gradient),
            np.reshape(row.hessian, hessian_shape),
        )
        for row in sorted(aggregates.collect())
    ]


def _solve_newton_subproblem(point: _LossEvaluation) -> np.ndarray:
    """Find the feasible weights that minimise the local quadratic model by trying every subset of members."""
    n_members = len(point.weights)
    linear_term = point.gradient - point.hessian @ point.weights
    candidates = list(np.eye(n_members))
    for subset_size in range(2, n_members + 1):
        for subset in map(list, combinations(range(n_members), subset_size)):
            # Moving weight from the first member to the others keeps the sum at 1.
            vertex = np.eye(n_members)[subset[0]]
            basis = np.eye(n_members)[subset[1:]] - vertex
            reduced_gradient = basis @ (point.hessian @ vertex + linear_term)
            coefficients = np.linalg.lstsq(
                basis @ point.hessian @ basis.T, -reduced_gradient, rcond=None
            )[0]
            candidates.append(vertex + coefficients @ basis)
    feasible = (weights for weights in candidates if weights.min() >= 0)
    return min(
        feasible,
        key=lambda weights: weights @ point.hessian @ weights / 2
        + linear_term @ weights,
    )

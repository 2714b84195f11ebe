"""Decision trees and calibration curves as Spark expressions, so that scoring stays in the JVM."""

from collections.abc import Sequence

from visitcast.functions import sql
from visitcast.model.members import CalibrationCurve, Leaf, Tree

# Evaluates to zero. The higher-order function disables whole-stage codegen, so Spark splits the projection into
# small methods. Fused into a single method, an ensemble is too large for the JIT and runs ten times slower.
_NO_CODEGEN_ZERO = "aggregate(array(0D), 0D, (so_far, term) -> so_far + term)"


def tree_value(tree: Tree, feature_columns: Sequence[str]) -> str:
    """Evaluate a decision tree on ``feature_columns`` and return the leaf value."""
    if isinstance(tree, Leaf):
        return sql.double(tree.value)
    left_expr = tree_value(tree.below, feature_columns)
    right_expr = tree_value(tree.other, feature_columns)
    return f"IF({feature_columns[tree.feature]} < {sql.double(tree.threshold)}, {left_expr}, {right_expr})"


def ensemble_probability(trees: Sequence[Tree], feature_columns: Sequence[str]) -> str:
    """Apply the logistic function to the sum of the trees' log odds."""
    return f"1D / (1D + exp({_NO_CODEGEN_ZERO} - {sql.total([tree_value(tree, feature_columns) for tree in trees])}))"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a non-null value to [low, high]."""
    return f"least(greatest({value}, {sql.double(low)}), {sql.double(high)})"


def floor_index(sorted_array: str, value: str, max_size: int) -> str:
    """Binary search an ascending array for the index of the last element <= ``value``, or -1 if there is none."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(max_size.bit_length())))
    advance = f"(found, step) -> IF(get({sorted_array}, found + step) <= {value}, found + step, found)"
    return f"aggregate(array({steps}), -1, {advance})"


def interpolate(curve: CalibrationCurve, score: str) -> str:
    """Evaluate the calibration curve at a score in [0, 1]. It is linear between knots and constant outside them."""
    xs, ys = zip(*curve)
    # Pad both ends with a flat segment so that every score falls between two knots.
    x = sql.double_array_literal([min(xs[0], 0) - 1, *xs, max(xs[-1], 1) + 1])
    y = sql.double_array_literal([ys[0], *ys, ys[-1]])
    interpolated = (
        f"{y}[i] + ({score} - {x}[i]) / ({x}[i + 1] - {x}[i]) * ({y}[i + 1] - {y}[i])"
    )
    calibrated = sql.let(
        "i", floor_index(x, score, len(xs) + 1), f"least({interpolated}, {y}[i + 1])"
    )
    return f"IF({score} IS NULL, NULL, {calibrated})"

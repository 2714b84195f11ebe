"""Exact Shapley values for each member's log odds, relative to a baseline row with all features missing.

A coalition takes some feature values from the input row and the rest from the baseline. It reaches a leaf only if
it includes every feature for which only the row satisfies the leaf's path conditions, and excludes every feature
for which only the baseline does. This game has closed-form Shapley values, and a tree's values are the sum over its
leaves, so the computation is linear in model size and needs no shuffle.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from visitcast.functions import sql
from visitcast.model.members import Leaf, Tree
from visitcast.model.release import Release
from visitcast.operators.encoding import encode
from visitcast.operators.vectorized import broadcast_model


def compute_attributions(
    features_df: DataFrame, release: Release, *passthrough_cols: str
) -> DataFrame:
    """Compute feature attributions for each row and tree-based member.

    The result has ``passthrough_cols``, member_name, base_log_odds, log_odds and contributions.
    ``contributions`` are in feature order and sum to log_odds minus base_log_odds.
    """
    encoder = release.encoder
    spark = features_df.sparkSession
    baseline = [encoder.when_missing(feature) for feature in encoder.features]
    members = [member for member in release.members if member.trees]
    attributions_df = encode(features_df, encoder).withColumns(
        {
            f"_{member.name}": _shapley_values(
                spark, member.trees, baseline, encoder.outputs
            )
            for member in members
        }
    )
    unpivot_expr = sql.unpivot(
        {member.name: f"_{member.name}" for member in members}, "member_name", "parts"
    )
    return attributions_df.selectExpr(*passthrough_cols, unpivot_expr).select(
        *passthrough_cols, "member_name", "parts.*"
    )


def _iter_leaf_intervals(
    tree: Tree, bounds: dict[int, tuple[float, float]]
) -> Iterator[tuple[float, dict]]:
    """Yield each leaf's value and the closed interval that each feature on its path must fall within."""
    if isinstance(tree, Leaf):
        yield tree.value, bounds
        return
    low, high = bounds.get(tree.feature, (-math.inf, math.inf))
    yield from _iter_leaf_intervals(
        tree.below,
        bounds
        | {tree.feature: (low, min(high, math.nextafter(tree.threshold, -math.inf)))},
    )
    yield from _iter_leaf_intervals(
        tree.other, bounds | {tree.feature: (max(low, tree.threshold), high)}
    )


def _leaf_shapley_terms(
    value: float, bounds: dict[int, tuple[float, float]], baseline: Sequence[float]
) -> tuple:
    """Return a leaf's value, the intervals the baseline violates and satisfies, and gains and losses indexed by b.

    If a features must come from the row and b must come from the baseline, each of the former gains
    value * (a-1)! b! / (a+b)! and each of the latter loses value * a! (b-1)! / (a+b)!.
    """
    intervals = [(feature, low, high) for feature, (low, high) in bounds.items()]
    satisfied = [
        (feature, low, high)
        for feature, low, high in intervals
        if low <= baseline[feature] <= high
    ]
    violated = [interval for interval in intervals if interval not in satisfied]
    terms = np.array(
        [value / math.comb(len(violated) + b, b) for b in range(len(satisfied) + 1)]
    )
    return (
        value,
        violated,
        satisfied,
        terms / max(1, len(violated)),
        terms / np.maximum(1, np.arange(len(terms))),
    )


def _shapley_values(
    spark: SparkSession,
    trees: Sequence[Tree],
    baseline: Sequence[float],
    input_cols: Sequence[str],
) -> Column:
    leaf_terms = [
        _leaf_shapley_terms(value, bounds, baseline)
        for tree in trees
        for value, bounds in _iter_leaf_intervals(tree, {})
    ]
    base_log_odds = math.fsum(
        value for value, violated, *_ in leaf_terms if not violated
    )
    load_leaf_terms = broadcast_model(spark, leaf_terms)

    @arrow_udf("base_log_odds double, log_odds double, contributions array<double>")
    def shapley_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        leaves = load_leaf_terms()
        for batch in batches:
            values = np.array([column.to_numpy() for column in batch.flatten()])
            log_odds = np.zeros(len(batch))
            shap_values = np.zeros(values.shape)
            for value, violated, satisfied, gains, losses in leaves:
                row_idx = np.arange(len(batch))
                for feature, low, high in violated:
                    row_idx = row_idx[
                        (values[feature, row_idx] >= low)
                        & (values[feature, row_idx] <= high)
                    ]
                out_of_bounds_masks = [
                    (values[feature, row_idx] < low) | (values[feature, row_idx] > high)
                    for feature, low, high in satisfied
                ]
                n_out_of_bounds = sum(out_of_bounds_masks, np.zeros(len(row_idx), int))
                log_odds[row_idx[n_out_of_bounds == 0]] += value
                for feature, _, _ in violated:
                    shap_values[feature, row_idx] += gains[n_out_of_bounds]
                for (feature, _, _), mask in zip(satisfied, out_of_bounds_masks):
                    shap_values[feature, row_idx[mask]] -= losses[n_out_of_bounds[mask]]
            contributions = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(shap_values), shap_values.T.ravel()
            )
            field_arrays = np.full(len(batch), base_log_odds), log_odds, contributions
            yield pa.StructArray.from_arrays(
                field_arrays, ["base_log_odds", "log_odds", "contributions"]
            )

    return shapley_udf(struct(*input_cols))

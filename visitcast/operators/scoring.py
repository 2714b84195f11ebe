"""Compute ensemble member scores, the blended probability and the predicted class from encoded features.

All transformations are row-wise, require no shuffle and support streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from visitcast.functions import models, sql
from visitcast.model.members import (
    CLAMPED_MEMBERS,
    EPSILON,
    CalibrationCurve,
    EnsembleMember,
    depth,
    clip_curve,
    node_count,
)
from visitcast.model.release import Release
from visitcast.operators import vectorized
from visitcast.operators.encoding import encode

# Members above these limits take too long to plan as SQL expressions and are evaluated on Arrow batches instead.
MAX_EXPRESSION_NODES = 4000
MAX_EXPRESSION_DEPTH = 24

# Score summary statistics shared by all reports.
SCORE_PROFILE_AGGREGATES = (
    "min(proba) AS proba_min",
    "avg(proba) AS proba_mean",
    "max(proba) AS proba_max",
)

# Round blended scores to nine decimals for ranking, so floating-point noise does not break ties.
RANKING_SCORE = "round(proba, 9)"


def raw_column(member_name: str) -> str:
    """Return the column name for a member's uncalibrated score."""
    return f"_raw_{member_name}"


def proba_column(member_name: str) -> str:
    """Return the column name for a member's calibrated probability."""
    return f"_proba_{member_name}"


def with_raw_scores(encoded: DataFrame, release: Release) -> DataFrame:
    """Add every active member's ``raw_column`` to encoded rows."""
    input_cols = release.encoder.outputs

    def score_member(member: EnsembleMember) -> Column:
        if member.pickled:
            return vectorized.pickled_probability(
                encoded.sparkSession, member.pickled, input_cols
            )
        if member.folds:
            folds = [(fold.trees, fold.curve) for fold in member.folds]
            return vectorized.ensemble_probability(
                encoded.sparkSession, folds, input_cols
            )
        exceeds_node_limit = sum(map(node_count, member.trees)) > MAX_EXPRESSION_NODES
        if exceeds_node_limit or max(map(depth, member.trees)) > MAX_EXPRESSION_DEPTH:
            return vectorized.ensemble_probability(
                encoded.sparkSession, [(member.trees, ())], input_cols
            )
        return expr(models.ensemble_probability(member.trees, input_cols))

    return encoded.withColumns(
        {raw_column(member.name): score_member(member) for member in release.members}
    )


def raw_scores_by_member(df: DataFrame, release: Release, *keep_cols: str) -> DataFrame:
    """Return one row per input row and member, with ``keep_cols``, ``member_name`` and ``raw_score``."""
    unpivot_expr = sql.unpivot(
        {name: raw_column(name) for name in release.member_names},
        "member_name",
        "raw_score",
    )
    return with_raw_scores(encode(df, release.encoder), release).selectExpr(
        *keep_cols, unpivot_expr
    )


def calibrated(
    raw_score: str, member_name: str, curve: CalibrationCurve, clamp: bool = True
) -> str:
    """Build SQL that calibrates a member's non-null raw score. If ``clamp`` is false, only the curve is applied."""
    bounds = (
        (EPSILON, 1 - EPSILON) if clamp and member_name in CLAMPED_MEMBERS else None
    )
    if curve:
        return models.interpolate(
            clip_curve(curve, *bounds) if bounds else curve, raw_score
        )
    return models.clamp(raw_score, *bounds) if bounds else raw_score


def with_calibrated_scores(
    scores: DataFrame, curves: Mapping[str, CalibrationCurve], clamp: bool = True
) -> DataFrame:
    """Add ``calibrated`` to long-format scores with ``member_name`` and ``raw_score`` columns."""
    when_clauses = " ".join(
        f"WHEN {sql.string(name)} THEN {calibrated('raw_score', name, curves.get(name, ()), clamp)}"
        for name in sorted({*curves, *CLAMPED_MEMBERS})
    )
    return scores.selectExpr(
        "*", f"CASE member_name {when_clauses} ELSE raw_score END AS calibrated"
    )


def blend_expr(weights: Mapping[str, float]) -> str:
    """Build SQL for the weighted sum of the members' probabilities."""
    weighted_sum = " + ".join(
        f"{sql.double(weight)} * {proba_column(name)}"
        for name, weight in weights.items()
    )
    # With non-negative weights, cap the result: rounding error can push a weighted mean just above 1.
    return (
        f"least({weighted_sum}, 1D)"
        if min(weights.values()) >= 0
        else f"({weighted_sum})"
    )


def with_blend(raw_scores: DataFrame, release: Release) -> DataFrame:
    """Add every member's ``proba_column`` and the blended ``proba`` to rows with raw scores."""
    proba_exprs = {}
    for member in release.members:
        raw_col = raw_column(member.name)
        proba_expr = (
            calibrated(raw_col, member.name, member.curve) if member.trees else raw_col
        )
        proba_exprs[proba_column(member.name)] = proba_expr
    member_scores = raw_scores.withColumns(sql.to_named_columns(proba_exprs))
    return member_scores.withColumns(
        sql.to_named_columns({"proba": blend_expr(release.weights)})
    )


def score_encoded(
    encoded: DataFrame, release: Release, mode_expr: str = "NULL"
) -> DataFrame:
    """Add the per-member score columns, ``proba``, ``threshold_used`` and ``y_hat`` to encoded rows.

    ``mode_expr`` is a SQL expression for each row's threshold mode; by default the best-F1 threshold applies.
    """
    threshold = release.thresholds.for_mode(mode_expr)
    return with_blend(with_raw_scores(encoded, release), release).withColumns(
        sql.to_named_columns(
            {"threshold_used": threshold, "y_hat": sql.flag(f"proba >= {threshold}")}
        )
    )


def score(df: DataFrame, release: Release, mode_expr: str = "NULL") -> DataFrame:
    """Add ``proba``, ``threshold_used`` and ``y_hat`` to a DataFrame with any subset of the feature columns."""
    member_cols = [
        name_fn(name)
        for name in release.member_names
        for name_fn in (raw_column, proba_column)
    ]
    scored = score_encoded(encode(df, release.encoder), release, mode_expr)
    return scored.drop(*release.encoder.outputs, *member_cols)


def predict_sessions(features: DataFrame, release: Release) -> DataFrame:
    """Return ``session_id``, ``proba`` and ``y_hat`` for every row of a feature table."""
    return score(features, release).select("session_id", "proba", "y_hat")

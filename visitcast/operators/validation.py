"""Clean the stored ensemble member scores of labelled visits and blend them per release."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from visitcast.core.frames import labels, union_all
from visitcast.functions import sql
from visitcast.model.members import CalibrationCurve
from visitcast.model.release import Release
from visitcast.operators import scoring
from visitcast.operators.evaluation import CONFUSION, F1, F1_MACRO
from visitcast.schemas import MEMBERS

# Spark orders NaN above every number, so the upper bound on the score also rejects NaN.
VALID_SCORE = "raw_score >= 0 AND raw_score <= 1"
VALID_LABEL = "converted IN (0, 1)"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows that have both a valid probability and a valid label."""
    return scores.filter(f"{VALID_SCORE} AND {VALID_LABEL}")


def pivot_by_session(scores: DataFrame) -> DataFrame:
    """Pivot to one row per non-null session ID, with its max valid label and each member's max valid score."""
    max_score_exprs = (
        f"max(IF(member_name = '{name}' AND {VALID_SCORE}, raw_score, NULL)) AS {scoring.raw_column(name)}"
        for name in MEMBERS
    )
    return (
        scores.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            *sql.columns(
                f"max(IF({VALID_LABEL}, converted, NULL)) AS converted",
                *max_score_exprs,
            )
        )
    )


def has_scores_expr(member_names: Sequence[str]) -> str:
    """Return a SQL predicate checking that a ``pivot_by_session`` row has a score from each given member."""
    return " AND ".join(
        f"{scoring.raw_column(name)} IS NOT NULL" for name in member_names
    )


def calibrated_sessions(
    scores: DataFrame, curves: Mapping[str, CalibrationCurve]
) -> DataFrame:
    """Return the sessions that have a valid row from every member, with each member's calibrated probability."""
    proba_exprs = {
        scoring.proba_column(name): scoring.calibrated(
            scoring.raw_column(name), name, curves.get(name, ())
        )
        for name in MEMBERS
    }
    return (
        pivot_by_session(filter_valid_scores(scores))
        .filter(has_scores_expr(MEMBERS))
        .withColumns(sql.to_named_columns(proba_exprs))
    )


def blend_by_release(sessions: DataFrame, releases: Sequence[Release]) -> DataFrame:
    """Return the blended ``proba`` of each ``pivot_by_session`` row, once per release whose members all scored it."""
    stack_args = []
    for index, release in enumerate(releases):
        sessions = scoring.with_blend(sessions, release).withColumnRenamed(
            "proba", f"proba_{index}"
        )
        proba_expr = f"IF({has_scores_expr(release.member_names)}, proba_{index}, NULL)"
        stack_args.append(
            f"{sql.string(release.version)}, {len(release.members)}, {proba_expr}"
        )
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (model_version, n_members, proba)"
    return sessions.selectExpr("session_id", "converted", stack_expr).filter(
        "proba IS NOT NULL"
    )


def labelled_blends(scores: DataFrame, releases: Sequence[Release]) -> DataFrame:
    """Apply ``blend_by_release`` to the sessions that have a label."""
    return blend_by_release(
        pivot_by_session(scores).filter("converted IS NOT NULL"), releases
    )


def flag_counts(
    blends: DataFrame, releases: Sequence[Release], modes: Sequence[str]
) -> DataFrame:
    """Return the threshold and the number of flagged sessions for each release and threshold mode."""
    agg_exprs = ("count(proba) AS n_sessions", "count_if(flagged) AS n_flagged")
    return _aggregate_by_mode(blends, releases, modes, agg_exprs)


def confusion_by_mode(
    blends: DataFrame, releases: Sequence[Release], modes: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix, F1 and macro F1 at the stored threshold for each release and mode."""
    return _aggregate_by_mode(blends, releases, modes, CONFUSION).selectExpr(
        "*", f"{F1} AS f1", f"{F1_MACRO} AS f1_macro"
    )


def _aggregate_by_mode(
    blends: DataFrame,
    releases: Sequence[Release],
    modes: Sequence[str],
    agg_exprs: Sequence[str],
) -> DataFrame:
    versions = labels(
        blends.sparkSession, "model_version", [release.version for release in releases]
    )
    threshold_cases = " ".join(
        f"WHEN {sql.string(release.version)} THEN map("
        + ", ".join(
            f"{mode}, {release.thresholds.for_mode(mode)}"
            for mode in map(sql.string, modes)
        )
        + ")"
        for release in releases
    )
    return (
        union_all([blends, versions])
        .selectExpr(
            "*",
            f"explode(CASE model_version {threshold_cases} END) AS (threshold_mode, threshold_used)",
        )
        .selectExpr("*", "proba >= threshold_used AS flagged")
        .groupBy("model_version", "threshold_mode", "threshold_used")
        .agg(*sql.columns(*agg_exprs))
    )

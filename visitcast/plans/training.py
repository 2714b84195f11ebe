"""Train and recalibrate model releases, and write model cards with their evaluation metrics."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from visitcast.core.cumulative import compute_exact_quantiles
from visitcast.core.session import run_concurrently
from visitcast.core.storage import join_path, exists, materialize, write_json
from visitcast.functions import sql
from visitcast.model.release import Release, ReleaseError
from visitcast.model.settings import Thresholds
from visitcast.operators import evaluation, fitting, scoring, weights
from visitcast.operators.encoding import encode
from visitcast.operators.features import Holdout, build_model_features
from visitcast.operators.training import DEFAULT_SETTINGS, MemberSettings, train_members
from visitcast.sources import releases

logger = logging.getLogger(__name__)

# Each day's sessions are hashed by ID into this many buckets so that the validation split can start within a day.
SLOTS_PER_DAY = 64


def train_release(
    sessions: DataFrame,
    hits: DataFrame,
    release_dir: str,
    version: str,
    holdout: Holdout = Holdout(),
    settings: Mapping[str, MemberSettings] = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a release, then reload it, score the holdout set and write a model card."""
    spark = sessions.sparkSession
    features_df = build_model_features(sessions, hits)
    releases.write_release(
        spark,
        release_dir,
        fit_release(holdout.training_rows(features_df), version, settings),
    )
    release = releases.read_release(spark, release_dir)
    scored_df = score_holdout(features_df, release, holdout)
    write_model_card(
        scored_df, release, holdout, join_path(release_dir, releases.MODEL_CARD_FILE)
    )
    high_recall = sql.double(release.thresholds.high_recall)
    return scored_df.selectExpr(
        "session_id",
        "target",
        "proba",
        f"{sql.double(release.thresholds.best_f1)} AS thr_best_f1",
        f"{high_recall} AS thr_hi_recall",
        "y_hat AS y_hat_best_f1",
        f"int(proba >= {high_recall}) AS y_hat_hi_recall",
    )


def fit_release(
    features_df: DataFrame,
    version: str,
    settings: Mapping[str, MemberSettings] = DEFAULT_SETTINGS,
    validation_fraction: float = 0.25,
) -> Release:
    """Fit all components of a release on labelled features.

    Ensemble members are trained on the earlier sessions. The most recent rows, about ``validation_fraction`` of the
    total, are used to fit calibration curves, weights and thresholds, which would be too optimistic on training data.
    """
    encoder, (train_df, validation_df) = run_concurrently(
        features_df.sparkSession,
        lambda: fitting.fit_encoder(features_df),
        lambda: split_by_time(features_df, validation_fraction),
    )
    release = Release(version, encoder, train_members(train_df, encoder, settings))
    raw_scores = _materialize_raw_scores(validation_df, release)
    for fit_step in (
        _with_fitted_curves,
        _with_fitted_weights,
        _with_fitted_thresholds,
    ):
        release = fit_step(release, raw_scores)
    return release


def recalibrate_release(
    sessions: DataFrame,
    hits: DataFrame,
    release: Release,
    period: Holdout,
    release_dir: str,
    version: str,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Refit calibration curves and thresholds on a recent period, save a new release and score the holdout with both.

    The encoder, trees and weights are unchanged. Curves and thresholds are also kept if the period lacks either class.
    """
    spark = sessions.sparkSession
    if period.first_day <= holdout.last_day and holdout.first_day <= period.last_day:
        raise ValueError("the fitting period must not overlap the holdout")
    release_exists = exists(spark, join_path(release_dir, releases.TREES_FILE))
    if (
        version == release.version
        or release_exists
        and releases.read_release(spark, release_dir).version != version
    ):
        raise ReleaseError(
            "a recalibrated release needs a version and a folder of its own"
        )

    features_df = build_model_features(sessions, hits)
    new_release = replace(release, version=version)
    raw_scores = _materialize_raw_scores(period.holdout_rows(features_df), release)
    if raw_scores.select("converted").distinct().count() == 2:
        new_release = _with_fitted_curves(
            new_release, raw_scores, "round(raw_score, 9)"
        )
        new_release = _with_fitted_thresholds(
            new_release, raw_scores, scoring.RANKING_SCORE
        )
    else:
        logger.warning(
            "the period lacks a label; %s keeps the curves and thresholds of %s",
            version,
            release.version,
        )
    releases.write_release(spark, release_dir, new_release)

    saved_release = releases.read_release(spark, release_dir)
    baseline_df = scoring.score(
        holdout.holdout_rows(features_df), release
    ).withColumnRenamed("proba", "proba_before")
    return scoring.score(baseline_df, saved_release).selectExpr(
        "session_id",
        "target",
        "proba_before",
        "proba",
        f"{sql.double(saved_release.thresholds.best_f1)} AS thr_best_f1",
        f"{sql.double(saved_release.thresholds.high_recall)} AS thr_hi_recall",
    )


def score_holdout(
    features_df: DataFrame, release: Release, holdout: Holdout
) -> DataFrame:
    """Return holdout labels and predictions, materialized because evaluation makes several passes over them."""
    scored_df = scoring.score(holdout.holdout_rows(features_df), release)
    return materialize(
        scored_df.select("session_id", "target", "proba", "y_hat"), "holdout-scores"
    )


def write_model_card(
    scored_df: DataFrame, release: Release, holdout: Holdout, path: str
) -> dict:
    """Write the release metadata and holdout metrics as JSON, and return the metrics."""
    metrics = evaluation.headline_metrics(scored_df)
    period = {"first_day": str(holdout.first_day), "last_day": str(holdout.last_day)}
    card = {
        **release.describe(),
        "fallbacks": _list_defaulted_components(release),
        "holdout_period": period,
        "metrics": metrics,
    }
    for fallback in card["fallbacks"]:
        logger.warning("release %s: %s", release.version, fallback)
    write_json(scored_df.sparkSession, path, card)
    return metrics


def split_by_time(df: DataFrame, fraction: float) -> tuple[DataFrame, DataFrame]:
    """Split into earlier sessions and the most recent ``fraction``. The boundary day is split by session ID hash."""
    slot_expr = f"unix_date(date(visit_datetime)) * {SLOTS_PER_DAY} + pmod(xxhash64(session_id), {SLOTS_PER_DAY})"
    cutoff = compute_exact_quantiles(
        df.selectExpr(f"{slot_expr} AS slot"), ["slot"], [1 - fraction]
    ).get("slot")
    is_after_cutoff = (
        f"{slot_expr} > {sql.double(cutoff.values[0])}" if cutoff else "false"
    )
    return df.filter(f"NOT {is_after_cutoff}"), df.filter(is_after_cutoff)


def _list_defaulted_components(release: Release) -> list[str]:
    """List the release components that use defaults, which happens when there is too little data to fit them."""
    fallback_checks = {
        **{
            f"{member.name} is not calibrated": member.trees and not member.curve
            for member in release.members
        },
        "the members weigh equally": len(set(release.weights.values()))
        == 1
        < len(release.members),
        "the thresholds are defaults": release.thresholds == Thresholds(),
    }
    return [fallback for fallback, applies in fallback_checks.items() if applies]


def _materialize_raw_scores(features_df: DataFrame, release: Release) -> DataFrame:
    scored_df = scoring.with_raw_scores(encode(features_df, release.encoder), release)
    return materialize(
        scored_df.selectExpr(
            "target AS converted", *map(scoring.raw_column, release.member_names)
        ),
        "raw-scores",
    )


def _with_fitted_curves(
    release: Release, raw_scores: DataFrame, score: str = "raw_score"
) -> Release:
    columns = {name: scoring.raw_column(name) for name in release.member_names}
    unpivoted_df = raw_scores.selectExpr(
        "converted", sql.unpivot(columns, "member_name", "raw_score")
    )
    curves = fitting.fit_curves(
        fitting.score_histogram(
            unpivoted_df.withColumns(sql.to_named_columns({"raw_score": score}))
        )
    )
    members = (
        replace(member, curve=curves.get(member.name, ())) for member in release.members
    )
    return replace(release, members=tuple(members))


def _with_fitted_weights(release: Release, raw_scores: DataFrame) -> Release:
    fit_result = weights.fit_weights(
        scoring.with_blend(raw_scores, release), release.member_names
    )
    return (
        replace(release, stored_weights=fit_result.weights) if fit_result else release
    )


def _with_fitted_thresholds(
    release: Release, raw_scores: DataFrame, score: str = "proba"
) -> Release:
    sweep_df = evaluation.sweep(scoring.with_blend(raw_scores, release), [], score)
    best_f1, high_recall = run_concurrently(
        sweep_df.sparkSession,
        evaluation.best_f1_threshold(sweep_df, []).first,
        evaluation.high_recall_threshold(sweep_df, []).first,
    )
    return (
        replace(
            release, thresholds=Thresholds(best_f1.threshold, high_recall.threshold)
        )
        if best_f1
        else release
    )

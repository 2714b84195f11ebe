"""Evaluate ensemble members and releases on labelled scores, and select decision thresholds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from visitcast.core.frames import create_local_df
from visitcast.core.storage import (
    join_path,
    materialize,
    new_shared_path,
    escape_path_segment,
)
from visitcast.functions import calendar
from visitcast.model.settings import BEST_F1, HIGH_RECALL
from visitcast.operators import evaluation, scoring, sketches, validation
from visitcast.operators.features import Holdout
from visitcast.plans import leakage, training
from visitcast.queries.inputs import load_features_and_model
from visitcast.sources.releases import MODEL_CARD_FILE, update_thresholds
from visitcast.sources.tables import Tables

# Threshold modes as clients send them: the two supported modes, an alternative spelling and an unknown mode.
REPORTED_MODES = ("bestF1", "hi-recall", "HI_RECALL", "balanced")
TOP_PERCENTS = (1, 5, 10, 20)

_MEMBER_KEYS = ["member_name"]
_RELEASE_KEYS = ["model_version"]


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each valid raw score using its member's curve from the live release."""
    tables = Tables(spark, data_dir)
    scores_df = tables["validation_scores"].filter(validation.VALID_SCORE)
    return scoring.with_calibrated_scores(
        scores_df.select("session_id", "member_name", "raw_score"), tables.curves()
    )


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each validation session's blended probability for every release that can score it."""
    tables = Tables(spark, data_dir)
    blended_df = validation.blend_by_release(
        validation.pivot_by_session(tables["validation_scores"]), tables.releases()
    )
    return blended_df.select("model_version", "session_id", "n_members", "proba")


def classify_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation sessions predicted positive per release and threshold mode."""
    tables = Tables(spark, data_dir)
    releases = tables.releases()
    blended_df = validation.blend_by_release(
        validation.pivot_by_session(tables["validation_scores"]), releases
    )
    return validation.flag_counts(blended_df, releases, REPORTED_MODES)


def f1_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's confusion matrix, F1 and macro F1 at its two stored thresholds."""
    tables = Tables(spark, data_dir)
    releases = tables.releases()
    blended_df = validation.labelled_blends(tables["validation_scores"], releases)
    return validation.confusion_by_mode(blended_df, releases, (BEST_F1, HIGH_RECALL))


def best_f1_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and write the threshold that maximises validation F1 for each release."""
    return _choose_threshold(
        Tables(spark, data_dir), evaluation.best_f1_threshold, "best_f1", output_dir
    )


def high_recall_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select and write the highest threshold with at least 90% recall for each release."""
    return _choose_threshold(
        Tables(spark, data_dir),
        evaluation.high_recall_threshold,
        "high_recall",
        output_dir,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's precision-recall and ROC curves, with one point per distinct score."""
    return evaluation.curve_points(_member_sweep(spark, data_dir), _MEMBER_KEYS)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's exact ROC-AUC and average precision."""
    return evaluation.ranking_metrics(_member_sweep(spark, data_dir), _MEMBER_KEYS)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each member's ROC-AUC, average precision and best F1 threshold without sorting."""
    return sketches.ranking_metrics(
        _load_valid_scores(spark, data_dir), "member_name", "raw_score"
    )


def top_k_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversions among each member's top 1, 5, 10 and 20 percent of sessions by score."""
    return evaluation.top_share_metrics(
        _member_sweep(spark, data_dir), _MEMBER_KEYS, TOP_PERCENTS
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's ROC-AUC and average precision per month and device category."""
    group_keys = ["member_name", "visit_month", "device_category"]
    scores_df = _load_valid_scores(spark, data_dir).selectExpr(
        "*", f"{calendar.format_year_month('visit_date')} AS visit_month"
    )
    return evaluation.ranking_metrics(
        evaluation.sweep(scores_df, group_keys, "raw_score"), group_keys
    )


def calibration_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed conversion rates per score bin, before and after the live calibration."""
    curves = Tables(spark, data_dir).curves()
    return evaluation.reliability(
        scoring.with_calibrated_scores(_load_valid_scores(spark, data_dir), curves)
    )


def holdout_model_card(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the live release on the holdout months, write its model card and return the metrics."""
    (features_df, release), holdout = (
        load_features_and_model(spark, data_dir),
        Holdout(),
    )
    path = join_path(
        output_dir or new_shared_path(spark, "model-card"), MODEL_CARD_FILE
    )
    metrics = training.write_model_card(
        training.score_holdout(features_df, release, holdout), release, holdout, path
    )
    return create_local_df(
        spark,
        [(release.version, *metrics.values())],
        "model_version string, n_sessions bigint, n_converted bigint, roc_auc double, "
        "average_precision double, top_decile_precision double, f1_macro double",
    )


def label_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live release's holdout metrics using all hits versus only pre-conversion hits."""
    tables = Tables(spark, data_dir)
    return leakage.leakage_report(
        tables["web_sessions"], tables["web_hits"], tables.release()
    )


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.filter_valid_scores(Tables(spark, data_dir)["validation_scores"])


def _member_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.sweep(
        _load_valid_scores(spark, data_dir), _MEMBER_KEYS, "raw_score"
    )


def _choose_threshold(
    tables: Tables, select_threshold: Callable, mode: str, output_dir: str | None
) -> DataFrame:
    """Update one mode's threshold in ``<output_dir>/<version>/thresholds.json``, leaving the other unchanged."""
    spark, releases = tables.spark, tables.releases()
    output_dir = output_dir or new_shared_path(spark, "thresholds")
    blended_df = validation.labelled_blends(tables["validation_scores"], releases)
    thresholds_df = materialize(
        select_threshold(
            evaluation.sweep(blended_df, _RELEASE_KEYS, scoring.RANKING_SCORE),
            _RELEASE_KEYS,
        ),
        "chosen",
    )
    current_thresholds = {release.version: release.thresholds for release in releases}
    for row in thresholds_df.collect():
        release_dir = join_path(output_dir, escape_path_segment(row.model_version))
        update_thresholds(
            spark,
            release_dir,
            current_thresholds[row.model_version],
            **{mode: row.threshold},
        )
    return thresholds_df

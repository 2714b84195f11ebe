"""Measure target leakage: how much a release's metrics depend on hits at or after the conversion it predicts."""

from pyspark.sql import DataFrame

from visitcast.core.frames import create_local_df, union_all
from visitcast.core.joins import join_lookup
from visitcast.core.session import run_concurrently, map_concurrently
from visitcast.core.storage import materialize
from visitcast.functions import sql
from visitcast.model.release import Release
from visitcast.operators import activity, evaluation, scoring
from visitcast.operators.features import Holdout, build_model_features
from visitcast.operators.hits import with_integer_columns

_REPORT = (
    "hits_used string, n_sessions bigint, n_converted bigint, n_events bigint, n_flagged bigint, n_caught bigint, "
    "roc_auc double, average_precision double"
)
_VARIANTS = ("all", "before_conversion")
_IS_TARGET = sql.is_in("event_action", activity.TARGET_ACTIONS)


def leakage_report(
    sessions: DataFrame, hits: DataFrame, release: Release, holdout: Holdout = Holdout()
) -> DataFrame:
    """Compare the release's holdout metrics using features from ``all`` hits and from hits ``before_conversion``.

    The latter variant excludes every conversion hit, and every hit numbered at or above its session's first conversion.
    Other hits with a null ``hit_number`` are kept. Labels are always derived from all hits.
    """
    features = build_model_features(
        sessions, hits, lambda visits: _build_leakage_variants(visits, hits)
    )
    scores = scoring.score(holdout.holdout_rows(features), release)
    scores = scores.select(
        "variant", "events_in_session", "proba", "y_hat", "converted"
    ).fillna(0)

    def compute_metrics(variant: str) -> tuple:
        variant_scores = materialize(
            scores.filter(f"variant = '{variant}'").drop("variant"), "holdout-scores"
        )
        exprs_to_sum = (
            "1",
            "converted",
            "events_in_session",
            "y_hat",
            "y_hat * converted",
        )
        counts, ranking = run_concurrently(
            variant_scores.sparkSession,
            variant_scores.selectExpr(
                *(f"coalesce(sum({expr}), 0)" for expr in exprs_to_sum)
            ).first,
            lambda: evaluation.ranking_metrics(
                evaluation.sweep(variant_scores, [], scoring.RANKING_SCORE), []
            ).first(),
        )
        return variant, *counts, ranking.roc_auc, ranking.average_precision

    return create_local_df(
        hits.sparkSession,
        map_concurrently(hits.sparkSession, compute_metrics, _VARIANTS),
        _REPORT,
    )


def _build_leakage_variants(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Return one row per visit and variant in ``_VARIANTS``, with the label in ``converted``.

    Sessions that did not convert keep all their hits, so only converted sessions are re-aggregated.
    """
    labelled = visits.selectExpr("*", "target AS converted")
    converted = labelled.filter("converted = 1").drop(
        *activity.BEHAVIOUR_COLUMNS, *activity.CAR_INTEREST_COLUMNS
    )
    truncated = activity.with_activity(
        converted,
        activity.summarise_sessions(
            activity.count_session_values(_hits_before_conversion(hits))
        ),
    )
    before_conversion = labelled.filter("converted = 0").unionByName(
        materialize(truncated, "converted-visits")
    )
    return union_all(
        df.selectExpr("*", f"'{variant}' AS variant")
        for variant, df in zip(_VARIANTS, (labelled, before_conversion))
    )


def _hits_before_conversion(hits: DataFrame) -> DataFrame:
    """Return the hits of converted sessions, excluding those at or after the first conversion."""
    typed_hits = with_integer_columns(
        hits.filter("session_id IS NOT NULL"), "hit_number"
    )
    conversions = (
        typed_hits.filter(_IS_TARGET)
        .groupBy("session_id")
        .agg(*sql.columns("min(hit_number) AS cut"))
    )
    return join_lookup(
        typed_hits, materialize(conversions, "conversions"), "session_id"
    ).filter(f"({_IS_TARGET} OR hit_number >= cut) IS NOT TRUE")

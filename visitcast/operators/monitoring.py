"""Monitoring reports on the feature table and its scores: conversion rates, drift and release comparisons."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from visitcast.core.frames import top_n_per_group
from visitcast.core.storage import materialize
from visitcast.functions import calendar, sql
from visitcast.model.release import Encoder, Release
from visitcast.operators import encoding, scoring
from visitcast.operators.features import Holdout
from visitcast.schemas import CATEGORICAL_FEATURES

SEGMENT_DIMENSIONS = (
    *CATEGORICAL_FEATURES,
    "utm_medium_norm",
    "visit_hour",
    "visit_dow",
)

# Score band boundaries. Most visits score low, so the bands are narrower at the low end.
SCORE_BANDS = (0.005, 0.01, 0.02, 0.04, 0.08, 0.16, 0.32)

_VISIT_MONTH = f"{calendar.format_year_month('visit_datetime')} AS visit_month"


def conversion_by_segment(
    features: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Compute the conversion rate for each dimension value and its lift over the overall rate."""
    overall_rate = features.selectExpr("coalesce(avg(target), 0)").first()[0]
    unpivot_expr = sql.unpivot(
        {name: f"string({name})" for name in dimensions}, "dimension", "segment"
    )
    return (
        features.selectExpr("target", unpivot_expr)
        .groupBy("dimension", "segment")
        .agg(
            *sql.columns(
                "count(*) AS n_sessions",
                "sum(target) AS n_converted",
                "avg(target) AS conversion_rate",
                f"try_divide(avg(target), {sql.double(overall_rate)}) AS lift",
            )
        )
    )


def daily_top_sessions(
    features: DataFrame, release: Release, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` highest-scoring sessions per day, breaking near-ties by session id."""
    dated = features.filter("session_id IS NOT NULL AND visit_datetime IS NOT NULL")
    detail_cols = ("session_id", "proba", "traffic_group", "brand_model", "target")
    scored = scoring.score(dated, release).selectExpr(
        "date(visit_datetime) AS visit_day", *detail_cols
    )
    ranked = top_n_per_group(
        scored, ["visit_day"], f"{scoring.RANKING_SCORE} DESC, session_id", top_n
    )
    return ranked.select("visit_day", "place", *detail_cols)


def daily_scores(features: DataFrame, release: Release) -> DataFrame:
    """Aggregate expected and actual conversions, and predicted and true positives, by day and traffic group."""
    return (
        scoring.score(features, release)
        .groupBy(*sql.columns("date(visit_datetime) AS visit_day", "traffic_group"))
        .agg(
            *sql.columns(
                "count(*) AS n_sessions",
                "sum(proba) AS expected_conversions",
                "sum(target) AS n_converted",
                "sum(y_hat) AS n_flagged",
                "sum(target * y_hat) AS n_caught",
            )
        )
    )


def category_drift(features: DataFrame, encoder: Encoder) -> DataFrame:
    """Compute unseen value counts and total variation distance from the encoder, per month and categorical feature.

    The distance is sum |p - q| / 2. Since |p - q| = p + q - 2 min(p, q), it can be computed from the month's observed
    categories and the sum of the encoder's shares, without adding rows for categories absent from that month.
    """
    dated = features.filter("visit_datetime IS NOT NULL")
    with_shares, share_exprs = encoder.shares.look_up(
        dated, {name: name for name in encoder.categorical}
    )
    stack_args = ", ".join(
        f"{sql.string(name)}, {name}, {share}" for name, share in share_exprs.items()
    )
    # Group a feature's unseen values together, so the number of groups is bounded by the known categories.
    counts = (
        with_shares.selectExpr(
            _VISIT_MONTH,
            f"stack({len(share_exprs)}, {stack_args}) AS (feature, category, share)",
        )
        .filter("category IS NOT NULL")
        .groupBy(
            *sql.columns(
                "visit_month", "feature", "share", "IF(share IS NULL, NULL, category)"
            )
        )
        .agg(*sql.columns("count(*) AS n"))
    )
    monthly_totals = (
        dated.groupBy(*sql.columns(_VISIT_MONTH))
        .agg(*sql.columns(*(f"count({name}) AS {name}" for name in share_exprs)))
        .selectExpr(
            "visit_month",
            sql.unpivot({name: name for name in share_exprs}, "feature", "n_values"),
        )
    )
    share_sums = (
        encoder.shares.frame(features.sparkSession)
        .groupBy("feature")
        .agg(*sql.columns("sum(value) AS mass"))
    )
    overlap_expr = "sum(least(n / n_values, coalesce(share, 0D)))"
    return (
        counts.join(
            monthly_totals.join(share_sums, "feature", "left"),
            ["visit_month", "feature"],
        )
        .groupBy("visit_month", "feature", "n_values")
        .agg(
            *sql.columns(
                "sum(IF(share IS NULL, n, 0)) AS n_unseen",
                f"greatest((1 + coalesce(max(mass), 0)) / 2 - {overlap_expr}, 0D) AS distance",
            )
        )
    )


def numeric_drift(features: DataFrame, encoder: Encoder) -> DataFrame:
    """Compute imputed and clipped counts, and raw and encoded means, per month and numeric feature."""
    unbounded = (float("-inf"), float("inf"))
    stack_args = ", ".join(
        f"{sql.string(name)}, {expr}, {encoding.impute_and_clip_expr(expr, name, encoder)}, "
        + ", ".join(map(sql.double, encoder.bounds.get(name, unbounded)))
        for name, expr in encoding.numeric_value_exprs(
            features, encoder.numeric
        ).items()
    )
    stack_expr = f"stack({len(encoder.numeric)}, {stack_args}) AS (feature, value, encoded, low, high)"
    return (
        features.filter("visit_datetime IS NOT NULL")
        .selectExpr("*", _VISIT_MONTH)
        .selectExpr("visit_month", stack_expr)
        .groupBy("visit_month", "feature")
        .agg(
            *sql.columns(
                "count(*) AS n_rows",
                "count_if(value IS NULL) AS n_imputed",
                "count_if(value < low) AS n_below",
                "count_if(value > high) AS n_above",
                "avg(value) AS mean_raw",
                "avg(encoded) AS mean_encoded",
            )
        )
    )


def score_drift(
    features: DataFrame, release: Release, holdout: Holdout = Holdout()
) -> DataFrame:
    """Measure the monthly drift of the score distribution relative to the training period.

    ``stability_index`` is the population stability index (PSI) over ``SCORE_BANDS``. Above about 0.25, thresholds
    tuned on the training period no longer flag the intended share of visits.
    """
    band_expr = " + ".join(f"int(proba >= {sql.double(edge)})" for edge in SCORE_BANDS)
    band_counts = ", ".join(
        f"count_if(band = {i})" for i in range(len(SCORE_BANDS) + 1)
    )
    scored = holdout.label(
        scoring.score(features.filter("visit_datetime IS NOT NULL"), release)
    )
    period_stats = materialize(
        scored.selectExpr(_VISIT_MONTH, "split_name", "proba", f"{band_expr} AS band")
        .selectExpr("*", "explode(array(visit_month, split_name)) AS period")
        .groupBy("period")
        .agg(
            *sql.columns(
                "count(*) AS n_sessions",
                "avg(proba) AS mean_proba",
                f"array({band_counts}) AS counts",
            )
        ),
        "score-bands",
    )
    # Additive smoothing: add 0.5 to every band count so the logarithm is defined for empty bands.
    shares_expr = "transform(counts, n -> (n + 0.5D) / (n_sessions + size(counts) / 2))"
    baseline = period_stats.filter("period = 'train'").selectExpr(shares_expr).first()
    psi_expr = "double(NULL)"
    if baseline:
        psi_terms = f"zip_with({shares_expr}, {sql.double_array_literal(baseline[0])}, (p, q) -> (p - q) * ln(p / q))"
        psi_expr = f"aggregate({psi_terms}, 0D, (so_far, term) -> so_far + term)"
    return period_stats.filter(
        "period NOT IN ('train', 'holdout', 'unused')"
    ).selectExpr(
        "period AS visit_month",
        "n_sessions",
        "mean_proba",
        f"{psi_expr} AS stability_index",
    )


def compare_releases(
    features: DataFrame, releases: Sequence[Release], live_version: str
) -> DataFrame:
    """Summarise scores and differences from the live release, per release and traffic group.

    Every row is scored with all releases in a single pass, which avoids joining the scores.
    """
    live_index = [release.version for release in releases].index(live_version)
    scored = features
    for i, release in enumerate(releases):
        scored = scoring.score(scored, release).withColumnsRenamed(
            {"proba": f"proba_{i}", "y_hat": f"y_hat_{i}"}
        )
    stack_args = ", ".join(
        f"{sql.string(release.version)}, proba_{i}, y_hat_{i}"
        for i, release in enumerate(releases)
    )
    return (
        scored.selectExpr(
            "*",
            f"stack({len(releases)}, {stack_args}) AS (model_version, proba, y_hat)",
        )
        .groupBy("model_version", "traffic_group")
        .agg(
            *sql.columns(
                "count(*) AS n_sessions",
                "avg(proba) AS mean_proba",
                "sum(y_hat) AS n_flagged",
                f"avg(abs(proba - proba_{live_index})) AS mean_abs_change",
                f"count_if(y_hat > y_hat_{live_index}) AS n_gained",
                f"count_if(y_hat < y_hat_{live_index}) AS n_lost",
            )
        )
    )


def member_dropout_impact(features: DataFrame, release: Release) -> DataFrame:
    """Summarise scores for each subset of ensemble members, as if only it had loaded. Trees are evaluated once."""
    names = release.member_names
    subsets = [
        subset
        for size in range(1, len(names) + 1)
        for subset in combinations(names, size)
    ]

    def build_summary_expr(subset: tuple[str, ...]) -> str:
        proba_expr = scoring.blend_expr(release.only(subset).weights)
        is_flagged = f"({proba_expr} >= threshold_used)"
        return f"""named_struct(
            'members', {sql.string("+".join(subset))},
            'n_sessions', count(*),
            'mean_proba', avg({proba_expr}),
            'brier', avg(pow({proba_expr} - target, 2)),
            'n_flagged', count_if({is_flagged}),
            'n_flipped', count_if({is_flagged} != (y_hat = 1))
        )"""

    scored = scoring.score_encoded(encoding.encode(features, release.encoder), release)
    summaries = scored.selectExpr(
        f"array({', '.join(map(build_summary_expr, subsets))}) AS summaries"
    )
    return summaries.selectExpr("inline(summaries)")


def top_categories(
    shares: DataFrame,
    top_n: int = 10,
    feature: str | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the ``top_n`` (at least one) categories per feature from (feature, category, value) rows.

    Raises ``ValueError`` if the requested ``feature`` has no rows.
    """
    if feature is not None:
        shares = shares.filter(f"feature = {sql.string(feature)}")
        if shares.isEmpty():
            raise ValueError(
                f"{feature!r} is not a categorical feature with a frequency map"
            )
    ranked = top_n_per_group(
        shares, [*per, "feature"], "value DESC, category", max(top_n, 1)
    )
    return ranked.selectExpr(*per, "feature", "place", "category", "value AS share")

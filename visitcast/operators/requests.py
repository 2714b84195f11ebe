"""Validate, score and explain single-record JSON requests in batch or streaming mode."""

from pyspark.sql import DataFrame

from visitcast.core.frames import filter_without_pushdown, labels, union_all
from visitcast.core.storage import materialize
from visitcast.functions import calendar, json_text, parsing, sql
from visitcast.model.release import Encoder, Release
from visitcast.model.settings import BEST_F1
from visitcast.operators import encoding, scoring
from visitcast.operators.monitoring import top_categories

RESPONSE_COLUMNS = ("proba", "y_hat", "threshold_used", "threshold_mode")

# Probability differences below this tolerance are floating-point noise.
NEGLIGIBLE_CHANGE = 1e-12


def distinct(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``; rows with the same id are redeliveries."""
    return requests.dropDuplicates(["request_id"])


def parse(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Parse each request body, adding a string column per feature, ``threshold_mode`` and ``error``.

    A body is valid, and ``error`` is null, if it is a single strictly valid JSON object whose "features"
    is an object and whose "mode" is absent, null or a string. For duplicate keys, the last value is used.
    """
    error_expr = f"""CASE
        WHEN _body IS NULL THEN 'the body is not a JSON object'
        WHEN {json_text.is_object("_features")} IS NOT TRUE THEN 'features must be an object'
        WHEN NOT {json_text.is_string("_mode")} THEN 'mode must be a string'
    END"""
    mode_expr = f"coalesce(nullif({json_text.as_string('_mode')}, ''), nullif(url_mode, ''), '{BEST_F1}')"
    values_expr = json_text.nested_struct(
        f"IF({json_text.is_object('_features')}, _features, NULL)", encoder.features
    )
    feature_exprs = {
        **{
            name: json_text.as_number_text(json_text.field("_values", name))
            for name in encoder.numeric
        },
        **{
            name: json_text.as_string(json_text.field("_values", name))
            for name in encoder.categorical
        },
    }
    return (
        requests.selectExpr(
            "*", f"{json_text.entries(parsing.strip_bom('body_json'))} AS _body"
        )
        .selectExpr(
            "*",
            f"{json_text.last_entry('_body', 'features')}.value AS _features",
            f"{json_text.last_entry('_body', 'mode')}.value AS _mode",
        )
        .selectExpr("*", f"{values_expr} AS _values")
        .selectExpr(
            "* EXCEPT (_body, _features, _mode, _values)",
            f"{error_expr} AS error",
            f"{mode_expr} AS threshold_mode",
            *(f"{expr} AS {sql.column(name)}" for name, expr in feature_exprs.items()),
        )
    )


def get_valid_requests(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Deduplicate and parse requests, keeping only those that pass validation."""
    return filter_without_pushdown(parse(distinct(requests), encoder), "error IS NULL")


def build_responses(requests: DataFrame, release: Release) -> DataFrame:
    """Return each request with ``status`` 'ok' and its ``RESPONSE_COLUMNS``, or 'rejected' and its ``error``."""
    return scoring.score(
        parse(requests, release.encoder), release, "threshold_mode"
    ).selectExpr(
        *requests.columns,
        "IF(error IS NULL, 'ok', 'rejected') AS status",
        *(f"IF(error IS NULL, {name}, NULL) AS {name}" for name in RESPONSE_COLUMNS),
        "error",
    )


def explain(requests: DataFrame, release: Release) -> DataFrame:
    """Return each ensemble member's probability, weight and contribution to the blend for every valid request."""
    stack_args = ", ".join(
        f"{sql.string(name)}, {scoring.proba_column(name)}, {sql.double(weight)}"
        for name, weight in release.weights.items()
    )
    return (
        _score_with_details(requests, release)
        .selectExpr(
            "*",
            f"stack({len(release.members)}, {stack_args}) AS (member_name, member_proba, weight)",
        )
        .selectExpr(
            "request_id",
            "member_name",
            "member_proba",
            "weight",
            "weight * member_proba AS weighted",
            "proba AS proba_blend",
            "threshold_used",
            "y_hat",
        )
    )


def unseen_categories(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Report unseen request categories (encoded as 0), with their counts and first and last seen times."""
    lookup_keys = {name: sql.column(name) for name in encoder.categorical}
    with_shares, share_exprs = encoder.shares.look_up(
        get_valid_requests(requests, encoder), lookup_keys
    )
    unseen_exprs = {
        name: f"IF({share_exprs[name]} IS NULL, {key}, NULL)"
        for name, key in lookup_keys.items()
    }
    agg_exprs = (
        "count(*) AS n_requests",
        "min(received_at) AS first_seen",
        "max(received_at) AS last_seen",
    )
    return (
        with_shares.selectExpr(
            "received_at", sql.unpivot(unseen_exprs, "feature", "category")
        )
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(*sql.columns(*agg_exprs))
    )


def top_category_usage(
    requests: DataFrame, encoder: Encoder, top_n: int = 10
) -> DataFrame:
    """Compare the training and request shares of each feature's ``top_n`` training categories."""
    category_exprs = {name: sql.column(name) for name in encoder.categorical}
    train_top = top_categories(encoder.shares.frame(requests.sparkSession), top_n)
    request_counts = (
        get_valid_requests(requests, encoder)
        .selectExpr(sql.unpivot(category_exprs, "feature", "category"))
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(*sql.columns("count(*) AS n"))
    )
    request_counts = materialize(request_counts, "sent-categories")
    totals = request_counts.groupBy("feature").agg(*sql.columns("sum(n) AS n_values"))
    return (
        train_top.join(request_counts, ["feature", "category"], "left")
        .join(totals, "feature", "left")
        .selectExpr(
            *train_top.columns,
            "coalesce(n, 0) AS n_requests",
            "coalesce(n, 0) / n_values AS request_share",
        )
    )


def missing_feature_impact(requests: DataFrame, release: Release) -> DataFrame:
    """Measure how probabilities and predicted classes change when one feature at a time is missing.

    A request is rescored only for features whose encoded value would actually change.
    """
    encoder = release.encoder
    baseline = materialize(
        _score_with_details(requests, release).selectExpr(
            *encoder.outputs,
            "threshold_mode",
            "proba AS full_proba",
            "y_hat AS full_y_hat",
        ),
        "baseline-scores",
    )
    n_requests = baseline.count()
    fallbacks = [
        sql.double(encoder.when_missing(feature)) for feature in encoder.features
    ]
    column_fallbacks = list(zip(encoder.outputs, fallbacks))
    differs_flags = ", ".join(
        f"{column} != {fallback}" for column, fallback in column_fallbacks
    )
    ablated = (
        baseline.selectExpr(
            "*", f"posexplode(array({differs_flags})) AS (left_out, differs)"
        )
        .filter("differs")
        .withColumns(
            sql.to_named_columns(
                {
                    column: f"IF(left_out = {i}, {fallback}, {column})"
                    for i, (column, fallback) in enumerate(column_fallbacks)
                }
            )
        )
    )
    changes = scoring.score_encoded(ablated, release, "threshold_mode").selectExpr(
        f"{sql.strings(encoder.features)}[left_out] AS feature",
        "abs(proba - full_proba) AS change",
        "y_hat != full_y_hat AS flipped",
    )
    change_expr = f"IF(change >= {sql.double(NEGLIGIBLE_CHANGE)}, change, 0D)"
    return (
        union_all([changes, labels(requests.sparkSession, "feature", encoder.features)])
        .groupBy("feature")
        .agg(
            *sql.columns(
                f"{n_requests}L AS n_requests",
                f"try_divide(sum({change_expr}), {n_requests}) AS mean_change",
                f"IF({n_requests} > 0, max({change_expr}), NULL) AS max_change",
                "count_if(flipped) AS n_flipped",
            )
        )
    )


def hourly_profile(answers: DataFrame) -> DataFrame:
    """Aggregate responses by hour received: total, rejected and flagged counts, and score statistics."""
    count_exprs = (
        "count(*) AS n_requests",
        "count_if(status = 'rejected') AS n_rejected",
        "count_if(y_hat = 1) AS n_flagged",
    )
    hour_expr = f"{calendar.truncate_to_hour('received_at')} AS hour_start"
    return answers.groupBy(*sql.columns(hour_expr)).agg(
        *sql.columns(*count_exprs, *scoring.SCORE_PROFILE_AGGREGATES)
    )


def _score_with_details(requests: DataFrame, release: Release) -> DataFrame:
    encoded = encoding.encode(
        get_valid_requests(requests, release.encoder), release.encoder
    )
    return scoring.score_encoded(encoded, release, "threshold_mode")

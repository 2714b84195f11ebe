"""Parse, score and validate uploaded feature files, each with its own column layout."""

from pyspark.sql import DataFrame

from visitcast.core.frames import top_n_per_group, filter_without_pushdown
from visitcast.core.joins import join_lookup
from visitcast.functions import csv_text, parsing, sql, traffic
from visitcast.model.release import Encoder, Release
from visitcast.model.settings import BEST_F1
from visitcast.operators import encoding, scoring
from visitcast.schemas import FEATURES, NUMERIC_FEATURES

# Invariants between the training features: rule name -> (required features, SQL condition).
CONSISTENCY_RULES = {
    "paid_flag": (("is_paid", "is_organic"), "is_paid = 1 - is_organic"),
    "weekend_flag": (
        ("is_weekend", "visit_dow"),
        "is_weekend = IF(visit_dow IN (5, 6), 1, 0)",
    ),
    "event_counts": (
        ("unique_event_types", "events_in_session"),
        "unique_event_types <= events_in_session",
    ),
    "traffic_group": (
        ("traffic_group", "utm_medium"),
        f"traffic_group = {traffic.traffic_group('utm_medium')}",
    ),
    "brand_model": (
        ("brand_model", "car_brand", "car_model"),
        "brand_model = concat(car_brand, '_', car_model)",
    ),
}


def with_header(uploads: DataFrame) -> DataFrame:
    """Add ``header_text`` and its ``column_names``, which are null for an empty or badly quoted header."""
    header_expr = f"nullif({parsing.strip_bom('header_line')}, '') AS header_text"
    return uploads.selectExpr("*", header_expr).selectExpr(
        "*", f"{csv_text.parse_line_fields('header_text')} AS column_names"
    )


def parse(
    uploads: DataFrame, lines: DataFrame, features: tuple[str, ...] = FEATURES
) -> DataFrame:
    """Parse every non-empty line of a known upload into one string column per feature.

    ``reason`` is the rejection reason and is null for valid lines; ``n_short`` is the number of fields
    missing from a valid line. Each header is parsed once, and the lines are joined to its feature
    positions rather than to the full header.
    """
    layouts = with_header(uploads).selectExpr(
        "upload_id",
        "threshold_mode",
        "array_size(column_names) AS n_columns",
        f"transform({sql.strings(features)}, name -> int(array_position(column_names, name)) - 1) AS positions",
    )
    reason_expr = """CASE
        WHEN n_columns IS NULL THEN 'bad_header'
        WHEN cells IS NULL THEN 'bad_quoting'
        WHEN size(cells) > n_columns THEN 'too_many_fields'
    END"""
    return (
        join_lookup(lines.filter("line_text != ''"), layouts, "upload_id")
        .selectExpr("*", f"{csv_text.parse_nullable_fields('line_text')} AS cells")
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            "upload_id",
            "row_no",
            "line_text",
            "threshold_mode",
            "reason",
            "n_columns - array_size(cells) AS n_short",
            *(
                f"IF(reason IS NULL, get(cells, get(positions, {index})), NULL) AS {sql.column(name)}"
                for index, name in enumerate(features)
            ),
        )
    )


def get_valid_lines(
    uploads: DataFrame, lines: DataFrame, features: tuple[str, ...] = FEATURES
) -> DataFrame:
    """Return the rows of ``parse`` that are not rejected."""
    return filter_without_pushdown(parse(uploads, lines, features), "reason IS NULL")


def score(uploads: DataFrame, lines: DataFrame, release: Release) -> DataFrame:
    """Score each line using its upload's threshold mode. Rejected lines get null ``proba`` and ``y_hat``."""
    parsed = parse(uploads, lines, release.encoder.features)
    return scoring.score(parsed, release, "threshold_mode").selectExpr(
        "upload_id",
        "row_no",
        "line_text",
        "reason",
        "n_short",
        "IF(reason IS NULL, proba, NULL) AS proba",
        "IF(reason IS NULL, y_hat, NULL) AS y_hat",
    )


def preview(
    uploads: DataFrame, lines: DataFrame, release: Release, size: int = 50
) -> DataFrame:
    """Score only the first ``size`` valid lines of each upload."""
    valid_lines = get_valid_lines(uploads, lines, release.encoder.features)
    first_lines = top_n_per_group(valid_lines, ["upload_id"], "row_no", size)
    return scoring.score(first_lines, release, "threshold_mode").select(
        "upload_id", "row_no", "place", "proba", "y_hat"
    )


def audit_records(uploads: DataFrame, scored: DataFrame, release: Release) -> DataFrame:
    """Return the status, model, threshold and score statistics of each upload, including empty ones."""
    profiles = scored.groupBy("upload_id").agg(
        *sql.columns("count(proba) AS n_rows", *scoring.SCORE_PROFILE_AGGREGATES)
    )
    return (
        with_header(uploads)
        .join(profiles, "upload_id", "left")
        .selectExpr(
            "upload_id",
            "IF(column_names IS NULL, 'error', 'ok') AS status",
            f"{sql.string(release.version)} AS model_version",
            f"{sql.strings(release.member_names)} AS active_models",
            f"coalesce(nullif(threshold_mode, ''), '{BEST_F1}') AS threshold_mode",
            f"{release.thresholds.for_mode('threshold_mode')} AS threshold_used",
            "coalesce(n_rows, 0) AS n_rows",
            "proba_min",
            "proba_mean",
            "proba_max",
        )
    )


def column_profile(uploads: DataFrame, lines: DataFrame, encoder: Encoder) -> DataFrame:
    """Profile each upload's columns: presence in the header and counts of missing and invalid values.

    Invalid values are those that the encoder silently replaces: non-numeric text in numeric features,
    and unseen categories. Non-feature columns are listed as extra.
    """
    valid_lines = get_valid_lines(uploads, lines, encoder.features)
    lines_with_shares, share_exprs = encoder.shares.look_up(
        valid_lines, {name: sql.column(name) for name in encoder.categorical}
    )
    value_exprs = {
        **encoding.numeric_value_exprs(valid_lines, encoder.numeric),
        **share_exprs,
    }
    counts = lines_with_shares.groupBy("upload_id").agg(
        *sql.columns(
            "count(*) AS n_lines",
            f"array({', '.join(f'count({sql.column(name)})' for name in value_exprs)}) AS n_given",
            f"array({', '.join(f'count({expr})' for expr in value_exprs.values())}) AS n_usable",
        )
    )
    names_expr = (
        f"array_union({sql.strings(encoder.features)}, coalesce(column_names, array()))"
    )
    is_feature = f"number < {len(encoder.features)}"
    return (
        with_header(uploads)
        .join(counts, "upload_id", "left")
        .selectExpr("*", f"posexplode({names_expr}) AS (number, column_name)")
        .selectExpr(
            "upload_id",
            "column_name",
            f"CASE WHEN number < {len(encoder.numeric)} THEN 'numeric' WHEN {is_feature} THEN 'categorical'"
            " ELSE 'extra' END AS kind",
            "coalesce(array_contains(column_names, column_name), false) AS in_header",
            "coalesce(n_lines, 0) AS n_rows",
            f"IF({is_feature}, coalesce(n_lines - n_given[number], 0), NULL) AS n_missing",
            f"IF({is_feature}, coalesce(n_given[number] - n_usable[number], 0), NULL) AS n_invalid",
        )
    )


def consistency_report(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the lines checked and the violations for each upload and rule in ``CONSISTENCY_RULES``."""
    valid_lines = get_valid_lines(uploads, lines)
    rule_exprs = {
        rule: f"IF({' AND '.join(f'{name} IS NOT NULL' for name in required_features)}, {condition}, NULL)"
        for rule, (required_features, condition) in CONSISTENCY_RULES.items()
    }
    return (
        valid_lines.withColumns(
            sql.to_named_columns(
                encoding.numeric_value_exprs(valid_lines, NUMERIC_FEATURES)
            )
        )
        .selectExpr("upload_id", sql.unpivot(rule_exprs, "rule_name", "holds"))
        .filter("holds IS NOT NULL")
        .groupBy("upload_id", "rule_name")
        .agg(*sql.columns("count(*) AS n_checked", "count_if(NOT holds) AS n_broken"))
    )

"""Merge, validate and score manual form entries with JSON overrides. None of these steps needs a shuffle."""

from pyspark.sql import DataFrame

from visitcast.functions import json_text, parsing, sql
from visitcast.model.release import Release
from visitcast.model.settings import BEST_F1, HIGH_RECALL
from visitcast.operators import scoring
from visitcast.schemas import FEATURES, NUMERIC_FEATURES


def with_merged_fields(
    entries_df: DataFrame, numeric_features: tuple[str, ...] = NUMERIC_FEATURES
) -> DataFrame:
    """Add ``fields``, ``overridden`` and ``threshold_mode`` to form entries.

    ``fields`` holds one (field_name, source, number_value, text_value) struct per populated field, sorted
    by name. Duplicates within a source resolve to the last occurrence, and JSON takes precedence over the form.
    Numeric inputs accept a decimal comma. Empty inputs, unparseable numbers and JSON nulls are treated as missing.
    """
    json_mode_expr = json_text.as_string(
        f"{json_text.last_entry('_document', 'mode')}.value"
    )
    mode_expr = f"""CASE
        WHEN allow_override AND {sql.matches(json_mode_expr, "(?i:best[-_]?f1)")} THEN '{BEST_F1}'
        WHEN allow_override AND {sql.matches(json_mode_expr, "(?i:hi[-_]recall)")} THEN '{HIGH_RECALL}'
        ELSE form_mode
    END"""
    # Sorting makes candidates for the same field adjacent, with the highest-precedence one last.
    next_candidate = "get(_offers, i + 1)"
    next_value = "get(_values, i + 1)"
    is_duplicate = f"offer.field_name <=> {next_candidate}.field_name AND offer.source <=> {next_candidate}.source"
    is_overridden = f"offer.field_name <=> {next_value}.field_name"
    to_field_struct = "offer -> struct(offer.field_name, offer.source, offer.number_value, offer.text_value)"
    return (
        entries_df.selectExpr("*", f"{json_text.entries('extra_json')} AS _document")
        .selectExpr(
            "*",
            f"sort_array(concat({_typed_candidates_expr(numeric_features)}, {_json_candidates_expr()})) AS _offers",
        )
        .selectExpr(
            "*",
            f"filter(_offers, (offer, i) -> offer.has_value AND NOT ({is_duplicate})) AS _values",
        )
        .selectExpr(
            "* EXCEPT (_document, _offers, _values)",
            f"transform(filter(_values, (offer, i) -> NOT {is_overridden}), {to_field_struct}) AS fields",
            f"filter(_values, (offer, i) -> {is_overridden}).field_name AS overridden",
            f"{mode_expr} AS threshold_mode",
        )
    )


def merged_fields(entries_df: DataFrame) -> DataFrame:
    """Return one row per entry and populated field after merging."""
    # Use inline_outer so Spark does not infer a non-empty filter that would re-evaluate the whole merge.
    exploded_df = with_merged_fields(entries_df).selectExpr(
        "entry_id", "inline_outer(fields)"
    )
    return exploded_df.filter("field_name IS NOT NULL")


def diagnostics(entries_df: DataFrame) -> DataFrame:
    """Report each entry's missing features and its extra, overridden and non-numeric fields."""
    is_non_numeric = f"{sql.is_in('field.field_name', NUMERIC_FEATURES)} AND field.number_value IS NULL"
    return with_merged_fields(entries_df).selectExpr(
        "entry_id",
        "size(fields) AS n_present",
        f"array_except({sql.strings(FEATURES)}, fields.field_name) AS missing",
        f"array_except(fields.field_name, {sql.strings(FEATURES)}) AS extra",
        "overridden",
        f"filter(fields, field -> {is_non_numeric}).field_name AS non_numeric",
    )


def score(entries_df: DataFrame, release: Release) -> DataFrame:
    """Predict each entry's probability and class, using the form's threshold mode or the JSON override if allowed."""
    encoder = release.encoder
    to_number = f"field -> coalesce(field.number_value, {parsing.parse_feature_number('field.text_value')})"
    features_df = (
        with_merged_fields(entries_df, encoder.numeric)
        .selectExpr(
            "entry_id",
            "threshold_mode",
            f"map_from_arrays(fields.field_name, transform(fields, {to_number})) AS _numbers",
            "map_from_arrays(fields.field_name, fields.text_value) AS _texts",
        )
        .selectExpr(
            "entry_id",
            "threshold_mode",
            *(
                f"_numbers[{sql.string(name)}] AS {sql.column(name)}"
                for name in encoder.numeric
            ),
            *(
                f"_texts[{sql.string(name)}] AS {sql.column(name)}"
                for name in encoder.categorical
            ),
        )
    )
    scored_df = scoring.score(features_df, release, "threshold_mode")
    return scored_df.select(
        "entry_id", "proba", "y_hat", "threshold_used", "threshold_mode"
    )


def _typed_candidates_expr(numeric_features: tuple[str, ...]) -> str:
    number_expr = parsing.parse_decimal("replace(box.typed, ',', '.')")
    as_number = _candidate_struct_expr(
        "box.field_name", "form", "number IS NOT NULL", "number", "string(NULL)"
    )
    as_text = _candidate_struct_expr(
        "box.field_name", "form", "box.typed != ''", "double(NULL)", "box.typed"
    )
    candidate_expr = f"IF({sql.is_in('box.field_name', numeric_features)}, {sql.let('number', number_expr, as_number)}, {as_text})"
    return f"transform(filter(form_fields, box -> box.field_name IS NOT NULL), (box, i) -> {candidate_expr})"


def _json_candidates_expr() -> str:
    json_entries_expr = sql.let(
        "nested",
        json_text.last_entry("_document", "features"),
        f"IF(nested IS NULL, _document, {json_text.nested_entries('nested.value')})",
    )
    candidate_expr = _candidate_struct_expr(
        json_text.as_string("item.key"),
        "json",
        "item.value IS NOT NULL",
        json_text.as_number("item.value"),
        json_text.as_string("item.value"),
    )
    return f"transform(coalesce({json_entries_expr}, array()), (item, i) -> {candidate_expr})"


def _candidate_struct_expr(
    name_expr: str, source: str, has_value: str, number_expr: str, text_expr: str
) -> str:
    return (
        f"named_struct('field_name', {name_expr}, 'source', '{source}', 'position', i, "
        f"'has_value', {has_value}, 'number_value', {number_expr}, 'text_value', {text_expr})"
    )

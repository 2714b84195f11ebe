"""Classify raw CSV export lines, parse valid lines into typed rows and quarantine malformed ones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from visitcast.core.frames import filter_without_pushdown
from visitcast.functions import csv_text, parsing, sql

LANDED = "landed"
QUARANTINED = "quarantined"

# Maps each line outcome to its count column in the file report.
OUTCOME_COUNTS = {
    "skipped": "n_skipped",
    "bad_quoting": "n_bad_quoting",
    "too_many_fields": "n_too_many",
    "padded": "n_padded",
    "complete": "n_complete",
}

_FIELD_PARSERS = {"string": csv_text.cell, "int": parsing.whole_number}


class ExportError(Exception):
    """Raised when an export is invalid and must not overwrite a previous one."""


def cast_field_expr(data_type: str, field_expr: str) -> str:
    """Return SQL that casts a field to its schema type; null if missing or unparseable."""
    return _FIELD_PARSERS[data_type](field_expr)


def classify_lines(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Split ``line_text`` into ``fields`` and add ``outcome``, the first matching key of ``OUTCOME_COUNTS``.

    Empty lines and headers are skipped wherever they occur, so files may be split or concatenated.
    """
    outcome_expr = f"""CASE
        WHEN {sql.is_in("_text", ["", ",".join(schema)])} THEN 'skipped'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN size(fields) > {len(schema)} THEN 'too_many_fields'
        WHEN size(fields) < {len(schema)} THEN 'padded'
        ELSE 'complete'
    END"""
    return (
        lines_df.selectExpr("*", f"{parsing.strip_bom('line_text')} AS _text")
        .selectExpr("*", f"{csv_text.parse_line_fields('_text')} AS fields")
        .selectExpr("* EXCEPT (_text)", f"{outcome_expr} AS outcome")
    )


def parse_lines(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse all non-skipped lines and assign each a ``status``.

    Landed lines have the schema's typed columns, padded with nulls. Quarantined lines have their
    ``line_text`` and a ``reason`` instead. Other columns of ``lines_df`` pass through unchanged.
    """
    is_rejected = "outcome IN ('bad_quoting', 'too_many_fields')"
    cast_exprs = (
        f"IF({is_rejected}, NULL, {cast_field_expr(data_type, f'get(fields, {index})')}) AS {name}"
        for index, (name, data_type) in enumerate(schema.items())
    )
    return filter_without_pushdown(
        classify_lines(lines_df, schema), "outcome != 'skipped'"
    ).selectExpr(
        "* EXCEPT (line_text, fields, outcome)",
        *cast_exprs,
        f"IF({is_rejected}, line_text, NULL) AS line_text",
        f"IF({is_rejected}, outcome, NULL) AS reason",
        f"IF({is_rejected}, '{QUARANTINED}', '{LANDED}') AS status",
    )


def file_report(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Count the lines of each ``file_name``, in total and by outcome."""
    count_exprs = (
        f"count_if(outcome = '{outcome}') AS {name}"
        for outcome, name in OUTCOME_COUNTS.items()
    )
    return (
        classify_lines(lines_df, schema)
        .groupBy("file_name")
        .agg(*sql.columns("count(*) AS n_lines", *count_exprs))
    )

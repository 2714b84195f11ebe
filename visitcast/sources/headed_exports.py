"""Read CSV exports using each file's header to handle schema drift: reordered, added or missing columns."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from visitcast.core.joins import join_lookup
from visitcast.core.storage import materialize, write_table
from visitcast.functions import csv_text, parsing, sql
from visitcast.operators.exports import ExportError, cast_field_expr
from visitcast.operators.records import (
    merge_multiline_records,
    materialize_boundary_markers,
)
from visitcast.sources.exports import read_numbered_lines

# Every distinct header is inlined in the query plan. Far more than this cannot be versions of a single export.
MAX_LAYOUTS = 1000

LINEAGE_COLUMNS = ("line_no", "file_name")


@dataclass(frozen=True)
class HeaderCsvLanding:
    """A Parquet landing table in ``folder``, with a quarantine table in ``<folder>.quarantine``.

    The table has ``LINEAGE_COLUMNS``, the typed columns of ``layout`` and any extra header columns as strings. Names
    are matched exactly; columns missing from a file are null.
    """

    spark: SparkSession
    folder: str
    layout: Mapping[str, str]

    @property
    def quarantine_folder(self) -> str:
        """The path of the quarantine table."""
        return f"{self.folder.rstrip('/')}.quarantine"

    def replace(self, csv_path: str) -> None:
        """Load a CSV file or folder, overwriting the landing and quarantine tables.

        Short records are padded. Records with bad quoting or too many fields are quarantined, as are those from a file
        whose header has no expected column. If all records are rejected, ``ExportError`` is raised and nothing changes.
        """
        parsed = materialize(
            self._parse(*_read_records(self.spark, csv_path)), "export-records"
        )
        accepted = parsed.filter("reason IS NULL")
        if accepted.isEmpty() and (
            reason_counts := dict(parsed.groupBy("reason").count().collect())
        ):
            raise ExportError(f"no record of {csv_path} can be landed: {reason_counts}")
        write_table(accepted.select(*LINEAGE_COLUMNS, "cells.*"), self.folder)
        write_table(
            parsed.filter("reason IS NOT NULL").drop("cells"), self.quarantine_folder
        )

    def rows(self) -> DataFrame:
        """Return the landed rows."""
        return self.spark.read.parquet(self.folder)

    def quarantined(self) -> DataFrame:
        """Return the rejected records with their lineage columns and ``reason``."""
        return self.spark.read.parquet(self.quarantine_folder)

    def _parse(self, records: DataFrame, headers: DataFrame) -> DataFrame:
        headers = headers.selectExpr(
            "file_no",
            "line_text AS header",
            f"{csv_text.parse_record_fields('line_text')} AS names",
        )
        headers = materialize(
            headers.filter(f"arrays_overlap(names, {sql.strings(self.layout)})"),
            "headers",
        )
        layouts = sorted(
            row.names
            for row in headers.select("names")
            .distinct()
            .limit(MAX_LAYOUTS + 1)
            .collect()
        )
        if len(layouts) > MAX_LAYOUTS:
            raise ExportError(
                f"the files have more than {MAX_LAYOUTS} different headers"
            )

        layouts_expr = f"array({', '.join(map(sql.strings, layouts))})"
        headers = headers.selectExpr(
            "file_no",
            "header",
            "size(names) AS width",
            f"int(array_position({layouts_expr}, names)) AS layout",
        )
        reason_expr = """CASE
            WHEN header IS NULL THEN 'unknown_header'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN size(fields) > width THEN 'too_many_fields'
        END AS reason"""
        column_exprs = ", ".join(
            self._cell(name, positions)
            for name, positions in _map_column_positions(self.layout, layouts).items()
        )
        return (
            join_lookup(records, headers, "file_no", "left")
            .filter("NOT line_text <=> header")
            .selectExpr(
                "*",
                f"{csv_text.parse_record_fields('line_text')} AS fields",
                reason_expr,
            )
            .selectExpr(
                *LINEAGE_COLUMNS,
                "IF(reason IS NULL, NULL, line_text) AS line_text",
                "reason",
                f"struct({column_exprs}) AS cells",
            )
        )

    def _cell(self, name: str, positions: Sequence[int]) -> str:
        """Build SQL to extract and cast a column, given its position in each layout. Layout numbers are 1-based."""
        field_expr = f"get(fields, array({', '.join(map(str, [-1, *positions]))})[coalesce(layout, 0)])"
        return f"{cast_field_expr(self.layout.get(name, 'string'), field_expr)} AS {sql.column(name)}"


def _read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return all non-empty records and each file's first record, with BOMs and line endings stripped."""
    text_expr = (
        f"IF(row_no = 1, {parsing.strip_bom('line_text')}, line_text) AS line_text"
    )
    lines = read_numbered_lines(spark, path, "\n").selectExpr(
        "line_no - row_no AS file_no", *LINEAGE_COLUMNS, text_expr
    )
    markers = materialize_boundary_markers(lines)
    records = _strip_line_endings(merge_multiline_records(lines, markers)).filter(
        "line_text != ''"
    )
    return records, _get_first_records(lines, markers, records)


def _get_first_records(
    lines: DataFrame, markers: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each file's first record, scanning the export only if some first line is not a complete record."""
    first_lines = _strip_line_endings(
        markers.filter("first_line IS NOT NULL").selectExpr(
            "file_no", "first_line AS line_text"
        )
    )
    first_lines = materialize(first_lines, "first-lines")
    if first_lines.filter(
        f"line_text = '' OR NOT {csv_text.is_well_quoted('line_text')}"
    ).isEmpty():
        return first_lines
    non_empty_lines = _strip_line_endings(lines).filter("line_text != ''")
    header_line_numbers = (
        non_empty_lines.groupBy("file_no")
        .agg(*sql.columns("min(line_no) AS line_no"))
        .select("line_no")
    )
    return join_lookup(
        records,
        materialize(header_line_numbers, "header-lines"),
        "line_no",
        "left_semi",
        skewed=False,
    )


def _strip_line_endings(df: DataFrame) -> DataFrame:
    return df.withColumns(
        sql.to_named_columns({"line_text": csv_text.strip_carriage_return("line_text")})
    )


def _map_column_positions(
    expected_columns: Sequence[str], layouts: Sequence[Sequence[str]]
) -> dict[str, list[int]]:
    """Map each output column to its position in each layout, or -1 if it is absent.

    Spark column names are case-insensitive. An extra column with an empty, duplicate or conflicting name gets a
    numeric suffix.
    """
    output_names = {(name, 1): name for name in expected_columns}
    positions = {name: [-1] * len(layouts) for name in expected_columns}
    for layout_index, layout in enumerate(layouts):
        occurrences = Counter()
        for position, name in enumerate(layout):
            occurrences[name] += 1
            if (name, occurrences[name]) not in output_names:
                used_names = {
                    "",
                    *(column.lower() for column in (*LINEAGE_COLUMNS, *positions)),
                }
                candidates = (
                    name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
                )
                output_names[name, occurrences[name]] = next(
                    candidate
                    for candidate in candidates
                    if candidate.lower() not in used_names
                )
            positions.setdefault(
                output_names[name, occurrences[name]], [-1] * len(layouts)
            )[layout_index] = position
    return positions

"""Reassemble multiline CSV records (quoted fields containing line breaks) from lines read in parallel."""

from pyspark.sql import DataFrame

from visitcast.core.cumulative import add_running_totals
from visitcast.core.joins import join_lookup
from visitcast.core.storage import materialize
from visitcast.functions import csv_text, sql


def materialize_boundary_markers(lines: DataFrame) -> DataFrame:
    """Materialize candidate multiline record boundaries and each file's ``first_line`` in one pass over numbered lines.

    Each file's ``file_no`` must equal the number of lines that precede the file.
    """
    return materialize(_find_boundary_markers(lines), "quote-marks")


def merge_multiline_records(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Merge each record's lines (file_no, file_name, line_no, line_text) into one row with its first line number.

    Lines are merged only if a quoted field is opened, validly continued and closed, so an unclosed quote corrupts
    only its own line. No file has to be processed by a single task, and single-line records are shuffled only if the
    multiline lookup is too large to broadcast. ``markers`` is the output of ``materialize_boundary_markers(lines)``.
    """
    if markers.filter("opens").isEmpty() or markers.filter("closes").isEmpty():
        return lines
    span_lookup = _spans(markers).selectExpr(
        "explode(sequence(first, last)) AS line_no", "first"
    )
    # Spark infers this filter for only one use of ``tagged``. Applying it to both lets them share one lookup scan.
    span_lookup = materialize(span_lookup, "broken-lines").filter("first IS NOT NULL")
    tagged = join_lookup(lines, span_lookup, "line_no", "left", skewed=False)
    text_expr = r"array_join(array_sort(collect_list(struct(line_no, line_text))).line_text, '\n') AS line_text"
    merged = (
        tagged.filter("first IS NOT NULL")
        .groupBy("file_no", "file_name", "first")
        .agg(*sql.columns(text_expr))
    )
    return (
        tagged.filter("first IS NULL")
        .drop("first")
        .unionByName(merged.withColumnRenamed("first", "line_no"))
    )


def _find_boundary_markers(lines: DataFrame) -> DataFrame:
    """Find lines that cannot be in the middle of a record, and flag whether each can open or close a quoted field."""
    text_expr = csv_text.strip_carriage_return("line_text")

    def is_well_quoted_with(prefix: str, suffix: str) -> str:
        return csv_text.is_well_quoted(f"concat('{prefix}', {text_expr}, '{suffix}')")

    quote = '"'
    is_first_line = "line_no = file_no + 1"
    has_unmatched_quote = (
        f"contains(line_text, '{quote}') AND NOT {is_well_quoted_with(quote, quote)}"
    )
    return lines.filter(f"{is_first_line} OR ({has_unmatched_quote})").selectExpr(
        "file_no",
        "line_no",
        f"{is_well_quoted_with('', quote)} AS opens",
        f"{is_well_quoted_with(quote, '')} AS closes",
        f"IF({is_first_line}, line_text, NULL) AS first_line",
    )


def _spans(markers: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line number of each multiline record.

    A marker that leaves a field open is paired with the next marker if that one closes it. A line such as ``a,"``
    is ambiguous; consecutive ones alternate between opening and closing, starting from the last unambiguous marker.
    """
    indexed = markers.selectExpr("*", "1 AS mark", "int(NOT (opens AND closes)) AS run")
    indexed = materialize(
        add_running_totals(indexed, ["file_no"], "line_no", ["mark", "run"]),
        "quote-runs",
    )
    anchors = indexed.filter("run = 1").selectExpr(
        "file_no", "run_running", "mark_running - int(opens) AS last_closed"
    )
    opening = indexed.join(anchors, ["file_no", "run_running"], "left").filter(
        "(mark_running - coalesce(last_closed, 0)) % 2 = 1"
    )
    closing = indexed.filter("closes").selectExpr(
        "file_no", "mark_running - 1 AS mark_running", "line_no AS last"
    )
    return opening.join(closing, ["file_no", "mark_running"]).selectExpr(
        "line_no AS first", "last"
    )

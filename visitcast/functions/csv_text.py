"""Strict RFC 4180 parsing of single lines.

Spark's CSV reader silently repairs malformed quoting and requires one schema for all rows. These
functions detect malformed quoting and return the fields as an array that can be mapped to any header.
"""

from visitcast.functions import sql

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Every quoted section must span a whole field. Possessive quantifiers keep matching linear and avoid
# stack overflows on long lines.
_WELL_QUOTED = r'[^"\n]*+(?:(?<![^,])(?:"[^"\n]*+")++(?![^,])[^"\n]*+)*+'


def is_well_quoted(line: str) -> str:
    """Check that every quote in a line opens a field, closes it, or is escaped by doubling."""
    return sql.matches(line, _WELL_QUOTED)


def strip_carriage_return(text: str) -> str:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return rf"IF(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"


def parse_line_fields(line: str) -> str:
    """Parse a line into an array of unquoted fields, or null if its quoting is invalid.

    Splitting on quotes yields alternating unquoted and quoted segments. Commas are delimiters only in
    unquoted segments, where they are replaced with newlines, which cannot occur in a line. An empty segment
    between two quoted segments is an escaped quote.
    """
    segments = rf"""split(concat('\n', {line}, '\n'), '"', -1)"""
    decode_segment = r"""(piece, n) -> CASE
        WHEN n % 2 = 1 THEN piece
        WHEN piece = '' THEN '"'
        ELSE replace(replace(piece, '\n', ''), ',', '\n')
    END"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {is_well_quoted(line)} THEN split(concat_ws('', transform({segments}, {decode_segment})), '\n', -1)
    END"""


def parse_record_fields(record: str) -> str:
    """Parse a record with ``parse_line_fields``, temporarily escaping any newlines in its quoted fields."""
    escaped = rf"replace(replace({record}, '%', '%25'), '\n', '%0A')"
    unescaped_fields = rf"transform({parse_line_fields('line')}, field -> replace(replace(field, '%0A', '\n'), '%25', '%'))"
    return rf"IF(contains({record}, '\n'), {sql.let('line', escaped, unescaped_fields)}, {parse_line_fields(record)})"


def cell(field: str) -> str:
    """Return a field's text, or null if it is a missing-value marker."""
    return f"IF({sql.is_in(field, MISSING_MARKERS)}, NULL, {field})"


def parse_nullable_fields(line: str) -> str:
    """Parse a line with ``parse_line_fields`` and replace missing-value markers with null."""
    return f"transform({parse_line_fields(line)}, field -> {cell('field')})"

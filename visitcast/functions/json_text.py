"""Strict parsing of loosely typed JSON objects.

``from_json`` can return any value as a string, but then ``7`` and ``"7"`` are indistinguishable. It also
ignores trailing content after the first value. *Tagging* solves both problems: before parsing, every JSON
string, including keys, is prefixed with ``TAG``. A parsed value that starts with the tag was a string, and
an untagged sentinel, which no document can contain, confirms that nothing follows the object.
"""

from collections.abc import Iterable

from visitcast.functions import sql

# A space is used because it can also follow a closing quote or precede a number without changing the meaning.
TAG = " "

_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'corrupt')"
)


def entries(document: str) -> str:
    """Parse a JSON object into tagged (key, value) entries, preserving order and duplicate keys.

    Return null unless the input is exactly one strictly valid JSON object.
    """
    # Without escapes, every quote opens or closes a string, so the slower regex can be skipped.
    tagged = rf"""IF(
        contains({document}, '\\'),
        regexp_replace({document}, {sql.string(_STRING_TOKEN)}, '"{TAG}$1'),
        replace({document}, '"', '"{TAG}')
    )"""
    wrapped = f"""concat('{{"parts":[', {tagged}, ',{{"end":1}}]}}')"""
    return sql.let(
        "parsed",
        f"from_json({wrapped}, 'parts array<map<string, string>>, corrupt string', {_STRICT_JSON_OPTIONS})",
        "IF(parsed.corrupt IS NULL AND map_contains_key(get(parsed.parts, 1), 'end'),"
        " map_entries(get(parsed.parts, 0)), NULL)",
    )


def last_entry(object_entries: str, key: str) -> str:
    """Return the last entry for ``key``, or null if there is none. A JSON null has a null ``value``."""
    return f"try_element_at(filter({object_entries}, entry -> entry.key = {sql.string(TAG + key)}), -1)"


def is_object(value: str) -> str:
    """Check whether a tagged value is a JSON object."""
    return f"startswith({value}, '{{')"


def is_string(value: str) -> str:
    """Check whether a tagged value is a JSON string."""
    return f"startswith({value}, '{TAG}')"


def nested_entries(value: str) -> str:
    """Return the entries of a tagged value, or null if it is not an object."""
    return f"IF({is_object(value)}, map_entries(from_json({value}, 'map<string, string>')), NULL)"


def nested_struct(value: str, keys: Iterable[str]) -> str:
    """Parse a tagged object into a struct holding the last value for each of ``keys``. Read it with ``field``."""
    schema = ", ".join(f"{sql.column(TAG + key)} string" for key in keys)
    return f"from_json({value}, {sql.string(schema)})"


def field(struct: str, key: str) -> str:
    """Return the tagged value for ``key`` from a ``nested_struct`` result."""
    return f"{struct}.{sql.column(TAG + key)}"


def as_string(value: str) -> str:
    """Strip the tag from a key or string value, returning null for other types."""
    return f"IF({is_string(value)}, substr({value}, 2), NULL)"


def as_number(value: str) -> str:
    """Convert a tagged number or boolean (as 1 or 0) to a double, returning null for other types."""
    # The parser returns a number that overflows a double as "Infinity", including the quotes.
    return f"""CASE
        WHEN {value} IN ('1', 'true') THEN 1D
        WHEN {value} IN ('0', 'false') THEN 0D
        WHEN left({value}, 1) NOT IN ('{TAG}', '[', '{{') THEN double(btrim({value}, '"'))
    END"""


def as_number_text(value: str) -> str:
    """Prepare a value for numeric parsing by mapping booleans to 1 and 0 and leaving other values unchanged."""
    return f"CASE {value} WHEN 'true' THEN '1' WHEN 'false' THEN '0' ELSE {value} END"

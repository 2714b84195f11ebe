"""Numeric parsing of untrusted text. Invalid input yields null, never an error or NaN."""

from visitcast.functions import sql

BYTE_ORDER_MARK = "\ufeff"

# Stricter than Spark's cast, which also accepts "12d", "NaN" and hexadecimal floats.
DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
INFINITY_PATTERN = r" *+[+-]?(?i:inf(?:inity)?) *+"


def strip_bom(text: str) -> str:
    """Strip a leading byte order mark from ``text``."""
    return f"IF(startswith({text}, {sql.string(BYTE_ORDER_MARK)}), substr({text}, 2), {text})"


def parse_decimal(text: str) -> str:
    """Parse a decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    return f"IF({sql.matches(text, DECIMAL_PATTERN)}, double({text}), NULL)"


def parse_feature_number(text: str) -> str:
    """Parse a number like ``parse_decimal``, also accepting "inf" and "infinity".

    Most feature values are 0/1 flags, which take a fast path that skips the regex.
    """
    is_number = sql.matches(text, f"{DECIMAL_PATTERN}|{INFINITY_PATTERN}")
    return f"CASE WHEN {text} = '0' THEN 0D WHEN {text} = '1' THEN 1D WHEN {is_number} THEN double({text}) END"


def whole_number(text: str) -> str:
    """Parse an optionally signed 32-bit integer, returning null on invalid input or overflow."""
    return f"IF({sql.matches(text, '[+-]?[0-9]++')}, try_cast({text} AS INT), NULL)"

"""Date and time parsing and encoding, independent of the session time zone."""

from visitcast.functions import sql

SECONDS_PER_DAY = 86400


def parse_iso_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return f"IF({sql.matches(text, '(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}')}, try_cast({text} AS DATE), NULL)"


def seconds_of_day(text: str) -> str:
    """Convert the first H:mm:ss match to seconds since midnight, or 0 if it is missing or invalid."""
    time_expr = f"regexp_substr({text}, '[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')"
    return sql.let(
        "hms",
        f"CAST(split({time_expr}, ':') AS ARRAY<INT>)",
        "IF(hms[0] < 24 AND hms[1] < 60 AND hms[2] < 60, hms[0] * 3600 + hms[1] * 60 + hms[2], 0)",
    )


def timestamp_from_day_seconds(day: str, seconds: str) -> str:
    """Build a TIMESTAMP_NTZ from a date and the seconds since midnight."""
    return f"(CAST({day} AS TIMESTAMP_NTZ) + ({seconds}) * INTERVAL '1' SECOND)"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a TIMESTAMP_NTZ to the start of its hour."""
    return timestamp_from_day_seconds(f"date({timestamp})", f"hour({timestamp}) * 3600")


def format_year_month(date_expr: str) -> str:
    """Format a date or TIMESTAMP_NTZ as yyyy-MM."""
    return f"substring_index(string(date({date_expr})), '-', 2)"


def weekend_flag(timestamp: str) -> str:
    """Return 1 for Saturdays and Sundays, and 0 for other days or null."""
    return sql.flag(f"weekday({timestamp}) >= 5")


def encode_cyclic(name: str, value: str, period: int) -> dict[str, str]:
    """Encode a cyclic value as ``<name>_sin`` and ``<name>_cos``, so a period's end is adjacent to its start."""
    angle = f"2 * pi() * {value} / {period}"
    return {f"{name}_sin": f"sin({angle})", f"{name}_cos": f"cos({angle})"}

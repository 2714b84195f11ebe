"""Helpers for building Spark SQL literals and expression strings."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Quotes and backslashes would end or alter a literal, and "$" could start a variable substitution.
_NEEDS_ESCAPE = re.compile("['\\\\$\x00-\x1f\ud800-\udfff\ufeff]")


def string(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def double(value: float) -> str:
    """Return ``value`` as a SQL double literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def strings(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"array({', '.join(map(string, values))})"


def double_array_literal(values: Iterable[float]) -> str:
    """Build a constant array of one or more doubles, encoded as a single string so long arrays parse quickly."""
    return f"CAST(split('{','.join(repr(float(value)) for value in values)}', ',') AS ARRAY<DOUBLE>)"


def column(name: str) -> str:
    """Quote a column name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate that tests ``value`` against the given strings."""
    return f"{value} IN ({', '.join(map(string, choices))})"


def matches(value: str, pattern: str) -> str:
    """Build a predicate that tests whether ``value`` fully matches a Java regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{value} RLIKE {string(anchored)}"


def flag(condition: str) -> str:
    """Build an indicator expression: 1 if the condition is true, 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced expression tree to limit nesting depth."""
    if len(terms) == 1:
        return terms[0]
    middle = (len(terms) + 1) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def unpivot(values: Mapping[str, str], label: str, value: str) -> str:
    """Build a ``stack`` call that emits one row per entry, with the key in ``label`` and expression in ``value``."""
    pairs = ", ".join(
        f"{string(key)}, {expression}" for key, expression in values.items()
    )
    return f"stack({len(values)}, {pairs}) AS ({label}, {value})"


def columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to ``Column`` objects for ``agg`` and ``groupBy``."""
    return [expr(expression) for expression in expressions]


def to_named_columns(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Convert named SQL expressions to ``Column`` objects for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}

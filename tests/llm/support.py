"""Shared helpers for the corpus operator tests."""

import random
import string
from importlib.resources import files

from tests.support import frame

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")

# Extra columns whose names collide with the operators' internal columns but have different types.
CONFLICTING_COLUMNS = (
    "id",
    "doc",
    "key",
    "keys",
    "shard",
    "score",
    "place",
    "row",
    "queue",
    "fingerprint",
    "leaking_id",
    "_salt",
)
DOCUMENTS_SCHEMA = ", ".join(
    [
        "doc_id long, text string, source string, n_chars long",
        *(f"{name} string" for name in CONFLICTING_COLUMNS),
    ]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\r\n\t\x0b\x0c",
    "a",
    "\x00",
    "É İ ß ǅ",
    "🚗 \u00a0\u2003x",
    "日本語のテキスト",
    "1.5",
]


def create_docs_df(spark, rows):
    """Create a documents DataFrame from texts (assigned IDs from 0) or (doc_id, text[, source]) tuples."""
    rows = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    records = (
        dict(zip(("doc_id", "text", "source"), row))
        | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
        for row in rows
    )
    return frame(spark, DOCUMENTS_SCHEMA, records)


def generate_text(seed, n_words):
    """Generate a text of random words. Texts from different seeds have no phrase in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def read_reference_sql(query_name):
    """Read the reference DuckDB SQL for the given query."""
    return files("visitcast.llm").joinpath(f"sql/{query_name}.sql").read_text()

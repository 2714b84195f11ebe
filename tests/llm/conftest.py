import duckdb
import pytest

from tests.llm.support import TABLES


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """DuckDB connection with one view per corpus table."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
        )
    return connection


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    return dict(
        corpus.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )

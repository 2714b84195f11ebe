"""Compare every query that has an exact result with its SQL definition on full, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import WRITERS
from tests.conftest import DATA_SETS
from tests.support import assert_same_rows
from visitcast.queries.catalog import all_queries
from visitcast.queries.definitions import defined_relations, build_relation_sql

DEFINED_QUERIES = [name for name in all_queries() if name in defined_relations()]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return a future of (columns, rows) for each selected query.

    Queries run concurrently because a single query on tables this small leaves most cores idle.
    """

    def run_query(name):
        result_df = all_queries()[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in DEFINED_QUERIES
            if name in selected_queries
        }


@pytest.mark.parametrize("name", DEFINED_QUERIES)
@pytest.mark.parametrize(
    "data_dir", list(dict.fromkeys([*DATA_SETS, *WRITERS])), indirect=True
)
def test_query_matches_sql_definition(results, database, name):
    (columns, rows), expected = results[name].result(), database.sql(
        build_relation_sql(name)
    )
    assert columns == list(expected.columns)
    assert_same_rows(rows, expected.fetchall())

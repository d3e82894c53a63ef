"""Check that every query with a SQL definition returns the same result as that definition."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from caredesk.definitions import list_definition_names, build_sql_definition
from caredesk.queries import QUERIES
from tests.support import assert_matches_sql

QUERIES_WITH_SQL_DEFINITIONS = [
    name for name in QUERIES if name in list_definition_names()
]

# Run this query in isolation: it reads a catalog table that concurrent queries would repoint.
STANDALONE_QUERY = "open_complaints_view"


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, as each leaves most cores idle on tiny tables."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, build_sql_definition(name)
        )

    items = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    futures = {}
    for run_serially in (True, False):
        with ThreadPoolExecutor(1 if run_serially else 6) as pool:
            for name, fixture_name in cases:
                if run_serially == (name == STANDALONE_QUERY):
                    data_dir = request.getfixturevalue(fixture_name)
                    futures[name, fixture_name] = pool.submit(compare, name, data_dir)
    return futures


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL_DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()

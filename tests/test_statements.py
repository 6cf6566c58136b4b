"""Check every built-in query that has a SQL equivalent against DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dailybars.plans import sql
from dailybars.plans.catalog import QUERIES
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def folders(data_root, odd_dir, empty_dir):
    return {"captured": data_root / "sf0.001", "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates on small tables."""

    def run_query(history, name):
        return QUERIES[name](spark, str(folders[history])).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["history"], case["name"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.list_query_names())
@pytest.mark.parametrize("history", ["captured", "odd", "empty"])
def test_query_matches_reference_sql(results, folders, history, name):
    expected = run_sql(sql.build_statement(name), folders[history])
    assert_same_rows(results[history, name].result(), expected)

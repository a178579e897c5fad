"""Test each named query against its reference SQL on typical, edge-case and empty trials."""

import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from cohortspark.queries import discover_queries
from tests.compare import assert_same_rows, open_duckdb
from tests.trials import create_constrained_session

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected tests' queries, run concurrently because tiny Spark jobs are latency-bound."""

    def run_query(name: str, trial: str, folder: str) -> pa.Table:
        session = (
            create_constrained_session(spark)
            if trial == "awkward_trial"
            else spark.newSession()
        )
        return QUERIES[name](session, folder).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["trial"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, trial): pool.submit(
            run_query, name, trial, request.getfixturevalue(trial)
        )
        for name, trial in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("trial", ["small_trial", "awkward_trial", "empty_trial"])
def test_query_matches_reference_sql(request, results, name, trial):
    expected = (
        open_duckdb(request.getfixturevalue(trial))
        .sql(STATEMENTS[name])
        .to_arrow_table()
    )
    assert_same_rows(results[name, trial].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
@pytest.mark.parametrize("trial", ["empty_trial"])
def test_query_without_reference_sql_returns_no_rows_for_empty_trial(
    results, name, trial
):
    assert results[name, trial].result().num_rows == 0

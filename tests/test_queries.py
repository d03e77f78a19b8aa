"""Test named queries against their reference SQL and pure-Python implementations."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow.registry import PACKAGES, discover_queries
from barflow.session import overridden
from barflow.sources.dataset import table_path
from tests.builders import LARGE_SCALE_SETTINGS, get_physical_plan
from tests.comparison import assert_same_rows, run_sql
from tests.plain_loops import analytics, quality

QUERIES = discover_queries()
READ_ONLY_QUERIES = discover_queries("features", "quality", "analytics", "models")
REFERENCE_SQL = {
    name: statement
    for package in PACKAGES
    for name in discover_queries(package)
    if (
        statement := getattr(
            import_module(f"barflow.{package}.sql"), name.upper(), None
        )
    )
}
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (analytics, quality)
    for name in QUERIES
    if hasattr(module, name)
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class QueryResult(NamedTuple):
    plan: str
    rows: pa.Table


@pytest.fixture(scope="module")
def outcomes(request, spark) -> Iterator[dict[tuple[str, str], Future[QueryResult]]]:
    """Run the selected tests' queries concurrently, since small jobs spend most time waiting.

    The edge-case tables use settings that force the large-scale code paths.
    """

    def run_query(name: str, data_dir: str, settings: dict[str, str]) -> QueryResult:
        session = spark.newSession()
        with overridden(session, settings):
            result = QUERIES[name](session, data_dir)
            return QueryResult(get_physical_plan(result), result.toArrow())

    selected_tests = [
        test for test in request.session.items if "outcomes" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    futures = {}
    for test in selected_tests:
        name, tables = test.callspec.params["name"], test.callspec.params["tables"]
        settings = LARGE_SCALE_SETTINGS if tables == "awkward_dir" else {}
        if (name, tables) not in futures:
            data_dir = request.getfixturevalue(tables)
            futures[name, tables] = pool.submit(run_query, name, data_dir, settings)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_query_matches_reference_sql(request, outcomes, name, tables):
    plan, actual = outcomes[name, tables].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_same_rows(
        actual, run_sql(REFERENCE_SQL[name], request.getfixturevalue(tables))
    )


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "boundary_dir"])
def test_query_matches_reference_implementation(request, outcomes, name, tables):
    actual = outcomes[name, tables].result().rows
    data_dir = request.getfixturevalue(tables)
    input_tables = inspect.signature(REFERENCE_IMPLEMENTATIONS[name]).parameters
    expected = REFERENCE_IMPLEMENTATIONS[name](
        *(
            pq.read_table(table_path(data_dir, table)).to_pylist()
            for table in input_tables
        )
    )
    expected_records = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected_records, actual.schema))


@pytest.mark.parametrize("name", [*READ_ONLY_QUERIES, "daily_run"])
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_returns_no_rows_for_empty_tables(outcomes, name, tables):
    assert outcomes[name, tables].result().rows.num_rows == 0


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in QUERIES.values())

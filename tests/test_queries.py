"""Tests that every query with a DuckDB reference statement returns exactly the same rows as that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfmetrics.queries.registry import QUERIES
from shelfmetrics.queries.statements import statement
from tests.support.results import assert_matches_sql

QUERIES_WITH_SQL = [
    name
    for name, query in QUERIES.items()
    if Path(inspect.getfile(query)).with_name(f"{name}.sql").exists()
]


@pytest.fixture(scope="module")
def comparisons(spark, request, sample, awkward):
    """Yield a future per selected test case. Cases run concurrently because one small query leaves most cores idle."""
    source_dirs = {"sample": sample, "awkward": awkward}

    def compare(name: str, source: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark.newSession(), source_dirs[source]),
            source_dirs[source],
            statement(name),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["source"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, source):
    comparisons[name, source].result()

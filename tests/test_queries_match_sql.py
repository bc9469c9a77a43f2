"""Test that every query with a SQL equivalent matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staylens.equivalent_sql import has_sql
from staylens.registry import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a small query uses only one core."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](spark.newSession(), data_dir), name, data_dir)

    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(min(spark.sparkContext.defaultParallelism, 6))
    yield {
        (name, tables): pool.submit(
            compare, name, request.getfixturevalue(f"{tables}_dir")
        )
        for name, tables in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()

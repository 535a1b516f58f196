"""Check that every query with reference SQL returns the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from hemoline.catalog import discover_queries, get_reference_sql
from tests.awkward import make_edge_case_tables
from tests.support import assert_matches_sql, write_tables

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, cramped_spark, small_data, awkward_data, tmp_path_factory
):
    """Yield futures for the selected comparisons, run concurrently since each uses only one core.

    The edge-case tables run with broadcast joins disabled to exercise the large-data code paths.
    """
    datasets = {
        "sample": (spark, small_data),
        "awkward": (cramped_spark, awkward_data),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def compare(name, dataset):
        session, data_dir = datasets[dataset]
        assert_matches_sql(
            QUERIES[name](session, data_dir), get_reference_sql(QUERIES[name]), data_dir
        )

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("first_year", [1961, 1960])
def test_cohort_retention_handles_wide_year_ranges(spark, tmp_path, first_year):
    outlier_visit = ("WALK-IN", date(first_year, 1, 1), 1940)
    data_dir = write_tables(
        tmp_path, visits=[outlier_visit, *make_edge_case_tables()["visits"]]
    )
    query = QUERIES["cohort_retention"]
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)

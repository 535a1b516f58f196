"""Check that corpus queries with reference SQL match DuckDB on columns, types and rows."""

import pytest

from hemoline.catalog import get_reference_sql
from hemoline.llm.queries import (
    host_quality_query,
    jaccard_groups_query,
    repeated_passages_query,
)
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query", [host_quality_query, jaccard_groups_query, repeated_passages_query]
)
def test_query_matches_sql(spark, small_data, query):
    assert_matches_sql(query(spark, small_data), get_reference_sql(query), small_data)

"""Tests that query results are unchanged by repeated loss of shuffle output and cached data."""

import pytest

from shelfcast.llm import queries
from tests.comparison import assert_tables_equal


@pytest.mark.parametrize(
    "query",
    [
        queries.backoff_scores,
        queries.personal_data,
        queries.source_mixture,
        queries.near_duplicate_groups,
        queries.warc_round_trip,
    ],
)
def test_query_returns_same_rows_under_executor_loss(spark, request, small_dir, query):
    baseline = query(spark, small_dir).toArrow()
    request.getfixturevalue("losses")
    assert_tables_equal(query(spark, small_dir), baseline)

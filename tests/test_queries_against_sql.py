"""Tests that every named query expressible in SQL returns the same rows as its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, get_queries_with_sql

QUERIES = get_queries_with_sql()
SESSIONS = {"sample_dir": "spark", "awkward_dir": "crowded_spark", "empty_dir": "spark"}


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since a serial run would leave most cores idle."""

    def compare(session, data_dir, name):
        query, reference_sql = QUERIES[name]
        assert_matches_sql(query(session, data_dir), data_dir, reference_sql)

    tests = request.session.items
    selected_cases = [
        test.callspec.params for test in tests if test.parent is request.node
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(
                compare,
                request.getfixturevalue(SESSIONS[case["data"]]),
                request.getfixturevalue(case["data"]),
                case["name"],
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", SESSIONS)
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()

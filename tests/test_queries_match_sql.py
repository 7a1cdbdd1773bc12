"""Compare catalog queries with their reference SQL on realistic, edge-case and empty datasets."""

import sys

import pytest

from tests.support import assert_rows, run_sql
from tillwatch.plans import get_query_catalog

QUERIES = get_query_catalog()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

EXPECTED_EMPTY_INPUT_ROWS = {
    "approx_active_users": [("all", None, 0, 0)],
}


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("dataset", ["sample_data", "odd_data", "empty_data"])
def test_query_matches_reference_sql(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    expected = run_sql(data_dir, STATEMENTS[name])
    actual_df = QUERIES[name](spark, data_dir)
    assert actual_df.columns == expected.column_names
    assert_rows(actual_df, expected)
    assert (
        expected.num_rows or dataset == "empty_data"
    ), "the tables do not exercise this query"


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_data, name):
    assert_rows(
        QUERIES[name](spark, empty_data), EXPECTED_EMPTY_INPUT_ROWS.get(name, [])
    )

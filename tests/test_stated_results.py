"""Check query results against their reference SQL, where one is defined."""

import sys

import pytest

from flowguard.queries.catalog import discover_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

# Queries that use a different join or aggregation strategy for large inputs.
SIZE_DEPENDENT_QUERIES = [
    "anomaly_host_groups",
    "category_drift",
    "denied_zone_flows",
    "distribution_gap",
    "feature_matrix",
    "horizontal_port_scans",
    "import_backlog",
    "import_time_blocks",
    "reach_from_confirmed_hosts",
    "unseen_address_pairs",
    "unusual_transfers",
]


def assert_query_matches_sql(spark, name, data_dir):
    expected = run_sql(data_dir, REFERENCE_SQL[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_large_input_strategy(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)

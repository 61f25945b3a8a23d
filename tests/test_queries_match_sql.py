"""Test each query that has a reference SQL file against it on sample, edge-case and empty tables."""

import pytest

from claimgraph.plans.registry import discover_queries
from claimgraph.plans.sql import load_sql, find_sql_files
from tests.support.tables import assert_matches_sql, run_with_table_fixtures

QUERIES = discover_queries()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & find_sql_files().keys()))
@run_with_table_fixtures("sample", "odd", "empty")
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(QUERIES[name](spark, folder), load_sql(name), folder)


@pytest.mark.parametrize(
    "name", ["chemicals_causing", "match_questions", "row_lineage", "similar_chemicals"]
)
def test_large_data_plans_match_reference_sql(spark, odd, configure, name):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.optimizer.windowGroupLimitThreshold": 4,
        }
    )
    assert_matches_sql(QUERIES[name](spark, odd), load_sql(name), odd)

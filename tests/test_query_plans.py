"""Test the physical plans of the core jobs for scalability regressions."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from claimgraph.catalog import EXPOSURE
from claimgraph.operators.triplets import extract_raw_triplets, source_triplets, unify
from claimgraph.plans.registry import discover_queries
from claimgraph.sources.dumps import open_dumps

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, sample, configure, monkeypatch):
    """Return a function that collects the plans of a query's intermediate writes and result."""
    configure({"spark.sql.maxMetadataStringLength": 2000})
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def collect_plans(query_name):
        result_df = discover_queries()[query_name](spark, sample)
        return "\n".join([*plans, get_physical_plan(result_df)])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return collect_plans


def test_unifying_all_dumps_uses_one_shuffle(spark, sample):
    assert (
        get_physical_plan(unify(extract_raw_triplets(open_dumps(spark, sample)))).count(
            "Exchange"
        )
        == 1
    )


def test_triplet_scan_prunes_unused_columns(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    plan = get_physical_plan(source_triplets(open_dumps(spark, {EXPOSURE: sample})))
    scanned_columns = re.findall(r"(\w+):", plan.rpartition("ReadSchema: struct")[2])
    assert set(scanned_columns) == {
        "line_no",
        EXPOSURE.label_column,
        *EXPOSURE.roles.values(),
    }


def test_lookup_avoids_shuffle_when_graph_exceeds_broadcast_threshold(
    configure, plans_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 8000})
    plans = plans_of("chemicals_causing")
    assert "EqualTo(predicate,CAUSES)" in plans and "hashpartitioning" not in plans


@pytest.mark.parametrize("name", ["suggest_terms", "learn_missing_links"])
def test_plans_have_no_cross_joins_or_python_udfs(plans_of, name):
    assert not UNSCALABLE_OPERATORS.search(plans_of(name))

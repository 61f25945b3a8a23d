"""Tests for lookup shuffle and write volume on graphs too large to broadcast. Data is synthetic."""

import pytest

from claimgraph.model import EDGE_KEY
from claimgraph.operators.graph import Graph
from claimgraph.operators.joins import skew_join
from claimgraph.operators.lookup import LookupBatch
from claimgraph.plans.learning.question_intent import predict_intents
from claimgraph.scratch import materialize
from tests.support.metrics import measured_work
from tests.support.tables import bag, create_df

N_NODES, N_HEADS, N_EDGES = 2000, 20, 20_000
LOOKUP_SCHEMA = "id int, term string, direction string, predicate string, source string, max_rows int"


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(scope="module")
def graph(spark):
    """Graph where each head has edges to the first 1000 nodes, three with predicate ``RARE``."""
    ids = spark.range(N_NODES).selectExpr("lpad(id, 4, '0') AS id")
    nodes = ids.selectExpr("id AS ontology_id", "'<' || id || '>' AS name")
    edges = spark.range(N_EDGES).selectExpr(
        f"lpad(id % {N_HEADS}, 4, '0')",
        f"lpad(id div {N_HEADS}, 4, '0')",
        f"if(id div {N_HEADS} < 3, 'RARE', 'COMMON')",
        "'lab'",
        "array(string(1000000 + id))",
    )
    return Graph(materialize(nodes), materialize(edges.toDF(*EDGE_KEY, "pubmed_ids")))


def build_head_lookup_batch(spark, graph, predicate, max_rows):
    lookups = [
        (n, f"<{n:04}>", "head", predicate, None, max_rows) for n in range(N_HEADS)
    ]
    return LookupBatch(create_df(spark, LOOKUP_SCHEMA, lookups), graph)


def expected_paper_ids(head, n_papers):
    return [str(1000000 + head + N_HEADS * tail) for tail in range(n_papers)]


def test_edges_with_unrequested_predicates_are_not_shuffled(spark, graph):
    batch = build_head_lookup_batch(spark, graph, "RARE", 10)
    with measured_work(spark) as metrics:
        actual = bag(batch.contexts().select("id", "n_results", "context.evidence"))
    assert actual == bag((n, 3, expected_paper_ids(n, 3)) for n in range(N_HEADS))
    assert metrics.rows_shuffled < 2 * N_NODES
    assert bag(batch.funnel()["n_edges", "n_matches"]) == bag([(1000, 3)] * N_HEADS)


def test_frequent_question_ngrams_are_not_shuffled(spark):
    # In these synthetic questions, only the three n-grams containing the ID are rare.
    n_questions = 5000
    questions = spark.range(n_questions).selectExpr(
        "id AS question_id",
        "if(id % 2 = 0, 'what does', 'what is it') || ' x' || id || ' as far as we know' question",
        "if(id % 2 = 0, 'head', 'tail') AS direction",
        "if(id % 2 = 0, 'CAUSES', 'TREATS') AS predicate",
    )
    with measured_work(spark) as metrics:
        actual = bag(
            predict_intents(questions)["predicted_direction", "predicted_predicate"]
        )
    assert actual == bag([("head", "CAUSES"), ("tail", "TREATS")] * (n_questions // 2))
    assert metrics.rows_shuffled < 16 * n_questions


def test_contexts_join_to_lookups_without_extra_shuffle(spark, graph):
    lookups = [
        (n, "<0001>" if n % 3 else None, "head", "RARE", None, 2) for n in range(3000)
    ]
    contexts = LookupBatch(create_df(spark, LOOKUP_SCHEMA, lookups), graph).contexts()
    plan = contexts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(_route" not in plan.partition("collect_list")[0]
    actual = bag(contexts.select("id", "n_results", "context.evidence"))
    assert actual == bag(
        (n, 2, expected_paper_ids(1, 2)) if n % 3 else (n, 0, []) for n in range(3000)
    )


@pytest.mark.parametrize(("max_rows", "n_results"), [(None, 1000), (300, 300)])
def test_high_limit_lookups_materialize_only_context_matches(
    spark, graph, max_rows, n_results
):
    batch = build_head_lookup_batch(spark, graph, None, max_rows)
    with measured_work(spark) as metrics:
        actual = bag(batch.contexts().select("id", "n_results", "context.evidence"))
    assert actual == bag(
        (n, n_results, expected_paper_ids(n, 20)) for n in range(N_HEADS)
    )
    assert metrics.rows_written <= 2 * 20 * N_HEADS


def test_lookups_sharing_a_term_count_matches_beyond_context_limit(spark, graph):
    params = [
        (1, None, None),
        (1, "COMMON", 150),
        (1, "RARE", 25),
        (2, None, 90),
        (2, "COMMON", 21),
    ]
    lookups = [
        (n, f"<{h:04}>", "head", p, None, limit)
        for n, (h, p, limit) in enumerate(params)
    ]
    contexts = LookupBatch(create_df(spark, LOOKUP_SCHEMA, lookups), graph).contexts()
    assert bag(contexts.select("id", "n_results", "context.evidence")) == bag(
        [
            (0, 1000, expected_paper_ids(1, 20)),
            (1, 150, expected_paper_ids(1, 23)[3:]),
            (2, 3, expected_paper_ids(1, 3)),
            (3, 90, expected_paper_ids(2, 20)),
            (4, 21, expected_paper_ids(2, 23)[3:]),
        ]
    )


def test_skew_join_has_low_shuffle_overhead_per_row(spark):
    n_rows, bytes_per_row = 100_000, []
    left = spark.range(n_rows)
    right = spark.range(0, 2 * n_rows, 2)
    for joined in (left.join(right, "id"), skew_join(left, right, ["id"])):
        with measured_work(spark) as metrics:
            assert joined.count() == n_rows // 2
        bytes_per_row.append(metrics.bytes_shuffled / metrics.rows_shuffled)
    assert bytes_per_row[1] - bytes_per_row[0] < 6

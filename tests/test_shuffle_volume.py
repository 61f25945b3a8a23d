"""Test that whole-graph jobs shuffle few rows per edge, using synthetic graphs and lookups."""

from collections import Counter
from itertools import combinations

import pytest

from claimgraph.model import EDGE_KEY
from claimgraph.operators import adjacency, communities
from claimgraph.operators.graph import Graph
from claimgraph.operators.lookup import LookupBatch
from claimgraph.operators.network import symmetrize_pairs
from claimgraph.plans.evidence import papers
from claimgraph.plans.learning.embeddings import compute_node_embeddings
from claimgraph.scratch import materialize
from tests.support.metrics import measured_work
from tests.support.tables import bag, create_df

N_NODES, N_EDGES = 4000, 20_000
LOOKUP_SCHEMA = "id int, term string, direction string, predicate string, source string, max_rows int"


@pytest.fixture(scope="module")
def graph(spark):
    """Return a graph in which each node is the head of five edges with hash-distributed tails."""
    ids = spark.range(N_NODES).selectExpr("lpad(id, 4, '0') AS id")
    nodes = ids.selectExpr(
        "id AS ontology_id", "'node ' || id AS name", "'A' AS node_type"
    )
    edges = spark.range(N_EDGES).selectExpr(
        "lpad(id div 5, 4, '0')",
        f"lpad(pmod(hash(id), {N_NODES // 5}) * 5 + id % 5, 4, '0')",
        "'P'",
        "'s' || id % 2",
        "if(id % 4 = 0, array('all', 'all'), array('all', string(id div 10)))",
    )
    return Graph(materialize(nodes), materialize(edges.toDF(*EDGE_KEY, "pubmed_ids")))


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_unlimited_lookups_shuffle_only_matching_edges(spark, graph, no_broadcasts):
    lookups = [
        (1, "node 001", "head", None, None, None),
        (2, "node 001", "head", None, "s1", 3),
    ]
    batch = LookupBatch(create_df(spark, LOOKUP_SCHEMA, lookups), graph)
    with measured_work(spark) as metrics:
        actual = bag(batch.matches()["id", "row_no", "head_ontology_id"])
    expected_unlimited = [(1, n + 1, f"001{n // 5}") for n in range(50)]
    assert actual == bag(
        [*expected_unlimited, (2, 1, "0010"), (2, 2, "0010"), (2, 3, "0011")]
    )
    assert metrics.rows_shuffled < N_EDGES


def test_common_term_matches_are_limited_before_join_fanout(
    spark, graph, no_broadcasts
):
    terms = ["node", *("node 0000"[n:] for n in range(6)), "e 000", "de 000", "ode 000"]
    lookups = [(n, term, "head", "P", None, 7) for n, term in enumerate(terms)]
    batch = LookupBatch(create_df(spark, LOOKUP_SCHEMA, lookups), graph)
    with measured_work(spark) as metrics:
        actual = bag(batch.contexts().select("n_results", "context.head_name"))
    head_names = ["node 0000"] * 5 + ["node 0001"] * 2
    assert actual == bag(
        (5, head_names[:5]) if "0000" in term else (7, head_names) for term in terms
    )
    assert metrics.rows_shuffled + metrics.rows_written < 4 * N_EDGES


def test_community_move_step_shuffles_each_link_once(spark, monkeypatch, no_broadcasts):
    pairs = spark.range(200 * 200).selectExpr("id div 200 AS low", "id % 200 AS high")
    links = materialize(
        symmetrize_pairs(pairs.filter("low < high AND hash(low, high) % 3 = 0"))
    )
    rows_shuffled = []
    original_move = communities._move

    def move_with_metrics(*args):
        with measured_work(spark) as metrics:
            result = original_move(*args)
        rows_shuffled.append(metrics.rows_shuffled)
        return result

    monkeypatch.setattr(communities, "_move", move_with_metrics)
    assert communities.find_communities(links, tolerance=1).count() == 200
    assert max(rows_shuffled) < 1.5 * links.count()


def test_splitting_hub_adjacency_lists_does_not_change_communities(spark, monkeypatch):
    pairs = [
        pair
        for start in (0, 6, 12)
        for pair in combinations(range(start, start + 6), 2)
    ]
    pairs += [(n, 18) for n in range(15)]
    links = symmetrize_pairs(
        materialize(create_df(spark, "low bigint, high bigint", pairs))
    )
    baseline = bag(communities.find_communities(links, tolerance=0.05))
    monkeypatch.setattr(adjacency, "_LIST_SIZE", 4)
    monkeypatch.setattr(communities, "_HUB_DEGREE", 5)
    assert bag(communities.find_communities(links, tolerance=0.05)) == baseline
    assert max(Counter(community for _, community in baseline).values()) > 1


def test_first_embedding_step_does_not_shuffle_vectors(spark, graph, no_broadcasts):
    with measured_work(spark) as metrics:
        rows = compute_node_embeddings(graph, steps=1).collect()
    assert len(rows) == N_NODES
    assert all(sum(x * x for x in row.embedding) == pytest.approx(1) for row in rows)
    assert metrics.bytes_shuffled < N_EDGES * 32 * 8


def test_paper_index_task_count_scales_with_edges(spark, graph, monkeypatch):
    monkeypatch.setattr(papers, "_EDGE_BYTES_PER_TASK", 2000, raising=False)
    with measured_work(spark) as metrics:
        counts_by_paper = {
            paper: counts
            for paper, *counts in papers.build_paper_index(graph.edges).collect()
        }
    n_tails = graph.edges.select("tail_ontology_id").distinct().count()
    assert counts_by_paper["all"] == [N_EDGES, N_NODES, n_tails, 2, N_EDGES // 4]
    assert counts_by_paper["0"] == [7, 2, 7, 2, 0]
    assert metrics.most_tasks > 30

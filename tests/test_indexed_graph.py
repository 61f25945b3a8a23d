"""Tests that batch queries on an indexed store prune reads but lose no rows. Data is synthetic."""

import pyarrow.parquet as pq
import pytest

from claimgraph.model import EDGE_SCHEMA, NODE_SCHEMA, QUESTION_SCHEMA
from claimgraph.operators.graph import Graph
from claimgraph.plans.questions.forms import (
    compute_question_coverage,
    build_form_lookups,
)
from claimgraph.plans.sql import load_sql
from claimgraph.sources import indexed_graph
from claimgraph.sources.store import GraphStore, open_graph
from claimgraph.streaming.questions import (
    retrieve_question_contexts,
    open_saved_contexts,
)
from claimgraph.streaming.runner import read_table_stream
from tests.support.metrics import measured_work
from tests.support.stores import ring, stored
from tests.support.tables import (
    create_arrow_table,
    bag,
    create_df,
    create_graph,
    read_rows,
    run_sql,
)

ROUTE_SCHEMA = "term string, ontology_id string, ends array<string>"
RING_SIZE = 200_000


def build_indexed_graph(spark, folder, graph):
    store = stored(spark, folder, graph)
    store.names.build()
    store.ends.build()
    return open_graph(spark, store.location)


@pytest.fixture(scope="module")
def large_ring(spark, tmp_path_factory):
    nodes, edges = ring(spark, RING_SIZE)
    name_expr = "right(conv(string(xxhash64(ontology_id)), 10, 36), 8) AS name"
    graph = Graph(nodes.selectExpr("ontology_id", name_expr, "node_type"), edges)
    return build_indexed_graph(
        spark, tmp_path_factory.mktemp("ring"), Graph(*(df.coalesce(1) for df in graph))
    )


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    """Indexed graph with the path a -> b -> c -> d and a dangling edge out of d."""
    names = dict(a="Lead", b="ΟΔΟΣΑ", c="Gout🧪", d="Zinc", e="Alone")
    nodes = [(node_id, name, "Chemical") for node_id, name in names.items()]
    edges = [
        (head, tail, "CAUSES", "lab", [head]) for head, tail in ("ab", "bc", "cd", "dx")
    ]
    return build_indexed_graph(
        spark, tmp_path_factory.mktemp("chain"), create_graph(spark, nodes, edges)
    )


def test_lookup_batch_reads_small_fraction_of_large_store(spark, large_ring):
    nodes = large_ring.nodes.filter("ontology_id IN ('N7', 'N70000')").collect()
    question_rows = [
        dict(question_id=n, term=node.name, direction=direction)
        for n, (node, direction) in enumerate(zip(nodes, ("head", "tail")))
    ]
    questions = create_df(spark, QUESTION_SCHEMA, question_rows)
    with measured_work(spark) as index_metrics:
        actual = bag(build_form_lookups(questions, large_ring).matches())
    with measured_work(spark) as scan_metrics:
        assert actual == bag(
            build_form_lookups(questions, Graph(*large_ring)).matches()
        )
    assert len(actual) == 2 and index_metrics.rows_read < RING_SIZE / 10
    assert scan_metrics.rows_read > 2 * RING_SIZE


@pytest.mark.parametrize(
    ("routes", "nodes", "heads"),
    [
        ([("lead", None, ["head", "head"]), ("lone", None, ["tail"])], "abce", "ab"),
        ([("ut🧪", None, ["tail"]), (None, "d", ["head"])], "bcd", "bd"),
        ([(None, "a", []), (None, "absent", [])], "a", ""),
        ([("LEAD", None, ["head"])], "", ""),
        ([], "", ""),
        ([("lead", None, ["head"]), ("le", None, ["head"])], "abcde", "abcd"),
        ([(None, None, [])], "abcde", "abcd"),
    ],
)
def test_reached_by_returns_reachable_subgraph(spark, chain, routes, nodes, heads):
    subgraph = chain.reached_by(create_df(spark, ROUTE_SCHEMA, routes))
    assert bag(subgraph.nodes.select("ontology_id")) == bag(zip(nodes))
    assert bag(subgraph.edges.select("head_ontology_id")) == bag(zip(heads))


def test_routes_exceeding_key_limit_fall_back_to_full_graph(spark, chain, monkeypatch):
    monkeypatch.setattr(indexed_graph, "MOST_KEYS", 1)
    subgraph = chain.reached_by(
        create_df(spark, ROUTE_SCHEMA, [(None, "a", ["head", "head"])])
    )
    assert list(map(bag, subgraph)) == list(map(bag, chain))


def test_edge_case_lookups_match_reference_sql_without_full_scan(
    spark, odd, tmp_path, monkeypatch
):
    graph = build_indexed_graph(spark, tmp_path, open_graph(spark, odd))
    monkeypatch.setattr(graph, "_read", lambda: pytest.fail("the whole graph was read"))
    question_rows = read_rows(odd, "questions")
    question_rows = [
        row for row in question_rows if len((row["term"] or "").strip()) not in (1, 2)
    ]
    questions = create_df(spark, QUESTION_SCHEMA, question_rows)
    ids = {row["question_id"] for row in question_rows}
    results = {
        "match_questions": build_form_lookups(questions, graph).matches(),
        "question_coverage": compute_question_coverage(questions, graph),
    }
    for name, result in results.items():
        expected = [row for row in run_sql(load_sql(name), odd)[1] if row[0] in ids]
        assert expected and bag(result) == bag(expected)


def test_question_stream_sees_rows_merged_after_graph_is_opened(spark, tmp_path):
    graph = build_indexed_graph(spark, tmp_path / "store", create_graph(spark, [], []))
    store = GraphStore.open(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    stream = read_table_stream(spark, str(input_dir), QUESTION_SCHEMA)

    def process_question(question_id):
        question = dict(question_id=question_id, term="lead", direction="head")
        pq.write_table(
            create_arrow_table(QUESTION_SCHEMA, [question]),
            input_dir / f"{question_id}.parquet",
        )
        retrieve_question_contexts(
            stream, graph, output_dir, str(tmp_path / "progress")
        ).awaitTermination()

    process_question(1)
    store.add_nodes(create_df(spark, NODE_SCHEMA, [("C", "Lead"), ("D", "Gout")]))
    store.add_edges(create_df(spark, EDGE_SCHEMA, [("C", "D", "CAUSES", "lab", [])]))
    process_question(2)
    actual = (
        open_saved_contexts(spark, output_dir).read().select("question_id", "n_results")
    )
    assert bag(actual) == bag([(1, 0), (2, 1)])

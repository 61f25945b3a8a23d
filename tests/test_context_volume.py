"""Context retrieval must shuffle and write rows in proportion to matches. All data is synthetic."""

from datetime import UTC, datetime
from random import Random
from string import ascii_lowercase

import pytest

from claimgraph.model import QUESTION_SCHEMA
from claimgraph.plans.questions.forms import build_form_lookups
from claimgraph.plans.registry import discover_queries
from claimgraph.sources.store import open_graph
from claimgraph.sources.tables import read_table
from claimgraph.streaming.questions import (
    retrieve_question_contexts,
    open_saved_contexts,
)
from claimgraph.streaming.runner import read_table_stream
from tests.support.metrics import measured_work
from tests.support.tables import bag, write_tables

NAMES = ["".join(Random(n).choices(ascii_lowercase, k=120)) for n in range(200)]
TERMS = [name[n : 2 * n + 7] for n, name in enumerate(NAMES[:30])]
N_LETTERS, N_PREDICATES = sum(map(len, NAMES)), 5
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)
QUESTIONS = [
    (n, NOON, f"What does {term} cause?", term, "head", "CAUSES")
    for n, term in enumerate(TERMS)
]


@pytest.fixture
def folder(tmp_path, configure):
    """Write tables where each term matches one long-named node that has one CAUSES edge.

    Automatic broadcast joins are disabled.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    query_template = (
        "MATCH (h)-[r:RELATES_TO]->(t) WHERE toLower(h.name) CONTAINS '{}' "
        "AND r.predicate = 'CAUSES' RETURN t.name LIMIT 10"
    )
    replies = [
        (n, n, NOON, "query", query_template.format(term))
        for n, term in enumerate(TERMS)
    ]
    replies += [(100 + n, n, NOON, "answer", "See 1234567.") for n in range(len(TERMS))]
    predicates = ["CAUSES", *(f"P{n}" for n in range(1, N_PREDICATES))]
    edges = [
        (f"N{n}", "N199", predicate, "lab", ["1234567"])
        for n in range(40)
        for predicate in predicates
    ]
    return write_tables(
        tmp_path / "tables",
        stored_nodes=[(f"N{n}", name, "Chemical") for n, name in enumerate(NAMES)],
        stored_edges=edges,
        questions=QUESTIONS,
        model_replies=replies,
    )


def expected_per_question(value):
    return bag((n, value) for n in range(len(TERMS)))


def test_term_with_single_lookup_materializes_only_filtered_edges(spark, folder):
    batch = build_form_lookups(
        read_table(spark, folder, "questions"), open_graph(spark, folder)
    )
    with measured_work(spark) as metrics:
        assert bag(
            batch.contexts()["question_id", "n_results"]
        ) == expected_per_question(1)
    assert metrics.rows_written < N_PREDICATES * len(TERMS)


def test_streaming_retrieval_avoids_per_character_shuffle(spark, folder, tmp_path):
    input_dir = write_tables(tmp_path / "inbox", questions=QUESTIONS)
    output_dir = str(tmp_path / "output")
    stream_df = read_table_stream(spark, input_dir, QUESTION_SCHEMA)
    graph = open_graph(spark, folder)
    with measured_work(spark) as metrics:
        retrieve_question_contexts(
            stream_df, graph, output_dir, str(tmp_path / "progress")
        ).awaitTermination()
    contexts_df = open_saved_contexts(spark, output_dir).read()
    assert bag(contexts_df["question_id", "n_results"]) == expected_per_question(1)
    assert metrics.rows_shuffled < N_LETTERS / 4


@pytest.mark.parametrize(
    ("query", "column", "value"),
    [
        ("free_text_contexts", "n_results", 1),
        ("question_contexts", "n_results", 1),
        ("answer_prompts", "n_context", 1),
    ],
)
def test_batch_queries_avoid_per_character_shuffle(spark, folder, query, column, value):
    with measured_work(spark) as metrics:
        actual = bag(discover_queries()[query](spark, folder)["question_id", column])
    assert actual == expected_per_question(value)
    assert metrics.rows_shuffled < N_LETTERS / 4

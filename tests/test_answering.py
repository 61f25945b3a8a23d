"""Tests for prompts, model calls and ad hoc queries. All questions and replies are synthetic."""

import io
import json
import time
import urllib.request

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import col

from claimgraph.functions.prompts import lookup_as_query
from claimgraph.model import PREDICATES, SAMPLE_LOOKUPS, Lookup
from claimgraph.operators.completion import create_chat_client, with_model_replies
from claimgraph.operators.lookup import match_edges
from claimgraph.plans.questions import ad_hoc, queries
from claimgraph.plans.sql import load_sql
from tests.support.tables import bag, create_df, create_graph, read_rows, run_sql


@pytest.fixture
def graph(spark):
    return create_graph(
        spark,
        [
            ("C1", "Lead", "Chemical"),
            ("C2", "Zinc", "Chemical"),
            ("D1", "Alopecia", "Disease"),
        ],
        [
            ("C1", "D1", "CAUSES", "lab", ["1000001", "1000002"]),
            ("C2", "D1", "TREATS", "lab", []),
            ("C1", "gone", "CAUSES", "lab", ["1000003"]),
        ],
    )


def test_query_prompts_end_with_verbatim_question(spark, odd):
    questions = {
        row["question_id"]: row["question"] for row in read_rows(odd, "questions")
    }
    prompts = dict(queries.query_prompts(spark, odd).collect())
    assert prompts.keys() == questions.keys()
    suffixes = {
        n: f"\nQuestion: {question}\nCypher:" for n, question in questions.items()
    }
    [preamble] = {prompts[n].removesuffix(suffix) for n, suffix in suffixes.items()}
    schema_terms = [
        "name",
        "node_type",
        "RELATES_TO",
        "predicate",
        "pubmed_ids",
        "source",
        *PREDICATES,
    ]
    examples = [*SAMPLE_LOOKUPS, *map(lookup_as_query, SAMPLE_LOOKUPS.values())]
    assert all(text in preamble for text in [*schema_terms, *examples, "markdown"])


def test_answer_prompts_contain_question_and_context(spark, odd):
    prompts = {
        row.question_id: row for row in queries.answer_prompts(spark, odd).collect()
    }
    _, contexts = run_sql(load_sql("question_contexts"), odd)
    assert len(prompts) == len(contexts)
    for question_id, question, _, context, _ in contexts:
        prefix = (
            f"You are a helpful biomedical research assistant.\n\nA user asked: {question}\n\n"
            "The knowledge graph returned these results:\n"
        )
        suffix = (
            "\n\nWrite a clear, concise answer based only on these results. \n"
            "For each finding mention the PubMed evidence if available.\n"
            "If no results were found, say so clearly.\n"
        )
        _, n_context, prompt = prompts[question_id]
        assert json.loads(prompt.removeprefix(prefix).removesuffix(suffix)) == context
        assert n_context == len(context)


def test_single_lookup_applies_filters_and_limit(graph):
    def collect_heads(*fields):
        return (
            match_edges(graph, Lookup(*fields)).select("row_no", "head_name").collect()
        )

    assert collect_heads("pec", "tail") == [(1, "Lead"), (2, "Zinc")]
    assert collect_heads("pec", "tail", "TREATS", "lab") == [(1, "Zinc")]
    assert (
        collect_heads("pec", "tail", None, None, 1)
        == collect_heads("lead", "head")
        == [(1, "Lead")]
    )
    assert (
        collect_heads("pec", "tail", None, "elsewhere")
        == collect_heads("pec", "tail", None, None, -1)
        == []
    )
    with pytest.raises(ValueError, match="direction"):
        Lookup("lead", "sideways")


def test_each_distinct_prompt_is_sent_once(spark, tmp_path):
    call_log = tmp_path / "calls"

    def fake_model(prompt):
        with call_log.open("a") as file:
            file.write(prompt)
        return prompt.upper()

    replies_df = with_model_replies(
        create_df(spark, "text string", "abaab"), col("text"), fake_model
    )
    assert bag(replies_df) == bag(replies_df) == bag(zip("abaab", "ABAAB"))
    assert sorted(call_log.read_text()) == ["a", "b"]


def test_raises_when_all_model_calls_fail(spark):
    with pytest.raises(RuntimeError, match="2 of 2 model calls failed.*KeyError"):
        with_model_replies(
            create_df(spark, "text string", "ab"),
            col("text"),
            lambda prompt: {}[prompt],
        )


def test_chat_client_retries_on_connection_errors(monkeypatch):
    requests = []

    def flaky_server(request, timeout):
        requests.append(request)
        if len(requests) != 2:
            raise ConnectionResetError
        return io.BytesIO(b'{"choices": [{"message": {"content": "pong"}}]}')

    monkeypatch.setattr(urllib.request, "urlopen", flaky_server)
    monkeypatch.setattr(time, "sleep", lambda seconds: None)
    client = create_chat_client("http://model.invalid/", "small")
    assert client("ping") == "pong"
    assert requests[0].full_url == "http://model.invalid/v1/chat/completions"
    assert json.loads(requests[0].data)["messages"] == [
        {"role": "user", "content": "ping"}
    ]
    with pytest.raises(ConnectionResetError):
        client("ping")
    assert len(requests) == 5


def test_ad_hoc_sql_supports_multi_hop_joins_and_rejects_writes(spark, graph):
    antidotes_sql = """SELECT cure.head_name
                   FROM relations harm JOIN relations cure USING (tail_ontology_id)
                   WHERE harm.head_name = :chemical AND cure.predicate = 'TREATS'"""
    assert bag(ad_hoc.run_sql(graph, antidotes_sql, {"chemical": "Lead"})) == bag(
        [("Zinc",)]
    )
    assert ad_hoc.run_sql(graph, antidotes_sql, {"chemical": "' OR true --"}).isEmpty()
    for statement in ("DROP VIEW nodes", "INSERT INTO edges SELECT * FROM edges"):
        with pytest.raises(ParseException):
            ad_hoc.run_sql(graph, statement)
    assert not spark.catalog.tableExists("nodes")

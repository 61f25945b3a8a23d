"""Streaming jobs for questions and model replies."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.streaming import StreamingQuery

from claimgraph.operators.graph import Graph
from claimgraph.operators.joins import anti_join, union_all
from claimgraph.operators.lookup import CONTEXT_FIELDS, nodes_with_terms
from claimgraph.operators.ranking import keep_first_per_key
from claimgraph.plans.questions.forms import build_form_lookups
from claimgraph.scratch import materialize, scratch_path
from claimgraph.sources.indexed_graph import IndexedGraph
from claimgraph.sources.ledger import Ledger
from claimgraph.streaming.runner import start

REPLY_TIMEOUT = timedelta(minutes=10)


def open_saved_contexts(spark: SparkSession, output: str) -> Ledger:
    """Open the output table that ``retrieve_question_contexts`` appends to."""
    context_fields = ", ".join(f"{name} string" for name in CONTEXT_FIELDS)
    question_fields = "question_id bigint, asked_at timestamp"
    return Ledger(
        spark,
        output,
        f"{question_fields}, n_results bigint, context array<struct<{context_fields}>>",
    )


def open_reply_latencies(spark: SparkSession, output: str) -> Ledger:
    """Open the output table that ``join_questions_with_replies`` upserts into."""
    schema = "question_id bigint, reply_id bigint, wait_micros bigint"
    return Ledger(spark, output, schema, ("question_id",))


class _CachedTermMatcher:
    """Match terms against a static set of nodes, scanning node names only on cache misses."""

    def __init__(self, spark: SparkSession):
        hit_schema = "term string, ontology_id string, name string"
        self._seen = Ledger(spark, scratch_path(spark, "terms"), "term string")
        self._hits = Ledger(spark, scratch_path(spark, "hits"), hit_schema, ("term",))

    def __call__(self, nodes: DataFrame, terms: DataFrame) -> DataFrame:
        uncached_terms = self._seen.append(
            anti_join(terms, self._seen.read(), ["term"])
        )
        if uncached_terms.inputFiles():
            self._hits.append(nodes_with_terms(nodes, uncached_terms))
        return self._hits.read_keys(terms)


def retrieve_question_contexts(
    questions: DataFrame,
    graph: Graph,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Retrieve and write the context of each incoming question for the answering model.

    With an indexed store, each micro-batch reads the reachable part of the current graph. Any other
    graph is static, so term-to-node matches are cached across batches.
    """
    spark = questions.sparkSession
    table = open_saved_contexts(spark, output)
    term_matcher = (
        nodes_with_terms
        if isinstance(graph, IndexedGraph)
        else _CachedTermMatcher(spark)
    )

    def append_contexts(batch_df: DataFrame, tag: str) -> None:
        table.append(
            build_form_lookups(
                batch_df, graph, "asked_at", match=term_matcher
            ).contexts(),
            tag,
        )

    return start(questions, append_contexts, checkpoint, every)


def join_questions_with_replies(
    questions: DataFrame,
    replies: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    timeout: timedelta = REPLY_TIMEOUT,
    n_salts: int = 4,
) -> StreamingQuery:
    """Record each question's earliest answer within ``timeout`` and its latency, or null if none.

    Matching uses event time only, so either side may arrive arbitrarily late and no watermark is
    set. An outer join would therefore never emit unmatched questions. Instead, each question is
    written as unanswered on arrival and upserted whenever the inner join finds an earlier answer.

    To limit skew, a question's replies are split into time buckets and salted with ``n_salts``
    values. The join state holds each question once per salt, so ``n_salts`` must not change for an
    existing checkpoint.
    """
    table = open_reply_latencies(questions.sparkSession, output)
    timeout_micros = timeout // timedelta(microseconds=1)
    question_times = questions.selectExpr(
        "question_id", "unix_micros(asked_at) AS asked"
    )
    answers = replies.filter("kind = 'answer' AND reply IS NOT NULL").selectExpr(
        "question_id", "reply_id", "unix_micros(replied_at) AS replied"
    )
    salt_expr = f"pmod(hash(reply_id), {n_salts}) AS lane"
    salted_answers = answers.selectExpr(
        "*", f"replied div {timeout_micros} AS slot", salt_expr
    )
    time_buckets_expr = f"sequence(asked div {timeout_micros}, (asked + {timeout_micros}) div {timeout_micros})"
    matched_answers = (
        question_times.selectExpr("*", f"explode({time_buckets_expr}) AS slot")
        .selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS lane")
        .join(salted_answers, ["question_id", "slot", "lane"])
        .selectExpr("question_id", "reply_id", "replied - asked AS wait_micros")
        .filter(f"wait_micros BETWEEN 0 AND {timeout_micros}")
    )

    def upsert_earliest_answers(batch_df: DataFrame, tag: str) -> None:
        incoming_df = materialize(batch_df)
        combined_df = table.read_keys(incoming_df).unionByName(incoming_df)
        earliest_first = [asc_nulls_last("wait_micros"), "reply_id"]
        table.upsert(keep_first_per_key(combined_df, table.key, earliest_first), tag)

    updates = union_all([matched_answers, question_times.select("question_id")])
    return start(updates, upsert_earliest_answers, checkpoint, every)

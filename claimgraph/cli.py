"""Build and query a knowledge graph with evidence provenance on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimgraph.catalog import SOURCES
from claimgraph.model import (
    EDGE_ENDPOINTS,
    FEED_SCHEMA,
    GRAPH_QUERY_SCHEMA,
    QUESTION_SCHEMA,
    REPLY_SCHEMA,
    Lookup,
)
from claimgraph.operators.completion import create_chat_client
from claimgraph.plans.identity.repair import remap_name_keyed_edges
from claimgraph.plans.loading import jobs as loading
from claimgraph.plans.questions import ad_hoc, answering, query_log
from claimgraph.plans.registry import discover_queries
from claimgraph.plans.triplets import jobs as triplets
from claimgraph.session import build_session
from claimgraph.sources.exports import write_graph_csv
from claimgraph.sources.landing import land_files
from claimgraph.sources.ledger import Ledger, list_committed_writes
from claimgraph.sources.store import GraphStore, run_lookup, open_graph
from claimgraph.streaming import dump_files
from claimgraph.streaming import feed as feed_streams, questions as question_streams
from claimgraph.streaming.runner import read_table_stream

_SOURCES_BY_TABLE = {source.table: source for source in SOURCES}
_FEED_JOBS = {
    "merge": feed_streams.merge_feed,
    "unify": feed_streams.unify_feed,
    "count": feed_streams.count_feed,
    "pool": feed_streams.pool_evidence,
}
# Extra ``add_argument`` options for parameters that are not plain strings.
_ARGUMENTS = {
    "dump": {"choices": _SOURCES_BY_TABLE},
    "job": {"choices": _FEED_JOBS},
    "direction": {"choices": EDGE_ENDPOINTS},
    "limit": {"type": int},
    "parameters": {"type": json.loads, "metavar": "JSON"},
    "name": {"choices": sorted(discover_queries())},
    "question": {"nargs": "+"},
    "submitted": {"nargs": "+"},
    "typed_headers": {"action": "store_true"},
}
_COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register a function as a subcommand. Its keyword-only parameters become options."""
    _COMMANDS.append(function)
    return function


@command
def land(spark: SparkSession, delivery: str, raw: str) -> DataFrame:
    """Decompress the delivered gzip files that are not yet in the raw directory."""
    return land_files(spark, delivery, raw)


@command
def extract(spark: SparkSession, dump: str, raw: str, output: str) -> dict:
    """Extract triplets from one dump."""
    return triplets.extract_source(spark, _SOURCES_BY_TABLE[dump], raw, output).counts


@command
def unify(spark: SparkSession, raw: str, output: str) -> dict:
    """Extract unified triplets from all dumps and write them as Parquet, JSON Lines and CSV."""
    return triplets.unify_dumps(spark, raw, output).counts


@command
def validate(spark: SparkSession, feed: str, output: str) -> dict:
    """Validate submitted triplets and split them into accepted and rejected records."""
    return triplets.validate_feed(
        spark.read.schema(FEED_SCHEMA).parquet(feed), output
    ).counts


@command
def import_triplets(spark: SparkSession, submitted: list, output: str) -> dict:
    """Validate the triplets in CSV or JSON Lines files, directories or saved exports."""
    return triplets.import_files(spark, submitted, output).counts


@command
def export_feed(spark: SparkSession, feed: str, output: str) -> str:
    """Export the valid submitted triplets as JSON Lines."""
    return triplets.export_feed(spark.read.schema(FEED_SCHEMA).parquet(feed), output)


@command
def load(spark: SparkSession, raw: str, store: str) -> None:
    """Merge all dumps into a graph store, creating it if it does not exist."""
    loading.load_dumps(spark, raw, store)


@command
def load_delivery(spark: SparkSession, delivery: str, raw: str, store: str) -> None:
    """Land the delivered gzip files and merge all dumps into a graph store."""
    loading.load_delivery(spark, delivery, raw, store)


@command
def resume(spark: SparkSession, raw: str, store: str) -> DataFrame:
    """Resume a load, skipping the dumps that are already fully loaded into the store."""
    return loading.resume_load(spark, raw, store)


@command
def refresh(spark: SparkSession, dump: str, raw: str, store: str) -> None:
    """Replace the stored edges of one source with those from its new dump."""
    loading.replace_source(spark, _SOURCES_BY_TABLE[dump], raw, store)


@command
def merge(spark: SparkSession, feed: str, store: str) -> None:
    """Merge valid submitted triplets from Parquet or an accepted-triplets table into the store."""
    if list_committed_writes(spark, feed):
        loading.merge_feed(Ledger(spark, feed, FEED_SCHEMA).read(), store)
    else:
        loading.merge_feed(spark.read.schema(FEED_SCHEMA).parquet(feed), store)


@command
def reunite(spark: SparkSession, store: str) -> DataFrame:
    """Remap the edges of name-keyed nodes to their canonical IDs and list the changes."""
    return remap_name_keyed_edges(spark, store).filter("n_moved > 0")


@command
def restore(spark: SparkSession, snapshot: str, store: str) -> None:
    """Restore a store from another store or from the stored_nodes and stored_edges tables."""
    graph = open_graph(spark, snapshot)
    GraphStore.create(spark, store).restore(graph)


@command
def compact(spark: SparkSession, store: str) -> list:
    """Compact a store's writes into one and list the obsolete directories."""
    return GraphStore.open(spark, store).compact()


@command
def index_names(spark: SparkSession, store: str) -> None:
    """Index a store's nodes by name. Lookups then use the index, and merges update it."""
    GraphStore.open(spark, store).names.build()


@command
def index_edges(spark: SparkSession, store: str) -> None:
    """Index a store's edges by endpoint. Lookups then use the index, and all jobs update it."""
    GraphStore.open(spark, store).ends.build()


@command
def export_graph(
    spark: SparkSession, store: str, output: str, *, typed_headers: bool = False
) -> dict:
    """Export a store as CSV files for bulk import into a graph database."""
    return write_graph_csv(open_graph(spark, store), output, typed_headers)


@command
def summary(spark: SparkSession, store: str) -> DataFrame:
    """Count the nodes and edges of a store."""
    return open_graph(spark, store).summary()


@command
def lookup(
    spark: SparkSession,
    store: str,
    direction: str,
    term: str,
    *,
    predicate: str | None = None,
    source: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """List the edges whose head or tail name contains a search term."""
    return run_lookup(
        spark, store, Lookup(term.strip().lower(), direction, predicate, source, limit)
    )


@command
def sql(
    spark: SparkSession, store: str, text: str, *, parameters: dict | None = None
) -> DataFrame:
    """Run a read-only Spark SQL query against the nodes, edges and relations views."""
    return ad_hoc.run_sql(open_graph(spark, store), text, parameters)


@command
def run_queries(
    spark: SparkSession, store: str, queries: str, output: str
) -> DataFrame:
    """Run logged path queries, save their result rows and show the outcome of each."""
    log_df = (
        spark.read.schema(GRAPH_QUERY_SCHEMA)
        .parquet(queries)
        .selectExpr("'log' AS origin", "*")
    )
    return query_log.run_query_log(log_df, open_graph(spark, store), output)["outcomes"]


@command
def ask(
    spark: SparkSession,
    store: str,
    question: list,
    *,
    url: str,
    model: str,
    output: str = "",
) -> DataFrame:
    """Answer free-text questions with a language model; --output also saves all result rows."""
    questions_df = spark.createDataFrame(
        enumerate(question, 1), "question_id bigint, question string"
    )
    graph = open_graph(spark, store)
    answers_df = answering.answer_with_model(
        questions_df, graph, create_chat_client(url, model)
    )
    return (
        answering.save_path_answers(answers_df, graph, output)["answers"]
        if output
        else answers_df
    )


@command
def answer(
    spark: SparkSession, store: str, questions: str, replies: str, *, output: str = ""
) -> DataFrame:
    """Answer questions from logged model replies; --output also saves all result rows."""
    questions_df = spark.read.schema(QUESTION_SCHEMA).parquet(questions)
    replies_df = spark.read.schema(REPLY_SCHEMA).parquet(replies)
    graph = open_graph(spark, store)
    answers_df = answering.answer_from_log(questions_df, replies_df, graph)
    return (
        answering.save_answers(answers_df, graph, output)["answers"]
        if output
        else answers_df
    )


@command
def query(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a report or an analysis on a store, a raw directory or a directory of tables."""
    return discover_queries()[name](spark, folder)


@command
def watch_dumps(
    spark: SparkSession,
    landing: str,
    store: str,
    *,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge dump files into the store as they arrive."""
    return dump_files.merge_dump_files(spark, landing, store, checkpoint, every)


@command
def watch_feed(
    spark: SparkSession,
    job: str,
    feed: str,
    target: str,
    *,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream incoming triplets into a store (merge, pool) or a table (unify, count)."""
    return _FEED_JOBS[job](
        read_table_stream(spark, feed, FEED_SCHEMA), target, checkpoint, every
    )


@command
def watch_questions(
    spark: SparkSession,
    questions: str,
    store: str,
    output: str,
    *,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Retrieve and write the context for each incoming question."""
    questions_df = read_table_stream(spark, questions, QUESTION_SCHEMA)
    graph = open_graph(spark, store)
    return question_streams.retrieve_question_contexts(
        questions_df, graph, output, checkpoint, every
    )


@command
def watch_replies(
    spark: SparkSession,
    questions: str,
    replies: str,
    output: str,
    *,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join the question and reply streams and record the response latencies."""
    questions_df = read_table_stream(spark, questions, QUESTION_SCHEMA)
    replies_df = read_table_stream(spark, replies, REPLY_SCHEMA)
    return question_streams.join_questions_with_replies(
        questions_df, replies_df, output, checkpoint, every
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimgraph", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        name = function.__name__.replace("_", "-")
        signature = inspect.signature(function)
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        for parameter in list(signature.parameters.values())[1:]:
            arg_options = _ARGUMENTS.get(parameter.name, {})
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(parameter.name, **arg_options)
            elif parameter.default is parameter.empty:
                subparser.add_argument(flag, required=True, **arg_options)
            else:
                subparser.add_argument(flag, default=parameter.default, **arg_options)
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--save", help="write all rows to this new Parquet folder"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. For a DataFrame result, show the first rows unless --save is given."""
    arguments = vars(_build_parser().parse_args(argv))
    function = arguments.pop("function")
    save_path = arguments.pop("save", None)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimgraph").setLevel(logging.INFO)

    result = function(SparkSession.getActiveSession() or build_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif save_path:
        result.write.parquet(save_path)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2))

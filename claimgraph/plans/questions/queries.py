"""Lookup and question answering queries that run on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, to_json

from claimgraph.catalog import EXPOSURE
from claimgraph.functions.prompts import build_answer_prompt, build_query_prompt
from claimgraph.model import Lookup
from claimgraph.operators.joins import union_all
from claimgraph.operators.lookup import CONTEXT_ROWS
from claimgraph.plans.questions import ad_hoc, forms, query_log
from claimgraph.scratch import scratch_path
from claimgraph.sources.store import (
    run_lookup,
    open_edges,
    open_graph,
    open_nodes,
    create_scratch_store,
)
from claimgraph.sources.tables import read_table

_COUNTERACTING_CHEMICALS_SQL = """
    SELECT cure.head_ontology_id AS chemical_id, cure.head_name AS chemical,
           count(DISTINCT cure.tail_ontology_id) AS n_outcomes
    FROM relations cure
    SEMI JOIN relations harm
        ON harm.tail_ontology_id = cure.tail_ontology_id
        AND contains(lower(harm.head_name), :term)
        AND harm.predicate IN ('CAUSES', 'MARKER_MECHANISM')
    WHERE cure.predicate = 'TREATS'
    GROUP BY ALL"""


def index_node_names(spark: SparkSession, folder: str) -> DataFrame:
    """Build the name index on a scratch copy of the nodes and return the name count per n-gram."""
    store = create_scratch_store(spark)
    store.nodes.replace(open_nodes(spark, folder))
    return store.names.build()


def chemicals_causing(
    spark: SparkSession, folder: str, term: str = "alopecia"
) -> DataFrame:
    """Return the first ten chemicals that cause an outcome matching ``term``, with evidence."""
    matches = run_lookup(spark, folder, Lookup(term, "tail", "CAUSES"))
    return matches.selectExpr("int(row_no)", "head_name AS chemical", "evidence")


def chemicals_treating(
    spark: SparkSession, folder: str, term: str = "diabet"
) -> DataFrame:
    """Return the first ten chemicals that treat an outcome matching ``term``, with evidence."""
    matches = run_lookup(spark, folder, Lookup(term, "tail", "TREATS"))
    return matches.selectExpr("int(row_no)", "head_name AS chemical", "evidence")


def outcomes_of_chemical(
    spark: SparkSession, folder: str, term: str = "lead"
) -> DataFrame:
    """Return the first ten outcomes of chemicals with ``term`` in their name, for any predicate."""
    matches = run_lookup(spark, folder, Lookup(term, "head"))
    return matches.selectExpr(
        "int(row_no)", "tail_name AS disease", "predicate AS relationship", "evidence"
    )


def source_edges_of_term(
    spark: SparkSession, folder: str, term: str = "lead", source: str = EXPOSURE.name
) -> DataFrame:
    """Return all edges from ``source`` for chemicals with ``term`` in their name, in order."""
    lookup = Lookup(term, "head", source=source, max_rows=None)
    return run_lookup(spark, folder, lookup)


def match_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Run each question's lookup and return its matches, up to its row limit."""
    lookups = forms.build_form_lookups(
        read_table(spark, folder, "questions"), open_graph(spark, folder)
    )
    return lookups.matches().withColumn("row_no", col("row_no").cast("int"))


def question_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each question's first 20 matches into a context array, empty if there are none."""
    graph = open_graph(spark, folder)
    lookups = forms.build_form_lookups(
        read_table(spark, folder, "questions"), graph, "question"
    )
    return lookups.contexts().withColumn("truncated", col("n_results") > CONTEXT_ROWS)


def question_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the graph can answer each question and, if not, why."""
    return forms.compute_question_coverage(
        read_table(spark, folder, "questions"), open_graph(spark, folder)
    )


def answers_gained_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the questions that gain matches from merging the feed and are worth rerunning."""
    questions, feed = (
        read_table(spark, folder, name) for name in ("questions", "triplet_feed")
    )
    return forms.find_questions_improved_by_merge(
        questions, open_graph(spark, folder), feed
    )


def suggest_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to three similar node names for each unmatched term, such as a misspelling."""
    return forms.suggest_spelling_corrections(
        read_table(spark, folder, "questions"), open_nodes(spark, folder)
    )


def query_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the prompts that ask a model to translate each question into a graph query."""
    questions = read_table(spark, folder, "questions")
    return questions.select(
        "question_id", build_query_prompt("question").alias("prompt")
    )


def answer_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the prompts that ask a model to answer each question from its context."""
    return question_contexts(spark, folder).select(
        "question_id",
        size("context").alias("n_context"),
        build_answer_prompt("question", to_json("context")).alias("prompt"),
    )


def counteracting_chemicals(
    spark: SparkSession, folder: str, term: str = "lead"
) -> DataFrame:
    """Find chemicals that treat outcomes caused or marked by chemicals matching ``term`` (two hops)."""
    return ad_hoc.run_sql(
        open_graph(spark, folder), _COUNTERACTING_CHEMICALS_SQL, {"term": term}
    )

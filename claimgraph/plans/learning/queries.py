"""Entry points that train and apply the models on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimgraph.catalog import CHEM_DISEASE
from claimgraph.model import DEFAULT_MAX_ROWS
from claimgraph.operators.lookup import LookupBatch
from claimgraph.plans.learning.embeddings import compute_node_embeddings
from claimgraph.plans.learning.evidence_kind import predict_treatment_probabilities
from claimgraph.plans.learning.missing_links import (
    predict_missing_links,
    with_confirmed_flag,
)
from claimgraph.plans.learning.question_intent import ANY_PREDICATE, predict_intents
from claimgraph.plans.learning.question_terms import predict_lookups
from claimgraph.sources.dumps import require_dump
from claimgraph.sources.store import open_graph
from claimgraph.sources.tables import read_table


def learn_missing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ten new diseases per chemical from the stored graph and check them in the new dump."""
    predictions = predict_missing_links(open_graph(spark, folder))
    return with_confirmed_flag(
        predictions, read_table(spark, folder, CHEM_DISEASE.table)
    )


def learn_evidence_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each chemical-disease pair is therapeutic rather than a marker."""
    return predict_treatment_probabilities(require_dump(spark, folder, CHEM_DISEASE))


def learn_question_intent(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each question's direction and predicate from its text, without an external model."""
    return predict_intents(read_table(spark, folder, "questions"))


def learn_question_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each question's term, direction and predicate, and compare them with its form."""
    return predict_lookups(read_table(spark, folder, "questions"))


def learn_node_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 32-dimensional embedding for each linked node, for similarity search."""
    return compute_node_embeddings(open_graph(spark, folder))


def free_text_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieve each question's context using its predicted lookup, whether or not it has a form."""
    predictions = learn_question_lookups(spark, folder).selectExpr(
        "question_id",
        "held_out",
        "predicted_term AS term",
        "predicted_direction AS direction",
        f"nullif(predicted_predicate, '{ANY_PREDICATE}') AS predicate",
    )
    lookups = predictions.selectExpr(
        "*",
        "struct(term, direction, predicate) AS lookup",
        "string(NULL) AS source",
        f"{DEFAULT_MAX_ROWS} AS max_rows",
    )
    contexts = LookupBatch(lookups, open_graph(spark, folder)).contexts()
    return contexts.select(
        "question_id", "held_out", "lookup.*", "n_results", "context"
    )

"""Process questions submitted with user-supplied lookup fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from claimgraph.functions.text import fold
from claimgraph.model import DEFAULT_MAX_ROWS
from claimgraph.operators.containment import containment_join
from claimgraph.operators.edit_distance import find_fuzzy_matches
from claimgraph.operators.graph import Graph
from claimgraph.operators.lookup import LookupBatch, TermMatcher, nodes_with_terms
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.operators.triplets import FEED_ORDER, filter_valid_triplets
from claimgraph.scratch import materialize


def build_form_lookups(
    questions: DataFrame,
    graph: Graph,
    *extra_cols: str,
    match: TermMatcher = nodes_with_terms,
) -> LookupBatch:
    """Build a lookup batch from ``questions``, passing through ``question_id`` and ``extra_cols``.

    Terms are stripped and lower-cased, and a null ``max_rows`` defaults to ``DEFAULT_MAX_ROWS``.
    """
    lookups = questions.select(
        "question_id",
        *extra_cols,
        fold("term").alias("term"),
        "direction",
        "predicate",
        "source",
        coalesce("max_rows", lit(DEFAULT_MAX_ROWS)).alias("max_rows"),
    )
    return LookupBatch(lookups, graph, match)


def compute_question_coverage(questions: DataFrame, graph: Graph) -> DataFrame:
    """Classify each question as answered, or by the first lookup stage that returns no results."""
    verdict_sql = """CASE WHEN NOT is_valid THEN 'no_lookup'
                      WHEN n_nodes = 0 THEN 'unknown_term'
                      WHEN n_edges = 0 THEN 'no_edges'
                      WHEN n_matches = 0 THEN 'filtered_out'
                      ELSE 'answered' END AS verdict"""
    counts = build_form_lookups(questions, graph).funnel()
    return counts.selectExpr(
        "question_id", verdict_sql, "n_nodes", "n_edges", "n_matches"
    )


def find_questions_improved_by_merge(
    questions: DataFrame, graph: Graph, feed: DataFrame
) -> DataFrame:
    """Return the questions that would have more matches after merging ``feed`` into the graph."""
    lookups = build_form_lookups(
        questions, graph.merged(filter_valid_triplets(feed), FEED_ORDER)
    )
    counts_before = (
        lookups.within(graph).match_counts().withColumnRenamed("n_matches", "n_before")
    )
    counts_after = lookups.match_counts().withColumnRenamed("n_matches", "n_after")
    improved = counts_before.join(counts_after, "question_id").filter(
        "n_after > n_before"
    )
    return improved.withColumn("first_answer", col("n_before") == 0)


def suggest_spelling_corrections(
    questions: DataFrame, nodes: DataFrame, max_suggestions: int = 3
) -> DataFrame:
    """Suggest the closest node names within edit distance 2 for each term that no name contains."""

    def select_distinct_normalized(df: DataFrame, column: str, alias: str) -> DataFrame:
        return materialize(
            df.select(fold(column).alias(alias)).filter(f"{alias} != ''").distinct()
        )

    terms = select_distinct_normalized(questions, "term", "term")
    names = select_distinct_normalized(nodes, "name", "text")
    matched_terms = containment_join(names, terms, "text").select("term").distinct()
    fuzzy_matches = find_fuzzy_matches(
        terms.join(matched_terms, "term", "left_anti"), names
    )
    suggestions = top_k_per_group(
        fuzzy_matches, ["term"], ["distance", "text"], max_suggestions
    )
    return suggestions.selectExpr(
        "term", "int(place)", "text AS suggestion", "distance"
    )

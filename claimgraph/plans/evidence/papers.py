"""Paper-level evidence reports on the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    row_number,
    when,
)

from claimgraph.functions.text import distinct_entries
from claimgraph.jvm import get_scanned_bytes

# Maps each conflict kind to its two opposing sets of predicates.
CONFLICTING_PREDICATES = {
    "treats_vs_causes": (("TREATS",), ("CAUSES", "MARKER_MECHANISM")),
    "increases_vs_decreases": (("INCREASES",), ("DECREASES",)),
}
# This many bytes of stored edges expand to about 100 MB of citations per task.
_EDGE_BYTES_PER_TASK = 2**20


def build_paper_index(edges: DataFrame) -> DataFrame:
    """Count each paper's edges, distinct endpoints, sources and edges that cite no other paper.

    There are nearly as many distinct endpoints as citations, so a hash aggregation would exceed
    task memory. Endpoints are deduplicated by sorting instead, and the partition count scales with
    the size of the edge table.
    """
    endpoints_sql = """inline(array((true AS is_head, head_ontology_id AS id, size(papers) = 1 AS sole),
                           (false AS is_head, tail_ontology_id AS id, false AS sole)))"""
    citations = (
        edges.withColumn("papers", distinct_entries("pubmed_ids"))
        .selectExpr("papers", "source", endpoints_sql)
        .selectExpr("explode_outer(papers) AS paper", "is_head", "id", "sole", "source")
        .filter("paper IS NOT NULL")
    )
    default_parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        default_parallelism, get_scanned_bytes(edges) // _EDGE_BYTES_PER_TASK
    )
    endpoint_window = Window.partitionBy("paper", "is_head", "id").orderBy("sole")
    return (
        citations.repartition(n_partitions, "paper", "is_head", "id")
        .withColumn(
            "is_new", (row_number().over(endpoint_window) == 1) & isnotnull("id")
        )
        .groupBy("paper")
        .agg(
            count_if("is_head").alias("n_edges"),
            expr("count_if(is_new AND is_head) AS n_heads"),
            expr("count_if(is_new AND NOT is_head) AS n_tails"),
            count_distinct("source").cast("int").alias("n_sources"),
            count_if("sole").alias("n_sole_edges"),
        )
    )


def find_conflicting_claims(edges: DataFrame) -> DataFrame:
    """Find node pairs with opposing predicates, and count the papers on each side and on both."""
    predicate = col("predicate")
    conflict_kind = coalesce(
        *(
            when(predicate.isin(*a, *b), name)
            for name, (a, b) in CONFLICTING_PREDICATES.items()
        )
    )
    is_side_a = predicate.isin(
        [name for side_a, _ in CONFLICTING_PREDICATES.values() for name in side_a]
    )
    conflict_key = ("head_ontology_id", "tail_ontology_id", "kind")
    return (
        edges.filter(
            predicate.isin(
                [name for a, b in CONFLICTING_PREDICATES.values() for name in a + b]
            )
        )
        .withColumns({"kind": conflict_kind, "side_a": is_side_a})
        .withColumn("paper", explode_outer("pubmed_ids"))
        .groupBy(*conflict_key, "paper")
        .agg(expr("bool_or(side_a) AS a"), expr("bool_or(NOT side_a) AS b"))
        .groupBy(*conflict_key)
        .agg(
            expr("bool_or(a) AND bool_or(b) AS disputed"),
            expr("count(paper) FILTER (WHERE a) AS n_papers_a"),
            expr("count(paper) FILTER (WHERE b) AS n_papers_b"),
            expr("count(paper) FILTER (WHERE a AND b) AS n_papers_both"),
        )
        .filter("disputed")
        .drop("disputed")
    )

"""Per-node statistics and rankings computed from incident edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr

from claimgraph.model import DISEASE
from claimgraph.operators.graph import Graph, explode_edge_endpoints
from claimgraph.operators.joins import skew_join
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.scratch import materialize


def node_profiles(graph: Graph) -> DataFrame:
    """Return each node's degrees, neighbour and paper counts, and most frequent predicate.

    Dangling edges are excluded.
    """
    endpoints = explode_edge_endpoints(
        materialize(graph.whole_edges()), "predicate", "pubmed_ids"
    )

    def count_distinct(df: DataFrame, alias: str) -> DataFrame:
        return df.distinct().groupBy("ontology_id").agg(count("value").alias(alias))

    edge_stats = (
        endpoints.groupBy("ontology_id", "predicate")
        .agg(
            count_if("is_head").alias("out"),
            count_if("is_tail").alias("in"),
            count("*").alias("n"),
        )
        .groupBy("ontology_id")
        .agg(
            F.sum("out").alias("n_out"),
            F.sum("in").alias("n_in"),
            expr("min_by(predicate, struct(-n, predicate)) AS top_predicate"),
        )
    )
    neighbours = endpoints.filter("ontology_id != far_id").selectExpr(
        "ontology_id", "far_id AS value"
    )
    papers = endpoints.selectExpr("ontology_id", "explode(pubmed_ids) AS value")
    profiles = (
        graph.nodes.join(edge_stats, "ontology_id", "left")
        .join(count_distinct(neighbours, "n_neighbours"), "ontology_id", "left")
        .join(count_distinct(papers, "n_papers"), "ontology_id", "left")
    )
    count_cols = ["n_out", "n_in", "n_neighbours", "n_papers"]
    return profiles.fillna(0, count_cols).select(
        *graph.nodes.columns, *count_cols, "top_predicate"
    )


def rank_chemicals_by_support(graph: Graph, k: int = 10) -> DataFrame:
    """Return the top ``k`` chemicals per disease and predicate by paper count, then source count."""
    support = (
        graph.chemical_edges(DISEASE)
        .selectExpr("*", "posexplode_outer(pubmed_ids) AS (i, paper)")
        .groupBy("outcome", "predicate", "chemical")
        .agg(
            F.count_distinct("paper").alias("n_papers"),
            # Each group has one edge per source, so counting edges gives the source count.
            expr("int(count_if(coalesce(i, 0) = 0)) AS n_sources"),
        )
    )
    order_by = [desc("n_papers"), desc("n_sources"), "chemical"]
    top_chemicals = top_k_per_group(support, ["outcome", "predicate"], order_by, k)
    names = graph.nodes.selectExpr("ontology_id AS chemical", "name")
    return skew_join(top_chemicals, names, ["chemical"]).selectExpr(
        "outcome AS disease_id",
        "predicate",
        "int(place)",
        "chemical AS chemical_id",
        "name AS chemical",
        "n_papers",
        "n_sources",
    )

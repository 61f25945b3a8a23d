"""Graph analytics queries that run on a graph store or a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimgraph.plans.network import profiles, relatedness, structure
from claimgraph.sources.store import open_graph


def node_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Count edges, neighbours and papers per node to identify hubs and weakly supported entities."""
    return profiles.node_profiles(open_graph(spark, folder))


def top_chemicals_per_disease(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten chemicals with the most supporting papers per disease and predicate."""
    return profiles.rank_chemicals_by_support(open_graph(spark, folder))


def phenotype_disease_bridges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five phenotypes for each disease by number of shared chemicals."""
    return relatedness.find_bridging_phenotypes(open_graph(spark, folder))


def similar_chemicals(spark: SparkSession, folder: str) -> DataFrame:
    """Find all chemical pairs whose outcome sets have a Jaccard similarity of at least 0.5."""
    return relatedness.similar_chemicals(open_graph(spark, folder))


def approx_similar_diseases(spark: SparkSession, folder: str) -> DataFrame:
    """Find disease pairs whose chemical sets have a Jaccard similarity of at least 0.3.

    No qualifying pair is missed.
    """
    return relatedness.find_similar_diseases(open_graph(spark, folder))


def treatment_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest ten new diseases per chemical from those treated by chemicals with shared effects."""
    return relatedness.treatment_candidates(open_graph(spark, folder))


def graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the graph to identify isolated evidence."""
    return structure.find_connected_components(open_graph(spark, folder))


def graph_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of chemicals and outcomes for use as browsing topics."""
    return structure.detect_communities(open_graph(spark, folder))


def graph_dense_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 5-core: the well-studied subgraph where every node has at least five neighbours."""
    return structure.find_k_core(open_graph(spark, folder))


def node_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each node's PageRank centrality with 20 iterations."""
    return structure.compute_pagerank(open_graph(spark, folder))


def related_to_term(
    spark: SparkSession, folder: str, term: str = "diabet"
) -> DataFrame:
    """Run a multi-hop lookup, scoring nodes by personalized PageRank seeded from ``term``."""
    return structure.compute_personalized_pagerank(open_graph(spark, folder), term)


def evidence_paths(
    spark: SparkSession, folder: str, term: str = "alopecia"
) -> DataFrame:
    """Find a shortest path from every reachable node to ``term``, with the papers for each hop."""
    return structure.find_shortest_paths(open_graph(spark, folder), term)


def approx_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of nodes within two hops of each node, to size a multi-hop lookup."""
    return structure.estimate_two_hop_reach(open_graph(spark, folder))

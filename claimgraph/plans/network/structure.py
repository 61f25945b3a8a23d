"""Multi-hop graph algorithms. All of them treat the graph as simple and undirected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hll_sketch_agg, lit

from claimgraph.functions.text import collect_sorted_list
from claimgraph.operators.communities import find_communities
from claimgraph.operators.components import connected_components
from claimgraph.operators.cores import k_core
from claimgraph.operators.diffusion import personalized_pagerank
from claimgraph.operators.distances import compute_hop_counts
from claimgraph.operators.graph import Graph, explode_edge_endpoints
from claimgraph.operators.joins import skew_join
from claimgraph.operators.lookup import name_contains
from claimgraph.operators.network import Network
from claimgraph.scratch import materialize

# 2 ** 11 registers give a standard error of about 2.3%.
_REACH_SKETCH_BITS = 11


def _with_group_id_and_size(
    network: Network, labels: DataFrame, group_col: str
) -> DataFrame:
    """Return each node with its group's smallest ID and size; unlabelled nodes are singletons."""
    nodes = network.vertices.select("vertex", "ontology_id")
    labels = materialize(labels)
    groups = labels.groupBy(group_col).agg(
        F.min("vertex").alias("vertex"), count("*").alias("size")
    )
    group_stats = groups.join(nodes, "vertex").selectExpr(
        group_col, "ontology_id AS smallest", "size"
    )
    return nodes.join(
        skew_join(labels, group_stats, [group_col]), "vertex", "left"
    ).selectExpr(
        "ontology_id",
        f"coalesce(smallest, ontology_id) AS {group_col}_id",
        "coalesce(size, 1) AS n_nodes",
    )


def find_connected_components(graph: Graph) -> DataFrame:
    """Return each node with the ID and size of its connected component."""
    network = Network.of(graph)
    return _with_group_id_and_size(
        network, connected_components(network.pairs), "component"
    )


def detect_communities(graph: Graph) -> DataFrame:
    """Return each node with the ID and size of its community."""
    network = Network.of(graph)
    return _with_group_id_and_size(
        network, find_communities(network.links), "community"
    )


def compute_pagerank(graph: Graph, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of each node; the scores sum to 1."""
    network = Network.of(graph)
    scores = personalized_pagerank(network, lit(True), iterations)
    return network.vertices.join(scores, "vertex").select(
        "ontology_id", "node_type", "score"
    )


def compute_personalized_pagerank(
    graph: Graph, term: str, iterations: int = 10
) -> DataFrame:
    """Return nonzero personalized PageRank scores, seeded from nodes with ``term`` in their name."""
    network = Network.of(graph)
    scores = personalized_pagerank(network, name_contains(term), iterations).filter(
        "score > 0"
    )
    is_start = name_contains(term).alias("is_start")
    return network.vertices.join(scores, "vertex").select(
        "ontology_id", is_start, "score"
    )


def find_k_core(graph: Graph, k: int = 5) -> DataFrame:
    """Return the nodes of the largest subgraph in which every node has degree at least ``k``."""
    network = Network.of(graph)
    core = network.vertices.join(k_core(network.links, k), "vertex")
    return core.selectExpr("ontology_id", "node_type", "degree AS n_core_neighbours")


def find_shortest_paths(graph: Graph, term: str) -> DataFrame:
    """Return each reachable node's distance to a ``term`` match, its next hop and that hop's papers."""
    network = Network.of(graph)
    hops = compute_hop_counts(
        network.links, network.vertices.filter(name_contains(term))
    )
    reachable = materialize(
        hops.join(network.vertices.select("vertex", "ontology_id"), "vertex")
    )

    links = skew_join(
        network.links, reachable.toDF("src", "hops", "ontology_id"), ["src"]
    )
    links = skew_join(links, reachable.toDF("dst", "far_hops", "far_id"), ["dst"])
    next_hops = (
        links.filter("far_hops = hops - 1")
        .groupBy("src", "ontology_id", "hops")
        .agg(F.min("far_id").alias("far_id"))
    )
    hops_with_papers = (
        skew_join(
            explode_edge_endpoints(graph.edges, "pubmed_ids"),
            next_hops,
            ["ontology_id", "far_id"],
        )
        .selectExpr(
            "ontology_id",
            "hops",
            "far_id AS via_id",
            "explode_outer(pubmed_ids) AS paper",
        )
        .distinct()
        .groupBy("ontology_id", "hops", "via_id")
        .agg(collect_sorted_list("paper").alias("papers"))
    )
    seed_nodes = reachable.filter("hops = 0").selectExpr(
        "ontology_id", "hops", "NULL", "''"
    )
    return hops_with_papers.union(seed_nodes)


def estimate_two_hop_reach(graph: Graph) -> DataFrame:
    """Return each node's neighbour count and the estimated number of nodes within two hops.

    Enumerating those nodes would be quadratic in the degree of a hub. Instead, each node sends a
    HyperLogLog sketch of its own neighbourhood (at most 2 KB) to its neighbours.
    """
    network = Network.of(graph)
    neighbourhoods = network.links.union(network.vertices.select("vertex", "vertex"))
    sketches = materialize(
        neighbourhoods.groupBy("src").agg(
            hll_sketch_agg("dst", _REACH_SKETCH_BITS).alias("sketch")
        )
    )
    reach = (
        skew_join(network.links, sketches, ["src"])
        .groupBy(col("dst").alias("vertex"))
        .agg(
            count("*").alias("n"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS reach"),
        )
    )
    return network.vertices.join(reach, "vertex", "left").selectExpr(
        "ontology_id",
        "coalesce(n, 0) AS n_neighbours",
        "greatest(reach, n + 1, 1) AS reach",
    )

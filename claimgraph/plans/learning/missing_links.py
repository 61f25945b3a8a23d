"""Link prediction for chemical-disease pairs that have no edge in the graph yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull

from claimgraph.model import DISEASE
from claimgraph.operators.communities import find_communities
from claimgraph.operators.graph import Graph
from claimgraph.operators.joins import skew_join
from claimgraph.operators.network import Network
from claimgraph.operators.ranking import (
    join_within_depth,
    add_row_numbers,
    top_k_per_group,
    top_k_per_member,
)
from claimgraph.scratch import materialize, materialize_measured

# Pseudo-count, in chemicals, that smooths a community's link rate towards the global rate.
PRIOR_CHEMICALS = 50


def _get_chemical_communities(graph: Graph, links: DataFrame, k: int) -> DataFrame:
    """Return each linked chemical's ``community`` and the rank ``depth`` for ``k`` new links."""
    network = Network.of(graph)
    communities = find_communities(network.links).join(network.vertices, "vertex")
    depths = links.groupBy("chemical").agg((count("*") + k).alias("depth"))
    return depths.join(
        communities.selectExpr("ontology_id AS chemical", "community"), "chemical"
    )


def _score_candidate_diseases(
    links: DataFrame, chemicals: DataFrame, n_chemicals: int, max_depth: int
) -> DataFrame:
    """Compute the ``score`` of every disease that could be among a community's top candidates."""
    community_stats = chemicals.groupBy("community").agg(
        count("*").alias("size"), F.max("depth").alias("depth")
    )
    global_shares = materialize(
        links.groupBy("outcome").agg((count("*") / n_chemicals).alias("share"))
    )
    # Diseases with no link from a community are ranked by their global share alone.
    global_ranking = add_row_numbers(global_shares, [], [desc("share"), "outcome"])
    popular_diseases = join_within_depth(
        community_stats, global_ranking.filter(col("place") <= max_depth), []
    )
    link_counts = (
        skew_join(links, chemicals, ["chemical"])
        .selectExpr("community", "outcome", "1 AS n")
        .union(popular_diseases.selectExpr("community", "outcome", "0"))
        .groupBy("community", "outcome")
        .agg(F.sum("n").alias("n"))
    )
    candidates = skew_join(
        skew_join(link_counts, global_shares, ["outcome"]),
        community_stats,
        ["community"],
    )
    score_sql = f"(n + {PRIOR_CHEMICALS} * share) / (size + {PRIOR_CHEMICALS}) AS score"
    return candidates.selectExpr("community", "outcome", score_sql)


def predict_missing_links(graph: Graph, k: int = 10) -> DataFrame:
    """Predict the top ``k`` unlinked diseases for each chemical that has a disease link.

    Uses a block model: it detects the graph's communities and scores a disease by the share of the
    community's chemicals linked to it, smoothed towards its share among all chemicals. Every pair
    has a score, but the full cross join is never computed. A chemical only needs the top of its
    community's ranking: ``k`` rows, plus one for each link that it already has.
    """
    links = materialize(
        graph.chemical_edges(DISEASE).select("chemical", "outcome").distinct()
    )
    chemicals, metrics = materialize_measured(
        _get_chemical_communities(graph, links, k), n=count("*"), deepest=F.max("depth")
    )
    scores = _score_candidate_diseases(
        links, chemicals, max(metrics["n"], 1), metrics["deepest"] or 0
    )

    order_by = [desc("score"), "outcome"]
    candidates = top_k_per_member(chemicals, scores, ["community"], order_by)
    new_links = candidates.join(links, ["chemical", "outcome"], "left_anti")
    top_links = top_k_per_group(new_links, ["chemical"], order_by, k)
    return top_links.selectExpr(
        "chemical AS chemical_id", "int(place)", "outcome AS disease_id", "score"
    )


def with_confirmed_flag(predictions: DataFrame, chem_disease: DataFrame) -> DataFrame:
    """Add a ``confirmed`` column, true if a dump row exactly matches both ids of the prediction."""
    known_pairs = chem_disease.selectExpr(
        "chemicalid AS chemical_id", "diseaseid AS disease_id", "true AS confirmed"
    )
    joined = predictions.join(
        known_pairs.distinct(), ["chemical_id", "disease_id"], "left"
    )
    return joined.select(
        *predictions.columns, isnotnull("confirmed").alias("confirmed")
    )

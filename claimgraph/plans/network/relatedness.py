"""Node similarity and link prediction based on common neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimgraph.model import DISEASE, OUTCOME_TYPES
from claimgraph.operators.graph import Graph
from claimgraph.operators.joins import skew_join
from claimgraph.operators.overlaps import (
    MAX_NARROW_HUBS,
    count_paths,
    get_top_k_by_path_weight,
    sum_counts_over_hubs,
)
from claimgraph.operators.set_similarity import find_similar_sets
from claimgraph.scratch import materialize


def similar_chemicals(
    graph: Graph, threshold: float = 0.5, min_outcomes: int = 5
) -> DataFrame:
    """Find chemical pairs whose outcome sets have a Jaccard similarity of at least ``threshold``."""
    members = graph.chemical_edges(*OUTCOME_TYPES).selectExpr(
        "chemical AS set", "outcome AS item"
    )
    pairs = find_similar_sets(members, threshold, min_outcomes)
    return pairs.toDF("chemical_a", "chemical_b", "n_shared", "jaccard")


def find_similar_diseases(
    graph: Graph, threshold: float = 0.3, min_chemicals: int = 5
) -> DataFrame:
    """Find disease pairs whose chemical sets have a Jaccard similarity of at least ``threshold``."""
    members = graph.chemical_edges(DISEASE).selectExpr(
        "outcome AS set", "chemical AS item"
    )
    pairs = find_similar_sets(members, threshold, min_chemicals)
    return pairs.selectExpr("a AS disease_a", "b AS disease_b", "jaccard")


def find_bridging_phenotypes(
    graph: Graph, k: int = 5, min_chemicals: int = 2
) -> DataFrame:
    """Return the top ``k`` phenotypes for each disease by number of shared chemicals."""
    edges = graph.chemical_edges(*OUTCOME_TYPES)
    pairs = materialize(edges.select("chemical", "outcome", "outcome_type").distinct())
    diseases, phenotypes = (
        pairs.filter(col("outcome_type") == t) for t in OUTCOME_TYPES
    )
    top_phenotypes = get_top_k_by_path_weight(
        diseases.selectExpr("outcome AS a", "chemical AS via"),
        phenotypes.selectExpr("chemical AS via", "outcome AS b", "1L AS weight"),
        k,
        at_least=min_chemicals,
    )
    return top_phenotypes.selectExpr(
        "a AS disease_id", "int(place)", "b AS phenotype_id", "n AS n_chemicals"
    )


def _build_peer_votes(
    effects: DataFrame, treatments: DataFrame, min_effects: int
) -> tuple[DataFrame, DataFrame]:
    """Build the chemical-to-voter and voter-to-disease inputs of ``get_top_k_by_path_weight``.

    Chemicals that qualify as peers through hub effects alone are aggregated into one voter per hub
    profile instead of being enumerated pairwise. A chemical may belong to its own group, but it
    only votes for diseases it already treats, which the caller excludes.
    """
    treating_chemicals = treatments.selectExpr("peer AS chemical").distinct()
    peer_effects = materialize(skew_join(effects, treating_chemicals, ["chemical"]))
    path_counts = count_paths(
        effects.selectExpr("chemical AS a", "effect AS via"),
        peer_effects.selectExpr("effect AS via", "chemical AS b", "1L AS weight"),
        MAX_NARROW_HUBS,
    )
    direct_peers = path_counts.direct.filter(
        f"n >= {min_effects} AND n_hubs < {min_effects} AND a != b"
    )
    with_profiles = skew_join(
        treatments, path_counts.b_profiles.withColumnRenamed("b", "peer"), ["peer"]
    )
    treatment_counts = materialize(
        with_profiles.groupBy("b_profile", col("outcome").alias("item")).count()
    )
    group_votes = sum_counts_over_hubs(path_counts, treatment_counts, min_effects)

    voters = direct_peers.selectExpr("a", "concat('peer ', b) AS via").union(
        path_counts.a_profiles.selectExpr("a", "concat('group ', a_profile)")
    )
    votes = treatments.selectExpr(
        "concat('peer ', peer) AS via", "outcome AS b", "1L AS weight"
    ).union(group_votes.selectExpr("concat('group ', a_profile)", "item", "count"))
    return materialize(voters), materialize(votes)


def treatment_candidates(graph: Graph, k: int = 10, min_effects: int = 2) -> DataFrame:
    """Return the top ``k`` diseases for each chemical by the number of its peers that treat them.

    Peers increase or decrease at least ``min_effects`` phenotypes in the same direction as the
    chemical. Diseases that already have an edge from the chemical are excluded.
    """
    edges = graph.chemical_edges(*OUTCOME_TYPES)
    edges = materialize(
        edges.select("chemical", "outcome", "outcome_type", "predicate").distinct()
    )
    disease_edges, phenotype_edges = (
        edges.filter(col("outcome_type") == t) for t in OUTCOME_TYPES
    )
    treatments = disease_edges.filter("predicate = 'TREATS'").selectExpr(
        "chemical AS peer", "outcome"
    )
    effect_edges = phenotype_edges.filter("predicate IN ('INCREASES', 'DECREASES')")
    effects = effect_edges.selectExpr(
        "chemical", "concat(predicate, outcome) AS effect"
    )

    known_pairs = disease_edges.selectExpr("chemical AS a", "outcome AS b")
    candidates = get_top_k_by_path_weight(
        *_build_peer_votes(effects, treatments, min_effects), k, barred=known_pairs
    )
    return candidates.selectExpr(
        "a AS chemical_id", "int(place)", "b AS disease_id", "n AS n_peers"
    )

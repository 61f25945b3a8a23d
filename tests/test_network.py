"""Test the graph algorithms against pure Python reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from claimgraph.operators import cores
from claimgraph.operators.communities import find_communities
from claimgraph.operators.components import connected_components
from claimgraph.operators.distances import compute_hop_counts
from claimgraph.operators.network import symmetrize_pairs
from claimgraph.plans.identity.queries import resolve_entities
from claimgraph.plans.network import queries
from claimgraph.plans.sql import load_sql
from claimgraph.scratch import materialize
from tests.support import by_hand
from tests.support.tables import (
    bag,
    create_df,
    run_with_table_fixtures,
    read_rows,
    run_sql,
)

PAIR_SCHEMA = "low bigint, high bigint"


def chain(start, end):
    return [(n, n + 1) for n in range(start, end)]


@run_with_table_fixtures("sample", "odd", "empty")
def test_connected_components_match_reference(spark, folder):
    components = by_hand.find_connected_components(by_hand.load_adjacency(folder))
    labelled = [(component, min(component), len(component)) for component in components]
    expected = [
        (node, min_id, size)
        for component, min_id, size in labelled
        for node in component
    ]
    assert bag(queries.graph_components(spark, folder)) == bag(expected)


def test_each_long_chain_forms_one_component(spark):
    labels = connected_components(
        create_df(spark, PAIR_SCHEMA, chain(0, 1500) + chain(2000, 2003))
    )
    actual = set(by_hand.group_by_label(labels.collect()).values())
    assert actual == {frozenset(range(1501)), frozenset(range(2000, 2004))}


@run_with_table_fixtures("sample", "odd", "empty")
def test_entity_resolution_matches_reference(spark, folder):
    sql = f"SELECT node_type, ontology_id, name_key FROM ({load_sql('dump_mentions')})"
    _, mentions = run_sql(sql, folder)
    counts = Counter((node_type, node_id) for node_type, node_id, _ in mentions)
    ids_by_name = by_hand.group_by_label(
        ((node_type, node_id), (node_type, name))
        for node_type, node_id, name in mentions
        if name
    )
    same_name_pairs = [
        pair for ids in ids_by_name.values() for pair in combinations(ids, 2)
    ]
    expected = []
    for entity in by_hand.find_connected_components(
        by_hand.build_adjacency(counts, same_name_pairs)
    ):
        _, canonical_id = min(
            entity, key=lambda typed_id: (-counts[typed_id], typed_id)
        )
        expected += [(*typed_id, canonical_id, len(entity)) for typed_id in entity]
    assert bag(resolve_entities(spark, folder)) == bag(expected)


@run_with_table_fixtures("sample", "odd", "empty")
def test_pagerank_matches_reference(spark, folder):
    adjacency = by_hand.load_adjacency(folder)
    actual = {
        row.ontology_id: row.score
        for row in queries.node_pagerank(spark, folder).collect()
    }
    assert actual == pytest.approx(
        by_hand.compute_random_walk_scores(adjacency, set(adjacency), 20),
        rel=1e-9,
        abs=0,
    )


@run_with_table_fixtures("sample", "odd", "empty")
def test_personalized_pagerank_matches_reference(spark, folder):
    seed_ids = by_hand.find_node_ids_by_term(folder, "diabet")
    expected = by_hand.compute_random_walk_scores(
        by_hand.load_adjacency(folder), seed_ids, 10
    )
    rows = queries.related_to_term(spark, folder).collect()
    assert {row.ontology_id: row.score for row in rows} == pytest.approx(
        expected, rel=1e-9, abs=0
    )
    assert {row.ontology_id for row in rows if row.is_start} == seed_ids


@run_with_table_fixtures("sample", "odd", "empty")
def test_k_core_matches_reference(spark, folder):
    actual = queries.graph_dense_core(spark, folder).select(
        "ontology_id", "n_core_neighbours"
    )
    assert bag(actual) == bag(
        by_hand.compute_k_core(by_hand.load_adjacency(folder), 5).items()
    )


@pytest.mark.parametrize(
    ("shuffled", "plain_steps", "most_steps"), [(False, 8, 6), (True, 1, 20)]
)
def test_k_core_converges_in_few_steps_on_long_removal_cascade(
    spark, monkeypatch, shuffled, plain_steps, most_steps
):
    steps = []
    original_materialize = cores.materialize_measured
    monkeypatch.setattr(
        cores,
        "materialize_measured",
        lambda df, **kwargs: steps.append(df) or original_materialize(df, **kwargs),
    )
    ids = Random(1).sample(range(10**7), 5006) if shuffled else range(5006)
    pairs = [
        (ids[n], ids[n + offset])
        for n in range(5000)
        for offset in (1, 2, 3)
        if n + offset < 5000
    ]
    pairs += [*combinations(ids[4999:], 2)]
    actual = cores.k_core(
        symmetrize_pairs(materialize(create_df(spark, PAIR_SCHEMA, pairs))),
        5,
        1000,
        plain_steps,
    )
    assert bag(actual) == bag(
        by_hand.compute_k_core(by_hand.build_adjacency(ids, pairs), 5).items()
    )
    assert actual.count() == 7 and len(steps) <= most_steps


@run_with_table_fixtures("sample", "odd", "empty")
def test_shortest_paths_match_reference(spark, folder):
    adjacency = by_hand.load_adjacency(folder)
    papers_by_pair = defaultdict(set)
    for edge in read_rows(folder, "stored_edges"):
        endpoints = frozenset((edge["head_ontology_id"], edge["tail_ontology_id"]))
        papers_by_pair[endpoints] |= set(edge["pubmed_ids"]) - {None}
    hops = by_hand.compute_hop_distances(
        adjacency, by_hand.find_node_ids_by_term(folder, "alopecia")
    )
    expected = []
    for node, distance in hops.items():
        predecessor = min(
            (neighbour for neighbour in adjacency[node] if hops[neighbour] < distance),
            default=None,
        )
        expected.append(
            (
                node,
                distance,
                predecessor,
                "|".join(sorted(papers_by_pair[frozenset((node, predecessor))])),
            )
        )
    assert bag(queries.evidence_paths(spark, folder)) == bag(expected)


def test_hop_counts_match_reference_on_deep_graph(spark):
    pairs = (
        chain(0, 400)
        + chain(1000, 1100)
        + [(n, n + 950) for n in range(50, 150, 7)]
        + [(5, 9)]
    )
    links = symmetrize_pairs(create_df(spark, PAIR_SCHEMA, [*pairs, (5000, 5001)]))
    actual = compute_hop_counts(
        links, create_df(spark, "vertex bigint", [(0,), (2,)]), plain_steps=2
    )
    adjacency = by_hand.build_adjacency(
        {vertex for pair in pairs for vertex in pair}, pairs
    )
    assert bag(actual) == bag(by_hand.compute_hop_distances(adjacency, [0, 2]).items())


def validate_communities(spark, folder):
    adjacency = by_hand.load_adjacency(folder)
    rows = queries.graph_communities(spark, folder).collect()
    communities = by_hand.group_by_label(
        (row.ontology_id, (row.community_id, row.n_nodes)) for row in rows
    )
    assert sorted(row.ontology_id for row in rows) == sorted(adjacency)
    assert all(
        label == (min(members), len(members)) for label, members in communities.items()
    )
    components = by_hand.find_connected_components(adjacency)
    assert all(
        any(members <= component for component in components)
        for members in communities.values()
    )
    return adjacency, set(communities.values())


def test_communities_have_high_modularity(spark, sample):
    assert by_hand.modularity(*validate_communities(spark, sample)) > 0.5


def test_detects_large_sparse_planted_communities(spark):
    rng, pairs = Random(1), set()
    while len(pairs) < 100_000:
        src = rng.randrange(20_000)
        dst_community = (
            src + (0 if rng.random() < 0.62 else rng.randrange(1, 10))
        ) % 10
        dst = rng.randrange(dst_community, 20_000, 10)
        if src != dst:
            pairs.add((min(src, dst), max(src, dst)))
    labels = find_communities(
        symmetrize_pairs(materialize(create_df(spark, PAIR_SCHEMA, pairs)))
    ).collect()
    adjacency = by_hand.build_adjacency(range(20_000), pairs)
    assert by_hand.modularity(adjacency, by_hand.group_by_label(labels).values()) > 0.45


def test_communities_do_not_depend_on_partitioning(spark, odd, configure):
    baseline = validate_communities(spark, odd)
    configure({"spark.sql.shuffle.partitions": 3})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert validate_communities(spark, odd) == baseline


def test_empty_graph_has_no_communities(spark, empty):
    assert validate_communities(spark, empty) == ({}, set())


def test_ring_of_cliques_has_one_community_per_clique(spark):
    cliques = [range(start, start + 8) for start in range(0, 40, 8)]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    pairs += [(clique[0], (clique[0] + 9) % 40) for clique in cliques]
    labels = find_communities(symmetrize_pairs(create_df(spark, PAIR_SCHEMA, pairs)))
    assert set(by_hand.group_by_label(labels.collect()).values()) == set(
        map(frozenset, cliques)
    )


@run_with_table_fixtures("sample", "odd", "empty")
def test_approx_two_hop_reach_is_within_tolerance(spark, folder):
    adjacency = by_hand.load_adjacency(folder)
    rows = queries.approx_two_hop_reach(spark, folder).collect()
    assert bag(row[:2] for row in rows) == bag(
        (node, len(neighbours)) for node, neighbours in adjacency.items()
    )
    for node, _, estimate in rows:
        exact_reach = len(
            {node}.union(
                adjacency[node],
                *(adjacency[neighbour] for neighbour in adjacency[node]),
            )
        )
        assert abs(estimate - exact_reach) <= 0.1 * exact_reach

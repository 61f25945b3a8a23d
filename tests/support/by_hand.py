"""Naive pure-Python reference implementations for verifying the distributed algorithms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import pandas as pd

from tests.support.tables import read_rows

AdjacencyMap = Mapping[object, set]


def build_adjacency(vertices: Iterable, edges: Iterable[tuple]) -> AdjacencyMap:
    adjacency = {vertex: set() for vertex in vertices}
    for a, b in edges:
        if a != b and a in adjacency and b in adjacency:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def load_adjacency(folder: str) -> AdjacencyMap:
    edges = read_rows(folder, "stored_edges")
    return build_adjacency(
        (node["ontology_id"] for node in read_rows(folder, "stored_nodes")),
        ((edge["head_ontology_id"], edge["tail_ontology_id"]) for edge in edges),
    )


def find_node_ids_by_term(folder: str, term: str) -> set[str]:
    nodes = read_rows(folder, "stored_nodes")
    return {node["ontology_id"] for node in nodes if term in node["name"].lower()}


def compute_hop_distances(adjacency: AdjacencyMap, seeds: Iterable) -> dict:
    distances = dict.fromkeys(seeds, 0)
    queue = list(distances)
    for vertex in queue:
        for neighbor in adjacency[vertex]:
            if neighbor not in distances:
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
    return distances


def find_connected_components(adjacency: AdjacencyMap) -> set[frozenset]:
    components, unvisited = set(), set(adjacency)
    while unvisited:
        component = frozenset(compute_hop_distances(adjacency, [unvisited.pop()]))
        components.add(component)
        unvisited -= component
    return components


def group_by_label(labels: Iterable[tuple]) -> dict[object, frozenset]:
    members = {}
    for member, label in labels:
        members.setdefault(label, set()).add(member)
    return {label: frozenset(group) for label, group in members.items()}


def compute_random_walk_scores(adjacency: AdjacencyMap, seeds: set, steps: int) -> dict:
    scores = {vertex: 1 / len(seeds) for vertex in seeds}
    for _ in range(steps):
        contributions, restart_mass = Counter(), 0
        for vertex, score in scores.items():
            restart_mass += 0.15 * score if adjacency[vertex] else score
            for neighbor in adjacency[vertex]:
                contributions[neighbor] += 0.85 * score / len(adjacency[vertex])
        scores = contributions + Counter(
            {vertex: restart_mass / len(seeds) for vertex in seeds}
        )
    return dict(scores)


def compute_k_core(adjacency: AdjacencyMap, k: int) -> dict:
    members = set(adjacency)
    while low_degree := {
        vertex for vertex in members if len(adjacency[vertex] & members) < k
    }:
        members -= low_degree
    return {vertex: len(adjacency[vertex] & members) for vertex in members}


def modularity(adjacency: AdjacencyMap, communities: Iterable[frozenset]) -> float:
    total_degree = sum(map(len, adjacency.values()))
    return sum(
        sum(len(adjacency[vertex] & members) for vertex in members) / total_degree
        - (sum(len(adjacency[vertex]) for vertex in members) / total_degree) ** 2
        for members in communities
    )


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return max(len(a), len(b)) <= max_edits
    return any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b[1:]), (a[1:], b), (a, b[1:]))
    )


def reference_fuzzy_matches(
    terms: Iterable[str], texts: Iterable[str]
) -> list[tuple[str, str, int]]:
    return [
        (
            term,
            text,
            next(
                edits
                for edits in range(3)
                if is_within_edit_distance(term, text, edits)
            ),
        )
        for term in terms
        for text in texts
        if is_within_edit_distance(term, text, 2)
    ]


def compute_auc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    """Return the probability that a positive outranks a negative, counting ties as half."""
    ranks = pd.Series([*positives, *negatives]).rank()
    return (
        (ranks[: len(positives)].sum() - len(positives) * (len(positives) + 1) / 2)
        / len(positives)
        / len(negatives)
    )

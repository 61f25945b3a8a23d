"""Entry points that run the identity and integrity checks on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimgraph.plans.identity import entities, integrity, repair
from claimgraph.plans.loading.queries import flatten_edges
from claimgraph.sources.dumps import open_dumps
from claimgraph.sources.store import open_graph, create_scratch_store


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids with multiple names or types, and names with multiple ids, in the dumps."""
    return entities.find_identity_conflicts(open_dumps(spark, folder))


def resolve_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve every id in the dumps to an entity, based on shared names."""
    return entities.resolve(open_dumps(spark, folder))


def link_name_keyed_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a canonical id for each name-keyed node, so that its edges can be remapped."""
    return integrity.propose_canonical_ids(open_graph(spark, folder))


def reunite_name_keyed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Remap name-keyed edges to canonical ids in a copy of the store and return all its edges."""
    store = create_scratch_store(spark, open_graph(spark, folder))
    return flatten_edges(
        repair.remap_name_keyed_edges(spark, store.location), "n_edges", "n_moved"
    )


def graph_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report dangling edges, isolated nodes, self-loops, empty names and invalid endpoint types."""
    return integrity.find_integrity_violations(open_graph(spark, folder))

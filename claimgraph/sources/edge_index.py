"""A secondary index for looking up edges by node without a full scan of the edge table.

Edges are stored by the hash of their full key, which scatters the edges of any one node. The index
stores two more copies of the keys, hashed by head and by tail, so that a node's keys are
co-located. The edges themselves are then fetched by key. Stale entries for deleted edges are
therefore harmless: the index only has to cover every stored edge, and evidence is always current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from claimgraph.model import EDGE_KEY, EDGE_ENDPOINTS
from claimgraph.scratch import materialize_measured
from claimgraph.sources.ledger import Ledger, list_committed_writes
from claimgraph.sources.skipping import MOST_KEYS

_SCHEMA = ", ".join(f"{name} string" for name in EDGE_KEY)


class EdgeIndex:
    """An index on the ``edges`` table, stored as ``head`` and ``tail`` tables in ``folder``."""

    def __init__(self, edges: Ledger, folder: str):
        self._edges = edges
        self.tables = tuple(
            Ledger(edges.spark, f"{folder}/{end}", _SCHEMA, [f"{end}_ontology_id"])
            for end in EDGE_ENDPOINTS
        )

    def is_built(self) -> bool:
        return all(
            list_committed_writes(table.spark, table.path) for table in self.tables
        )

    def build(self) -> None:
        """Rebuild the index from all edges, which also drops the keys of deleted edges."""
        keys_df = self._edges.read().select(*EDGE_KEY)
        for table in self.tables:
            table.replace(keys_df)

    def add(self, edges: DataFrame) -> None:
        """Index ``edges``. Call before writing them, so a crash in between leaves none unindexed."""
        for table in self.tables:
            table.append(edges.select(*EDGE_KEY))

    def keys_at(self, nodes: DataFrame, end: str) -> DataFrame:
        """Return a superset of the keys of edges whose ``<end>_ontology_id`` is in ``nodes``.

        ``nodes`` must be materialized.
        """
        return self.tables[EDGE_ENDPOINTS.index(end)].read_keys(nodes)

    def with_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the edges whose key is in the materialized ``keys_df``."""
        return self._edges.read_keys(keys_df)

    def covering(self, nodes: DataFrame, end: str, key_filter: Column) -> DataFrame:
        """Return a superset of the matching edges whose ``<end>_ontology_id`` is in ``nodes``.

        ``nodes`` must be materialized, and ``key_filter`` is a condition on the edge key columns.
        For high-degree nodes, where key lookups would cost more than a full scan, this returns all
        edges that match ``key_filter``.
        """
        keys_df, metrics = materialize_measured(
            self.keys_at(nodes, end).filter(key_filter), n=count("*")
        )
        if metrics["n"] > MOST_KEYS:
            return self._edges.read().filter(key_filter)
        return self.with_keys(keys_df)

"""A property graph of node and edge DataFrames, and functions to build it from triplets.

Unlike statements, nodes are identified by id: two names with the same id form one node, and a name
with two ids forms two. The edge key includes the source, so the same fact from two sources produces
two edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when

from claimgraph.model import CHEMICAL, EDGE_KEY, EDGE_ENDPOINTS, NODE_KEY
from claimgraph.operators.joins import anti_join, skew_join
from claimgraph.operators.ranking import keep_first_per_key
from claimgraph.scratch import materialize


def _ontology_id(endpoint: str) -> Column:
    """Return the id of a triplet endpoint, falling back to its name if the id is null or empty."""
    return expr(f"CASE WHEN {endpoint}_id != '' THEN {endpoint}_id ELSE {endpoint} END")


def extract_mentions(triplets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return two rows of node fields per triplet; ``end`` is 0 for the head and 1 for the tail."""
    endpoint_structs = [
        struct(
            lit(index).alias("end"),
            _ontology_id(endpoint).alias("ontology_id"),
            col(endpoint).alias("name"),
            col(f"{endpoint}_type").alias("node_type"),
        )
        for index, endpoint in enumerate(EDGE_ENDPOINTS)
    ]
    return triplets.select(*extra_columns, inline(array(*endpoint_structs)))


def build_nodes(triplets: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one node per id, with the name, type and position of its first mention."""
    mentions = extract_mentions(triplets, "source", *order_by)
    return keep_first_per_key(mentions, NODE_KEY, [*order_by, "end"]).drop("end")


def extract_candidate_edges(triplets: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the edge key and evidence of each triplet."""
    endpoint_ids = (
        _ontology_id(endpoint).alias(f"{endpoint}_ontology_id")
        for endpoint in EDGE_ENDPOINTS
    )
    return triplets.select(
        *endpoint_ids, "predicate", "source", "pubmed_ids", *extra_columns
    )


def build_edges(triplets: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one edge per key, with the evidence and position of its first triplet."""
    return keep_first_per_key(
        extract_candidate_edges(triplets, *order_by), EDGE_KEY, order_by
    )


def explode_edge_endpoints(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per edge and incident node; a self-loop produces a single row.

    The columns are ``ontology_id``, ``far_id`` (the other endpoint), ``is_head`` and ``is_tail``.
    """
    head = col("head_ontology_id")
    tail = col("tail_ontology_id")
    node_id = col("ontology_id")
    endpoint_ids = when(head == tail, array(head)).otherwise(array(head, tail))
    return edges.withColumn("ontology_id", explode(endpoint_ids)).select(
        "ontology_id",
        when(node_id == head, tail).otherwise(head).alias("far_id"),
        (node_id == head).alias("is_head"),
        (node_id == tail).alias("is_tail"),
        *extra_columns,
    )


def select_endpoint_columns(
    nodes: DataFrame, endpoint: str, *columns: str
) -> DataFrame:
    """Select the node id and ``columns``, prefixed with ``endpoint`` for joining to edges."""
    return nodes.selectExpr(
        *(f"{name} AS {endpoint}_{name}" for name in ("ontology_id", *columns))
    )


def join_endpoints(
    edges: DataFrame,
    head_nodes: DataFrame,
    tail_nodes: DataFrame,
    *columns: str,
    how: str = "inner",
) -> DataFrame:
    """Join edges to their nodes, adding the node ``columns`` as ``head_*`` and ``tail_*``."""
    for endpoint, nodes in zip(EDGE_ENDPOINTS, (head_nodes, tail_nodes)):
        edges = skew_join(
            edges,
            select_endpoint_columns(nodes, endpoint, *columns),
            [f"{endpoint}_ontology_id"],
            how,
        )
    return edges


class Graph(NamedTuple):
    """A directed graph with nodes unique by id and edges unique by key. Edges may be dangling."""

    nodes: DataFrame
    edges: DataFrame

    def reached_by(self, routes: DataFrame) -> Graph:
        """Return a subgraph containing everything reachable by ``routes``.

        Without indexes, this is the whole graph. A route starts at the node with its
        ``ontology_id``, at nodes whose lowercased name contains its ``term``, or at any node if it
        has neither. It traverses one edge per item in ``ends``, entering at that endpoint.
        """
        return self

    def whole_edges(self) -> DataFrame:
        """Return the edges whose head and tail nodes both exist."""
        return join_endpoints(self.edges, self.nodes, self.nodes, how="left_semi")

    def named_edges(self, how: str = "inner") -> DataFrame:
        """Return edges with ``head_name`` and ``tail_name``; ``how="left"`` keeps dangling ones."""
        return join_endpoints(self.edges, self.nodes, self.nodes, "name", how=how)

    def chemical_edges(self, *outcome_types: str) -> DataFrame:
        """Return the edges from a ``chemical`` to an ``outcome`` of one of the given types."""
        chemicals = self.nodes.filter(col("node_type") == CHEMICAL)
        outcomes = self.nodes.filter(col("node_type").isin(*outcome_types))
        return join_endpoints(self.edges, chemicals, outcomes, "node_type").selectExpr(
            "head_ontology_id AS chemical",
            "tail_ontology_id AS outcome",
            "tail_node_type AS outcome_type",
            "predicate",
            "source",
            "pubmed_ids",
        )

    def merged(self, triplets: DataFrame, order_by: Sequence[str]) -> Graph:
        """Return the graph with ``triplets`` merged in, without modifying any store."""

        def append_new_rows(
            existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
        ) -> DataFrame:
            new_rows = anti_join(incoming.select(*existing.columns), existing, keys)
            return existing.unionByName(materialize(new_rows))

        return Graph(
            append_new_rows(self.nodes, build_nodes(triplets, order_by), NODE_KEY),
            append_new_rows(self.edges, build_edges(triplets, order_by), EDGE_KEY),
        )

    def summary(self) -> DataFrame:
        """Return a single row with the counts ``n_nodes`` and ``n_edges``."""
        node_flags = self.nodes.selectExpr("true AS node").union(
            self.edges.selectExpr("false")
        )
        return node_flags.selectExpr(
            "count_if(node) AS n_nodes", "count_if(NOT node) AS n_edges"
        )

"""A simple undirected view of the stored graph, used as input to all traversal algorithms."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from claimgraph.model import NODE_KEY
from claimgraph.operators.graph import Graph, join_endpoints
from claimgraph.operators.ranking import add_row_numbers
from claimgraph.scratch import materialize


def get_distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return the distinct unordered pairs of two columns as ``low`` < ``high``, without self-pairs."""
    pairs = df.selectExpr(
        f"least({left_col}, {right_col}) AS low",
        f"greatest({left_col}, {right_col}) AS high",
    )
    return pairs.filter("low != high").distinct()


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each pair into two ``src``, ``dst`` rows, one per direction."""
    forward, reverse = (
        f"({src} AS src, {dst} AS dst)"
        for src, dst in (("low", "high"), ("high", "low"))
    )
    return pairs.selectExpr(f"inline(array({forward}, {reverse}))")


class Network(NamedTuple):
    """Nodes with an integer ``vertex`` index assigned in id order, and the pairs of neighbours.

    Two different nodes are neighbours if any edge connects them. Integer keys keep rows small in
    the many shuffles of an iterative job, and the smallest vertex of a set has its smallest id.
    """

    vertices: DataFrame
    pairs: DataFrame

    @classmethod
    def of(cls, graph: Graph) -> Network:
        vertices = materialize(add_row_numbers(graph.nodes, [], NODE_KEY, "vertex"))
        indexed_edges = join_endpoints(graph.edges, vertices, vertices, "vertex")
        return cls(
            vertices,
            materialize(
                get_distinct_pairs(indexed_edges, "head_vertex", "tail_vertex")
            ),
        )

    @property
    def links(self) -> DataFrame:
        return symmetrize_pairs(self.pairs)

"""A persisted graph that uses its indexes to extract the subgraph reachable by a batch of queries.

The routes of all queries are traversed together: the name index resolves the start nodes, and the
edge index resolves each hop. The traversal carries only keys. The visited nodes and edges are
fetched at the end, and the queries run on that subgraph as they would on the full graph. The
subgraph is a superset of what the queries need, so pruning affects their cost but not their results.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, size

from claimgraph.model import EDGE_ENDPOINTS
from claimgraph.operators.graph import Graph
from claimgraph.operators.joins import probe_join, skew_join, union_all
from claimgraph.scratch import materialize, materialize_measured
from claimgraph.sources.edge_index import EdgeIndex
from claimgraph.sources.name_index import NameIndex
from claimgraph.sources.skipping import MOST_KEYS


class IndexedGraph(Graph):
    """The graph returned by ``read_graph``, with indexes on node names and edge endpoints.

    ``nodes`` and ``edges`` are a snapshot taken when the graph is opened, while ``reached_by`` reads
    the current state of the store on each call. Streaming queries therefore see later merges.
    """

    def __new__(
        cls, read_graph: Callable[[], Graph], name_index: NameIndex, ends: EdgeIndex
    ):
        graph = super().__new__(cls, *read_graph())
        graph._read, graph._names, graph._ends = read_graph, name_index, ends
        return graph

    def reached_by(self, routes: DataFrame) -> Graph:
        """Materialize and return the subgraph reachable by ``routes``.

        Falls back to the full graph when a scan is cheaper: if a route has an unconstrained start,
        the name index is not selective for the terms, or the traversal exceeds ``MOST_KEYS`` steps.
        """
        routes, metrics = materialize_measured(
            routes.distinct(),
            n_hops=F.max(size("ends")),
            n_terms=count("term"),
            n_anywhere=expr("count_if(term IS NULL AND ontology_id IS NULL)"),
        )
        starts = (
            None
            if metrics["n_anywhere"]
            else self._starts(routes, metrics["n_terms"] > 0)
        )
        hops = None if starts is None else self._hops(starts, metrics["n_hops"] or 0)
        if hops is None:
            return self._read()
        edges = materialize(
            self._ends.with_keys(union_all(hops)) if hops else self.edges.limit(0)
        )
        return Graph(
            materialize(self._names.with_ids(union_all([starts, *hops]))), edges
        )

    def _starts(self, routes: DataFrame, has_terms: bool) -> DataFrame | None:
        """Return the ``ontology_id`` of each candidate start node with its route's ``ends``."""
        id_routes = routes.filter("ontology_id IS NOT NULL").drop("term")
        if not has_terms:
            return id_routes
        term_routes = routes.filter("term IS NOT NULL").drop("ontology_id")
        candidates = self._names.candidates(term_routes.select("term").distinct())
        if candidates is None:
            return None
        resolved_routes = probe_join(candidates, term_routes, ["term"]).drop("term")
        return materialize(resolved_routes.unionByName(id_routes).distinct())

    def _hops(self, starts: DataFrame, n_hops: int) -> list[DataFrame] | None:
        """Return one DataFrame of steps per hop, or None once the total exceeds ``MOST_KEYS``."""
        frontiers, n_steps = [starts], 0
        for _ in range(n_hops):
            expansions = (
                self._steps(frontiers[-1], *direction)
                for direction in permutations(EDGE_ENDPOINTS)
            )
            steps, metrics = materialize_measured(union_all(expansions), n=count("*"))
            n_steps += metrics["n"]
            if n_steps > MOST_KEYS:
                return None
            frontiers.append(steps)
        return frontiers[1:]

    def _steps(self, frontier: DataFrame, near: str, far: str) -> DataFrame:
        """Expand ``frontier`` by one hop, from the ``near`` to the ``far`` endpoint of each edge.

        Returns the edge keys, the destination ``ontology_id`` and the remaining ``ends``.
        """
        join_key = f"{near}_ontology_id"
        source_nodes = (
            frontier.filter(get("ends", 0) == near)
            .selectExpr(
                f"ontology_id AS {join_key}", "slice(ends, 2, size(ends)) AS ends"
            )
            .distinct()
        )
        steps = skew_join(
            self._ends.keys_at(source_nodes, near), source_nodes, [join_key]
        )
        return steps.withColumn("ontology_id", col(f"{far}_ontology_id"))

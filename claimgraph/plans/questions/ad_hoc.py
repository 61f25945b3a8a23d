"""Run ad hoc user SQL against the graph."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from claimgraph.jvm import require_query
from claimgraph.operators.graph import Graph


def run_sql(
    graph: Graph, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a read-only Spark SQL query on the graph, binding ``:name`` markers from ``parameters``.

    The available views are ``nodes``, ``edges`` and ``relations`` (edges with ``head_name`` and
    ``tail_name``); join them for multi-hop paths. Non-query statements raise a parse error.
    """
    spark = graph.nodes.sparkSession
    require_query(spark, query)
    views = {
        "nodes": graph.nodes,
        "edges": graph.edges,
        "relations": graph.named_edges(),
    }
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in views)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} (\n{escaped_query}\n)", args=dict(parameters or {}), **views
    )

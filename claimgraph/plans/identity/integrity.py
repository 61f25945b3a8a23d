"""Read-only integrity checks on the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    isnull,
    when,
)

from claimgraph.functions.text import fold, strip
from claimgraph.model import CHEMICAL, OUTCOME_TYPES
from claimgraph.operators.graph import Graph, explode_edge_endpoints
from claimgraph.operators.joins import skew_join


def _count_endpoint_usage(edges: DataFrame) -> DataFrame:
    """Count the edges of each endpoint id, and flag its use as a head, a tail or in a self-loop."""
    return (
        explode_edge_endpoints(edges)
        .groupBy("ontology_id")
        .agg(
            count("*").alias("n_edges"),
            bool_or("is_head").alias("is_head"),
            bool_or("is_tail").alias("is_tail"),
            expr("bool_or(is_head AND is_tail) AS is_both"),
        )
    )


def find_integrity_violations(graph: Graph) -> DataFrame:
    """Return one row per id and ``problem``, with the number of edges that reference the id."""
    node_type = col("node_type")
    checks = {
        "missing_node": node_type.isNull(),
        "self_edge": col("is_both"),
        "isolated": isnull("n_edges"),
        "empty_name": strip("name") == "",
        "head_not_chemical": col("is_head") & (node_type != CHEMICAL),
        "tail_not_outcome": col("is_tail") & ~node_type.isin(*OUTCOME_TYPES),
    }
    violation = explode(array(*(when(failed, name) for name, failed in checks.items())))
    return (
        graph.nodes.join(_count_endpoint_usage(graph.edges), "ontology_id", "full")
        .select(
            violation.alias("problem"),
            "ontology_id",
            expr("coalesce(n_edges, 0) AS n_edges"),
        )
        .filter("problem IS NOT NULL")
    )


def propose_canonical_ids(graph: Graph) -> DataFrame:
    """Propose a canonical id for each name-keyed node by matching on normalized name and type."""
    nodes = graph.nodes.withColumn("name_key", fold("name"))
    candidates = (
        nodes.filter("ontology_id != name AND name_key != ''")
        .groupBy("node_type", "name_key")
        .agg(count("*").alias("n_candidates"), F.min("ontology_id").alias("target_id"))
    )
    name_keyed_nodes = nodes.filter("ontology_id = name").join(
        _count_endpoint_usage(graph.edges), "ontology_id", "left"
    )
    return (
        skew_join(name_keyed_nodes, candidates, ["node_type", "name_key"], "left")
        .select("ontology_id", "node_type", "n_candidates", "target_id", "n_edges")
        .fillna(0)
    )

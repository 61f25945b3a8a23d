"""Repair a store in which an entity has both a canonical node and a name-keyed duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    sort_array,
)

from claimgraph.model import EDGE_KEY, EDGE_ENDPOINTS
from claimgraph.operators.graph import join_endpoints
from claimgraph.operators.joins import skew_join
from claimgraph.operators.ranking import keep_first_per_key
from claimgraph.plans.identity.integrity import propose_canonical_ids
from claimgraph.scratch import materialize, materialize_measured
from claimgraph.sources.store import GraphStore


def remap_name_keyed_edges(spark: SparkSession, store_location: str) -> DataFrame:
    """Remap the edges of name-keyed nodes to the ids from ``propose_canonical_ids``.

    Edges that end up with the same key are merged, keeping the union of their papers. Returns the
    new edge table with ``n_edges`` and ``n_moved``: how many original edges each row represents,
    and how many of those were remapped. The table is replaced atomically, and only if an edge was
    remapped, so the job is safe to interrupt and rerun. Nodes are left unchanged.
    """
    store = GraphStore.open(spark, store_location)
    graph = store.with_origins()
    id_mapping = materialize(
        propose_canonical_ids(graph).select("ontology_id", "target_id").dropna()
    )
    remapped_endpoints = {
        f"{e}_ontology_id": coalesce(f"{e}_target_id", f"{e}_ontology_id")
        for e in EDGE_ENDPOINTS
    }
    edges, metrics = materialize_measured(
        join_endpoints(graph.edges, id_mapping, id_mapping, "target_id", how="left")
        .withColumns(remapped_endpoints)
        .withColumn(
            "moved", expr("coalesce(head_target_id, tail_target_id) IS NOT NULL")
        )
        .select(*graph.edges.columns, "moved"),
        n_moved=count_if("moved"),
    )
    edge_counts = edges.groupBy(*EDGE_KEY).agg(
        count("*").alias("n_edges"), count_if("moved").alias("n_moved")
    )
    merged_papers = (
        skew_join(edges, edge_counts.filter("n_edges > 1"), EDGE_KEY)
        .select(*edge_counts.columns, explode_outer("pubmed_ids").alias("paper"))
        .distinct()
        .groupBy(*edge_counts.columns)
        .agg(sort_array(collect_list("paper")).alias("papers"))
    )
    deduplicated_edges = keep_first_per_key(
        edges, EDGE_KEY, ["moved", "file_no", "line_no", "record_id"]
    )
    merged_edges = deduplicated_edges.join(
        merged_papers, list(EDGE_KEY), "left"
    ).withColumns(
        {
            "pubmed_ids": coalesce("papers", "pubmed_ids"),
            "n_edges": coalesce("n_edges", lit(1)),
            "n_moved": coalesce("n_moved", col("moved").cast("bigint")),
        }
    )
    merged_edges = materialize(merged_edges.drop("papers", "moved"))
    if metrics["n_moved"]:
        store.replace_edges(merged_edges)
    return merged_edges

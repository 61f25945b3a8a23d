"""Graph load and release check queries that run on a folder of tables.

Loads write to a scratch copy of the stored graph. Use ``jobs`` to update a persistent store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimgraph.catalog import PHENO
from claimgraph.functions.text import join_list
from claimgraph.model import EDGE_KEY
from claimgraph.operators.graph import Graph, build_edges, join_endpoints, build_nodes
from claimgraph.operators.joins import union_all
from claimgraph.operators.triplets import FEED_ORDER
from claimgraph.plans.loading import jobs, releases
from claimgraph.scratch import scratch_path
from claimgraph.sources import exports
from claimgraph.sources.dumps import open_dumps
from claimgraph.sources.store import (
    open_edges,
    open_graph,
    open_nodes,
    create_scratch_store,
)
from claimgraph.sources.tables import read_table


def flatten_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """Select the edge key, the PubMed IDs as a delimited string, and ``columns``."""
    return edges.select(
        *EDGE_KEY, join_list("pubmed_ids").alias("pubmed_ids"), *columns
    )


def flatten_edges_with_nodes(graph: Graph, *columns: str) -> DataFrame:
    """Apply ``flatten_edges`` and append the names and types of the head and tail nodes."""
    nodes, edges = graph
    enriched_edges = join_endpoints(
        edges, nodes, nodes, "name", "node_type"
    ).withColumnsRenamed({"head_node_type": "head_type", "tail_node_type": "tail_type"})
    return flatten_edges(
        enriched_edges, *columns, "head_name", "head_type", "tail_name", "tail_type"
    )


def load_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dumps into a new store and return its edges with their endpoint nodes."""
    return flatten_edges_with_nodes(
        jobs.load_dumps(spark, folder, scratch_path(spark, "store")).graph()
    )


def resume_graph_load(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a load and report each source as skipped or loaded, with added node and edge counts."""
    store = create_scratch_store(spark, open_graph(spark, folder))
    return jobs.resume_load(spark, folder, store.location)


def replace_source_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the phenotype source from its new dump and return all edges in the store."""
    store = create_scratch_store(spark, open_graph(spark, folder))
    graph = jobs.replace_source(spark, PHENO, folder, store.location).graph()
    return flatten_edges(graph.named_edges("left"), "head_name", "tail_name")


def merge_feed_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the node table after merging the feed; ``record_id`` is set for inserted nodes."""
    store = create_scratch_store(spark)
    store.nodes.replace(open_nodes(spark, folder))
    triplets = jobs.materialize_valid_records(read_table(spark, folder, "triplet_feed"))
    store.add_nodes(build_nodes(triplets, FEED_ORDER))
    return store.nodes.read().select("ontology_id", "name", "node_type", "record_id")


def merge_feed_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edge table after merging the feed; ``record_id`` is set for inserted edges."""
    store = create_scratch_store(spark)
    store.replace_edges(open_edges(spark, folder))
    triplets = jobs.materialize_valid_records(read_table(spark, folder, "triplet_feed"))
    store.add_edges(build_edges(triplets, FEED_ORDER))
    return flatten_edges(store.edges.read(), "record_id")


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nodes and edges in the stored graph."""
    return open_graph(spark, folder).summary()


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Build nodes from the dumps, each with the source row that supplied its name and type."""
    return releases.build_nodes_with_lineage(open_dumps(spark, folder))


def source_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each dump is fully loaded by comparing edge counts and edge keys."""
    dumps = open_dumps(spark, folder, required=True)
    return releases.check_load_completeness(dumps, open_edges(spark, folder))


def release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges that differ between the current dumps and the stored graph."""
    dumps = open_dumps(spark, folder, required=True)
    return releases.diff_edges(dumps, open_edges(spark, folder))


def export_graph_for_import(spark: SparkSession, folder: str) -> DataFrame:
    """Export the graph as CSV for a graph database and return each record with its ``folder``."""
    output_path = scratch_path(spark, "graph")
    return union_all(
        exports.read_csv_records(spark, f"{output_path}/{name}").selectExpr(
            f"'{name}' AS folder", "*"
        )
        for name in exports.write_graph_csv(open_graph(spark, folder), output_path)
    )

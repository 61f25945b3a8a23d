"""Helpers to generate a synthetic graph of any size and load a graph into a store."""

from pyspark.sql.functions import lit

from claimgraph.operators.graph import Graph
from claimgraph.sources.store import GraphStore


def ring(spark, size):
    ids_df = spark.range(size)
    nodes_df = ids_df.selectExpr(
        "'N' || id AS ontology_id", "'acid ' || md5(string(id)) AS name"
    )
    edges_df = ids_df.selectExpr(
        "'N' || id AS head_ontology_id",
        f"'N' || (id + 1) % {size} AS tail_ontology_id",
        "'CAUSES' AS predicate",
        "'lab' AS source",
        "array(string(id)) AS pubmed_ids",
    )
    return Graph(nodes_df.withColumn("node_type", lit("Chemical")), edges_df)


def stored(spark, folder, graph):
    store = GraphStore.create(spark, str(folder))
    store.restore(graph)
    return store

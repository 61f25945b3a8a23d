"""Graph store made up of a node table and an edge table, both loaded incrementally."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimgraph import files
from claimgraph.catalog import SOURCE_NAMES
from claimgraph.model import (
    EDGE_KEY,
    EDGE_SCHEMA,
    NODE_KEY,
    NODE_SCHEMA,
    Lookup,
    field_names,
)
from claimgraph.operators.graph import Graph, build_edges, build_nodes
from claimgraph.operators.lookup import match_edges
from claimgraph.scratch import materialize, scratch_path
from claimgraph.sources.edge_index import EdgeIndex
from claimgraph.sources.indexed_graph import IndexedGraph
from claimgraph.sources.ledger import Ledger, list_committed_writes
from claimgraph.sources.name_index import NameIndex
from claimgraph.sources.tables import read_table, table_path

# Lineage of a stored row: either a line of a dump file or a feed record.
_LINEAGE_SCHEMA = "file_no bigint, line_no bigint, record_id bigint"
_MARKER_FILE = "_GRAPH_STORE"


def edge_partition() -> Column:
    """Return the partition value for an edge, derived from its ``source`` column."""
    return when(col("source").isin(*SOURCE_NAMES), col("source")).otherwise("other")


def _update_index(df: DataFrame, index: NameIndex | EdgeIndex) -> DataFrame:
    if index.is_built():
        df = materialize(df)
        index.add(df)
    return df


class GraphStore:
    """A graph persisted as ``nodes`` and ``edges`` tables under one location.

    Edges are partitioned by dump source, and all other producers share one extra partition. Merges
    are insert-only and write nodes before edges, so they are safe to retry after a failure at any
    point and readers never see a dangling edge. Once the node name index (``names``) or the edge
    endpoint index (``ends``) is built, the methods of this class maintain it, writing index entries
    before the rows they reference.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.nodes = Ledger(
            spark,
            f"{location}/nodes",
            f"{NODE_SCHEMA}, source string, {_LINEAGE_SCHEMA}",
            NODE_KEY,
        )
        edge_schema = f"{EDGE_SCHEMA}, {_LINEAGE_SCHEMA}, pooled boolean"
        self.edges = Ledger(
            spark, f"{location}/edges", edge_schema, EDGE_KEY, edge_partition()
        )
        self.names = NameIndex(self.nodes, f"{location}/name_index")
        self.ends = EdgeIndex(self.edges, f"{location}/edge_index")

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> GraphStore:
        """Open the store at ``location``, creating it if it does not exist."""
        store = cls(spark, location)
        for table in (store.nodes, store.edges):
            files.create_directory(spark, table.path)
            store._require_readable(table)
        files.touch_file(spark, f"{location}/{_MARKER_FILE}")
        return store

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> GraphStore:
        """Open the store at ``location``, which must already exist."""
        store = cls(spark, location)
        for table in (store.nodes, store.edges):
            if not files.exists(spark, table.path):
                raise FileNotFoundError(
                    f"no graph store at {location}: {table.path} is missing"
                )
            store._require_readable(table)
        return store

    def _require_readable(self, table: Ledger) -> None:
        """Raise on content that would otherwise be silently read as an empty table."""
        spark = table.spark
        if unknown_entries := table.foreign_entries():
            raise ValueError(
                f"cannot read the store at {self.location}: {unknown_entries[0]} is unknown"
            )
        if not files.exists(spark, f"{self.location}/{_MARKER_FILE}"):
            if table.unused_folders() and not list_committed_writes(spark, table.path):
                raise ValueError(
                    f"cannot read the store at {self.location}: its markers are lost"
                )

    def with_origins(self) -> Graph:
        """Return a snapshot of the graph with each row's lineage (dump line or feed record)."""
        edges = self.edges.read()
        return Graph(self.nodes.read(), edges)

    def graph(self) -> Graph:
        """Return a snapshot of the graph without lineage columns."""
        nodes, edges = self.with_origins()
        return Graph(
            nodes.select(field_names(NODE_SCHEMA)),
            edges.select(field_names(EDGE_SCHEMA)),
        )

    def restore(self, graph: Graph) -> None:
        """Overwrite the contents of the store with ``graph``."""
        self.nodes.replace(_update_index(graph.nodes, self.names))
        self.replace_edges(graph.edges)

    def add_nodes(self, nodes: DataFrame) -> DataFrame:
        """Insert the nodes whose id is not yet stored and return the inserted rows."""
        return self.nodes.append(_update_index(self.nodes.absent(nodes), self.names))

    def add_edges(
        self, edges: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Insert the edges whose key is not yet stored and return the inserted rows.

        If ``partitions`` is given, only those are scanned, so it must cover all of ``edges``.
        """
        return self.edges.append(
            _update_index(self.edges.absent(edges, partitions), self.ends)
        )

    def replace_edges(self, edges: DataFrame, partition: str = "") -> None:
        """Overwrite all stored edges, or only one dump's ``partition``, with ``edges``."""
        self.edges.replace(_update_index(edges, self.ends), partition)

    def upsert_edges(self, edges: DataFrame, tag: str = "") -> None:
        """Upsert ``edges`` by key. A write with a ``tag`` is applied only once."""
        if self.ends.is_built():
            edges = materialize(edges)
            self.ends.add(materialize(self.edges.absent(edges)))
        self.edges.upsert(edges, tag)

    def merge(
        self,
        triplets: DataFrame,
        order_by: Sequence[str],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Insert the new nodes and edges from ``triplets``, which is evaluated more than once.

        Existing rows are never updated. Among duplicates, the first by ``order_by`` is kept.
        """
        self.add_nodes(build_nodes(triplets, order_by))
        self.add_edges(build_edges(triplets, order_by), partitions)

    def compact(self) -> list[str]:
        """Compact each table and index into a single write and return the unused directories."""
        tables = [self.nodes, self.edges]
        for table in tables:
            table.compact()
        for index in (self.names, self.ends):
            if index.is_built():
                index.build()
            tables += index.tables
        return [folder for table in tables for folder in table.unused_folders()]


def _open(
    spark: SparkSession, location: str, table_name: str, schema: str
) -> DataFrame:
    if files.exists(spark, table_path(location, f"stored_{table_name}")):
        return read_table(spark, location, f"stored_{table_name}")
    return (
        getattr(GraphStore.open(spark, location), table_name)
        .read()
        .select(*field_names(schema))
    )


def open_nodes(spark: SparkSession, location: str) -> DataFrame:
    """Read the nodes from a graph store or from a directory with a ``stored_nodes`` table."""
    return _open(spark, location, "nodes", NODE_SCHEMA)


def open_edges(spark: SparkSession, location: str) -> DataFrame:
    """Read the edges from a graph store or from a directory with a ``stored_edges`` table."""
    return _open(spark, location, "edges", EDGE_SCHEMA)


def open_graph(spark: SparkSession, location: str) -> Graph:
    """Open the nodes and edges. With both indexes built, queries scan only reachable data."""
    if (name_index := open_name_index(spark, location)) and (
        edge_index := open_edge_index(spark, location)
    ):
        return IndexedGraph(
            GraphStore.open(spark, location).graph, name_index, edge_index
        )
    # List the edge files first so that a concurrent merge cannot cause dangling edges.
    edges = open_edges(spark, location)
    return Graph(open_nodes(spark, location), edges)


def open_name_index(spark: SparkSession, location: str) -> NameIndex | None:
    """Return the index for the nodes read by ``open_nodes``, or None if there is none."""
    if files.exists(spark, table_path(location, "stored_nodes")):
        return None
    index = GraphStore(spark, location).names
    return index if index.is_built() else None


def open_edge_index(spark: SparkSession, location: str) -> EdgeIndex | None:
    """Return the index for the edges read by ``open_edges``, or None if there is none."""
    if files.exists(spark, table_path(location, "stored_edges")):
        return None
    index = GraphStore(spark, location).ends
    return index if index.is_built() else None


def run_lookup(spark: SparkSession, location: str, lookup: Lookup) -> DataFrame:
    """Return the matches for ``lookup`` in the graph at ``location``, using any built indexes."""
    graph = open_graph(spark, location)
    indexes = open_name_index(spark, location), open_edge_index(spark, location)
    return match_edges(graph, lookup, *indexes)


def create_scratch_store(spark: SparkSession, graph: Graph | None = None) -> GraphStore:
    """Create a temporary store for this run, to dry-run a load against a copy of ``graph``."""
    store = GraphStore.create(spark, scratch_path(spark, "store"))
    if graph is not None:
        store.restore(graph)
    return store

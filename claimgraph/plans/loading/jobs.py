"""Jobs that write to the graph store. Each is idempotent and safe to rerun if interrupted."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, when

from claimgraph.catalog import Source
from claimgraph.model import EDGE_KEY, TRIPLET_FIELDS
from claimgraph.operators.graph import build_edges, build_nodes, extract_candidate_edges
from claimgraph.operators.triplets import (
    DUMP_ORDER,
    FEED_ORDER,
    materialize_source_triplets,
    validate_triplets,
)
from claimgraph.plans.loading.releases import count_by_source
from claimgraph.scratch import materialize, materialize_measured, temporary_tables
from claimgraph.sources.dumps import (
    Locations,
    open_dumps,
    rejected_records,
    require_dump,
)
from claimgraph.sources.landing import land_files
from claimgraph.sources.store import GraphStore

log = logging.getLogger(__name__)


def _log_store_totals(store: GraphStore) -> None:
    log.info(
        "%s holds %d nodes and %d edges",
        store.location,
        *store.graph().summary().first(),
    )


@temporary_tables()
def load_dumps(
    spark: SparkSession, locations: Locations, store_location: str
) -> GraphStore:
    """Merge all dumps into the store, creating it if it does not exist.

    Statements are not deduplicated across sources, so a fact in two sources becomes two edges.
    """
    store = GraphStore.create(spark, store_location)
    dumps = open_dumps(spark, locations, rejected_records(spark, store_location))
    triplets = materialize_source_triplets(dumps)
    store.merge(triplets, DUMP_ORDER)
    _log_store_totals(store)
    return store


def load_delivery(
    spark: SparkSession, delivery_dir: str, raw_dir: str, store_location: str
) -> GraphStore:
    """Land the delivered gzip files not yet in ``raw_dir``, then load all dumps from there."""
    land_files(spark, delivery_dir, raw_dir)
    return load_dumps(spark, raw_dir, store_location)


def resume_load(
    spark: SparkSession, locations: Locations, store_location: str
) -> DataFrame:
    """Load only the sources that have fewer edges in the store than in their dump.

    Returns one row per source with the expected and stored edge counts, the action taken and the
    number of nodes and edges added. Edges are written atomically, so an interrupted run cannot make
    a partially loaded source look complete.
    """
    store = GraphStore.open(spark, store_location)
    dumps = open_dumps(spark, locations, rejected_records(spark, store_location))
    triplets = materialize_source_triplets(dumps)
    edge_keys = extract_candidate_edges(triplets).select(*EDGE_KEY).distinct()
    counts_before = materialize(
        count_by_source(expected_edges=edge_keys, edges_before=store.edges.read())
    )
    is_incomplete = col("edges_before") < col("expected_edges")
    pending_sources = [
        row.source for row in counts_before.filter(is_incomplete).collect()
    ]
    log.info("sources to load: %s", ", ".join(pending_sources) or "none")

    pending_triplets = triplets.filter(col("source").isin(pending_sources))
    counts_added = count_by_source(
        nodes_added=store.add_nodes(build_nodes(pending_triplets, DUMP_ORDER)),
        edges_added=store.add_edges(
            build_edges(pending_triplets, DUMP_ORDER), pending_sources
        ),
    )
    _log_store_totals(store)
    return counts_before.join(counts_added, "source").select(
        "source",
        "expected_edges",
        "edges_before",
        when(is_incomplete, "loaded").otherwise("skipped").alias("action"),
        "edges_added",
        "nodes_added",
        expr("edges_before + edges_added AS edges_after"),
    )


@temporary_tables()
def replace_source(
    spark: SparkSession, source: Source, folder: str, store_location: str
) -> GraphStore:
    """Overwrite one source's edges with those in its new dump, removing any withdrawn edges.

    Nodes are append-only, and the edges of other sources are neither read nor rewritten.
    A missing dump raises an error, since loading it as empty would delete all the source's edges.
    """
    store = GraphStore.open(spark, store_location)
    dump = require_dump(
        spark, folder, source, rejected_records(spark, store_location, source.name)
    )
    triplets = materialize_source_triplets({source: dump})
    store.add_nodes(build_nodes(triplets, DUMP_ORDER))
    store.replace_edges(build_edges(triplets, DUMP_ORDER), source.name)
    return store


def materialize_valid_records(feed: DataFrame) -> DataFrame:
    """Validate and materialize the feed, log the invalid count and return the valid records."""
    is_valid = col("verdict") == "ok"
    validated, metrics = materialize_measured(
        validate_triplets(feed).select("verdict", *FEED_ORDER, *TRIPLET_FIELDS),
        skipped=count_if(~is_valid),
    )
    log.info("%d invalid deliveries are left out", metrics["skipped"])
    return validated.filter(is_valid)


@temporary_tables()
def merge_feed(feed: DataFrame, store_location: str) -> GraphStore:
    """Insert the nodes and edges of valid submitted triplets, leaving existing rows unchanged."""
    store = GraphStore.open(feed.sparkSession, store_location)
    store.merge(materialize_valid_records(feed), FEED_ORDER)
    _log_store_totals(store)
    return store

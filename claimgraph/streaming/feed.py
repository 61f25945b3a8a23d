"""Streaming jobs for the feed of submitted triplets, which has at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimgraph.functions.text import distinct_entries, join_list
from claimgraph.model import EDGE_KEY, TRIPLET_FIELDS, TRIPLET_SCHEMA
from claimgraph.operators.graph import extract_candidate_edges
from claimgraph.operators.joins import union_all
from claimgraph.operators.triplets import (
    FEED_ORDER,
    STATEMENT_KEY,
    deduplicate_feed,
    filter_valid_triplets,
    validate_triplets,
    with_statement_key,
)
from claimgraph.plans.triplets.jobs import open_rejected_submissions
from claimgraph.scratch import materialize, materialize_measured
from claimgraph.sources.ledger import Ledger
from claimgraph.sources.store import GraphStore, edge_partition
from claimgraph.streaming.runner import deduplicate_stream, start

_COUNTS = ("n_records", "n_ok", "n_rejected", "n_late")
_HOUR_IN_MICROS = 3600 * 10**6


def open_first_seen_triplets(spark: SparkSession, output: str) -> Ledger:
    """Open the output table that ``unify_feed`` appends to."""
    return Ledger(spark, output, f"record_id bigint, {TRIPLET_SCHEMA}")


def open_hourly_counts(spark: SparkSession, output: str) -> Ledger:
    """Open the output table that ``count_feed`` upserts into."""
    count_fields = ", ".join(f"{name} bigint" for name in _COUNTS)
    schema = f"hour_start timestamp, source string, {count_fields}"
    return Ledger(spark, output, schema, key=("hour_start", "source"))


def merge_feed(
    feed: DataFrame, store_location: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the store, writing invalid records once to its rejects table."""
    store = GraphStore.open(feed.sparkSession, store_location)
    rejects_table = open_rejected_submissions(feed.sparkSession, store_location)

    def merge_batch(batch_df: DataFrame, tag: str) -> None:
        is_valid = col("verdict") == "ok"
        validated_df, metrics = materialize_measured(
            batch_df,
            partitions=collect_set(when(is_valid, edge_partition())),
            n_invalid=count_if(~is_valid),
        )
        if metrics["n_invalid"]:
            rejects_table.append(
                rejects_table.absent(deduplicate_feed(validated_df.filter(~is_valid))),
                tag,
            )
        store.merge(validated_df.filter(is_valid), FEED_ORDER, metrics["partitions"])

    return start(validate_triplets(feed), merge_batch, checkpoint, every)


def unify_feed(
    feed: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate valid statements across sources, emitting the first occurrence of each."""
    table = open_first_seen_triplets(feed.sparkSession, output)
    triplets = with_statement_key(
        filter_valid_triplets(feed).select(*FEED_ORDER, *TRIPLET_FIELDS)
    )

    def append_batch(batch_df: DataFrame, tag: str) -> None:
        # A replayed batch is not rewritten, but it must still be evaluated to commit the state.
        table.append(materialize(batch_df), tag)

    first_seen = deduplicate_stream(triplets, STATEMENT_KEY, FEED_ORDER)
    return start(first_seen, append_batch, checkpoint, every, mode="update")


def count_feed(
    feed: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Count total, valid, rejected and late distinct records per UTC hour and source.

    Records are bucketed by ``produced_at``, falling back to ``received_at``. A record is late if it
    was received over an hour after it was produced. There is no watermark, so late records are
    always counted.
    """
    table = open_hourly_counts(feed.sparkSession, output)
    event_micros = "unix_micros(coalesce(produced_at, received_at))"
    records = validate_triplets(feed).selectExpr(
        "record_id",
        f"timestamp_micros({event_micros} - pmod({event_micros}, {_HOUR_IN_MICROS})) AS hour_start",
        "source",
        "verdict = 'ok' AS ok",
        f"unix_micros(received_at) - unix_micros(produced_at) > {_HOUR_IN_MICROS} AS late",
    )

    def upsert_counts(batch_df: DataFrame, tag: str) -> None:
        conditions = zip(_COUNTS, ("true", "ok", "NOT ok", "late"))
        batch_counts = materialize(
            batch_df.groupBy(*table.key).agg(
                *(expr(f"count_if({cond}) AS {name}") for name, cond in conditions)
            )
        )
        combined_df = table.read_keys(batch_counts).unionByName(batch_counts)
        table.upsert(
            combined_df.groupBy(*table.key).agg(
                *(F.sum(name).alias(name) for name in _COUNTS)
            ),
            tag,
        )

    deduplicated_df = deduplicate_stream(records, ["record_id"], FEED_ORDER)
    return start(deduplicated_df, upsert_counts, checkpoint, every, mode="update")


def pool_evidence(
    feed: DataFrame, store_location: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert edges, accumulating the PubMed ids from all valid records of each edge.

    An upserted edge gets sorted, distinct PubMed ids and is flagged as ``pooled``. Existing edges
    keep their lineage, and new edges take their lowest ``record_id``. Other edges are not
    rewritten, and nodes are left to ``merge_feed``.
    """
    store = GraphStore.open(feed.sparkSession, store_location)

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        incoming_edges, metrics = materialize_measured(
            batch_df, partitions=collect_set(edge_partition())
        )
        existing_edges = store.edges.read_keys(incoming_edges, metrics["partitions"])
        first_origin = F.min("origin").alias("origin")
        merged_edges = (
            union_all([existing_edges, incoming_edges.withColumn("is_new", lit(True))])
            .withColumn("origin", struct("is_new", "file_no", "line_no", "record_id"))
            .withColumn("paper", explode_outer("pubmed_ids"))
            .groupBy(*EDGE_KEY, "paper")
            .agg(first_origin)
            .groupBy(*EDGE_KEY)
            .agg(sort_array(collect_list("paper")).alias("pubmed_ids"), first_origin)
        )
        store.upsert_edges(
            merged_edges.selectExpr("*", "origin.*", "true AS pooled"), tag
        )

    return start(
        extract_candidate_edges(filter_valid_triplets(feed), "record_id"),
        upsert_batch,
        checkpoint,
        every,
    )


def compute_evidence_deltas(store: GraphStore, baseline_edges: DataFrame) -> DataFrame:
    """Return the edges upserted by ``pool_evidence``, with their papers and new-paper counts."""
    baseline_count = size(distinct_entries("pubmed_ids")).alias("n_earlier")
    pooled_edges = store.edges.read().filter("pooled")
    return pooled_edges.join(
        baseline_edges.select(*EDGE_KEY, baseline_count), list(EDGE_KEY), "left"
    ).select(
        *EDGE_KEY,
        isnotnull("n_earlier").alias("was_stored"),
        expr("bigint(size(pubmed_ids)) AS n_papers"),
        expr("size(pubmed_ids) - coalesce(n_earlier, 0L) AS n_new_papers"),
        join_list("pubmed_ids").alias("papers"),
    )

"""Summarize a release of the dumps and reconcile it with the stored graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from claimgraph.catalog import SOURCE_NAMES, SourceFrames, get_source_name
from claimgraph.functions.text import distinct_entries
from claimgraph.model import EDGE_KEY
from claimgraph.operators.graph import (
    build_edges,
    extract_mentions,
    extract_candidate_edges,
)
from claimgraph.operators.joins import union_all
from claimgraph.operators.triplets import DUMP_ORDER, source_triplets
from claimgraph.sources.tables import create_constants_df


def _count_flags(df: DataFrame, **flags: Column) -> DataFrame:
    """Count the rows matching each flag, returning one row for each of the three sources."""
    all_sources = create_constants_df(df.sparkSession, "source", SOURCE_NAMES)
    known_source_rows = df.filter(col("source").isin(*SOURCE_NAMES))
    count_exprs = (count_if(flag).alias(name) for name, flag in flags.items())
    return (
        union_all([known_source_rows, all_sources]).groupBy("source").agg(*count_exprs)
    )


def count_by_source(**tables: DataFrame) -> DataFrame:
    """Count the rows in each of ``tables``, returning one row for each of the three sources."""
    flagged_rows = union_all(
        df.selectExpr("source", f"true AS {name}") for name, df in tables.items()
    )
    return _count_flags(flagged_rows, **{name: col(name) for name in tables})


def build_nodes_with_lineage(dumps: SourceFrames) -> DataFrame:
    """Build the nodes of a release, each with its first source row and its mention count."""
    first_mention = F.min(struct(*DUMP_ORDER, "end", "name", "node_type"))
    return (
        extract_mentions(source_triplets(dumps), *DUMP_ORDER)
        .groupBy(xxhash64("ontology_id"), "ontology_id")
        .agg(first_mention.alias("first"), count("*").alias("n_mentions"))
        .select(
            "ontology_id",
            "first.name",
            "first.node_type",
            get_source_name("first.source_rank").alias("first_source"),
            col("first.line_no").alias("first_line_no"),
            "n_mentions",
        )
    )


def check_load_completeness(dumps: SourceFrames, stored_edges: DataFrame) -> DataFrame:
    """Count the expected, stored, missing and surplus edge keys for each source."""
    edge_keys = union_all(
        [
            extract_candidate_edges(source_triplets(dumps)).selectExpr(
                *EDGE_KEY, "true AS new"
            ),
            stored_edges.selectExpr(*EDGE_KEY, "false AS new"),
        ]
    )
    presence_flags = edge_keys.groupBy(*EDGE_KEY).agg(
        expr("bool_or(new) AS expected"), expr("bool_or(NOT new) AS stored")
    )
    expected = col("expected")
    stored = col("stored")
    counts = _count_flags(
        presence_flags,
        n_expected=expected,
        n_stored=stored,
        n_missing=~stored,
        n_surplus=~expected,
    )
    return counts.selectExpr(
        "source",
        "n_expected",
        "n_stored",
        "n_stored >= n_expected AS complete_by_count",
        "n_missing",
        "n_surplus",
    )


def diff_edges(dumps: SourceFrames, stored_edges: DataFrame) -> DataFrame:
    """Return the edges that a release adds or withdraws, or whose set of PubMed IDs it changes."""

    def select_pubmed_ids(edges: DataFrame, alias: str) -> DataFrame:
        return edges.select(*EDGE_KEY, distinct_entries("pubmed_ids").alias(alias))

    def count_set_difference(left_col: str, right_col: str) -> Column:
        arrays = (coalesce(name, array()) for name in (left_col, right_col))
        return size(array_except(*arrays)).cast("bigint")

    new_edges = select_pubmed_ids(
        build_edges(source_triplets(dumps), DUMP_ORDER), "new"
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "withdrawn")
        .when(sort_array("new") != sort_array("old"), "evidence_changed")
    )
    return (
        new_edges.join(select_pubmed_ids(stored_edges, "old"), list(EDGE_KEY), "full")
        .select(
            *EDGE_KEY,
            change_type.alias("difference"),
            count_set_difference("new", "old").alias("n_papers_gained"),
            count_set_difference("old", "new").alias("n_papers_lost"),
        )
        .filter("difference IS NOT NULL")
    )

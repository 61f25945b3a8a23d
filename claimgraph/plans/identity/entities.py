"""Detect and resolve conflicts that arise because statements are keyed by name and nodes by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower, monotonically_increasing_id

from claimgraph.catalog import SourceFrames
from claimgraph.functions.text import collect_sorted_list
from claimgraph.operators.components import connected_components
from claimgraph.operators.graph import extract_mentions
from claimgraph.operators.joins import skew_join
from claimgraph.operators.network import get_distinct_pairs
from claimgraph.operators.triplets import source_triplets
from claimgraph.scratch import materialize

_TYPED_ID = ["node_type", "ontology_id"]


def _count_name_variants(dumps: SourceFrames) -> DataFrame:
    """Count mentions by node type, id and lowercased name."""
    mentions = extract_mentions(source_triplets(dumps))
    return mentions.groupBy(*_TYPED_ID, lower("name").alias("name")).count()


def find_identity_conflicts(dumps: SourceFrames) -> DataFrame:
    """Find ids with multiple names or types and names with multiple ids, and list the variants."""
    conflict_kinds_sql = """stack(3, 'id_many_names', ontology_id, name,
                        'id_many_types', ontology_id, node_type,
                        'name_many_ids', name, ontology_id) AS (kind, subject, variant)"""
    return (
        _count_name_variants(dumps)
        .filter("name != ''")
        .selectExpr(conflict_kinds_sql)
        .distinct()
        .groupBy("kind", "subject")
        .agg(
            count("*").alias("n_variants"),
            collect_sorted_list("variant").alias("variants"),
        )
        .filter("n_variants > 1")
    )


def resolve(dumps: SourceFrames) -> DataFrame:
    """Group ids of the same type into entities when shared names connect them transitively.

    The most frequently mentioned id becomes the entity id. Ids that share a name are each linked to
    a single anchor id, which yields the same connected components as linking every pair.
    """
    name_variants = materialize(
        _count_name_variants(dumps).withColumn("row", monotonically_increasing_id())
    )
    vertices = materialize(
        name_variants.groupBy(*_TYPED_ID).agg(
            F.min("row").alias("vertex"), F.sum("count").alias("n")
        )
    )
    vertex_names = skew_join(name_variants.filter("name != ''"), vertices, _TYPED_ID)
    anchors = vertex_names.groupBy("node_type", "name").agg(
        F.min("vertex").alias("anchor")
    )
    links = get_distinct_pairs(
        skew_join(vertex_names, anchors, ["node_type", "name"]), "vertex", "anchor"
    )

    vertex_components = materialize(
        vertices.join(connected_components(materialize(links)), "vertex", "left")
    )
    linked_ids = vertex_components.filter("component IS NOT NULL")
    entities = linked_ids.groupBy("component").agg(
        expr("min_by(ontology_id, struct(-n, ontology_id)) AS entity_id"),
        count("*").alias("n_ids"),
    )
    singletons = vertex_components.filter("component IS NULL").selectExpr(
        *_TYPED_ID, "ontology_id", "1L"
    )
    resolved_ids = skew_join(linked_ids, entities, ["component"]).select(
        *_TYPED_ID, "entity_id", "n_ids"
    )
    return resolved_ids.union(singletons)

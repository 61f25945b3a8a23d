"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, xxhash64

from claimgraph.operators.joins import skew_join
from claimgraph.operators.network import symmetrize_pairs, get_distinct_pairs
from claimgraph.scratch import materialize, materialize_measured


def _select_parents(pairs: DataFrame) -> DataFrame:
    """Set each vertex's ``parent`` to the minimum hash of itself and its neighbours.

    The hash is collision-free on 64-bit integers.
    """
    min_hash = expr("min(least(xxhash64(src), xxhash64(dst))) AS parent")
    return symmetrize_pairs(pairs).groupBy(col("src").alias("vertex")).agg(min_hash)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``vertex`` in ``pairs`` (``low``, ``high``).

    Each iteration contracts every vertex into the minimum hash in its neighbourhood. This shrinks
    any graph by a constant factor on average, so even a path needs only O(log n) iterations, each
    cheaper than the last. Labels are opaque and should only be compared for equality.
    """
    levels, has_pairs = [], True
    while has_pairs:
        parents = _select_parents(pairs)
        levels.append(parents)
        for endpoint in ("low", "high"):
            pairs = skew_join(
                pairs, parents.toDF(endpoint, f"{endpoint}_parent"), [endpoint]
            )
        pairs, metrics = materialize_measured(
            get_distinct_pairs(pairs, "low_parent", "high_parent"), n=count("*")
        )
        has_pairs = metrics["n"] > 0

    def build_label_expr(level: int) -> str:
        return f"struct({level} AS level, parent)"

    labels = levels.pop().selectExpr(
        "vertex", f"{build_label_expr(len(levels))} AS component"
    )
    while levels:
        joined = skew_join(
            levels.pop(), labels.toDF("parent", "component"), ["parent"], "left"
        )
        labels = joined.selectExpr(
            "vertex",
            f"coalesce(component, {build_label_expr(len(levels))}) AS component",
        )
    return labels


def connected_blocks(pairs: DataFrame, max_vertices: int) -> DataFrame:
    """Assign each ``vertex`` to a ``block`` of nearby vertices, labelled by its minimum vertex id.

    Uses the same contraction as ``connected_components``, but rejects any merge that would exceed
    ``max_vertices``.
    """
    vertices = symmetrize_pairs(pairs).select(col("src").alias("vertex")).distinct()
    sizes = vertices.withColumn("size", lit(1))
    levels = []
    for level in range(max_vertices.bit_length()):
        min_hash = F.min(
            least(*(xxhash64(endpoint, lit(level)) for endpoint in ("src", "dst")))
        )
        proposals = (
            symmetrize_pairs(pairs)
            .groupBy(col("src").alias("vertex"))
            .agg(min_hash.alias("wish"))
        )
        proposals = proposals.join(sizes, "vertex")
        merges = proposals.groupBy("wish").agg(F.min("vertex"), F.sum("size"))
        accepted = merges.toDF("wish", "first", "n").filter(col("n") <= max_vertices)
        parent_exprs = (
            "vertex",
            "coalesce(first, vertex) AS parent",
            "coalesce(n, size) AS size",
        )
        parents = materialize(
            skew_join(proposals, accepted, ["wish"], "left").selectExpr(*parent_exprs)
        )
        levels.append(parents.drop("size"))
        sizes = parents.selectExpr("parent AS vertex", "size").distinct()
        for endpoint in ("low", "high"):
            pairs = skew_join(
                pairs, levels[-1].toDF(endpoint, f"{endpoint}_parent"), [endpoint]
            )
        pairs, metrics = materialize_measured(
            get_distinct_pairs(pairs, "low_parent", "high_parent"), n=count("*")
        )
        if not metrics["n"]:
            break
    blocks = levels.pop().toDF("vertex", "block")
    while levels:
        joined = skew_join(
            levels.pop(), blocks.toDF("parent", "block"), ["parent"], "left"
        )
        blocks = joined.selectExpr("vertex", "coalesce(block, parent) AS block")
    return blocks

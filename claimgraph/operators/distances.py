"""Multi-source breadth-first search with no depth limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from claimgraph.operators.joins import (
    count_rows_per_key,
    skew_join,
    tiled_join,
    union_all,
)
from claimgraph.scratch import materialize, materialize_measured, release

PLAIN_STEPS = 16
_MIN_SHORTCUT_BUDGET = 5_000_000


def _build_shortcut_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return all pairs within ``stride`` hops, with their distance as ``length``, and ``stride``.

    The stride doubles as long as the self-join size stays within a budget based on the edge count.
    This yields long strides on sparse graphs, where BFS is deep, and stops at once on dense ones.
    """
    shortcuts, metrics = materialize_measured(
        edges.withColumn("length", lit(1)), n=count("*")
    )
    budget = max(8 * metrics["n"], _MIN_SHORTCUT_BUDGET)
    stride = 1
    while True:
        left = shortcuts.filter(col("length") == stride).selectExpr("src", "dst AS via")
        right = shortcuts.selectExpr(
            "src AS via", "dst", f"length + {stride} AS length"
        )
        key_counts, metrics = materialize_measured(
            count_rows_per_key(left, right, "via"),
            work=expr("sum(double(n_left) * n_right)"),
        )
        if not metrics["work"] or metrics["work"] > budget:
            return shortcuts, stride
        joined = (
            tiled_join(left, right, "via", key_counts).filter("src != dst").drop("via")
        )
        extended = materialize(
            shortcuts.unionByName(joined)
            .groupBy("src", "dst")
            .agg(F.min("length").alias("length"))
        )
        release(shortcuts, key_counts)
        shortcuts, stride = extended, 2 * stride


def _run_bfs(
    edges: DataFrame, stride: int, frontier: DataFrame, depth: int, max_steps: int
) -> tuple[list[DataFrame], int | None]:
    """Expand the frontier up to ``max_steps`` times, by ``stride`` hops each time.

    Return the new layers and the depth reached, which is ``None`` if the search is complete.
    """
    layers = [frontier]
    for _ in range(max_steps):
        sources = (
            layers[-1].filter(col("hops") == depth).withColumnRenamed("vertex", "src")
        )
        reached = skew_join(edges, sources, ["src"]).selectExpr("dst", "hops + length")
        # Edges are symmetric, so any revisited vertex must be in the last two layers.
        candidates = union_all(layers[-2:]).union(reached)
        min_hops = candidates.groupBy("vertex").agg(F.min("hops").alias("hops"))
        layer, metrics = materialize_measured(
            min_hops.filter(col("hops") > depth), far=F.max("hops")
        )
        layers.append(layer)
        depth += stride
        if metrics["far"] != depth:
            return layers[1:], None
    return layers[1:], depth


def compute_hop_counts(
    edges: DataFrame, sources: DataFrame, plain_steps: int = PLAIN_STEPS
) -> DataFrame:
    """Return each ``vertex`` reachable from ``sources`` with its shortest distance in ``hops``.

    Evidence graphs are shallow, so the search starts one hop at a time. If it has not finished
    after ``plain_steps`` iterations, it prunes the explored vertices and traverses the rest of the
    graph with multi-hop shortcut edges.
    """
    frontier = materialize(sources.selectExpr("vertex", "0 AS hops"))
    layers, depth = _run_bfs(
        edges.withColumn("length", lit(1)), 1, frontier, 0, plain_steps
    )
    visited = union_all([frontier, *layers])
    while depth is not None:
        visited = materialize(visited)
        release(*layers)
        for endpoint in ("src", "dst"):
            explored = visited.filter(col("hops") < depth).selectExpr(
                f"vertex AS {endpoint}"
            )
            edges = skew_join(edges, explored, [endpoint], "left_anti")
        shortcuts, stride = _build_shortcut_edges(edges)
        edges = shortcuts.filter("length = 1").drop("length")
        frontier = visited.filter(col("hops") == depth)
        layers, depth = _run_bfs(shortcuts, stride, frontier, depth, plain_steps)
        visited = union_all([visited, *layers])
    return visited

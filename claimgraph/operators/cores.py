"""Compute the k-core of a graph by iterative peeling."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, row_number

from claimgraph.operators.components import connected_blocks
from claimgraph.operators.joins import probe_join
from claimgraph.scratch import materialize, materialize_measured, release
from claimgraph.session import add_package_to_worker_path

BLOCK_VERTICES = 4096
PLAIN_STEPS = 8


def _peel_block(degrees: pa.Table, internal_edges: pa.Table, k: int) -> pa.Table:
    """Return the vertices to remove from one block, assuming all vertices outside it remain."""
    degree_by_vertex = dict(
        zip(degrees["src"].to_pylist(), degrees["degree"].to_pylist())
    )
    removed = [vertex for vertex, degree in degree_by_vertex.items() if degree < k]
    sorted_edges = internal_edges.sort_by("src")
    sources = sorted_edges["src"].to_numpy()
    targets = sorted_edges["dst"].to_numpy()
    for vertex in removed:
        start, end = np.searchsorted(sources, [vertex, vertex + 1])
        for neighbour in filter(
            degree_by_vertex.__contains__, targets[start:end].tolist()
        ):
            degree_by_vertex[neighbour] -= 1
            if degree_by_vertex[neighbour] == k - 1:
                removed.append(neighbour)
    return pa.table({"dst": pa.array(removed, pa.int64())})


def _peel_blocks(
    edges: DataFrame, degrees: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Peel each block that has a vertex of degree below ``k``; other blocks are not shuffled.

    Return the removed vertices as ``dst``.
    """

    def peel(degrees: pa.Table, internal_edges: pa.Table) -> pa.Table:
        return _peel_block(degrees, internal_edges, k)

    block = expr(f"src div {block_size} AS block")
    active_blocks = materialize(
        degrees.filter(col("degree") < k).select(block).distinct()
    )
    internal_edges = edges.filter(f"src div {block_size} = dst div {block_size}")
    vertex_blocks, edge_blocks = (
        probe_join(
            df.select("*", block), active_blocks, ["block"], "left_semi"
        ).groupBy("block")
        for df in (degrees, internal_edges)
    )
    return materialize(
        vertex_blocks.cogroup(edge_blocks).applyInArrow(peel, "dst bigint")
    )


def _compute_renumbered_core(edges: DataFrame, k: int, block_size: int) -> DataFrame:
    """Run ``k_core`` with vertex ids remapped to co-locate neighbours in the same block."""
    blocks = connected_blocks(edges.filter("src < dst").toDF("low", "high"), block_size)
    offset = row_number().over(Window.partitionBy("block").orderBy("vertex")) - 1
    id_mapping = blocks.select(
        "vertex", (col("block") * block_size + offset).alias("number")
    )
    id_mapping = materialize(id_mapping)
    for endpoint in ("src", "dst"):
        edges = probe_join(edges, id_mapping.toDF(endpoint, "number"), [endpoint])
        edges = edges.withColumn(endpoint, col("number")).select("src", "dst")
    core = k_core(materialize(edges), k, block_size, plain_steps=None)
    return (
        core.toDF("number", "degree")
        .join(id_mapping, "number")
        .select("vertex", "degree")
    )


def k_core(
    edges: DataFrame,
    k: int,
    block_size: int = BLOCK_VERTICES,
    plain_steps: int | None = PLAIN_STEPS,
) -> DataFrame:
    """Return each ``vertex`` and its ``degree`` in the maximal subgraph of minimum degree ``k``.

    Vertices with degree below ``k`` are peeled until none remain. Edges are only scanned, to update
    the degrees of the removed vertices' neighbours. In each iteration, every block of consecutive
    vertex ids is peeled locally to a fixed point, so cascading removals need another iteration only
    when they cross a block boundary. If peeling has not converged after ``plain_steps`` iterations,
    the remaining vertices are repartitioned into blocks by connectivity.
    """
    add_package_to_worker_path(edges.sparkSession)
    edges, to_release = edges.select("src", "dst"), []
    next_degrees = edges.groupBy("src").agg(F.count("*").alias("degree"))
    for step in count():
        degrees, metrics = materialize_measured(
            next_degrees, weak=count_if(col("degree") < k)
        )
        release(*to_release)
        if not metrics["weak"]:
            return degrees.toDF("vertex", "degree")
        if step == plain_steps:
            for endpoint in ("src", "dst"):
                edges = probe_join(
                    edges, degrees.toDF(endpoint, "degree"), [endpoint], "left_semi"
                )
            return _compute_renumbered_core(
                materialize(edges.select("src", "dst")), k, block_size
            )
        removed = _peel_blocks(edges, degrees, k, block_size)
        decrements = probe_join(edges, removed, ["dst"]).groupBy("src").count()
        remaining = probe_join(degrees, removed.toDF("src"), ["src"], "left_anti")
        degree_expr = "degree - coalesce(count, 0) AS degree"
        next_degrees = remaining.join(decrements, "src", "left").selectExpr(
            "src", degree_expr
        )
        to_release = [degrees, removed]

"""Compute all subtree sums of a tree using centroid decomposition.

Every node has a positive weight, and its ``mass`` is the weight of its subtree within its
component. The nodes with over half of a component's mass form a path from its root, and the deepest
of them is the centroid. The centroid's subtree sum is added to each node on that path.
The centroid is then removed, leaving components of at most half the mass. The number of levels
is therefore logarithmic in the mass, regardless of the tree's depth or skew.

Large components are split with joins. Small ones are partitioned across tasks and split in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from claimgraph.operators.joins import skew_join, repartition_for_fanout, union_all
from claimgraph.scratch import materialize, materialize_measured
from claimgraph.session import add_package_to_worker_path

_NODES_PER_GROUP = 50_000


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node's component by pointer jumping. A root is its own parent."""
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return parents


def compute_subtree_sums(
    parents: np.ndarray, mass: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute the subtree sums of an in-memory forest, splitting all components level by level."""
    nodes = np.arange(len(parents))
    mass = mass.copy()
    sums = np.zeros_like(values)
    while mass.any():
        roots = _find_roots(parents)
        path = np.flatnonzero(2 * mass > mass[roots])
        centroids = np.setdiff1d(path, parents[path[parents[path] != path]])
        is_centroid = np.isin(nodes, centroids)
        centroid_by_root = np.empty_like(nodes)
        centroid_by_root[roots[centroids]] = centroids

        parents = np.where(is_centroid, nodes, parents)
        totals = np.zeros_like(values)
        np.add.at(totals, _find_roots(parents), values)
        sums[path] += totals[centroid_by_root[roots[path]]]
        mass[path] -= mass[centroid_by_root[roots[path]]]
        parents = np.where(is_centroid[parents], nodes, parents)
    return sums


def _split(
    nodes: DataFrame, large: DataFrame, paths: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Split each ``large`` component at its centroid, which remains as a zero-valued singleton."""
    is_on_path = expr("2 * mass > whole")
    deepest_node = F.max(struct("depth", "node", "mass")).alias("centroid")
    heavy_nodes_df = skew_join(nodes, large, ["component"]).filter(is_on_path)
    centroids_df = materialize(
        heavy_nodes_df.groupBy("component", "whole").agg(deepest_node)
    )

    # A node descends from the centroid if its ancestor at the centroid's depth is the centroid.
    path_edges_df = paths.selectExpr(
        "path", "depth - 1 AS fork", "parent AS via", "node AS branch"
    )
    with_centroid_df = skew_join(nodes, centroids_df, ["component"]).withColumn(
        "fork", col("centroid.depth")
    )
    is_descendant = expr("depth > fork AND via = centroid.node")
    with_branch_df = materialize(
        skew_join(with_centroid_df, path_edges_df, ["path", "fork"], "left")
        .withColumn("branch", when(is_descendant, col("branch")))
        .drop("fork", "via")
    )

    is_centroid = expr("node = centroid.node")
    totals_df = with_branch_df.filter(is_centroid | isnotnull("branch")).groupBy(
        "component"
    )
    totals_df = materialize(
        totals_df.agg(*(F.sum(name).alias(f"cut_{name}") for name in values))
    )
    updates = {
        "component": coalesce(when(is_centroid, col("node")), "branch", "component"),
        "mass": when(is_centroid, 1).otherwise(
            col("mass") - when(is_on_path, col("centroid.mass")).otherwise(0)
        ),
    }
    for name in values:
        increment = when(is_on_path, col(f"cut_{name}")).otherwise(0)
        updates[f"total_{name}"] = col(f"total_{name}") + increment
        updates[name] = when(is_centroid, 0).otherwise(col(name))
    return (
        skew_join(with_branch_df, totals_df, ["component"])
        .withColumns(updates)
        .select(nodes.columns)
    )


def _roll_up_in_tasks(
    nodes: DataFrame, n_nodes: int, values: Sequence[str]
) -> DataFrame:
    total_columns = [f"total_{name}" for name in values]

    def roll_up_group(group: pa.Table) -> pa.Table:
        is_root = pc.equal(group["node"], group["component"])
        parents = pc.index_in(
            pc.if_else(is_root, group["node"], group["parent"]), group["node"]
        )
        node_values = np.column_stack([group[name].to_numpy() for name in values])
        sums = compute_subtree_sums(
            parents.to_numpy(), group["mass"].to_numpy(), node_values
        )
        totals = {
            name: pc.add(group[name], column)
            for name, column in zip(total_columns, sums.T)
        }
        return pa.table({"node": group["node"], **totals})

    add_package_to_worker_path(nodes.sparkSession)
    bucket = pmod(xxhash64("component"), n_nodes // _NODES_PER_GROUP + 1)
    bucketed_df = repartition_for_fanout(
        nodes.drop("path", "depth").withColumn("group", bucket), "group"
    )
    return bucketed_df.groupBy("group").applyInArrow(
        roll_up_group, nodes.select("node", *total_columns).schema
    )


def roll_up(
    tree_df: DataFrame, paths: DataFrame, values: Sequence[str], task_nodes: int = 4096
) -> DataFrame:
    """Return each ``node`` with a ``total_<name>`` subtree sum per bigint column in ``values``.

    ``tree_df`` is a materialized table of ``node``, ``parent``, ``depth``, ``mass``, ``root`` and
    any ``path`` from the root through the node. ``paths`` has the ``node`` and its ``parent`` at
    each ``depth`` of each ``path``. No task gets a component with more than ``task_nodes`` nodes.
    """
    initial_totals = (f"0L AS total_{name}" for name in values)
    tree_columns = ("node", "parent", "depth", "path", "mass", "root AS component")
    nodes = tree_df.selectExpr(*tree_columns, *values, *initial_totals)
    small_dfs = []
    while True:
        sizes_df = nodes.groupBy("component").agg(
            expr("count(*) n"), expr("max(mass) whole")
        )
        oversized_df = sizes_df.filter(col("n") > max(task_nodes, 1)).drop("n")
        large_df, metrics = materialize_measured(oversized_df, n=count("*"))
        if not metrics["n"]:
            return _roll_up_in_tasks(
                union_all([*small_dfs, nodes]), tree_df.count(), values
            )
        small_dfs.append(skew_join(nodes, large_df, ["component"], "left_anti"))
        nodes = _split(nodes, large_df, paths, values)

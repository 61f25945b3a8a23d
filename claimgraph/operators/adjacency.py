"""Adjacency lists for iterative graph jobs that repeatedly pass messages along edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    size,
    sort_array,
    struct,
)

from claimgraph.operators.joins import probe_join, repartition_for_fanout
from claimgraph.scratch import materialize_measured

_LIST_SIZE = 4096


class Adjacency:
    """``edges`` grouped into adjacency lists by ``src``, which cuts shuffle size several-fold.

    ``degrees`` gives each ``vertex`` a ``degree``, an approximate upper bound on its edge count.
    A hub's edges are split across multiple lists to keep rows small.
    """

    def __init__(self, edges: DataFrame, degrees: DataFrame):
        self._fields = [name for name in edges.columns if name != "src"]
        hubs, metrics = materialize_measured(
            degrees.filter(col("degree") > _LIST_SIZE).selectExpr(
                "vertex src", "degree size"
            ),
            largest=F.max("size"),
        )
        self.most_degree = metrics["largest"] or _LIST_SIZE
        salt_expr = (
            f"pmod(xxhash64(dst), coalesce(ceil(size / {_LIST_SIZE}), 1)) AS part"
        )
        grouped = (
            probe_join(edges, hubs, ["src"], "left")
            .selectExpr(*edges.columns, salt_expr)
            .repartition("src", "part")
            .groupBy("src", "part")
            .agg(sort_array(collect_list(struct(*self._fields))).alias("links"))
        )
        self._lists, metrics = materialize_measured(
            grouped.select("src", *(f"links.{name}" for name in self._fields)),
            n_links=F.sum(size("dst")),
        )
        edges_per_task = (
            metrics["n_links"] or 0
        ) / edges.sparkSession.sparkContext.defaultParallelism
        self._is_lopsided = self.most_degree > max(edges_per_task, _LIST_SIZE)

    def send(self, values: DataFrame) -> DataFrame:
        """Join each edge to the row of ``values`` for its ``src``.

        A vertex's edges stay in one task unless they exceed the average number of edges per task.
        """
        # Force a sort-merge join: the lists hold the whole graph and must not be broadcast,
        # however well they compress.
        joined = self._lists.join(values.hint("merge"), "src")
        joined = repartition_for_fanout(joined) if self._is_lopsided else joined
        return joined.select(*values.columns, inline(arrays_zip(*self._fields)))

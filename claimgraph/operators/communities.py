"""Community detection with a parallel variant of the Louvain method (Blondel et al., 2008).

Vertices move to the neighbouring community with the highest modularity gain. Each community is then
contracted to one vertex, and the process repeats on the coarser graph. A final refinement pass over
the original vertices corrects early misassignments. All random choices are hash-based, so results
are deterministic.

``members`` is a materialized table of ``vertex``, ``degree`` and ``community``. ``edges`` has
``src``, ``dst`` and ``weight``. Each vertex also gets a zero-weight self-loop, which makes its
current community a candidate. Self-loops and edges to hubs carry the ``degree`` of ``dst``; other
edges carry 0.
"""

from __future__ import annotations

import logging
import math
from functools import partial
from itertools import count
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr

from claimgraph.operators.joins import probe_join, skew_join, union_all
from claimgraph.operators.link_blocks import LinkBlocks, find_run_starts
from claimgraph.scratch import materialize, materialize_measured, release

log = logging.getLogger(__name__)

# A pass has converged when an iteration improves modularity by less than this.
TOLERANCE = 0.001
# Move only a sample per iteration; otherwise neighbours would swap communities indefinitely.
_PERCENT_MOVING = 65
# Above this fraction, nearly every vertex has a neighbour that moved, so all are re-evaluated.
_LOW_MOVE_FRACTION = 0.05
# Above this degree, a vertex's incoming edges are spread across tasks to avoid skew.
_HUB_DEGREE = 2**16

_ALL_ACTIVE_EXPRS = ("true AS stirs_itself", "true AS stirs_others")
_CANDIDATES_SCHEMA = (
    "vertex bigint, degree bigint, community bigint, volume bigint, weight bigint, "
    "home boolean, stirs boolean"
)
_BEST_CANDIDATES_SCHEMA = (
    "vertex bigint, degree bigint, own bigint, outward bigint, home_volume bigint, "
    "better array<bigint>"
)
_CROSS_EDGES_SCHEMA = "low bigint, high bigint, weight bigint"


def _compute_community_volumes(members: DataFrame) -> DataFrame:
    return members.groupBy("community").agg(expr("sum(degree) AS volume"))


def _select_best_candidates(option: SimpleNamespace, total: int) -> pa.Table:
    """Return each vertex's current community (``own``) and tied best moves (``better``)."""
    is_current = option.home
    starts = find_run_starts(option.vertex)

    def reduce_by_vertex(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            ufunc.reduceat(values, starts), np.diff(starts, append=len(values))
        )

    volume_excl_self = option.volume - is_current * option.degree
    gain = option.weight - option.degree.astype(float) * volume_excl_self / total
    is_best = gain == reduce_by_vertex(np.maximum, gain)
    can_move = reduce_by_vertex(np.logical_or, option.stirs) & ~reduce_by_vertex(
        np.logical_or, is_best & is_current
    )
    best_indices = np.flatnonzero(is_best & can_move)
    offsets = np.r_[best_indices.searchsorted(starts), len(best_indices)].astype(
        np.int32
    )
    return pa.table(
        dict(
            vertex=option.vertex[is_current],
            degree=option.degree[is_current],
            own=option.community[is_current],
            outward=np.add.reduceat(option.weight * ~is_current, starts),
            home_volume=option.volume[is_current],
            better=pa.ListArray.from_arrays(offsets, option.community[best_indices]),
        )
    )


def _compute_cross_edges(option: SimpleNamespace) -> pa.Table:
    """Return the edge weight into each vertex from communities with a lower label than its own."""
    current = option.community[option.home][
        option.vertex[option.home].searchsorted(option.vertex)
    ]
    is_lower = option.community < current
    return pa.table(
        dict(
            low=option.community[is_lower],
            high=current[is_lower],
            weight=option.weight[is_lower],
        )
    )


class _Level:
    """One level of the Louvain hierarchy: a graph and its singleton communities (``alone``).

    Edges to a non-hub vertex are partitioned by ``dst``, so its best community is selected locally.
    Edges to a hub are partitioned by ``src``, pre-aggregated there and then combined across tasks.
    """

    def __init__(self, edges: DataFrame, vertex_degrees: DataFrame, n_links: int):
        is_hub = col("degree") > _HUB_DEGREE
        self.alone, metrics = materialize_measured(
            _init_singleton_communities(vertex_degrees),
            n_hubs=count_if(is_hub),
            n_others=count_if(~is_hub),
        )
        degrees = self.alone.selectExpr("vertex AS dst", "degree")
        if metrics["n_hubs"]:
            edges = probe_join(
                edges, materialize(degrees.filter(is_hub)), ["dst"], "left"
            )
        self_loops = degrees.selectExpr("dst AS src", "dst", "0L AS weight", "degree")
        edges = union_all([self_loops, edges]).fillna({"degree": 0})
        n_rows = n_links + metrics["n_hubs"] + metrics["n_others"]
        self._plain = (
            LinkBlocks(edges.filter(~is_hub), "dst", n_rows)
            if metrics["n_others"]
            else None
        )
        self._to_hubs = (
            LinkBlocks(edges.filter(is_hub), "src", n_rows)
            if metrics["n_hubs"]
            else None
        )

    def weighed(self, members: DataFrame, total: int) -> DataFrame:
        """Return each vertex with its current (``own``) and highest-gain (``best``) community."""
        parts = []
        if self._plain:
            tiebreak_expr = "array_max(transform(better, one -> (xxhash64(one) AS lot, one AS one))).one"
            candidates = self._plain.options(
                members,
                partial(_select_best_candidates, total=total),
                _BEST_CANDIDATES_SCHEMA,
            )
            parts.append(
                candidates.selectExpr(
                    "*", f"coalesce({tiebreak_expr}, own) AS best"
                ).drop("better")
            )
        if self._to_hubs:
            gain_expr = (
                f"weight - double(degree) * (volume - if(home, degree, 0)) / {total}"
            )
            sort_key = f"struct({gain_expr}, home, xxhash64(community))"
            current_expr = "max(if(home, community, NULL))"
            agg_exprs = (
                f"if(bool_or(stirs), max_by(community, {sort_key}), {current_expr}) AS best",
                f"{current_expr} AS own",
                "sum(if(home, 0, weight)) AS outward",
                "sum(if(home, volume, 0)) AS home_volume",
            )
            hubs = self._hub_options(members).groupBy("vertex", "degree")
            parts.append(hubs.agg(*map(expr, agg_exprs)))
        return union_all(parts)

    def contracted(self, members: DataFrame) -> _Level:
        """Build the next level by contracting each community in ``members`` to one vertex."""
        members = members.selectExpr("*", *_ALL_ACTIVE_EXPRS)
        parts = []
        if self._plain:
            parts.append(
                self._plain.options(members, _compute_cross_edges, _CROSS_EDGES_SCHEMA)
            )
        if self._to_hubs:
            hubs = members.filter(col("degree") > _HUB_DEGREE)
            hubs = materialize(hubs.selectExpr("vertex", "community AS high"))
            joined = probe_join(self._hub_options(members), hubs, ["vertex"])
            parts.append(
                joined.selectExpr("community AS low", "high", "weight").filter(
                    "low < high"
                )
            )
        aggregated = (
            union_all(parts).groupBy("low", "high").agg(F.sum("weight").alias("weight"))
        )
        pairs, metrics = materialize_measured(aggregated, n=F.count("*"))
        forward, reverse = (
            f"({a} src, {b} dst, weight)" for a, b in (("low", "high"), ("high", "low"))
        )
        cross_edges = pairs.selectExpr(f"inline(array({forward}, {reverse}))")
        level = _Level(
            cross_edges, _compute_community_volumes(members), 2 * metrics["n"]
        )
        release(pairs)
        return level

    def release(self) -> None:
        for blocks in filter(None, (self._plain, self._to_hubs)):
            blocks.release()

    def _hub_options(self, members: DataFrame) -> DataFrame:
        partial_sums = self._to_hubs.options(
            members, lambda option: pa.table(vars(option)), _CANDIDATES_SCHEMA
        )
        return partial_sums.groupBy("vertex", "degree", "community", "volume").agg(
            F.sum("weight").alias("weight"),
            bool_or("home").alias("home"),
            bool_or("stirs").alias("stirs"),
        )


def _move(
    level: _Level, members: DataFrame, total: int, turn: int, few_moving: bool
) -> tuple[DataFrame, float, float]:
    """Run one synchronous iteration of local moving.

    Return the updated members, the modularity before the move, and the degree-weighted fraction of
    vertices that moved. With ``few_moving``, a vertex is active only if, in the previous iteration,
    it had a better community or one of its neighbours moved.
    """
    active_exprs = (
        ("restless AS stirs_itself", "moved AS stirs_others")
        if few_moving
        else _ALL_ACTIVE_EXPRS
    )
    should_move = f"best != own AND pmod(xxhash64(vertex, degree, {turn}), 100) < {_PERCENT_MOVING}"
    assignments = level.weighed(
        members.selectExpr("*", *active_exprs), total
    ).selectExpr(
        *("vertex", "degree", "outward", "home_volume"),
        f"if({should_move}, best, own) AS community",
        f"{should_move} AS moved",
        "best != own AS restless",
    )
    observation = Observation()
    observed = assignments.observe(
        observation,
        expr("sum(outward) AS outward"),
        expr("sum(CAST(degree AS decimal(19, 0)) * home_volume) AS expected"),
        expr("sum(if(moved, degree, 0)) AS moving"),
    )
    updated = materialize(observed.drop("outward", "home_volume"))
    metrics = observation.get
    modularity = 1 - metrics["outward"] / total - int(metrics["expected"]) / total**2
    return updated, modularity, metrics["moving"] / total


def _run_local_moving(
    level: _Level, start: DataFrame, total: int, tolerance: float
) -> tuple[DataFrame, bool]:
    """Move vertices until an iteration improves modularity by less than ``tolerance``.

    Return the best members found and whether any iteration gained at least ``tolerance``.
    """
    members = start.select("vertex", "degree", "community")
    prev_members = members
    prev_modularity = -math.inf
    move_fraction = 1.0
    for turn in count():
        updated, modularity, move_fraction = _move(
            level, members, total, turn, move_fraction < _LOW_MOVE_FRACTION
        )
        log.debug("modularity %.3f after %d moves", modularity, turn)
        if modularity - prev_modularity < tolerance:
            release(updated)
            return (members if modularity > prev_modularity else prev_members), turn > 1
        release(prev_members)
        prev_members = members
        members = updated
        prev_modularity = modularity


def _init_singleton_communities(degrees: DataFrame) -> DataFrame:
    """Assign each vertex in a (vertex, degree) table to its own community."""
    return degrees.toDF("vertex", "degree").selectExpr("*", "vertex AS community")


def find_communities(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return a ``community`` label per ``vertex`` id. ``edges`` must include both directions."""
    edges = edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst", "1L AS weight")
    degrees, metrics = materialize_measured(
        edges.groupBy("src").agg(F.count("*").alias("degree")), total=F.sum("degree")
    )
    total = metrics["total"]
    if not total:
        return _init_singleton_communities(degrees).select("vertex", "community")
    base_level = _Level(edges, degrees, total)

    members, improved = _run_local_moving(
        base_level, base_level.alone, total, tolerance
    )
    level, labels = base_level, members
    while improved:
        prev_level = level
        level = level.contracted(members)
        if prev_level is not base_level:
            prev_level.release()
        members, improved = _run_local_moving(level, level.alone, total, tolerance)
        label_mapping = members.selectExpr("vertex AS part", "community")
        prev_labels = labels.selectExpr("vertex", "degree", "community AS part")
        labels = skew_join(prev_labels, label_mapping, ["part"]).drop("part")
    refined, _ = _run_local_moving(base_level, materialize(labels), total, tolerance)
    for cached_level in {base_level, level}:
        cached_level.release()
    return refined.select("vertex", "community")

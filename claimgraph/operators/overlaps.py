"""Exact, skew-tolerant counting of two-hop paths from ``a`` through ``via`` to ``b``.

A hub adjacent to a tenth of each side would make a join emit a hundredth of all possible pairs, so
hubs are never joined row by row, however many there are. On each side, rows adjacent to the same
hubs share a *profile*, and paths through hubs are counted once per pair of profiles.

When nearly every row has a unique profile, there are just as many profile pairs. The top pairs can
still be found without enumerating them all: two *narrow* profiles (with only a few hubs each) are
joined on the subset of hubs they share, and each subset needs only its top candidates. Likewise, a
sum over all profiles that share enough hubs is derived from per-subset sums by inclusion-exclusion.
"""

from __future__ import annotations

from math import comb
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from claimgraph.operators.joins import (
    count_rows_per_key,
    many_to_many_join,
    skew_join,
    tiled_join,
    union_all,
)
from claimgraph.operators.ranking import top_k_per_group, top_k_per_member
from claimgraph.scratch import materialize

MAX_NARROW_HUBS = 6
_PAIRS_PER_CONTACT = 16


class PathCounts(NamedTuple):
    """Total path weights, split into direct pairs and pairs connected only through hubs.

    ``direct`` has a row for each pair ``a``, ``b`` with at least one non-hub path: ``n`` is the
    total weight, of which ``n_hubs`` passes through hubs. Any other pair's weight is the ``n_hubs``
    in ``over_hubs`` for its ``a_profile`` and ``b_profile``. The profile tables list the rows
    adjacent to a hub.

    If ``narrow`` is set, it holds the narrow profiles with their ``a_hubs`` and ``b_hubs``, and
    pairs of two narrow profiles are omitted from ``over_hubs``.
    """

    direct: DataFrame
    a_profiles: DataFrame
    b_profiles: DataFrame
    over_hubs: DataFrame
    narrow: tuple[DataFrame, ...] = ()


def _build_hub_profiles(
    hub_edges: DataFrame, side: str, *edge_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the profile of each row on one side, and the hub edges of each profile.

    A profile's id is a 128-bit hash of its hub edges, which avoids collecting them into a list.
    """
    hash_parts = (F.hex(bit_xor(xxhash64(lit(seed), *edge_cols))) for seed in (1, 2))
    profile_col = f"{side}_profile"
    profiles = materialize(
        hub_edges.groupBy(side).agg(concat_ws("-", *hash_parts).alias(profile_col))
    )
    profile_edges = (
        skew_join(hub_edges, profiles, [side])
        .select(profile_col, *edge_cols)
        .distinct()
    )
    return profiles, materialize(profile_edges)


def _has_many_pairs(a_edges: DataFrame, b_edges: DataFrame) -> bool:
    n_pairs_sql = "sum(double(n_left) * n_right)"
    n_edges_sql = "sum(n_left + n_right)"
    key_counts = count_rows_per_key(a_edges, b_edges, "via")
    return bool(
        key_counts.selectExpr(
            f"{n_pairs_sql} > {_PAIRS_PER_CONTACT} * {n_edges_sql}"
        ).first()[0]
    )


def _get_narrow_profiles(
    profile_edges: DataFrame, side: str, max_hubs: int
) -> DataFrame:
    profile_col, *edge_cols = profile_edges.columns
    narrow_profiles = (
        profile_edges.groupBy(profile_col).count().filter(col("count") <= max_hubs)
    )
    hubs = sort_array(collect_list(struct(*edge_cols))).alias(f"{side}_hubs")
    return materialize(
        skew_join(profile_edges, narrow_profiles, [profile_col])
        .groupBy(profile_col)
        .agg(hubs)
    )


def _explode_hub_subsets(narrow_profiles: DataFrame, side: str) -> DataFrame:
    """Explode each narrow profile into every non-empty hub ``subset``, with its edges in ``there``."""
    hubs_col = f"{side}_hubs"
    with_masks = narrow_profiles.selectExpr(
        "*", f"explode(sequence(1, shiftleft(1, size({hubs_col})) - 1)) AS mask"
    )
    subsets = with_masks.withColumn(
        "there", expr(f"filter({hubs_col}, (hub, n) -> getbit(mask, n) = 1)")
    )
    return subsets.drop(hubs_col, "mask").withColumn("subset", col("there.via"))


def _get_top_narrow_pairs(
    paths: PathCounts, depths: DataFrame, at_least: int
) -> DataFrame:
    """Return at least the top ``depth`` narrow profiles by weight for each narrow ``a_profile``.

    Any candidate that outranks a profile on that profile's shared subset also outranks it overall.
    So the top pairs have exact weights, while lower-ranked pairs may be underestimated.
    """
    a_narrow, b_narrow = paths.narrow
    min_members = paths.b_profiles.groupBy("b_profile").agg(F.min("b").alias("first"))
    weight_sql = "aggregate(there.weight, 0L, (total, more) -> total + more) AS n_hubs"
    b_subsets = _explode_hub_subsets(b_narrow.join(min_members, "b_profile"), "b")
    b_subsets = b_subsets.selectExpr("subset", "b_profile", "first", weight_sql)
    b_subsets = materialize(b_subsets.filter(col("n_hubs") >= at_least))
    a_subsets = materialize(
        _explode_hub_subsets(a_narrow.join(depths, "a_profile"), "a").drop("there")
    )
    top_pairs = top_k_per_member(
        a_subsets, b_subsets, ["subset"], [desc("n_hubs"), "first"]
    )
    return materialize(
        top_pairs.groupBy("a_profile", "b_profile").agg(F.max("n_hubs").alias("n_hubs"))
    )


def count_paths(
    left: DataFrame, right: DataFrame, max_narrow_hubs: int = 0
) -> PathCounts:
    """Count paths across ``left`` (``a``, ``via``) and ``right`` (``via``, ``b``, ``weight``).

    Both inputs must be materialized and free of duplicate pairs. A ``via`` is a hub if its paths
    outnumber the distinct values of ``a`` and ``b``, which bounds the non-hub paths by the row count
    times the square root of that distinct count. If there are many profile pairs, profiles with up
    to ``max_narrow_hubs`` hubs are returned as narrow instead of being joined to each other.
    """
    endpoints = left.select(xxhash64("a").alias("end")).union(
        right.select(xxhash64("b", lit(0)))
    )
    n_endpoints = endpoints.agg(approx_count_distinct("end")).first()[0]
    key_counts = materialize(count_rows_per_key(left, right, "via"))
    is_hub = expr("double(n_left) * n_right") > n_endpoints
    hubs = key_counts.filter(is_hub).select("via")

    a_profiles, a_edges = _build_hub_profiles(
        skew_join(left, hubs, ["via"]), "a", "via"
    )
    b_profiles, b_edges = _build_hub_profiles(
        skew_join(right, hubs, ["via"]), "b", "via", "weight"
    )
    narrow, join_inputs = (), [(a_edges, b_edges)]
    if max_narrow_hubs and _has_many_pairs(a_edges, b_edges):
        narrow = _get_narrow_profiles(
            a_edges, "a", max_narrow_hubs
        ), _get_narrow_profiles(b_edges, "b", max_narrow_hubs)
        a_narrow = skew_join(a_edges, narrow[0], ["a_profile"], "left_semi")
        a_wide = skew_join(a_edges, narrow[0], ["a_profile"], "left_anti")
        b_wide = skew_join(b_edges, narrow[1], ["b_profile"], "left_anti")
        join_inputs = [(a_wide, b_edges), (a_narrow, b_wide)]
    over_hubs = materialize(
        union_all(many_to_many_join(*sides, "via") for sides in join_inputs)
        .groupBy("a_profile", "b_profile")
        .agg(F.sum("weight").alias("n_hubs"))
    )

    left = skew_join(left, a_profiles, ["a"], "left")
    right = skew_join(right, b_profiles, ["b"], "left")
    pairs = (
        tiled_join(left, right, "via", key_counts.filter(~is_hub))
        .groupBy("a", "a_profile", "b", "b_profile")
        .agg(F.sum("weight").alias("n"))
    )
    pairs = skew_join(pairs, over_hubs, ["a_profile", "b_profile"], "left")
    n_hubs_sql = "n_hubs"
    if narrow:
        for profiles in narrow:
            pairs = skew_join(pairs, profiles, profiles.columns[:1], "left")
        shared_weights_sql = (
            "filter(b_hubs, hub -> array_contains(a_hubs.via, hub.via)).weight"
        )
        n_hubs_sql = f"coalesce(n_hubs, aggregate({shared_weights_sql}, 0L, (total, more) -> total + more))"
    direct = pairs.withColumn("n_hubs", zeroifnull(expr(n_hubs_sql)))
    direct = direct.selectExpr("a", "b", "n + n_hubs AS n", "n_hubs")
    return PathCounts(direct, a_profiles, b_profiles, over_hubs, narrow)


def sum_counts_over_hubs(
    paths: PathCounts, counts: DataFrame, at_least: int
) -> DataFrame:
    """Sum ``count`` per ``a_profile`` and ``item`` over profiles sharing ``at_least`` hubs with it.

    ``counts`` is a materialized table of ``b_profile``, ``item`` and ``count``. All ``paths`` must
    have weight 1.

    A narrow profile is joined once per subset of its shared hubs. The inclusion-exclusion
    coefficients depend only on subset size and sum to one, however many hubs are shared.
    """
    profile_pairs = paths.over_hubs.filter(col("n_hubs") >= at_least)
    parts = [many_to_many_join(profile_pairs, counts, "b_profile")]
    if paths.narrow:
        a_narrow, b_narrow = paths.narrow
        n_extra_hubs = size("subset") - at_least
        coefficient = lit(
            [(-1) ** n * comb(at_least - 1 + n, n) for n in range(MAX_NARROW_HUBS)]
        )[n_extra_hubs]
        b_subsets = _explode_hub_subsets(
            skew_join(counts, b_narrow, ["b_profile"]), "b"
        ).filter(n_extra_hubs >= 0)
        subset_sums = b_subsets.groupBy("subset", "item").agg(
            F.sum(coefficient * col("count")).alias("count")
        )
        a_subsets = (
            _explode_hub_subsets(a_narrow, "a").filter(n_extra_hubs >= 0).drop("there")
        )
        parts.append(many_to_many_join(a_subsets, materialize(subset_sums), "subset"))
    return (
        union_all(parts).groupBy("a_profile", "item").agg(F.sum("count").alias("count"))
    )


def get_top_k_by_path_weight(
    left: DataFrame,
    right: DataFrame,
    k: int,
    at_least: int = 1,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` values of ``b`` per ``a`` by weight ``n``, breaking ties by smallest ``b``.

    Pairs with a weight below ``at_least``, and those in ``barred`` (``a``, ``b``), are excluded.

    Direct paths only add weight, so a ``b`` without one can reach the top ``k`` only if it is a top
    candidate for the profile of ``a``. This takes ``k`` candidates, plus one per excluded pair. The
    same limit applies to the members taken from each ``b_profile``.
    """
    paths = count_paths(left, right, MAX_NARROW_HUBS)
    members = paths.a_profiles.withColumn("depth", lit(k))
    if barred is not None:
        members = members.join(barred.groupBy("a").count(), "a", "left").selectExpr(
            "a", "a_profile", "depth + coalesce(count, 0) AS depth"
        )
    depths = members.groupBy("a_profile").agg(F.max("depth").alias("depth"))
    profile_pairs = paths.over_hubs.filter(col("n_hubs") >= at_least)
    if paths.narrow:
        profile_pairs = profile_pairs.unionByName(
            _get_top_narrow_pairs(paths, depths, at_least)
        )
    profile_pairs = skew_join(profile_pairs, depths, ["a_profile"])
    candidates = top_k_per_member(
        profile_pairs, paths.b_profiles, ["b_profile"], ["b"]
    ).drop("depth")
    top_candidates = top_k_per_member(
        members, candidates, ["a_profile"], [desc("n_hubs"), "b"]
    )
    pairs = (
        paths.direct.filter(col("n") >= at_least)
        .select("a", "b", "n")
        .union(top_candidates.select("a", "b", "n_hubs"))
        .groupBy("a", "b")
        .agg(F.max("n").alias("n"))
    )
    if barred is not None:
        pairs = pairs.join(barred, ["a", "b"], "left_anti")
    return top_k_per_group(pairs, ["a"], [desc("n"), "b"], k)

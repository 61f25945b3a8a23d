"""All-pairs set similarity join using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from claimgraph.operators.joins import (
    count_rows_per_key,
    many_to_many_join,
    skew_join,
    tiled_join,
)
from claimgraph.operators.ranking import max_depth_per_bucket, top_k_per_group_by_depth
from claimgraph.scratch import materialize, materialize_measured


def _ceil_fraction_sql(fraction: Fraction, value_sql: str) -> str:
    """Build SQL for the ceiling of ``fraction`` times ``value_sql``, using integer arithmetic."""
    return (
        f"((({value_sql}) * {fraction.numerator} - 1) div {fraction.denominator} + 1)"
    )


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return the set pairs ``a`` < ``b`` with ``jaccard`` >= ``threshold``, and their ``n_shared``.

    ``members`` has one or more rows per ``set`` and ``item``. Sets smaller than ``min_size`` are
    ignored; otherwise the result is exact.

    With items ordered by ascending frequency, two sets with enough overlap must share an item in
    their prefixes. Only prefixes are joined, so a very common item generates no candidate pairs,
    although it still counts during verification. No set is ever collected into a single row.
    """
    exact_threshold = Fraction(str(threshold))
    members = materialize(members.select("set", "item").distinct())
    eligible_sets = (
        members.groupBy("set")
        .agg(count("*").alias("size"))
        .filter(f"size >= {min_size}")
    )
    sizes, metrics = materialize_measured(
        eligible_sets.withColumn(
            "depth", expr(f"size - {_ceil_fraction_sql(exact_threshold, 'size')} + 1")
        ),
        deepest=max_depth_per_bucket(),
    )
    item_frequencies = members.groupBy("item").agg(count("*").alias("popularity"))
    with_stats = skew_join(
        skew_join(members, sizes, ["set"]), item_frequencies, ["item"]
    )
    prefixes = top_k_per_group_by_depth(
        with_stats, ["set"], ["popularity", "item"], metrics["deepest"]
    )
    prefixes = materialize(
        prefixes.filter("popularity > 1").select("item", "set", "size", "place")
    )

    # The smaller set of a pair must share a larger fraction of its items, so its prefix is shorter.
    smaller_overlap_ratio = 2 * exact_threshold / (1 + exact_threshold)
    larger = prefixes.toDF("item", "x", "x_size", "x_place")
    smaller = prefixes.filter(
        f"place <= size - {_ceil_fraction_sql(smaller_overlap_ratio, 'size')} + 1"
    )
    smaller = smaller.toDF("item", "y", "y_size", "y_place")
    min_overlap = _ceil_fraction_sql(
        exact_threshold / (1 + exact_threshold), "x_size + y_size"
    )
    max_suffix_length = f"greatest({_ceil_fraction_sql(exact_threshold, 'x_size')}, {_ceil_fraction_sql(smaller_overlap_ratio, 'y_size')}) - 1"
    pair_cols = ("x", "y", "x_size", "y_size")
    candidates = (
        tiled_join(larger, smaller, "item", count_rows_per_key(larger, smaller, "item"))
        .filter(
            f"(y_size < x_size OR (y_size = x_size AND y < x)) AND y_size >= {min_overlap}"
        )
        .groupBy(*pair_cols)
        .agg(
            count("*").alias("seen"),
            expr("min(least(x_size - x_place, y_size - y_place)) AS rest"),
        )
        # Positional filter: any other shared item follows the last prefix match and is in a suffix.
        .filter(f"seen + least(rest, {max_suffix_length}) >= {min_overlap}")
    )

    candidate_items = many_to_many_join(candidates, members.toDF("y", "item"), "y")
    shared_items = skew_join(
        candidate_items, members.toDF("x", "item"), ["x", "item"], "left_semi"
    )
    return (
        shared_items.groupBy(*pair_cols)
        .agg(count("*").alias("n_shared"))
        .filter(f"n_shared >= {min_overlap}")
        .selectExpr(
            "least(x, y) AS a",
            "greatest(x, y) AS b",
            "n_shared",
            "n_shared / (x_size + y_size - n_shared) AS jaccard",
        )
    )

"""Top-k selection and row numbering for groups of any size."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from claimgraph.operators.joins import (
    fits_broadcast,
    many_to_many_join,
    skew_join,
    union_all,
)
from claimgraph.scratch import materialize, materialize_measured

Order = Sequence[Column | str]

NO_LIMIT = 2**63 - 1
_DEPTH_BUCKETS = (0, 16, 128, 1000, NO_LIMIT)


def _get_window_group_limit(df: DataFrame) -> int:
    """Return the largest ``k`` for which Spark limits each group to ``k`` rows before the shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the bigint column ``rank_col``.

    The limit is applied before the shuffle, so a hot key sends at most ``k`` rows per task. Null
    keys compare equal. If ``k`` is too large for this pushdown, ``add_row_numbers`` is used instead.
    """
    if k > _get_window_group_limit(df):
        return add_row_numbers(df, keys, order_by, rank_col).filter(col(rank_col) <= k)
    # A leading hash lets the sort distinguish groups without comparing string keys.
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    top_k = df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= k
    )
    return top_k.withColumn(rank_col, col(rank_col).cast("bigint"))


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Deduplicate by key, keeping the first row. ``dropDuplicates`` would keep an arbitrary one."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def max_depth_per_bucket() -> Column:
    """Return an aggregate expression for the maximum ``depth`` in each non-empty depth bucket."""
    depth = col("depth")
    bucket_conditions = (
        depth.between(low + 1, high) for low, high in pairwise(_DEPTH_BUCKETS)
    )
    return array_compact(
        array(*(F.max(when(in_bucket, depth)) for in_bucket in bucket_conditions))
    )


def top_k_per_group_by_depth(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    bucket_depths: Collection[int],
    rank_col: str = "place",
) -> DataFrame:
    """Apply ``top_k_per_group`` with a per-group ``k`` taken from the ``depth`` column.

    ``bucket_depths`` is the result of ``max_depth_per_bucket``. Each bucket is limited separately,
    so a group with a large ``k`` does not increase the shuffle volume of groups with a small one.
    """
    bounds = [0, *sorted({depth for depth in bucket_depths if depth > 0} or {1})]
    ranked = union_all(
        top_k_per_group(
            df.filter(col("depth").between(low + 1, high)),
            keys,
            order_by,
            high,
            rank_col,
        )
        for low, high in pairwise(bounds)
    )
    return ranked.filter(col(rank_col) <= col("depth"))


def join_within_depth(
    members: DataFrame, ranked: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each member to the rows of its group whose ``place`` is at most the member's ``depth``.

    The ranking is split into pages of doubling size, and each member joins only the pages it needs,
    so one member with a large ``depth`` does not increase the join cost for the others.
    """

    def page_number_sql(rank_col: str) -> str:
        return f"length(bin({rank_col} div 16))"

    join_key = struct(*keys, col("page").cast("int").alias("page")).alias("_page")
    paged = (
        ranked.withColumn("page", expr(page_number_sql("place")))
        .select("*", join_key)
        .drop(*keys, "page")
    )
    member_pages = members.selectExpr(
        "*", f"explode(sequence(1, {page_number_sql('depth')})) AS page"
    )
    joined = many_to_many_join(
        member_pages.select("*", join_key), materialize(paged), "_page"
    )
    return joined.filter("place <= depth").drop("_page", "page", "place")


def top_k_per_member(
    members: DataFrame, candidates: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Rank each group up to its members' maximum ``depth``, then apply ``join_within_depth``."""
    depths, metrics = materialize_measured(
        members.groupBy(*keys).agg(F.max("depth").alias("depth")),
        deepest=max_depth_per_bucket(),
    )
    ranked = top_k_per_group_by_depth(
        skew_join(candidates, depths, keys), keys, order_by, metrics["deepest"]
    )
    return join_within_depth(members, ranked.drop("depth"), keys)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str = "place"
) -> DataFrame:
    """Number the rows of each group from 1 without shuffling a whole group to one task.

    A range sort splits large groups into per-partition runs. The window processes only run lengths.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {"_run": spark_partition_id(), "_sequence": monotonically_increasing_id()}
        )
    ).withColumn("_group", struct(lit(0), *keys))
    runs = sorted_df.groupBy("_group", "_run").agg(
        count("*").alias("length"), F.max("_sequence").alias("last")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("_group").orderBy("_run")
    )
    offsets = runs.select(
        "_group", "_run", (cumulative_length - col("last")).alias("_shift")
    )
    if not fits_broadcast(offsets):
        # The planner estimates one offset per input row. Once materialized, they are usually
        # small enough to broadcast.
        offsets = materialize(offsets)
    return skew_join(sorted_df, offsets, ["_group", "_run"]).select(
        *df.columns, (col("_sequence") + col("_shift")).alias(rank_col)
    )

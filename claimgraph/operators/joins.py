"""Join strategies for skewed data, where one key has a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from claimgraph.jvm import get_broadcast_threshold, estimate_size_bytes
from claimgraph.scratch import materialize

TILE_SIDE = 512
_BLOOM_FILTER_WORDS = 2**20
# Hashes do not compress, so shuffled rows carry only enough hash bits to speed up sorting.
_ROUTE_MASK = 2**16 - 1
# Approximate ratio of in-memory size to on-disk size for nested keys and repeated values.
_DECOMPRESSION_FACTOR = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's on-disk size is within the session's broadcast threshold."""
    return estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def _shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Equal values of different types hash differently, so only hash keys whose types match.
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    same_type_keys = [key for key in keys if left_types[key] == right_types[key]]
    key_hash = (
        xxhash64(*same_type_keys).bitwiseAND(_ROUTE_MASK) if same_type_keys else lit(0)
    )
    left = left.withColumn("_route", key_hash)
    right = right.withColumn("_route", key_hash)
    return left.join(right, ["_route", *keys], how).drop("_route")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join without sending all rows of a hot ``left`` key to one task.

    If ``right`` is small enough to broadcast, nothing is shuffled. Otherwise adaptive query
    execution (AQE) splits the skewed partitions, but only if both sides come directly from a
    shuffle and the next operator does not rely on the join's partitioning. Joining to an aggregate
    on the same key, or grouping by that key afterwards, silently disables the optimization. Adding
    a hash of the keys as a join key gives the join its own partitioning, so both conditions always
    hold.
    """
    if fits_broadcast(right):
        return left.join(right, list(keys), how)
    return _shuffle_join(left, right, keys, how)


def probe_join(
    probes: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Skew-join exploded rows to a materialized table, or to one sized by ``sized_like``.

    The planner estimates exploded rows at the size of their input and might broadcast them. Here
    only ``table`` is ever broadcast, if its measured size (or that of ``sized_like``) allows it;
    otherwise both sides are shuffled.
    """
    if fits_broadcast(table if sized_like is None else sized_like):
        return probes.join(broadcast(table), list(keys), how)
    return _shuffle_join(probes, table.hint("merge"), keys, how)


def anti_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``table``.

    When ``df`` is small and ``table`` is large, the keys of ``df`` are broadcast to filter the
    table during the scan, which avoids shuffling it.
    """
    existing_keys = table.select(*keys)
    if not fits_broadcast(existing_keys) and fits_broadcast(df):
        existing_keys = existing_keys.join(
            broadcast(df.select(*keys)), list(keys), "left_semi"
        )
    return skew_join(df, existing_keys, keys, "left_anti")


def semi_join(table: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in ``df``, using null-safe equality."""
    key = struct(*keys).alias("_key")
    distinct_keys = df.select(key).distinct()
    return table.select("*", key).join(distinct_keys, "_key", "left_semi").drop("_key")


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks before a step whose cost far exceeds its input size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the row counts ``n_left`` and ``n_right`` for each key present on both sides."""
    tagged_keys = left.selectExpr(key, "true AS left").union(
        right.selectExpr(key, "false")
    )
    return (
        tagged_keys.groupBy(key)
        .agg(count_if("left").alias("n_left"), count_if(~col("left")).alias("n_right"))
        .filter("n_left > 0 AND n_right > 0")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    key_counts: DataFrame,
    side: int = TILE_SIDE,
) -> DataFrame:
    """Run a many-to-many join on the keys in ``key_counts``, as returned by ``count_rows_per_key``.

    AQE sees the input size of a join but not its output size, so each key's matches are split into
    tiles of about ``side`` by ``side`` rows, which are distributed across all tasks.
    """
    grid = key_counts.select(
        key,
        ceil(col("n_left") / side).alias("_rows"),
        ceil(col("n_right") / side).alias("_columns"),
    )

    def assign_tiles(df: DataFrame, salt_axis: str, replicate_axis: str) -> DataFrame:
        tiled_df = skew_join(df, grid, [key]).select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(salt_axis)).alias(salt_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
        )
        return repartition_for_fanout(tiled_df, key, "_rows", "_columns")

    return (
        assign_tiles(left, "_rows", "_columns")
        .join(
            assign_tiles(right, "_columns", "_rows").hint("merge"),
            [key, "_rows", "_columns"],
        )
        .drop("_rows", "_columns")
    )


def many_to_many_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner-join to a materialized table, distributing each key's matches across all tasks.

    A table within the broadcast threshold is broadcast to an evenly repartitioned ``df``. A larger
    one uses ``tiled_join``.
    """
    if fits_broadcast(table):
        return repartition_for_fanout(df).join(broadcast(table), key)
    df = materialize(df)
    return tiled_join(df, table, key, materialize(count_rows_per_key(df, table, key)))


def _fits_broadcast_uncompressed(table: DataFrame) -> bool:
    return estimate_size_bytes(
        table
    ) * _DECOMPRESSION_FACTOR <= get_broadcast_threshold(table.sparkSession)


def _word(key_hash: Column) -> Column:
    return pmod(shiftright(key_hash, 12), lit(_BLOOM_FILTER_WORDS)).alias("_word")


def _bits(key_hash: Column) -> Column:
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
        )
        for position in (key_hash, shiftright(key_hash, 6))
    )
    return first_bit.bitwiseOR(second_bit)


def _bloom_might_contain(key_hash: Column) -> Column:
    return col("_bits").bitwiseOR(_bits(key_hash)) == col("_bits")


def _apply_bloom_filter(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` with a bounded-size Bloom filter built from the keys of ``table``.

    Adds ``_lanes``, a number of salt buckets sufficient for the key's row count in ``table``.
    """
    key_hash = xxhash64(key)
    table_hash = col("hash")
    bloom_filter = (
        table.groupBy(key_hash.alias("hash"))
        .count()
        .groupBy(_word(table_hash))
        .agg(bit_or(_bits(table_hash)), ceil(F.max("count") / TILE_SIDE))
        .toDF("_word", "_bits", "_lanes")
    )
    joined_df = df.select("*", _word(key_hash)).join(broadcast(bloom_filter), "_word")
    return joined_df.filter(_bloom_might_contain(key_hash)).drop("_word", "_bits")


def _filter_and_replicate(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    all_salts = explode(sequence(lit(0), col("_lanes") - 1))
    return (
        _apply_bloom_filter(df, table, key)
        .withColumn("_lane", all_salts)
        .drop("_lanes")
    )


def prefilter_by_key(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose key may be in a materialized table, without shuffling ``df``.

    The key must have the same type on both sides. False positives are possible, so an exact join
    must follow.
    """
    if _fits_broadcast_uncompressed(table):
        return df.join(broadcast(table.select(key)), key, "left_semi")
    return _apply_bloom_filter(df, table, key).drop("_lanes")


def prefilter_by_key_and_value(
    df: DataFrame, table: DataFrame, key: str, column: str
) -> DataFrame:
    """Prefilter like ``prefilter_by_key``, also on ``column``; null in ``table`` is a wildcard."""
    if _fits_broadcast_uncompressed(table):
        return prefilter_by_key(df, table, key)
    # xxhash64 skips nulls, so a wildcard row sets the bits of the key-only hash.
    key_hash = xxhash64(key)
    key_value_hash = xxhash64(key, column)
    bloom_filter = table.groupBy(_word(key_hash)).agg(
        bit_or(_bits(key_value_hash)).alias("_bits")
    )
    joined_df = df.select("*", _word(key_hash)).join(broadcast(bloom_filter), "_word")
    return joined_df.filter(
        _bloom_might_contain(key_hash) | _bloom_might_contain(key_value_hash)
    ).drop("_word", "_bits")


def prefiltered_join(probes: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner-join to a materialized table, shuffling only the prefiltered probes, and only once.

    Each key's rows in ``table`` are salted into buckets of about ``TILE_SIDE`` rows. This keeps a
    task's output proportional to its input size, which is what AQE uses to split hot keys.
    """
    if _fits_broadcast_uncompressed(table):
        return many_to_many_join(prefilter_by_key(probes, table, key), table, key)
    salt = pmod(xxhash64(*table.columns), col("_lanes"))
    left = _filter_and_replicate(probes, table, key)
    right = (
        _apply_bloom_filter(table, table, key).withColumn("_lane", salt).drop("_lanes")
    )
    return left.join(right.hint("merge"), [key, "_lane"]).drop("_lane")


def join_aggregates(
    table: DataFrame, df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Left-join per-key ``aggregates`` of ``df`` to a materialized table; unmatched keys get null.

    Aggregates are joined in the task that computes them, which avoids a second shuffle. A hot key
    in ``table`` is salted into buckets, each of which aggregates all of that key's rows in ``df``.
    """
    if _fits_broadcast_uncompressed(table):
        return skew_join(table, df.groupBy(key).agg(*aggregates), [key], "left")
    hashable_columns = (name for name, dtype in table.dtypes if "map<" not in dtype)
    salt = pmod(xxhash64(*hashable_columns), col("_lanes"))
    left = (
        _apply_bloom_filter(table, table, key).withColumn("_lane", salt).drop("_lanes")
    )
    right = _filter_and_replicate(df, table, key).groupBy(key, "_lane").agg(*aggregates)
    return left.join(right.hint("merge"), [key, "_lane"], "left").drop("_lane")

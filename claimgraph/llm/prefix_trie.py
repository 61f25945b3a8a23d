"""Build a prefix trie over conversation turns and compute the savings from prefix sharing.

A node's id is the XOR of the 128-bit digests of the turns on its path, each hashed with its depth.
This cumulative XOR is computed in blocks, so no task ever holds an entire conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    regexp_count,
    sha2,
    sort_array,
    zeroifnull,
)

from claimgraph.llm.centroid_rollup import roll_up
from claimgraph.llm.documents import WHITESPACE_CLASS
from claimgraph.operators.joins import skew_join, union_all
from claimgraph.operators.ranking import add_row_numbers
from claimgraph.scratch import materialize

_BLOCK_TURNS = 256
_BLOCK_IDS = 4096
_HASH_HALVES = ("high", "low")
_ROOT_HASH = bytes(16)


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def order_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``role``, ``text`` and 1-based ``depth``."""
    cleaned = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id)",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    return add_row_numbers(
        cleaned, ["conv_id"], ["turn", "role", "text"], "depth"
    ).drop("turn")


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each turn's digest and ``n_words``, plus a depth-0 root step per conversation."""
    digest = sha2(concat_ws(" ", "depth", octet_length("role"), "role", "text"), 256)
    n_words = regexp_count("text", lit(f"[^{WHITESPACE_CLASS}]+")).cast("long")
    hashed_turns = order_turns(turns).withColumns(
        {"digest": digest, "n_words": n_words}
    )

    def hash_half_expr(index: int) -> str:
        upper, lower = (
            f"bigint(conv(substr(digest, {16 * index + offset}, 8), 16, 10))"
            for offset in (1, 9)
        )
        return f"shiftleft({upper}, 32) | {lower} AS {_HASH_HALVES[index]}"

    id_sources = (
        [hashed_turns] if conversations is None else [hashed_turns, conversations]
    )
    conv_ids = (
        union_all(df.selectExpr("bigint(conv_id)") for df in id_sources)
        .dropna()
        .distinct()
    )
    zero_exprs = (f"0L AS {name}" for name in ("depth", "n_words", *_HASH_HALVES))
    steps = hashed_turns.selectExpr(
        "conv_id", "depth", "n_words", hash_half_expr(0), hash_half_expr(1)
    )
    return steps.unionByName(conv_ids.selectExpr("conv_id", *zero_exprs))


def _compute_prefix_paths(steps: DataFrame) -> DataFrame:
    """Compute each step's ``node``, ``parent`` and ``n_left`` (remaining steps, inclusive)."""
    steps = steps.withColumn("block", expr(f"depth div {_BLOCK_TURNS}"))
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    preceding_blocks = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        steps.groupBy("conv_id", "block")
        .agg(
            count("*").alias("n_steps"),
            *(bit_xor(half).alias(half) for half in _HASH_HALVES),
        )
        .select(
            "conv_id",
            "block",
            F.sum("n_steps").over(Window.partitionBy("conv_id")).alias("n_steps"),
            *(
                zeroifnull(bit_xor(h).over(preceding_blocks)).alias(f"{h}_before")
                for h in _HASH_HALVES
            ),
        )
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("depth")
    cumulative_xors = {
        f"{half}_total": bit_xor(half)
        .over(block_window)
        .bitwiseXOR(col(f"{half}_before"))
        for half in _HASH_HALVES
    }
    node_id_expr = "unhex(format_string('%016x%016x', {}, {}))".format
    return (
        steps.join(blocks, ["conv_id", "block"])
        .withColumns(cumulative_xors)
        .selectExpr(
            "conv_id",
            "depth",
            "n_words",
            "n_steps - depth AS n_left",
            f"{node_id_expr('high_total', 'low_total')} AS node",
            f"if(depth > 0, {node_id_expr('high_total ^ high', 'low_total ^ low')}, NULL) AS parent",
        )
    )


def _nodes(paths: DataFrame) -> DataFrame:
    """Aggregate paths into distinct nodes.

    A node's weight is its conversation count, so summing ``n_left`` over its paths gives the total
    weight of its subtree (``mass``).
    """
    return paths.groupBy("node", "parent", "depth", "n_words").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.sum("n_left").alias("mass"),
    )


def _with_tree_stats(nodes: DataFrame) -> DataFrame:
    child_counts = (
        nodes.filter("depth > 0").groupBy(col("parent").alias("node")).count()
    )
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    joined = skew_join(nodes, parents, ["parent"], "left").join(
        child_counts, "node", "left"
    )
    return joined.withColumn("n_children", zeroifnull("count"))


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = 4096
) -> PrefixTrie:
    """Build a prefix trie from ``turns`` (integer ``conv_id``, ``turn``, ``role`` and ``text``).

    Each distinct prefix of turns is a ``node`` with a ``parent`` and a ``depth``; the root has
    depth 0. ``n_convs`` counts the conversations sharing the prefix, ``conv_id`` is their minimum
    id, and ``parent_conv_id`` is the parent's ``conv_id``. Each node also has ``n_children`` and
    two subtree totals: ``n_leaves`` and ``saved_tokens``, the words saved by storing each shared
    turn once. ``conversations`` may supply additional ids without turns, which end at the root.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, texts are compared without
    truncation, and rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty
    input yields no root node.
    """
    paths = materialize(
        _compute_prefix_paths(materialize(_steps(turns, conversations)))
    )
    nodes = materialize(_nodes(paths).withColumn("root", lit(_ROOT_HASH)))
    tree = nodes.selectExpr(
        "*",
        "conv_id AS path",
        "bigint(mass = n_convs) AS leaves",
        "(n_convs - 1) * n_words AS saved",
    )
    steps = paths.withColumnRenamed("conv_id", "path")
    subtree_totals = roll_up(tree, steps, ["leaves", "saved"], task_nodes)
    node_cols = (
        "node",
        "parent",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
    )
    nodes_with_totals = (
        _with_tree_stats(nodes)
        .join(subtree_totals, "node")
        .selectExpr(
            *node_cols, "total_leaves AS n_leaves", "total_saved AS saved_tokens"
        )
    )
    return PrefixTrie(
        nodes_with_totals, paths.filter("n_left = 1").select("conv_id", "node")
    )


def _digest_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for node, node_blocks in groupby(blocks, itemgetter("node")):
            digest = sha256(next(node_blocks)["ids"].encode())
            for block in node_blocks:
                digest.update(f",{block['ids']}".encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(iter_digests(), 10_000)
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the SHA-256 of the sorted, comma-joined ids ending there.

    The ids are sorted in parallel blocks. Each node's blocks are then hashed incrementally, so the
    ids of a heavily duplicated conversation are never collected into a single value.
    """
    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    block = expr(f"conv_id div {_BLOCK_IDS} AS block")
    blocks = trie.ends.groupBy("node", block).agg(ids.alias("ids"))
    sorted_blocks = blocks.repartition("node").sortWithinPartitions("node", "block")
    digests = sorted_blocks.mapInArrow(
        _digest_in_order, "node binary, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )

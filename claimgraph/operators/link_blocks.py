"""Look up each vertex's neighboring communities for iterative community detection.

Vertices are hash-partitioned into blocks. Links are grouped by block once and stay in their
partitions. Each iteration shuffles only vertex labels, sending each label once to every block that
has a link from that vertex. The data sent from one block to another is packed into a single message
(a "parcel"): one row of compressed columns. The receiver knows which vertices to expect and in what
order, so each label takes only a few bytes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from claimgraph.scratch import materialize, release
from claimgraph.session import add_package_to_worker_path

# Use one block per core, as long as the number of links per block stays within these bounds.
_SMALL_BLOCK, _LARGE_BLOCK = 2**14, 2**20
_BATCHES_PER_CHUNK = 32
_MESSAGE_ARROW_SCHEMA = pa.schema(
    dict(
        kind=pa.string(),
        origin=pa.int64(),
        block=pa.int64(),
        columns=pa.list_(pa.binary()),
    )
)
_MESSAGE_SPARK_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(np.r_[len(keys[0]) > 0, key_changed])


def _compress_column(numbers: np.ndarray) -> bytes:
    """Compress integers, delta-encoding them if sorted and byte-shuffling as most bytes are 0."""
    is_sorted = bool(np.all(numbers[1:] >= numbers[:-1]))
    encoded = (np.diff(numbers, prepend=0) if is_sorted else numbers).astype("<i8")
    return bytes([is_sorted]) + zlib.compress(
        encoded.view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_column(column: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(column[1:]), np.uint8).reshape(8, -1)
    encoded = byte_planes.T.copy().view("<i8").ravel()
    return encoded.cumsum() if column[0] else encoded


def _encode_messages(kind: str, messages: Iterable[tuple]) -> pa.Table:
    """Encode ``(sending block, receiving block, *columns)`` tuples as a table of messages."""
    rows = [
        dict(
            kind=kind,
            origin=origin,
            block=block,
            columns=list(map(_compress_column, columns)),
        )
        for origin, block, *columns in messages
    ]
    return pa.Table.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)


def _decode_messages(parcels: pa.Table, kind: str) -> list[tuple]:
    """Decode the messages of the given kind, sorted by sending block."""
    rows = sorted(parcels.to_pylist(), key=lambda row: row["origin"])
    matching_rows = (row for row in rows if row["kind"] == kind)
    return [
        (row["origin"], row["block"], *map(_decompress_column, row["columns"]))
        for row in matching_rows
    ]


def _concat_message_columns(messages: Iterable[tuple]) -> Iterator[np.ndarray]:
    return map(np.concatenate, zip(*(columns for _, _, *columns in messages)))


def _iter_groups(
    table: pa.Table, keys: Sequence[str], order_by: str
) -> Iterator[SimpleNamespace]:
    table = table.sort_by([(name, "ascending") for name in (*keys, order_by)])
    columns = {name: table[name].to_numpy() for name in table.column_names}
    for start, stop in pairwise(
        [*find_run_starts(*map(columns.get, keys)), len(table)]
    ):
        yield SimpleNamespace(
            **{name: values[start:stop] for name, values in columns.items()}
        )


def _build_block_layout(links: pa.Table) -> pa.Table:
    """Encode a block's links and its label request to each source block.

    Links reference their source vertices by position in the concatenated label responses.
    """
    [block_links] = _iter_groups(links, ["block"], "dst")
    block = block_links.block[0]
    starts = find_run_starts(block_links.dst)
    src_vertices, first_idx, src_idx = np.unique(
        block_links.src, return_index=True, return_inverse=True
    )
    response_idx = np.argsort(np.argsort(block_links.origin[first_idx], kind="stable"))
    degrees = np.maximum.reduceat(block_links.degree, starts)
    link_counts = np.diff(starts, append=len(links))
    links_message = (
        block,
        block,
        block_links.dst[starts],
        degrees,
        link_counts,
        response_idx[src_idx],
        block_links.weight,
    )
    by_origin = _iter_groups(
        pa.table(dict(origin=block_links.origin[first_idx], src=src_vertices)),
        ["origin"],
        "src",
    )
    requests = ((block, group.origin[0], group.src) for group in by_origin)
    return pa.concat_tables(
        [
            _encode_messages("links", [links_message]),
            _encode_messages("request", requests),
        ]
    )


def _encode_block_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for members in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
        groups = _iter_groups(members, ["block"], "vertex")
        messages = (
            (group.block[0], group.block[0], group.vertex, group.community, group.marks)
            for group in groups
        )
        yield from _encode_messages("members", messages).to_batches()


def _compute_partial_volumes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum degrees per block and community, addressed to the community's owner (``keeper``)."""
    for members in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
        grouped_members = members.group_by(
            ["block", "keeper", "community"], use_threads=False
        )
        groups = _iter_groups(
            grouped_members.aggregate([("degree", "sum")]),
            ["block", "keeper"],
            "community",
        )
        messages = (
            (group.block[0], group.keeper[0], group.community, group.degree_sum)
            for group in groups
        )
        yield from _encode_messages("shares", messages).to_batches()


def _sum_community_volumes(parcels: pa.Table) -> pa.Table:
    messages = _decode_messages(parcels, "shares")
    community, partial_volume = _concat_message_columns(messages)
    community_ids, community_idx = np.unique(community, return_inverse=True)
    volume = np.zeros_like(community_ids)
    np.add.at(volume, community_idx, partial_volume)
    responses = (
        (
            owner_block,
            block,
            requested_ids,
            volume[community_ids.searchsorted(requested_ids)],
        )
        for block, owner_block, requested_ids, _ in messages
    )
    return _encode_messages("volumes", responses)


def _build_label_responses(requests: pa.Table, parcels: pa.Table) -> pa.Table:
    """Build a response to each label request, dictionary-encoding communities and their volumes."""
    vertex, community, flags = _concat_message_columns(
        _decode_messages(parcels, "members")
    )
    community_ids, volume = _concat_message_columns(
        _decode_messages(parcels, "volumes")
    )
    vertex_order = np.argsort(vertex)
    community_order = np.argsort(community_ids)

    def build_response(requester: int, block: int, src_vertices: np.ndarray) -> tuple:
        member_idx = vertex_order[
            vertex.searchsorted(src_vertices, sorter=vertex_order)
        ]
        dictionary, codes = np.unique(community[member_idx], return_inverse=True)
        volumes = volume[
            community_order[
                community_ids.searchsorted(dictionary, sorter=community_order)
            ]
        ]
        return block, requester, dictionary, volumes, codes, flags[member_idx]

    return _encode_messages(
        "labels",
        (build_response(*request) for request in _decode_messages(requests, "request")),
    )


def _compute_candidate_moves(links: pa.Table, parcels: pa.Table) -> SimpleNamespace:
    vertex, degree, link_counts, src_idx, weight = _concat_message_columns(
        _decode_messages(links, "links")
    )
    community, volume, flags = _concat_message_columns(
        (*header, dictionary[codes], volumes[codes], flags)
        for *header, dictionary, volumes, codes, flags in _decode_messages(
            parcels, "labels"
        )
    )
    community_ids, community_idx = np.unique(community, return_inverse=True)
    dst_idx = np.repeat(np.arange(len(vertex)), link_counts)
    order = np.argsort(dst_idx * len(community_ids) + community_idx[src_idx])
    src_idx, weight = src_idx[order], weight[order]
    starts = find_run_starts(dst_idx, community_idx[src_idx])
    is_self_loop = weight == 0
    return SimpleNamespace(
        vertex=vertex[dst_idx[starts]],
        degree=degree[dst_idx[starts]],
        community=community[src_idx[starts]],
        volume=volume[src_idx[starts]],
        weight=np.add.reduceat(weight, starts),
        home=np.logical_or.reduceat(is_self_loop, starts),
        stirs=np.logical_or.reduceat(
            (flags[src_idx] & np.where(is_self_loop, 2, 1)) > 0, starts
        ),
    )


class LinkBlocks:
    """Cached links, partitioned into blocks by ``src`` or ``dst``, as selected by ``end``.

    ``n_links`` is the approximate link count. ``links`` also has a ``weight``, which is 0 only for
    self-loops. Within a block, at least one link to each vertex must carry that vertex's
    ``degree``. All four columns are bigints.
    """

    def __init__(self, links: DataFrame, end: str, n_links: int):
        spark = links.sparkSession
        add_package_to_worker_path(spark)
        parallelism = min(
            spark.sparkContext.defaultParallelism, math.ceil(n_links / _SMALL_BLOCK)
        )
        self._n_blocks = max(parallelism, math.ceil(n_links / _LARGE_BLOCK))
        partitioned_links = links.withColumn("block", self._block_of(end)).repartition(
            self._n_blocks, "block"
        )
        blocks = partitioned_links.withColumn("origin", self._block_of("src")).groupBy(
            "block"
        )
        self._stored = materialize(
            blocks.applyInArrow(_build_block_layout, _MESSAGE_SPARK_SCHEMA)
        )
        # Once populated, the cache has a known partitioning and is not shuffled again.
        self._held = self._stored.repartition(self._n_blocks, "block").persist()
        self._held.count()

    def options(
        self,
        members: DataFrame,
        func: Callable[[SimpleNamespace], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to the candidate moves in each block and return the resulting rows.

        ``members`` has each ``vertex`` with its ``degree``, its ``community``, and flags for
        whether it activates itself (``stirs_itself``) and its neighbors (``stirs_others``).

        ``func`` receives arrays sorted by vertex, with one entry per candidate move: a ``vertex``
        and its ``degree``, a ``community`` and its ``volume``, the total ``weight`` of the links
        from that community, whether it is the vertex's current community (``home``), and whether
        it activates the vertex (``stirs``).
        """
        block_members = members.select(
            *("vertex", "degree", "community"),
            expr("2 * int(stirs_itself) + int(stirs_others) AS marks"),
            self._block_of("vertex").alias("block"),
            self._block_of("community").alias("keeper"),
        )
        partial_volumes = self._delivered(
            block_members.mapInArrow(_compute_partial_volumes, _MESSAGE_SPARK_SCHEMA)
        )
        volumes = partial_volumes.applyInArrow(
            _sum_community_volumes, _MESSAGE_SPARK_SCHEMA
        )
        block_state = self._delivered(
            block_members.mapInArrow(
                _encode_block_members, _MESSAGE_SPARK_SCHEMA
            ).union(volumes)
        )
        labels = (
            self._kept("request")
            .cogroup(block_state)
            .applyInArrow(_build_label_responses, _MESSAGE_SPARK_SCHEMA)
        )
        links_with_labels = self._kept("links").cogroup(self._delivered(labels))
        return links_with_labels.applyInArrow(
            lambda links, parcels: func(_compute_candidate_moves(links, parcels)),
            schema,
        )

    def release(self) -> None:
        self._held.unpersist()
        release(self._stored)

    def _block_of(self, column: str) -> Column:
        return pmod(xxhash64(column), lit(self._n_blocks))

    def _kept(self, kind: str) -> GroupedData:
        return self._held.where(col("kind") == kind).groupBy("block")

    def _delivered(self, parcels: DataFrame) -> GroupedData:
        return parcels.repartition(self._n_blocks, "block").groupBy("block")

"""Pack documents into training sequences using minimum bin slack (MBS) bin packing.

Implements the method of Gupta and Ho (1999), in the variant of Fleszar and Hindi (2002) that seeds
each bin with the longest remaining item.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from claimgraph.llm.documents import unpack_rows, text_or_empty
from claimgraph.llm.token_ids import ID_BYTES, Encoder
from claimgraph.llm.workers import apply_arrow_udf, small_arrow_batches
from claimgraph.operators.joins import skew_join, repartition_for_fanout
from claimgraph.scratch import materialize, materialize_measured
from claimgraph.session import add_package_to_worker_path

_PIECES_SCHEMA = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"


@cache
def _get_encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


def _encode_and_split(
    tokenizer_file: str, end_id: int, capacity: int, texts: pa.Array
) -> Iterator[list]:
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    chunk_bytes = capacity * ID_BYTES
    for encoded in _get_encoder(tokenizer_file).encode(texts):
        ids = encoded.as_py() + end_bytes
        chunks = (
            ids[start : start + chunk_bytes]
            for start in range(0, len(ids), chunk_bytes)
        )
        yield [
            (i, i * capacity, len(chunk) // ID_BYTES, chunk)
            for i, chunk in enumerate(chunks)
        ]
    # Splitting a batch into words uses many times its size in memory, which Arrow would retain.
    pa.default_memory_pool().release_unused()


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``, the latter encoded
    as little-endian unsigned 32-bit integers. Null or empty text yields one piece containing only
    the end id. Each row is a separate document, including duplicate rows and rows with a null id.
    Other columns are ignored, and empty input yields no pieces. The tokenizer file must be
    available on every executor.
    """
    tokenize = partial(_encode_and_split, tokenizer_file, end_id, capacity)
    return docs.select(
        "doc_id",
        inline(
            apply_arrow_udf(tokenize, _PIECES_SCHEMA, make_valid_utf8(text_or_empty()))
        ),
    )


def solve_subset_sum(
    lengths: list[int], available: Counter[int], max_sum: int
) -> list[int]:
    """Return the lengths from ``available`` with the largest sum not exceeding ``max_sum``.

    ``lengths`` must list the distinct available lengths in ascending order. Bit n of the
    ``reachable`` bitset is set if some subset sums to n. Long items are tried first and the search
    stops at an exact fit, which saves short items for filling later gaps.
    """
    mask = (2 << max_sum) - 1
    reachable, history = 1, []
    for index in reversed(range(bisect_right(lengths, max_sum))):
        length = lengths[index]
        for _ in range(min(available[length], max_sum // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable.bit_length() > max_sum:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not (prev_reachable >> total) & 1:
            selected.append(length)
            total -= length
    return selected


def pack_bins(items: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Yield each bin's lengths: the longest remaining item plus the subset that minimises slack."""
    available = Counter(items)
    lengths = sorted(available)
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        bin_lengths = [
            longest,
            *reversed(solve_subset_sum(lengths, available, capacity - longest)),
        ]
        available[longest] += 1
        required = Counter(bin_lengths)
        n_bins = min(available[length] // count for length, count in required.items())
        for length, count in required.items():
            available[length] -= n_bins * count
            if not available[length]:
                del lengths[bisect_left(lengths, length)]
        yield from [bin_lengths] * n_bins


def _pack_pool(pool: pa.Table, capacity: int, n_pools: int) -> pa.Table:
    lengths = pool["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row in pool["draw"].to_numpy().argsort().tolist():
        rows_by_length[lengths[row]].append(row)
    pool_id = pool["pool"][0].as_py()
    sequence_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for bin_index, bin_lengths in enumerate(pack_bins(lengths, capacity)):
        offset = 0
        for length in bin_lengths:
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = pool_id + bin_index * n_pools, offset
            offset += length
    return pa.table(
        {"handle": pool["handle"], "sequence_id": sequence_ids, "offset": offsets}
    )


def _assign_pools(df: DataFrame, n_pools: int) -> DataFrame:
    """Assign each row a ``pool`` by content hash, salting duplicates with their ``handle``."""
    duplicates = materialize(df.groupBy("draw").count().filter("count > 1"))
    pool = pmod(xxhash64("draw", when(col("count") > 1, col("handle"))), n_pools)
    return skew_join(df, duplicates, ["draw"], "left").select(
        *df.columns, pool.alias("pool")
    )


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 16_384) -> DataFrame:
    """Bin-pack ``pieces`` into sequences, adding a ``sequence_id`` and a contiguous ``offset``.

    The number of sequences is minimised heuristically. Pieces are hash-partitioned into pools of
    about ``pool_size``, and each pool is packed by one task that reads only the lengths; this costs
    about one partially filled sequence per pool. Ties in length are broken by row hash, and
    duplicate rows are each packed. All columns are preserved, except that an existing
    ``sequence_id`` or ``offset`` is overwritten. Raises ``ValueError`` if a ``length`` is null or
    outside 1 to ``capacity``. Empty input yields an empty result.
    """
    hashable_cols = (
        f"`{name}`" for name, dtype in pieces.dtypes if "map<" not in dtype
    )
    hashed = pieces.select(
        struct("*").alias("row"), "length", xxhash64(*hashable_cols).alias("draw")
    )
    with small_arrow_batches(pieces.sparkSession):
        indexed, metrics = materialize_measured(
            hashed.withColumn("handle", monotonically_increasing_id()),
            n=F.count("*"),
            n_fitting=count_if(col("length").between(1, capacity)),
        )
    if metrics["n_fitting"] < metrics["n"]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    n_pools = max(1, ceil(metrics["n"] / pool_size))

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity, n_pools)

    add_package_to_worker_path(pieces.sparkSession)
    pools = repartition_for_fanout(
        _assign_pools(indexed.drop("row"), n_pools), "pool"
    ).groupBy("pool")
    assignments = pools.applyInArrow(
        pack, "handle bigint, sequence_id bigint, offset bigint"
    )
    packed = indexed.join(assignments, "handle")
    return unpack_rows(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
            "ids"
        ),
        sorted_pieces["offset"].alias("offsets"),
    )

"""Near-duplicate detection using SimHash (Charikar 2002) and covering LSH (Pagh 2016).

Unlike randomly sampled bit masks, a covering family has no false negatives: any two fingerprints
within the Hamming radius collide under at least one of its masks.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import partial
from itertools import cycle, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    inline,
    lit,
    size,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_digest

from claimgraph.llm.documents import (
    document_key,
    split_by_key_bitmap,
    unpack_rows,
    text_or_empty,
)
from claimgraph.llm.workers import apply_python_udf, small_arrow_batches
from claimgraph.operators.components import connected_components
from claimgraph.operators.joins import probe_join, skew_join, union_all
from claimgraph.operators.ranking import keep_first_per_key
from claimgraph.scratch import materialize, materialize_measured

_BITS = 64
_HASH_SEED = 42
_BUCKET_KEY = ["mask", "masked"]


def simhash(shingle_words: int, text: bytes) -> int:
    """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build a covering family of signed masks that extend ``base_mask``.

    For any ``radius`` bits outside ``base_mask``, at least one mask excludes them all. Each free
    bit is assigned a binary vector of length ``radius + 1``, and each mask selects the bits whose
    vector has an odd dot product with the mask's vector. Any ``radius`` vectors are orthogonal to
    some nonzero vector. Unit vectors are assigned first, so every mask gains at least one bit as
    long as enough bits are free.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bit_values = [1 << bit for bit in range(_BITS - 1)] + [-1 << (_BITS - 1)]
    free_bits = list(
        zip((value for value in bit_values if not base_mask & value), cycle(vectors))
    )
    extensions = {
        sum(value for value, v in free_bits if (v & mask_vector).bit_count() % 2)
        for mask_vector in vectors
    }
    return sorted(base_mask | extension for extension in extensions)


def _bucket_by_finer_masks(
    members: DataFrame, masks: Iterable[int], radius: int
) -> DataFrame:
    families_json = lit(
        json.dumps({mask: build_covering_masks(radius, mask) for mask in masks})
    )
    finer_masks = from_json(families_json, "map<string,array<bigint>>")[
        col("mask").cast("string")
    ]
    exploded = members.select(explode(finer_masks).alias("mask"), "fingerprint")
    return exploded.selectExpr("*", "fingerprint & mask AS masked")


def _buckets(fingerprints: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Group fingerprints into LSH buckets of at most ``bucket_size`` ``members``.

    Every pair within ``radius`` shares a bucket. The members of an oversized bucket differ only
    outside its mask, so the bucket is split with a covering family over those remaining bits.
    """
    pending = fingerprints.withColumn("mask", lit(0).cast("long"))
    masks = [0]
    assignments = []
    while masks:
        members = _bucket_by_finer_masks(pending, masks, radius)
        oversized_buckets, metrics = materialize_measured(
            members.groupBy(*_BUCKET_KEY)
            .count()
            .filter(col("count") > bucket_size)
            .drop("count"),
            masks=collect_set("mask"),
        )
        masks = metrics["masks"]
        assignments.append(
            probe_join(members, oversized_buckets, _BUCKET_KEY, "left_anti")
        )
        pending = probe_join(members, oversized_buckets, _BUCKET_KEY, "left_semi")
    buckets = (
        union_all(assignments)
        .groupBy(*_BUCKET_KEY)
        .agg(collect_set("fingerprint").alias("members"))
    )
    return buckets.filter(size("members") > 1)


def _find_spanning_links(radius: int, members: list[int]) -> list[tuple[int, int]]:
    """Return edges from the smallest member of each connected component to its other members.

    Two members are adjacent if their Hamming distance is at most ``radius``.
    """
    unvisited = np.sort(np.array(members, np.int64))
    edges = []
    while unvisited.size > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and unvisited.size:
            within_radius = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbors = unvisited[within_radius].tolist()
            unvisited = unvisited[~within_radius]
            frontier += neighbors
            edges += zip(repeat(root), neighbors)
    return edges


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Assign a ``component`` to each distinct ``fingerprint`` with a neighbor within ``radius``.

    ``bucket_size`` limits the comparison work per bucket and does not affect the result.
    """
    if bucket_size < 2**radius:
        raise ValueError(
            f"buckets of {2**radius} fingerprints cannot be split at this radius"
        )
    find_edges = partial(_find_spanning_links, radius)
    edges = _buckets(fingerprints.select("fingerprint"), radius, bucket_size).select(
        inline(
            apply_python_udf(
                find_edges, "array<struct<low:bigint,high:bigint>>", "members"
            )
        )
    )
    return connected_components(materialize(edges.distinct())).toDF(
        "fingerprint", "component"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = apply_python_udf(
        partial(simhash, shingle_words), "bigint", text_or_empty().cast("binary")
    )
    with small_arrow_batches(docs.sparkSession):
        return materialize(
            docs.select(document_key(), fingerprint.alias("fingerprint"))
        )


def _find_group_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the key of its group's first document."""
    sort_key = struct(col("key.doc_id").isNull().alias("has_no_id"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    clustered = materialize(
        distinct.join(cluster_fingerprints(distinct, radius), "fingerprint")
    )
    first_per_component = clustered.groupBy("component").agg(
        F.min("own").alias("first")
    )
    representatives = skew_join(clustered, first_per_component, ["component"]).select(
        "fingerprint", "first"
    )
    return distinct.join(representatives, "fingerprint", "left").select(
        "fingerprint", coalesce("first", "own")["key"].alias("leader")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's group.

    Groups are connected components, where documents are linked if their fingerprints differ in at
    most ``radius`` bits. Words are split on ASCII whitespace, and only A to Z are lowercased. A
    text shorter than a shingle counts as one shingle, and a null or blank text has fingerprint 0.
    Texts are never truncated, and a tied bit is 0.

    The output has one row per input row, including duplicates. Rows with a null id are linked as
    usual but never supply the group's id, so a group with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return skew_join(
        fingerprints, _find_group_representatives(fingerprints, radius), ["fingerprint"]
    ).select("key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Null ids sort last, and ties on id are broken by a content hash. All columns are preserved,
    regardless of their names. Most texts without a duplicate are not shuffled.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    with_representatives = skew_join(
        fingerprints, _find_group_representatives(fingerprints, radius), ["fingerprint"]
    )
    key_counts = with_representatives.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    candidates, unaffected = split_by_key_bitmap(docs, duplicate_keys)
    representatives = candidates.join(
        duplicate_keys.filter("NOT leads"), "key", "left_anti"
    )
    return unpack_rows(
        unaffected.union(
            keep_first_per_key(representatives, ["key"], [xxhash64(to_json("row"))])
        )
    )

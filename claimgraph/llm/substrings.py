"""Exact substring deduplication of long word sequences, using one suffix automaton per shard.

The corpus is matched against itself, and streaming all of it through every shard would take
quadratic time, so shards are partitioned by content. Each window of words has an *anchor* (its
minimizer): the smallest hash among its *seeds*, which are short word n-grams. Consecutive windows
with the same anchor form a *passage*. Identical windows have identical anchors, so a passage with a
unique anchor contains no repeats and is not indexed, and all occurrences of a window are assigned
to the same shard.

Large numbers of near duplicates skew an anchor with passages that differ by only a word or two.
These passages are split again with their common seeds ranked last. Each window is then anchored on
a seed that distinguishes it, and the windows without one collapse into a few distinct passages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from claimgraph.llm.documents import (
    SPANS_SCHEMA,
    join_by_document_key,
    bind_once,
    remove_spans,
    document_key,
    join_span,
    merge_spans,
    split_by_key_bitmap,
    span,
    unpack_rows,
    text_or_empty,
    split_words,
)
from claimgraph.llm.suffix_automaton import SuffixAutomaton
from claimgraph.llm.workers import apply_python_udf
from claimgraph.operators.joins import probe_join, skew_join, repartition_for_fanout
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.scratch import materialize, materialize_measured, release

_PASSAGES_SCHEMA = (
    "array<struct<anchor:bigint,digest:bigint,start:int,end:int,recurs:boolean>>"
)
_PASSAGE_KEY = ["anchor", "digest"]
_LEADING_PASSAGES = 64
_MAX_RANK = 2**63 - 1


@cache
def _seed_weights(seed_words: int) -> np.ndarray:
    return np.random.default_rng(0).integers(2**63, size=seed_words) | 1


def _hash_words(text: bytes) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_64_digest, text.split())), "<i8")


def _hash_seeds(word_hashes: np.ndarray, seed_words: int) -> np.ndarray:
    return np.convolve(word_hashes, _seed_weights(seed_words), "valid")


def _find_duplicate_values(values: np.ndarray) -> set[int]:
    sorted_values = np.sort(values)
    return set(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]].tolist())


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_into_passages(
    window: int, seed_words: int, text: bytes, common: bytes = b""
) -> list:
    """Split a text into passages. ``recurs`` flags anchors whose seed repeats within the text."""
    word_hashes = _hash_words(text)
    if len(word_hashes) < window:
        return []
    seeds = _hash_seeds(word_hashes, seed_words)
    if common and seed_words < window:
        seeds[np.isin(seeds, np.frombuffer(common, np.int64))] = _MAX_RANK
    anchors = _sliding_minimum(seeds, window - seed_words + 1)
    is_run_start = np.concatenate(([True], anchors[1:] != anchors[:-1]))
    # Long runs of one anchor only occur in periodic text. Splitting them into short passages
    # yields mostly duplicates.
    runs = pairwise([*np.flatnonzero(is_run_start).tolist(), len(anchors)])
    starts = [
        start
        for run_start, run_end in runs
        for start in range(run_start, run_end, window)
    ]
    ends = [start + window - 1 for start in starts[1:]] + [len(word_hashes)]
    repeated_seeds = _find_duplicate_values(seeds)
    return [
        (
            anchor,
            xxh3_64_intdigest(word_hashes[start:end]) - 2**63,
            start,
            end,
            anchor in repeated_seeds,
        )
        for anchor, start, end in zip(anchors[starts].tolist(), starts, ends)
    ]


def _find_common_seeds(seed_words: int, texts: list[bytes]) -> bytes:
    seeds = np.concatenate(
        [_hash_seeds(_hash_words(text), seed_words) for text in texts]
    )
    return np.fromiter(_find_duplicate_values(seeds), np.int64).tobytes()


def _shared(places: DataFrame, copies: Column) -> DataFrame:
    """Materialize the passage occurrences in ``places`` whose anchor appears more than once."""
    places = materialize(places)
    anchor_counts = places.groupBy("anchor").agg(
        F.sum(copies + col("recurs").cast("int")).alias("uses")
    )
    shared = skew_join(
        places.drop("recurs"),
        anchor_counts.filter("uses > 1").select("anchor"),
        ["anchor"],
    )
    shared = materialize(shared)
    release(places)
    return shared


def _deduplicate_passages(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Return distinct passages with ``copies``, ``n_words`` and the first occurrence's ``text``."""
    passages = places.groupBy(*_PASSAGE_KEY).agg(
        count("*").alias("copies"), F.min(struct("key", "start", "end")).alias("first")
    )
    passage_struct = struct(*_PASSAGE_KEY, "copies", "first.start", "first.end")
    passages_by_doc = materialize(
        passages.groupBy("first.key").agg(collect_list(passage_struct).alias("wanted"))
    )

    def add_passage_text(words: Column) -> Column:
        return transform(
            "wanted",
            lambda passage: passage.withField(
                "text", join_span(words, passage["start"], passage["end"], " ")
            ),
        )

    candidates, _ = split_by_key_bitmap(docs, passages_by_doc)
    source_docs = (
        candidates.select("key", "row.text")
        .dropDuplicates(["key"])
        .join(passages_by_doc, "key")
    )
    with_text = source_docs.select(
        inline(bind_once(split_words(col("text")), add_passage_text))
    )
    return with_text.selectExpr(
        *_PASSAGE_KEY, "copies", "end - start AS n_words", "text"
    )


def _resplit_skewed_passages(
    skewed_passages: DataFrame, window: int, seed_words: int
) -> DataFrame:
    """Split passages into shorter ones and return those with a shared anchor, with their ``text``.

    Any seed ranking gives the same result as long as all passages with the same anchor use it, so
    the common seeds are computed from only the most frequent passages of each anchor.
    """
    text = col("text").cast("binary")
    top_passages = top_k_per_group(
        skewed_passages, ["anchor"], [desc("copies"), "digest"], _LEADING_PASSAGES
    )
    texts_by_anchor = top_passages.groupBy("anchor").agg(
        collect_list(text).alias("texts")
    )
    seeds = apply_python_udf(partial(_find_common_seeds, seed_words), "binary", "texts")
    common_seeds = materialize(texts_by_anchor.select("anchor", seeds.alias("common")))

    subpassages = apply_python_udf(
        partial(_split_into_passages, window, seed_words),
        _PASSAGES_SCHEMA,
        text,
        "common",
    )
    places = probe_join(skewed_passages, common_seeds, ["anchor"]).select(
        struct(*_PASSAGE_KEY).alias("key"), "copies", "text", inline(subpassages)
    )
    subpassage_text = expr(
        "array_join(slice(split(text, ' '), start + 1, end - start), ' ')"
    )
    subpassage_columns = {
        "anchor": xxhash64("key.anchor", "anchor"),
        "text": subpassage_text,
    }
    return _shared(places.withColumns(subpassage_columns), col("copies"))


def _assign_shards(passages: DataFrame, shard_words: int) -> DataFrame:
    n_shards = (passages.agg(F.sum("n_words")).first()[0] or 0) // shard_words + 1
    return passages.withColumn("shard", pmod(xxhash64("anchor"), n_shards))


def _match(members: DataFrame, window: int) -> DataFrame:
    """Match each passage against the suffix automaton of its ``shard``; no other shard can match."""

    def match_shard(shard: pa.Table) -> pa.Table:
        texts = [text.split() for text in shard["text"].to_pylist()]
        automaton = SuffixAutomaton(zip(texts, shard["copies"].to_pylist()))
        spans = [automaton.repeated_spans(text, window) for text in texts]
        spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        return shard.select(_PASSAGE_KEY).append_column(
            "spans", pa.array(spans, spans_type)
        )

    shards = repartition_for_fanout(
        members.withColumn("text", col("text").cast("binary")), "shard"
    )
    schema = f"anchor bigint, digest bigint, spans {SPANS_SCHEMA}"
    return materialize(
        shards.groupBy("shard")
        .applyInArrow(match_shard, schema)
        .filter("size(spans) > 0")
    )


def _map_spans_to_sources(places: DataFrame, repeats: DataFrame) -> DataFrame:
    """Convert passage-relative ``spans`` to source text offsets and merge them per source ``key``."""
    offset = col("start")
    shifted_spans = transform(
        "spans", lambda s: span(s["start"] + offset, s["end"] + offset)
    )
    grouped = skew_join(places, repeats, _PASSAGE_KEY).groupBy("key")
    spans_by_key = grouped.agg(flatten(collect_set(shifted_spans)).alias("spans"))
    return materialize(spans_by_key.withColumn("spans", merge_spans(col("spans"))))


def _find_repeated_spans(
    passages: DataFrame, window: int, shard_words: int, seed_sizes: Sequence[int]
) -> DataFrame:
    """Find the repeated ``spans`` in distinct ``passages``, then release ``passages``.

    Skewed anchors, which would fill more than a quarter of a shard, are split recursively using
    each of ``seed_sizes`` in turn. The last size equals ``window``, which leaves one distinct
    window per anchor.
    """
    anchor_sizes = passages.groupBy("anchor").agg(F.sum("n_words").alias("load"))
    oversized_anchors = anchor_sizes.filter(4 * col("load") > shard_words).select(
        "anchor"
    )
    skewed_anchors, metrics = materialize_measured(oversized_anchors, n=count("*"))
    if not (metrics["n"] and seed_sizes):
        repeats = _match(_assign_shards(passages, shard_words), window)
    else:
        unskewed_passages = skew_join(passages, skewed_anchors, ["anchor"], "left_anti")
        places = _resplit_skewed_passages(
            skew_join(passages, skewed_anchors, ["anchor"]), window, seed_sizes[0]
        )
        subpassages = places.groupBy(
            *_PASSAGE_KEY, expr("end - start AS n_words"), "text"
        )
        subpassages = materialize(subpassages.agg(F.sum("copies").alias("copies")))
        skewed_repeats = _map_spans_to_sources(
            places,
            _find_repeated_spans(subpassages, window, shard_words, seed_sizes[1:]),
        )
        repeats = _match(_assign_shards(unskewed_passages, shard_words), window)
        repeats = repeats.unionByName(skewed_repeats.select("key.*", "spans"))
        release(places)
    release(passages)
    return repeats


def remove_repeated_spans(
    docs: DataFrame, window: int = 35, shard_words: int = 100_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single document, and repeats are detected
    on the original input. Words are split on ASCII whitespace and compared without normalization.
    The ``removed_spans`` column lists the spans removed from ``text`` as word offsets. It overwrites
    any existing column of that name, and all other columns are preserved.

    Texts that are null, empty or shorter than a window are unchanged, and long texts are searched
    in full. Ids do not affect the result and may be null, so a duplicate row counts as another
    copy. Empty input produces empty output.

    ``shard_words`` is the approximate shard size in words. It limits memory use per task and does
    not affect the result.
    """
    seed_sizes = sorted({ceil(window * thirds / 3) for thirds in (1, 2, 3)})
    text = text_or_empty().cast("binary")
    passage_array = apply_python_udf(
        partial(_split_into_passages, window, seed_sizes[0]), _PASSAGES_SCHEMA, text
    )
    places = _shared(docs.select(document_key(), inline(passage_array)), lit(1))
    passages = materialize(_deduplicate_passages(docs, places))
    spans_by_doc = _map_spans_to_sources(
        places, _find_repeated_spans(passages, window, shard_words, seed_sizes)
    )
    release(places)

    spans = coalesce("spans", array())
    text = remove_spans(col("row.text"), spans)
    return unpack_rows(
        join_by_document_key(docs, spans_by_doc), text=text, removed_spans=spans
    )

"""Collocation mining over a prefix-free parse of the corpus (Boucher et al. 2019).

Each text is split wherever the hash of a short token window meets a *trigger* condition. Adjacent
chunks overlap by that window. Boundaries are content-defined, so a repeated passage yields the same
chunks at any position, and the distinct chunks with their frequencies form a *dictionary*. Phrases
are counted over the dictionary, weighted by chunk frequency. A phrase that starts in an overlap is
assigned to the later chunk, so each occurrence is counted once.

Phrases are counted in order of increasing length. An n-gram is a candidate only if both of its
(n-1)-grams may be frequent according to a bounded-size bitmap. The bitmap only prunes candidates
and never affects the resulting counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    expr,
    lit,
    split,
)

from claimgraph.llm.documents import text_or_empty
from claimgraph.llm.workers import apply_python_udf, small_arrow_batches
from claimgraph.operators.joins import probe_join, union_all
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.scratch import materialize, release

UNKNOWN_LANGUAGE = "und"

# Phrases never span these characters. Each is normalized to _BOUNDARY_TOKEN.
_PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_BOUNDARY_TOKEN = b"."
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{_PHRASE_DELIMITERS}".encode(),
    f"{ascii_lowercase} ".encode() + _BOUNDARY_TOKEN * len(_PHRASE_DELIMITERS),
)
_MULTIPLIER, _MODULUS = 1_000_003, 2**31 - 1
_BITS_PER_PHRASE, _MOST_BITS = 16, 2**28


def _hash_tokens(tokens: list[bytes] | np.ndarray) -> np.ndarray:
    return np.fromiter(map(crc32, tokens), np.int64, len(tokens))


def _hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the polynomial hash of every sliding window of ``size`` tokens."""
    window_hashes = np.zeros(len(hashes) - size + 1, np.int64)
    for offset in range(size):
        window_hashes = (
            window_hashes * _MULTIPLIER + hashes[offset : offset + len(window_hashes)]
        ) % _MODULUS
    return window_hashes


def parse(overlap: int, chunk_tokens: int, text: bytes) -> list[bytes]:
    """Split text into chunks of space-joined tokens, padding the last with boundary tokens."""
    tokens = (
        text.translate(_NORMALIZATION_TABLE)
        .replace(_BOUNDARY_TOKEN, b" " + _BOUNDARY_TOKEN + b" ")
        .split()
    )
    if not tokens:
        return []
    padded = tokens + [_BOUNDARY_TOKEN] * overlap
    is_trigger = _hash_windows(_hash_tokens(padded), overlap) % chunk_tokens == 0
    is_trigger[[0, -1]] = True
    boundaries = np.flatnonzero(is_trigger).tolist()
    return [
        b" ".join(padded[start : end + overlap]) for start, end in pairwise(boundaries)
    ]


def build_chunk_dictionary(
    docs: DataFrame, overlap: int, chunk_tokens: int
) -> DataFrame:
    """Materialize the ``frequency`` of each distinct ``chunk`` per ``lang``."""
    text = text_or_empty().cast("binary")
    chunks = apply_python_udf(
        partial(parse, overlap, chunk_tokens), "array<binary>", text
    )
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    parsed = docs.select(lang.alias("lang"), explode_outer(chunks).alias("chunk"))
    chunk_counts = parsed.groupBy("lang", "chunk").agg(
        count("chunk").alias("frequency")
    )
    with small_arrow_batches(docs.sparkSession):
        return materialize(chunk_counts.filter("frequency > 0"))


def _count_in_chunks(
    chunks: pa.RecordBatch, size: int, overlap: int, subphrase_bitmap: np.ndarray | None
) -> pa.Table:
    """Count the phrases of ``size`` words assigned to these chunks, weighted by chunk frequency.

    With ``size`` 0, the empty phrase is counted once per word.
    """
    token_lists = pc.split_pattern(chunks["chunk"], " ")
    tokens = token_lists.flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    chunk_ids = pc.list_parent_indices(token_lists).to_numpy()
    overlap_starts = np.cumsum(pc.list_value_length(token_lists).to_numpy()) - overlap
    starts = np.flatnonzero(np.arange(len(token_ids)) < overlap_starts[chunk_ids])

    is_word = token_ids != tokens.dictionary.index(_BOUNDARY_TOKEN).as_py()
    for offset in range(max(size, 1)):
        starts = starts[is_word[starts + offset]]
    if subphrase_bitmap is not None:
        hashes = _hash_tokens(tokens.dictionary.to_numpy(zero_copy_only=False))[
            token_ids
        ]
        bit_positions = _hash_windows(hashes, size - 1) % (64 * len(subphrase_bitmap))
        is_set = subphrase_bitmap[bit_positions >> 6] >> (bit_positions & 63) & 1 == 1
        starts = starts[is_set[starts] & is_set[starts + 1]]

    langs = chunks["lang"].dictionary_encode()
    phrase_chunk_ids = chunk_ids[starts]
    word_cols = {f"word_{offset}": token_ids[starts + offset] for offset in range(size)}
    base_cols = {
        "lang": langs.indices.take(phrase_chunk_ids),
        "f": chunks["frequency"].take(phrase_chunk_ids),
    }
    groups = pa.table(base_cols | word_cols).group_by(
        ["lang", *word_cols], use_threads=False
    )
    sums = groups.aggregate([("f", "sum")])
    decoded_words = [
        tokens.dictionary.cast(pa.binary()).take(sums[name]) for name in word_cols
    ]
    phrases = (
        pc.binary_join_element_wise(*decoded_words, b" ")
        if size
        else pa.repeat(b"", len(sums))
    )
    lang = langs.dictionary.take(sums["lang"])
    return pa.table({"lang": lang, "phrase": phrases, "f": sums["f_sum"]})


def _broadcast_phrase_bitmap(phrases: DataFrame) -> Broadcast:
    """Broadcast a bitmap of phrase hashes, at most 32 MB. The hash must match ``_hash_windows``."""
    n_bitmap_words = min(phrases.count() * _BITS_PER_PHRASE, _MOST_BITS - 1) // 64 + 1
    phrase_hash = aggregate(
        split("phrase", " "),
        lit(0).cast("long"),
        lambda acc, word: (acc * _MULTIPLIER + F.crc32(word)) % _MODULUS,
    )
    bitmap_words = (
        phrases.select((phrase_hash % (64 * n_bitmap_words)).alias("bit"))
        .groupBy(expr("bit div 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bitmap_words, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bitmap)


def _count_phrases(
    dictionary: DataFrame, sizes: list[int], overlap: int, bitmap: Broadcast | None
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for size in sizes:
                counts = _count_in_chunks(batch, size, overlap, bitmap and bitmap.value)
                yield from counts.to_batches()

    partial_counts = dictionary.mapInArrow(
        count_partition, "lang string, phrase binary, f bigint"
    )
    phrase = col("phrase").cast("string").alias("phrase")
    return partial_counts.groupBy("lang", phrase).agg(F.sum("f").alias("f"))


def find_frequent_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, chunk_tokens: int = 64
) -> DataFrame:
    """Return each ``phrase`` of up to ``max_words`` words with count ``f`` >= ``min_count``.

    Counts are per ``lang``, and the empty phrase holds the total word count. ``chunk_tokens`` sets
    the mean chunk length and does not affect the result.
    """
    overlap = max(max_words - 1, 1)
    dictionary = build_chunk_dictionary(docs, overlap, chunk_tokens)
    is_frequent = col("f") >= min_count
    levels = [
        materialize(
            _count_phrases(dictionary, [0, 1], overlap, None).filter(is_frequent)
        )
    ]
    for size in range(2, max_words + 1):
        bitmap = _broadcast_phrase_bitmap(levels[-1])
        counts = _count_phrases(dictionary, [size], overlap, bitmap)
        levels.append(materialize(counts.filter(is_frequent)))
        bitmap.unpersist()
    release(dictionary)
    return union_all(levels)


def score_phrases(counts: DataFrame, subsumption_percent: int = 50) -> DataFrame:
    """Score each multi-word phrase from ``find_frequent_phrases`` by its lowest-scoring split.

    For a phrase with count ``a``, a split into parts with counts ``l`` and ``r`` scores
    ``floor(1000000 * a * a / (l * r))``; ties go to the first split. A phrase is dropped as
    subsumed if a longer phrase containing it has at least ``subsumption_percent`` of its count.
    """
    phrases = counts.selectExpr(
        "lang", "phrase", "f AS a", "size(split(phrase, ' ')) AS size"
    )
    # Checking one-word extensions suffices: if any longer phrase subsumes it, one of those does.
    subphrase_exprs = (
        "substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)"
    )
    subphrases = phrases.filter("size > 2").selectExpr(
        "lang", f"explode(array({subphrase_exprs})) AS phrase", "a AS longer"
    )
    unsubsumed = (
        union_all([phrases.filter("size > 1"), subphrases])
        .groupBy("lang", "phrase")
        .agg(*(F.max(name).alias(name) for name in ("a", "size", "longer")))
        .filter(f"longer IS NULL OR 100BD * longer < {subsumption_percent}BD * a")
    )
    splits = unsubsumed.selectExpr("*", "explode(sequence(1, size - 1)) AS k")
    for side, n_words in {"l": "k", "r": "k - size"}.items():
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {n_words})")
        )
        splits = probe_join(splits, counts.toDF("lang", "part", side), ["lang", "part"])
    min_split = expr(
        "min(struct(1000000BD * a * a div (1BD * l * r) AS score, k, l, r)) AS cut"
    )
    scored = splits.groupBy("lang", "phrase", "a").agg(min_split)
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(
    docs: DataFrame,
    per_language: int = 2000,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Return the top ``score_phrases`` results per ``lang``, with the language's word count ``n``.

    Only ASCII letters are lowercased. Words are separated by spaces and tabs, and phrases never
    span a line break or any of ``.,;:!?``. ``rank`` orders by score, then count, then phrase bytes,
    so there are no ties.

    Null text is treated as empty, long texts are not truncated, and a null language becomes
    ``und``. Duplicate rows are each counted, and only ``text`` and ``lang`` are read. Empty input
    produces empty output.
    """
    counts = find_frequent_phrases(docs, max_words, min_count)
    scored = materialize(score_phrases(counts, subsumption_percent))
    rank_order = [desc("score"), desc("a"), "phrase"]
    top_phrases = top_k_per_group(scored, ["lang"], rank_order, per_language, "rank")
    totals = materialize(counts.filter("phrase = ''").selectExpr("lang", "f AS n"))
    columns = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    return probe_join(top_phrases, totals, ["lang"]).select(*columns)

"""Fuzzy matching of terms to texts within a Levenshtein distance of two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, levenshtein, struct

from claimgraph.operators.joins import (
    count_rows_per_key,
    probe_join,
    prefilter_by_key,
    skew_join,
    repartition_for_fanout,
    tiled_join,
)
from claimgraph.scratch import materialize

MAX_EDITS = 2
_NUM_SEGMENTS = MAX_EDITS + 1
# Each round triples a term's blocking keys. After three, a key covers about 70% of its code points.
_SEGMENT_ROUNDS = 3

# Two edits leave at least one of a term's three segments intact, and it can be chosen so that at
# most ``segment`` edits precede it and the rest follow it. These are the offsets at which that
# segment can appear in a text that is ``length_diff`` code points longer than the term.
_ALIGNMENTS = {
    length_diff: [
        (segment, shift)
        for segment in range(_NUM_SEGMENTS)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment
    ]
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
}
_UNSHIFTED_ALIGNMENTS = {0: [(segment, 0) for segment in range(_NUM_SEGMENTS)]}


def _init_segment_candidates(
    df: DataFrame, column: str, alignments: dict[int, list]
) -> DataFrame:
    """Emit a row per value and compatible term length (``size``), with the value as ``rest``."""
    alignments_sql = ", ".join(
        f"({length_diff}, array({', '.join(map(str, segment_shifts))}))"
        for length_diff, segment_shifts in alignments.items()
    )
    return (
        df.selectExpr(
            column, f"inline(array({alignments_sql})) AS (growth, alignments)"
        )
        .selectExpr(column, "alignments", f"length({column}) - growth AS size")
        .filter("size > 0")
        .selectExpr(
            "*", "xxhash64(size) AS key", f"{column} AS rest", "size AS rest_size"
        )
    )


def _extend_segment_keys(df: DataFrame, column: str) -> DataFrame:
    """Emit a row per alignment, removing its segment from ``rest`` and hashing it into ``key``.

    Segment boundaries are based on the term's remaining length, ``rest_size``.
    """
    start, end = (
        f"int({boundary} * rest_size div {_NUM_SEGMENTS})"
        for boundary in ("part", "(part + 1)")
    )
    return (
        df.selectExpr("*", "inline(alignments) AS (part, shift)")
        .selectExpr("*", f"{start} + shift + 1 AS start", f"{end} - {start} AS n_cut")
        .filter("start > 0")
        .selectExpr(
            *(column, "alignments", "size"),
            "xxhash64(key, part, substring(rest, start, n_cut)) AS key",
            "overlay(rest PLACING '' FROM start FOR n_cut) AS rest",
            "rest_size - n_cut AS rest_size",
        )
    )


def _build_blocking_keys(
    terms: DataFrame, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return terms and texts with blocking keys, such that every matching pair shares a ``key``.

    After an intact segment is removed, the remainders of a term and a text are still within two
    edits, so they can be segmented again. Each round prefilters the texts by the term keys without
    shuffling them.
    """
    term_keys = _init_segment_candidates(terms, "term", _UNSHIFTED_ALIGNMENTS)
    text_keys = _init_segment_candidates(texts, "text", _ALIGNMENTS)
    for _ in range(_SEGMENT_ROUNDS):
        term_keys = materialize(_extend_segment_keys(term_keys, "term"))
        text_keys = prefilter_by_key(
            _extend_segment_keys(text_keys, "text"), term_keys, "key"
        )
    key = struct("size", col("key").alias("parts")).alias("key")
    text_keys = materialize(text_keys.select("text", key))
    term_keys = materialize(
        prefilter_by_key(term_keys.select("term", key), text_keys, "key")
    )
    return term_keys, materialize(
        probe_join(text_keys, term_keys, ["key"], "left_semi")
    )


def _hash_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Return each value with the hashes of all its variants with up to two deletions."""
    first_deletion_sql = f"overlay({column} PLACING '' FROM i FOR 1)"
    return (
        repartition_for_fanout(df.select(column).distinct(), column)
        .selectExpr(column, f"explode(sequence(1, length({column}) + 1)) AS i")
        .selectExpr(
            column,
            f"{first_deletion_sql} AS once",
            f"explode(sequence(i, length({column}) + 1)) AS j",
        )
        .selectExpr(
            column, "xxhash64(overlay(once PLACING '' FROM j FOR 1)) AS variant"
        )
        .distinct()
    )


def find_fuzzy_matches(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Return all ``term`` and ``text`` pairs within two code point edits, with their ``distance``.

    Candidate pairs are blocked on an intact third of the term, then a third of the remainder, and
    so on, with no false negatives. A single segment such as " syndrome" is shared by more and more
    values as the input grows, but a combination of segments rarely is. Keys that still have too
    many pairs to compare fall back to a join on deletion variants, which also has no false
    negatives and is linear in the number of values.
    """
    term_keys, text_keys = _build_blocking_keys(terms, texts)
    key_counts = materialize(count_rows_per_key(term_keys, text_keys, "key"))
    n_variants = "pow(key.size + 2, 2) / 2"
    is_hot_key = expr(f"double(n_left) * n_right > (n_left + n_right) * {n_variants}")

    def hash_hot_key_variants(keyed_df: DataFrame, column: str) -> DataFrame:
        return _hash_deletion_variants(
            skew_join(keyed_df, key_counts.filter(is_hot_key), ["key"], "left_semi"),
            column,
        )

    segment_candidates = tiled_join(
        term_keys, text_keys, "key", key_counts.filter(~is_hot_key)
    ).drop("key")
    variant_candidates = skew_join(
        hash_hot_key_variants(term_keys, "term"),
        hash_hot_key_variants(text_keys, "text").hint("merge"),
        ["variant"],
    ).drop("variant")
    return (
        segment_candidates.unionByName(variant_candidates)
        .withColumn("distance", levenshtein("term", "text", MAX_EDITS))
        .filter("distance >= 0")
        .distinct()
    )

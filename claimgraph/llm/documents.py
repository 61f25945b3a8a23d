"""Shared column expressions and joins for documents, words and word spans.

A span is a struct of zero-based word indices: ``start`` (inclusive) and ``end`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimgraph.operators.joins import skew_join, union_all

WHITESPACE_CLASS = r"\x20\x09-\x0D"
SPANS_SCHEMA = "array<struct<start:int,end:int>>"

_BITMAP_BITS = 2**26


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build the join ``key``, which distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name clashes."""
    return docs.select(document_key(), struct("*").alias("row"))


def split_by_key_bitmap(
    docs: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those that may match ``annotations`` and those that definitely do not.

    Uses a bounded-size broadcast bitmap of key hashes. Both outputs have ``key`` and ``row``.
    """
    position = pmod(xxhash64("key"), _BITMAP_BITS)
    word_index = shiftright(position, 6).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (position % 64).cast("int")
    )
    bitmap = annotations.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    probed = (
        with_document_key(docs)
        .select("*", word_index)
        .join(broadcast(bitmap), "word", "left")
    )
    is_candidate = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(is_candidate).select("key", "row"), probed.filter(
        ~is_candidate
    ).select("key", "row")


def join_by_document_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join documents to materialized ``annotations``. Most unmatched rows skip the shuffle."""
    candidates, unmatched = split_by_key_bitmap(docs, annotations)
    return union_all([skew_join(candidates, annotations, ["key"], "left"), unmatched])


def unpack_rows(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing ``columns`` by name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Otherwise, an array referenced inside a lambda is recomputed for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def numbers(start: Column, end: Column) -> Column:
    """Return the integers in ``[start, end)``, or an empty array if the range is empty."""
    return when(start < end, sequence(start, end - 1)).otherwise(array())


def split_words(text: Column, separators: str = WHITESPACE_CLASS) -> Column:
    """Split ``text`` into words on ``separators``, a regex character class without its brackets."""
    return regexp_extract_all(text, lit(f"[^{separators}]+"), 0)


def join_span(tokens: Column, start: Column, end: Column, separator: str) -> Column:
    """Concatenate a span of ``tokens``. Inside a lambda, ``slice`` would copy the whole array."""
    return array_join(transform(numbers(start, end), lambda i: tokens[i]), separator)


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` and return them in sorted order."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (get(ends, i - 1) < start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return bind_once(span(sort_array(spans["start"]), sort_array(spans["end"])), merge)


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by ``spans``, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_spans(
    text: Column, spans: Column, separators: str = WHITESPACE_CLASS
) -> Column:
    """Remove the words in already merged ``spans`` from ``text``, with any trailing separators."""

    def join_remaining(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        return array_join(
            zip_with(
                starts, ends, lambda start, end: join_span(tokens, start, end, "")
            ),
            "",
        )

    prefix = regexp_extract(text, f"^[{separators}]*", 0)
    tokens = regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0)
    return when(
        size(spans) > 0, concat(prefix, bind_once(tokens, join_remaining))
    ).otherwise(text)

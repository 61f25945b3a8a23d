"""Finding and removing the passages of a benchmark in a corpus, with built-in functions only.

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A window is
``window`` consecutive words of a benchmark item, or the whole of a shorter item. The benchmark has
the columns ``item_id`` and ``text``.

Null and blank texts have no words, on either side. An item with a null id contaminates but is not
listed, and a repeated item is listed once. Each row of the corpus is judged by its own text, so
null and repeated ids do no harm. An empty benchmark contaminates nothing, and an empty corpus gives
an empty result. Texts of any length are scanned whole, a window that several items share counts for
all of them, and further columns may have any name.
"""

from __future__ import annotations

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    split,
    translate,
    xxhash64,
)

from claimgraph.llm.documents import (
    join_by_document_key,
    remove_spans,
    document_key,
    merge_spans,
    numbers,
    span,
    unpack_rows,
    text_or_empty,
    count_covered_words,
)
from claimgraph.operators.joins import skew_join, union_all
from claimgraph.scratch import materialize, materialize_measured

BROADCAST_BYTES = 64 * 2**20

_SEPARATORS = "".join(sign for sign in map(chr, range(128)) if not sign.isalnum())
_SEPARATOR_CLASS = "".join(rf"\x{ord(sign):02X}" for sign in _SEPARATORS)
_ENTRY_OVERHEAD_BYTES = 64


def _normalised_words() -> Column:
    """The words of ``text``. A regular expression of several ranges takes many times as long."""
    blanks = " " * len(_SEPARATORS)
    spaced = translate(
        text_or_empty(), ascii_uppercase + _SEPARATORS, ascii_lowercase + blanks
    )
    return array_remove(split(spaced, " "), "")


def _window_words(length: str) -> Column:
    return F.slice("words", col("start") + 1, col(length))


def _explode_window_starts() -> Column:
    return explode(numbers(lit(0), size("words") - col("length") + 1)).alias("start")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", _normalised_words().alias("words"))
    items = items.withColumn("length", least(size("words"), lit(window))).filter(
        "length > 0"
    )
    windows = items.select("*", _explode_window_starts()).select(
        "item_id",
        xxhash64(_window_words("length")).alias("hash"),
        array_join(_window_words("length"), " ").alias("phrase"),
        col("length").alias("phrase_length"),
    )
    return windows.distinct()


def _scan(docs: DataFrame, phrases: DataFrame, lengths: list[int]) -> DataFrame:
    """The ``spans`` of each ``phrase`` in each document. Only verified hits leave their task."""
    probes = (
        docs.select(document_key(), _normalised_words().alias("words"))
        .select("*", explode(lit(lengths)).alias("length"))
        .select("*", _explode_window_starts())
        .withColumn("hash", xxhash64(_window_words("length")))
    )
    verified = array_join(_window_words("phrase_length"), " ") == col("phrase")
    hits = probes.join(broadcast(phrases), "hash").filter(verified)
    covered = span(col("start"), col("start") + col("phrase_length"))
    return hits.groupBy("key", "phrase").agg(collect_set(covered).alias("spans"))


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """``key``, maximal ``spans`` and ``item_ids`` of the contaminated documents.

    A benchmark of more than ``broadcast_bytes`` is broadcast in parts, with one scan for each.
    """
    windows, found = materialize_measured(
        _build_benchmark_windows(benchmark, window),
        lengths=collect_set("phrase_length"),
        n_bytes=F.sum(octet_length("phrase") + _ENTRY_OVERHEAD_BYTES),
    )
    lengths = sorted(found["lengths"]) or [window]
    n_parts = ceil((found["n_bytes"] or 1) / broadcast_bytes)
    phrases = windows.drop("item_id").distinct()
    hits = union_all(
        materialize(_scan(docs, phrases.filter(pmod("hash", n_parts) == part), lengths))
        for part in range(n_parts)
    )
    named = skew_join(hits.drop("spans"), windows, ["phrase"]).select("key", "item_id")
    findings = union_all([hits.drop("phrase"), named]).groupBy("key")
    return materialize(
        findings.agg(
            flatten(collect_list("spans")).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        ).withColumn("spans", merge_spans(col("spans")))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, the covered ``spans``, ``n_hit`` and ``item_ids``."""
    n_words = size(_normalised_words()).cast("long")
    counted = docs.select(document_key(), n_words.alias("n_words"))
    findings = _find_contaminated_spans(docs, benchmark, window, broadcast_bytes)
    spans = coalesce("spans", array())
    return skew_join(counted, findings, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        spans.alias("spans"),
        count_covered_words(spans).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """The rows of ``docs`` in which no window occurs, with all their columns."""
    findings = _find_contaminated_spans(
        docs, benchmark, window, broadcast_bytes
    ).selectExpr("key", "true AS hit")
    return unpack_rows(join_by_document_key(docs, findings).filter("hit IS NULL"))


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """All rows and columns of ``docs``, with the words that windows cover cut from ``text``."""
    findings = _find_contaminated_spans(docs, benchmark, window, broadcast_bytes).drop(
        "item_ids"
    )
    text = remove_spans(col("row.text"), col("spans"), _SEPARATOR_CLASS)
    return unpack_rows(join_by_document_key(docs, findings), text=text)

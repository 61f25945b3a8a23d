"""Removing the lines that an earlier document already has, with built-in functions only.

Documents come in batches. Each batch is merge-anti-joined with the sorted runs of the line hashes
seen so far, and what is left becomes its own run. A line stays in the document that brought its
hash first. Only hashes are compared, and only the texts that lose a line are shuffled.
"""

from __future__ import annotations

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from claimgraph.llm.documents import (
    join_by_document_key,
    bind_once,
    document_key,
    unpack_rows,
)
from claimgraph.llm.line_runs import LineHashStore
from claimgraph.operators.joins import skew_join
from claimgraph.scratch import (
    materialize,
    materialize_measured,
    release,
    temporary_folder,
)

_HASH_BYTES = 16


def hash_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """The ``hash`` and ``line_no`` of each line with ``shortest`` code points, once stripped."""
    line = col("line")
    # For ASCII the two agree, and the first is many times faster.
    lowered = when(length(line) == octet_length(line), F.lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    digest = substring(unhex(sha2(lowered, 256)), 1, _HASH_BYTES)
    return (
        docs.select(document_key(), "text")
        .select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", btrim(line, lit(whitespace)))
        .filter(length(line) >= shortest)
        .select("key", "key.doc_id", "line_no", digest.alias("hash"))
    )


def _find_duplicate_lines(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """For each document the ``dropped`` lines: those whose hash another brought first.

    The id is part of the join key, so the copies of a very common line are spread over all tasks.
    """
    holder = struct("hash", col("doc_id").cast("bigint").alias("doc_id")).alias(
        "holder"
    )
    held = lines.select("key", "line_no", holder)
    repeats = skew_join(held, firsts.select(holder), ["holder"], "left_anti")
    numbers = sort_array(collect_set("line_no")).alias("dropped")
    return materialize(repeats.groupBy("key").agg(numbers))


def _remove_lines(docs: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    text = col("row.text")
    dropped = col("dropped")

    def remainder(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(transform(kept, lambda line_no: lines[line_no]), "\n")

    return unpack_rows(
        join_by_document_key(docs, dropped_lines),
        text=when(dropped.isNull(), text).otherwise(
            bind_once(split(text, "\n"), remainder)
        ),
        dropped_lines=coalesce(dropped, array()),
    )


def remove_seen_lines(
    docs: DataFrame, runs: LineHashStore, batch: int, shortest: int = 10
) -> DataFrame:
    """``remove_duplicate_lines`` for one further batch of a corpus whose earlier ones are ``runs``.

    An earlier batch keeps a line whatever its ids are. A batch that is given again under its number
    changes nothing and has the same result.
    """
    lines = materialize(hash_lines(docs, shortest))
    runs.admit(batch, lines)
    dropped = _find_duplicate_lines(lines, runs.read().filter(col("batch") == batch))
    release(lines)
    return _remove_lines(docs, dropped)


def _build_id_range_filters(bounds: list[int]) -> list[Column]:
    """Conditions that cut the ids at ``bounds``, in order. Null ids are in the last range."""
    up_to = [(col("doc_id") <= bound).eqNullSafe(True) for bound in sorted(set(bounds))]
    return [
        ~lower & upper for lower, upper in pairwise([lit(False), *up_to, lit(True)])
    ]


def remove_duplicate_lines(
    docs: DataFrame, shortest: int = 10, batches: int = 5
) -> DataFrame:
    """``docs`` with each line only in the document with the smallest ``doc_id`` that has it.

    Lines end at line feeds. They are compared without ASCII white space at their ends and
    lower-cased from A to Z, and those with fewer than ``shortest`` code points always stay. The new
    column ``dropped_lines`` lists what went, by line number from 0; it replaces a column of that
    name, and all others stay. The corpus is taken in ``batches`` of about equal size, in the order
    of its integer ids; their number has no effect on the result.

    Repeats within the first document stay. Rows with one id, repeated rows too, count as one
    document, and null is the last id. Null and empty texts stay as they are, texts of any length
    are searched whole, and an empty table gives an empty one.
    """
    shares = [number / batches for number in range(1, batches + 1)]
    lines, found = materialize_measured(
        hash_lines(docs, shortest), bounds=percentile_approx("doc_id", shares, 100)
    )
    folder = temporary_folder(docs.sparkSession, "line-runs")
    runs = LineHashStore(docs.sparkSession, folder.path)
    for batch, in_range in enumerate(
        _build_id_range_filters(list(found["bounds"] or ())[:-1])
    ):
        runs.admit(batch, lines.filter(in_range))
    dropped = _find_duplicate_lines(lines, runs.read())
    release(lines)
    folder.remove()
    return _remove_lines(docs, dropped)

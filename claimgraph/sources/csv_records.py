"""Parallel reader for CSV files whose quoted fields may contain newlines.

The first pass emits one row per input split, and window functions over those rows determine whether
each split starts inside quotes. The rows also carry the few records that span a split boundary. The
second pass emits all other records, so the full set of lines is never materialized or shuffled.
Files that are never split need only the second pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    inline,
    lag,
    last,
    lit,
    ltrim,
    raise_error,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from claimgraph.functions.cells import QUOTED_TEXT_PATTERN
from claimgraph.jvm import estimate_size_bytes, get_min_split_bytes, with_fixed_splits
from claimgraph.operators.joins import probe_join, union_all
from claimgraph.scratch import materialize
from claimgraph.session import add_package_to_worker_path
from claimgraph.sources.csv_splits import (
    EXCERPT_BYTES,
    SPLIT_KEY,
    RECORD_ARROW_SCHEMA,
    STATE_ARROW_SCHEMA,
    inner_records,
    split_states,
)

MAX_RECORD_BYTES = 4 * 2**20

# Matches a line with no unclosed quotes. A quote is an opening quote only at the start of a field.
_CLOSED_LINE_PATTERN = rf'\A(?:[^"]+|(?<![^,])"{QUOTED_TEXT_PATTERN}"|(?<=[^,])")*+\z'
_RESOLVED_CASE_SQL = "if(starts_open, if_open, if_closed)"


def _lines(text_df: DataFrame, comments: bool) -> DataFrame:
    """Annotate each line with its split, a ``data`` flag and its quote state transitions.

    ``opens`` and ``stays_open`` indicate whether the line ends inside quotes when it starts outside
    or inside quotes, respectively.
    """
    line = col("value")
    has_quote = col("value").contains('"')
    has_data = ~(line.startswith("#") & lit(comments)) & ~ltrim(line).isin("", "\r")
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time").alias("modified"),
        col("_metadata.file_block_start").alias("split"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split_id"),
        line.cast("binary").alias("line"),
        has_data.alias("data"),
        (has_quote & has_data & ~line.rlike(_CLOSED_LINE_PATTERN)).alias("opens"),
        (~has_quote | ~concat(lit('"'), line).rlike(_CLOSED_LINE_PATTERN)).alias(
            "stays_open"
        ),
    )


def _map_splits(
    lines_df: DataFrame, func: Callable, arrow_schema: pa.Schema
) -> DataFrame:
    schema = StructType(
        [*lines_df.select(SPLIT_KEY).schema, *from_arrow_schema(arrow_schema)]
    )
    return lines_df.mapInArrow(func, schema.toNullable())


def _resolve_split_states(states_df: DataFrame) -> DataFrame:
    """Resolve each split's ``starts_open`` flag, record offset ``n_before`` and ``fragments``."""
    running_window = Window.partitionBy("path").orderBy("split")
    opens = col("if_closed.ends_open")
    stays_open = col("if_open.ends_open")
    reset_state = when(opens == stays_open, opens != col("flipped"))
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(running_window), lit(False)
    )
    state = expr(_RESOLVED_CASE_SQL)
    return (
        states_df.withColumn(
            "flipped", count_if(opens & ~stays_open).over(running_window) % 2 == 1
        )
        .withColumn("ends_open", last_reset_state != col("flipped"))
        .withColumn("starts_open", lag("ends_open", 1, False).over(running_window))
        .withColumn(
            "n_before",
            F.sum(state["n_records"]).over(running_window) - state["n_records"],
        )
        .select(
            *SPLIT_KEY, "starts_open", "n_before", state["fragments"].alias("fragments")
        )
    )


def _assemble_boundary_records(splits_df: DataFrame, most_bytes: int) -> DataFrame:
    """Reassemble the records that span splits, collecting only the start of oversized ones."""
    record_window = Window.partitionBy("path", "record_no")
    within_limit = F.sum("n_bytes").over(record_window) <= most_bytes
    byte_offset = F.sum("n_bytes").over(record_window.orderBy("split")) - col("n_bytes")
    keep_fragment = within_limit | (byte_offset <= EXCERPT_BYTES)
    sorted_fragments = sort_array(collect_list(struct("split", "text")))["text"]
    return (
        splits_df.select(*SPLIT_KEY, "n_before", inline("fragments"))
        .withColumn("record_no", expr("n_before + number"))
        .withColumn("text", when(keep_fragment, col("record").cast("string")))
        .groupBy("path", "modified", "record_no")
        .agg(
            array_join(sorted_fragments, "\n").cast("binary").alias("record"),
            F.sum("n_bytes").alias("n_bytes"),
            bool_or("closed").alias("closed"),
        )
    )


def _parse_split_files(lines_df: DataFrame, most_bytes: int) -> DataFrame:
    states_df = _map_splits(
        lines_df, partial(split_states, most_bytes), STATE_ARROW_SCHEMA
    )
    splits_df = materialize(_resolve_split_states(states_df))
    start_states_df = materialize(
        splits_df.select("path", "split", "starts_open", "n_before")
    )
    candidates_df = _map_splits(
        lines_df, partial(inner_records, most_bytes, False), RECORD_ARROW_SCHEMA
    )
    inner_df = probe_join(candidates_df, start_states_df, ["path", "split"]).where(
        f"{_RESOLVED_CASE_SQL} > 0"
    )
    inner_df = inner_df.withColumn(
        "record_no", expr(f"n_before + {_RESOLVED_CASE_SQL}")
    )
    return union_all([inner_df, _assemble_boundary_records(splits_df, most_bytes)])


def _parse_whole_files(lines_df: DataFrame, most_bytes: int) -> DataFrame:
    records_df = _map_splits(
        lines_df, partial(inner_records, most_bytes, True), RECORD_ARROW_SCHEMA
    )
    split_size_error = raise_error(
        "the size of splits was lowered after these files were opened"
    )
    record_no = when(col("split") == 0, col("if_closed")).otherwise(split_size_error)
    return records_df.withColumn("record_no", record_no)


def split_records(
    spark: SparkSession,
    patterns: Sequence[str],
    name_regex: str = "",
    comments: bool = True,
    most_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read CSV files into one row per ``record``, with ``record_no``, ``path`` and ``modified``.

    Reads the files that match a glob in ``patterns`` and whose name matches ``name_regex``.
    Records end in LF or CRLF, which is stripped, and are numbered from 1 within each file. Blank
    lines are skipped, as are lines starting with ``#`` if ``comments`` is set.

    An unclosed quote turns the rest of its file into one record whose ``fault`` is
    ``unclosed_quote``. Any other record larger than ``most_bytes`` is flagged ``oversized``. Both
    kinds are truncated to an excerpt, and buffering is bounded regardless of their size.
    """
    add_package_to_worker_path(spark)
    file_name = col("_metadata.file_name")
    text_df = spark.read.text(list(patterns), lineSep="\n", recursiveFileLookup=True)
    min_split_bytes = get_min_split_bytes(spark)
    is_splittable = ~file_name.endswith(".gz") & (
        col("_metadata.file_size") > min_split_bytes
    )
    splittable_df, unsplit_df = (
        text_df.where(file_name.rlike(name_regex) & condition)
        for condition in (is_splittable, ~is_splittable)
    )
    records_df = _parse_whole_files(_lines(unsplit_df, comments), most_bytes)
    if estimate_size_bytes(text_df) > min_split_bytes:
        if (lines_df := with_fixed_splits(_lines(splittable_df, comments))) is not None:
            records_df = union_all(
                [records_df, _parse_split_files(lines_df, most_bytes)]
            )

    fault = when(~col("closed"), "unclosed_quote")
    fault = fault.when(col("n_bytes") > most_bytes, "oversized")
    trailing_cr_length = (substring("record", -1, 1) == b"\r").cast("int")
    length = when(fault.isNull(), F.length("record") - trailing_cr_length).otherwise(
        EXCERPT_BYTES
    )
    record = substring("record", 1, length).cast("string").alias("record")
    return records_df.select(
        "path", "modified", "record_no", record, fault.alias("fault")
    )

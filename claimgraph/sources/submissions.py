"""Readers for submitted triplets in CSV and JSON Lines files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    from_json,
    get,
    is_valid_utf8,
    isnull,
    json_array_length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    when,
)

from claimgraph import files
from claimgraph.functions.cells import split_fields
from claimgraph.functions.text import split_list
from claimgraph.model import TRIPLET_FIELDS, TRIPLET_SCHEMA
from claimgraph.operators.joins import probe_join, union_all
from claimgraph.operators.ranking import add_row_numbers
from claimgraph.scratch import materialize, materialize_measured
from claimgraph.sources.csv_records import split_records
from claimgraph.sources.ledger import list_committed_writes
from claimgraph.sources.listing import list_files
from claimgraph.sources.tables import empty_table

_FIELDS = ("record_id", *TRIPLET_FIELDS)
_POSITION_COLUMNS = ("file", "split", "position")
_SCHEMA = (
    f"file string, split bigint, position bigint, record_id string, {TRIPLET_SCHEMA}, "
    "fault string, raw_text string"
)
_CSV_NAMES = r"\.(?i:csv)(\.gz)?$"
_JSON_NAMES = r"\.(?i:jsonl?|ndjson)(\.gz)?$"


def _to_submission_schema(
    df: DataFrame, text: Column, parse_error: Column
) -> DataFrame:
    """Project ``df`` to the submission schema. Malformed rows get raw text and null fields."""
    parse_error = coalesce(parse_error, when(~is_valid_utf8(text), "bad_encoding"))
    is_valid = isnull("fault")
    fields = (when(is_valid, col(name)).alias(name) for name in _FIELDS)
    raw_text = when(~is_valid, make_valid_utf8(text)).alias("raw_text")
    return df.withColumn("fault", parse_error).select(
        *_POSITION_COLUMNS, *fields, "fault", raw_text
    )


def _read_csv_submissions(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read CSV files, mapping columns by each file's header. Only empty cells are read as null."""

    def get_field(name: str) -> Column:
        value = get("cells", (array_position("header", name) - 1).cast("int"))
        return nullif(value, lit(""))

    records = split_records(spark, patterns, _CSV_NAMES, comments=False)
    records = records.withColumn("cells", split_fields(col("record")))
    # A header must contain a known field. Otherwise the first record is reported like any other.
    has_known_field = arrays_overlap("cells", lit(list(_FIELDS)))
    is_header = expr("record_no = 1 AND fault IS NULL") & has_known_field
    headers = materialize(
        records.filter(is_header).selectExpr("path", "cells AS header")
    )
    position_cols = dict(
        zip(_POSITION_COLUMNS, (col("path"), lit(0), col("record_no")))
    )
    parsed_df = (
        probe_join(records.filter(~is_header), headers, ["path"], "left")
        .withColumns(position_cols | {name: get_field(name) for name in _FIELDS})
        .withColumn("pubmed_ids", split_list("pubmed_ids"))
    )
    error_expr = """CASE WHEN header IS NULL THEN 'no_header'
                        WHEN size(cells) > size(header) THEN 'too_long' END"""
    return _to_submission_schema(
        parsed_df, col("record"), coalesce("fault", expr(error_expr))
    )


def _read_json_submissions(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read JSON Lines files. Each non-blank line must be exactly one complete JSON object."""
    line = col("value")
    schema = ", ".join(f"{name} string" for name in (*_FIELDS, "_corrupt"))
    raw_df = spark.read.text(list(patterns), recursiveFileLookup=True)
    lines = raw_df.filter(
        col("_metadata.file_name").rlike(_JSON_NAMES) & line.rlike(r"\S")
    )
    parsed_df = lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        line,
        from_json(line, schema, {"columnNameOfCorruptRecord": "_corrupt"}).alias(
            "fields"
        ),
        from_json(line, "pubmed_ids array<string>")["pubmed_ids"].alias("listed"),
    )
    parsed_df = parsed_df.select("*", "fields.*")
    parsed_df = parsed_df.withColumn(
        "pubmed_ids", coalesce("listed", split_list("pubmed_ids"))
    )
    # The parser stops after the first value. Wrapping the line in an array forces a full parse.
    is_single_value = json_array_length(concat(lit("["), line, lit("]"))).eqNullSafe(1)
    is_object = line.rlike(r"\A\s*\{") & isnull("_corrupt") & is_single_value
    return _to_submission_schema(parsed_df, line, when(~is_object, "bad_json"))


def _resolve_folder_and_pattern(spark: SparkSession, location: str) -> tuple[str, str]:
    if not files.exists(spark, location):
        raise FileNotFoundError(f"no submitted files at {location}")
    location = files.qualify_path(spark, location)
    if not files.is_directory(spark, location):
        return files.parent(location), files.literal(files.base_name(location))
    exports = list_committed_writes(spark, location)
    return exports[-1].path if exports else location, "[^._]*"


def _records(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    inputs = list(
        dict.fromkeys(
            _resolve_folder_and_pattern(spark, location) for location in locations
        )
    )
    listings = (
        list_files(spark, *folder_and_pattern, nested=True).withColumn("n", lit(i))
        for i, folder_and_pattern in enumerate(inputs)
    )
    is_csv, is_json = (col("name").rlike(regex) for regex in (_CSV_NAMES, _JSON_NAMES))
    files_df = union_all(
        [empty_table(spark, "path string, name string, n int"), *listings]
    )
    unsupported_path, *indices_by_format = files_df.agg(
        F.min(when(~is_csv & ~is_json, col("path"))),
        *(collect_set(when(is_format, col("n"))) for is_format in (is_csv, is_json)),
    ).first()
    if unsupported_path:
        raise ValueError(
            f"{unsupported_path} is named neither as CSV nor as JSON Lines"
        )
    patterns = [f"{files.literal(folder)}/{pattern}" for folder, pattern in inputs]
    readers = zip((_read_csv_submissions, _read_json_submissions), indices_by_format)
    dfs = (
        read(spark, [patterns[i] for i in indices])
        for read, indices in readers
        if indices
    )
    return union_all([empty_table(spark, _SCHEMA), *dfs])


def read_submissions(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read triplets from files, directories or saved exports, with ``record_id`` and ``file``.

    Evidence may be an array, a ``|``-delimited string or a single number. Records without an id are
    assigned ids above the current maximum, ordered by file path and position within the file.

    A malformed record has null fields, its ``raw_text``, and an error code in ``fault``:
    ``bad_json``, ``no_header``, ``too_long`` (more cells than the header), ``unclosed_quote``,
    ``oversized`` or ``bad_encoding``. An unsupported file extension raises ``ValueError``.
    """
    records, id_stats = materialize_measured(
        _records(spark, locations).withColumn(
            "record_id", col("record_id").try_cast("bigint")
        ),
        highest=coalesce(F.max("record_id"), lit(0)),
        missing=count_if(isnull("record_id")),
    )
    if id_stats["missing"]:
        numbered = add_row_numbers(
            records.filter("record_id IS NULL"), [], _POSITION_COLUMNS
        )
        numbered = numbered.withColumn("record_id", col("place") + id_stats["highest"])
        records = union_all([records.filter("record_id IS NOT NULL"), numbered])
    return records.select(*_FIELDS, "file", "fault", "raw_text")

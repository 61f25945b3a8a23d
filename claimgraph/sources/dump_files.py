"""Discovery and parsing of CSV dump files.

A dump file is named ``<source>.csv``, or ``<source>.<file_no>.csv`` in a multi-file dump, with a
``.gz`` suffix if it is compressed. It has no header, and its records end with LF or CRLF.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    substring_index,
    when,
)

from claimgraph import files
from claimgraph.catalog import SOURCE_NAMES, SOURCES, Source, get_source_attribute
from claimgraph.functions.cells import count_fields, split_fields
from claimgraph.operators.joins import probe_join, union_all
from claimgraph.scratch import materialize
from claimgraph.sources.csv_records import split_records
from claimgraph.sources.listing import list_files

DUMP_FILE_PATTERN = rf"^({'|'.join(SOURCE_NAMES)})(?:\.(-?[0-9]+))?\.csv(?:\.gz)?$"


def parse_source_name(path_col: str) -> Column:
    """Extract the source name from a dump file path."""
    return substring_index(substring_index(path_col, "/", -1), ".", 1)


def parse_file_number(path_col: str) -> Column:
    """Extract the file number from a dump file path, defaulting to 0."""
    number = regexp_extract(substring_index(path_col, "/", -1), r"\.(-?[0-9]+)\.", 1)
    return coalesce(when(number != "", number.try_cast("bigint")), lit(0))


def read_folder_records(
    spark: SparkSession, folder: str, sources: Collection[Source]
) -> dict[Source, DataFrame]:
    """Read the records of each of the ``sources`` that has files in ``folder``.

    An uncompressed file takes precedence over its gzipped copy. Files are listed and compared in a
    DataFrame and then read by glob, so only a per-source summary is collected to the driver.
    """
    sources_glob = f"{{{','.join(source.name for source in sources)}}}.*"
    is_gzipped = col("name").endswith(".gz")
    dump_files_df = (
        list_files(spark, folder, sources_glob)
        .filter(col("name").rlike(DUMP_FILE_PATTERN))
        .groupBy(regexp_replace("name", r"\.gz$", "").alias("name"))
        .agg(bool_or(~is_gzipped).alias("plain"), bool_or(is_gzipped).alias("packed"))
    )
    format_flags = map(expr, ["any(plain)", "any(NOT plain)", "any(plain AND packed)"])
    summary = (
        dump_files_df.groupBy(parse_source_name("name")).agg(*format_flags).collect()
    )

    records_by_name = {}
    for name, has_plain, has_gzip_only, has_duplicates in summary:
        extensions = ["csv"] * has_plain + ["csv.gz"] * has_gzip_only
        patterns = [
            f"{files.literal(folder)}/{name}.*{extension}" for extension in extensions
        ]
        records_by_name[name] = split_records(spark, patterns, DUMP_FILE_PATTERN)
        if has_gzip_only and has_duplicates:
            excluded_files_df = materialize(
                dump_files_df.filter("plain").selectExpr("name || '.gz' AS name")
            )
            records_df = records_by_name[name].withColumn(
                "name", substring_index("path", "/", -1)
            )
            records_by_name[name] = probe_join(
                records_df, excluded_files_df, ["name"], "left_anti"
            ).drop("name")
    return {
        source: records_by_name[source.name]
        for source in sources
        if source.name in records_by_name
    }


def read_file_records(
    spark: SparkSession, paths: Sequence[str]
) -> dict[Source, DataFrame]:
    """Read the records of the given dump files, keyed by source."""
    records_by_source = {}
    for source in SOURCES:
        if source_paths := [
            path
            for path in paths
            if files.base_name(path).startswith(f"{source.name}.")
        ]:
            records_by_source[source] = split_records(
                spark, list(map(files.literal, source_paths))
            )
    return records_by_source


class DumpScan:
    """Parses the dump records of one or more sources into fields.

    ``line_no`` numbers the records within each file, skipping comments and blank lines.
    Unless ``every_cell`` is set, only the fields needed to build triplets are selected.
    """

    def __init__(
        self, records_by_source: Mapping[Source, DataFrame], every_cell: bool = False
    ):
        self.sources = list(records_by_source)
        self._every_cell = every_cell
        self._records = {
            source: df.withColumns(
                {"source": lit(source.name), "file_no": parse_file_number("path")}
            )
            for source, df in records_by_source.items()
        }

    def accepted(self, source: Source) -> DataFrame:
        """Return the position and raw fields of a source's valid records, padded with nulls."""
        records_df = self._records[source].filter("fault IS NULL")
        # The explode stops downstream filters from re-splitting the record for each field they test.
        parsed_df = records_df.select(
            "*", explode(array(split_fields(col("record")))).alias("cells")
        )
        selected_columns = source.cells(self._every_cell)
        return parsed_df.filter(size("cells") <= source.max_cells).selectExpr(
            "modified AS arrived_at",
            "file_no",
            "record_no AS line_no",
            *(
                f"get(cells, {source.columns.index(name)}) AS {name}"
                for name in selected_columns
            ),
        )

    def rejects(self) -> DataFrame:
        """Return records with too many fields, plus excerpts of oversized or unterminated ones."""
        field_count = when(isnull("fault"), count_fields(col("record")))
        records_df = union_all(self._records.values()).withColumn(
            "n_cells", field_count
        )
        has_extra_fields = col("n_cells") > get_source_attribute(
            col("source"), "max_cells"
        )
        return records_df.filter(isnotnull("fault") | has_extra_fields).selectExpr(
            "source",
            "file_no",
            "record_no AS position",
            "coalesce(fault, 'too_long') AS reason",
            "n_cells",
            "record AS raw_text",
        )

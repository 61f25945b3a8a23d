"""Load source dumps from CSV files or Parquet tables.

In both cases a dump is a DataFrame with ``file_no`` and ``line_no``, which define the row order,
and one string column per field, with missing-value tokens replaced by null.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimgraph import files
from claimgraph.catalog import SOURCES, SourceFrames, Source
from claimgraph.functions.text import null_if_missing
from claimgraph.operators.tally import StageCounters
from claimgraph.sources.dump_files import DumpScan, read_folder_records
from claimgraph.sources.ledger import Ledger
from claimgraph.sources.tables import SCHEMAS, empty_table, read_table, table_path

log = logging.getLogger(__name__)

Locations = str | Mapping[Source, str]

REJECT_SCHEMA = "source string, file_no bigint, position bigint, reason string, n_cells int, raw_text string"


def rejected_records(
    spark: SparkSession, folder: str, job_name: str = "dumps"
) -> Ledger:
    """Open the given job's table of rejected records under ``folder``."""
    return Ledger(spark, f"{folder}/rejected_records/{job_name}", REJECT_SCHEMA)


def to_dump(df: DataFrame, source: Source) -> DataFrame:
    """Normalize rows of ``line_no`` and raw fields into a dump; ``file_no`` defaults to 0."""
    default_file_no = [] if "file_no" in df.columns else ["0L AS file_no"]
    column_exprs = (
        f"{null_if_missing(c)} AS {c}" if c in source.columns else c for c in df.columns
    )
    return df.selectExpr(*default_file_no, *column_exprs)


def dumps_from_scan(scan: DumpScan) -> SourceFrames:
    """Return a dump for each source that has files in the scan."""
    return {source: to_dump(scan.accepted(source), source) for source in scan.sources}


def open_dumps(
    spark: SparkSession,
    locations: Locations,
    rejects_table: Ledger | None = None,
    every_cell: bool = False,
    required: bool = False,
) -> SourceFrames:
    """Read the dumps from a single folder or from a separate folder per source.

    A source is read from its Parquet table if the folder has one, otherwise from its CSV files.
    A missing source raises an error if ``required``; otherwise it is logged and treated as empty.
    Malformed CSV records are dropped and, if ``rejects_table`` is given, overwrite its contents.
    Unless ``every_cell`` is set, only the fields needed to build triplets are selected.
    """
    if not isinstance(locations, Mapping):
        locations = dict.fromkeys(SOURCES, str(locations))
    tables, csv_sources_by_folder, csv_records = {}, defaultdict(list), {}
    for source, folder in locations.items():
        if files.exists(spark, table_path(folder, source.table)):
            tables[source] = read_table(spark, folder, source.table)
        else:
            csv_sources_by_folder[folder].append(source)
    for folder, sources in csv_sources_by_folder.items():
        csv_records |= read_folder_records(spark, folder, sources)
        for source in (source for source in sources if source not in csv_records):
            if required:
                raise FileNotFoundError(f"no dump of {source.name} in {folder}")
            log.warning("no dump of %s in %s; going on without it", source.name, folder)
            tables[source] = empty_table(spark, SCHEMAS[source.table])
    dumps = {
        source: to_dump(df.select("line_no", *source.cells(every_cell)), source)
        for source, df in tables.items()
    }
    scan = DumpScan(csv_records, every_cell)
    if rejects_table and csv_records:
        counters = StageCounters()
        rejects_table.replace(counters.count(scan.rejects(), malformed=True))
        if malformed_count := counters.result()["malformed"]:
            log.warning("%d records are malformed and are set aside", malformed_count)
    return dumps | {
        source: df.drop("arrived_at") for source, df in dumps_from_scan(scan).items()
    }


def require_dump(
    spark: SparkSession,
    folder: str,
    source: Source,
    rejects_table: Ledger | None = None,
) -> DataFrame:
    """Read one source's dump with all fields, raising ``FileNotFoundError`` if it is missing."""
    return open_dumps(
        spark, {source: folder}, rejects_table, every_cell=True, required=True
    )[source]

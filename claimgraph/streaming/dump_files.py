"""Streaming ingestion of raw CSV dump files into the graph store."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.streaming import StreamingQuery

from claimgraph.catalog import get_source_attribute
from claimgraph.operators.triplets import DUMP_ORDER, materialize_source_triplets
from claimgraph.scratch import temporary_folder, temporary_tables
from claimgraph.sources.dump_files import (
    DUMP_FILE_PATTERN,
    DumpScan,
    parse_file_number,
    parse_source_name,
    read_file_records,
)
from claimgraph.sources.dumps import rejected_records, dumps_from_scan
from claimgraph.sources.store import GraphStore
from claimgraph.streaming.runner import create_file_stream_reader, start

ARRIVAL_ORDER = ("arrived_at", *DUMP_ORDER)
FILES_PER_BATCH = 10_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def merge_dump_files(
    spark: SparkSession,
    landing_dir: str,
    store_location: str,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Watch ``landing_dir`` and merge each new file into the store as an independent dump.

    Duplicates are resolved by arrival time (file modification time), then by source and file
    number, so a late file never overwrites stored rows. Records with too many cells go to the
    store's rejected records table. Files must be moved into the directory atomically.

    Spark would assign files to micro-batches by timestamp alone, so the stream is only used to
    discover new files. They are then merged in full sort order, ``files_per_batch`` at a time.
    """
    store = GraphStore.create(spark, store_location)
    rejects_table = rejected_records(spark, store_location, "arrivals")
    new_files = (
        create_file_stream_reader(spark)
        .load(landing_dir, "binaryFile", _BINARY_FILE_SCHEMA)
        .filter(substring_index("path", "/", -1).rlike(DUMP_FILE_PATTERN))
        .select("path", "modificationTime")
    )
    order_by = (
        "modificationTime",
        get_source_attribute(parse_source_name("path"), "rank"),
        parse_file_number("path"),
    )

    def merge_batch(batch_df: DataFrame, tag: str) -> None:
        staged_rejects = rejected_records(
            spark, temporary_folder(spark, "rejects").path
        )
        paths = (row.path for row in batch_df.orderBy(*order_by).toLocalIterator())
        for path_chunk in batched(paths, files_per_batch or FILES_PER_BATCH):
            with temporary_tables():
                scan = DumpScan(read_file_records(spark, path_chunk))
                staged_rejects.append(scan.rejects())
                triplets = materialize_source_triplets(
                    dumps_from_scan(scan), within=["file_no"]
                )
                store.merge(
                    triplets, ARRIVAL_ORDER, [source.name for source in scan.sources]
                )
        rejects_table.append(staged_rejects.read(), tag)

    return start(new_files, merge_batch, checkpoint, every)

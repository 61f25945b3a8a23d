"""Decompress delivered gzip files into the raw folder, byte for byte, on any Spark-readable storage.

Executors copy the data with Spark's text reader and writer, which split a file on a separator and
append that separator to every chunk. This is lossless with two exceptions. First, the reader strips
a byte order mark (BOM), so it is detected up front and restored. Second, the file must end with the
separator: a line feed is tried first, and if the output size does not match the gzip trailer, the
file is copied again with its actual last byte as the separator.
"""

from __future__ import annotations

import logging
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnull,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    replace,
    row_number,
    sha2,
    substring,
    url_decode,
    when,
)

from claimgraph import files
from claimgraph.scratch import materialize_measured, scratch_path
from claimgraph.sources.ledger import Ledger
from claimgraph.sources.listing import list_files

log = logging.getLogger(__name__)

MAX_FILES_PER_BATCH = 10_000
_MAX_PARALLEL_CALLS = 8
_GZIP_ISIZE_BYTES = 4


@dataclass
class _DeliveredFile:
    """A gzip file with its BOM (``mark``), trailer size and, once staged, the path of its ``copy``."""

    path: str
    mark: bytes
    stated_size: int
    separator: bytes = b"\n"
    copy: str = ""
    copied_size: int = 0

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> _DeliveredFile:
        head = files.read_gzip_head(spark, path, len(BOM_UTF8))
        size = int.from_bytes(
            files.read_tail_bytes(spark, path, _GZIP_ISIZE_BYTES), "little"
        )
        return cls(path, head if head == BOM_UTF8 else b"", size)

    @property
    def label(self) -> str:
        """A hash of the file name that is safe to use in a partition folder name."""
        return sha256(files.base_name(self.path).encode()).hexdigest()


def land_files(
    spark: SparkSession,
    delivery: str,
    raw: str,
    files_at_once: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Decompress each ``<name>.gz`` in ``delivery`` to ``<name>`` in ``raw``, skipping existing files.

    Returns each ``name`` with its ``outcome``, ``landed`` or ``skipped``. Files are decompressed
    into a hidden staging folder in batches of ``files_at_once`` and moved into place only when the
    whole batch is complete, so an interrupted run is safe to retry. Source files are not deleted.
    """
    if not files.exists(spark, delivery):
        raise FileNotFoundError(f"no delivery folder at {delivery}")
    files.create_directory(spark, raw)
    gzip_files = list_files(spark, delivery, "[^._]*.gz")
    landed_files = list_files(spark, raw, "[^._]*").selectExpr(
        "name", "true AS present"
    )
    names = gzip_files.selectExpr("left(name, length(name) - 3) AS name")
    delivered, metrics = materialize_measured(
        names.join(landed_files, "name", "left"), n_unlisted=count_if(isnull("present"))
    )

    # Spark's listing omits empty files, so record already landed empty files as they are found.
    empty_files = Ledger(spark, scratch_path(spark, "blank"), "name string")
    unlisted = (
        delivered.filter("present IS NULL").toLocalIterator()
        if metrics["n_unlisted"]
        else ()
    )
    for batch in batched((row.name for row in unlisted), files_at_once):
        if existing := {name for name in batch if files.exists(spark, f"{raw}/{name}")}:
            empty_files.append(
                spark.createDataFrame(pa.table({"name": list(existing)})).coalesce(1)
            )
        if pending := [name for name in batch if name not in existing]:
            _land(spark, delivery, raw, pending)
            log.info("landed %d files", len(pending))
    outcomes = delivered.join(
        empty_files.read().withColumn("blank", lit(True)), "name", "left"
    )
    return outcomes.selectExpr(
        "name", "if(present OR blank, 'skipped', 'landed') AS outcome"
    )


def measure_files(spark: SparkSession, raw: str) -> DataFrame:
    """Return the ``name``, ``n_lines`` and ``n_bytes`` of each non-empty landed file."""
    return (
        spark.read.text(files.literal(raw), lineSep="\n")
        .groupBy(col("_metadata.file_name").alias("name"))
        .agg(count("*").alias("n_lines"), F.max("_metadata.file_size").alias("n_bytes"))
        .withColumn("name", _decode_file_name("name"))
    )


def _decode_file_name(file_name: str) -> Column:
    return url_decode(replace(file_name, lit("+"), lit("%2B")))


def _land(spark: SparkSession, delivery: str, raw: str, names: Sequence[str]) -> None:
    staging = files.NewDirectory(spark, f"{raw}/_landing-{uuid4().hex}")
    try:
        with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
            paths = (f"{delivery}/{name}.gz" for name in names)
            delivered = list(pool.map(partial(_DeliveredFile.at, spark), paths))
            _decompress_to_staging(spark, delivered, staging.path)
            # The gzip trailer stores the size modulo 2^32, and only for the file's last member.
            if mismatched := [
                file
                for file in delivered
                if file.copied_size % 2**32 != file.stated_size
            ]:
                _detect_trailing_bytes(spark, mismatched)
                _decompress_to_staging(
                    spark,
                    [file for file in mismatched if file.separator != b"\n"],
                    staging.path,
                )
            staged_paths = (file.copy for file in delivered)
            target_paths = (f"{raw}/{name}" for name in names)
            list(pool.map(partial(files.move, spark), staged_paths, target_paths))
    finally:
        staging.remove()


def _text_format_options(separator: bytes) -> dict[str, str]:
    """Return the text reader and writer options. The encoding applies only to the separator."""
    return {"lineSep": separator.decode("latin-1"), "encoding": "ISO-8859-1"}


def _read_chunks(
    spark: SparkSession, delivered: Sequence[_DeliveredFile], separator: bytes
) -> DataFrame:
    strict_options = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
    reader = spark.read.options(**_text_format_options(separator), **strict_options)
    return reader.text([files.literal(file.path) for file in delivered]).select(
        sha2(_decode_file_name("_metadata.file_name"), 256).alias("label"),
        monotonically_increasing_id().alias("sequence"),
        "value",
    )


def _detect_trailing_bytes(
    spark: SparkSession, delivered: Sequence[_DeliveredFile]
) -> None:
    """Set the separator of each line-copied file to its last byte, found by splitting on commas."""
    chunk = col("value").cast("binary")
    files_by_label = {file.label: file for file in delivered}
    last_byte_col = substring(max_by(chunk, "sequence"), -1, 1)
    chunks_by_file = _read_chunks(spark, delivered, b",").groupBy("label")
    for label, size, last_byte in chunks_by_file.agg(
        F.sum(length(chunk) + 1), last_byte_col
    ).collect():
        file = files_by_label[label]
        # Each split overcounts by one byte unless the file ends with that split's separator.
        file.separator = (
            b"," if len(file.mark) + size < file.copied_size else bytes(last_byte)
        )


def _decompress_to_staging(
    spark: SparkSession, delivered: Sequence[_DeliveredFile], staging: str
) -> None:
    files_by_format = defaultdict(list)
    for file in delivered:
        # A BOM that contains the separator gets split, so the reader neither detects nor strips it.
        files_by_format[
            file.separator, b"" if file.separator in file.mark else file.mark
        ].append(file)
    for (separator, bom), group in files_by_format.items():
        chunks = _read_chunks(spark, group, separator)
        folder = f"{staging}/{uuid4().hex}"
        if bom:
            is_first = (
                row_number().over(Window.partitionBy("label").orderBy("sequence")) == 1
            )
            prefix = when(is_first, bom.decode()).otherwise("")
            chunks = chunks.withColumn("value", concat(prefix, "value"))
        writer = chunks.sortWithinPartitions("label", "sequence").drop("sequence").write
        writer.options(**_text_format_options(separator), maxRecordsPerFile=0)
        writer.partitionBy("label").text(folder, compression="none")
        for file in group:
            part_files = files.find(spark, folder, f"label={file.label}/part-*")
            [file.copy] = part_files or [
                files.create_file(spark, f"{folder}/{file.label}", file.mark)
            ]
            file.copied_size = files.get_total_bytes(spark, file.copy)

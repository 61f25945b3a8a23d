"""Log-structured output tables made of immutable, sequentially numbered folders.

Every write goes to a new folder such as ``00000007.append`` and is committed once its ``_SUCCESS``
marker exists. On any file system, a job that fails midway therefore leaves nothing visible to
readers, and data from earlier runs is never overwritten or deleted. A table supports one writer at
a time. Small writes are compacted as they accumulate, so the number of folders to read grows only
logarithmically with the table size.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc_nulls_last
from pyspark.sql.types import StructType

from claimgraph import files
from claimgraph.operators.joins import anti_join, fits_broadcast, semi_join, union_all
from claimgraph.operators.ranking import keep_first_per_key
from claimgraph.sources.skipping import (
    KEY_HASH,
    WRITE_OPTIONS,
    prune_partitions,
    hash_partition,
    seek,
    sort_by_key_hash,
)
from claimgraph.sources.tables import empty_table

_SEQUENCE_DIGITS = 8
_WRITE_GLOB = "[0-9]" * _SEQUENCE_DIGITS + ".*"
_COMPACTION_THRESHOLD = 8
_COMPACTION_TAG_PREFIX = "from-"


class Write(NamedTuple):
    """A committed write.

    ``tag`` identifies a streaming micro-batch, the replaced partition or, for a compaction, the
    first of the earlier writes of the same kind that it supersedes.
    """

    path: str
    kind: str
    tag: str = ""

    @property
    def number(self) -> str:
        return files.base_name(self.path)[:_SEQUENCE_DIGITS]


def list_committed_writes(spark: SparkSession, folder: str) -> list[Write]:
    """List the committed writes under ``folder``, oldest first."""
    paths = map(files.parent, files.find(spark, folder, f"{_WRITE_GLOB}/_SUCCESS"))
    return [Write(path, *files.base_name(path).split(".", 2)[1:]) for path in paths]


def allocate_write_folder(
    spark: SparkSession, folder: str, kind: str, tag: str = ""
) -> files.NewDirectory:
    """Return the folder for the next write, numbered after all others, including uncommitted ones."""
    existing_paths = files.find(spark, folder, _WRITE_GLOB)
    next_number = (
        int(files.base_name(existing_paths[-1])[:_SEQUENCE_DIGITS]) + 1
        if existing_paths
        else 1
    )
    name = ".".join(filter(None, [f"{next_number:0{_SEQUENCE_DIGITS}}", kind, tag]))
    return files.NewDirectory(spark, f"{folder}/{name}")


def mark_committed(spark: SparkSession, path: str) -> None:
    """Create the ``_SUCCESS`` marker explicitly, in case the cluster has disabled Spark's own."""
    files.touch_file(spark, f"{path}/_SUCCESS")


@dataclass(frozen=True)
class Ledger:
    """A Parquet table stored as a sequence of numbered write folders.

    Setting ``key`` enables upserts and point lookups without a full scan. Setting ``partition``
    partitions each write by that expression, so that individual partitions can be read or replaced
    independently.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    partition: Column | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._resolve(self._live_folders(self._current_writes(), partitions))

    def read_keys(
        self, keys: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the rows whose key occurs in ``keys``, resolving versions for those keys only."""
        keys = self._typed(keys)
        kind_by_path = self._folders_with(keys, partitions)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            matched_df = seek(df, keys)
            return (
                semi_join(df, keys, self.key) if matched_df is None else matched_df
            ).drop(KEY_HASH)

        if "upsert" not in kind_by_path.values():
            return filter_by_keys(self._hashed(list(kind_by_path)))
        return self._newest(
            union_all(map(filter_by_keys, self._versions(kind_by_path)))
        )

    def absent(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        keys = self._typed(df)
        folders = self._folders_with(keys, partitions)
        stored_keys = self._hashed(list(folders)).select(*self.key, KEY_HASH)
        matched_keys = seek(stored_keys, keys)
        return anti_join(
            df, stored_keys if matched_keys is None else matched_keys, self.key
        )

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append rows and return them as stored. A ``tag`` makes the write idempotent."""
        return self._write(df, "append", tag)

    def upsert(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Insert rows, superseding existing rows with the same key. Expects one row per key."""
        return self._write(df, "upsert", tag)

    def replace(self, df: DataFrame, partition: str = "") -> DataFrame:
        """Atomically replace the whole table, or a single partition, with ``df``."""
        return self._write(df, "replace", partition)

    def compact(self) -> None:
        """Compact all writes into one to speed up reads."""
        self.replace(self._in_few_files(self.read()))

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted writes, safe to delete once all jobs have ended cleanly."""
        active_paths = {write.path for write in self._current_writes()}
        return [
            path
            for path in files.find(self.spark, self.path, _WRITE_GLOB)
            if path not in active_paths
        ]

    def foreign_entries(self) -> list[str]:
        """List entries in the table folder that are not writes and are therefore ignored by reads."""
        write_paths = set(files.find(self.spark, self.path, _WRITE_GLOB))
        return [
            path
            for path in files.find(self.spark, self.path, "[^._]*")
            if path not in write_paths
        ]

    def _write(self, df: DataFrame, kind: str, tag: str) -> DataFrame:
        if tag and kind != "replace":
            for write in list_committed_writes(self.spark, self.path):
                if write.tag == tag:
                    return self._scan([write.path])
        # A new tag means that earlier batches will not be replayed, so they are safe to compact.
        if kind != "replace":
            self._fold(kind)
        return self._store(df, kind, tag)

    def _fold(self, kind: str) -> None:
        """Compact the latest writes of ``kind`` if there are enough and none exceeds half their total size.

        This bounds write amplification: a row is only rewritten into a folder at least twice as large.
        """
        writes = [write for write in self._current_writes() if write.kind == kind]
        if len(writes) < _COMPACTION_THRESHOLD:
            return
        sizes = [files.get_total_bytes(self.spark, write.path) for write in writes]
        for start in range(len(writes) - _COMPACTION_THRESHOLD + 1):
            if 2 * max(sizes[start:]) <= sum(sizes[start:]):
                df = self._resolve(self._live_folders(writes[start:], None))
                self._store(
                    self._in_few_files(df),
                    kind,
                    _COMPACTION_TAG_PREFIX + writes[start].number,
                )
                return

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files, except for large keyed tables, which are sorted on write."""
        return df if self.key and not fits_broadcast(df) else df.hint("rebalance")

    def _store(self, df: DataFrame, kind: str, tag: str) -> DataFrame:
        folder = allocate_write_folder(self.spark, self.path, kind, tag)
        empty_df = self._scan([])
        observation = Observation()
        output_df = empty_df.unionByName(df, allowMissingColumns=True).select(
            empty_df.columns
        )
        partition_cols = {} if self.partition is None else {"part": self.partition}
        partition_cols |= hash_partition(output_df, self.key) if self.key else {}
        output_df = output_df.withColumns(partition_cols)
        options = {}
        if self.key:
            output_df = sort_by_key_hash(output_df, self.key, list(partition_cols))
            options = WRITE_OPTIONS
        writer = output_df.observe(observation, count("*").alias("n")).write.options(
            **options
        )
        writer.parquet(folder.path, partitionBy=list(partition_cols) or None)
        if kind != "replace" and observation.get["n"] == 0:
            folder.remove()
            return empty_df
        mark_committed(self.spark, folder.path)
        return self._scan([folder.path])

    def _current_writes(self) -> list[Write]:
        """List the committed writes not superseded by a full-table replace or a compaction."""
        current: list[Write] = []
        for write in list_committed_writes(self.spark, self.path):
            if write.kind == "replace" and not write.tag:
                current = []
            elif write.kind != "replace" and write.tag.startswith(
                _COMPACTION_TAG_PREFIX
            ):
                first_compacted = write.tag.removeprefix(_COMPACTION_TAG_PREFIX)
                current = [
                    prev
                    for prev in current
                    if prev.kind != write.kind or prev.number < first_compacted
                ]
            current.append(write)
        return current

    def _versions(self, kind_by_path: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
        """Read base rows and upserted rows separately, adding the source ``file`` to the upserts."""
        base_df = self._hashed(
            [path for path, kind in kind_by_path.items() if kind != "upsert"]
        )
        upserts_df = self._hashed(
            [path for path, kind in kind_by_path.items() if kind == "upsert"]
        )
        return base_df, upserts_df.withColumn("file", col("_metadata.file_path"))

    def _newest(self, versions: DataFrame) -> DataFrame:
        return keep_first_per_key(versions, self.key, [desc_nulls_last("file")]).drop(
            "file"
        )

    def _resolve(self, kind_by_path: Mapping[str, str]) -> DataFrame:
        """Return the latest version of each row in the given folders."""
        if "upsert" not in kind_by_path.values():
            return self._scan(list(kind_by_path))
        base_df, upserts_df = (df.drop(KEY_HASH) for df in self._versions(kind_by_path))
        join_condition = [
            base_df[name].eqNullSafe(upserts_df[name]) for name in self.key
        ]
        return self._newest(upserts_df).unionByName(
            base_df.join(upserts_df, join_condition, "left_anti")
        )

    def _live_folders(
        self, writes: Sequence[Write], partitions: Collection[str] | None
    ) -> dict[str, str]:
        """Map each folder of ``writes`` that no later write has replaced to its write kind."""
        kind_by_path = {write.path: write.kind for write in writes}
        if self.partition is None:
            return kind_by_path
        replacements = (
            write for write in self._current_writes() if write.kind == "replace"
        )
        replaced_by = {write.tag: write.path for write in replacements}
        live_folders = {}
        for folder in files.find(self.spark, self.path, f"{_WRITE_GLOB}/part=*"):
            write_path, _, partition = folder.rpartition("/part=")
            is_selected = partitions is None or partition in partitions
            if (
                is_selected
                and write_path in kind_by_path
                and write_path >= replaced_by.get(partition, write_path)
            ):
                live_folders[folder] = kind_by_path[write_path]
        return live_folders

    def _folders_with(
        self, keys: DataFrame, partitions: Collection[str] | None
    ) -> dict[str, str]:
        """Return the live folders, pruned where possible to hash partitions that may contain ``keys``."""
        kind_by_path = self._live_folders(self._current_writes(), partitions)
        paths_by_folder = prune_partitions(keys, kind_by_path)
        return {
            path: kind
            for folder, kind in kind_by_path.items()
            for path in paths_by_folder[folder]
        }

    def _typed(self, df: DataFrame) -> DataFrame:
        """Select the key columns and cast them to the table's types, since hashes are type-dependent."""
        schema = StructType.fromDDL(self.schema)
        return df.select(*(col(name).cast(schema[name].dataType) for name in self.key))

    def _hashed(self, paths: Sequence[str]) -> DataFrame:
        return self._scan(paths, f"{KEY_HASH} bigint")

    def _scan(self, paths: Sequence[str], *extra_fields: str) -> DataFrame:
        schema = ", ".join([self.schema, *extra_fields])
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema)
        return reader.parquet(*map(files.literal, paths), recursiveFileLookup=True)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``, using the DataFrame's own schema."""
    return Ledger(df.sparkSession, path, ", ".join(map(" ".join, df.dtypes))).replace(
        df
    )

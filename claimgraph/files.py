"""File and directory helpers that use the Hadoop FileSystem API to support any Spark path."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession

from claimgraph.jvm import open_gzip_stream, resolve_hadoop_path


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def parent(path: str) -> str:
    return path.rstrip("/").rpartition("/")[0]


def literal(path: str) -> str:
    """Escape the glob metacharacters in ``path``, for readers that accept glob patterns."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def has_entries(spark: SparkSession, folder: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every machine."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob; empty if it does not exist.

    Intended for small listings, such as a table directory. Use ``list_files`` for data files.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_gzip_head(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first ``count`` decompressed bytes of the gzip file at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as compressed, closing(
        open_gzip_stream(spark, compressed)
    ) as stream:
        return bytes(stream.readNBytes(count))


def read_tail_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - count, 0))
        return bytes(stream.readNBytes(count))


def create_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def touch_file(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def create_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file to ``path``, which must not exist, and return the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return path


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename ``path`` to ``target``, which must not exist."""
    fs, source_path = resolve_hadoop_path(spark, path)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {path} to {target}")


class NewDirectory:
    """A directory that did not exist before this run. The library deletes only such directories."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._resolved = resolve_hadoop_path(spark, path)
        if self._system.exists(self._resolved):
            raise FileExistsError(path)

    def remove(self) -> None:
        self._system.delete(self._resolved, True)

    def remove_at_exit(self) -> None:
        self._system.mkdirs(self._resolved)
        self._system.deleteOnExit(self._resolved)

"""Data skipping for point lookups in large Parquet tables.

Rows are sorted by key hash and written in small pages. Parquet keeps min/max statistics for every
file and page, so a filter on a set of hashes reads only one page per hash. Lookup cost therefore
scales with the batch size rather than the table size. Unlike raw keys, hashes are uniformly
distributed and reduce a composite key to a single column.

Large writes are also partitioned by a hexadecimal prefix of the hash, whose length grows with the
size of the write. Lookups then neither list nor open the files in pruned partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, substring, xxhash64

from claimgraph import files
from claimgraph.jvm import estimate_size_bytes, get_scanned_bytes
from claimgraph.operators.joins import fits_broadcast, semi_join
from claimgraph.scratch import materialize
from claimgraph.session import default_setting

KEY_HASH = "key_hash"
PAGE_ROWS = 500
MOST_KEYS = 20_000
FOLDER_BYTES = 128 * 2**20
WRITE_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    f"parquet.enable.dictionary#{KEY_HASH}": False,
}

_HASH_PREFIX_COLUMN = "hash_start"
_PREFIX_LENGTHS = range(1, 5)
_MAX_KEY_BYTES = 64 * 2**20
_MIN_PAGE_BYTES = 16 * PAGE_ROWS
_MIN_SIZE_RATIO = 64
# Parquet checks an IN list against its pages value by value only up to this pushdown threshold.
_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_LIST_LENGTH = 100


def _hash_prefix(key: Sequence[str], prefix_length: int) -> Column:
    return substring(lpad(F.hex(xxhash64(*key)), 16, "0"), 1, prefix_length)


def hash_partition(df: DataFrame, key: Sequence[str]) -> dict[str, Column]:
    """Return the hash-prefix column that splits ``df`` into partitions of at least ``FOLDER_BYTES``.

    The mapping is empty if ``df`` is too small to partition.
    """

    def get_prefix_length(size_bytes: int) -> int:
        return sum(
            size_bytes >= 16**length * FOLDER_BYTES for length in _PREFIX_LENGTHS
        )

    prefix_length = get_prefix_length(estimate_size_bytes(df))
    prefix_length = prefix_length and min(
        prefix_length, get_prefix_length(get_scanned_bytes(df))
    )
    return (
        {_HASH_PREFIX_COLUMN: _hash_prefix(key, prefix_length)} if prefix_length else {}
    )


def prune_partitions(keys: DataFrame, folders: Collection[str]) -> dict[str, list[str]]:
    """Map each of ``folders`` to the paths at or below it that may contain any of ``keys``.

    A write's prefix length is inferred from the name of its all-zeros partition. A folder is not
    pruned if that partition is missing or the keys span more than half of its partitions.
    """
    spark = keys.sparkSession
    paths_by_folder = {folder: [folder] for folder in folders}

    def find_partitions(folder: str, prefixes: Collection[str]) -> list[str]:
        return (
            files.find(spark, folder, f"{_HASH_PREFIX_COLUMN}={{{','.join(prefixes)}}}")
            if prefixes
            else []
        )

    zero_prefixes = ["0" * prefix_length for prefix_length in _PREFIX_LENGTHS]
    zero_partitions = {
        folder: path
        for folder in folders
        for path in find_partitions(folder, zero_prefixes)
    }
    if not zero_partitions or estimate_size_bytes(keys) > _MAX_KEY_BYTES:
        return paths_by_folder
    # Safe to collect: there are at most 65,536 distinct prefixes, regardless of the number of keys.
    longest_prefixes = (
        keys.select(_hash_prefix(keys.columns, _PREFIX_LENGTHS[-1]))
        .distinct()
        .collect()
    )
    for folder, path in zero_partitions.items():
        prefix_length = len(path.rpartition("=")[2])
        prefixes = {prefix[:prefix_length] for (prefix,) in longest_prefixes}
        if 2 * len(prefixes) <= 16**prefix_length:
            paths_by_folder[folder] = find_partitions(folder, prefixes)
    return paths_by_folder


def sort_by_key_hash(
    df: DataFrame, key: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add the ``KEY_HASH`` column and sort by ``within``, then by hash, in preparation for writing.

    Large writes are sorted globally so that their files have non-overlapping hash ranges. Small
    writes are only sorted within partitions to avoid a shuffle.
    """
    hashed_df = df.withColumn(KEY_HASH, xxhash64(*key))
    if fits_broadcast(df):
        return hashed_df.sortWithinPartitions(*within, KEY_HASH)
    # The row hash acts as a salt, letting a skewed key span multiple files.
    return hashed_df.orderBy(*within, KEY_HASH, xxhash64(*df.columns))


def _hash_filter_sql(hashes: Sequence[int]) -> str:
    """Build a SQL predicate on ``hashes`` for Parquet pushdown. Rows with a null hash always pass."""
    predicates = (
        f"{KEY_HASH} >= {batch[0]} AND {KEY_HASH} <= {batch[-1]} "
        f"AND {KEY_HASH} IN ({', '.join(map(str, batch))})"
        for batch in batched(sorted(hashes), _LIST_LENGTH)
    )
    return " OR ".join([f"{KEY_HASH} IS NULL", *predicates])


def seek(table: DataFrame, keys: DataFrame) -> DataFrame | None:
    """Look up ``keys`` in a hash-sorted ``table`` and materialize the matching rows.

    ``keys`` must contain only the key columns, with the table's types. Returns None if a full scan
    is no more expensive. A lookup is worthwhile only with fewer keys than pages, and the filter is
    limited to ``MOST_KEYS`` hashes.
    """
    table_bytes = estimate_size_bytes(table)
    max_keys = min(table_bytes // _MIN_PAGE_BYTES, MOST_KEYS)
    if not max_keys or table_bytes < _MIN_SIZE_RATIO * estimate_size_bytes(keys):
        return None
    hashes = [
        row[0]
        for row in keys.select(xxhash64(*keys.columns)).distinct().head(max_keys + 1)
    ]
    if len(hashes) > max_keys:
        return None
    with default_setting(table.sparkSession, _LIST_SETTING, str(_LIST_LENGTH)):
        return materialize(
            semi_join(table.filter(_hash_filter_sql(hashes)), keys, keys.columns)
        )

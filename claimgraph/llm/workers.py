"""Helpers for running Python UDFs on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from claimgraph.session import default_setting, add_package_to_worker_path

_ROWS_PER_CHUNK = 128
_BATCH_BYTES = 2 * 2**20


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes for jobs that run inside this context.

    Both the JVM and the Python worker hold off-heap copies of each batch and its result, and
    retain that memory afterwards.
    """
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def apply_arrow_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` to batches of ``columns`` as Arrow arrays. It must yield one value per row.

    Results are converted to Arrow in chunks, so only a few exist as Python objects at a time.
    """
    add_package_to_worker_path(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = (
            pa.array(chunk, arrow_type)
            for chunk in batched(func(*arrays), _ROWS_PER_CHUNK)
        )
        return pa.concat_arrays([pa.array([], arrow_type), *chunks])

    return arrow_udf(apply, spark_type)(*columns)


def apply_python_udf(
    func: Callable, return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` row by row to ``columns``, which are sent to the workers as Arrow batches."""

    def map_rows(*arrays: pa.Array) -> Iterator:
        for start in range(0, len(arrays[0]), _ROWS_PER_CHUNK):
            values = [
                array.slice(start, _ROWS_PER_CHUNK).to_pylist() for array in arrays
            ]
            yield from map(func, *values)

    return apply_arrow_udf(map_rows, return_type, *columns)


class WordCache(dict):
    """Bounded cache that memoizes a function for short words and is cleared when full."""

    def __init__(
        self, compute: Callable, capacity: int = 600_000, max_word_length: int = 48
    ):
        self._compute = compute
        self._capacity = capacity
        self._longest = max_word_length

    def __missing__(self, word: str | bytes):
        value = self._compute(word)
        if len(word) <= self._longest:
            if len(self) >= self._capacity:
                self.clear()
            self[word] = value
        return value

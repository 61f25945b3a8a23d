"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing to Parquet survives executor loss and truncates the plan's lineage. Unlike an RDD
checkpoint, it also gives the planner accurate size statistics for broadcast join decisions.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimgraph.files import NewDirectory
from claimgraph.session import default_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    # A reader buffers thousands of rows at a time, but never more than one row group. Small row
    # groups limit memory usage for tables with very wide rows.
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 10,
}

_run_folders: dict[tuple[str, str | None], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, NewDirectory] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[NewDirectory]] = ContextVar(
    "scratch tables of the enclosing block"
)


def _get_run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    run_key = (sc.applicationId, checkpoint_dir)
    if run_key not in _run_folders:
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = NewDirectory(
            spark, f"{checkpoint_dir or tempfile.gettempdir()}/claimgraph-{uuid4().hex}"
        )
        folder.remove_at_exit()
        _run_folders[run_key] = folder.path
    return _run_folders[run_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder, which is deleted on application exit."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> NewDirectory:
    """Return a scratch folder scoped to the enclosing ``temporary_tables`` block, if any."""
    folder = NewDirectory(spark, scratch_path(spark, prefix))
    _scoped_folders.get([]).append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    folder = temporary_folder(spark, "table")
    # The upstream shuffle files are no longer needed once the table is written. Without cleanup,
    # they would stay on the executors' disks until a later garbage collection.
    with default_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.options(**_WRITE_OPTIONS).parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize_measured(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the aggregate ``measures`` observed in the same pass."""
    observation = Observation()
    metric_cols = (measure.alias(name) for name, measure in measures.items())
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _table_folders:
            _table_folders.pop(df).remove()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block."""
    token = _scoped_folders.set([])
    try:
        yield
    finally:
        for folder in _scoped_folders.get():
            folder.remove()
        _scoped_folders.reset(token)

"""An LSM-style store of previously seen line hashes, organized as leveled sorted runs.

A run is a Parquet table bucketed and sorted by ``hash``. A batch with the same bucketing is
merge-joined against it, so lookups never shuffle or sort a run. Each batch adds a run to level 0.
Each deeper level holds a single run, into which the levels above are compacted when they are full.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from claimgraph import files
from claimgraph.operators.joins import union_all
from claimgraph.session import default_setting
from claimgraph.sources.ledger import mark_committed
from claimgraph.sources.tables import empty_table

_SCHEMA = "hash binary, doc_id bigint, batch int"
_AUTO_BUCKETED_SCAN_CONF = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
_BUCKET_OUTPUT_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


class HashRun(NamedTuple):
    """Metadata for a sorted run of the hashes added by batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return "-".join(["run", *map(str, self)])

    @property
    def n_batches(self) -> int:
        return self.last - self.first + 1


class LineHashStore:
    """A single-writer store of sorted runs in ``folder``. Batches are numbered from 0.

    Level ``i`` is full at ``growth ** (i + 1)`` batches. The number of ``buckets`` is fixed by the
    first batch and defaults to the session's shuffle partitions, or else its default parallelism.
    A run is visible only once committed, so an interrupted job can resume from its current batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        growth: int = 4,
    ):
        if growth < 2:
            raise ValueError(
                "each level must hold at least twice as much as the one above"
            )
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._growth = growth
        partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
        self._buckets = buckets or int(
            partitions or spark.sparkContext.defaultParallelism
        )
        self._written_here: dict[HashRun, files.NewDirectory] = {}
        if existing_runs := self.runs():
            self._buckets = existing_runs[0].buckets

    def runs(self) -> list[HashRun]:
        """List the committed runs that have not been superseded by compaction, oldest first."""
        markers = files.find(self._spark, self._folder, "run-*/_SUCCESS")
        names = (
            files.base_name(files.parent(marker)).partition(".")[0]
            for marker in markers
        )
        committed_runs = (HashRun(*map(int, name.split("-")[1:])) for name in names)
        active_runs: list[HashRun] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def read(self) -> DataFrame:
        """Return each distinct ``hash`` with the ``batch`` and ``doc_id`` it first appeared in."""
        return union_all(
            [empty_table(self._spark, _SCHEMA), *map(self._scan, self.runs())]
        )

    def admit(self, batch_id: int, lines: DataFrame) -> None:
        """Insert the previously unseen hashes in ``lines``, each with its smallest ``doc_id``.

        Replaying an already committed batch is a no-op.
        """
        runs = self.runs()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {batch_id} cannot come before batch {next_batch_id}"
            )
        if batch_id < next_batch_id:
            return
        self._compact(runs)
        first_occurrences = lines.groupBy("hash").agg(
            F.min("doc_id").cast("bigint").alias("doc_id")
        )
        # observe() blocks join pushdown; below it, joins would process every copy of a common line.
        new_hashes = first_occurrences.repartition(self._buckets, "hash").observe(
            "distinct lines", count("*")
        )
        for run in self.runs():
            new_hashes = new_hashes.join(
                self._scan(run).hint("merge"), "hash", "left_anti"
            )
        self._write(
            HashRun(batch_id, batch_id, 0, self._buckets),
            new_hashes.withColumn("batch", lit(batch_id)),
        )

    def _compact(self, runs: list[HashRun]) -> None:
        """Merge full levels, starting at level 0, into the first level with enough capacity.

        Input runs are deleted afterwards only if this instance wrote them.
        """

        def get_runs_through(level: int) -> list[HashRun]:
            return [run for run in runs if run.level <= level]

        level = 0
        while sum(run.n_batches for run in get_runs_through(level)) >= self._growth ** (
            level + 1
        ):
            level += 1
        if level:
            input_runs = get_runs_through(level)
            merged = union_all(map(self._scan, input_runs)).repartition(
                self._buckets, "hash"
            )
            self._write(
                HashRun(input_runs[0].first, input_runs[-1].last, level, self._buckets),
                merged,
            )
            for run in self._written_here.keys() & input_runs:
                self._written_here.pop(run).remove()

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary external table name. Spark reads bucket specs only from the catalog."""
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, run: HashRun, df: DataFrame) -> None:
        attempt_dir = files.NewDirectory(
            self._spark, f"{self._folder}/{run.name}.{uuid4().hex}"
        )
        with (
            default_setting(self._spark, _BUCKET_OUTPUT_ORDERING_CONF, "true"),
            default_setting(self._spark, _AUTO_BUCKETED_SCAN_CONF, "false"),
            self._table_name() as name,
        ):
            writer = df.write.bucketBy(run.buckets, "hash").sortBy("hash")
            writer.saveAsTable(name, "parquet", path=attempt_dir.path)
        mark_committed(self._spark, attempt_dir.path)
        self._written_here[run] = attempt_dir

    def _scan(self, run: HashRun) -> DataFrame:
        marker = files.find(self._spark, self._folder, f"{run.name}.*/_SUCCESS")[0]
        location = files.parent(marker).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_SCHEMA}) USING parquet CLUSTERED BY (hash) "
                f"SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            # A union preserves bucketing only for row-based input, not columnar scan batches.
            return self._spark.table(name).filter("hash IS NOT NULL")

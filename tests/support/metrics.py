"""Collect task metrics from the Spark session's status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Collect metrics for the Spark jobs run inside the block.

    On exit, the yielded object holds ``rows_read``, ``rows_shuffled``, ``rows_written``,
    ``bytes_shuffled`` and ``most_tasks`` (the maximum task count of any stage).
    """
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = list(map(context.statusStore().lastStageAttempt, stage_ids))
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.rows_written = sum(stage.outputRecords() for stage in stages)
    metrics.bytes_shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.most_tasks = max((stage.numTasks() for stage in stages), default=0)

"""Measure shuffle volume and memory use of Spark jobs using the session's task metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Maximum shuffle rows written and peak execution memory (sorts, aggregations, joins) of any single stage.

    ``task_rows`` is the maximum number of input plus shuffle rows read by a single task. ``task_shuffled_rows`` is the
    maximum for shuffle reads only.
    """

    shuffled_rows: int = 0
    memory: int = 0
    task_rows: int = 0
    task_shuffled_rows: int = 0


@contextmanager
def measuring_traffic(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Collect metrics for the Spark jobs run in the ``with`` block. The yielded object is populated on exit."""
    jvm_context = spark._jsc.sc()
    metrics = ShuffleMetrics()
    status_store = jvm_context.statusStore()

    def get_latest_job_id() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = status_store.jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    previous_job_id = get_latest_job_id()
    yield metrics
    for job_id in range(previous_job_id + 1, get_latest_job_id() + 1):
        for stage_id in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds:
            if spark.sparkContext.statusTracker().getStageInfo(stage_id):
                stage = status_store.lastStageAttempt(stage_id)
                metrics.shuffled_rows = max(
                    metrics.shuffled_rows, stage.shuffleWriteRecords()
                )
                metrics.memory = max(metrics.memory, stage.peakExecutionMemory())
                tasks = status_store.taskList(
                    stage_id, stage.attemptId(), stage.numTasks()
                ).iterator()
                while tasks.hasNext():
                    if (task_metrics := tasks.next().taskMetrics()).isDefined():
                        reads = (
                            task_metrics.get().inputMetrics(),
                            task_metrics.get().shuffleReadMetrics(),
                        )
                        metrics.task_rows = max(
                            metrics.task_rows, sum(read.recordsRead() for read in reads)
                        )
                        metrics.task_shuffled_rows = max(
                            metrics.task_shuffled_rows, reads[1].recordsRead()
                        )

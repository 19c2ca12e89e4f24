"""Helpers for collecting Spark execution metrics for a block of code."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

from pyspark import TaskContext


@contextmanager
def counted(spark):
    """Yield a metrics object whose ``jobs`` and completed ``tasks`` counts are set after the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group_id)
    ]
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    metrics.jobs, metrics.tasks = len(jobs), sum(
        stage.numCompletedTasks for stage in stages
    )


def count_shuffled_rows(spark, job):
    """Run ``job``, which may use threads and streams, and return the number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_collect_stages(spark, job)
    )


def measure_execution_memory(spark, job):
    """Run ``job`` and return its peak execution memory (sorts, joins, aggregations) in bytes, summed across stages."""
    return sum(
        stage.peakExecutionMemory() for stage in _run_and_collect_stages(spark, job)
    )


def _run_and_collect_stages(spark, job):
    sc = spark.sparkContext

    def probe_next_stage_id():
        return (
            sc.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .collect()[0]
        )

    start_stage_id = probe_next_stage_id()
    job()
    stage_ids = range(start_stage_id, probe_next_stage_id())
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def reads_only_files(df):
    """Return whether the plan scans only files, rather than uncompressed rows from a checkpointed RDD."""
    return (
        bool(df.inputFiles())
        and "ExistingRDD" not in df._jdf.queryExecution().executedPlan().toString()
    )

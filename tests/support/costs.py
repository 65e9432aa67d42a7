"""Measure input and shuffle volume using the Spark session's task metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows and bytes read and shuffled by jobs and streams in the ``with`` block.

    The counter is populated when the block exits. Input bytes include reads from cache.
    """
    sc, metrics = spark.sparkContext, Counter()
    scheduler = sc._jsc.sc().dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    yield metrics
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, range(first_job_id, scheduler.numTotalJobs()))
    # Jobs with no tasks are not recorded, and skipped stages are evicted from the store early.
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = store.lastStageAttempt(stage_id)
            metrics["read_rows"] += stage.inputRecords()
            metrics["read_bytes"] += stage.inputBytes()
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["shuffled_bytes"] += stage.shuffleWriteBytes()

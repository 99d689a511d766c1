"""Fault injection that simulates worker loss while a Spark job is running."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_machines(spark: SparkSession, every: float = 0.02) -> Iterator[None]:
    """Simulate the loss of the session's host and all its shuffle output while jobs are running.

    Polls for active jobs at intervals of ``every`` seconds. Each job gets at most one injected
    failure, so none exhausts its retries. Raises ``AssertionError`` on exit if no stage was retried.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stop_event = Event()
    tracker = sc.statusTracker()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        affected_job_ids: set[int] = set()
        while not stop_event.wait(every):
            active_job_ids = set(tracker.getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(affected_job_ids):
                scheduler.workerRemoved("worker", host, "lost for a test")
                affected_job_ids |= active_job_ids

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
            sc.setLocalProperty("spark.jobGroup.id", None)
        future.result()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(
        stage.currentAttemptId for stage in stages
    ), "no loss hit a running stage"

"""Helpers for counting the Spark jobs and tasks triggered by a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Counts of Spark jobs and their completed tasks."""

    jobs: int = 0
    tasks: int = 0


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield job and task counts for the enclosed block, populated when it exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = JobMetrics()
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
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    metrics.jobs, metrics.tasks = len(jobs), sum(
        stage.numCompletedTasks for stage in stages if stage
    )

"""Helpers for counting the Spark jobs and tasks that a callable triggers."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _run_and_get_job_ids(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return context.statusTracker().getJobIdsForGroup(job_group_id)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    return len(_run_and_get_job_ids(spark, action))


def count_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in _run_and_get_job_ids(spark, action)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )

"""Collect input, shuffle and task count metrics for Spark actions."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def workload(spark):
    """Yield metrics for the block's Spark jobs, populated on exit: total `rows_read`, `shuffled_rows` and `shuffled_bytes`, and `most_tasks` (max completed tasks per stage)."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.most_tasks = max(stage.numCompleteTasks() for stage in stages)

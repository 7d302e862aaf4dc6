"""Helpers for creating Spark sessions with isolated config and collecting scan and shuffle metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def count_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows read from files by the Spark jobs that `action` triggers."""
    return sum(stage.inputRecords() for stage in _collect_stage_attempts(spark, action))


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the total shuffle bytes written by the Spark jobs that `action` triggers."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_attempts(spark, action)
    )


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the maximum number of shuffle rows read by any task in the Spark jobs that `action` triggers."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    row_counts = [0]
    for stage in _collect_stage_attempts(spark, action):
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        row_counts += [
            option.get().shuffleReadMetrics().recordsRead()
            for option in metrics
            if option.isDefined()
        ]
    return max(row_counts)


def _collect_stage_attempts(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = []
    for stage_id in stage_ids:
        try:
            attempts.append(status_store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # Long-running sessions evict skipped stages first, even recent ones. They ran no tasks, so ignore them.
            if "No stage with id" not in str(error):
                raise
    return attempts

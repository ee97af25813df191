"""Helpers for reading Spark's execution metrics."""

from __future__ import annotations

from pyspark.sql import SparkSession


def count_rows_read(action) -> int:
    """Run ``action()`` and return the number of rows its tasks read from files and caches."""
    sc = SparkSession.active().sparkContext
    scala_sc = sc._jsc.sc()
    first_job_id = scala_sc.dagScheduler().numTotalJobs()
    action()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, scala_sc.dagScheduler().numTotalJobs())
    stage_ids = {
        stage
        for job in job_ids
        for stage in sc.statusTracker().getJobInfo(job).stageIds
    }
    return sum(
        scala_sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in stage_ids
    )

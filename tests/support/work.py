"""Measure the shuffle records and bytes written by a Spark action."""

from __future__ import annotations

import uuid
from typing import NamedTuple


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def measure_shuffle(spark, action) -> ShuffleMetrics:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        store.lastStageAttempt(sid) for sid in stage_ids if tracker.getStageInfo(sid)
    ]
    return ShuffleMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )

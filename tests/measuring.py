"""Helpers for counting the rows a Spark job scans and detecting leaked scratch tables."""

import uuid
from pathlib import Path
from urllib.parse import urlparse

from answerpace.workspace import get_checkpoint_dir

# Scale down Spark's thresholds so that small test data is planned as if it were large.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def count_scanned_rows(spark, job):
    """Run ``job`` and return the number of rows read by its file scans."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def find_leaked_scratch_tables(spark, job):
    """Run ``job`` and return the names of the scratch tables it creates but does not clean up."""
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.glob("answerpace-*/*"))
    job()
    return [
        path.name
        for path in set(checkpoint_dir.glob("answerpace-*/*")) - existing_paths
    ]

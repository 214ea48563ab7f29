"""Incremental silver, identity merge and JSON-lines ingestion."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from somnolake import jobs
from somnolake.operators.identity import identity_map
from somnolake.sources.tables import Lake
from .helpers import bronze

SALT = "test-salt"


def _arrivals(spark):
    """Made-up deliveries over three landing days, with a late good replay and a late bad one."""
    return [
        bronze(spark, {"record_id": "a1", "device_id": "A", "_ingested_at_utc": datetime(2026, 5, 2)},
               {"record_id": "b1", "device_id": "B", "_ingested_at_utc": datetime(2026, 5, 2)}),
        bronze(spark, {"record_id": "a2", "device_id": "A", "ahi": 9.0, "_ingested_at_utc": datetime(2026, 5, 3)}),
        bronze(spark, {"record_id": "b2", "device_id": "B", "avg_spo2_pct": 45.0, "_ingested_at_utc": datetime(2026, 5, 9)},
               {"record_id": "c1", "device_id": "C", "session_start_utc": "2026-05-08T22:00:00Z",
                "session_end_utc": "2026-05-09T04:00:00Z", "_ingested_at_utc": datetime(2026, 5, 9)}),
    ]


def test_identity_merge_is_insert_only(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"), prefix="id_")
    first = spark.createDataFrame([("p1",), ("p2",)], "patient_id string")
    second = spark.createDataFrame([("p2",), ("p3",), (None,)], "patient_id string")
    lake.insert_only_merge(identity_map(first, SALT, created_at="2026-01-01 00:00:00"), "phi_restricted", "m", "patient_key")
    lake.insert_only_merge(identity_map(second, SALT, created_at="2026-02-01 00:00:00"), "phi_restricted", "m", "patient_key")
    lake.insert_only_merge(identity_map(second, SALT, created_at="2026-03-01 00:00:00"), "phi_restricted", "m", "patient_key")
    rows = {r.patient_id: r._created_at_utc for r in lake.read(spark, "phi_restricted", "m").collect()}
    assert rows == {"p1": datetime(2026, 1, 1), "p2": datetime(2026, 1, 1), "p3": datetime(2026, 2, 1)}


def _write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def _ids(df, fields):
    return sorted((r.record_id or "") for r in df.select(*fields).collect())


def test_many_small_files_are_listed_by_few_tasks(spark, tmp_path):
    jobs.configure(spark)
    for i in range(100):
        (tmp_path / f"{i}.txt").write_text("a line\n")
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("many-files", "read many small files")
    try:
        assert spark.read.text([str(p) for p in tmp_path.iterdir()]).count() == 100
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in tracker.getJobIdsForGroup("many-files") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from somnolake.plans import incremental
from somnolake.schema import INGESTED_AT
from somnolake.sources.tables import run_lake
from tests.helpers import bronze, event

MONDAY = date(2026, 5, 4)


def night(n, **changes):
    start = date(2026, 5, 1) + timedelta(days=n)
    times = {"session_start_utc": f"{start}T22:00:00Z", "session_end_utc": f"{start + timedelta(days=1)}T04:00:00Z"}
    return {"record_id": f"r{n}", "events": [event(f"e{n}")], **times, **changes}


def folders(spark, lake, table):
    root = lake.release(spark, *table).removeprefix("file:")
    return {d: sorted(os.listdir(f"{root}/{d}")) for d in os.listdir(root) if "=" in d}


def test_rows_of_another_schema_are_refused(spark):
    rows = bronze(spark, night(0)).withColumn("duration_minutes", F.col("duration_minutes").cast("string"))
    with pytest.raises(ValueError, match="duration_minutes"):
        incremental.apply_run(rows, MONDAY, run_lake(spark, "incremental_schema"), "s")


def test_a_weekly_run_reads_only_its_week(spark, monkeypatch):
    rows = bronze(spark, *[night(n) for n in range(3)])
    later = F.lit("2026-06-01T00:00:00Z").cast("timestamp")
    landed, plans = rows.unionByName(bronze(spark, night(9)).withColumn(INGESTED_AT, later)), []
    keep = lambda week, monday, *_: plans.append((week.count(), week._jdf.queryExecution().executedPlan().toString()))
    monkeypatch.setattr(incremental, "apply_run", keep)
    incremental.weekly_runs(landed, run_lake(spark, "incremental_weeks"), "s")
    assert [n for n, _ in plans] == [3, 1]
    assert all("PartitionFilters: [isnotnull(landed_week" in plan for _, plan in plans)

"""Physical plans: pruned scans, one shuffle for silver, top-1 before the shuffle, no Python."""

import os

import pytest

from somnolake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_silver_has_one_exchange_and_skips_events(spark, sf):
    df = jobs.silver(spark, sf)
    text = _formatted(df)
    assert text.count("Exchange (") == 1
    assert "WindowGroupLimit" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("events" not in line for line in read)


@pytest.mark.parametrize(
    "name",
    [
        "gold_ahi_trend",
        "replay_dedup",
        "event_clusters",
        "device_assignment_history",
        "multi_patient_devices",
        "adherence_rolling_30day",
        "research_consent_sessions",
        "source_file_lineage_summary",
        "duplicate_event_ids",
        "leak_anomaly_detection",
    ],
)
def test_no_python_evaluation_in_job_plans(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filters_reach_the_scan(spark, sf):
    from pyspark.sql import functions as F

    df = jobs.exports(spark, sf).where(F.col("device_id") == "DEV-00000000").select("record_id")
    text = _formatted(df)
    assert "PushedFilters: [IsNotNull(device_id), EqualTo(device_id,DEV-00000000)]" in text
    assert "ReadSchema: struct<record_id:string,device_id:string>" in text

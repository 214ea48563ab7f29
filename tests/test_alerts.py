from pyspark.sql import functions as F

from somnolake.sources.tables import run_lake
from somnolake.streaming.alerts import ALERTS, raise_alerts
from tests.helpers import BRONZE_SCHEMA, bronze, event


def drop(eid, spo2, ts="2026-05-01T23:00:00Z", kind=" Desaturation "):
    return event(eid, kind, ts, spo2=spo2)


def test_each_deep_drop_is_raised_once_across_restarts(spark, tmp_path):
    lake, source = run_lake(spark, "alerts_test"), f"{tmp_path}/bronze"

    def arrive(day, *rows):
        landed = F.lit(f"2026-05-{day:02d}T00:00:00Z").cast("timestamp")
        bronze(spark, *rows).withColumn("_ingested_at_utc", landed).coalesce(1).write.mode("append").parquet(source)

    def run():
        raise_alerts(spark.readStream.schema(BRONZE_SCHEMA).parquet(source), lake, "s")
        found = lake.read(spark, *ALERTS)
        return sorted((r.event_id, r.landed_at_utc.day, r.spo2_min_pct, r.event_timestamp_utc is None) for r in found.collect())

    shallow = [drop("no1", 80.0), drop("no2", None), drop("no3", float("nan")), drop("no4", 70.0, kind="hypopnea")]
    arrive(3, {"events": [drop("a", 75.0), drop("a", 72.0), drop("b", 60.0, ts="unknown"), *shallow]}, {"events": None})
    first = [("a", 3, 72.0, False), ("b", 3, 60.0, True)]
    assert run() == first
    assert run() == first
    arrive(9, {"events": [drop("a", 55.0), drop("b", 50.0, ts=None), drop("c", 79.0)]}, {"ahi": -1.0, "events": [drop("rejected", 50.0)]})
    assert run() == [*first, ("c", 9, 79.0, False)]
    other = {"device_id": "DEV-2", "events": [drop("a", 70.0)]}
    arrive(10, other, other)
    assert run() == sorted([*first, ("a", 10, 70.0, False), ("c", 9, 79.0, False)])

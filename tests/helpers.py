"""Small hand-built bronze frames for unit tests.  All values are made up for the tests."""

from datetime import datetime

from pyspark.sql import types as T

from somnolake.schema import DEVICE_SESSION_SCHEMA

BRONZE_SCHEMA = T.StructType(
    list(DEVICE_SESSION_SCHEMA.fields)
    + [T.StructField("_ingested_at_utc", T.TimestampType()), T.StructField("_source_file", T.StringType())]
)

BASE = {
    "record_id": "r1",
    "schema_version": "1.2",
    "patient_id": "SYN-MRN-100001",
    "device_id": "DEV-1",
    "device_model": "Model A",
    "mask_type": "full_face",
    "patient_timezone": "America/New_York",
    "session_start_utc": "2026-05-01T22:00:00+00:00",
    "session_end_utc": "2026-05-02T04:00:00+00:00",
    "duration_minutes": 360,
    "ahi": 5.0,
    "severity_label_device": "mild",
    "avg_spo2_pct": 94.0,
    "min_spo2_pct": 88.0,
    "leak_rate_avg_lpm": 10.0,
    "leak_large_event_count": 0,
    "mask_off_minutes": 1.0,
    "pressure_avg_cmh2o": 9.0,
    "pressure_95th_cmh2o": 12.0,
    "humidifier_setting": 2,
    "events": [],
    "ingestion_batch_id": "b1",
    "source_export_ts_utc": "2026-05-02T06:00:00+00:00",
    "_ingested_at_utc": datetime(2026, 5, 2, 6, 0),
    "_source_file": "landing/f1.jsonl",
}


def event(eid, etype="hypopnea", ts="2026-05-01T23:00:00+00:00", dur=12.0, spo2=None):
    return {"event_id": eid, "event_type": etype, "event_timestamp_utc": ts, "duration_seconds": dur, "spo2_min_pct": spo2}


def bronze(spark, *changes):
    rows = []
    for ch in changes:
        r = dict(BASE)
        r.update(ch)
        rows.append(tuple(r[f.name] for f in BRONZE_SCHEMA.fields))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)

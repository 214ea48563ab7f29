"""Fixed schema of a device session export and the column layouts of each layer."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_STRUCT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp_utc", T.StringType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("spo2_min_pct", T.DoubleType()),
    ]
)

# The 23 fields a device writes per session, in export order.  The JSON reader
# relaxes every field to nullable; the quality rules are the only enforcement.
DEVICE_SESSION_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("schema_version", T.StringType()),
        T.StructField("patient_id", T.StringType(), metadata={"classification": "phi"}),
        T.StructField("device_id", T.StringType(), metadata={"classification": "quasi_identifier"}),
        T.StructField("device_model", T.StringType()),
        T.StructField("mask_type", T.StringType()),
        T.StructField("patient_timezone", T.StringType(), metadata={"classification": "quasi_identifier"}),
        T.StructField("session_start_utc", T.StringType()),
        T.StructField("session_end_utc", T.StringType()),
        T.StructField("duration_minutes", T.IntegerType()),
        T.StructField("ahi", T.DoubleType()),
        T.StructField("severity_label_device", T.StringType()),
        T.StructField("avg_spo2_pct", T.DoubleType()),
        T.StructField("min_spo2_pct", T.DoubleType()),
        T.StructField("leak_rate_avg_lpm", T.DoubleType()),
        T.StructField("leak_large_event_count", T.IntegerType()),
        T.StructField("mask_off_minutes", T.DoubleType()),
        T.StructField("pressure_avg_cmh2o", T.DoubleType()),
        T.StructField("pressure_95th_cmh2o", T.DoubleType()),
        T.StructField("humidifier_setting", T.IntegerType()),
        T.StructField("events", T.ArrayType(EVENT_STRUCT)),
        T.StructField("ingestion_batch_id", T.StringType()),
        T.StructField("source_export_ts_utc", T.StringType()),
    ]
)

DEVICE_FIELDS: list[str] = [f.name for f in DEVICE_SESSION_SCHEMA.fields]

INGESTED_AT = "_ingested_at_utc"
SOURCE_FILE = "_source_file"
LINEAGE_FIELDS = [INGESTED_AT, SOURCE_FILE]
BRONZE_COLUMNS: list[str] = DEVICE_FIELDS + LINEAGE_FIELDS

# The three session-level timestamps that arrive as ISO-8601 text.
SESSION_TIME_FIELDS = ["session_start_utc", "session_end_utc", "source_export_ts_utc"]

# Fields the export format declares as required (documentation of the export
# format; only the quality rules enforce any of it).
REQUIRED_FIELDS = [
    "record_id",
    "schema_version",
    "patient_id",
    "device_id",
    "session_start_utc",
    "session_end_utc",
    "ingestion_batch_id",
]
REQUIRED_EVENT_FIELDS = ["event_id", "event_type", "event_timestamp_utc"]
EXPECTED_SCHEMA_VERSION = "1.2"

# Silver sessions: bronze without patient_id and events, pseudonym last.
SILVER_SESSION_COLUMNS: list[str] = [
    c for c in BRONZE_COLUMNS if c not in ("patient_id", "events")
] + ["patient_key"]

SILVER_EVENT_COLUMNS = [
    "record_id",
    "patient_key",
    "device_id",
    "session_start_utc",
    "event_id",
    "event_type",
    "event_timestamp_utc",
    "duration_seconds",
    "spo2_min_pct",
]

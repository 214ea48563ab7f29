"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``device_exports``, ``consent_registry``,
``erasure_requests``).  They are written independently of the Spark plans,
straight from the definitions in the job docstrings, and serve as test
oracles: the tests run them in DuckDB and compare the rows with the job's.
Timestamps come out as naive UTC; ``SET TimeZone = 'UTC'`` is assumed.
Salt for pseudonyms: 'test-salt'.
"""

from __future__ import annotations

_ISO = r"'\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?'"


def _ts(c: str) -> str:
    """ISO-8601 text to a naive UTC timestamp; anything else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, {_ISO}) THEN timezone('UTC', try_cast("
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN {c} || 'T00:00:00Z' "
        f"WHEN regexp_matches({c}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {c} ELSE {c} || 'Z' END AS TIMESTAMPTZ)) END)"
    )


_SPACE_EDGES = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"


def _trim(x: str) -> str:
    """Strip leading and trailing whitespace, Unicode space separators included."""
    return f"regexp_replace({x}, {_SPACE_EDGES}, '', 'g')"


def _round2(x: str) -> str:
    """Round half away from zero on the decimal value, NaN kept."""
    return f"(CASE WHEN isnan({x}) THEN {x} ELSE CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DOUBLE) END)"


_BRONZE = """bronze AS (
  SELECT * EXCLUDE (landed_at_utc, source_file),
         timezone('UTC', landed_at_utc) AS _ingested_at_utc,
         source_file AS _source_file
  FROM device_exports)"""

_VERDICTS = f"""verdicts AS (
  SELECT *,
    _dq_non_null_patient_id AND _dq_non_null_device_id AND _dq_session_end_after_start
      AND _dq_ahi_non_negative AND _dq_duration_plausible AS _dq_passed
  FROM (SELECT *,
    patient_id IS NOT NULL AS _dq_non_null_patient_id,
    device_id IS NOT NULL AS _dq_non_null_device_id,
    {_ts('session_end_utc')} > {_ts('session_start_utc')} AS _dq_session_end_after_start,
    (ahi IS NULL OR ahi >= 0) AS _dq_ahi_non_negative,
    (avg_spo2_pct IS NULL OR avg_spo2_pct BETWEEN 50 AND 100) AS _dq_spo2_in_range,
    (duration_minutes IS NULL OR duration_minutes BETWEEN 1 AND 1440) AS _dq_duration_plausible
  FROM bronze))"""

_CLEAN = """clean AS (
  SELECT * EXCLUDE (_dq_non_null_patient_id, _dq_non_null_device_id, _dq_session_end_after_start,
                    _dq_ahi_non_negative, _dq_spo2_in_range, _dq_duration_plausible, _dq_passed)
  FROM verdicts WHERE _dq_passed IS TRUE)"""

_SILVER = f"""parsed AS (
  SELECT * REPLACE ({_ts('session_start_utc')} AS session_start_utc,
                    {_ts('session_end_utc')} AS session_end_utc,
                    {_ts('source_export_ts_utc')} AS source_export_ts_utc)
  FROM clean),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, session_start_utc
     ORDER BY _ingested_at_utc DESC NULLS LAST, source_export_ts_utc DESC NULLS LAST, record_id DESC NULLS LAST) AS _rn
  FROM parsed),
silver AS (
  SELECT * EXCLUDE (_rn, patient_id, events), sha256(patient_id || 'test-salt') AS patient_key
  FROM ranked
  WHERE _rn = 1 AND session_end_utc > session_start_utc AND duration_minutes > 0 AND ahi >= 0
    AND (avg_spo2_pct IS NULL OR avg_spo2_pct BETWEEN 50 AND 100))"""

_LAYERS = f"WITH {_BRONZE},\n{_VERDICTS},\n{_CLEAN},\n{_SILVER}\n"

PARSE_SESSION_TIMESTAMPS_SQL = f"""
SELECT record_id, source_file,
  {_ts('session_start_utc')} AS session_start_utc,
  {_ts('session_end_utc')} AS session_end_utc,
  {_ts('source_export_ts_utc')} AS source_export_ts_utc
FROM device_exports"""

QUARANTINE_RATE_GATE_SQL = f"""
WITH {_BRONZE},
{_VERDICTS}
SELECT count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE _dq_passed IS TRUE)::BIGINT AS clean_rows,
  count(*) FILTER (WHERE _dq_passed IS NOT TRUE)::BIGINT AS rejected_rows,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE _dq_passed IS NOT TRUE))::DOUBLE / count(*) END AS rate,
  0.10::DOUBLE AS threshold,
  (CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE _dq_passed IS NOT TRUE))::DOUBLE / count(*) END) <= 0.10 AS gate_passed
FROM verdicts"""

NULL_VERDICT_ROWS_SQL = f"""
WITH {_BRONZE},
{_VERDICTS}
SELECT record_id, device_id, session_start_utc, session_end_utc, _source_file,
  {_ts('session_start_utc')} IS NULL AS start_unparsed,
  {_ts('session_end_utc')} IS NULL AS end_unparsed
FROM verdicts WHERE _dq_passed IS NULL"""

REPLAY_DEDUP_SQL = f"""
WITH p AS (
  SELECT * REPLACE ({_ts('session_start_utc')} AS session_start_utc, {_ts('session_end_utc')} AS session_end_utc,
                    timezone('UTC', landed_at_utc) AS landed_at_utc),
    {_ts('source_export_ts_utc')} AS _exported
  FROM device_exports),
r AS (SELECT *, row_number() OVER (PARTITION BY device_id, session_start_utc
        ORDER BY landed_at_utc DESC NULLS LAST, _exported DESC NULLS LAST, record_id DESC NULLS LAST) AS _rn FROM p)
SELECT * EXCLUDE (_rn, _exported) FROM r WHERE _rn = 1"""

PLAUSIBILITY_FILTER_SQL = f"""
WITH p AS (
  SELECT * REPLACE ({_ts('session_start_utc')} AS session_start_utc, {_ts('session_end_utc')} AS session_end_utc,
                    timezone('UTC', landed_at_utc) AS landed_at_utc)
  FROM device_exports)
SELECT * FROM p
WHERE session_end_utc > session_start_utc AND duration_minutes > 0 AND ahi >= 0
  AND (avg_spo2_pct IS NULL OR avg_spo2_pct BETWEEN 50 AND 100)"""

SALTED_HASH_SQL = """
SELECT DISTINCT patient_id, sha256(patient_id || 'test-salt') AS patient_key
FROM device_exports WHERE patient_id IS NOT NULL"""

CLEAN_ROWS_SQL = f"""
WITH {_BRONZE},
{_VERDICTS},
{_CLEAN}
SELECT * FROM clean"""

SILVER_SESSIONS_SQL = _LAYERS + "SELECT * FROM silver"

GOLD_COMPLIANCE_SUMMARY_SQL = _LAYERS + """
SELECT patient_key, device_id, CAST(session_start_utc AS DATE) AS session_date, duration_minutes, ahi,
  avg_spo2_pct, min_spo2_pct, leak_rate_avg_lpm, CAST(duration_minutes >= 240 AS INTEGER) AS compliant_night
FROM silver"""

GOLD_AHI_TREND_SQL = _LAYERS + f"""
SELECT patient_key, CAST(session_start_utc AS DATE) AS session_date, ahi,
  {_round2('avg(ahi) OVER (PARTITION BY patient_key ORDER BY floor(epoch(session_start_utc))::BIGINT RANGE BETWEEN 518400 PRECEDING AND CURRENT ROW)')} AS ahi_7night_avg,
  severity_label_device
FROM silver"""

GOLD_FLEET_HEALTH_SQL = _LAYERS + """
SELECT device_id, max(session_start_utc) AS last_session_start_utc, count(*)::BIGINT AS total_sessions,
  avg(leak_rate_avg_lpm) AS avg_leak_rate_lpm
FROM silver GROUP BY device_id"""

PATIENT_NIGHT_USAGE_SQL = _LAYERS + """
SELECT patient_key, CAST(session_start_utc AS DATE) AS session_date, count(*)::BIGINT AS sessions,
  sum(duration_minutes)::BIGINT AS total_minutes, CAST(sum(duration_minutes) >= 240 AS INTEGER) AS compliant_night
FROM silver GROUP BY ALL"""

WEEKLY_COHORT_COMPLIANCE_SQL = _LAYERS + """
SELECT date_trunc('week', CAST(session_start_utc AS DATE))::DATE AS week_start, mask_type, device_model,
  count(*)::BIGINT AS sessions, count(DISTINCT patient_key)::BIGINT AS patients,
  count(*) FILTER (WHERE duration_minutes >= 240)::BIGINT AS compliant_sessions,
  (count(*) FILTER (WHERE duration_minutes >= 240))::DOUBLE / count(*) AS compliance_share,
  avg(ahi) AS mean_ahi
FROM silver GROUP BY ALL"""

AHI_TREND_SLOPE_SQL = _LAYERS + """
SELECT patient_key, count(*)::BIGINT AS sessions, min(session_start_utc) AS first_start,
  max(session_start_utc) AS last_start, avg(ahi) AS mean_ahi,
  CASE WHEN count(*) >= 2 AND var_pop(epoch_us(session_start_utc) / 86400000000.0) > 0
       THEN regr_slope(ahi, epoch_us(session_start_utc) / 86400000000.0) END AS slope_per_day
FROM silver WHERE NOT isnan(ahi) GROUP BY patient_key"""

LEAK_SPIKE_SESSIONS_SQL = _LAYERS + """
SELECT patient_key, device_id, session_start_utc, mask_type, leak_rate_avg_lpm, leak_large_event_count,
  CASE WHEN leak_rate_avg_lpm >= 40 AND leak_large_event_count >= 5 THEN 'both'
       WHEN leak_rate_avg_lpm >= 40 THEN 'leak_rate' ELSE 'large_events' END AS reason
FROM silver WHERE leak_rate_avg_lpm >= 40 OR leak_large_event_count >= 5"""

SPLIT_NIGHT_SESSIONS_SQL = _LAYERS + """
, g AS (SELECT patient_key, CAST(session_start_utc AS DATE) AS session_date, session_start_utc, session_end_utc,
    (epoch_us(session_start_utc) - epoch_us(lag(session_end_utc) OVER (PARTITION BY patient_key, CAST(session_start_utc AS DATE)
       ORDER BY session_start_utc, session_end_utc, device_id, record_id))) / 60000000.0 AS gap
  FROM silver)
SELECT patient_key, session_date, count(*)::BIGINT AS sessions, min(session_start_utc) AS first_start,
  max(session_end_utc) AS last_end, sum(gap) AS gap_minutes
FROM g GROUP BY ALL HAVING count(*) >= 2"""

MULTI_DEVICE_PATIENTS_SQL = _LAYERS + """
, pairs AS (SELECT patient_key, device_id, min(session_start_utc) AS first_session_utc,
    max(session_start_utc) AS last_session_utc, count(*)::BIGINT AS sessions FROM silver GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY patient_key ORDER BY first_session_utc, device_id) AS INTEGER) AS device_rank
FROM pairs QUALIFY count(*) OVER (PARTITION BY patient_key) >= 2"""

FLEET_HEALTH_BY_MODEL_SQL = _LAYERS + """
, dev AS (SELECT device_id, arg_max_null(device_model, (session_start_utc, record_id)) AS device_model
          FROM silver GROUP BY device_id)
SELECT dev.device_model, count(DISTINCT s.device_id)::BIGINT AS devices, count(*)::BIGINT AS sessions,
  avg(s.leak_rate_avg_lpm) AS avg_leak_rate_lpm, max(s.session_start_utc) AS last_session_start_utc
FROM silver s JOIN dev USING (device_id) GROUP BY dev.device_model"""

THERAPY_GAPS_SQL = _LAYERS + """
, nights AS (SELECT DISTINCT patient_key, CAST(session_start_utc AS DATE) AS d FROM silver),
gaps AS (SELECT patient_key, lag(d) OVER (PARTITION BY patient_key ORDER BY d) AS prev, d FROM nights)
SELECT patient_key, (prev + 1) AS gap_start, (d - 1) AS gap_end, CAST(d - prev - 1 AS INTEGER) AS gap_nights
FROM gaps WHERE prev IS NOT NULL AND d - prev - 1 >= 3"""

EVENT_RATE_INDEX_SQL = f"""
SELECT record_id, source_file, duration_minutes, CAST(len(events) AS INTEGER) AS event_count, ahi,
  CASE WHEN events IS NULL OR duration_minutes IS NULL THEN NULL
       WHEN duration_minutes = 0 THEN 0.0
       ELSE {_round2('len(events) * 60.0 / duration_minutes')} END AS event_rate
FROM device_exports"""

SEVERITY_BAND_SQL = """
WITH b AS (SELECT record_id, source_file, ahi, severity_label_device,
  CASE WHEN ahi IS NULL OR isnan(ahi) OR ahi < 0 THEN NULL WHEN ahi < 5 THEN 'normal' WHEN ahi < 15 THEN 'mild'
       WHEN ahi < 30 THEN 'moderate' ELSE 'severe' END AS severity_band FROM device_exports)
SELECT *, lower(""" + _trim("severity_label_device") + """) = severity_band AS label_matches FROM b"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (SELECT timezone('UTC', landed_at_utc) AS landed,
   (epoch_us(timezone('UTC', landed_at_utc)) - epoch_us({_ts('session_end_utc')})) / 3600000000.0 AS delay
  FROM device_exports WHERE {_ts('session_end_utc')} IS NOT NULL)
SELECT CAST(landed AS DATE) AS landed_date, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE delay > 72)::BIGINT AS late_records,
  count(*) FILTER (WHERE delay > 168)::BIGINT AS very_late_records,
  max(delay) AS max_delay_hours
FROM d GROUP BY ALL"""

QUASI_IDENTIFIER_MASKING_SQL = _LAYERS + """
SELECT patient_key, sha256(device_id || 'test-salt') AS device_key, CAST(session_start_utc AS DATE) AS session_date,
  duration_minutes, ahi, avg_spo2_pct, min_spo2_pct, leak_rate_avg_lpm, mask_type, device_model
FROM silver"""

IDENTITY_SALT_ROTATION_SQL = f"""
WITH {_BRONZE},
{_VERDICTS},
{_CLEAN}
SELECT DISTINCT sha256(patient_id || 'test-salt') AS old_patient_key, sha256(patient_id || 'test-salt-2') AS new_patient_key
FROM clean WHERE patient_id IS NOT NULL"""

RETENTION_PURGE_SQL = _LAYERS + """
SELECT * FROM silver WHERE CAST(session_start_utc AS DATE) >= DATE '2026-01-15'"""

TOP_PATIENTS_BY_7NIGHT_AHI_SQL = _LAYERS + f"""
, t AS (SELECT patient_key, CAST(session_start_utc AS DATE) AS session_date,
   {_round2('avg(ahi) OVER (PARTITION BY patient_key ORDER BY floor(epoch(session_start_utc))::BIGINT RANGE BETWEEN 518400 PRECEDING AND CURRENT ROW)')} AS v
  FROM silver),
m AS (SELECT session_date, patient_key, max(v) AS ahi_7night_avg FROM t WHERE NOT isnan(v) GROUP BY ALL)
SELECT session_date, CAST(row_number() OVER (PARTITION BY session_date ORDER BY ahi_7night_avg DESC, patient_key) AS INTEGER) AS rank,
  patient_key, ahi_7night_avg
FROM m QUALIFY rank <= 10"""

SILENT_DROP_REPORT_SQL = f"""
WITH {_BRONZE},
{_VERDICTS},
{_CLEAN},
parsed AS (
  SELECT * REPLACE ({_ts('session_start_utc')} AS session_start_utc, {_ts('session_end_utc')} AS session_end_utc,
                    {_ts('source_export_ts_utc')} AS source_export_ts_utc)
  FROM clean),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, session_start_utc
     ORDER BY _ingested_at_utc DESC NULLS LAST, source_export_ts_utc DESC NULLS LAST, record_id DESC NULLS LAST) AS _rn
  FROM parsed),
o AS (SELECT
  CASE WHEN _rn > 1 THEN 'replaced'
       WHEN coalesce(session_end_utc > session_start_utc AND duration_minutes > 0 AND ahi >= 0
                     AND (avg_spo2_pct IS NULL OR avg_spo2_pct BETWEEN 50 AND 100), false) THEN 'kept'
       ELSE 'filtered' END AS outcome,
  CASE WHEN _rn > 1 THEN NULL
       WHEN NOT coalesce(session_end_utc > session_start_utc, false) THEN 'end_not_after_start'
       WHEN NOT coalesce(duration_minutes > 0, false) THEN 'duration'
       WHEN ahi IS NULL THEN 'ahi_null'
       WHEN NOT (ahi >= 0) THEN 'ahi_negative'
       WHEN NOT (avg_spo2_pct IS NULL OR avg_spo2_pct BETWEEN 50 AND 100) THEN 'spo2_out_of_range' END AS cause
  FROM ranked)
SELECT outcome, cause, count(*)::BIGINT AS rows, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM o GROUP BY ALL"""


_RANKED = f"""parsed AS (
  SELECT * REPLACE ({_ts('session_start_utc')} AS session_start_utc,
                    {_ts('session_end_utc')} AS session_end_utc,
                    {_ts('source_export_ts_utc')} AS source_export_ts_utc)
  FROM clean),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, session_start_utc
     ORDER BY _ingested_at_utc DESC NULLS LAST, source_export_ts_utc DESC NULLS LAST, record_id DESC NULLS LAST) AS _rn,
     coalesce(session_end_utc > session_start_utc AND duration_minutes > 0 AND ahi >= 0
              AND (avg_spo2_pct IS NULL OR avg_spo2_pct BETWEEN 50 AND 100), false) AS _plausible
  FROM parsed)"""

_HEAD = f"WITH {_BRONZE},\n{_VERDICTS},\n{_CLEAN},\n"

_EVENTS = f"""flat AS (
  SELECT record_id, sha256(patient_id || 'test-salt') AS patient_key, device_id,
         {_ts('session_start_utc')} AS session_start_utc,
         UNNEST(CASE WHEN len(events) > 0 THEN events ELSE [NULL] END) AS e
  FROM clean),
silver_events AS (
  SELECT record_id, patient_key, device_id, session_start_utc, e.event_id AS event_id, e.event_type AS event_type,
         {_ts('e.event_timestamp_utc')} AS event_timestamp_utc, e.duration_seconds AS duration_seconds,
         e.spo2_min_pct AS spo2_min_pct
  FROM flat)"""

_SURVIVING = """surviving AS (SELECT * FROM silver_events WHERE record_id IN (SELECT record_id FROM silver))"""

RULE_VERDICTS_SQL = f"""
WITH {_BRONZE},
{_VERDICTS}
SELECT * FROM verdicts"""

QUARANTINE_APPEND_SQL = f"""
WITH {_BRONZE},
{_VERDICTS}
SELECT * FROM verdicts WHERE _dq_passed IS NOT TRUE"""

CLEAN_WITH_WARNINGS_SQL = f"""
WITH {_BRONZE},
{_VERDICTS}
SELECT * EXCLUDE (_dq_non_null_patient_id, _dq_non_null_device_id, _dq_session_end_after_start,
                  _dq_ahi_non_negative, _dq_duration_plausible, _dq_passed)
FROM verdicts WHERE _dq_passed IS TRUE"""

SILVER_EVENTS_SQL = _HEAD + _EVENTS + "\nSELECT * FROM silver_events"

SILVER_EVENTS_SURVIVING_SQL = _LAYERS + ",\n" + _EVENTS + ",\n" + _SURVIVING + "\nSELECT * FROM surviving"

EVENT_TYPE_WEEKLY_MIX_SQL = _LAYERS + ",\n" + _EVENTS + ",\n" + _SURVIVING + """
, c AS (SELECT patient_key, date_trunc('week', CAST(session_start_utc AS DATE))::DATE AS week_start,
          lower(""" + _trim("event_type") + """) AS event_type, count(*)::BIGINT AS events
        FROM surviving WHERE event_type IS NOT NULL GROUP BY ALL)
SELECT *, events::DOUBLE / sum(events) OVER (PARTITION BY patient_key, week_start) AS share FROM c"""

EVENT_TIMESTAMP_ANOMALIES_SQL = _LAYERS + ",\n" + _EVENTS + ",\n" + _SURVIVING + """
, j AS (SELECT e.record_id, e.event_id, e.event_timestamp_utc, s.session_start_utc, s.session_end_utc
        FROM surviving e JOIN silver s ON e.record_id = s.record_id
        WHERE NOT (e.event_id IS NULL AND e.event_type IS NULL AND e.event_timestamp_utc IS NULL
                   AND e.duration_seconds IS NULL AND e.spo2_min_pct IS NULL)),
k AS (SELECT *, CASE WHEN event_timestamp_utc IS NULL THEN 'unreadable'
                     WHEN event_timestamp_utc < session_start_utc THEN 'before_start'
                     WHEN event_timestamp_utc > session_end_utc THEN 'after_end' END AS issue FROM j)
SELECT *, CASE WHEN issue = 'before_start' THEN (epoch_us(event_timestamp_utc) - epoch_us(session_start_utc)) / 1e6
               WHEN issue = 'after_end' THEN (epoch_us(event_timestamp_utc) - epoch_us(session_end_utc)) / 1e6 END
          AS offset_seconds
FROM k WHERE issue IS NOT NULL"""

EVENT_CLUSTERS_SQL = _LAYERS + ",\n" + _EVENTS + ",\n" + _SURVIVING + """
, d AS (SELECT DISTINCT * FROM surviving WHERE event_timestamp_utc IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_timestamp_utc) OVER w IS NULL
                       OR epoch_us(event_timestamp_utc) - epoch_us(lag(event_timestamp_utc) OVER w) > 120000000
                     THEN 1 ELSE 0 END AS new_episode
      FROM d WINDOW w AS (PARTITION BY record_id ORDER BY event_timestamp_utc, patient_key, device_id,
                          session_start_utc, event_id, event_type, duration_seconds, spo2_min_pct)),
h AS (SELECT *, sum(new_episode) OVER (PARTITION BY record_id ORDER BY event_timestamp_utc, patient_key, device_id,
                 session_start_utc, event_id, event_type, duration_seconds, spo2_min_pct
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM g)
SELECT record_id, min(patient_key) AS patient_key, min(event_timestamp_utc) AS episode_start,
  max(event_timestamp_utc) AS episode_end, count(*)::BIGINT AS events,
  list_sort(list_distinct(list(lower(""" + _trim("event_type") + """)))) AS event_types
FROM h GROUP BY record_id, episode"""

DESATURATION_SUMMARY_SQL = _HEAD + _RANKED + f"""
, s AS (SELECT record_id, sha256(patient_id || 'test-salt') AS patient_key, duration_minutes, events,
          list_filter(events, lambda e: lower({_trim('e.event_type')}) = 'desaturation') AS d
        FROM ranked WHERE _rn = 1 AND _plausible)
SELECT record_id, patient_key, CAST(coalesce(len(events), 0) AS INTEGER) AS events_total,
  CAST(coalesce(len(d), 0) AS INTEGER) AS desat_events,
  list_min(list_transform(d, lambda e: e.spo2_min_pct)) AS lowest_event_spo2,
  {_round2('coalesce(len(d), 0) * 60.0 / duration_minutes')} AS desat_per_hour
FROM s"""

ORPHAN_EVENTS_SQL = _HEAD + _RANKED + """
, r AS (SELECT record_id, bool_or(_rn = 1 AND _plausible) AS kept, bool_or(_rn = 1) AS won,
          min(device_id) AS device_id, min(session_start_utc) AS session_start_utc,
          sum(greatest(coalesce(len(events), 0), 1))::BIGINT AS event_rows
        FROM ranked WHERE record_id IS NOT NULL GROUP BY record_id)
SELECT record_id, device_id, session_start_utc, CASE WHEN won THEN 'implausible' ELSE 'replaced' END AS reason, event_rows
FROM r WHERE NOT kept"""

_ALL_NULL = " AND ".join(
    f"{c} IS NULL"
    for c in (
        "record_id", "schema_version", "patient_id", "device_id", "device_model", "mask_type", "patient_timezone",
        "session_start_utc", "session_end_utc", "duration_minutes", "ahi", "severity_label_device", "avg_spo2_pct",
        "min_spo2_pct", "leak_rate_avg_lpm", "leak_large_event_count", "mask_off_minutes", "pressure_avg_cmh2o",
        "pressure_95th_cmh2o", "humidifier_setting", "events", "ingestion_batch_id", "source_export_ts_utc",
    )
)

SOURCE_FILE_LINEAGE_SUMMARY_SQL = _LAYERS + f"""
, f AS (SELECT _source_file AS source_file, max(_ingested_at_utc) AS landed_at_utc, count(*)::BIGINT AS lines,
          count(*) FILTER (WHERE {_ALL_NULL})::BIGINT AS truncated_lines,
          count(*) FILTER (WHERE _dq_passed IS NOT TRUE)::BIGINT AS rejected_lines,
          count(DISTINCT device_id)::BIGINT AS devices
        FROM verdicts GROUP BY ALL),
k AS (SELECT _source_file AS source_file, count(*)::BIGINT AS in_silver FROM silver GROUP BY ALL)
SELECT f.source_file, landed_at_utc, lines, truncated_lines, rejected_lines, coalesce(in_silver, 0)::BIGINT AS in_silver, devices
FROM f LEFT JOIN k USING (source_file)"""

_RULE_NAMES = [
    ("non_null_patient_id", "error"),
    ("non_null_device_id", "error"),
    ("session_end_after_start", "error"),
    ("ahi_non_negative", "error"),
    ("spo2_in_range", "warn"),
    ("duration_plausible", "error"),
]

QUARANTINE_REASON_SUMMARY_SQL = (
    f"WITH {_BRONZE},\n{_VERDICTS},\n"
    + "d AS (SELECT CAST(_ingested_at_utc AS DATE) AS landed_date, * FROM verdicts),\n"
    + "rej AS (SELECT landed_date, count(*) FILTER (WHERE _dq_passed IS NOT TRUE)::BIGINT AS rejected_rows FROM d GROUP BY ALL),\n"
    + "u AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT landed_date, '{n}' AS rule_name, '{sev}' AS severity, "
        f"count(*) FILTER (WHERE _dq_{n} = false)::BIGINT AS failed_rows, "
        f"count(*) FILTER (WHERE _dq_{n} IS NULL)::BIGINT AS unknown_rows FROM d GROUP BY landed_date"
        for n, sev in _RULE_NAMES
    )
    + ")\nSELECT u.landed_date, rule_name, severity, failed_rows, unknown_rows, rejected_rows\n"
    + "FROM u JOIN rej USING (landed_date) WHERE failed_rows > 0 OR unknown_rows > 0"
)

REQUIRED_FIELD_AUDIT_SQL = f"""
WITH a AS (SELECT record_id, source_file,
  list_filter([{", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in ("record_id", "schema_version", "patient_id", "device_id", "session_start_utc", "session_end_utc", "ingestion_batch_id"))}],
              lambda x: x IS NOT NULL) AS missing_fields,
  CAST(coalesce(len(list_filter(events, lambda e: e.event_id IS NULL OR e.event_type IS NULL OR e.event_timestamp_utc IS NULL)), 0) AS INTEGER) AS bad_events,
  coalesce(schema_version = '1.2', false) AS version_expected,
  ({_ALL_NULL}) AS truncated
FROM device_exports)
SELECT * FROM a WHERE len(missing_fields) > 0 OR bad_events > 0 OR NOT version_expected"""

_EXPORT_COLUMNS = (
    "record_id, schema_version, patient_id, device_id, device_model, mask_type, patient_timezone, "
    "session_start_utc, session_end_utc, duration_minutes, ahi, severity_label_device, avg_spo2_pct, "
    "min_spo2_pct, leak_rate_avg_lpm, leak_large_event_count, mask_off_minutes, pressure_avg_cmh2o, "
    "pressure_95th_cmh2o, humidifier_setting, events, ingestion_batch_id, source_export_ts_utc, "
    "source_file, landed_at_utc"
)

EXACT_DUPLICATE_DELIVERIES_SQL = f"""
SELECT record_id, source_file, timezone('UTC', landed_at_utc) AS landed_at_utc, count(*)::BIGINT AS copies
FROM device_exports GROUP BY {_EXPORT_COLUMNS} HAVING count(*) > 1"""

DUPLICATE_EVENT_IDS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, record_id, source_file, events FROM device_exports),
e AS (SELECT rid, record_id, source_file, UNNEST(events).event_id AS event_id FROM r),
c AS (SELECT rid, record_id, source_file, event_id, count(*) AS n FROM e WHERE event_id IS NOT NULL GROUP BY ALL)
SELECT record_id, source_file, event_id, CAST(max(n) AS INTEGER) AS occurrences FROM c WHERE n >= 2
GROUP BY record_id, source_file, event_id"""

ADHERENCE_ROLLING_30DAY_SQL = _LAYERS + """
, n AS (SELECT patient_key, CAST(session_start_utc AS DATE) AS d, sum(duration_minutes) AS m FROM silver GROUP BY ALL),
b AS (SELECT patient_key, min(d) AS lo, max(d) AS hi FROM n GROUP BY ALL),
spine AS (SELECT patient_key, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
f AS (SELECT s.patient_key, s.d, CASE WHEN n.m >= 240 THEN 1 ELSE 0 END AS used FROM spine s LEFT JOIN n USING (patient_key, d)),
w AS (SELECT patient_key, d AS as_of_date,
        CAST(sum(used) OVER (PARTITION BY patient_key ORDER BY d RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS INTEGER) AS nights_4h
      FROM f)
SELECT patient_key, as_of_date, nights_4h, nights_4h / 30.0 AS adherence_ratio, nights_4h >= 21 AS adherent FROM w"""

PATIENT_THERAPY_SUMMARY_SQL = _LAYERS + """
, s AS (SELECT *, CAST(session_start_utc AS DATE) AS d FROM silver),
p AS (SELECT patient_key, min(d) AS first_date, max(d) AS last_date FROM s GROUP BY ALL),
n AS (SELECT patient_key, d, sum(duration_minutes) AS m FROM s GROUP BY ALL)
SELECT p.patient_key, first_date, last_date, CAST(last_date - first_date + 1 AS INTEGER) AS span_nights,
  count(DISTINCT s.d)::BIGINT AS nights_used, count(*)::BIGINT AS sessions,
  (SELECT count(*) FROM n WHERE n.patient_key = p.patient_key AND n.m >= 240)::BIGINT AS compliant_nights,
  avg(s.ahi) FILTER (WHERE s.d <= first_date + 6) AS mean_ahi_first_week,
  avg(s.ahi) FILTER (WHERE s.d >= last_date - 6) AS mean_ahi_last_week,
  count(DISTINCT s.device_id)::BIGINT AS devices
FROM p JOIN s USING (patient_key) GROUP BY p.patient_key, first_date, last_date"""

SEVERITY_TRANSITIONS_SQL = _LAYERS + """
, w AS (SELECT patient_key, date_trunc('week', CAST(session_start_utc AS DATE))::DATE AS wk, avg(ahi) AS m
        FROM silver WHERE NOT isnan(ahi) GROUP BY ALL),
b AS (SELECT *, CASE WHEN m < 5 THEN 'normal' WHEN m < 15 THEN 'mild' WHEN m < 30 THEN 'moderate' ELSE 'severe' END AS band,
             CASE WHEN m < 5 THEN 0 WHEN m < 15 THEN 1 WHEN m < 30 THEN 2 ELSE 3 END AS r FROM w),
l AS (SELECT patient_key, lag(wk) OVER x AS from_week, wk AS to_week, lag(band) OVER x AS from_band, band AS to_band,
             lag(r) OVER x AS fr, r FROM b WINDOW x AS (PARTITION BY patient_key ORDER BY wk))
SELECT patient_key, from_week, to_week, from_band, to_band, CASE WHEN r > fr THEN 'worse' ELSE 'better' END AS direction
FROM l WHERE from_week IS NOT NULL AND from_band <> to_band"""

AHI_NIGHT_OVER_NIGHT_CHANGE_SQL = _LAYERS + """
SELECT patient_key, device_id, session_start_utc, ahi, lag(ahi) OVER w AS prev_ahi, ahi - lag(ahi) OVER w AS ahi_change,
  (epoch_us(session_start_utc) - epoch_us(lag(session_start_utc) OVER w)) / 3600000000.0 AS hours_since_prev
FROM silver WINDOW w AS (PARTITION BY patient_key ORDER BY session_start_utc, device_id, record_id)"""

_CONSENT = """c AS (SELECT sha256(patient_id || 'test-salt') AS ck, lower(scope) AS scope, device_id AS cdev,
         timezone('UTC', granted_at_utc) AS granted, timezone('UTC', revoked_at_utc) AS revoked,
         consent_id, consent_version FROM consent_registry),
cov AS (SELECT s.*, c.scope, c.granted, c.consent_id, c.consent_version FROM silver s JOIN c
        ON s.patient_key = c.ck AND (c.cdev IS NULL OR c.cdev = s.device_id)
       AND c.granted <= s.session_start_utc AND (c.revoked IS NULL OR c.revoked > s.session_start_utc))"""

RESEARCH_CONSENT_SESSIONS_SQL = _LAYERS + ",\n" + _CONSENT + """
SELECT * EXCLUDE (scope, granted, consent_id, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, session_start_utc ORDER BY granted DESC, consent_id DESC) AS _rn
  FROM cov WHERE scope = 'research') WHERE _rn = 1"""

CONSENT_COVERAGE_REPORT_SQL = _LAYERS + ",\n" + _CONSENT + """
, f AS (SELECT s.patient_key, s.device_id, s.session_start_utc,
          EXISTS (SELECT 1 FROM cov WHERE cov.device_id = s.device_id AND cov.session_start_utc = s.session_start_utc AND cov.scope = 'clinical') AS clin,
          EXISTS (SELECT 1 FROM cov WHERE cov.device_id = s.device_id AND cov.session_start_utc = s.session_start_utc AND cov.scope = 'research') AS res
        FROM silver s)
SELECT patient_key, count(*)::BIGINT AS sessions, count(*) FILTER (WHERE clin)::BIGINT AS clinical_covered,
  count(*) FILTER (WHERE res)::BIGINT AS research_covered, count(*) FILTER (WHERE NOT clin)::BIGINT AS uncovered
FROM f GROUP BY patient_key"""

ERASURE_APPLY_SQL = _LAYERS + """
, erased AS (SELECT DISTINCT upper(""" + _trim("patient_id") + """) AS pid FROM erasure_requests
             WHERE request_type = 'erasure' AND status IN ('approved', 'completed')),
ids AS (SELECT DISTINCT patient_id FROM clean WHERE patient_id IS NOT NULL),
keys AS (SELECT sha256(patient_id || 'test-salt') AS k FROM ids WHERE upper(""" + _trim("patient_id") + """) IN (SELECT pid FROM erased))
SELECT * FROM silver WHERE patient_key NOT IN (SELECT k FROM keys)"""

MULTI_PATIENT_DEVICES_SQL = _LAYERS + """
, d AS (SELECT device_id, count(DISTINCT patient_key)::BIGINT AS patients, count(*)::BIGINT AS sessions,
          min(session_start_utc) AS first_session_utc, max(session_start_utc) AS last_session_utc
        FROM silver GROUP BY device_id HAVING count(DISTINCT patient_key) >= 2)
SELECT device_id, patients, sessions,
  EXISTS (SELECT 1 FROM silver a JOIN silver b ON a.device_id = b.device_id AND a.patient_key <> b.patient_key
          AND a.session_start_utc < b.session_end_utc AND b.session_start_utc < a.session_end_utc
          WHERE a.device_id = d.device_id) AS overlapping,
  first_session_utc, last_session_utc
FROM d"""

DEVICE_ASSIGNMENT_HISTORY_SQL = _LAYERS + """
, o AS (SELECT device_id, patient_key, session_start_utc,
          CASE WHEN lag(patient_key) OVER w IS DISTINCT FROM patient_key THEN 1 ELSE 0 END AS new_run,
          lead(session_start_utc) OVER w AS next_start,
          row_number() OVER w AS pos
        FROM silver WINDOW w AS (PARTITION BY device_id ORDER BY session_start_utc, patient_key, record_id)),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY device_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM o)
SELECT device_id, min(patient_key) AS patient_key, min(session_start_utc) AS valid_from,
  arg_max_null(next_start, pos) AS valid_to, count(*)::BIGINT AS sessions, arg_max_null(next_start, pos) IS NULL AS is_current
FROM r GROUP BY device_id, run"""

DEVICE_FRESHNESS_SQL = _LAYERS + """
, f AS (SELECT device_id, max(session_start_utc) AS last_session_start_utc FROM silver GROUP BY device_id),
l AS (SELECT device_id, max(timezone('UTC', landed_at_utc)) AS last_landed_at_utc FROM device_exports GROUP BY device_id)
SELECT f.device_id, last_session_start_utc,
  (epoch_us(TIMESTAMP '2026-04-10 00:00:00') - epoch_us(last_session_start_utc)) / 3600000000.0 AS hours_since_last,
  last_landed_at_utc
FROM f LEFT JOIN l ON f.device_id = l.device_id
WHERE last_session_start_utc < TIMESTAMP '2026-04-10 00:00:00' - INTERVAL 72 HOURS"""

STREAM_EXACT_DEDUP_SQL = """
SELECT * EXCLUDE (landed_at_utc) FROM device_exports WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY landed_at_utc, source_file) = 1
UNION ALL
SELECT * EXCLUDE (landed_at_utc) FROM device_exports WHERE record_id IS NULL"""

STREAM_FLEET_LAST_SEEN_SQL = f"""
WITH {_BRONZE},
{_VERDICTS}
SELECT device_id, max({_ts('session_start_utc')}) AS last_session_start_utc, count(*)::BIGINT AS deliveries,
  avg(leak_rate_avg_lpm) AS avg_leak_rate_lpm, max(_ingested_at_utc) AS last_landed_at_utc
FROM verdicts WHERE _dq_passed IS TRUE GROUP BY device_id"""

STREAM_HOURLY_LANDING_COUNTS_SQL = f"""
WITH {_BRONZE},
{_VERDICTS}
SELECT time_bucket(INTERVAL 1 HOUR, _ingested_at_utc) AS window_start,
  time_bucket(INTERVAL 1 HOUR, _ingested_at_utc) + INTERVAL 1 HOUR AS window_end, device_model,
  count(*)::BIGINT AS records, count(*) FILTER (WHERE _dq_passed IS NOT TRUE)::BIGINT AS rejected_records
FROM verdicts GROUP BY ALL"""

DAILY_MEDALLION_RUN_SQL = _LAYERS + """
SELECT 'bronze' AS layer, (SELECT count(*) FROM bronze)::BIGINT AS row_count
UNION ALL SELECT 'clean', (SELECT count(*) FROM clean)::BIGINT
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM verdicts WHERE _dq_passed IS NOT TRUE)::BIGINT
UNION ALL SELECT 'identity_map', (SELECT count(DISTINCT patient_id) FROM clean)::BIGINT
UNION ALL SELECT 'silver_sessions', (SELECT count(*) FROM silver)::BIGINT
UNION ALL SELECT 'silver_events', (SELECT sum(greatest(coalesce(len(events), 0), 1)) FROM clean)::BIGINT
UNION ALL SELECT 'compliance', (SELECT count(*) FROM silver)::BIGINT
UNION ALL SELECT 'ahi_trend', (SELECT count(*) FROM silver)::BIGINT
UNION ALL SELECT 'fleet_health', (SELECT count(DISTINCT device_id) FROM silver)::BIGINT"""


DEVICE_MODEL_VARIANTS_SQL = """
SELECT device_model,
  trim(CASE WHEN strpos(device_model, ' fw ') > 0 THEN substr(device_model, 1, strpos(device_model, ' fw ') - 1)
            ELSE device_model END) AS base_model,
  strpos(device_model, ' fw ') > 0 AS firmware_suffixed,
  count(*)::BIGINT AS records, count(DISTINCT device_id)::BIGINT AS devices
FROM device_exports GROUP BY device_model"""


REIDENTIFY_TREND_SQL = _LAYERS + f"""
, ids AS (SELECT DISTINCT patient_id, sha256(patient_id || 'test-salt') AS patient_key FROM clean WHERE patient_id IS NOT NULL),
t AS (SELECT patient_key, CAST(session_start_utc AS DATE) AS session_date, ahi,
        {_round2('avg(ahi) OVER (PARTITION BY patient_key ORDER BY floor(epoch(session_start_utc))::BIGINT RANGE BETWEEN 518400 PRECEDING AND CURRENT ROW)')} AS ahi_7night_avg,
        severity_label_device FROM silver)
SELECT ids.patient_id, t.* FROM t JOIN ids USING (patient_key)"""


SESSION_DURATION_MISMATCH_SQL = f"""
WITH p AS (SELECT record_id, source_file, device_id, {_ts('session_start_utc')} AS session_start_utc,
             {_ts('session_end_utc')} AS session_end_utc, duration_minutes FROM device_exports),
q AS (SELECT *, (epoch_us(session_end_utc) - epoch_us(session_start_utc)) / 60000000.0 AS interval_minutes FROM p)
SELECT *, duration_minutes - interval_minutes AS mismatch_minutes FROM q
WHERE abs(duration_minutes - interval_minutes) > 5"""


MASK_CHANGE_EFFECT_SQL = _LAYERS + """
, m AS (SELECT *, lag(mask_type) OVER w AS from_mask,
          avg(CASE WHEN NOT isnan(ahi) THEN ahi END) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS ahi_before,
          avg(CASE WHEN NOT isnan(ahi) THEN ahi END) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS ahi_after,
          avg(leak_rate_avg_lpm) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS leak_before,
          avg(leak_rate_avg_lpm) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS leak_after,
          count(*) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sessions_before,
          count(*) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS sessions_after
        FROM silver WHERE mask_type IS NOT NULL
        WINDOW w AS (PARTITION BY patient_key ORDER BY session_start_utc, device_id, record_id))
SELECT patient_key, session_start_utc AS change_start_utc, from_mask, mask_type AS to_mask, ahi_before, ahi_after,
  leak_before, leak_after, sessions_before::BIGINT AS sessions_before, sessions_after::BIGINT AS sessions_after
FROM m WHERE from_mask IS NOT NULL AND from_mask <> mask_type"""


NIGHTLY_OXIMETRY_PROFILE_SQL = _HEAD + _RANKED + f"""
, s AS (SELECT record_id, sha256(patient_id || 'test-salt') AS patient_key, device_id, session_start_utc, duration_minutes,
          list_filter(events, lambda e: lower({_trim('e.event_type')}) = 'desaturation') AS d
        FROM ranked WHERE _rn = 1 AND _plausible)
SELECT record_id, patient_key, device_id, session_start_utc, CAST(coalesce(len(d), 0) AS INTEGER) AS desat_events,
  coalesce(list_sum(list_transform(d, lambda e: CASE WHEN e.duration_seconds > 0 AND NOT isnan(e.duration_seconds) THEN e.duration_seconds ELSE 0.0 END)), 0.0) AS desat_seconds,
  coalesce(list_sum(list_transform(list_filter(d, lambda e: e.spo2_min_pct < 88), lambda e: CASE WHEN e.duration_seconds > 0 AND NOT isnan(e.duration_seconds) THEN e.duration_seconds ELSE 0.0 END)), 0.0) / 60.0
    AS hypoxic_minutes,
  list_min(list_transform(d, lambda e: e.spo2_min_pct)) AS lowest_event_spo2,
  coalesce(list_sum(list_transform(d, lambda e: CASE WHEN e.duration_seconds > 0 AND NOT isnan(e.duration_seconds) THEN e.duration_seconds ELSE 0.0 END)), 0.0) / (duration_minutes * 60.0) AS desat_time_share
FROM s"""

OXIMETRY_TREND_SQL = f"""{_LAYERS.replace('patient_id, events)', 'patient_id)')},
hypoxic AS (
  SELECT *, coalesce(list_sum(list_transform(
      list_filter(events, lambda e: lower({_trim('e.event_type')}) = 'desaturation'
                  AND e.spo2_min_pct < 88 AND NOT isnan(e.spo2_min_pct) AND e.duration_seconds > 0 AND NOT isnan(e.duration_seconds)),
      lambda e: e.duration_seconds)), 0) / 60 AS hypoxic_minutes
  FROM silver)
SELECT patient_key, device_id, session_start_utc, CAST(session_start_utc AS DATE) AS session_date, hypoxic_minutes,
  avg(hypoxic_minutes) OVER week AS hypoxic_7night_avg, {_round2('avg(ahi) OVER week')} AS ahi_7night_avg
FROM hypoxic
WINDOW week AS (PARTITION BY patient_key ORDER BY floor(epoch(session_start_utc))::BIGINT RANGE BETWEEN 518400 PRECEDING AND CURRENT ROW)"""

PAYER_TRIAL_COMPLIANCE_SQL = f"""
WITH usage AS ({PATIENT_NIGHT_USAGE_SQL}),
trials AS (SELECT patient_key, min(session_date) AS first_date, (SELECT max(session_date) FROM usage) AS data_end FROM usage GROUP BY 1),
nights AS (
  SELECT patient_key, first_date, d::DATE AS d, u.total_minutes >= 240 IS TRUE AS good, good OR d > data_end AS possible
  FROM (SELECT *, unnest(generate_series(first_date, first_date + 89, INTERVAL 1 DAY)) AS d FROM trials)
  LEFT JOIN (SELECT patient_key, session_date AS d, total_minutes FROM usage) u USING (patient_key, d)),
counted AS (
  SELECT *, count(*) FILTER (WHERE good) OVER month AS n, count(*) FILTER (WHERE possible) OVER month AS n_possible
  FROM nights WINDOW month AS (PARTITION BY patient_key ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT patient_key, first_date, (first_date + 89)::DATE AS deadline, min(d) FILTER (WHERE n >= 21) AS met_on,
  max(n)::INTEGER AS best_nights,
  CASE WHEN max(n) >= 21 THEN 'met' WHEN max(n_possible) >= 21 THEN 'open' ELSE 'missed' END AS status
FROM counted GROUP BY patient_key, first_date"""

LASTING_ERASURE_AND_RETENTION_SQL = _LAYERS.replace("FROM device_exports)", f"""FROM device_exports
  WHERE patient_id IS NULL OR upper({_trim('patient_id')}) NOT IN (
    SELECT upper({_trim('patient_id')}) FROM erasure_requests
    WHERE request_type = 'erasure' AND status IN ('approved', 'completed')))""") + """
SELECT * FROM silver WHERE CAST(session_start_utc AS DATE) >= DATE '2026-01-15'"""

_RESULTS = """SELECT patient_id, device_id, session_start_utc, session_end_utc, duration_minutes, ahi FROM silver
  JOIN (SELECT DISTINCT patient_id, sha256(patient_id || 'test-salt') AS patient_key FROM clean) USING (patient_key)"""

EHR_RESULTS_DELTA_SQL = f"""
WITH sent AS ({_LAYERS.replace("FROM device_exports)", "FROM device_exports WHERE landed_at_utc < '2026-03-01T00:00:00Z')")} {_RESULTS}),
current AS ({_LAYERS} {_RESULTS})
SELECT c.*, 'final' AS status FROM current c ANTI JOIN sent USING (patient_id, device_id, session_start_utc)
UNION ALL
SELECT c.*, 'amended' FROM current c JOIN sent s USING (patient_id, device_id, session_start_utc)
WHERE (c.session_end_utc, c.duration_minutes, c.ahi) IS DISTINCT FROM (s.session_end_utc, s.duration_minutes, s.ahi)
UNION ALL
SELECT s.*, 'entered-in-error' FROM sent s ANTI JOIN current USING (patient_id, device_id, session_start_utc)"""


def oracle_statements() -> dict[str, str]:
    """Job name to its reference SQL."""
    return {
        "parse_session_timestamps": PARSE_SESSION_TIMESTAMPS_SQL,
        "quarantine_rate_gate": QUARANTINE_RATE_GATE_SQL,
        "null_verdict_rows": NULL_VERDICT_ROWS_SQL,
        "replay_dedup": REPLAY_DEDUP_SQL,
        "plausibility_filter": PLAUSIBILITY_FILTER_SQL,
        "salted_hash": SALTED_HASH_SQL,
        "quality_gate_run": CLEAN_ROWS_SQL,
        "silver_sessions_build": SILVER_SESSIONS_SQL,
        "gold_compliance_summary": GOLD_COMPLIANCE_SUMMARY_SQL,
        "gold_ahi_trend": GOLD_AHI_TREND_SQL,
        "gold_fleet_health": GOLD_FLEET_HEALTH_SQL,
        "patient_night_usage": PATIENT_NIGHT_USAGE_SQL,
        "weekly_cohort_compliance": WEEKLY_COHORT_COMPLIANCE_SQL,
        "ahi_trend_slope": AHI_TREND_SLOPE_SQL,
        "leak_spike_sessions": LEAK_SPIKE_SESSIONS_SQL,
        "split_night_sessions": SPLIT_NIGHT_SESSIONS_SQL,
        "multi_device_patients": MULTI_DEVICE_PATIENTS_SQL,
        "fleet_health_by_model": FLEET_HEALTH_BY_MODEL_SQL,
        "therapy_gaps": THERAPY_GAPS_SQL,
        "event_rate_index": EVENT_RATE_INDEX_SQL,
        "severity_band": SEVERITY_BAND_SQL,
        "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
        "quasi_identifier_masking": QUASI_IDENTIFIER_MASKING_SQL,
        "identity_salt_rotation": IDENTITY_SALT_ROTATION_SQL,
        "retention_purge": RETENTION_PURGE_SQL,
        "top_patients_by_7night_ahi": TOP_PATIENTS_BY_7NIGHT_AHI_SQL,
        "silent_drop_report": SILENT_DROP_REPORT_SQL,
        "rule_verdicts": RULE_VERDICTS_SQL,
        "quarantine_append": QUARANTINE_APPEND_SQL,
        "clean_with_warnings": CLEAN_WITH_WARNINGS_SQL,
        "silver_events_build": SILVER_EVENTS_SQL,
        "silver_events_surviving": SILVER_EVENTS_SURVIVING_SQL,
        "event_type_weekly_mix": EVENT_TYPE_WEEKLY_MIX_SQL,
        "event_timestamp_anomalies": EVENT_TIMESTAMP_ANOMALIES_SQL,
        "event_clusters": EVENT_CLUSTERS_SQL,
        "desaturation_summary": DESATURATION_SUMMARY_SQL,
        "orphan_events": ORPHAN_EVENTS_SQL,
        "source_file_lineage_summary": SOURCE_FILE_LINEAGE_SUMMARY_SQL,
        "quarantine_reason_summary": QUARANTINE_REASON_SUMMARY_SQL,
        "required_field_audit": REQUIRED_FIELD_AUDIT_SQL,
        "exact_duplicate_deliveries": EXACT_DUPLICATE_DELIVERIES_SQL,
        "duplicate_event_ids": DUPLICATE_EVENT_IDS_SQL,
        "adherence_rolling_30day": ADHERENCE_ROLLING_30DAY_SQL,
        "patient_therapy_summary": PATIENT_THERAPY_SUMMARY_SQL,
        "severity_transitions": SEVERITY_TRANSITIONS_SQL,
        "ahi_night_over_night_change": AHI_NIGHT_OVER_NIGHT_CHANGE_SQL,
        "research_consent_sessions": RESEARCH_CONSENT_SESSIONS_SQL,
        "consent_coverage_report": CONSENT_COVERAGE_REPORT_SQL,
        "erasure_apply": ERASURE_APPLY_SQL,
        "multi_patient_devices": MULTI_PATIENT_DEVICES_SQL,
        "device_assignment_history": DEVICE_ASSIGNMENT_HISTORY_SQL,
        "device_freshness": DEVICE_FRESHNESS_SQL,
        "late_data_upsert": SILVER_SESSIONS_SQL,
        "stream_fleet_last_seen": STREAM_FLEET_LAST_SEEN_SQL,
        "stream_hourly_landing_counts": STREAM_HOURLY_LANDING_COUNTS_SQL,
        "device_model_variants": DEVICE_MODEL_VARIANTS_SQL,
        "reidentify_trend": REIDENTIFY_TREND_SQL,
        "session_duration_mismatch": SESSION_DURATION_MISMATCH_SQL,
        "mask_change_effect": MASK_CHANGE_EFFECT_SQL,
        "nightly_oximetry_profile": NIGHTLY_OXIMETRY_PROFILE_SQL,
        "oximetry_trend": OXIMETRY_TREND_SQL,
        "payer_trial_compliance": PAYER_TRIAL_COMPLIANCE_SQL,
        "lasting_erasure_and_retention": LASTING_ERASURE_AND_RETENTION_SQL,
        "ehr_results_delta": EHR_RESULTS_DELTA_SQL,
    }

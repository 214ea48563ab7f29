"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``device_exports``, ``consent_registry``, ``erasure_requests`` as
Parquet) and returns the job's result as a DataFrame.

Jobs that maintain tables (the quality gate, identity map, silver and gold
builds, erasure, retention) write them into a fresh lake below the shared
``spark.checkpoint.dir`` and return the written table.  Analytical jobs
compose the layers in one plan and write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnolake.functions.clinical import round_half_up
from somnolake.functions.timestamps import parse_iso_timestamp
from somnolake.operators.quality import QualityGateError, reject_rate_summary
from somnolake.plans import audit, events as ev, extracts, fleet, gold, medallion, models, privacy, therapy, titration
from somnolake.plans.sessions import (
    GATE_THRESHOLD,
    annotate_sessions,
    dedup_sessions,
    filter_plausible,
    silver_events,
    silver_sessions,
    silver_sessions_with_clocks,
    silver_sessions_with,
    split_sessions,
)
from somnolake.sources.exports import CONSENT_TABLE, ERASURE_TABLE, exports_as_bronze, read_exports, read_table
from somnolake.sources.tables import RESTRICTED, run_lake

SALT = "test-salt"
# The word "secret" in the setting names makes Spark redact their values in
# its UI, environment listings and event logs (spark.redaction.regex).
SALT_SETTING = "somnolake.pseudonym.secret.salt"
NEW_SALT_SETTING = "somnolake.pseudonym.secret.new_salt"
NEW_SALT = "test-salt-2"


def salt_for(spark: SparkSession) -> str:
    """The pseudonymization salt: the session setting ``somnolake.pseudonym.secret.salt``.

    Without the setting the example salt ``test-salt`` is used, which is only
    fit for example and test tables; production runs set their secret salt.
    """
    return spark.conf.get(SALT_SETTING, None) or SALT


def new_salt_for(spark: SparkSession) -> str:
    """The salt a rotation moves to (``somnolake.pseudonym.secret.new_salt``; example ``test-salt-2``)."""
    return spark.conf.get(NEW_SALT_SETTING, None) or NEW_SALT


def configure(spark: SparkSession) -> None:
    """Session settings the jobs rely on.

    UTC session zone (dates and times in these tables are UTC), and adaptive
    execution: AQE coalesces small shuffle partitions, turns a join into a
    broadcast only after measuring the real size of a side, and splits
    skewed partitions (such as the factory-default serial's) in joins.
    Files are listed by a few tasks for each core; by default Spark starts
    one for each file or folder, which takes longest where many are small.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)


# --- layers composed in one plan --------------------------------------------


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_exports(spark, data_dir)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports_as_bronze(exports(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return medallion.clean_rows_of(bronze(spark, data_dir))


def silver(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    return silver_sessions(clean(spark, data_dir), salt or salt_for(spark))


def events(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    return silver_events(clean(spark, data_dir), salt or salt_for(spark))


def _parse_start_end(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {c: parse_iso_timestamp(c) for c in ("session_start_utc", "session_end_utc")}
    )


# --- operators over the delivered records ------------------------------------


def parse_session_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three session time texts of every delivered row, typed."""
    return exports(spark, data_dir).select(
        "record_id",
        "source_file",
        *[parse_iso_timestamp(c).alias(c) for c in ("session_start_utc", "session_end_utc", "source_export_ts_utc")],
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row with the six rule verdicts and the overall verdict."""
    return annotate_sessions(bronze(spark, data_dir))


def quarantine_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject rate over all of bronze and the gate decision at 10%."""
    return reject_rate_summary(rule_verdicts(spark, data_dir), GATE_THRESHOLD)


def replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landed delivery per (device, parsed start), with no plausibility check."""
    ex = exports(spark, data_dir)
    return dedup_sessions(_parse_start_end(ex), ingested="landed_at_utc").select(*ex.columns)


def plausibility_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows that describe a physically plausible session."""
    ex = exports(spark, data_dir)
    return filter_plausible(_parse_start_end(ex)).select(*ex.columns)


# --- table-maintaining stages ------------------------------------------------


def quality_gate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gate over bronze into a fresh lake and return the published clean table."""
    lake = run_lake(spark, "quality_gate")
    medallion.quality_gate(bronze(spark, data_dir), lake)
    return lake.read(spark, *medallion.CLEAN_TABLE)


def silver_sessions_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sessions from the clean rows, written to their table; returns the table."""
    lake = run_lake(spark, "silver_sessions")
    lake.overwrite(silver(spark, data_dir), *medallion.SILVER_SESSIONS_TABLE)
    return lake.read(spark, *medallion.SILVER_SESSIONS_TABLE)


def silver_events_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-grain silver rows of every clean record, written to their table."""
    lake = run_lake(spark, "silver_events")
    lake.overwrite(events(spark, data_dir), *medallion.SILVER_EVENTS_TABLE)
    return lake.read(spark, *medallion.SILVER_EVENTS_TABLE)


def _gold_build(spark: SparkSession, data_dir: str, name: str, build, table) -> DataFrame:
    lake = run_lake(spark, name)
    lake.overwrite(build(silver(spark, data_dir)), *table)
    return lake.read(spark, *table)


def gold_compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_build(spark, data_dir, "compliance", gold.compliance_summary, medallion.COMPLIANCE_TABLE)


def gold_ahi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_build(spark, data_dir, "ahi_trend", gold.ahi_trend, medallion.TREND_TABLE)


def gold_fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_build(spark, data_dir, "fleet_health", gold.fleet_health, medallion.FLEET_TABLE)


def ahi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 7-night AHI per session composed in one plan (no write)."""
    return gold.ahi_trend(silver(spark, data_dir))



# --- therapy reports ----------------------------------------------------------


def patient_night_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.patient_night_usage(silver(spark, data_dir))


def payer_trial_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.payer_trial(patient_night_usage(spark, data_dir))


def sessions_with_oxygen(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_sessions_with(clean(spark, data_dir), salt_for(spark), ev.oxygen_measures())


def oximetry_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.oximetry_trend(sessions_with_oxygen(spark, data_dir))


def adherence_rolling_30day(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.adherence_rolling(therapy.patient_night_usage(silver(spark, data_dir)))


def weekly_cohort_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.weekly_cohort_compliance(silver(spark, data_dir))


def ahi_night_over_night_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.ahi_night_over_night(silver(spark, data_dir))


def mask_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """AHI and leak before and after each change of a patient's mask type."""
    return therapy.mask_change_effect(silver(spark, data_dir))


def ahi_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.ahi_trend_slope(silver(spark, data_dir))


def therapy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.therapy_gaps(silver(spark, data_dir))


def patient_therapy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.patient_therapy_summary(silver(spark, data_dir))


def split_night_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.split_night_sessions(silver(spark, data_dir))


def severity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.severity_transitions(silver(spark, data_dir))


def top_patients_by_7night_ahi(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.top_patients_by_trend(gold.ahi_trend(silver(spark, data_dir)))


def approx_daily_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.approx_daily_active_patients(silver(spark, data_dir))


def approx_ahi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.approx_ahi_percentiles(silver(spark, data_dir))


def patient_local_session_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.patient_local_session_date(silver(spark, data_dir))


# --- event reports ------------------------------------------------------------


def silver_events_surviving(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean(spark, data_dir)
    return ev.surviving_events(silver_events(c, salt_for(spark)), silver_sessions(c, salt_for(spark)))


def event_type_weekly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_type_weekly_mix(silver_events_surviving(spark, data_dir))


def event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_clusters(silver_events_surviving(spark, data_dir))


def event_timestamp_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean(spark, data_dir)
    s = silver_sessions(c, salt_for(spark))
    return ev.event_timestamp_anomalies(ev.surviving_events(silver_events(c, salt_for(spark)), s), s)


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.duplicate_event_ids(exports(spark, data_dir))


def desaturation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.desaturation_summary(sessions_with_oxygen(spark, data_dir))


def nightly_oximetry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver session: desaturation time, hypoxic minutes below 88% and lowest SpO2."""
    return ev.nightly_oximetry_profile(sessions_with_oxygen(spark, data_dir))


def event_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_rate_index(exports(spark, data_dir))


# --- quality audits -----------------------------------------------------------


def null_verdict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.null_verdict_rows(rule_verdicts(spark, data_dir))


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.quarantine_reason_summary(rule_verdicts(spark, data_dir))


def clean_with_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _ = split_sessions(bronze(spark, data_dir), keep_warnings=True)
    return kept


def required_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.required_field_audit(exports(spark, data_dir))


def exact_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.exact_duplicate_deliveries(exports(spark, data_dir))


def silent_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.silent_drop_report(clean(spark, data_dir))


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.orphan_events(clean(spark, data_dir))


def source_file_lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bronze(spark, data_dir)
    return audit.source_file_lineage(annotate_sessions(b), silver_sessions(medallion.clean_rows_of(b), salt_for(spark)))


def session_duration_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows whose reported minutes contradict their own start and end."""
    return audit.session_duration_mismatch(exports(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_arrival_report(exports(spark, data_dir))


def export_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.export_latency_stats(exports(spark, data_dir))


def timezone_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.timezone_validity(exports(spark, data_dir))


def severity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.severity_band_check(exports(spark, data_dir))


# --- fleet reports ------------------------------------------------------------


def fleet_health_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.fleet_health_by_model(silver(spark, data_dir))


FRESHNESS_AS_OF = "2026-04-10T00:00:00Z"


def device_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.device_freshness(gold.fleet_health(silver(spark, data_dir)), exports(spark, data_dir), FRESHNESS_AS_OF)


def leak_spike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.leak_spike_sessions(silver(spark, data_dir))


def device_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.device_assignment_history(silver(spark, data_dir))


def multi_patient_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.multi_patient_devices(silver(spark, data_dir))


def multi_device_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.multi_device_patients(silver(spark, data_dir))


def device_model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered model names, their base model and whether a firmware suffix is attached."""
    return fleet.device_model_variants(exports(spark, data_dir))


def patient_device_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.patient_device_linkage(silver(spark, data_dir))


# --- privacy ------------------------------------------------------------------

RETENTION_AS_OF = "2026-03-01"
RETENTION_CUTOFF = "2026-01-15"
SECOND_RUN_FROM = "2026-03-01T00:00:00Z"


def salted_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.pseudonyms(exports(spark, data_dir), salt_for(spark))


def identity_salt_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.salt_rotation(clean(spark, data_dir), salt_for(spark), new_salt_for(spark))


def research_consent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.research_consent_sessions(silver(spark, data_dir), read_table(spark, data_dir, CONSENT_TABLE), salt_for(spark))


def consent_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.consent_coverage(silver(spark, data_dir), read_table(spark, data_dir, CONSENT_TABLE), salt_for(spark))


def quasi_identifier_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.masked_sessions(silver(spark, data_dir), salt_for(spark))


# --- table-maintaining privacy and audit stages -------------------------------


def quarantine_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate run twice over the same bronze; the quarantine holds each reject once."""
    lake = run_lake(spark, "quarantine")
    b = bronze(spark, data_dir)
    for _ in range(2):
        try:
            medallion.quality_gate(b, lake)
        except QualityGateError:
            pass
    return lake.read(spark, *medallion.QUARANTINE_TABLE).drop(medallion.LANDED_ON)


def identity_map_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two merges into a new map: rows landed before the cutoff, then all clean rows."""
    lake = run_lake(spark, "identity")
    c = clean(spark, data_dir)
    medallion.merge_identity_map(c.where(F.col("_ingested_at_utc") < F.lit(SECOND_RUN_FROM).cast("timestamp")), lake, salt_for(spark))
    medallion.merge_identity_map(c, lake, salt_for(spark))
    return lake.read(spark, *medallion.IDENTITY_TABLE)


def _full_lake(spark: SparkSession, data_dir: str, job: str):
    """Bronze, quarantine, clean, identity map, silver and gold written into a fresh lake.

    The gate is run without its abort threshold: these jobs work on whatever
    the clean rows are, and the gate decision itself is the quality gate's.
    """
    lake = run_lake(spark, job)
    lake.overwrite(bronze(spark, data_dir), *medallion.BRONZE_TABLE)
    medallion.run_after_ingest(spark, lake, salt_for(spark), threshold=1.0)
    return lake


def erasure_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply approved erasure requests across every layer; returns silver sessions after it."""
    from somnolake.plans.erasure import apply_erasure

    lake = _full_lake(spark, data_dir, "erasure")
    apply_erasure(spark, lake, read_table(spark, data_dir, ERASURE_TABLE))
    return lake.read(spark, *medallion.SILVER_SESSIONS_TABLE)


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut silver, silver events and gold to the retention period; returns silver sessions."""
    from somnolake.plans.erasure import apply_retention

    lake = _full_lake(spark, data_dir, "retention")
    apply_retention(spark, lake, RETENTION_AS_OF)
    return lake.read(spark, *medallion.SILVER_SESSIONS_TABLE)


def lasting_erasure_and_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after two arrivals of files, with erasures and a retention cut between them.

    What the first run removed stays away when the second rebuilds every layer.
    """
    from somnolake.plans.erasure import apply_erasure, apply_retention
    from somnolake.streaming.bronze import store_batch

    lake, rows = run_lake(spark, "lasting_erasure"), bronze(spark, data_dir)
    early = F.col("_ingested_at_utc") < F.lit(SECOND_RUN_FROM).cast("timestamp")
    store_batch(rows.where(early), 0, lake)
    medallion.run_after_ingest(spark, lake, salt_for(spark), threshold=1.0)
    apply_erasure(spark, lake, read_table(spark, data_dir, ERASURE_TABLE))
    apply_retention(spark, lake, RETENTION_CUTOFF, retention_days=0)
    store_batch(rows.where(~early), 1, lake)
    medallion.run_after_ingest(spark, lake, salt_for(spark), threshold=1.0)
    return lake.read(spark, *medallion.SILVER_SESSIONS_TABLE)


def patient_identity_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every layer of a lake moved to repaired patient keys; what that changed for each patient."""
    lake = run_lake(spark, "identity_repair")
    lake.overwrite(clean(spark, data_dir), *medallion.CLEAN_TABLE)
    return medallion.repair_identities(spark, lake, salt_for(spark))


def silver_release_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named silver table after a release with device, local and UTC start times replaced it."""
    lake, rows = run_lake(spark, "silver_release"), clean(spark, data_dir)
    lake.overwrite(silver_sessions(rows, salt_for(spark)), *medallion.SILVER_SESSIONS_TABLE)
    lake.overwrite(silver_sessions_with_clocks(rows, salt_for(spark)), *medallion.SILVER_SESSIONS_TABLE)
    return spark.table(lake.name(*medallion.SILVER_SESSIONS_TABLE))


def safe_harbor_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consented sessions for sharing outside the organisation, without identifiers or dates."""
    return extracts.safe_harbor_extract(spark, run_lake(spark, "safe_harbor"), research_consent_sessions(spark, data_dir))


def ehr_results_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the second of two exports to the health record system sends."""
    lake, rows, salt = run_lake(spark, "results_delta"), clean(spark, data_dir), salt_for(spark)
    medallion.merge_identity_map(rows, lake, salt)
    early = rows.where(F.col("_ingested_at_utc") < F.lit(SECOND_RUN_FROM).cast("timestamp"))
    extracts.export_results(spark, lake, silver_sessions(early, salt))
    return extracts.export_results(spark, lake, silver_sessions(rows, salt))


def reidentify_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend rows with the real identifier, written to the restricted database and audited."""
    from somnolake.plans.erasure import reidentify_to_restricted

    lake = _full_lake(spark, data_dir, "reidentify")
    reidentify_to_restricted(spark, lake, requested_by="clinical-review")
    return lake.read(spark, RESTRICTED, "patient_ahi_trend_identified")


def daily_counts_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer counts of a full run whose bronze is the delivered-record table."""
    lake = _full_lake(spark, data_dir, "daily")
    return medallion.layer_row_counts(spark, lake)



# --- incremental and streaming jobs over the delivered-record table -----------


def late_data_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sessions folded in one landing day at a time; equals a full rebuild."""
    from somnolake.streaming.upsert import SilverUpsert, fold_by_landing_day

    lake = run_lake(spark, "late_upsert")
    return fold_by_landing_day(clean(spark, data_dir), SilverUpsert(lake, salt_for(spark)))


def incremental_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each weekly run changed, when every run reads only the rows landed in its week."""
    from somnolake.plans.incremental import weekly_runs

    return weekly_runs(bronze(spark, data_dir), run_lake(spark, "incremental"), salt_for(spark))


def stream_desaturation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for deep oxygen drops, raised by a stream over the delivered records."""
    from somnolake.sources.exports import read_exports_stream
    from somnolake.streaming.alerts import ALERTS, raise_alerts

    configure(spark)
    lake = run_lake(spark, "desaturation_alerts")
    raise_alerts(exports_as_bronze(read_exports_stream(spark, data_dir)), lake, salt_for(spark))
    return lake.read(spark, *ALERTS).drop("epoch")


def _stream_table(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    from somnolake.sources.exports import read_exports_stream
    from somnolake.streaming.consumers import start_complete_table

    configure(spark)
    lake = run_lake(spark, name)
    path = lake.path("gold", name)
    start_complete_table(build(read_exports_stream(spark, data_dir)), path, lake.checkpoint(name))
    return spark.read.parquet(path)


def stream_fleet_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device last session and deliveries, maintained by a streaming aggregation."""
    from somnolake.streaming.consumers import fleet_last_seen

    return _stream_table(spark, data_dir, "fleet_last_seen", fleet_last_seen)


def stream_hourly_landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly landed records per model, maintained by a streaming window aggregation."""
    from somnolake.streaming.consumers import hourly_landing_counts

    return _stream_table(spark, data_dir, "hourly_landing_counts", hourly_landing_counts)


# --- models -------------------------------------------------------------------


def ahi_forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-7-night mean AHI forecasts for held-out patients."""
    s = silver(spark, data_dir)
    w = Window.partitionBy("patient_key").orderBy(F.unix_seconds("session_start_utc")).rangeBetween(
        -gold.TREND_SPAN_SECONDS, 0
    )
    return models.ahi_forecast(s.withColumn("ahi_7night_avg", round_half_up(F.avg("ahi").over(w), 2)))


def nonadherence_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of falling below 70% four-hour adherence over the next 30 nights, per patient."""
    return models.nonadherence_risk(silver(spark, data_dir))


def titration_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Therapy pressure per patient that keeps AHI and mask leak low, from the nights so far."""
    return titration.recommend_pressure(silver(spark, data_dir))


def patient_phenotype_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means phenotypes of patient therapy profiles."""
    c = clean(spark, data_dir)
    s = silver_sessions(c, salt_for(spark))
    return models.phenotype_clusters(s, ev.surviving_events(silver_events(c, salt_for(spark)), s))


def leak_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose mask leak is unusual for their own device."""
    return models.leak_anomalies(silver(spark, data_dir))

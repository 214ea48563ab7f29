"""Erasure, retention and re-identification applied to the stored layers.

These stages replace stored tables by new releases; run them while no other
stage writes to the lake.  What they remove stays away: erased patients are
remembered by a hash that bronze ingestion checks, and silver builds respect
the retention cut-off.  The files of older releases still hold the removed rows
until the storage's lifecycle rule deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.plans import extracts, gold, incremental, medallion, privacy
from somnolake.sources.tables import AUDIT, RESTRICTED, Lake
from somnolake.streaming.admission import HELD_LINES
from somnolake.streaming.alerts import ALERTS
from somnolake.streaming.epochs import EPOCH

ERASURE_LOG = (AUDIT, "erasure_log")
REIDENTIFICATION_LOG = (AUDIT, "reidentification_log")
IDENTIFIED_TREND = (RESTRICTED, "patient_ahi_trend_identified")

#: All stored tables with rows about single patients but the identity map, and what they are partitioned by.
PATIENT_TABLES = {
    medallion.BRONZE_TABLE: [EPOCH],
    medallion.BACKFILL_TABLE: [],
    medallion.CLEAN_TABLE: [],
    medallion.QUARANTINE_TABLE: [medallion.LANDED_ON],
    medallion.SILVER_SESSIONS_TABLE: [],
    medallion.SILVER_EVENTS_TABLE: [],
    medallion.COMPLIANCE_TABLE: [],
    medallion.TREND_TABLE: [],
    medallion.KEY_LINKS: [],
    IDENTIFIED_TREND: [],
    extracts.SUBJECT_CODES: [],
    extracts.RESULTS_SENT: [],
    extracts.RESULTS_DELTA: [],
    incremental.REJECTED_RUNS: [incremental.RUN],
    incremental.CLEAN_RUNS: [incremental.DAY, incremental.RUN],
    incremental.SESSION_DAYS: [incremental.DAY],
    incremental.EVENT_RUNS: [incremental.RUN],
    incremental.TREND_DAYS: [incremental.DAY],
    HELD_LINES: [EPOCH],
    ALERTS: [EPOCH],
}


def without_patients(rows: DataFrame, keys: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of a stored table about patients who are not erased, by identifier or pseudonym."""
    if "patient_id" in rows.columns:
        return privacy.without_identifiers(rows, requests)
    return privacy.without_keys(rows, keys)


def apply_erasure(spark: SparkSession, lake: Lake, requests: DataFrame) -> DataFrame:
    """Remove every patient named by an approved or completed erasure request.

    The patients' hashes are stored first, so that rows landing later stay out.
    All ``PATIENT_TABLES`` drop rows whose identifier matches after trimming and
    upper-casing, or whose pseudonym is that of a matching identity-map row;
    fleet health is rebuilt from the remaining sessions.  Each applied request is
    logged once in ``audit.erasure_log``.  The identity map, which finds the
    keys, is rewritten last, so a run that was interrupted can be repeated.
    Returns the audit rows of this run.
    """
    identity = lake.read(spark, *medallion.IDENTITY_TABLE)
    keys = privacy.erased_keys(identity, requests)
    if lake.exists(spark, *medallion.KEY_LINKS):
        links = lake.read(spark, *medallion.KEY_LINKS).join(keys, "patient_key", "left_semi")
        keys = keys.union(links.select("old_patient_key")).distinct()
    keys = keys.checkpoint(eager=True)
    applied = requests.where(
        F.col("request_type").isin(*privacy.ERASURE_TYPES) & F.col("status").isin(*privacy.ERASURE_STATUSES)
    )
    matched = identity.join(privacy.erased_identifiers(requests), privacy.normalized_identifier() == F.col("_erased_id"))
    per_request = (
        applied.withColumn("_erased_id", privacy.normalized_identifier())
        .join(matched.groupBy("_erased_id").agg(F.count(F.lit(1)).alias("keys_erased")), "_erased_id", "left")
        .select(
            "request_id",
            "request_type",
            "status",
            "received_at_utc",
            F.coalesce("keys_erased", F.lit(0)).cast("bigint").alias("keys_erased"),
            F.current_timestamp().alias("applied_at_utc"),
        )
    )
    if lake.exists(spark, *ERASURE_LOG):
        per_request = per_request.join(lake.read(spark, *ERASURE_LOG).select("request_id"), "request_id", "left_anti")
    per_request = per_request.checkpoint(eager=True)
    erased = privacy.erased_identifiers(requests).select(F.sha2("_erased_id", 256).alias("patient_hash"))
    lake.insert_only_merge(erased, *medallion.ERASED_PATIENTS, key="patient_hash")
    for table, partition_by in PATIENT_TABLES.items():
        if lake.exists(spark, *table):
            layout = {"bucket_by": medallion.silver_bucketing(spark)} if table == medallion.SILVER_SESSIONS_TABLE else {}
            partition_by = [c for c in partition_by if c in lake.read(spark, *table).columns]
            lake.rewrite(spark, *table, lambda df: without_patients(df, keys, requests), partition_by=partition_by, **layout)
    if lake.exists(spark, *incremental.SESSION_DAYS):
        days = incremental.device_days(lake.read(spark, *incremental.SESSION_DAYS))
        lake.overwrite(days, *incremental.DEVICE_DAYS, partition_by=[incremental.DAY])
    _rebuild_fleet(spark, lake)
    lake.append(per_request, *ERASURE_LOG)
    lake.rewrite(spark, *medallion.IDENTITY_TABLE, lambda df: privacy.without_keys(df, keys))
    return per_request


def apply_retention(spark: SparkSession, lake: Lake, as_of: str, retention_days: int = privacy.RETENTION_DAYS) -> None:
    """Drop sessions dated before ``as_of - retention_days`` from silver and gold, now and in later builds."""
    cutoff = spark.range(1).select(
        privacy.retention_cutoff(as_of, retention_days).alias("cutoff_date"), F.current_timestamp().alias("applied_at_utc")
    )
    lake.append(cutoff, *medallion.RETENTION_LOG)
    lake.rewrite(
        spark,
        *medallion.SILVER_SESSIONS_TABLE,
        lambda df: privacy.retain(df, as_of, retention_days),
        bucket_by=medallion.silver_bucketing(spark),
    )
    lake.rewrite(spark, *medallion.SILVER_EVENTS_TABLE, lambda df: privacy.retain(df, as_of, retention_days))
    for table in (medallion.COMPLIANCE_TABLE, medallion.TREND_TABLE):
        lake.rewrite(
            spark, *table, lambda df: privacy.retain(df, as_of, retention_days, date_column="session_date")
        )
    _rebuild_fleet(spark, lake)


def _rebuild_fleet(spark: SparkSession, lake: Lake) -> None:
    silver = lake.table(spark, *medallion.SILVER_SESSIONS_TABLE)
    lake.overwrite(gold.fleet_health(silver), *medallion.FLEET_TABLE)


def reidentify_to_restricted(spark: SparkSession, lake: Lake, requested_by: str) -> None:
    """Write the identified trend to the restricted database and log the access."""
    trend = lake.read(spark, *medallion.TREND_TABLE)
    identity = lake.read(spark, *medallion.IDENTITY_TABLE)
    lake.overwrite(privacy.reidentify(trend, identity), *IDENTIFIED_TREND)
    rows = lake.read(spark, *IDENTIFIED_TREND).count()
    log = spark.createDataFrame([(requested_by, IDENTIFIED_TREND[1], rows)], "requested_by string, target string, row_count bigint")
    lake.append(log.withColumn("accessed_at_utc", F.current_timestamp()), *REIDENTIFICATION_LOG)

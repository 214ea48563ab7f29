"""Pseudonyms, consent, erasure, retention, masking and authorised re-identification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.clinical import trim_spaces
from somnolake.functions.hashing import salted_hash
from somnolake.functions.timestamps import utc_date

RETENTION_DAYS = 45
ERASURE_TYPES = ("erasure",)
ERASURE_STATUSES = ("approved", "completed")


def pseudonyms(df: DataFrame, salt: str, id_column: str = "patient_id") -> DataFrame:
    """Each distinct non-NULL identifier (exact text) with its salted pseudonym."""
    ids = df.select(id_column).where(F.col(id_column).isNotNull()).distinct()
    return ids.select(id_column, salted_hash(id_column, salt).alias("patient_key"))


def salt_rotation(df: DataFrame, old_salt: str, new_salt: str, id_column: str = "patient_id") -> DataFrame:
    """Old-salt pseudonym to new-salt pseudonym for each distinct identifier; no identifier column."""
    if old_salt == new_salt:
        raise ValueError("the new salt must differ from the old one")
    ids = df.select(id_column).where(F.col(id_column).isNotNull()).distinct()
    return ids.select(
        salted_hash(id_column, old_salt).alias("old_patient_key"),
        salted_hash(id_column, new_salt).alias("new_patient_key"),
    )


def _covering(silver: DataFrame, consents: DataFrame, salt: str, scopes: list[str], how: str = "inner") -> DataFrame:
    """Silver rows joined to the consents of the given scopes that cover their start.

    Equi-join on the pseudonym, then the device and time conditions.  A
    consent whose revocation precedes its grant covers nothing.
    """
    c = consents.select(
        salted_hash("patient_id", salt).alias("_ck"),
        F.lower("scope").alias("_scope"),
        F.col("device_id").alias("_cdev"),
        F.col("granted_at_utc").alias("_granted"),
        F.col("revoked_at_utc").alias("_revoked"),
        F.col("consent_id").alias("_cid"),
        F.col("consent_version").alias("_cver"),
    ).where(F.col("_scope").isin(scopes))
    start = F.col("session_start_utc")
    cond = (
        (F.col("patient_key") == F.col("_ck"))
        & (F.col("_cdev").isNull() | (F.col("_cdev") == F.col("device_id")))
        & (F.col("_granted") <= start)
        & (F.col("_revoked").isNull() | (F.col("_revoked") > start))
    )
    return silver.join(c, cond, how)


def research_consent_sessions(silver: DataFrame, consents: DataFrame, salt: str) -> DataFrame:
    """Silver rows covered by an active research consent at session start.

    Adds the version of the covering consent granted last (ties: greatest
    consent id).  The pick is a window partitioned by the patient first, so
    it reuses the join's partitioning.
    """
    j = _covering(silver, consents, salt, ["research"])
    w = Window.partitionBy("patient_key", "device_id", "session_start_utc").orderBy(
        F.col("_granted").desc(), F.col("_cid").desc()
    )
    return (
        j.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*silver.columns, F.col("_cver").alias("consent_version"))
    )


def consent_coverage(silver: DataFrame, consents: DataFrame, salt: str) -> DataFrame:
    """Per silver patient: sessions, those covered by clinical / research consent, uncovered."""
    sessions = silver.select("patient_key", "device_id", "session_start_utc")
    covered = {scope: F.coalesce(F.bool_or(F.col("_scope") == scope), F.lit(False)) for scope in ("clinical", "research")}
    return (
        _covering(sessions, consents, salt, list(covered), how="left")
        .groupBy(*sessions.columns)
        .agg(*[flag.alias(scope) for scope, flag in covered.items()])
        .groupBy("patient_key")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("clinical").alias("clinical_covered"),
            F.count_if("research").alias("research_covered"),
            F.count_if(~F.col("clinical")).alias("uncovered"),
        )
    )


def normalized_identifier(c: str = "patient_id"):
    """Identifier compared for erasure: trimmed and upper-cased, so every spelling matches."""
    return F.upper(trim_spaces(c))


def erased_identifiers(requests: DataFrame) -> DataFrame:
    """Normalized identifiers named by approved or completed erasure requests."""
    return (
        requests.where(F.col("request_type").isin(*ERASURE_TYPES) & F.col("status").isin(*ERASURE_STATUSES))
        .select(normalized_identifier().alias("_erased_id"))
        .distinct()
    )


def erased_keys(identity_map: DataFrame, requests: DataFrame) -> DataFrame:
    """Pseudonyms of every identity-map row whose identifier matches an erasure request."""
    ids = erased_identifiers(requests)
    return (
        identity_map.join(ids, normalized_identifier() == F.col("_erased_id"), "left_semi")
        .select("patient_key")
        .distinct()
    )


def without_keys(df: DataFrame, keys: DataFrame, key: str = "patient_key") -> DataFrame:
    """Rows whose ``key`` is not among ``keys`` (column order kept)."""
    return df.join(keys.select(key), key, "left_anti").select(*df.columns)


def without_identifiers(df: DataFrame, requests: DataFrame, id_column: str = "patient_id") -> DataFrame:
    """Rows whose raw identifier (normalized) is not named by an erasure request."""
    ids = erased_identifiers(requests)
    return df.join(ids, normalized_identifier(id_column) == F.col("_erased_id"), "left_anti")


def without_erased_patients(df: DataFrame, erased: DataFrame, id_column: str = "patient_id") -> DataFrame:
    """Rows of patients whose normalized identifier has no hash among ``erased`` (patient_hash)."""
    return df.join(erased, F.sha2(normalized_identifier(id_column), 256) == F.col("patient_hash"), "left_anti")


def retention_cutoff(as_of: str, retention_days: int = RETENTION_DAYS):
    return F.date_sub(F.lit(as_of).cast("date"), retention_days)


def retain(df: DataFrame, as_of: str, retention_days: int = RETENTION_DAYS, date_column: str | None = None,
           ts_column: str = "session_start_utc") -> DataFrame:
    """Rows whose UTC session date is on or after ``as_of - retention_days``."""
    d = F.col(date_column) if date_column else utc_date(ts_column)
    return df.where(d >= retention_cutoff(as_of, retention_days))


def masked_sessions(silver: DataFrame, salt: str) -> DataFrame:
    """Analyst view: pseudonyms, day and measures only; no raw ids, zones, lineage or exact times."""
    return silver.select(
        "patient_key",
        salted_hash("device_id", salt).alias("device_key"),
        utc_date("session_start_utc").alias("session_date"),
        "duration_minutes",
        "ahi",
        "avg_spo2_pct",
        "min_spo2_pct",
        "leak_rate_avg_lpm",
        "mask_type",
        "device_model",
    )


def reidentify(trend: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Attach the real identifier to trend rows through the restricted map (equi-join)."""
    return trend.join(identity_map.select("patient_id", "patient_key"), "patient_key").select(
        "patient_id", "patient_key", "session_date", "ahi", "ahi_7night_avg", "severity_label_device"
    )

"""Erasure and retention reach every stored layer."""

import os

import pytest
from pyspark.sql import functions as F

from somnolake import jobs
from somnolake.functions.hashing import salted_hash
from somnolake.plans import medallion, privacy
from somnolake.plans.erasure import ERASURE_LOG, IDENTIFIED_TREND, apply_erasure, apply_retention, reidentify_to_restricted
from somnolake.sources.exports import ERASURE_TABLE, read_table
from somnolake.sources.tables import Lake
from tests.helpers import bronze


def _lake(spark, data_dir, root):
    lake = Lake(root, prefix=os.path.basename(root) + "_")
    lake.overwrite(jobs.bronze(spark, data_dir), *medallion.BRONZE_TABLE)
    medallion.run_after_ingest(spark, lake, jobs.SALT, threshold=1.0)
    return lake


def test_erasure_removes_patients_everywhere(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    lake = _lake(spark, d, str(tmp_path / "erase"))
    requests = read_table(spark, d, ERASURE_TABLE)
    erased = {r._erased_id for r in privacy.erased_identifiers(requests).collect()}
    keys = {r.patient_key for r in privacy.erased_keys(lake.read(spark, *medallion.IDENTITY_TABLE), requests).collect()}
    assert keys, "the tables hold at least one erasable patient"
    reidentify_to_restricted(spark, lake, "tester")
    log = apply_erasure(spark, lake, requests)
    for table in (medallion.BRONZE_TABLE, medallion.CLEAN_TABLE, medallion.QUARANTINE_TABLE, medallion.IDENTITY_TABLE):
        ids = {r[0] for r in lake.read(spark, *table).select(privacy.normalized_identifier()).distinct().collect()}
        assert not ids & erased, table
    for table in (medallion.SILVER_SESSIONS_TABLE, medallion.SILVER_EVENTS_TABLE, medallion.COMPLIANCE_TABLE, medallion.TREND_TABLE, IDENTIFIED_TREND):
        assert lake.read(spark, *table).where(F.col("patient_key").isin(list(keys))).count() == 0, table
    applied = requests.where(F.col("request_type").isin("erasure") & F.col("status").isin("approved", "completed")).count()
    assert log.count() == applied == lake.read(spark, *ERASURE_LOG).count()
    fleet = lake.read(spark, *medallion.FLEET_TABLE).agg(F.sum("total_sessions")).first()[0]
    assert fleet == lake.read(spark, *medallion.SILVER_SESSIONS_TABLE).count()
    before = lake.read(spark, *medallion.SILVER_SESSIONS_TABLE).count()
    apply_erasure(spark, lake, requests)
    assert lake.read(spark, *medallion.SILVER_SESSIONS_TABLE).count() == before
    assert lake.read(spark, *ERASURE_LOG).count() == applied


def test_retention_cuts_silver_events_and_gold(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    lake = _lake(spark, d, str(tmp_path / "retain"))
    apply_retention(spark, lake, "2026-03-01", 45)
    cutoff = "2026-01-15"
    s = lake.read(spark, *medallion.SILVER_SESSIONS_TABLE)
    assert s.where(F.to_date("session_start_utc") < cutoff).count() == 0 and s.count() > 0
    e = lake.read(spark, *medallion.SILVER_EVENTS_TABLE)
    assert e.where(F.to_date("session_start_utc") < cutoff).count() == 0
    for table in (medallion.COMPLIANCE_TABLE, medallion.TREND_TABLE):
        assert lake.read(spark, *table).where(F.col("session_date") < cutoff).count() == 0
    n = s.count()
    apply_retention(spark, lake, "2026-03-01", 45)
    assert lake.read(spark, *medallion.SILVER_SESSIONS_TABLE).count() == n
    assert lake.table(spark, *medallion.SILVER_SESSIONS_TABLE).count() == n

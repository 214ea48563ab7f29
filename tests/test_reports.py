"""Jobs without exact SQL: error bounds, brute force, laws and held-out accuracy."""

import math
import os
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from somnolake import jobs
from somnolake.functions.timezones import is_valid_region_zone, local_wall_clock
from somnolake.plans import models

from .conftest import duck_rows


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(values, v, p, tol=0.01):
    vals = sorted(values)
    n = len(vals)
    exact = math.ceil(p * n)
    ranks = [i + 1 for i, x in enumerate(vals) if x == v]
    return bool(ranks) and min(abs(r - exact) for r in ranks) <= max(tol * n, 1)


def test_approx_ahi_percentiles_within_rank_error(spark, sf):
    silver = jobs.silver(spark, sf).where(~F.isnan("ahi")).select("device_model", "mask_type", "ahi").collect()
    groups = {}
    for r in silver:
        groups.setdefault((r.device_model, r.mask_type), []).append(r.ahi)
    out = jobs.approx_ahi_percentiles(spark, sf).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.device_model, r.mask_type)]
        assert r.sessions == len(vals)
        for p, v in ((0.5, r.ahi_p50), (0.9, r.ahi_p90), (0.99, r.ahi_p99)):
            assert _rank_ok(vals, v, p)


def test_export_latency_within_rank_error(spark, sf):
    out = jobs.export_latency_stats(spark, sf).collect()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for r in out:
        cond = "device_model IS NULL" if r.device_model is None else f"device_model = '{r.device_model}'"
        _, rows = duck_rows(
            "SELECT (epoch_us(landed_at_utc) - epoch_us(try_cast(session_end_utc AS TIMESTAMPTZ))) / 3600000000.0 "
            f"FROM device_exports WHERE {cond} AND try_cast(session_end_utc AS TIMESTAMPTZ) IS NOT NULL",
            sf,
        )
        vals = [x[0] for x in rows]
        assert r.records == len(vals)
        assert r.max_hours == pytest.approx(max(vals), abs=1e-6)
        for p, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            assert _rank_ok([round(x, 6) for x in vals], round(v, 6), p)


def test_approx_daily_active_patients_bounds(spark, sf):
    exact = {
        r.d: (r.n, r.p)
        for r in jobs.silver(spark, sf)
        .groupBy(F.to_date("session_start_utc").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("patient_key").alias("p"))
        .collect()
    }
    out = jobs.approx_daily_active_patients(spark, sf).collect()
    assert len(out) == len(exact)
    good = sum(1 for r in out if abs(r.active_patients_approx - exact[r.session_date][1]) <= 0.05 * exact[r.session_date][1])
    assert good >= 0.95 * len(out)
    assert all(r.active_patients_approx <= r.sessions == exact[r.session_date][0] for r in out)


def test_timezone_validity(spark):
    df = spark.createDataFrame(
        [("America/Chicago",), ("Pacific/Honolulu",), ("america/new_york",), ("America/Chicgo",), ("EST",), ("UTC-5",), ("",), (None,)],
        "z string",
    )
    assert [r[0] for r in df.select(is_valid_region_zone("z")).collect()] == [True, True, False, False, False, False, False, None]


def test_local_wall_clock_follows_daylight_saving(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 1, 10, 3, 0), "America/New_York"), (datetime(2026, 3, 9, 3, 0), "America/New_York"), (datetime(2026, 3, 9, 3, 0), "America/Chicgo")],
        "t timestamp, z string",
    )
    out = [r[0] for r in df.select(local_wall_clock("t", "z")).collect()]
    assert out == [datetime(2026, 1, 9, 22, 0), datetime(2026, 3, 8, 23, 0), None]


def test_timezone_report_counts(spark, sf):
    out = {r.patient_timezone: r for r in jobs.timezone_validity_report(spark, sf).collect()}
    _, rows = duck_rows(
        "SELECT patient_timezone, count(*), count(DISTINCT patient_id) FROM device_exports GROUP BY 1", sf
    )
    assert {k: (v.records, v.patients) for k, v in out.items()} == {r[0]: (r[1], r[2]) for r in rows}
    assert out["America/New_York"].valid is True and out.get("America/Chicgo") is None or out["America/Chicgo"].valid is False


def test_identity_map_laws(spark, sf):
    m = jobs.identity_map_merge(spark, sf)
    ids = {r.patient_id for r in jobs.clean(spark, sf).select("patient_id").distinct().collect()}
    rows = m.collect()
    assert {r.patient_id for r in rows} == ids and len(rows) == len(ids)
    assert m.select("patient_key").distinct().count() == len(rows)
    early = {
        r.patient_id
        for r in jobs.clean(spark, sf).where(F.col("_ingested_at_utc") < F.lit("2026-03-01T00:00:00Z").cast("timestamp")).collect()
    }
    times = {r.patient_id: r._created_at_utc for r in rows}
    later = [times[p] for p in ids - early]
    if later:
        assert max(times[p] for p in early) < min(later)


def test_linkage_equals_union_find(spark, sf):
    pairs = {(r.patient_key, r.device_id) for r in jobs.silver(spark, sf).select("patient_key", "device_id").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for p, d in pairs:
        parent[find(("patient", p))] = find(("device", d))
    comp = {}
    for node in list(parent):
        comp.setdefault(find(node), []).append(node)
    expected = set()
    for members in comp.values():
        smallest = min(n[1] for n in members if n[0] == "device")
        for kind, name in members:
            expected.add((name, kind, smallest, len(members)))
    got = {tuple(r) for r in jobs.patient_device_linkage(spark, sf).collect()}
    assert got == expected


def test_leak_anomalies_equal_brute_force(spark, sf):
    s = jobs.silver(spark, sf).select("device_id", "session_start_utc", "leak_rate_avg_lpm").collect()
    by_dev = {}
    for r in s:
        if r.leak_rate_avg_lpm is not None:
            by_dev.setdefault(r.device_id, []).append(r)
    expected = set()
    for dev, rs in by_dev.items():
        for r in rs:
            others = [o.leak_rate_avg_lpm for o in rs if o is not r]
            if len(others) < 5:
                continue
            mean = sum(others) / len(others)
            sd = math.sqrt(sum((x - mean) ** 2 for x in others) / (len(others) - 1))
            if sd > 0 and r.leak_rate_avg_lpm - mean > 5.0 and (r.leak_rate_avg_lpm - mean) / sd > 3.0:
                expected.add((dev, r.session_start_utc))
    got = {(r.device_id, r.session_start_utc) for r in jobs.leak_anomaly_detection(spark, sf).collect()}
    assert got == expected


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_forecast_beats_seven_night_mean_on_held_out_patients(spark, data_root, table_set):
    from pyspark.sql import Window

    from somnolake.functions.clinical import round_half_up

    d = os.path.join(data_root, table_set)
    s = jobs.silver(spark, d)
    w = Window.partitionBy("patient_key").orderBy(F.unix_seconds("session_start_utc")).rangeBetween(-518400, 0)
    ex = models.forecast_examples(s.withColumn("ahi_7night_avg", round_half_up(F.avg("ahi").over(w), 2))).where(models.held_out())
    pred = jobs.ahi_forecast_next_week(spark, d)
    assert pred.count() == ex.count()
    j = ex.join(pred, ["patient_key", "session_date"]).where(~F.isnan("target") & ~F.isnan("avg7"))
    r = j.agg(
        F.avg(F.abs(F.col("predicted_ahi") - F.col("target"))).alias("model"),
        F.avg(F.abs(F.col("avg7") - F.col("target"))).alias("base"),
    ).first()
    assert r.model <= r.base


def test_unsupervised_and_risk_models_cover_every_patient(spark, sf):
    patients = jobs.silver(spark, sf).select("patient_key").distinct().count()
    risk = jobs.nonadherence_risk_model(spark, sf)
    assert risk.count() == patients
    assert risk.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    clusters = jobs.patient_phenotype_clusters(spark, sf)
    assert clusters.count() == patients
    assert clusters.select("phenotype").distinct().count() <= 4


def test_nonadherence_model_ranks_held_out_patients(spark, data_root):
    auc = models.nonadherence_holdout_auc(jobs.silver(spark, os.path.join(data_root, "sf0.1")))
    assert auc > 0.6


def test_patients_who_stop_therapy_are_examples_up_to_their_last_night(spark):
    nights = [("stopped", d) for d in range(40)] + [("steady", d) for d in range(100)]
    silver = spark.createDataFrame(nights, "patient_key string, d int").select(
        "patient_key", F.expr("timestamp'2026-01-01 22:00:00' + make_dt_interval(d)").alias("session_start_utc"), F.lit(400).alias("duration_minutes")
    )
    examples = models.nonadherence_examples(silver)
    complete = {p: {r.as_of_date: r._next_used for r in examples.where("_next_days = 30").collect() if r.patient_key == p} for p in ("stopped", "steady")}
    assert len(complete["stopped"]) == 40 and complete["stopped"][max(complete["stopped"])] == 0
    assert len(complete["steady"]) == 70 and set(complete["steady"].values()) == {30}

"""Skew-safe sequence operators, graph components and device reports against brute force."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from somnolake.functions.timestamps import utc_date
from somnolake.operators.graph import bipartite_components
from somnolake.operators.sequences import previous_values, running_max_before, running_sum, with_trailing_rows
from somnolake.plans import fleet


def _sessions(spark, n=300, seed=3):
    """Made-up sessions: one hot device shared by many patients, a few ordinary ones."""
    rnd = random.Random(seed)
    base = datetime(2026, 1, 5, 21)
    rows = []
    for i in range(n):
        dev = "DEV-00000000" if rnd.random() < 0.5 else f"DEV-{rnd.randint(1, 6):08X}"
        pat = f"p{rnd.randint(1, 12)}"
        start = base + timedelta(days=rnd.randint(0, 20), minutes=rnd.randint(0, 600))
        end = start + timedelta(minutes=rnd.randint(30, 700))
        rows.append((f"r{i}", dev, pat, start, end, float(rnd.randint(0, 60))))
    return spark.createDataFrame(
        rows, "record_id string, device_id string, patient_key string, session_start_utc timestamp, session_end_utc timestamp, leak_rate_avg_lpm double"
    )


def test_two_level_operators_equal_plain_windows(spark):
    s = _sessions(spark)
    order = ["session_start_utc", "patient_key", "record_id"]
    day = utc_date("session_start_utc")
    w = Window.partitionBy("device_id").orderBy(*order)
    expected = s.select(
        "record_id",
        F.lag("patient_key").over(w).alias("prev"),
        F.lead("session_start_utc").over(w).alias("next"),
        F.sum("leak_rate_avg_lpm").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("csum"),
        F.max("session_end_utc").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("pmax"),
    )
    got = previous_values(s, ["device_id"], order, ["patient_key"], day)
    got = previous_values(got, ["device_id"], order, ["session_start_utc"], day, prefix="next_", descending=True)
    got = running_sum(got, ["device_id"], order, "leak_rate_avg_lpm", day, "csum")
    got = running_max_before(got, ["device_id"], order, "session_end_utc", day, "pmax")
    got = got.select("record_id", F.col("prev_patient_key").alias("prev"), F.col("next_session_start_utc").alias("next"), "csum", "pmax")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_blocks_see_rows_on_both_sides_of_their_edges(spark):
    rows = spark.range(1, 101).select(F.col("id").alias("n"), (F.col("id") * 37 % 11).alias("value"))
    whole, blocked = Window.orderBy("n"), Window.partitionBy("_block").orderBy("n")

    def sums(w):
        return F.sum("value").over(w.rowsBetween(-7, -1)).alias("before"), F.sum("value").over(w.rowsBetween(0, 6)).alias("after")

    dealt = with_trailing_rows(rows, F.col("n"), 7, 10, ahead=6)
    got = dealt.select("n", "_copy", *sums(blocked)).where("_copy = 0").drop("_copy")
    assert sorted(got.collect()) == sorted(rows.select("n", *sums(whole)).collect())


def test_components_equal_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"p{rnd.randint(1, 40)}", f"d{rnd.randint(1, 30):02d}") for _ in range(45)]
    df = spark.createDataFrame(edges, "patient_key string, device_id string")
    left, right = bipartite_components(df, "patient_key", "device_id")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for p, d in edges:
        parent[find(("p", p))] = find(("d", d))
    groups = {}
    for p, d in edges:
        groups.setdefault(find(("d", d)), set()).add(d)
    expected_right = {d: min(groups[find(("d", d))]) for _, d in edges}
    expected_left = {p: min(groups[find(("p", p))]) for p, _ in edges}
    assert {r.device_id: r.component for r in right.collect()} == expected_right
    assert {r.patient_key: r.component for r in left.collect()} == expected_left


def test_assignment_history_equals_brute_force(spark):
    s = _sessions(spark)
    rows = sorted(s.collect(), key=lambda r: (r.device_id, r.session_start_utc, r.patient_key, r.record_id))
    expected = []
    by_dev = {}
    for r in rows:
        by_dev.setdefault(r.device_id, []).append(r)
    for dev, seq in by_dev.items():
        runs = []
        for r in seq:
            if runs and runs[-1][0] == r.patient_key:
                runs[-1][2] += 1
            else:
                runs.append([r.patient_key, r.session_start_utc, 1])
        for i, (p, start, n) in enumerate(runs):
            nxt = runs[i + 1][1] if i + 1 < len(runs) else None
            expected.append((dev, p, start, nxt, n, nxt is None))
    got = [tuple(r) for r in fleet.device_assignment_history(s).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_overlap_flag_equals_pairwise_check(spark):
    s = _sessions(spark, n=120, seed=11)
    rows = s.collect()
    got = {r.device_id: r.overlapping for r in fleet.multi_patient_devices(s).collect()}
    for dev in got:
        seq = [r for r in rows if r.device_id == dev]
        overlap = any(
            a.patient_key != b.patient_key
            and a.session_start_utc < b.session_end_utc
            and b.session_start_utc < a.session_end_utc
            for a in seq
            for b in seq
        )
        assert got[dev] == overlap, dev

import random
from datetime import datetime, timedelta

from somnolake.plans.titration import falling_means, recommend_pressure

COLUMNS = "patient_key string, session_start_utc timestamp, pressure_95th_cmh2o double, ahi double, leak_rate_avg_lpm double"


def test_falling_means():
    assert falling_means([9.0, 5.0, 7.0, 1.0], [1, 1, 3, 1]) == [9.0, 6.5, 6.5, 1.0]
    assert falling_means([1.0, 2.0, 3.0], [1, 1, 1]) == [2.0] * 3


def test_better_than_keeping_the_pressure_on_held_out_nights(spark):
    """Invented patients whose AHI falls up to a pressure of their own; more pressure only adds leak."""
    rng, rows, held_out, present = random.Random(8), [], {}, {}
    for n in range(60):
        patient, need = f"p{n}", rng.randint(7, 13)
        night = lambda p: max(0.0, 3 + 4 * max(0, need - p) + rng.gauss(0, 2))
        for day in range(60):
            pressure = rng.randint(6, 16)
            rows.append((patient, datetime(2026, 1, 1) + timedelta(days=day), float(pressure), night(pressure), 2.0 * pressure))
        present[patient] = pressure
        held_out[patient] = {p: sum(night(p) for _ in range(20)) / 20 for p in range(4, 26)}
    rows += [("odd", datetime(2026, 1, 1), None, 5.0, 1.0), ("odd", datetime(2026, 1, 2), 9.0, float("nan"), 1.0), ("one", datetime(2026, 1, 1), 9.0, 5.0, None)]
    found = {r.patient_key: r for r in recommend_pressure(spark.createDataFrame(rows, COLUMNS)).collect()}
    one = found.pop("one")
    assert (one.present_pressure, one.recommended_pressure, one.change) == (9, 9, False) and found.keys() == held_out.keys()
    assert {p: r.present_pressure for p, r in found.items()} == present
    assert all(r.recommended_pressure <= 12 for r in found.values() if r.change)
    kept, advised = (sum(held_out[p][getattr(r, f"{which}_pressure")] for p, r in found.items()) / 60 for which in ("present", "recommended"))
    changed = [held_out[p][r.present_pressure] - held_out[p][r.recommended_pressure] for p, r in found.items() if r.change]
    assert advised < kept - 1 and sum(d > 0 for d in changed) >= 0.9 * len(changed) > 0

"""Therapy pressure per patient that keeps breathing events and mask leak low, for clinicians to review."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pressures that devices deliver, in whole cmH2O; nights outside are measuring errors.
LOWEST, HIGHEST = 4, 25
MOST_LEAK_LPM = 24.0
FEWEST_NIGHTS = 3
#: Nights at the patient's own mean that every pressure starts with, so few nights move it little.
PRIOR_NIGHTS = 2.0
WORTH_A_CHANGE = 1.0

CURVE = "patient_key string, pressure int, nights long, expected_ahi double, mean_leak double"


def pressure_sums(silver: DataFrame) -> DataFrame:
    """Sessions, AHI and leak of every patient at every whole pressure; at most 22 rows a patient."""
    pressure = F.round("pressure_95th_cmh2o").cast("int")
    known = silver.where(~F.isnan("ahi") & F.col("pressure_95th_cmh2o").between(LOWEST, HIGHEST))
    leak = F.nanvl("leak_rate_avg_lpm", F.lit(None))
    return known.groupBy("patient_key", pressure.alias("pressure")).agg(
        F.count(F.lit(1)).alias("nights"), F.sum("ahi").alias("ahi_sum"), F.avg(leak).alias("mean_leak"), F.max("session_start_utc").alias("last_used")
    )


def falling_means(values: list[float], weights: list[float]) -> list[float]:
    """The never rising sequence closest to the values: neighbours out of order share their weighted mean."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] < pools[-1][0]:
            v, w, n = pools.pop()
            total = pools[-1][1] + w
            pools[-1] = [(pools[-1][0] * pools[-1][1] + v * w) / total, total, pools[-1][2] + n]
    return [value for value, _, n in pools for _ in range(int(n))]


def response_curves(sums: DataFrame) -> DataFrame:
    """Expected AHI at every pressure that a patient has used; more pressure never worsens it."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pressure")
        usual = rows["ahi_sum"].sum() / rows["nights"].sum()
        weights = rows["nights"] + PRIOR_NIGHTS
        means = (rows["ahi_sum"] + PRIOR_NIGHTS * usual) / weights
        return rows.assign(expected_ahi=falling_means(means.tolist(), weights.tolist()))[["patient_key", "pressure", "nights", "expected_ahi", "mean_leak"]]

    return sums.groupBy("patient_key").applyInPandas(fit, CURVE)


def recommend_pressure(silver: DataFrame) -> DataFrame:
    """One row per patient: the present pressure, the recommended one and what to expect of each.

    Only pressures used in three or more sessions with a mean leak of at most
    24 L/min are considered.  The lowest one whose expected AHI is within half
    an event an hour of the best is recommended, if it is better than the
    present pressure by at least one; otherwise the present one stays.
    Sessions without AHI or pressure do not count.
    """
    sums = pressure_sums(silver)
    present = sums.groupBy("patient_key").agg(F.max_by("pressure", F.struct("last_used", "pressure")).alias("present_pressure"), F.sum("nights").alias("sessions"))
    curve = response_curves(sums)
    usable = (F.col("nights") >= FEWEST_NIGHTS) & (F.coalesce("mean_leak", F.lit(0.0)) <= MOST_LEAK_LPM)
    options = F.array_sort(F.collect_list(F.when(usable, F.struct("pressure", "expected_ahi"))))
    at_present = F.max(F.when(F.col("pressure") == F.col("present_pressure"), F.col("expected_ahi")))
    found = curve.join(present, "patient_key").groupBy("patient_key", "present_pressure", "sessions").agg(at_present.alias("expected_ahi_present"), options.alias("options"))
    best = F.array_min(F.transform("options", lambda o: o["expected_ahi"]))
    good = F.filter("options", lambda o: o["expected_ahi"] <= F.col("best") + WORTH_A_CHANGE / 2)
    found = found.withColumn("best", best).withColumn("choice", F.get(good, F.lit(0)))
    better = F.coalesce(F.col("expected_ahi_present") - F.col("choice.expected_ahi") >= WORTH_A_CHANGE, F.lit(False))
    return found.select(
        "patient_key",
        "sessions",
        "present_pressure",
        F.when(better, F.col("choice.pressure")).otherwise(F.col("present_pressure")).alias("recommended_pressure"),
        "expected_ahi_present",
        F.when(better, F.col("choice.expected_ahi")).otherwise(F.col("expected_ahi_present")).alias("expected_ahi_recommended"),
        better.alias("change"),
    )

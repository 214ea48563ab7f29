"""Therapy reports over silver sessions: nightly use, adherence, AHI trends.

All functions take silver session rows (``silver_sessions`` output) and are
pure DataFrame plans.  One identifier (an empty or a default one) may stand for
very many patients, so windows by patient alone run over nights or weeks, whose
number the calendar bounds; sequences of sessions are also split by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.clinical import AHI_BAND_LABELS, severity_band
from somnolake.functions.timestamps import hours_between, utc_date, week_start
from somnolake.functions.timezones import local_wall_clock
from somnolake.operators.sequences import previous_values, running_sum, with_trailing_rows

COMPLIANT_MINUTES = 240
ADHERENCE_WINDOW_NIGHTS = 30
ADHERENT_NIGHTS = 21  # 70% of 30 nights
SESSION_ORDER = ["session_start_utc", "device_id", "record_id"]
SESSIONS_PER_BLOCK = 4096


def _dated(silver: DataFrame) -> DataFrame:
    return silver.withColumn("session_date", utc_date("session_start_utc"))


def _month() -> Column:
    return F.trunc(utc_date("session_start_utc"), "month")


def patient_night_usage(silver: DataFrame, threshold_minutes: int = COMPLIANT_MINUTES) -> DataFrame:
    """One row per patient and UTC night: sessions, summed minutes, compliant flag."""
    return (
        _dated(silver)
        .groupBy("patient_key", "session_date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum(F.col("duration_minutes").cast("bigint")).alias("total_minutes"),
        )
        .withColumn("compliant_night", (F.col("total_minutes") >= threshold_minutes).cast("int"))
    )


def adherence_rolling(
    usage: DataFrame,
    window_nights: int = ADHERENCE_WINDOW_NIGHTS,
    min_nights: int = ADHERENT_NIGHTS,
    threshold_minutes: int = COMPLIANT_MINUTES,
    to_data_end: bool = False,
) -> DataFrame:
    """Rolling adherence on every date from a patient's first to last night, or to the last night of all patients.

    A date spine per patient (``sequence`` over the patient's own span) is
    merged with the used nights, then a range window counts the >= 4 h nights
    in [d - 29, d]; nights before the first session count as unused.
    """
    flagged = usage.select(
        "patient_key",
        F.col("session_date").alias("as_of_date"),
        (F.col("total_minutes") >= threshold_minutes).cast("int").alias("used_4h"),
    )
    last = flagged.agg(F.max("as_of_date")).scalar() if to_data_end else F.col("hi")
    spine = (
        flagged.groupBy("patient_key")
        .agg(F.min("as_of_date").alias("lo"), F.max("as_of_date").alias("hi"))
        .withColumn("hi", last)
        .select("patient_key", F.explode(F.sequence("lo", "hi")).alias("as_of_date"), F.lit(0).alias("used_4h"))
    )
    nights = flagged.unionByName(spine).groupBy("patient_key", "as_of_date").agg(F.max("used_4h").alias("used_4h"))
    w = (
        Window.partitionBy("patient_key")
        .orderBy(F.unix_date("as_of_date"))
        .rangeBetween(-(window_nights - 1), 0)
    )
    n = F.sum("used_4h").over(w).cast("int")
    return nights.select(
        "patient_key",
        "as_of_date",
        n.alias("nights_4h"),
        (n / F.lit(float(window_nights))).alias("adherence_ratio"),
        (n >= min_nights).alias("adherent"),
    )


def weekly_cohort_compliance(silver: DataFrame, threshold_minutes: int = COMPLIANT_MINUTES) -> DataFrame:
    """Per Monday-week, mask type and model: sessions, patients, compliant share, mean AHI."""
    s = _dated(silver).withColumn("week_start", week_start("session_date"))
    compliant = F.count_if(F.col("duration_minutes") >= threshold_minutes)
    return (
        s.groupBy("week_start", "mask_type", "device_model")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.countDistinct("patient_key").alias("patients"),
            compliant.alias("compliant_sessions"),
            F.avg("ahi").alias("mean_ahi"),
        )
        .withColumn("compliance_share", F.col("compliant_sessions") / F.col("sessions"))
        .select(
            "week_start",
            "mask_type",
            "device_model",
            "sessions",
            "patients",
            "compliant_sessions",
            "compliance_share",
            "mean_ahi",
        )
    )


def ahi_night_over_night(silver: DataFrame) -> DataFrame:
    """Each session with the patient's previous session's AHI and the change."""
    sessions = silver.select("patient_key", *SESSION_ORDER, "ahi")
    return previous_values(sessions, ["patient_key"], SESSION_ORDER, ["ahi", "session_start_utc"], _month()).select(
        "patient_key",
        "device_id",
        "session_start_utc",
        "ahi",
        "prev_ahi",
        (F.col("ahi") - F.col("prev_ahi")).alias("ahi_change"),
        hours_between(F.col("session_start_utc"), F.col("prev_session_start_utc")).alias("hours_since_prev"),
    )


def ahi_trend_slope(silver: DataFrame) -> DataFrame:
    """Per patient, the least-squares slope of AHI on days since the first session.

    The slope is translation invariant, so x is the start in days since the
    epoch and no per-patient offset is needed; ``covar_pop / var_pop`` are
    numerically stable partial aggregates.  NULL with fewer than two
    sessions or when all starts are equal.
    """
    s = silver.where(~F.isnan("ahi"))
    x = F.unix_micros("session_start_utc") / F.lit(86_400_000_000.0)
    return (
        s.groupBy("patient_key")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.min("session_start_utc").alias("first_start"),
            F.max("session_start_utc").alias("last_start"),
            F.avg("ahi").alias("mean_ahi"),
            F.covar_pop(x, F.col("ahi")).alias("_cov"),
            F.var_pop(x).alias("_var"),
        )
        .withColumn(
            "slope_per_day",
            F.when((F.col("sessions") >= 2) & (F.col("_var") > 0), F.col("_cov") / F.col("_var")),
        )
        .drop("_cov", "_var")
    )


def therapy_gaps(silver: DataFrame, min_nights: int = 3) -> DataFrame:
    """Runs of >= ``min_nights`` dates without a session between first and last night."""
    nights = _dated(silver).select("patient_key", "session_date").distinct()
    w = Window.partitionBy("patient_key").orderBy("session_date")
    prev = F.lag("session_date").over(w)
    gaps = nights.select(
        "patient_key",
        F.date_add(prev, 1).alias("gap_start"),
        F.date_sub("session_date", 1).alias("gap_end"),
        (F.datediff("session_date", prev) - 1).alias("gap_nights"),
    )
    return gaps.where(F.col("gap_nights") >= min_nights).withColumn("gap_nights", F.col("gap_nights").cast("int"))


def patient_therapy_summary(silver: DataFrame, threshold_minutes: int = COMPLIANT_MINUTES) -> DataFrame:
    """One row per patient: span, nights used, compliant nights, first/last-week AHI, devices."""
    nights = (
        _dated(silver)
        .groupBy("patient_key", "session_date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum(F.col("duration_minutes").cast("bigint")).alias("total_minutes"),
            F.sum("ahi").alias("_ahi"),
            F.count("ahi").alias("_rated"),
        )
    )
    w = Window.partitionBy("patient_key")
    nights = nights.withColumns({"_first": F.min("session_date").over(w), "_last": F.max("session_date").over(w)})

    def mean_ahi(in_week: Column) -> Column:
        return F.sum(F.when(in_week, F.col("_ahi"))) / F.nullif(F.sum(F.when(in_week, F.col("_rated"))), F.lit(0))

    per_patient = nights.groupBy("patient_key").agg(
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
        F.count(F.lit(1)).alias("nights_used"),
        F.sum("sessions").alias("sessions"),
        F.count_if(F.col("total_minutes") >= threshold_minutes).alias("compliant_nights"),
        mean_ahi(F.col("session_date") <= F.date_add("_first", 6)).alias("mean_ahi_first_week"),
        mean_ahi(F.col("session_date") >= F.date_sub("_last", 6)).alias("mean_ahi_last_week"),
    )
    devices = silver.groupBy("patient_key").agg(F.countDistinct("device_id").alias("devices"))
    return per_patient.join(devices, "patient_key").select(
        "patient_key",
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("span_nights"),
        "nights_used",
        "sessions",
        "compliant_nights",
        "mean_ahi_first_week",
        "mean_ahi_last_week",
        "devices",
    )


def split_night_sessions(silver: DataFrame) -> DataFrame:
    """Patient-nights with several sessions, their span and the summed gaps between them."""
    s = _dated(silver)
    w = Window.partitionBy("patient_key", "session_date").orderBy(
        "session_start_utc", "session_end_utc", "device_id", "record_id"
    )
    gap = (F.unix_micros("session_start_utc") - F.unix_micros(F.lag("session_end_utc").over(w))) / F.lit(
        60_000_000.0
    )
    return (
        s.withColumn("_gap", gap)
        .groupBy("patient_key", "session_date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.min("session_start_utc").alias("first_start"),
            F.max("session_end_utc").alias("last_end"),
            F.sum("_gap").alias("gap_minutes"),
        )
        .where(F.col("sessions") >= 2)
    )


def _band_rank(band: Column) -> Column:
    expr = None
    for i, label in enumerate(AHI_BAND_LABELS):
        expr = F.when(band == label, F.lit(i)) if expr is None else expr.when(band == label, F.lit(i))
    return expr


def severity_transitions(silver: DataFrame) -> DataFrame:
    """Consecutive observed weeks of a patient whose mean-AHI severity band differs."""
    weekly = (
        _dated(silver)
        .where(~F.isnan("ahi"))
        .withColumn("week", week_start("session_date"))
        .groupBy("patient_key", "week")
        .agg(F.avg("ahi").alias("mean_ahi"))
        .withColumn("band", severity_band("mean_ahi"))
    )
    w = Window.partitionBy("patient_key").orderBy("week")
    t = weekly.select(
        "patient_key",
        F.lag("week").over(w).alias("from_week"),
        F.col("week").alias("to_week"),
        F.lag("band").over(w).alias("from_band"),
        F.col("band").alias("to_band"),
    ).where(F.col("from_week").isNotNull() & (F.col("from_band") != F.col("to_band")))
    return t.withColumn(
        "direction",
        F.when(_band_rank(F.col("to_band")) > _band_rank(F.col("from_band")), F.lit("worse")).otherwise(
            F.lit("better")
        ),
    )


def top_patients_by_trend(trend: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the ``k`` patients with the highest rolling 7-night AHI (NaN ignored).

    ``row_number() <= k`` becomes a ``WindowGroupLimit``: each map partition
    keeps only its local top k per date before the shuffle, so a date with
    millions of patients still ships k rows per partition.
    """
    per_patient = (
        trend.where(~F.isnan("ahi_7night_avg") & F.col("ahi_7night_avg").isNotNull())
        .groupBy("session_date", "patient_key")
        .agg(F.max("ahi_7night_avg").alias("ahi_7night_avg"))
    )
    w = Window.partitionBy("session_date").orderBy(F.col("ahi_7night_avg").desc(), F.col("patient_key").asc())
    return (
        per_patient.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("session_date", F.col("rank").cast("int").alias("rank"), "patient_key", "ahi_7night_avg")
    )


def approx_daily_active_patients(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sessions and a HyperLogLog++ estimate of distinct patients per UTC date."""
    return (
        _dated(silver)
        .groupBy("session_date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.approx_count_distinct("patient_key", rsd).alias("_approx"),
        )
        .select("session_date", "sessions", F.least("_approx", "sessions").alias("active_patients_approx"))
    )


def approx_ahi_percentiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate AHI p50/p90/p99 per device model and mask type (NaN left out)."""
    q = F.percentile_approx("ahi", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.where(F.col("ahi").isNotNull() & ~F.isnan("ahi"))
        .groupBy("device_model", "mask_type")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select(
            "device_model",
            "mask_type",
            "sessions",
            F.col("_q")[0].alias("ahi_p50"),
            F.col("_q")[1].alias("ahi_p90"),
            F.col("_q")[2].alias("ahi_p99"),
        )
    )


def patient_local_session_date(silver: DataFrame) -> DataFrame:
    """Start as local wall-clock time in the patient's zone and the local night date.

    The night date is the local date of (local start - 12 h), so a start after
    local midnight belongs to the evening before.  Invalid zones give NULL.
    """
    local = local_wall_clock("session_start_utc", "patient_timezone")
    return silver.select(
        "patient_key",
        "device_id",
        "session_start_utc",
        "patient_timezone",
        local.alias("local_start"),
    ).withColumns(
        {
            "local_night_date": F.to_date(F.col("local_start") - F.expr("INTERVAL 12 HOURS")),
            "local_start_hour": F.hour("local_start").cast("int"),
        }
    )


def mask_change_effect(silver: DataFrame, sessions: int = 7) -> DataFrame:
    """AHI and leak over the sessions before and after each change of a patient's mask type.

    Sessions with a mask type are ordered per patient by start (then device
    and record); a change is a session whose mask differs from the previous
    one.  "Before" is the up to ``sessions`` sessions preceding the change,
    "after" the change session and up to ``sessions`` - 1 following it, all
    with non-NaN AHI or non-NULL leak counted by the means.  Sessions are
    numbered per patient, then judged in blocks of numbers.
    """
    s = silver.where(F.col("mask_type").isNotNull()).select(
        "patient_key", *SESSION_ORDER, "mask_type", "ahi", "leak_rate_avg_lpm", F.lit(1).alias("_one")
    )
    s = running_sum(s, ["patient_key"], SESSION_ORDER, "_one", _month(), "_number")
    s = with_trailing_rows(s, F.col("_number"), sessions, SESSIONS_PER_BLOCK, ahead=sessions - 1)
    w = Window.partitionBy("patient_key", "_block").orderBy("_number")
    before = w.rowsBetween(-sessions, -1)
    after = w.rowsBetween(0, sessions - 1)
    ahi_ok = F.when(~F.isnan("ahi"), F.col("ahi"))
    s = s.withColumns(
        {
            "from_mask": F.lag("mask_type").over(w),
            "ahi_before": F.avg(ahi_ok).over(before),
            "ahi_after": F.avg(ahi_ok).over(after),
            "leak_before": F.avg("leak_rate_avg_lpm").over(before),
            "leak_after": F.avg("leak_rate_avg_lpm").over(after),
            "sessions_before": F.count(F.lit(1)).over(before),
            "sessions_after": F.count(F.lit(1)).over(after),
        }
    )
    return s.where((F.col("_copy") == 0) & (F.col("from_mask") != F.col("mask_type"))).select(
        "patient_key",
        F.col("session_start_utc").alias("change_start_utc"),
        "from_mask",
        F.col("mask_type").alias("to_mask"),
        "ahi_before",
        "ahi_after",
        "leak_before",
        "leak_after",
        "sessions_before",
        "sessions_after",
    )


def payer_trial(usage: DataFrame, trial_days: int = 90, window_nights: int = 30, needed: int = ADHERENT_NIGHTS) -> DataFrame:
    """Per patient, whether enough good nights fell within some stretch of the payer's trial.

    The trial starts on the patient's first date; a good night has four hours
    of use.  A trial not met yet is open while good nights on all dates still
    to come could meet it.  The good nights of one trial are few, so they are
    held as an array of day numbers.
    """
    first = F.min("session_date").over(Window.partitionBy("patient_key"))
    day = F.date_diff("session_date", "first_date")
    good = (day < trial_days) & (F.col("total_minutes") >= COMPLIANT_MINUTES)
    trials = (
        usage.withColumn("first_date", first)
        .groupBy("patient_key", "first_date")
        .agg(F.sort_array(F.collect_list(F.when(good, day))).alias("_good"))
        .withColumn("_seen", F.date_diff(usage.agg(F.max("session_date")).scalar(), "first_date"))
    )

    def ending_at(days: Column) -> Column:
        """Good nights in the stretch that ends at each good night."""
        return F.transform(days, lambda d: F.size(F.filter(days, lambda e: (e <= d) & (e > d - window_nights))))

    to_come = F.when(F.col("_seen") < trial_days - 1, F.sequence(F.col("_seen") + 1, F.lit(trial_days - 1)))
    possible = F.concat("_good", F.coalesce(to_come, F.array().cast("array<int>")))
    met_at = F.array_min(F.filter(F.arrays_zip(F.col("_good").alias("day"), ending_at(F.col("_good")).alias("n")), lambda x: x["n"] >= needed))
    return trials.select(
        "patient_key",
        "first_date",
        F.date_add("first_date", trial_days - 1).alias("deadline"),
        F.date_add("first_date", met_at["day"]).alias("met_on"),
        F.coalesce(F.array_max(ending_at(F.col("_good"))), F.lit(0)).alias("best_nights"),
        F.when(met_at.isNotNull(), "met")
        .when(F.array_max(ending_at(possible)) >= needed, "open")
        .otherwise("missed")
        .alias("status"),
    )

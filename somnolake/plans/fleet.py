"""Fleet and device-assignment reports over silver sessions.

Device-keyed sequences use the two-level operators of
``somnolake.operators.sequences`` bucketed by session day, because one
factory-default serial can carry a large share of all sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.timestamps import hours_between, utc_date
from somnolake.operators.graph import bipartite_components
from somnolake.operators.sequences import previous_values, running_max_before, running_sum

LEAK_THRESHOLD_LPM = 40.0
LARGE_EVENT_THRESHOLD = 5
STALE_AFTER_HOURS = 72


def fleet_health_by_model(silver: DataFrame) -> DataFrame:
    """Per model (of each device's latest session): devices, sessions, mean leak, latest start.

    Two partial aggregations: per device (``max_by`` picks the latest model,
    ties to the greatest record id), then per model.  The mean is over
    sessions, not a mean of device means.
    """
    latest = F.struct(F.col("session_start_utc"), F.col("record_id"))
    per_device = silver.groupBy("device_id").agg(
        F.max_by("device_model", latest).alias("device_model"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("leak_rate_avg_lpm").alias("leak_sum"),
        F.count("leak_rate_avg_lpm").alias("leak_n"),
        F.max("session_start_utc").alias("last_start"),
    )
    return per_device.groupBy("device_model").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        (F.sum("leak_sum") / F.sum("leak_n")).alias("avg_leak_rate_lpm"),
        F.max("last_start").alias("last_session_start_utc"),
    )


def device_freshness(
    fleet: DataFrame,
    exports: DataFrame,
    as_of: str,
    stale_after_hours: float = STALE_AFTER_HOURS,
) -> DataFrame:
    """Fleet devices whose latest session started more than ``stale_after_hours`` before ``as_of``."""
    t = F.lit(as_of).cast("timestamp")
    stale = fleet.where(F.col("last_session_start_utc") < t - F.make_dt_interval(hours=F.lit(int(stale_after_hours))))
    landed = exports.groupBy("device_id").agg(F.max("landed_at_utc").alias("last_landed_at_utc"))
    return stale.join(landed, "device_id", "left").select(
        "device_id",
        "last_session_start_utc",
        hours_between(t, F.col("last_session_start_utc")).alias("hours_since_last"),
        "last_landed_at_utc",
    )


def leak_spike_sessions(
    silver: DataFrame,
    leak_threshold_lpm: float = LEAK_THRESHOLD_LPM,
    large_event_threshold: int = LARGE_EVENT_THRESHOLD,
) -> DataFrame:
    """Sessions with a high mean leak or many large-leak episodes, and which one."""
    rate = F.coalesce(F.col("leak_rate_avg_lpm") >= leak_threshold_lpm, F.lit(False))
    events = F.coalesce(F.col("leak_large_event_count") >= large_event_threshold, F.lit(False))
    reason = F.when(rate & events, "both").when(rate, "leak_rate").when(events, "large_events")
    return silver.where(rate | events).select(
        "patient_key",
        "device_id",
        "session_start_utc",
        "mask_type",
        "leak_rate_avg_lpm",
        "leak_large_event_count",
        reason.alias("reason"),
    )


def device_assignment_history(silver: DataFrame) -> DataFrame:
    """Runs of consecutive sessions of one patient on one device, with validity intervals.

    valid_to is the start of the device's next run (NULL for the current
    one).  Previous/next rows and run numbering are two-level (per device
    and session day), so a serial shared by many patients stays balanced.
    """
    order = ["session_start_utc", "patient_key", "record_id"]
    day = utc_date("session_start_utc")
    s = silver.select("device_id", "patient_key", "session_start_utc", "record_id")
    s = previous_values(s, ["device_id"], order, ["patient_key"], day)
    s = previous_values(s, ["device_id"], order, ["session_start_utc"], day, prefix="next_", descending=True)
    starts = F.when(
        F.col("prev_patient_key").isNull() | (F.col("prev_patient_key") != F.col("patient_key")), 1
    ).otherwise(0)
    s = running_sum(s.withColumn("_new_run", starts), ["device_id"], order, "_new_run", day, "_run")
    last = F.struct(*[F.col(c) for c in order])
    runs = s.groupBy("device_id", "_run").agg(
        F.first("patient_key").alias("patient_key"),
        F.min("session_start_utc").alias("valid_from"),
        F.max_by("next_session_start_utc", last).alias("valid_to"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return runs.select(
        "device_id",
        "patient_key",
        "valid_from",
        "valid_to",
        "sessions",
        F.col("valid_to").isNull().alias("is_current"),
    )


def multi_patient_devices(silver: DataFrame) -> DataFrame:
    """Devices used by two or more patients; whether two patients' sessions overlap in time.

    Each patient's sessions on a device are first merged into disjoint
    islands ([start, end) intervals); any remaining overlap between islands
    must then be between different patients, found with a two-level running
    max of island ends per device.
    """
    s = silver.select("device_id", "patient_key", "session_start_utc", "session_end_utc", "record_id")
    w_p = Window.partitionBy("device_id", "patient_key").orderBy("session_start_utc", "session_end_utc", "record_id")
    prev_end = F.max("session_end_utc").over(w_p.rowsBetween(Window.unboundedPreceding, -1))
    islands = (
        s.withColumn("_new", F.when(prev_end.isNull() | (F.col("session_start_utc") >= prev_end), 1).otherwise(0))
        .withColumn("_island", F.sum("_new").over(w_p.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("device_id", "patient_key", "_island")
        .agg(F.min("session_start_utc").alias("i_start"), F.max("session_end_utc").alias("i_end"))
    )
    swept = running_max_before(
        islands, ["device_id"], ["i_start", "i_end", "patient_key"], "i_end", utc_date("i_start"), "_prev_end"
    )
    overlap = swept.groupBy("device_id").agg(
        F.max(F.coalesce(F.col("i_start") < F.col("_prev_end"), F.lit(False)).cast("int")).alias("_ov")
    )
    per_device = s.groupBy("device_id").agg(
        F.countDistinct("patient_key").alias("patients"),
        F.count(F.lit(1)).alias("sessions"),
        F.min("session_start_utc").alias("first_session_utc"),
        F.max("session_start_utc").alias("last_session_utc"),
    )
    return (
        per_device.where(F.col("patients") >= 2)
        .join(overlap, "device_id", "left")
        .select(
            "device_id",
            "patients",
            "sessions",
            (F.col("_ov") == 1).alias("overlapping"),
            "first_session_utc",
            "last_session_utc",
        )
    )


def multi_device_patients(silver: DataFrame) -> DataFrame:
    """Patients with two or more devices: per device first/last use, sessions and order."""
    pairs = silver.groupBy("patient_key", "device_id").agg(
        F.min("session_start_utc").alias("first_session_utc"),
        F.max("session_start_utc").alias("last_session_utc"),
        F.count(F.lit(1)).alias("sessions"),
        F.lit(1).alias("_one"),
    )
    several = pairs.groupBy("patient_key").agg(F.count(F.lit(1)).alias("_devices")).where("_devices >= 2")
    ranked = running_sum(pairs, ["patient_key"], ["first_session_utc", "device_id"], "_one", utc_date("first_session_utc"), "_rank")
    return ranked.join(several, "patient_key", "left_semi").select(
        "patient_key", "device_id", "first_session_utc", "last_session_utc", "sessions", F.col("_rank").cast("int").alias("device_rank")
    )


def patient_device_linkage(silver: DataFrame) -> DataFrame:
    """Connected components of patients and devices linked by shared sessions.

    component = the smallest device id in the component; component_size =
    its number of nodes.
    """
    left, right = bipartite_components(silver, "patient_key", "device_id")
    nodes = left.select(
        F.col("patient_key").alias("node"), F.lit("patient").alias("node_type"), "component"
    ).unionByName(right.select(F.col("device_id").alias("node"), F.lit("device").alias("node_type"), "component"))
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component").select("node", "node_type", "component", "component_size")


FIRMWARE_MARKER = " fw "


def device_model_variants(exports: DataFrame) -> DataFrame:
    """Each delivered model name with its base model, firmware flag and use.

    Some devices report their model with a long firmware suffix
    ('<model> fw <build>'), which would split a fleet rollup into one group
    per build.  base_model is the text before the first ' fw ' (the whole
    name when there is none), trimmed.  One row per distinct delivered
    name, NULL included; records and distinct devices use exact text.
    """
    name = F.col("device_model")
    pos = F.instr(name, FIRMWARE_MARKER)
    base = F.when(pos > 0, F.substring(name, F.lit(1), pos - 1)).otherwise(name)
    return exports.groupBy("device_model").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("device_id").alias("devices")
    ).select(
        "device_model",
        F.trim(base).alias("base_model"),
        (pos > 0).alias("firmware_suffixed"),
        "records",
        "devices",
    )

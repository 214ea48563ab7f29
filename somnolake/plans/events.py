"""Event-grain reports: surviving events, weekly mix, episodes, anomalies, desaturation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.clinical import event_count, event_rate, trim_spaces
from somnolake.functions.timestamps import utc_date, week_start

EVENT_FIELDS = ["event_id", "event_type", "event_timestamp_utc", "duration_seconds", "spo2_min_pct"]
EPISODE_GAP_SECONDS = 120


def normalized_type(c: Column | str = "event_type") -> Column:
    """Event type trimmed of surrounding whitespace (Unicode spaces too) and lower-cased."""
    return F.lower(trim_spaces(c))


def is_placeholder() -> Column:
    """True for the row a flattened record without events leaves behind."""
    cond = None
    for f in EVENT_FIELDS:
        cond = F.col(f).isNull() if cond is None else cond & F.col(f).isNull()
    return cond


def surviving_events(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Event rows whose record survives into silver sessions (left semi-join).

    Multiplicity of the event rows is kept; placeholder rows stay.
    """
    return events.join(silver.select("record_id"), on="record_id", how="left_semi")


def event_type_weekly_mix(surviving: DataFrame) -> DataFrame:
    """Per patient, Monday-week and normalized type: event rows and their share of the week."""
    counted = (
        surviving.where(F.col("event_type").isNotNull())
        .select(
            "patient_key",
            week_start(utc_date("session_start_utc")).alias("week_start"),
            normalized_type().alias("event_type"),
        )
        .groupBy("patient_key", "week_start", "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    total = F.sum("events").over(Window.partitionBy("patient_key", "week_start"))
    return counted.withColumn("share", F.col("events") / total)


def event_clusters(surviving: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Episodes of each record's events: a new one starts after a quiet gap > ``gap_seconds``.

    One shuffle by record (a record holds one night's events, so a partition
    group is bounded): rows are sorted by time and then by every other
    column, exact duplicates are dropped by comparing each row with its
    predecessor, and the same ordering drives the gaps-and-islands episode
    numbering and the per-episode aggregation.
    """
    cols = [c for c in surviving.columns if c != "record_id"]
    order = ["event_timestamp_utc"] + [c for c in cols if c != "event_timestamp_utc"]
    w = Window.partitionBy("record_id").orderBy(*order)
    row = F.struct(*[F.col(c) for c in cols])
    ev = (
        surviving.where(F.col("event_timestamp_utc").isNotNull())
        .withColumn("_dup", F.coalesce(F.lag(row).over(w).eqNullSafe(row), F.lit(False)))
        .where(~F.col("_dup"))
    )
    gap = F.unix_micros("event_timestamp_utc") - F.unix_micros(F.lag("event_timestamp_utc").over(w))
    starts = F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    episodes = ev.withColumn("_new", starts).withColumn(
        "_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return episodes.groupBy("record_id", "_episode").agg(
        F.first("patient_key", ignorenulls=True).alias("patient_key"),
        F.min("event_timestamp_utc").alias("episode_start"),
        F.max("event_timestamp_utc").alias("episode_end"),
        F.count(F.lit(1)).alias("events"),
        F.array_sort(F.collect_set(normalized_type())).alias("event_types"),
    ).select("record_id", "patient_key", "episode_start", "episode_end", "events", "event_types")


def _seconds_between(a: Column, b: Column) -> Column:
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)


def event_timestamp_anomalies(surviving: DataFrame, silver: DataFrame) -> DataFrame:
    """Events with an unreadable time or stamped outside their session interval."""
    sessions = silver.select(
        "record_id",
        F.col("session_start_utc").alias("_start"),
        F.col("session_end_utc").alias("session_end_utc"),
    )
    ev = surviving.where(~is_placeholder()).select("record_id", "event_id", "event_timestamp_utc")
    j = ev.join(sessions, "record_id")
    ts = F.col("event_timestamp_utc")
    issue = (
        F.when(ts.isNull(), F.lit("unreadable"))
        .when(ts < F.col("_start"), F.lit("before_start"))
        .when(ts > F.col("session_end_utc"), F.lit("after_end"))
    )
    offset = (
        F.when(F.col("issue") == "before_start", _seconds_between(ts, F.col("_start")))
        .when(F.col("issue") == "after_end", _seconds_between(ts, F.col("session_end_utc")))
    )
    return (
        j.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(
            "record_id",
            "event_id",
            "event_timestamp_utc",
            F.col("_start").alias("session_start_utc"),
            "session_end_utc",
            "issue",
            offset.alias("offset_seconds"),
        )
    )


def duplicate_event_ids(exports: DataFrame) -> DataFrame:
    """Event ids repeated inside one delivered record, with their count in that record.

    Ids are counted inside each row, so only repeated ones leave it; of rows
    that share record and file, the largest count is reported.
    """
    ids = F.filter(F.transform("events", lambda e: e["event_id"]), lambda x: x.isNotNull())
    suspects = exports.where(F.size(F.array_distinct(ids)) < F.size(ids)).select("record_id", "source_file", ids.alias("_ids"))
    counted = F.transform(
        F.array_distinct("_ids"),
        lambda i: F.struct(i.alias("event_id"), F.size(F.filter("_ids", lambda x: x == i)).alias("occurrences")),
    )
    return (
        suspects.select("record_id", "source_file", F.inline(F.filter(counted, lambda c: c["occurrences"] >= 2)))
        .groupBy("record_id", "source_file", "event_id")
        .agg(F.max("occurrences").alias("occurrences"))
    )


HYPOXIC_SPO2_PCT = 88.0


def oxygen_measures(below_pct: float = HYPOXIC_SPO2_PCT) -> dict[str, Column]:
    """Oxygen measures of a record, from its nested events.

    hypoxic_minutes counts the desaturation events whose lowest SpO2 is below
    ``below_pct``.  Missing, NaN and negative durations add nothing.
    """
    desat = F.filter("events", lambda e: normalized_type(e["event_type"]) == F.lit("desaturation"))
    low = F.filter(desat, lambda e: e["spo2_min_pct"] < F.lit(below_pct))

    def seconds(events: Column) -> Column:
        lasted = F.transform(events, lambda e: F.greatest(F.nanvl(F.coalesce(e["duration_seconds"], F.lit(0.0)), F.lit(0.0)), F.lit(0.0)))
        return F.coalesce(F.aggregate(lasted, F.lit(0.0), lambda total, s: total + s), F.lit(0.0))

    return {
        "events_total": F.coalesce(F.size("events"), F.lit(0)).cast("int"),
        "desat_events": F.coalesce(F.size(desat), F.lit(0)).cast("int"),
        "desat_seconds": seconds(desat),
        "hypoxic_minutes": seconds(low) / 60.0,
        "lowest_event_spo2": F.array_min(F.transform(desat, lambda e: e["spo2_min_pct"])),
    }


def desaturation_summary(sessions: DataFrame) -> DataFrame:
    """Per silver session with its ``oxygen_measures``: events, desaturation events, lowest SpO2 among them, rate per hour."""
    return sessions.select(
        "record_id",
        "patient_key",
        "events_total",
        "desat_events",
        "lowest_event_spo2",
        event_rate(F.col("desat_events"), "duration_minutes").alias("desat_per_hour"),
    )


def event_rate_index(exports: DataFrame) -> DataFrame:
    """Events per hour recomputed from the nested events beside the reported AHI."""
    n = event_count("events")
    return exports.select(
        "record_id",
        "source_file",
        "duration_minutes",
        n.cast("int").alias("event_count"),
        "ahi",
        event_rate(n, "duration_minutes").alias("event_rate"),
    )


def nightly_oximetry_profile(sessions: DataFrame) -> DataFrame:
    """Per silver session with its ``oxygen_measures``: the burden of its desaturation events.

    desat_time_share = desat_seconds over the session's reported minutes in seconds.
    """
    return sessions.select(
        "record_id",
        "patient_key",
        "device_id",
        "session_start_utc",
        "desat_events",
        "desat_seconds",
        "hypoxic_minutes",
        "lowest_event_spo2",
        (F.col("desat_seconds") / (F.col("duration_minutes").cast("double") * 60.0)).alias("desat_time_share"),
    )

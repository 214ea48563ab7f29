"""Bring the layers up to date from newly landed rows only.

A run reads its own rows and the session days that they touch; all other stored
days stay as they are.  Clean rows are kept by session day and run, so the
state after any run can be derived again: repeating a run, also one that was
interrupted, stores and reports the same.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass, fields
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.functions.timestamps import parse_iso_timestamp, utc_date, week_start
from somnolake.operators.identity import pseudonymize
from somnolake.operators.quality import is_clean
from somnolake.plans import gold, medallion
from somnolake.plans.sessions import (
    GATE_THRESHOLD,
    SESSION_KEY,
    annotate_sessions,
    dedup_sessions,
    parse_session_times,
    plausible_session,
    silver_events,
)
from somnolake.schema import BRONZE_COLUMNS, DEVICE_SESSION_SCHEMA, INGESTED_AT, SILVER_SESSION_COLUMNS
from somnolake.sources.tables import AUDIT, BRONZE, GOLD, QUARANTINE, SILVER, Lake, cut_lineage, store_by

DAY = "session_day"
RUN = "run"
WEEK = "landed_week"
CLEAN_RUNS = (BRONZE, "device_sessions_clean_by_day")
REJECTED_RUNS = (QUARANTINE, "device_sessions_rejected_by_run")
SESSION_DAYS = (SILVER, "device_sessions_by_day")
EVENT_RUNS = (SILVER, "device_events_by_run")
TREND_DAYS = (GOLD, "patient_ahi_trend_by_day")
DEVICE_DAYS = (GOLD, "device_fleet_health_by_day")
RUN_LOG = (AUDIT, "incremental_runs")
TREND_DAYS_AFTER = gold.TREND_SPAN_SECONDS // 86_400

BEFORE_ALL = date(1900, 1, 1)


@dataclass(frozen=True)
class RunReport:
    """What one run brought; ``run`` is a date, and runs are applied in its order."""

    run: date
    new_rows: int
    new_rejects: int
    reject_rate: float
    gate_passed: bool
    sessions_added: int = 0
    sessions_changed: int = 0
    sessions_removed: int = 0
    silver_sessions: int = 0


REPORT_SCHEMA = (
    "run date, new_rows bigint, new_rejects bigint, reject_rate double, gate_passed boolean, "
    "sessions_added bigint, sessions_changed bigint, sessions_removed bigint, silver_sessions bigint"
)


def require_export_schema(rows: DataFrame) -> None:
    """Refuse rows whose device fields are missing or of another type than the agreed export format's."""
    found = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    wrong = [f.name for f in DEVICE_SESSION_SCHEMA.fields if found.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"landed rows differ from the export schema in {', '.join(wrong)}")


def apply_run(rows: DataFrame, run: date, lake: Lake, salt: str, threshold: float = GATE_THRESHOLD) -> RunReport:
    """Take in the bronze rows that landed since the last run.

    Rejects are stored once and clean rows by session day.  The gate judges the
    share of rejects in all rows so far.  If it fails, silver and gold stay as
    they were and the rows wait for the first run that passes.
    """
    spark = rows.sparkSession
    require_export_schema(rows)
    checked = cut_lineage(annotate_sessions(rows.select(*BRONZE_COLUMNS)))
    total, clean = checked.agg(F.count(F.lit(1)), F.count_if(is_clean())).first()
    by_run = F.lit(run).cast("date")
    rejected = checked.where(~is_clean()).withColumn(RUN, by_run)
    days = {DAY: utc_date(parse_iso_timestamp("session_start_utc")), RUN: by_run}
    accepted = checked.where(is_clean()).select(*BRONZE_COLUMNS).withColumns(days)
    _together(
        lambda: lake.replace_partitions(rejected, *REJECTED_RUNS, [RUN]),
        lambda: lake.replace_partitions(accepted, *CLEAN_RUNS, [DAY, RUN]),
    )

    known = reports(spark, lake)
    earlier = [r for r in known if r.run < run]
    landed = total + sum(r.new_rows for r in earlier)
    rejects = total - clean + sum(r.new_rejects for r in earlier)
    rate = rejects / landed if landed else 0.0
    stored = earlier[-1].silver_sessions if earlier else 0
    report = RunReport(run, total, total - clean, rate, rate <= threshold, silver_sessions=stored)
    if report.gate_passed:
        passed = max((r.run for r in earlier if r.gate_passed), default=BEFORE_ALL)
        added, changed, removed = _publish(spark, lake, salt, passed, run)
        report = RunReport(*astuple(report)[:5], added, changed, removed, stored + added - removed)
    if report not in known:
        lake.replace_partitions(spark.createDataFrame([astuple(report)], REPORT_SCHEMA), *RUN_LOG, [RUN])
    return report


def _together(*steps: Callable[[], object]) -> list:
    """Run steps that do not build on each other at the same time; Spark shares the executors among their jobs."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [started.result() for started in [pool.submit(step) for step in steps]]


def reports(spark: SparkSession, lake: Lake) -> list[RunReport]:
    """Reports of all runs so far in their order, one row each."""
    if not lake.exists(spark, *RUN_LOG):
        return []
    names = [f.name for f in fields(RunReport)]
    return [RunReport(*r) for r in lake.read(spark, *RUN_LOG).select(*names).orderBy(RUN).collect()]


def _publish(spark: SparkSession, lake: Lake, salt: str, passed: date, run: date) -> tuple[int, int, int]:
    """Carry all rows since the last passed run on to silver and gold; returns sessions added, changed, removed."""
    history = lake.read(spark, *CLEAN_RUNS).where(F.col(RUN) <= F.lit(run))
    waiting = history.where(F.col(RUN) > F.lit(passed))
    touched = sorted(r[DAY] for r in waiting.select(DAY).distinct().collect())
    if not touched:
        return 0, 0, 0
    history = history.where(F.col(DAY).isin(touched))
    sessions = cut_lineage(_decided(history, salt))
    lake.replace_partitions(sessions, *SESSION_DAYS, [DAY])

    after = sorted({d + timedelta(days=n) for d in touched for n in range(TREND_DAYS_AFTER + 1)})
    before = sorted({d - timedelta(days=n) for d in after for n in range(TREND_DAYS_AFTER + 1)})
    near = lake.read(spark, *SESSION_DAYS).where(F.col(DAY).isin(before))
    difference, *_ = _together(
        lambda: _compare(_decided(history.where(F.col(RUN) <= F.lit(passed)), salt), sessions),
        lambda: medallion.merge_identity_map(waiting, lake, salt),
        lambda: lake.replace_partitions(silver_events(waiting, salt, keep=[RUN]), *EVENT_RUNS, [RUN]),
        lambda: lake.replace_partitions(_trend(near).where(F.col(DAY).isin(after)), *TREND_DAYS, [DAY]),
        lambda: lake.replace_partitions(device_days(sessions), *DEVICE_DAYS, [DAY]),
    )
    return difference


def _decided(history: DataFrame, salt: str) -> DataFrame:
    """The delivery that counts for every session, and whether it is plausible.

    Implausible ones are stored too, so a day that loses its last session still replaces its old rows.
    """
    latest = dedup_sessions(parse_session_times(history.drop(RUN, "events")))
    return pseudonymize(latest.withColumn("plausible", plausible_session()), salt).select(*SILVER_SESSION_COLUMNS, "plausible", DAY)


def _compare(old: DataFrame, new: DataFrame) -> tuple[int, int, int]:
    old, new = (df.where("plausible").select(*SESSION_KEY, F.struct(*SILVER_SESSION_COLUMNS).alias(side)) for df, side in ((old, "old"), (new, "new")))
    both = old.join(new, SESSION_KEY, "full")
    changed = F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
    return tuple(both.agg(F.count_if(F.col("old").isNull()), F.count_if(changed), F.count_if(F.col("new").isNull())).first())


def _trend(sessions: DataFrame) -> DataFrame:
    """Rolling AHI beside every stored session; implausible ones neither count nor show."""
    measured = sessions.withColumn("ahi", F.when(F.col("plausible"), F.col("ahi")))
    means = gold.trailing_means(measured.select("patient_key", "session_start_utc", "ahi", "severity_label_device", "plausible", DAY), {"_mean": "ahi"})
    return means.withColumn("ahi_7night_avg", gold.round_half_up(F.col("_mean"), 2)).drop("_mean")


def device_days(sessions: DataFrame) -> DataFrame:
    """What fleet health needs of every device and day."""
    counted = lambda column: F.when(F.col("plausible"), F.col(column))
    return sessions.groupBy("device_id", DAY).agg(
        F.max(counted("session_start_utc")).alias("last_session_start_utc"),
        F.count_if("plausible").alias("sessions"),
        F.sum(counted("leak_rate_avg_lpm")).alias("leak"),
        F.count(counted("leak_rate_avg_lpm")).alias("leak_sessions"),
    )


# --- the layers as their readers know them -------------------------------------


def silver_now(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver sessions after the last passed run."""
    return lake.read(spark, *SESSION_DAYS).where("plausible").select(*SILVER_SESSION_COLUMNS)


def events_now(spark: SparkSession, lake: Lake) -> DataFrame:
    return lake.read(spark, *EVENT_RUNS).drop(RUN)


def compliance_now(spark: SparkSession, lake: Lake) -> DataFrame:
    """Compliance flags; a projection of silver, so it is computed when read."""
    return gold.compliance_summary(silver_now(spark, lake))


def trend_now(spark: SparkSession, lake: Lake) -> DataFrame:
    trend = lake.read(spark, *TREND_DAYS).where("plausible")
    return trend.select("patient_key", F.col(DAY).alias("session_date"), "ahi", "ahi_7night_avg", "severity_label_device")


def fleet_now(spark: SparkSession, lake: Lake) -> DataFrame:
    """Fleet health from one stored row for each device and day."""
    devices = lake.read(spark, *DEVICE_DAYS).groupBy("device_id").agg(
        F.max("last_session_start_utc").alias("last_session_start_utc"),
        F.sum("sessions").alias("total_sessions"),
        (F.sum("leak") / F.nullif(F.sum("leak_sessions"), F.lit(0))).alias("avg_leak_rate_lpm"),
    )
    return devices.where("total_sessions > 0")


def weekly_runs(bronze: DataFrame, lake: Lake, salt: str, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """Apply one run for each UTC week in which rows landed, and return their reports.

    The rows are stored by week first, so a run reads its own week only.
    """
    spark = bronze.sparkSession
    landed = store_by(bronze.withColumn(WEEK, week_start(utc_date(INGESTED_AT))), WEEK)
    for (monday,) in landed.select(WEEK).distinct().orderBy(WEEK).collect():
        apply_run(landed.where(F.col(WEEK) == F.lit(monday)), monday, lake, salt, threshold)
    columns = [F.col(RUN).alias("week_start"), *(f.name for f in fields(RunReport)[1:])]
    return lake.read(spark, *RUN_LOG).select(*columns) if lake.exists(spark, *RUN_LOG) else spark.createDataFrame([], REPORT_SCHEMA).select(*columns)

"""Data-quality audits over delivered and clean records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.clinical import severity_band, trim_spaces
from somnolake.functions.timestamps import hours_between, parse_iso_timestamp, utc_date
from somnolake.functions.timezones import is_valid_region_zone
from somnolake.operators.dedup import row_digest, scalar_fingerprint
from somnolake.operators.quality import PASSED, is_clean, verdict
from somnolake.plans.sessions import SESSION_KEY, dedup_order, parse_session_times, plausible_session, session_checks
from somnolake.schema import (
    DEVICE_FIELDS,
    EXPECTED_SCHEMA_VERSION,
    INGESTED_AT,
    REQUIRED_EVENT_FIELDS,
    REQUIRED_FIELDS,
    SOURCE_FILE,
)

LATE_HOURS = 72
VERY_LATE_HOURS = 7 * 24


def all_device_fields_null():
    cond = None
    for c in DEVICE_FIELDS:
        cond = F.col(c).isNull() if cond is None else cond & F.col(c).isNull()
    return cond


def null_verdict_rows(verdicts: DataFrame) -> DataFrame:
    """Rows whose overall verdict is NULL (no error rule false, one unknown)."""
    return verdicts.where(F.col(PASSED).isNull()).select(
        "record_id",
        "device_id",
        "session_start_utc",
        "session_end_utc",
        SOURCE_FILE,
        parse_iso_timestamp("session_start_utc").isNull().alias("start_unparsed"),
        parse_iso_timestamp("session_end_utc").isNull().alias("end_unparsed"),
    )


def quarantine_reason_summary(verdicts: DataFrame) -> DataFrame:
    """Per landing date and rule: false and NULL verdict counts, plus the date's rejects.

    One aggregation computes every counter per date; the small result is then
    unpivoted to one row per rule, so the raw rows are never multiplied.
    """
    checks, date = session_checks(), utc_date(INGESTED_AT).alias("landed_date")
    aggs = [F.count_if(~is_clean()).alias("rejected_rows")]
    for name in checks.conditions:
        aggs.append(F.count_if(F.col(verdict(name)) == F.lit(False)).alias(f"f_{name}"))
        aggs.append(F.count_if(F.col(verdict(name)).isNull()).alias(f"u_{name}"))
    per_date = verdicts.groupBy(date).agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("rule_name"),
                    F.lit("warn" if name in checks.advisory else "error").alias("severity"),
                    F.col(f"f_{name}").alias("failed_rows"),
                    F.col(f"u_{name}").alias("unknown_rows"),
                )
                for name in checks.conditions
            ]
        )
    )
    return (
        per_date.select("landed_date", "rejected_rows", stack.alias("r"))
        .select("landed_date", "r.rule_name", "r.severity", "r.failed_rows", "r.unknown_rows", "rejected_rows")
        .where((F.col("failed_rows") > 0) | (F.col("unknown_rows") > 0))
    )


def required_field_audit(exports: DataFrame) -> DataFrame:
    """Records missing a required field, with bad event elements or an unexpected version."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]), lambda x: x.isNotNull()
    )

    def bad(e):
        cond = None
        for f in REQUIRED_EVENT_FIELDS:
            cond = e[f].isNull() if cond is None else cond | e[f].isNull()
        return cond

    bad_events = F.coalesce(F.size(F.filter("events", bad)), F.lit(0))
    version_ok = F.coalesce(F.col("schema_version") == F.lit(EXPECTED_SCHEMA_VERSION), F.lit(False))
    out = exports.select(
        "record_id",
        "source_file",
        missing.alias("missing_fields"),
        bad_events.cast("int").alias("bad_events"),
        version_ok.alias("version_expected"),
        all_device_fields_null().alias("truncated"),
    )
    return out.where((F.size("missing_fields") > 0) | (F.col("bad_events") > 0) | ~F.col("version_expected"))


def exact_duplicate_deliveries(exports: DataFrame) -> DataFrame:
    """Lines delivered more than once with identical content in all columns.

    Grouping uses a digest of the whole row, NULLs included, so the shuffle
    carries a few narrow columns instead of whole rows, and partial
    aggregation runs before it.
    """
    return (
        exports.groupBy(row_digest(exports.columns).alias("_digest"), "record_id", "source_file", "landed_at_utc")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("record_id", "source_file", "landed_at_utc", "copies")
    )


def dedup_outcomes(clean: DataFrame) -> DataFrame:
    """Every clean row with its fate in the silver build: kept, replaced or filtered.

    The rank inside each (device, parsed start) key follows the silver
    ordering; the rank-1 row is ``kept`` when plausible, else ``filtered``
    with the first failing condition as ``cause``.
    """
    parsed = parse_session_times(clean)
    order = dedup_order(parsed)
    tiebreak = scalar_fingerprint(parsed)
    w = Window.partitionBy(*SESSION_KEY).orderBy(*[c.desc_nulls_last() for c in order], tiebreak.desc())
    ranked = parsed.withColumn("_rank", F.row_number().over(w))
    spo2 = F.col("avg_spo2_pct")
    cause = (
        F.when(~F.coalesce(F.col("session_end_utc") > F.col("session_start_utc"), F.lit(False)), "end_not_after_start")
        .when(~F.coalesce(F.col("duration_minutes") > 0, F.lit(False)), "duration")
        .when(F.col("ahi").isNull(), "ahi_null")
        .when(~(F.col("ahi") >= 0), "ahi_negative")
        .when(~(spo2.isNull() | spo2.between(50, 100)), "spo2_out_of_range")
    )
    outcome = (
        F.when(F.col("_rank") > 1, F.lit("replaced"))
        .when(plausible_session(), F.lit("kept"))
        .otherwise(F.lit("filtered"))
    )
    return ranked.withColumn("outcome", outcome).withColumn(
        "cause", F.when(F.col("outcome") == "filtered", cause)
    )


def silent_drop_report(clean: DataFrame) -> DataFrame:
    """Counts of clean rows by silver outcome and cause, with their share of clean rows."""
    counts = dedup_outcomes(clean).groupBy("outcome", "cause").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)


def orphan_events(clean: DataFrame) -> DataFrame:
    """Records whose events reach silver events although the session left silver.

    One aggregation per record over the dedup outcomes: no copy of the record
    was kept; 'implausible' when a copy won its key, else 'replaced'.
    event_rows counts the flattened rows, placeholders and copies included,
    before the dedup, so that the events are not shuffled.
    """
    flat_rows = F.greatest(F.coalesce(F.size("events"), F.lit(0)), F.lit(1))
    # In a struct the count takes no part in choosing among tied deliveries.
    counted = clean.withColumn("_flat", F.struct(flat_rows.alias("rows"))).drop("events")
    o = dedup_outcomes(counted).where(F.col("record_id").isNotNull())
    per_record = o.groupBy("record_id").agg(
        F.max((F.col("outcome") == "kept").cast("int")).alias("_kept"),
        F.max((F.col("outcome") == "filtered").cast("int")).alias("_won"),
        F.min("device_id").alias("device_id"),
        F.min("session_start_utc").alias("session_start_utc"),
        F.sum("_flat.rows").cast("bigint").alias("event_rows"),
    )
    return per_record.where(F.col("_kept") == 0).select(
        "record_id",
        "device_id",
        "session_start_utc",
        F.when(F.col("_won") == 1, F.lit("implausible")).otherwise(F.lit("replaced")).alias("reason"),
        "event_rows",
    )


def source_file_lineage(verdicts: DataFrame, silver: DataFrame) -> DataFrame:
    """Per landing file: lines, truncated lines, rejected lines, silver rows and devices."""
    per_file = verdicts.groupBy(F.col(SOURCE_FILE).alias("source_file")).agg(
        F.max(INGESTED_AT).alias("landed_at_utc"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(all_device_fields_null()).alias("truncated_lines"),
        F.count_if(~is_clean()).alias("rejected_lines"),
        F.countDistinct("device_id").alias("devices"),
    )
    kept = silver.groupBy(F.col(SOURCE_FILE).alias("source_file")).agg(F.count(F.lit(1)).alias("in_silver"))
    return per_file.join(kept, "source_file", "left").select(
        "source_file",
        "landed_at_utc",
        "lines",
        "truncated_lines",
        "rejected_lines",
        F.coalesce("in_silver", F.lit(0)).cast("bigint").alias("in_silver"),
        "devices",
    )


def _delays(exports: DataFrame) -> DataFrame:
    end = parse_iso_timestamp("session_end_utc")
    return exports.withColumn("_end", end).where(F.col("_end").isNotNull()).withColumn(
        "delay_hours", hours_between("landed_at_utc", "_end")
    )


def late_arrival_report(exports: DataFrame) -> DataFrame:
    """Per landing date: records, records later than 72 h and 7 days, largest delay."""
    d = _delays(exports)
    return d.groupBy(utc_date("landed_at_utc").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay_hours") > LATE_HOURS).alias("late_records"),
        F.count_if(F.col("delay_hours") > VERY_LATE_HOURS).alias("very_late_records"),
        F.max("delay_hours").alias("max_delay_hours"),
    )


def export_latency_stats(exports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate delivery-delay percentiles per device model (exact count and max)."""
    q = F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        _delays(exports)
        .groupBy("device_model")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"), F.max("delay_hours").alias("max_hours"))
        .select(
            "device_model",
            "records",
            F.col("_q")[0].alias("p50_hours"),
            F.col("_q")[1].alias("p90_hours"),
            F.col("_q")[2].alias("p99_hours"),
            "max_hours",
        )
    )


def timezone_validity(exports: DataFrame) -> DataFrame:
    """Each delivered time-zone value, whether it is a valid region zone, and its use."""
    per_zone = exports.groupBy("patient_timezone").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("patient_id").alias("patients")
    )
    return per_zone.select(
        "patient_timezone", is_valid_region_zone("patient_timezone").alias("valid"), "records", "patients"
    )


def severity_band_check(exports: DataFrame) -> DataFrame:
    """AHI band per delivered row beside the device's own label."""
    band = severity_band("ahi")
    label = F.lower(trim_spaces("severity_label_device"))
    return exports.select(
        "record_id",
        "source_file",
        "ahi",
        "severity_label_device",
        band.alias("severity_band"),
        (label == band).alias("label_matches"),
    )


def schema_drift(lines: DataFrame, expected: list[str] | None = None, required: list[str] | None = None) -> DataFrame:
    """Per landing file: lines that are not JSON objects, carry unknown keys or lack required keys.

    Works on the raw text, before any schema is applied, so drift the fixed
    schema would silently drop (renamed or new fields) becomes visible.
    ``json_object_keys`` gives NULL for a line that is not a JSON object.
    Columns: _source_file, lines, unparseable_lines, lines_with_unknown_keys,
    unknown_keys (sorted distinct), lines_missing_required.
    """
    expected = expected or DEVICE_FIELDS
    required = required or REQUIRED_FIELDS
    keys = F.json_object_keys("value")
    unknown = F.array_except(keys, F.array(*[F.lit(k) for k in expected]))
    missing = F.array_except(F.array(*[F.lit(k) for k in required]), F.coalesce(keys, F.array().cast("array<string>")))
    per_line = lines.select(SOURCE_FILE, keys.alias("_keys"), unknown.alias("_unknown"), missing.alias("_missing"))
    return per_line.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_keys").isNull()).alias("unparseable_lines"),
        F.count_if(F.size("_unknown") > 0).alias("lines_with_unknown_keys"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_unknown")))).alias("unknown_keys"),
        F.count_if(F.col("_keys").isNotNull() & (F.size("_missing") > 0)).alias("lines_missing_required"),
    )


DURATION_TOLERANCE_MINUTES = 5.0


def session_duration_mismatch(exports: DataFrame, tolerance_minutes: float = DURATION_TOLERANCE_MINUTES) -> DataFrame:
    """Delivered rows whose reported minutes disagree with the end-minus-start interval.

    The gate checks the duration and the time order separately, so a record
    whose ``duration_minutes`` contradicts its own start and end passes both.
    Rows with a readable start and end and a duration, where the two differ
    by more than ``tolerance_minutes``.  mismatch_minutes = reported -
    interval (positive when the device reports more use than the interval
    holds).
    """
    start = parse_iso_timestamp("session_start_utc")
    end = parse_iso_timestamp("session_end_utc")
    interval = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0)
    out = exports.select(
        "record_id",
        "source_file",
        "device_id",
        start.alias("session_start_utc"),
        end.alias("session_end_utc"),
        "duration_minutes",
        interval.alias("interval_minutes"),
    ).withColumn("mismatch_minutes", F.col("duration_minutes") - F.col("interval_minutes"))
    return out.where(F.abs("mismatch_minutes") > tolerance_minutes)

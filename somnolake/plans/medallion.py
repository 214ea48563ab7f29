"""The layered stages: quality gate, identity map, silver and gold builds, daily run.

Each stage reads the tables the previous one wrote and writes its own, so a
failed stage leaves the layers after it untouched and any stage can be rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.functions.timestamps import utc_date
from somnolake.operators.identity import identity_map
from somnolake.operators.quality import QualityGateError, is_clean, reject_rate_summary
from somnolake.plans import gold, repair
from somnolake.plans.sessions import GATE_THRESHOLD, annotate_sessions, silver_events, silver_sessions
from somnolake.schema import BRONZE_COLUMNS
from somnolake.sources.tables import AUDIT, BRONZE, GOLD, QUARANTINE, RESTRICTED, SILVER, Lake

BRONZE_TABLE = (BRONZE, "device_sessions")
CLEAN_TABLE = (BRONZE, "device_sessions_clean")
BACKFILL_TABLE = (BRONZE, "device_sessions_backfill")
QUARANTINE_TABLE = (QUARANTINE, "device_sessions_rejected")
IDENTITY_TABLE = (RESTRICTED, "patient_identity_map")
SILVER_SESSIONS_TABLE = (SILVER, "device_sessions")
SILVER_EVENTS_TABLE = (SILVER, "device_events")
COMPLIANCE_TABLE = (GOLD, "patient_compliance_summary")
TREND_TABLE = (GOLD, "patient_ahi_trend")
FLEET_TABLE = (GOLD, "device_fleet_health")
ERASED_PATIENTS = (RESTRICTED, "erased_patients")
KEY_LINKS = (RESTRICTED, "patient_key_links")
RETENTION_LOG = (AUDIT, "retention_log")
LANDED_ON = "landed_on"


@dataclass(frozen=True)
class GateResult:
    total_rows: int
    clean_rows: int
    rejected_rows: int
    rate: float
    threshold: float
    passed: bool


def quality_gate(bronze: DataFrame, lake: Lake, threshold: float = GATE_THRESHOLD) -> GateResult:
    """Check all bronze rows, store new rejects, then publish clean rows or abort.

    Order: (1) one aggregation over the columns the rules read gives the
    counts; (2) rejects not stored yet are appended to quarantine with their
    verdicts, by landing day, so that only the days at hand are compared; (3) above the threshold the run fails and the previous clean
    table stays; (4) otherwise the clean table is overwritten.  The rate is
    cumulative over all of bronze.  Counts come from a real aggregate, not
    accumulators, so they stay exact when tasks are retried.
    """
    annotated = annotate_sessions(bronze.select(*BRONZE_COLUMNS))
    row = reject_rate_summary(annotated, threshold).first()
    result = GateResult(
        total_rows=row["total_rows"],
        clean_rows=row["clean_rows"],
        rejected_rows=row["rejected_rows"],
        rate=row["rate"],
        threshold=row["threshold"],
        passed=bool(row["gate_passed"]),
    )
    rejects = annotated.where(~is_clean()).withColumn(LANDED_ON, utc_date("_ingested_at_utc"))
    lake.append_new_rows(rejects, *QUARANTINE_TABLE, day=LANDED_ON)
    if not result.passed:
        raise QualityGateError(
            f"reject rate {result.rate:.4f} exceeds threshold {threshold:.4f} "
            f"({result.rejected_rows} of {result.total_rows} rows)"
        )
    clean = annotated.where(is_clean()).select(*BRONZE_COLUMNS)
    lake.overwrite(clean, *CLEAN_TABLE)
    return result


def merge_identity_map(clean: DataFrame, lake: Lake, salt: str, clock: str | None = None) -> None:
    """Insert patients whose pseudonym is new into the restricted map; never update."""
    if lake.exists(clean.sparkSession, *KEY_LINKS):
        clean = repair.with_normalized_ids(clean)
    lake.ensure_database(clean.sparkSession, RESTRICTED)
    lake.insert_only_merge(identity_map(clean, salt, created_at=clock), *IDENTITY_TABLE, key="patient_key")


def silver_bucketing(spark: SparkSession) -> tuple[str, int]:
    """Bucket column and count of the stored silver sessions: patient, one bucket per shuffle partition."""
    return ("patient_key", int(spark.conf.get("spark.sql.shuffle.partitions")))


def build_silver(spark: SparkSession, lake: Lake, salt: str) -> dict[str, int]:
    """Silver sessions and events from the clean table; returns their row counts.

    Silver sessions are bucketed by patient_key (as many buckets as shuffle
    partitions), the key of the patient-ordered windows that read them.
    Sessions before the latest retention cut-off stay out.  Once patient
    identities were repaired, builds go on under the repaired keys.
    """
    clean = lake.read(spark, *CLEAN_TABLE)
    if lake.exists(spark, *KEY_LINKS):
        sessions, events = repair.repaired_sessions(clean, salt), silver_events(repair.with_normalized_ids(clean), salt)
    else:
        sessions, events = silver_sessions(clean, salt), silver_events(clean, salt)
    if lake.exists(spark, *RETENTION_LOG):
        cutoff = lake.read(spark, *RETENTION_LOG).agg(F.max("cutoff_date")).first()[0]
        sessions, events = (df.where(utc_date("session_start_utc") >= F.lit(cutoff)) for df in (sessions, events))
    lake.overwrite(sessions, *SILVER_SESSIONS_TABLE, bucket_by=silver_bucketing(spark))
    lake.overwrite(events, *SILVER_EVENTS_TABLE)
    return {
        "silver_sessions": lake.read(spark, *SILVER_SESSIONS_TABLE).count(),
        "silver_events": lake.read(spark, *SILVER_EVENTS_TABLE).count(),
    }


def build_gold(spark: SparkSession, lake: Lake) -> None:
    """The three gold marts from silver sessions.

    Silver is read through the catalog, so its bucketing by patient lets the
    rolling-trend window run without a shuffle.
    """
    silver = lake.table(spark, *SILVER_SESSIONS_TABLE)
    lake.overwrite(gold.compliance_summary(silver), *COMPLIANCE_TABLE)
    lake.overwrite(gold.ahi_trend(silver), *TREND_TABLE)
    lake.overwrite(gold.fleet_health(silver), *FLEET_TABLE)


def repair_identities(spark: SparkSession, lake: Lake, salt: str) -> DataFrame:
    """Store silver, gold and the identity map under repaired keys, and the links to them in the restricted database.

    Everything is derived from the clean rows, so a second repair stores the
    same.  Later builds of the lake see the links and keep the repaired keys.
    Returns one row per patient: how many keys, sessions and minutes it had
    before and has now.
    """
    clean = lake.read(spark, *CLEAN_TABLE)
    lake.overwrite(repair.key_links(clean, salt), *KEY_LINKS)
    lake.overwrite(identity_map(repair.with_normalized_ids(clean), salt), *IDENTITY_TABLE)
    build_silver(spark, lake, salt)
    build_gold(spark, lake)
    after = lake.read(spark, *SILVER_SESSIONS_TABLE)
    return repair.repair_report(silver_sessions(clean, salt), after, lake.read(spark, *KEY_LINKS))


LAYER_TABLES = [
    ("bronze", BRONZE_TABLE),
    ("clean", CLEAN_TABLE),
    ("quarantine", QUARANTINE_TABLE),
    ("identity_map", IDENTITY_TABLE),
    ("silver_sessions", SILVER_SESSIONS_TABLE),
    ("silver_events", SILVER_EVENTS_TABLE),
    ("compliance", COMPLIANCE_TABLE),
    ("ahi_trend", TREND_TABLE),
    ("fleet_health", FLEET_TABLE),
]


def layer_row_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per layer with the row count of its table (0 when not written yet).

    Counting a Parquet table reads only file footers.  The handful of counts is
    assembled into a small frame on the driver.
    """
    rows = []
    for layer, table in LAYER_TABLES:
        n = lake.read(spark, *table).count() if lake.exists(spark, *table) else 0
        rows.append((layer, int(n)))
    return spark.createDataFrame(rows, "layer string, row_count bigint")


def run_after_ingest(
    spark: SparkSession,
    lake: Lake,
    salt: str,
    threshold: float = GATE_THRESHOLD,
    clock: str | None = None,
) -> DataFrame:
    """Gate, identity map, silver and gold over the bronze table; returns layer counts.

    A gate failure raises after the rejects are stored, leaving silver and
    gold as they were.
    """
    bronze = lake.read(spark, *BRONZE_TABLE)
    quality_gate(bronze, lake, threshold)
    clean = lake.read(spark, *CLEAN_TABLE)
    merge_identity_map(clean, lake, salt, clock)
    build_silver(spark, lake, salt)
    build_gold(spark, lake)
    return layer_row_counts(spark, lake)


def clean_rows_of(bronze: DataFrame) -> DataFrame:
    """Clean bronze rows without any write (the gate's output, for analysis)."""
    return annotate_sessions(bronze.select(*BRONZE_COLUMNS)).where(is_clean()).select(*BRONZE_COLUMNS)


def rejected_rows_of(bronze: DataFrame) -> DataFrame:
    return annotate_sessions(bronze.select(*BRONZE_COLUMNS)).where(~is_clean())


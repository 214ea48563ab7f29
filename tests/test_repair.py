from somnolake.functions.hashing import salted_hash
from somnolake.plans import medallion
from somnolake.sources.tables import run_lake
from tests.conftest import rows_of
from tests.helpers import bronze


def test_spellings_of_one_patient_share_a_key_and_repeated_repairs_change_nothing(spark):
    # Made-up identifiers: three spellings of one patient, a blank id and another patient.
    start = "2026-05-{:02d}T22:00:{}+00:00".format
    rows = [
        {"record_id": "1", "patient_id": "MRN-1", "session_start_utc": start(1, "00")},
        {"record_id": "2", "patient_id": " mrn-1", "device_id": "dev-1", "session_start_utc": start(1, "00.250000")},
        {"record_id": "3", "patient_id": "mrn-1 ", "session_start_utc": start(2, "00")},
        {"record_id": "4", "patient_id": "  ", "session_start_utc": start(1, "30")},
        {"record_id": "5", "patient_id": "MRN-2", "session_start_utc": start(1, "40")},
    ]
    rows = [r | {"session_end_utc": "2026-05-03T06:00:00Z"} for r in rows]
    lake = run_lake(spark, "repair_test")
    lake.overwrite(bronze(spark, *rows), *medallion.BRONZE_TABLE)
    medallion.run_after_ingest(spark, lake, "s")
    tables = [t for _, t in medallion.LAYER_TABLES if t != medallion.QUARANTINE_TABLE] + [medallion.KEY_LINKS]
    report = medallion.repair_identities(spark, lake, "s")
    key = lambda text: spark.range(1).select(salted_hash(medallion.F.lit(text), "s")).first()[0]
    found = {r.patient_key: r for r in report.collect()}
    assert set(found) == {key("MRN-1"), key(""), key("MRN-2")}
    one = found[key("MRN-1")]
    assert one.old_patient_keys == sorted(key(i) for i in ("MRN-1", " mrn-1", "mrn-1 "))
    assert (one.sessions_before, one.minutes_before, one.sessions_after, one.minutes_after) == (3, 1080, 2, 720)

    stored = lambda: [rows_of(lake.read(spark, *t).drop("_created_at_utc")) for t in tables]
    before, expected = stored(), rows_of(report)
    assert rows_of(medallion.repair_identities(spark, lake, "s")) == expected
    assert stored() == before
    medallion.run_after_ingest(spark, lake, "s")
    assert stored() == before

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from somnolake.operators.dedup import row_digest, rows_not_in, scalar_fingerprint
from somnolake.operators.quality import Checks, QualityGateError
from somnolake.plans import medallion
from somnolake.sources.tables import Lake

from .helpers import bronze


def test_rule_definitions_are_checked():
    with pytest.raises(ValueError):
        Checks({}, advisory=frozenset({"unknown"}))
    with pytest.raises(ValueError):
        Checks({}).split(None, on_null="keep")


def test_rule_can_read_earlier_verdict(spark):
    checks = Checks({"a": F.expr("ahi >= 0"), "b": F.expr("_dq_a AND duration_minutes > 0")})
    out = checks.annotate(checks.annotate(bronze(spark, {}))).collect()[0]
    assert out._dq_b is True and out._dq_passed is True


def test_gate_aborts_after_storing_rejects_and_is_idempotent(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"), prefix="gate_")
    passing = bronze(spark, *[{"record_id": f"r{i}"} for i in range(9)], {"record_id": "bad", "ahi": -1.0})
    r = medallion.quality_gate(passing, lake)
    assert (r.clean_rows, r.rejected_rows, r.passed) == (9, 1, True)
    medallion.quality_gate(passing, lake)
    assert lake.read(spark, *medallion.QUARANTINE_TABLE).count() == 1
    failing = bronze(spark, *[{"record_id": f"r{i}"} for i in range(8)], {"record_id": "x", "ahi": -1.0}, {"record_id": "y", "ahi": -2.0})
    with pytest.raises(QualityGateError):
        medallion.quality_gate(failing, lake)
    assert lake.read(spark, *medallion.QUARANTINE_TABLE).count() == 3
    # The clean table of the earlier passing run is left in place.
    assert lake.read(spark, *medallion.CLEAN_TABLE).count() == 9


def test_repeated_rejects_are_stored_with_multiplicity(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"), prefix="dup_")
    rows = bronze(spark, *[{"record_id": f"r{i}"} for i in range(20)], {"record_id": None, "patient_id": None}, {"record_id": None, "patient_id": None})
    for _ in range(2):
        medallion.quality_gate(rows, lake)
    assert lake.read(spark, *medallion.QUARANTINE_TABLE).count() == 2
    assert lake.read(spark, *medallion.QUARANTINE_TABLE).where(F.col("record_id").isNull()).count() == 2


def test_late_rejects_with_an_old_ingest_time_are_stored_once(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"), prefix="late_")
    day2 = bronze(
        spark,
        *[{"record_id": f"b{i}", "_ingested_at_utc": datetime(2026, 5, 3)} for i in range(19)],
        {"record_id": "bad2", "ahi": -2.0, "_ingested_at_utc": datetime(2026, 5, 3)},
    )
    medallion.quality_gate(day2, lake)
    late = day2.unionByName(bronze(spark, {"record_id": "bad1", "ahi": -1.0, "_ingested_at_utc": datetime(2026, 5, 1)}))
    for _ in range(2):
        medallion.quality_gate(late, lake)
        assert sorted(r.record_id for r in lake.read(spark, *medallion.QUARANTINE_TABLE).collect()) == ["bad1", "bad2"]


def test_digest_tells_which_column_or_event_field_is_null(spark):
    schema = "a int, b int, t timestamp, e array<struct<x: int, y: int>>"
    rows = [(90, None, None, None), (None, 90, None, None), (None, None, None, [(1, None)]), (None, None, None, [(None, 1)]), (None, None, None, []), (None, None, None, None)]
    rows += [(None, None, datetime(2026, 5, 1, 0, 0, 0, us), None) for us in (1, 2)]
    df = spark.createDataFrame(rows, schema)
    assert df.select(row_digest(df.columns)).distinct().count() == len(rows)
    assert df.limit(2).select(scalar_fingerprint(df)).distinct().count() == 2
    assert rows_not_in(df.union(df), df).count() == len(rows)
    assert rows_not_in(df, df.union(df)).count() == 0


def test_overwrite_shows_new_columns_and_partitions_by_name(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"), prefix="named_")
    lake.overwrite(spark.range(3), "silver", "t")
    lake.overwrite(spark.range(4).withColumn("more", F.lit(1)), "silver", "t")
    assert spark.table(lake.name("silver", "t")).columns == ["id", "more"]
    lake.overwrite(spark.range(5).withColumn("part", F.col("id") % 2), "silver", "t", partition_by=["part"])
    assert spark.table(lake.name("silver", "t")).count() == 5

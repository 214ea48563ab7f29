"""Replaced tables, erasures, retention cuts and extracts hold over later runs."""

import json

import pytest
from pyspark.sql import functions as F

from somnolake import jobs
from somnolake.sources.tables import Lake

from .conftest import rows_of
from .helpers import BASE


def _land(folder, name, *changes):
    """Landing lines made up for the test."""
    good = {k: v for k, v in BASE.items() if not k.startswith("_")}
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(json.dumps(good | change) + "\n" for change in changes))


def test_a_failed_replacement_leaves_the_old_table(spark, tmp_path):
    lake = Lake(str(tmp_path), prefix="failing_")
    lake.overwrite(spark.range(3), "silver", "t")
    with pytest.raises(Exception, match="broken"):
        lake.overwrite(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("broken"))).otherwise(F.lit("x")).alias("v")), "silver", "t")
    assert lake.read(spark, "silver", "t").count() == lake.table(spark, "silver", "t").count() == 3
    lake.rewrite(spark, "silver", "t", lambda df: df.where("id > 0").withColumn("more", F.lit(1)))
    assert lake.table(spark, "silver", "t").columns == ["id", "more"] and lake.table(spark, "silver", "t").count() == 2


def test_silver_release_keeps_rows_and_adds_clocks(spark, data_root):
    data_dir = f"{data_root}/odd"
    upgraded = jobs.silver_release_upgrade(spark, data_dir)
    assert rows_of(upgraded.drop("session_start_device", "session_start_local")) == rows_of(jobs.silver(spark, data_dir))
    local = jobs.patient_local_session_date(spark, data_dir).select("device_id", "session_start_utc", "local_start")
    assert rows_of(upgraded.select("device_id", "session_start_utc", "session_start_local")) == rows_of(local)
    assert upgraded.where("session_start_device IS NULL").count() == 0

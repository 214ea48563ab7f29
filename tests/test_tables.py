"""Stored tables: names that always show a complete release, cheap appends, merged batches."""

import pytest
from pyspark.sql import functions as F
from somnolake.sources import tables
from somnolake.sources.tables import Lake

from .helpers import bronze


def test_name_shows_a_complete_release_whatever_step_fails(spark, tmp_path, monkeypatch):
    lake = Lake(str(tmp_path), prefix="steps_")
    lake.overwrite(spark.range(3), "silver", "t")
    name, run_sql = lake.name("silver", "t"), type(spark).sql
    for step in ("VIEW", "SHOW TABLES", "DROP TABLE"):

        def failing(session, query, *args, **kwargs):
            if step in query:
                raise RuntimeError(step)
            return run_sql(session, query, *args, **kwargs)

        for rows in (4, 5):
            lake.overwrite(spark.range(rows), "silver", "t")
        with monkeypatch.context() as m, pytest.raises(RuntimeError, match=step):
            m.setattr(type(spark), "sql", failing)
            lake.overwrite(spark.range(9), "silver", "t")
        assert spark.table(name).count() == (5 if step == "VIEW" else 9)
    lake.append(spark.range(1), "silver", "t")
    assert spark.table(name).count() == 10


def test_readers_at_work_keep_the_release_before(spark, tmp_path):
    lake = Lake(str(tmp_path), prefix="readers_")
    rows = spark.range(6).withColumn("part", F.col("id") % 2)
    lake.overwrite(rows, "silver", "t", partition_by=["part"])
    reader = spark.table(lake.name("silver", "t"))
    lake.overwrite(rows.where("id > 2"), "silver", "t", partition_by=["part"])
    assert (reader.count(), spark.table(lake.name("silver", "t")).count()) == (6, 3)
    lake.replace_partitions(rows.where("part = 1").withColumn("part", F.lit(7)), "silver", "t", ["part"])
    assert spark.table(lake.name("silver", "t")).where("part = 7").count() == 3


def test_append_compares_only_the_days_at_hand(spark, tmp_path, monkeypatch):
    lake, compared = Lake(str(tmp_path), prefix="days_"), []
    day = lambda *rows: spark.createDataFrame(rows, "v int, day string").withColumn("day", F.col("day").cast("date"))
    rows_not_in = tables.rows_not_in

    def noted(rows, stored):
        compared.append(sorted(r.v for r in stored.collect()))
        return rows_not_in(rows, stored)

    monkeypatch.setattr(tables, "rows_not_in", noted)
    first = day((1, "2026-05-01"), (2, "2026-05-02"), (3, None))
    for rows in (first, first, day((2, "2026-05-02"), (2, "2026-05-02"), (4, "2026-05-03"))):
        lake.append_new_rows(rows, "quarantine", "t", day="day")
    assert compared == [[1, 2, 3], [2, 3]]
    assert sorted(r.v for r in lake.table(spark, "quarantine", "t").collect()) == [1, 2, 2, 3, 4]

from datetime import datetime

import pytest

from somnolake.functions import parse_iso_timestamp, salted_hash, severity_band
from somnolake.functions.clinical import event_rate

from .helpers import bronze

SALT = "test-salt"


def test_salted_hash_null_and_salt_checks(spark):
    df = spark.createDataFrame([(None,), ("a",)], "v string")
    out = [r[0] for r in df.select(salted_hash("v", "s")).collect()]
    assert out[0] is None and len(out[1]) == 64
    with pytest.raises(ValueError):
        salted_hash("v", "")
    with pytest.raises(ValueError):
        salted_hash("v", None)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-05-01T22:00:00Z", datetime(2026, 5, 1, 22)),
        ("2026-05-02T00:00:00+02:00", datetime(2026, 5, 1, 22)),
        ("2026-05-01 22:00:00.5", datetime(2026, 5, 1, 22, 0, 0, 500000)),
        ("2026-05-01", datetime(2026, 5, 1)),
        ("2026-05-01T22:00", None),
        ("2026-02-30T00:00:00Z", None),
        ("unknown", None),
        ("2026-05-01T22:00:00Z\n", None),
        (None, None),
    ],
)
def test_parse_iso_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_iso_timestamp("s")).collect()[0][0] == expected


@pytest.mark.parametrize("v,band", [(4.99, "normal"), (5.0, "mild"), (15.0, "moderate"), (30.0, "severe"), (-1.0, None), (None, None), (float("nan"), None)])
def test_severity_band(spark, v, band):
    df = spark.createDataFrame([(v,)], "v double")
    assert df.select(severity_band("v")).collect()[0][0] == band


@pytest.mark.parametrize("n,m,rate", [(3, 60, 3.0), (1, 0, 0.0), (None, 60, None), (2, None, None), (1, 7, 8.57), (2, -60, -2.0)])
def test_event_rate(spark, n, m, rate):
    df = spark.createDataFrame([(n, m)], "n int, m int")
    assert df.select(event_rate("n", "m")).collect()[0][0] == rate

"""Local time and the report window agree with the general conversion around
daylight-saving changes, under a UTC session zone and under another one.

All timestamps are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from donorlens.functions import columns as C

EDGES = [
    dt.datetime(2023, 3, 12, 6, 59, 59, 999999),
    dt.datetime(2023, 3, 12, 7, 0, 0),
    dt.datetime(2023, 11, 5, 5, 30),
    dt.datetime(2023, 11, 5, 6, 30),
    dt.datetime(2022, 3, 13, 2, 0, 31),
    dt.datetime(2022, 1, 1, 4, 59, 59),
    dt.datetime(2022, 1, 1, 5, 0, 0),
    dt.datetime(2023, 7, 1, 3, 59, 59),
    dt.datetime(2023, 7, 1, 4, 0, 0),
    dt.datetime(1900, 6, 1, 12, 0, 0),
    dt.datetime(9999, 12, 31, 23, 59, 59),
    None,
]


@pytest.fixture
def edges(spark):
    return spark.createDataFrame([(e,) for e in EDGES], "ts timestamp_ntz")


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
@pytest.mark.parametrize("tz", ["America/New_York", "Europe/Paris", "Asia/Kolkata"])
def test_local_time_matches_convert_timezone(spark, edges, session_zone, tz):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        # Compared inside Spark: the last edge lies past year 9999 in zones east of UTC.
        general = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("ts"))
        differing = edges.where(~general.eqNullSafe(C.local_time("ts", tz))).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert differing == 0


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_window_matches_a_plain_local_test(spark, edges, session_zone):
    w = C.ReportWindow.of(start="2022-01-01", as_of="2023-07-01", tz="America/New_York")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        got = {r.ts for r in edges.where(C.in_window("ts", w)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    local = [(e, e.replace(tzinfo=dt.timezone.utc).astimezone(C.ZoneInfo(w.tz)).replace(tzinfo=None))
             for e in EDGES if e is not None and e.year < 9999]
    expected = {e for e, lt in local if dt.datetime(2022, 1, 1) <= lt < dt.datetime(2023, 7, 1)}
    assert got == expected

"""Stored reports of the scheduled runs, and streams over tables stored as folders."""

import datetime as dt
import os

import pytest

from donorlens.functions.columns import ReportWindow
from donorlens.plans import daily
from donorlens.sources.tables import load_tables
from donorlens.streaming import streams
from tests.helpers import assert_same_rows, data_dir, spark_rows

WINDOW = ReportWindow(start=dt.date(2022, 1, 1), as_of=None, tz="America/New_York")


def test_breakdowns_of_several_run_dates_read_the_charges_once_a_year(spark, monkeypatch):
    t, read, charges = load_tables(spark, data_dir("sf0.001")), [], daily.succeeded_charges
    windows = [ReportWindow(start=dt.date(2022, 11, 1), as_of=as_of, tz=WINDOW.tz)
               for as_of in (dt.date(2022, 12, 31), dt.date(2023, 1, 31), dt.date(2023, 2, 1))]
    expected = [spark_rows(daily.daily_breakdown(t, w)) for w in windows]
    monkeypatch.setattr(daily, "succeeded_charges", lambda t, w: read.append(w.as_of) or charges(t, w))
    for report, rows in zip(daily.daily_breakdowns(t, windows), expected, strict=True):
        assert_same_rows(spark_rows(report), rows)
    assert read == [dt.date(2022, 12, 31), dt.date(2023, 2, 1)]


def test_streams_read_files_and_folders_and_need_one(spark, scratch):
    tables = data_dir("sf0.001")
    charges = load_tables(spark, tables).cancelled_subscription
    charges.repartition(3).write.parquet(f"{scratch}/cancelled_subscription.parquet")
    got = [spark_rows(streams.stream_recurring_churn(spark, streams.StreamSource.table_file(folder, "cancelled_subscription"), WINDOW))
           for folder in (tables, scratch)]
    assert got[0]
    assert_same_rows(got[0], got[1])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.StreamSource.table_file(f"{scratch}/none", "cancelled_subscription").read(spark)

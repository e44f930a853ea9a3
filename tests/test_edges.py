"""Edge cases of the report rules: cohort null logic, window edges, daylight
saving, snapshot ties, null amounts and statuses, and empty inputs.

All rows are made up for the tests."""

import datetime as dt

import pytest

from donorlens.functions.columns import ReportWindow
from donorlens.plans import daily
from donorlens.sources.tables import SchemaMismatch, conform, SCHEMAS
from tests.builders import charges, money, tables, ts
from tests.helpers import spark_rows

W = ReportWindow(start=dt.date(2022, 1, 1), as_of=dt.date(2023, 7, 1), tz="America/New_York")
OLD = ts("2021-01-01 00:00:00")
NEW = ts("2023-05-01 00:00:00")


def _gift(cid, cust, when="2023-03-05 16:00:00", amount="10.00"):
    return (cid, cust, amount, when, "succeeded", 0, "Contribution unique")


def test_null_email_in_cohort_empties_new_one_time(spark):
    t = tables(spark,
               dim_customer=[(1, "cus_1", None, "A", "B", "F", OLD), (2, "cus_2", "x@example.org", "C", "D", "M", NEW)],
               **charges([_gift(1, 2)]))
    assert spark_rows(daily.daily_new_one_time(t, W)) == []
    assert [r[2] for r in spark_rows(daily.daily_total_one_time(t, W))] == [1]


def test_null_email_gift_with_nonempty_cohort_counts_in_total_only(spark):
    t = tables(spark,
               dim_customer=[(1, "cus_1", "old@example.org", "A", "B", "F", OLD), (2, "cus_2", None, "C", "D", "M", NEW)],
               **charges([_gift(1, 2)]))
    assert spark_rows(daily.daily_new_one_time(t, W)) == []
    assert spark_rows(daily.daily_renewed_one_time(t, W)) == []
    assert [r[2] for r in spark_rows(daily.daily_total_one_time(t, W))] == [1]


def test_null_email_gift_with_empty_cohort_counts_as_new(spark):
    t = tables(spark, dim_customer=[(2, "cus_2", None, "C", "D", "M", NEW)], **charges([_gift(1, 2)]))
    assert [r[2] for r in spark_rows(daily.daily_new_one_time(t, W))] == [1]
    assert [r[2] for r in spark_rows(daily.daily_total_one_time(t, W))] == [1]


def test_cohort_cutoff_is_inclusive(spark):
    t = tables(spark, dim_customer=[
        (1, "cus_1", "a@example.org", "A", "B", "F", ts("2023-01-01 05:00:00")),
        (2, "cus_2", "b@example.org", "A", "B", "F", ts("2023-01-01 05:00:01")),
    ])
    emails = {r[0] for r in spark_rows(daily.existing_donor_cohort(t, W.as_of, W.tz))}
    assert emails == {"a@example.org"}


@pytest.mark.parametrize("when,inside", [
    ("2022-01-01 04:59:59", False), ("2022-01-01 05:00:00", True),
    ("2023-07-01 03:59:59", True), ("2023-07-01 04:00:00", False),
])
def test_window_edges(spark, when, inside):
    t = tables(spark, dim_customer=[(1, "cus_1", "a@example.org", "A", "B", "F", NEW)], **charges([_gift(1, 1, when)]))
    assert (len(spark_rows(daily.daily_total_one_time(t, W))) == 1) is inside


def test_repeated_local_hour_keeps_two_gifts(spark):
    t = tables(spark, dim_customer=[(1, "cus_1", "a@example.org", "A", "B", "F", NEW)],
               **charges([_gift(1, 1, "2022-11-06 05:30:00"), _gift(2, 1, "2022-11-06 06:30:00")]))
    assert spark_rows(daily.daily_total_one_time(t, W)) == [("2022-11-06", daily.LABEL_TOTAL_ONE_TIME, 2, money("20.00"))]


def test_churn_is_dated_by_utc_day(spark):
    t = tables(spark, cancelled_subscription=[("sub_1", ts("2023-07-01 02:00:00"), money("10.00"))])
    assert [r[0] for r in spark_rows(daily.daily_recurring_churn(t, W))] == ["2023-07-01"]


def test_latest_snapshot_of_the_day_wins(spark):
    t = tables(spark, fact_history_subscription=[
        (ts("2023-03-02 00:00:00"), 5), (ts("2023-03-02 03:00:00"), 7), (ts("2023-03-02 03:00:00"), None),
    ])
    assert spark_rows(daily.daily_active_subscribers(t, W)) == [
        ("2023-03-01", daily.LABEL_ACTIVE_SUBSCRIBERS, 7, money("0.00"))
    ]


def test_two_charges_on_signup_day_count_twice(spark):
    t = tables(spark, dim_customer=[(1, "cus_1", "a@example.org", "A", "B", "F", NEW)],
               **charges([(1, 1, "10.00", "2023-03-01 15:00:00", "succeeded", 0, "Contribution mensuelle"),
                          (2, 1, "10.00", "2023-03-01 16:00:00", "succeeded", 0, "Contribution mensuelle")]),
               fact_subscription=[(1, "sub_1", money("10.00"))],
               dim_subscription_detail=[("sub_1", "active", ts("2023-03-01 12:00:00"))])
    assert [r[2] for r in spark_rows(daily.daily_new_recurring(t, W))] == [2]


def test_gift_without_provider_id_gives_zero_row(spark):
    t = tables(spark, dim_customer=[(1, None, "a@example.org", "A", "B", "F", NEW)], **charges([_gift(1, 1)]))
    assert spark_rows(daily.daily_total_one_time(t, W)) == [("2023-03-05", daily.LABEL_TOTAL_ONE_TIME, 0, money("0.00"))]


def test_schema_mismatch_fails(spark):
    wrong = spark.createDataFrame([(1, "x")], "id_customer string, email string")
    with pytest.raises(SchemaMismatch):
        conform(wrong, SCHEMAS["dim_customer"], "dim_customer")

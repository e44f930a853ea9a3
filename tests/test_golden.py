"""The hand-worked example: expected rows were derived by reading the report
definitions, so they guard against making one mistake twice."""

import datetime as dt

from donorlens.functions.columns import ReportWindow
from donorlens.plans import daily
from tests.builders import golden, money
from tests.helpers import assert_same_rows, spark_rows

WINDOW = ReportWindow(start=dt.date(2022, 1, 1), as_of=dt.date(2023, 7, 1), tz="America/New_York")


def test_daily_breakdown(spark):
    m = money
    expected = [
        ("2023-03-01", daily.LABEL_NEW_RECURRING, 1, m("10.00")),
        ("2023-03-01", daily.LABEL_RECURRING_COLLECTED, 0, m("10.00")),
        ("2023-03-31", daily.LABEL_RECURRING_COLLECTED, 0, m("10.01")),
        ("2023-03-01", daily.LABEL_ACTIVE_SUBSCRIBERS, 2, m("0.00")),
        ("2023-03-05", daily.LABEL_NEW_ONE_TIME, 2, m("25.00")),
        ("2023-03-05", daily.LABEL_RENEWED_ONE_TIME, 1, m("50.00")),
        ("2023-03-05", daily.LABEL_TOTAL_ONE_TIME, 4, m("105.00")),
        ("2023-03-10", daily.LABEL_CHURN, 1, m("30.00")),
    ]
    assert_same_rows(spark_rows(daily.daily_breakdown(golden(spark), WINDOW)), expected, "daily_breakdown")


def test_wide_layout_has_one_row_per_day(spark):
    wide = spark_rows(daily.daily_breakdown_wide(golden(spark), WINDOW))
    assert [r[0] for r in wide] == ["2023-03-01", "2023-03-05", "2023-03-10", "2023-03-31"]
    first = wide[0]
    assert first[1] == 1 and first[5] == 2 and first[7] is None  # new recurring, active, no new one-time

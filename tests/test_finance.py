"""Receipts, reconciliation of the two reports, and charges before a cancellation."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from donorlens.functions.columns import ReportWindow
from donorlens.operators.sequences import latest_before
from donorlens.plans import finance, subscriptions
from donorlens.sources.tables import load_tables
from tests.builders import charges, money, tables, ts
from tests.helpers import data_dir

NEW_YORK = "America/New_York"


def test_latest_fact_equals_a_search_through_all(spark):
    rng = random.Random(8)
    moment = lambda: dt.datetime(2023, 1, 1) + dt.timedelta(minutes=rng.choice([5, 30]) * rng.randrange(2000))
    facts = [(rng.choice([1, 1, 1, 2, 3, None]), moment(), i) for i in range(1500)]
    queries = [(i, rng.choice([1, 1, 2, 4, None]), moment()) for i in range(500)]
    got = latest_before(spark.createDataFrame(queries, "id long, k long, at timestamp_ntz"),
                        spark.createDataFrame(facts, "k long, at timestamp_ntz, n long"), "k", "at", F.struct("at", "n")).collect()
    assert len(got) == 500
    for r in got:
        before = [(at, n) for k, at, n in facts if k is not None and k == r.k and at <= r.at]
        assert (tuple(r.latest) if r.latest else None) == max(before, default=None)


def test_last_charge_before_a_cancellation(spark):
    rows = charges([
        (1, 7, "5.00", "2023-01-01 10:00:00", "succeeded", 0, "Contribution mensuelle"),
        (2, 7, "5.00", "2023-02-01 10:00:00", "Failed", 0, "Contribution mensuelle"),
        (3, 7, "5.00", "2023-02-01 10:00:00", "succeeded", 0, "Contribution unique"),
        (4, 7, "5.00", "2023-03-01 10:00:00", "succeeded", 1, "Contribution mensuelle"),
        (5, 7, "5.00", "2023-03-01 10:00:00", "failed", 0, "Contribution mensuelle"),
    ])
    ends = {"a": "2023-02-01 10:00:00", "b": "2023-02-01 09:59:59", "c": "2023-09-01 00:00:00", "d": "2022-01-01 00:00:00"}
    t = tables(spark, **rows, fact_subscription=[(7, s, money(5)) for s in [*ends, "open"]],
               dim_subscription_detail=[(s, "active", ts("2021-01-01 00:00:00")) for s in [*ends, "open"]],
               cancelled_subscription=[(s, ts(at), money(5)) for s, at in ends.items()] + [("c", ts("2023-10-01 00:00:00"), money(5))])
    got = {r.id_subscription_detail: (r.last_charge, r.last_status, r.after_failure) for r in subscriptions.churn_after_failed_payment(t).collect()}
    assert got == {"a": (2, "failed", True), "b": (1, "succeeded", False), "c": (5, "failed", True), "d": (None, None, False)}


def test_receipts_by_hand(spark):
    people = [(1, "c1", "Ann@x.org", "ann", "Roy", "F", None), (2, "c2", "ann@x.org", "Ann", "ROY", None, None),
              (3, "c3", "bo@x.org", None, "Li", None, None), (4, "c4", "bo@x.org", None, "Li", "M", None), (5, "c5", " ", "No", "Mail", None, None)]
    rows = charges([
        (1, 1, "10.00", "2022-03-01 12:00:00", "succeeded", 0, "Don unique"),
        (2, 2, "20.00", "2022-04-01 12:00:00", "Succeeded", 0, None, "5.50"),
        (3, 3, "7.00", "2023-01-01 04:59:59", "succeeded", 0, "x"),
        (4, 4, "8.00", "2023-01-01 05:00:00", "succeeded", 0, "x"),
        (5, 3, "9.00", "2022-05-05 12:00:00", "succeeded", 0, "x", "9.00"),
        (6, 5, "9.00", "2022-05-05 12:00:00", "succeeded", 0, "x"),
        (7, 4, "9.00", "2022-05-05 12:00:00", "succeeded", 1, "x"),
    ])
    rows["fact_charge"] += rows["fact_charge"][:1]
    t = tables(spark, dim_customer=people, **rows)
    assert sorted(map(tuple, finance.annual_donation_receipts(t, "2023-12-31").collect())) == [
        (2022, 1, "ann@x.org", "Ann", "ROY", 2, Decimal("24.50")), (2022, 2, "bo@x.org", None, "Li", 1, Decimal("7.00"))]
    assert [r.total for r in finance.annual_donation_receipts(t, "2024-01-01").where("year = 2023").collect()] == [Decimal("8.00")]


def test_receipt_numbers_have_no_gaps(spark):
    donors = 20_000
    base = spark.range(donors)
    people = base.selectExpr("id AS id_customer", "concat('c', id) AS id_customer_stripe", "concat(id % 9973, '@x.org') AS email",
                             "'A' AS firstname", "cast(id AS string) AS lastname", "'F' AS gender", "timestamp_ntz'2021-01-01 00:00:00' AS creation_date")
    fact = base.selectExpr("id AS id_charge", "id AS id_customer", "id AS id_charge_detail", "cast(5 AS decimal(18,2)) AS amount", "cast(0 AS decimal(18,2)) AS amount_refunded")
    detail = base.selectExpr("id AS id_charge_detail", "timestamp_ntz'2021-07-01 00:00:00' + make_dt_interval(cast(400 * (id % 2) AS int)) AS creation_date",
                             "'succeeded' AS status", "0 AS is_refunded", "'x' AS description")
    t = tables(spark).replace(dim_customer=people, fact_charge=fact, dim_charge_detail=detail)
    got = finance.annual_donation_receipts(t, "2023-01-01").select("year", "receipt_number", "email", "lastname").collect()
    years = defaultdict(list)
    for r in got:
        years[r.year].append((r.receipt_number, r.email, r.lastname))
    assert sorted(years) == [2021, 2022]
    for rows in years.values():
        assert [n for n, _, _ in sorted(rows)] == list(range(1, donors // 2 + 1))
        assert [r[1:] for r in sorted(rows)] == sorted(r[1:] for r in rows)


def test_reconciliation_balances_and_ends_at_valid_charges(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    w = ReportWindow.of(as_of="2023-07-01", tz=NEW_YORK)
    months = defaultdict(dict)
    for r in finance.report_reconciliation(t, w).collect():
        months[r.month][r.line] = r.dollars
    assert len(months) == 18
    for lines in months.values():
        assert set(lines) == set(finance.RECONCILIATION_LINES)
        assert sum(lines.values()) - lines["overview"] == lines["overview"]
    assert all(any(lines[name] for lines in months.values()) for name in finance.RECONCILIATION_LINES)

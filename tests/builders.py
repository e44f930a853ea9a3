"""Small hand-made inputs for the tests.

Every value here is made up for the tests; none comes from a real export.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from donorlens.sources.tables import SCHEMAS, TABLE_NAMES, Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def tables(spark, **rows) -> Tables:
    """A bundle from lists of row tuples; tables not given are empty."""
    frames = {}
    for name in TABLE_NAMES:
        frames[name] = spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
    return Tables(**frames)


def charges(rows):
    """(id, customer, amount, utc time, status, is_refunded, description[, refunded]) to fact and detail rows."""
    fact, detail = [], []
    for row in rows:
        cid, cust, amount, when, status, refunded_flag, description, *rest = row
        refunded = rest[0] if rest else 0
        fact.append((cid, cust, cid, money(amount), money(refunded)))
        detail.append((cid, ts(when), status, refunded_flag, description))
    return {"fact_charge": fact, "dim_charge_detail": detail}


def golden(spark) -> Tables:
    """The hand-worked example: four customers, nine charges, two subscriptions."""
    customers = [
        (1, "cus_1", "ann@example.org", "Ann", "Roy", "F", ts("2021-06-01 12:00:00")),
        (2, "cus_2", "ANN@example.org", "Ann", "Roy-Li", "F", ts("2023-02-01 12:00:00")),
        (3, "cus_3", "bo@example.org", "Bo", "Tran", None, ts("2023-03-01 12:00:00")),
        (4, "cus_4", "", "Cy", "Diaz", "M", ts("2023-03-01 12:00:00")),
    ]
    ch = charges([
        (1, 1, "10.00", "2023-03-01 15:00:00", "succeeded", 0, "Contribution mensuelle"),
        (2, 1, "10.01", "2023-04-01 03:30:00", "succeeded", 0, "Contribution mensuelle"),
        (3, 2, "50.00", "2023-03-05 15:00:00", "succeeded", 0, "Contribution unique"),
        (4, 3, "20.00", "2023-03-05 16:00:00", "succeeded", 0, "Contribution unique"),
        (5, 3, "20.00", "2023-03-05 16:00:00", "succeeded", 0, "Contribution unique"),
        (6, 3, "30.00", "2023-03-05 16:00:00", "succeeded", 1, "Contribution unique", "30.00"),
        (7, 4, "5.00", "2023-03-05 17:00:00", "succeeded", 0, "Contribution unique"),
        (8, 3, "99.00", "2023-03-06 15:00:00", "failed", 0, "Contribution unique"),
        (9, 3, "7.00", "2023-03-07 15:00:00", "succeeded", 0, "Don unique"),
    ])
    return tables(
        spark,
        dim_customer=customers,
        **ch,
        fact_subscription=[(1, "sub_1", money("10.00")), (1, "sub_2", money("15.00"))],
        dim_subscription_detail=[
            ("sub_1", "active", ts("2023-03-01 14:59:00")),
            ("sub_2", "canceled", ts("2022-05-01 12:00:00")),
        ],
        fact_history_subscription=[(ts("2023-03-02 00:00:00"), 2)],
        cancelled_subscription=[
            ("sub_2", ts("2023-03-10 02:00:00"), money("15.00")),
            ("sub_2", ts("2023-03-10 02:00:00"), money("15.00")),
        ],
    )

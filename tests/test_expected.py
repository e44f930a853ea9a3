"""Expected giving on planted donors: half give a fixed amount every month, half gave once."""

import datetime as dt
import random

import pytest

from donorlens.plans import expected
from tests.builders import charges, tables, ts

MEMBERS = 400


@pytest.fixture(scope="module")
def planted(spark):
    rng, rows, first = random.Random(3), [], dt.datetime(2020, 1, 1)
    for who in range(MEMBERS):
        amount = rng.choice([5, 10, 20, 50, 200])
        if who % 2:
            day = rng.randrange(1, 29)
            days = [dt.datetime(2020 + m // 12, m % 12 + 1, day, 15) for m in range(48)]
        else:
            days = [first + dt.timedelta(days=rng.randrange(4 * 365), hours=9)]
        rows += [(len(rows) + i, who, amount, str(day), "succeeded", 0, "Don") for i, day in enumerate(days)]
    people = [(who, f"c{who}", f"{who}@x.org", "A", "B", None, None) for who in range(MEMBERS)]
    return rows, people


def test_planted_donors(spark, planted):
    rows, people = planted
    as_of = dt.datetime(2023, 1, 1, 5)
    got = expected.expected_yearly_giving(tables(spark, dim_customer=people, **charges(rows)), "2023-01-01").collect()
    following, gift = dict.fromkeys(range(MEMBERS), 0), {}
    for _, who, amount, at, *_ in rows:
        gift[who] = amount
        if as_of <= ts(at) < as_of + dt.timedelta(days=365):
            following[who] += amount
    near = {0: [], 1: []}
    for r in got:
        who = int(r.email.split("@")[0])
        near[who % 2].append(abs(float(r.expected) - following[who]) <= following[who] / 4 if who % 2 else float(r.expected) < gift[who] / 4)
    assert len(near[1]) == MEMBERS // 2 and len(near[0]) > MEMBERS // 4
    assert all(sum(hits) >= 0.9 * len(hits) for hits in near.values())
    assert [r.email for r in sorted(got, key=lambda r: r.rank)] == [r.email for r in sorted(got, key=lambda r: (-r.expected, r.email))]
    assert sorted(r.rank for r in got) == list(range(1, len(got) + 1))

    earlier = [row for row in rows if ts(row[3]) < as_of]
    again = expected.expected_yearly_giving(tables(spark, dim_customer=people, **charges(earlier)), "2023-01-01").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_without_history_members_repeat_their_year(spark, planted):
    rows, people = planted
    t = tables(spark, dim_customer=people, **charges([row for row in rows if ts(row[3]) < ts("2020-07-01 00:00:00")]))
    got = expected.expected_yearly_giving(t, "2020-07-01").collect()
    assert got and all(r.expected == r.given_before > 0 for r in got)
    assert expected.expected_yearly_giving(tables(spark), "2020-07-01").count() == 0

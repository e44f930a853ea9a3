"""Approximate queries stay within their promised error against exact answers."""

import math
from collections import defaultdict

from donorlens import jobs
from donorlens.plans import approx, giving
from donorlens.operators import relations as R
from donorlens.functions import columns as C
from donorlens.sources.tables import load_tables
from tests.helpers import spark_rows
from pyspark.sql import functions as F


def test_daily_donors_within_five_percent(spark, sf001_dir):
    t = load_tables(spark, sf001_dir)
    w = jobs.STANDARD_RUN
    exact = {
        r[0]: (r[1], r[2])
        for r in spark_rows(
            R.valid_charges(t).where(C.in_window("creation_date", w))
            .groupBy(C.local_day("creation_date", w.tz).alias("d"))
            .agg(F.countDistinct(F.lower("email")), F.count(F.lit(1)))
        )
    }
    got = {r[0]: (r[1], r[2]) for r in spark_rows(approx.approx_daily_donors(t, w))}
    assert set(got) == set(exact)
    for day, (estimate, charges) in got.items():
        donors, rows = exact[day]
        assert charges == rows
        assert abs(estimate - donors) <= 0.05 * donors


def test_monthly_quantiles_are_close_in_rank(spark, sf001_dir):
    t = load_tables(spark, sf001_dir)
    amounts = defaultdict(list)
    rows = R.valid_charges(t).where(C.is_one_time("description") & F.col("amount").isNotNull()).select(
        C.local_month("creation_date", C.DEFAULT_TZ).alias("m"), "amount")
    for m, a in spark_rows(rows):
        amounts[m].append(a)
    for month, gifts, median, p90 in spark_rows(approx.approx_monthly_gift_quantiles(t)):
        values = sorted(amounts[month])
        assert gifts == len(values)
        for q, v in ((0.5, median), (0.9, p90)):
            target = math.ceil(q * len(values))
            slack = max(1, math.ceil(0.01 * len(values)))
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_heavy_customers(spark, sf001_dir):
    t = load_tables(spark, sf001_dir)
    counts = {r[0]: r[1] for r in spark_rows(t.fact_charge.groupBy("id_customer").count())}
    n = sum(counts.values())
    got = {r[0]: r[1] for r in spark_rows(approx.approx_heavy_customers(t))}
    for cid, c in counts.items():
        if cid is not None and c >= 0.01 * n:
            assert cid in got
    for cid, estimate in got.items():
        assert counts[cid] >= 0.005 * n
        assert abs(estimate - counts[cid]) <= 0.005 * n
    assert 42 in got  # the shared kiosk account


def test_value_deciles_are_balanced(spark, sf001_dir):
    deciles = [r[2] for r in spark_rows(giving.member_value_deciles(load_tables(spark, sf001_dir)))]
    sizes = [deciles.count(d) for d in range(1, 11)]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)

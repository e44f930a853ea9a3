"""Plan shape: no Python in the hot path, no Cartesian products, and time
bounds reach the Parquet scans."""

import contextlib
import datetime as dt
import io
import re
from decimal import Decimal

import pytest

from donorlens import jobs
from donorlens.plans import daily, quality
from donorlens.sources.tables import load_tables
from tests import builders


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def t(spark, sf001_dir):
    return load_tables(spark, sf001_dir)


@pytest.mark.parametrize("build", [
    lambda t: daily.daily_breakdown(t, jobs.STANDARD_RUN),
])
def test_no_python_and_no_cartesian_product(t, build):
    plan = _plan(build(t))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_window_bounds_are_pushed_to_the_scan(t):
    plan = _plan(daily.daily_total_one_time(t, jobs.STANDARD_RUN))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "creation_date" in line]
    assert pushed
    assert "GreaterThanOrEqual(creation_date," in pushed[0] and "LessThan(creation_date," in pushed[0]


@pytest.mark.parametrize("build, joined_on", [
    (lambda t: daily.daily_renewed_one_time(t, jobs.STANDARD_RUN), "email"),
    (quality.validate_source_tables, "id_customer"),
])
def test_rows_of_a_busy_customer_are_dealt_over_several_tasks(spark, build, joined_on):
    session = spark.newSession()
    for name, value in {"autoBroadcastJoinThreshold": "-1", "shuffle.partitions": "8",
                        "adaptive.coalescePartitions.enabled": "false", "adaptive.advisoryPartitionSizeInBytes": "1k",
                        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
                        "adaptive.skewJoin.skewedPartitionFactor": "2"}.items():
        session.conf.set(f"spark.sql.{name}", value)
    n = 4000
    owner = [1 if i % 2 else i for i in range(n)]
    gift = dt.datetime(2022, 3, 1)
    rows = builders.tables(
        session,
        dim_customer=[(i, f"cus_{i}", f"{i}@example.org", None, None, None, dt.datetime(2020, 1, 1)) for i in range(n)],
        fact_charge=[(i, owner[i], i, Decimal(5), Decimal(0)) for i in range(n)],
        dim_charge_detail=[(i, gift + dt.timedelta(minutes=i), "succeeded", 0, "Contribution unique") for i in range(n)],
    )
    report = build(rows)
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.search(rf"SortMergeJoin\(skew=true\) \[{joined_on}#", plan)

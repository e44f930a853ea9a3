"""Approximate aggregates for dashboards over very large charge tables.

All three keep bounded memory per group: theta sketches for distinct
donors, Greenwald-Khanna summaries for quantiles, and a frequent-items pass for
heavy customers. Each is one distributed aggregation with map-side partial
sketches; no group is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions import columns as C
from donorlens.operators import relations as R
from donorlens.sources.tables import Tables

# A theta sketch of 2**14 entries counts exactly until it is full and has a relative
# standard error of 0.8% from then on, well inside a 5% bound on every day.
SKETCH_LOG_ENTRIES = 14
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_donors(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Per local day of the window: estimated distinct donors and exact charge count."""
    day = C.local_day("creation_date", w.tz).alias("journee")
    return R.valid_charges(t).where(C.in_window("creation_date", w)).groupBy(day).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(C.lower_email("email"), SKETCH_LOG_ENTRIES)).cast("double").alias("donors_estimate"),
        F.count(F.lit(1)).alias("charges"),
    )


def approx_monthly_gift_quantiles(t: Tables, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Per local month: one-time gift count with approximate median and 90th percentile."""
    v = R.valid_charges(t).where(C.is_one_time("description") & F.col("amount").isNotNull())
    agg = v.groupBy(C.local_month("creation_date", tz).alias("month")).agg(
        F.count(F.lit(1)).alias("gifts"),
        F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "month", "gifts",
        C.money(F.col("_q")[0]).alias("median_amount"),
        C.money(F.col("_q")[1]).alias("p90_amount"),
    )


def approx_heavy_customers(t: Tables, min_share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Customer ids owning at least `min_share` of all charge rows.

    A frequent-items pass finds every id above `support` (a superset, at most
    1/support candidates), so the candidate list has a proven size bound and is
    broadcast to count the candidates exactly in one more pass.
    """
    f = t.fact_charge.select("id_customer")
    total = f.select(F.count(F.lit(1))).scalar()
    candidates = (
        f.where(F.col("id_customer").isNotNull())
        .freqItems(["id_customer"], support)
        .select(F.explode("id_customer_freqItems").alias("id_customer"))
    )
    counts = f.join(F.broadcast(candidates), "id_customer", "left_semi").groupBy("id_customer").agg(
        F.count(F.lit(1)).alias("charges_estimate")
    )
    share = F.col("charges_estimate").cast("double") / total.cast("double")
    return counts.select("id_customer", "charges_estimate", share.alias("share_estimate")).where(
        F.col("share_estimate") >= F.lit(min_share)
    )

"""Subscription analytics: tenure, status summary, active counts recomputed from
events, monthly churn, lapsed recurring donors and one-time-to-monthly
conversions.

Counts over time are computed from events rather than by pairing every day
with every subscription: a subscription adds one on its first active day and
removes one on its first cancelled day, and a running sum over the (bounded)
calendar turns the events into daily or monthly counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.functions import columns as C
from donorlens.operators import relations as R
from donorlens.operators import sequences as S
from donorlens.plans import daily
from donorlens.plans.giving import amount_band
from donorlens.sources.tables import Tables


def _subscriptions_with_first_cancel(t: Tables) -> DataFrame:
    return R.distinct_subscriptions(t).join(R.first_cancellations(t).withColumnRenamed("id", "id_subscription_detail"),
                                            "id_subscription_detail", "left")


def subscription_tenure(t: Tables) -> DataFrame:
    """Per subscription: owner, amount, creation, first cancellation and whole days between."""
    s = _subscriptions_with_first_cancel(t)
    return s.select(
        "id_subscription_detail",
        "id_customer",
        F.col("subscription_amount").alias("amount"),
        F.col("subscription_created").alias("created"),
        "canceled_at",
        S.whole_days(F.col("subscription_created"), F.col("canceled_at")).alias("tenure_days"),
        F.col("subscription_status").alias("status"),
    )


def subscription_status_summary(t: Tables) -> DataFrame:
    """Subscriptions, owners and monthly value by recorded status (trimmed, lowercased)."""
    s = R.distinct_subscriptions(t)
    status = F.coalesce(F.lower(F.trim(F.col("subscription_status"))), F.lit("unknown"))
    return s.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.countDistinct("id_customer").alias("customers"),
        C.money(F.sum("subscription_amount")).alias("monthly_amount"),
    )


def active_subscribers_recomputed(spark: SparkSession, t: Tables, w: C.ReportWindow) -> DataFrame:
    """Active subscriptions at the end of each local day, beside the stored snapshot.

    A subscription is active at the end of day d when created before the next
    local midnight and not cancelled before it, that is from the local day of
    its creation up to the day before the local day of its first cancellation.
    """
    as_of = w.as_of or C.today_in(w.tz)
    s = _subscriptions_with_first_cancel(t).select(
        F.to_date(C.local_time("subscription_created", w.tz)).alias("on"),
        F.to_date(C.local_time("canceled_at", w.tz)).alias("off"),
    )
    start = F.lit(w.start)
    ever = s.where(F.col("off").isNull() | (F.col("off") > F.col("on")))
    ups = ever.select(F.greatest(F.col("on"), start).alias("day"), F.lit(1).alias("delta"))
    downs = ever.where(F.col("off").isNotNull()).select(
        F.greatest(F.col("off"), start).alias("day"), F.lit(-1).alias("delta")
    )
    events = ups.unionByName(downs).where(F.col("day") < F.lit(as_of)).groupBy("day").agg(
        F.sum("delta").alias("delta")
    )
    days = daily.calendar(spark, w.start, as_of).join(events, "day", "left")
    # The calendar is bounded by the window length, so one ordered pass over it is cheap.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = days.select("day", F.coalesce(F.sum("delta").over(running), F.lit(0)).cast("bigint").alias("active"))
    snaps = daily.daily_active_subscribers(t, w).select(F.to_date("journee").alias("day"), F.col("quantite").alias("snapshot"))
    out = counts.join(snaps, "day", "left")
    return out.select(
        C.day_string(F.col("day")).alias("journee"),
        "active",
        "snapshot",
        (F.col("active") - F.col("snapshot")).alias("difference"),
    )


def monthly_churn_rate(spark: SparkSession, t: Tables, w: C.ReportWindow) -> DataFrame:
    """Per local month: subscriptions active at its start, cancelled during it, and the rate."""
    as_of = w.as_of or C.today_in(w.tz)
    first_month = dt.date(w.start.year, w.start.month, 1)
    last_month = dt.date(as_of.year, as_of.month, 1)
    s = _subscriptions_with_first_cancel(t).select(
        F.trunc(C.local_time("subscription_created", w.tz), "month").alias("cm"),
        F.trunc(C.local_time("canceled_at", w.tz), "month").alias("xm"),
    )
    # Active at the start of month m: created in an earlier month, not cancelled in an earlier month.
    on = F.add_months(F.col("cm"), 1)
    off = F.add_months(F.col("xm"), 1)
    ever = s.where(F.col("xm").isNull() | (off > on))
    ups = ever.select(F.greatest(on, F.lit(first_month)).alias("m"), F.lit(1).alias("delta"))
    downs = ever.where(F.col("xm").isNotNull()).select(
        F.greatest(off, F.lit(first_month)).alias("m"), F.lit(-1).alias("delta")
    )
    events = ups.unionByName(downs).where(F.col("m") < F.lit(last_month)).groupBy("m").agg(F.sum("delta").alias("delta"))
    cancelled = s.where(F.col("xm").isNotNull() & (F.col("cm") < F.col("xm"))).groupBy(F.col("xm").alias("m")).agg(
        F.count(F.lit(1)).alias("cancelled")
    )
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).where(F.col("m") < F.lit(last_month))
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    counts = months.join(events, "m", "left").select(
        "m", F.coalesce(F.sum("delta").over(running), F.lit(0)).cast("bigint").alias("active_at_start")
    )
    out = counts.join(cancelled, "m", "left").select(
        F.date_format("m", "yyyy-MM").alias("month"),
        "active_at_start",
        F.coalesce(F.col("cancelled"), F.lit(0)).cast("bigint").alias("cancelled"),
    )
    return out.withColumn(
        "churn_rate",
        F.when(F.col("active_at_start") > 0, F.col("cancelled").cast("double") / F.col("active_at_start").cast("double")),
    )


def lapsed_recurring_donors(t: Tables, as_of, tz: str = C.DEFAULT_TZ, lapse_days: int = 45) -> DataFrame:
    """Customers with an open subscription and no successful recurring charge for 45 days."""
    ref = C.utc_of_local(C.ReportWindow.of(as_of=as_of, tz=tz).as_of, tz)
    cancelled = t.cancelled_subscription.where(F.col("canceled_at") <= ref).select(
        F.col("id").alias("id_subscription_detail")
    )
    open_subs = (
        t.fact_subscription.select("id_subscription_detail", "id_customer").distinct()
        .join(cancelled, "id_subscription_detail", "left_anti")
        .groupBy("id_customer").agg(F.count(F.lit(1)).alias("open_subscriptions"))
    )
    last = (
        R.charges_with_detail(t, succeeded=True)
        .where(~C.mentions_unique("description") & (F.col("creation_date") < ref))
        .groupBy("id_customer").agg(F.max("creation_date").alias("last_recurring_at"))
    )
    joined = open_subs.join(last, "id_customer", "left")
    lapsed = F.col("last_recurring_at").isNull() | (
        F.timestamp_diff("MICROSECOND", F.col("last_recurring_at"), ref) > F.lit(lapse_days * S.MICROS_PER_DAY)
    )
    return joined.where(lapsed).select(
        "id_customer",
        F.col("open_subscriptions").cast("bigint"),
        "last_recurring_at",
        S.whole_days(F.col("last_recurring_at"), ref).alias("days_since"),
    )


def one_time_to_recurring_conversions(t: Tables) -> DataFrame:
    """Members whose first one-time gift was later followed by a subscription."""
    first = (
        R.valid_charges(t).where(C.is_one_time("description"))
        .groupBy(C.lower_email("email").alias("email")).agg(F.min("creation_date").alias("first_gift_at"))
    )
    cust = t.dim_customer.select("id_customer", C.lower_email("email").alias("email"))
    subs = R.subscriptions(t).join(cust, "id_customer", "inner").select(
        "email", "subscription_created", "subscription_amount"
    )
    later = subs.join(first, "email", "inner").where(F.col("subscription_created") > F.col("first_gift_at"))
    pick = F.min(F.struct(
        F.col("subscription_created"),
        F.col("subscription_amount").isNull(),
        -F.col("subscription_amount"),
        F.col("subscription_amount"),
    ))
    agg = later.groupBy("email", "first_gift_at").agg(pick.alias("_p"))
    return agg.select(
        "email", "first_gift_at",
        F.col("_p.subscription_created").alias("subscribed_at"),
        S.whole_days(F.col("first_gift_at"), F.col("_p.subscription_created")).alias("days_to_convert"),
        F.col("_p.subscription_amount").alias("subscription_amount"),
    )


def churn_after_failed_payment(t: Tables) -> DataFrame:
    """Cancelled subscriptions with their owner's last recurring charge, and whether it had failed.

    The tables do not tie charges to subscriptions, so all recurring charges of the owner count,
    whatever their status. Only charges at or before the first cancellation do.
    """
    cancelled = _subscriptions_with_first_cancel(t).where(F.col("canceled_at").isNotNull()).select(
        "id_subscription_detail", "id_customer", F.col("canceled_at").alias("at"))
    charges = R.charges_with_detail(t).where(~C.mentions_unique("description")).withColumnRenamed("creation_date", "at")
    charge = F.struct("at", "id_charge", F.lower("charge_status").alias("status"))
    return S.latest_before(cancelled, charges, "id_customer", "at", charge).select(
        "id_subscription_detail", "id_customer", F.col("at").alias("canceled_at"),
        F.col("latest.id_charge").alias("last_charge"), F.col("latest.at").alias("last_charge_at"),
        F.col("latest.status").alias("last_status"), F.coalesce(F.col("latest.status") == "failed", F.lit(False)).alias("after_failure"))


def recurring_revenue_movements(spark: SparkSession, t: Tables, w: C.ReportWindow) -> DataFrame:
    """Per complete local month, committed monthly giving at its start and end, and what moved it.

    A donor's pledge is the sum of its open subscriptions. Subscriptions become changes of the pledge in the
    month in which they start or end, so donors are never paired with months in which nothing happens to them.
    """
    as_of = w.as_of or C.today_in(w.tz)
    first = w.start if w.start.day == 1 else (w.start.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    before = (first - dt.timedelta(days=1)).replace(day=1)
    created, cancelled = (F.trunc(C.local_time(c, w.tz), "month") for c in ("subscription_created", "canceled_at"))
    amount = F.coalesce("subscription_amount", F.lit(0))
    ever_open = cancelled.isNull() | (cancelled > created)
    changes = F.array(F.struct(created.alias("month"), F.when(ever_open, amount).otherwise(0).alias("change")),
                      F.struct(F.when(ever_open, cancelled).alias("month"), (-amount).alias("change")))
    per_record = _subscriptions_with_first_cancel(t).select("id_customer", F.inline(changes)).where("month is not null").groupBy(
        "id_customer", "month").agg(F.sum("change").alias("change"))
    people = t.dim_customer.where(C.usable_email()).select("id_customer", C.lower_email().alias("email"))
    per_donor = per_record.join(people, "id_customer", "left").groupBy(
        "email", F.when(F.col("email").isNull(), F.col("id_customer")).alias("id"), "month").agg(F.sum("change").alias("change"))

    history = Window.partitionBy("email", "id").orderBy("month")
    pledges = per_donor.select("month", "change", F.sum("change").over(history).alias("closing"),
                               (F.row_number().over(history) > 1).alias("known")).withColumn("opening", F.col("closing") - F.col("change"))
    opening, closing = F.col("opening"), F.col("closing")
    kind = (F.when((opening == 0) & (closing == 0), None).when(closing == 0, "stopped").when((opening == 0) & F.col("known"), "returned")
            .when(opening == 0, "joined").when(closing > opening, "raised").when(closing < opening, "lowered"))
    moved = ["joined", "returned", "raised", "lowered", "stopped"]
    per_month = pledges.withColumn("kind", kind).groupBy(F.greatest("month", F.lit(before)).alias("month")).agg(
        F.sum("change").alias("change"), F.sum((closing != 0).cast("int") - (opening != 0).cast("int")).alias("donors"),
        *[F.sum(F.when(F.col("kind") == k, F.abs("change"))).alias(k) for k in moved])

    months = daily.calendar(spark, before, as_of.replace(day=1), "month").where(F.dayofmonth("month") == 1)
    # One row per month of the window, so the ordered pass is small.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.coalesce("change", F.lit(0))
    totals = months.join(per_month, "month", "left").select(
        "*", F.sum(change).over(so_far).alias("closing"), F.sum(F.coalesce("donors", F.lit(0))).over(so_far).alias("giving"))
    return totals.where(F.col("month") >= F.lit(first)).select(
        F.date_format("month", "yyyy-MM").alias("month"), C.money(F.col("closing") - change).alias("opening"),
        *[C.money(F.coalesce(k, F.lit(0))).alias(k) for k in moved], C.money(F.col("closing")).alias("closing"), F.col("giving").alias("donors"))


def subscription_lifetime_value(t: Tables, as_of, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Per band of monthly amount and month of life: how many subscriptions last, and what they bring in by then.

    A survival curve over months of 30 days. Subscriptions still open count for the months they have completed.
    """
    ref = C.utc_of_local(C.ReportWindow.of(as_of=as_of, tz=tz).as_of, tz)
    created, amount = F.col("subscription_created"), F.col("subscription_amount")
    completed = F.floor(S.whole_days(created, ref) / 30)
    ended = F.floor(S.whole_days(created, F.greatest(created, F.col("canceled_at"))) / 30) + 1
    lives = _subscriptions_with_first_cancel(t).where(created < ref).select(
        amount_band(amount).alias("band"), amount.alias("amount"), completed.alias("completed"),
        F.when(F.col("canceled_at").isNotNull(), ended).alias("ended"))
    # `last`: the last month in which the subscription is at risk, 0 if it has completed none.
    last = F.least("completed", "ended").alias("last")
    ends = lives.groupBy("band", last).agg(
        F.count("*").alias("ends"), F.count_if(F.col("ended") <= F.col("completed")).alias("lost"), F.sum("amount").alias("amount"), F.count("amount").alias("amounts"))

    # From here on there is one row per band and month.
    band = Window.partitionBy("band")
    months = ends.groupBy("band").agg(F.max("last").alias("months"), (F.sum("amount").cast("double") / F.sum("amounts")).alias("mean"))
    months = months.where("months > 0").select("band", "mean", F.explode(F.sequence(F.lit(1).cast("bigint"), "months")).alias("last"))
    curve = months.join(ends.select("band", "last", "ends", "lost"), ["band", "last"], "left").select(
        "band", "mean", "last", F.coalesce("lost", F.lit(0)).alias("lost"),
        F.sum("ends").over(band.orderBy("last").rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"))
    curve = curve.withColumn("survival", F.product(1 - F.col("lost") / F.col("at_risk")).over(
        band.orderBy("last").rowsBetween(Window.unboundedPreceding, 0)))
    payments = 1 + F.coalesce(F.sum("survival").over(band.orderBy("last").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return curve.select("band", F.col("last").cast("int").alias("n"), "at_risk", "lost", "survival", (F.col("mean") * payments).alias("value"))


def recurring_charge_links(t: Tables) -> DataFrame:
    """Each recurring charge with the subscription of its customer that it most likely pays for.

    Among the subscriptions open at the time, one of the same amount is preferred, then the one whose monthly
    date is nearest, then the latest. Charges meet only their own customer's subscriptions, which are few, and
    the pairs are reduced to one row per charge before anything is shuffled again.
    """
    charges = R.charges_with_detail(t).where(~C.mentions_unique("description")).select(
        "id_charge", "id_customer", F.col("creation_date").alias("charged_at"), F.lower("charge_status").alias("status"), "amount").distinct()
    owned = _subscriptions_with_first_cancel(t).drop("subscription_status")
    charged, created = C.utc_day("charged_at"), C.utc_day("subscription_created")
    is_open = (created <= charged) & (F.col("canceled_at").isNull() | (F.col("canceled_at") >= F.col("charged_at")))
    month = (F.year(charged) - F.year(created)) * 12 + F.month(charged) - F.month(created)
    away = F.least(*[F.abs(F.date_diff(F.add_months(created, F.greatest(month + near, F.lit(0))), charged)) for near in (-1, 0, 1)])
    same = F.coalesce(F.col("amount") == F.col("subscription_amount"), F.lit(False))
    fit = F.struct(same.alias("same"), (-away).alias("near"), "subscription_created", "id_subscription_detail")
    pairs = charges.join(owned, "id_customer", "left").withColumn("fit", F.when(is_open, fit))
    return pairs.groupBy("id_charge", "id_customer", "charged_at", "status").agg(
        F.max("fit").alias("best"), F.count("fit").alias("candidates"), F.count_if(F.col("fit.same")).alias("same_amount")).select(
        "id_charge", "id_customer", "charged_at", "status", F.col("best.id_subscription_detail").alias("id_subscription_detail"), "candidates", "same_amount")


def subscription_payments(t: Tables, links: DataFrame) -> DataFrame:
    """Per subscription: succeeded charges, and the last charge of any status, from `recurring_charge_links`."""
    last = F.max(F.struct("charged_at", "id_charge", "status"))
    paid = links.groupBy("id_subscription_detail").agg(F.count_if(F.col("status") == C.SUCCEEDED).alias("succeeded"), last.alias("last"))
    return R.distinct_subscriptions(t).select("id_subscription_detail").join(paid, "id_subscription_detail", "left").select(
        "id_subscription_detail", F.coalesce("succeeded", F.lit(0)).alias("succeeded_charges"), F.col("last.id_charge").alias("last_charge"),
        F.col("last.charged_at").alias("last_charge_at"), F.col("last.status").alias("last_status"))

"""Giving analytics over valid charges: monthly and seasonal totals, donor
rankings and segments, retention, gaps and running totals.

Member-level orderings (running totals, gaps between gifts, returns after a
lapse) go through `donorlens.operators.sequences`, which splits each member's
history into time buckets so that a shared account holding a large share of
the charges is still processed by many tasks. Rankings over all members use a
range-partitioned global position instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions import columns as C
from donorlens.operators import relations as R
from donorlens.operators import sequences as S
from donorlens.sources.tables import Tables


def _valid(t: Tables) -> DataFrame:
    return R.valid_charges(t).withColumn("email_l", C.lower_email("email"))


def monthly_giving_summary(t: Tables, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Per local month and gift kind: charges, donors, total and exact rounded mean."""
    v = _valid(t)
    agg = v.groupBy(C.local_month("creation_date", tz).alias("month"), C.gift_kind("description").alias("kind")).agg(
        F.count(F.lit(1)).alias("charges"),
        F.countDistinct("email_l").alias("donors"),
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_n"),
    )
    return agg.select(
        "month", "kind", "charges", "donors",
        C.money(F.col("_sum")).alias("total"),
        C.money_mean(F.col("_sum"), F.col("_n")).alias("average"),
    )


def member_totals(t: Tables, window: C.ReportWindow | None = None) -> DataFrame:
    """Per lowercased email: total of valid amounts, charge count and last gift instant.

    Charges are summed per customer before they meet the customers, so that a customer
    with a large share of all charges takes part in the join as one row.
    """
    per_customer = R.charges_with_detail(t, succeeded=True, unrefunded=True, window=window).groupBy("id_customer").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("charges"), F.max("creation_date").alias("last_gift")
    )
    emails = R.customers(t).select("id_customer", C.lower_email("email").alias("email"))
    return per_customer.join(emails, "id_customer").groupBy("email").agg(
        C.money(F.sum("total")).alias("total"),
        F.sum("charges").alias("charges"),
        F.max("last_gift").alias("last_gift"),
    )


def top_donors(t: Tables, n: int = 100) -> DataFrame:
    """The `n` members with the largest valid giving; nulls last, ties by email.

    The limit is the report itself: each partition keeps its best `n` and only
    those are merged.
    """
    totals = member_totals(t)
    order = [F.col("total").desc_nulls_last(), F.col("email").asc()]
    best = totals.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "email", "total", "charges", "last_gift",
    )


def member_value_deciles(t: Tables) -> DataFrame:
    """Members cut into ten near-equal groups by lifetime valid giving (decile 1 = top)."""
    totals = member_totals(t).select("email", "total")
    ranked = S.global_position(totals, [F.col("total").desc_nulls_last(), F.col("email").asc()])
    count = totals.select(F.count(F.lit(1))).scalar()
    return ranked.select("email", "total", S.equal_group(F.col("position"), count, 10).alias("decile"))


def donor_cohort_retention(t: Tables, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Donors of each first-gift month who give again n months later."""
    activity = _valid(t).select(
        F.col("email_l").alias("email"), F.trunc(C.local_time("creation_date", tz), "month").alias("m")
    ).distinct()
    cohorts = activity.groupBy("email").agg(F.min("m").alias("cohort"))
    joined = activity.join(cohorts, "email", "inner")
    since = F.months_between(F.col("m"), F.col("cohort")).cast("int")
    per_cell = joined.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("donors"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per_cell.join(sizes, "cohort", "inner").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "months_since",
        F.col("donors").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
    )


def gifts_by_hour_of_week(t: Tables, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Valid charges by local weekday (1 = Monday) and hour."""
    local = C.local_time("creation_date", tz)
    v = _valid(t)
    return v.groupBy(
        (F.weekday(local) + F.lit(1)).cast("int").alias("weekday"), F.hour(local).cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("charges"),
        C.money(F.sum("amount")).alias("total"),
        F.count(F.when(C.is_one_time("description"), F.lit(1))).alias("one_time"),
    )


def year_end_campaign(t: Tables, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Per local year: one-time giving from 27 November to 31 December, and its share."""
    local = C.local_time("creation_date", tz)
    v = _valid(t).where(C.is_one_time("description"))
    in_campaign = ((F.month(local) == 11) & (F.dayofmonth(local) >= 27)) | (F.month(local) == 12)
    agg = v.groupBy(F.year(local).cast("int").alias("year")).agg(
        F.count(F.when(in_campaign, F.lit(1))).alias("campaign_charges"),
        F.countDistinct(F.when(in_campaign, F.col("email_l"))).alias("campaign_donors"),
        F.sum(F.when(in_campaign, F.col("amount"))).alias("_camp"),
        F.sum("amount").alias("_year"),
    )
    camp = F.coalesce(F.col("_camp"), F.lit(0))
    share = F.when(F.col("_year").isNotNull() & (F.col("_year") != 0), camp.cast("double") / F.col("_year").cast("double"))
    return agg.select(
        "year", "campaign_charges", "campaign_donors",
        C.money(camp).alias("campaign_total"),
        C.money(F.col("_year")).alias("year_total"),
        share.alias("share"),
    )


# Amount bands in dollars: label and inclusive lower bound, ascending.
AMOUNT_BANDS = [("<10", None), ("10-25", 10), ("25-50", 25), ("50-100", 50), ("100-250", 100),
                ("250-1000", 250), (">=1000", 1000)]


def amount_band(amount: Column) -> Column:
    """The label of the band that an amount lies in; 'null' if it is missing."""
    band = F.when(amount.isNull(), F.lit("null"))
    for label, low in reversed(AMOUNT_BANDS[1:]):
        band = band.when(amount >= F.lit(low), F.lit(label))
    return band.otherwise(F.lit(AMOUNT_BANDS[0][0]))


def gift_amount_distribution(t: Tables) -> DataFrame:
    """Histogram of valid amounts in fixed dollar bands, by gift kind."""
    kind = F.when(C.is_one_time("description"), F.lit("one_time")).otherwise(F.lit("other"))
    return _valid(t).groupBy(kind.alias("kind"), amount_band(F.col("amount")).alias("band")).agg(
        F.count(F.lit(1)).alias("charges"), C.money(F.sum("amount")).alias("total")
    )


def failed_charge_rate_daily(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Per local day: distinct charge attempts, successes, failures and failure rate."""
    ch = R.charges_with_detail(t, window=w).select("id_charge", "creation_date", "charge_status").distinct()
    status = F.lower(F.trim(F.col("charge_status")))
    agg = ch.groupBy(C.local_day("creation_date", w.tz).alias("journee")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(status == F.lit("succeeded"), F.lit(1))).alias("succeeded"),
        F.count(F.when(status == F.lit("failed"), F.lit(1))).alias("failed"),
    )
    return agg.withColumn("failure_rate", F.col("failed").cast("double") / F.col("attempts").cast("double"))


def refunds_daily(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Per local day of the original charge: refunded charges, refunded dollars, flagged ones."""
    ch = R.charges_with_detail(t, succeeded=True, window=w).select(
        "id_charge", "creation_date", "is_refunded", "amount_refunded"
    ).distinct()
    ch = ch.where((F.col("is_refunded") == 1) | (F.col("amount_refunded") > 0))
    return ch.groupBy(C.local_day("creation_date", w.tz).alias("journee")).agg(
        F.count(F.lit(1)).alias("refunded_charges"),
        C.money(F.sum("amount_refunded")).alias("refunded_amount"),
        F.count(F.when(F.col("is_refunded") == 1, F.lit(1))).alias("flagged"),
    )


def _gift_instants(t: Tables) -> DataFrame:
    """Per lowercased email and distinct instant: the summed amount of its valid charges."""
    return _valid(t).groupBy(F.col("email_l").alias("email"), "creation_date").agg(
        F.sum("amount").alias("amount")
    )


def member_gift_intervals(t: Tables) -> DataFrame:
    """Per member with two or more gift instants: count, mean and longest gap in days."""
    instants = _gift_instants(t).select("email", "creation_date")
    prev = S.with_previous(instants, "email", ["creation_date"], ["creation_date"])
    gaps = prev.select(
        "email", "creation_date",
        S.days_between(F.col("prev_creation_date"), F.col("creation_date")).alias("gap"),
    )
    agg = gaps.groupBy("email").agg(
        F.count(F.lit(1)).alias("instants"),
        F.min("creation_date").alias("_first"),
        F.max("creation_date").alias("_last"),
        F.max("gap").alias("max_gap_days"),
    )
    return agg.where(F.col("instants") >= 2).select(
        "email", "instants",
        (S.days_between(F.col("_first"), F.col("_last")) / (F.col("instants") - F.lit(1))).alias("mean_gap_days"),
        "max_gap_days",
    )


def donor_reactivation(t: Tables, min_gap_days: int = 365) -> DataFrame:
    """Gifts that follow the member's previous gift instant by a year or more."""
    instants = _gift_instants(t)
    prev = S.with_previous(instants, "email", ["creation_date"], ["creation_date"])
    gap_micros = F.timestamp_diff("MICROSECOND", F.col("prev_creation_date"), F.col("creation_date"))
    back = prev.where(gap_micros >= F.lit(min_gap_days * S.MICROS_PER_DAY))
    return back.select(
        "email",
        F.col("creation_date").alias("gift_at"),
        F.col("prev_creation_date").alias("previous_gift_at"),
        S.whole_days(F.col("prev_creation_date"), F.col("creation_date")).alias("gap_days"),
        C.money(F.col("amount")).alias("amount_at_return"),
    )


def member_running_total(t: Tables) -> DataFrame:
    """Each member's cumulative valid giving after every distinct charge, in time order."""
    charges = _valid(t).select(
        F.col("email_l").alias("email"), "id_charge", "creation_date", "amount"
    ).distinct()
    run = S.with_running_totals(charges, "email", ["creation_date", "id_charge"], "amount")
    return run.select(
        "email", "id_charge", "creation_date", "amount",
        F.col("position").alias("gift_number"),
        C.money(F.col("running_sum")).alias("running_total"),
    )


def member_rfm_scores(t: Tables, as_of, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per member as of a date.

    Valid charges before as_of 00:00 local. Each measure orders the members
    (recency ascending, the others descending; ties by email) and cuts them into
    five near-equal groups, larger first; the first group scores 5.
    """
    w = C.ReportWindow.of(start=None, as_of=as_of, tz=tz)
    ref = C.utc_of_local(w.as_of, tz)
    per = member_totals(t, w).select(
        "email", S.whole_days(F.col("last_gift"), ref).alias("recency_days"),
        F.col("charges").alias("frequency"), F.col("total").alias("monetary"),
    )
    total = per.select(F.count(F.lit(1))).scalar()

    def score(df: DataFrame, order: list, name: str) -> DataFrame:
        ranked = S.global_position(df.select("email", *[c for c in ("recency_days", "frequency", "monetary")]), order)
        return ranked.select("email", (F.lit(6) - S.equal_group(F.col("position"), total, 5)).cast("int").alias(name))

    email = F.col("email").asc()
    r = score(per, [F.col("recency_days").asc_nulls_last(), email], "r_score")
    f = score(per, [F.col("frequency").desc_nulls_last(), email], "f_score")
    m = score(per, [F.col("monetary").desc_nulls_last(), email], "m_score")
    return per.join(r, "email").join(f, "email").join(m, "email").select(
        "email", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def recurring_amount_changes(t: Tables) -> DataFrame:
    """Per customer with two or more recurring charges: first and last amount and changes."""
    ch = (
        R.charges_with_detail(t, succeeded=True)
        .where(~C.mentions_unique("description"))
        .where(F.col("id_customer").isNotNull() & F.col("amount").isNotNull())
        .select("id_charge", "id_customer", "creation_date", "amount")
        .distinct()
    )
    prev = S.with_previous(ch, "id_customer", ["creation_date", "id_charge"], ["amount"])
    order = F.struct("creation_date", "id_charge", "amount")
    agg = prev.groupBy("id_customer").agg(
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
        F.count(F.lit(1)).alias("charges"),
        F.count(F.when(F.col("prev_amount").isNotNull() & (F.col("prev_amount") != F.col("amount")), F.lit(1)))
        .alias("changes"),
    )
    first, last = F.col("_first.amount"), F.col("_last.amount")
    direction = F.when(last > first, F.lit("up")).when(last < first, F.lit("down")).otherwise(F.lit("same"))
    return agg.where(F.col("charges") >= 2).select(
        "id_customer", first.alias("first_amount"), last.alias("last_amount"), "charges", "changes",
        direction.alias("direction"),
    )

"""Daily breakdown: seven donation metrics per local day, in long format.

Each metric is its own DataFrame with the columns journee, information_extraite,
quantite and dollars, emitting only days that have data. `daily_breakdown`
stacks them. All parts share one report window (local-time [start, as_of) in
zone tz); its UTC bounds reach the Parquet scans of the detail, snapshot and
cancellation tables.

The parts deliberately keep their own rules (see each docstring): the daily
report counts refunds and blank emails, uses 'mentions unique' for recurring
charges, and matches sign-ups on the UTC day. A shared helper across parts would
change results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.functions import columns as C
from donorlens.operators import relations as R
from donorlens.sources import store
from donorlens.sources.tables import Tables

# Metric labels of the daily report, exactly as published, accents included.
LABEL_NEW_RECURRING = "Nouvelle contribution récurrente mensuelle"
LABEL_RECURRING_COLLECTED = "Total Récurrent Encaissés"
LABEL_ACTIVE_SUBSCRIBERS = "Contributeur mensuel actif"
LABEL_NEW_ONE_TIME = "Nouvelle Contribution Unique"
LABEL_RENEWED_ONE_TIME = "Renouvellement contribution unique"
LABEL_TOTAL_ONE_TIME = "Total contribution unique"
LABEL_CHURN = "Attrition des récurrents"

# Short metric names used by the wide layout, in report order, with their labels.
METRICS = [
    ("new_recurring", LABEL_NEW_RECURRING),
    ("recurring_collected", LABEL_RECURRING_COLLECTED),
    ("active_subscribers", LABEL_ACTIVE_SUBSCRIBERS),
    ("new_one_time", LABEL_NEW_ONE_TIME),
    ("renewed_one_time", LABEL_RENEWED_ONE_TIME),
    ("total_one_time", LABEL_TOTAL_ONE_TIME),
    ("churn", LABEL_CHURN),
]

BREAKDOWN_COLUMNS = ["journee", "information_extraite", "quantite", "dollars"]


def _labelled(df: DataFrame, label: str, quantite: Column, dollars: Column) -> DataFrame:
    return df.select(
        F.col("journee"),
        F.lit(label).alias("information_extraite"),
        quantite.cast("bigint").alias("quantite"),
        C.money(dollars).alias("dollars"),
    )


def succeeded_charges(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Succeeded in-window charges joined to their detail: the input shared by five metrics."""
    return R.charges_with_detail(t, succeeded=True, window=w).select(
        "id_charge", "id_customer", "creation_date", "amount", "description"
    )


def daily_new_recurring(t: Tables, w: C.ReportWindow, charges: DataFrame | None = None) -> DataFrame:
    """Charges on the UTC day their customer created a subscription, valued at its amount.

    Succeeded in-window charges of known customers (any description, refunds
    included) are matched to the customer's subscriptions created the same UTC
    date. Pairs collapse to distinct (customer, charge instant, subscription
    amount); the join key (customer, day) spreads even the busiest customer.
    `charges` is `succeeded_charges(t, w)` when already computed.
    """
    charges = (succeeded_charges(t, w) if charges is None else charges).select(
        "id_customer", "creation_date", C.utc_day("creation_date").alias("_day")
    )
    subs = R.subscriptions(t).select(
        "id_customer", "subscription_amount", C.utc_day("subscription_created").alias("_day")
    )
    known = t.dim_customer.select("id_customer")
    pairs = (
        charges.join(subs, ["id_customer", "_day"], "inner")
        .select("id_customer", "creation_date", "subscription_amount")
        .distinct()
        .join(known, "id_customer", "left_semi")
    )
    per_day = pairs.groupBy(C.local_day("creation_date", w.tz).alias("journee")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("subscription_amount").alias("usd")
    )
    return _labelled(per_day, LABEL_NEW_RECURRING, F.col("n"), F.col("usd"))


def daily_recurring_collected(t: Tables, w: C.ReportWindow, charges: DataFrame | None = None) -> DataFrame:
    """Dollars of succeeded in-window charges whose description does not mention 'unique'.

    No customer join, so charges without a customer count. Re-loaded fact rows
    count once through distinct (id_charge, instant, amount).
    """
    charges = (
        (succeeded_charges(t, w) if charges is None else charges)
        .where(~C.mentions_unique("description"))
        .select("id_charge", "creation_date", "amount")
        .distinct()
    )
    per_day = charges.groupBy(C.local_day("creation_date", w.tz).alias("journee")).agg(
        F.sum("amount").alias("usd")
    )
    return _labelled(per_day, LABEL_RECURRING_COLLECTED, F.lit(0), F.col("usd"))


def latest_snapshot_per_day(snapshots: DataFrame, tz: str) -> DataFrame:
    """Per local day, nb_active of the latest snapshot; ties go to the larger value.

    Struct ordering compares the instant first, then the value with nulls lowest,
    so a null value loses to any number at the same instant.
    """
    return snapshots.groupBy(C.local_day("date", tz).alias("journee")).agg(
        F.max(F.struct("date", "nb_active")).getField("nb_active").alias("nb_active")
    )


def daily_active_subscribers(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Active-subscriber count of each in-window local day, from its latest snapshot."""
    snaps = t.fact_history_subscription.where(C.in_window("date", w))
    per_day = latest_snapshot_per_day(snaps, w.tz)
    return _labelled(per_day, LABEL_ACTIVE_SUBSCRIBERS, F.col("nb_active"), F.lit(0))


def one_time_gifts(t: Tables, w: C.ReportWindow, charges: DataFrame | None = None) -> DataFrame:
    """Distinct (lowercased email, provider id, instant, amount) of in-window one-time gifts.

    Succeeded charges of known customers described as a one-time contribution;
    refunds and blank emails stay.
    """
    charges = (
        (succeeded_charges(t, w) if charges is None else charges)
        .where(C.is_one_time("description"))
        .select("id_customer", "creation_date", "amount")
        .distinct()
    )
    cust = t.dim_customer.select("id_customer", C.lower_email("email").alias("email"), "id_customer_stripe")
    return (
        charges.join(cust, "id_customer", "inner")
        .select("email", "id_customer_stripe", "creation_date", "amount")
        .distinct()
    )


def existing_donor_emails(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Lowercased emails (nulls kept) of customers created by 1 January of the run year."""
    cutoff = C.utc_of_local(w.cohort_year_start(), w.tz)
    return t.dim_customer.where(F.col("creation_date") <= cutoff).select(
        C.lower_email("email").alias("email")
    )


def existing_donor_cohort(t: Tables, as_of, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """The existing-donor emails of a run year, with their rows and first creation."""
    w = C.ReportWindow.of(as_of=as_of, tz=tz)
    cutoff = C.utc_of_local(w.cohort_year_start(), w.tz)
    return (
        t.dim_customer.where(F.col("creation_date") <= cutoff)
        .groupBy(C.lower_email("email").alias("email"))
        .agg(F.count(F.lit(1)).alias("customer_rows"), F.min("creation_date").alias("first_created"))
    )


def _per_instant_and_amount(gifts: DataFrame, tz: str) -> DataFrame:
    """Distinct provider ids per (instant, amount), valued at n × amount, summed per day."""
    per_key = gifts.groupBy("creation_date", "amount").agg(
        F.countDistinct("id_customer_stripe").alias("n")
    )
    return per_key.groupBy(C.local_day("creation_date", tz).alias("journee")).agg(
        F.sum("n").alias("n"), F.sum(F.col("amount") * F.col("n")).alias("usd")
    )


def daily_total_one_time(t: Tables, w: C.ReportWindow, charges: DataFrame | None = None) -> DataFrame:
    """All in-window one-time gifts, counted by distinct provider id per instant and amount."""
    per_day = _per_instant_and_amount(one_time_gifts(t, w, charges), w.tz)
    return _labelled(per_day, LABEL_TOTAL_ONE_TIME, F.col("n"), F.col("usd"))


def daily_renewed_one_time(t: Tables, w: C.ReportWindow, charges: DataFrame | None = None) -> DataFrame:
    """One-time gifts from emails that had a customer record by 1 January of the run year.

    The cohort keeps its repeats, which a semi join ignores: Spark can deal the gifts of one
    busy email over several tasks only if nothing stands between the cohort's shuffle and the join.
    """
    cohort = existing_donor_emails(t, w).where(F.col("email").isNotNull())
    gifts = one_time_gifts(t, w, charges).join(cohort, "email", "left_semi")
    per_day = _per_instant_and_amount(gifts, w.tz)
    return _labelled(per_day, LABEL_RENEWED_ONE_TIME, F.col("n"), F.col("usd"))


def daily_new_one_time(t: Tables, w: C.ReportWindow, charges: DataFrame | None = None) -> DataFrame:
    """One-time gifts from emails NOT IN the existing cohort, under SQL null rules.

    A left anti join removes cohort emails. Null-aware NOT IN also needs two
    facts about the whole cohort: a null email in it rejects every gift, and a
    null-email gift survives only when the cohort is empty. Both come from one
    aggregate over the cohort, fetched first as a single row of two counts, so
    they enter the plan as constants: the optimizer folds the test, and when
    the cohort holds a null email the whole plan reduces to an empty relation
    without scanning the charges. The cohort itself is shuffled, never
    broadcast, however large it grows.
    """
    cohort_all = existing_donor_emails(t, w)
    facts = cohort_all.agg(F.count(F.lit(1)).alias("rows"), F.count("email").alias("emails")).first()
    cohort_rows, cohort_emails = facts["rows"], facts["emails"]
    cohort = cohort_all.where(F.col("email").isNotNull())  # with repeats, as in `daily_renewed_one_time`
    gifts = one_time_gifts(t, w, charges).join(cohort, "email", "left_anti")
    gifts = gifts.where(F.lit(cohort_rows == 0) | (F.lit(cohort_rows == cohort_emails) & F.col("email").isNotNull()))
    per_key = gifts.groupBy("email", "creation_date").agg(
        F.countDistinct("id_customer_stripe").alias("n"), F.min("amount").alias("amount")
    )
    per_day = per_key.groupBy(C.local_day("creation_date", w.tz).alias("journee")).agg(
        F.sum("n").alias("n"), F.sum(F.col("amount") * F.col("n")).alias("usd")
    )
    return _labelled(per_day, LABEL_NEW_ONE_TIME, F.col("n"), F.col("usd"))


def daily_recurring_churn(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Cancellations filtered on local time, grouped by the UTC date of canceled_at.

    Distinct subscription ids are counted; amounts are summed over every row,
    repeats and re-sent events included.
    """
    cancels = t.cancelled_subscription.where(C.in_window("canceled_at", w))
    per_day = cancels.groupBy(C.day_string(C.utc_day("canceled_at")).alias("journee")).agg(
        F.countDistinct("id").alias("n"), F.sum("amount").alias("usd")
    )
    return _labelled(per_day, LABEL_CHURN, F.col("n"), F.col("usd"))


PARTS = [
    daily_new_recurring,
    daily_recurring_collected,
    daily_active_subscribers,
    daily_new_one_time,
    daily_renewed_one_time,
    daily_total_one_time,
    daily_recurring_churn,
]


# Metrics computed from the succeeded in-window charges.
CHARGE_PARTS = {daily_new_recurring, daily_recurring_collected, daily_new_one_time,
                daily_renewed_one_time, daily_total_one_time}


def daily_breakdown(t: Tables, w: C.ReportWindow, stage: bool = True) -> DataFrame:
    """The seven daily metrics stacked into one long table, one row per day and label.

    Five metrics start from the same succeeded in-window charges. With `stage`,
    that join of the charge fact to its detail runs once and is written to the
    shared folder (spark.checkpoint.dir) as a columnar table, of which each metric
    reads its own columns. The report, a few rows per day, is written as well, and
    the charges are removed. Without it, each metric plans its own join.
    """
    if not stage:
        return _stacked(PARTS, t, w)
    with store.staged(succeeded_charges(t, w)) as charges:
        return store.kept(_stacked(PARTS, t, w, charges))


def _stacked(parts: list, t: Tables, w: C.ReportWindow, charges: DataFrame | None = None) -> DataFrame:
    return reduce(DataFrame.unionByName, [part(t, w, charges) if part in CHARGE_PARTS else part(t, w) for part in parts])


def daily_breakdowns(t: Tables, windows: list[C.ReportWindow]) -> Iterator[DataFrame]:
    """The daily breakdown of each window; they share their start and zone and differ in the run date.

    A day's figures from charges depend on the run date only through its year, which tells new from
    existing donors. They are computed once per year, for the latest run date, and each report takes
    the days before its own. The other metrics, over small tables, are computed for each report.
    """
    figures = {}
    for w in windows:
        year = w.cohort_year_start()
        if year not in figures:
            latest = max((other for other in windows if other.cohort_year_start() == year), key=lambda other: other.as_of)
            with store.staged(succeeded_charges(t, latest)) as charges:
                figures[year] = store.kept(_stacked([part for part in PARTS if part in CHARGE_PARTS], t, latest, charges))
        days = figures[year].where(F.col("journee") < w.as_of.isoformat())
        yield days.unionByName(_stacked([part for part in PARTS if part not in CHARGE_PARTS], t, w))


def daily_breakdown_wide(t: Tables, w: C.ReportWindow) -> DataFrame:
    """One row per day with a count and a dollar column per metric; nulls where absent."""
    long = daily_breakdown(t, w)
    aggs = []
    for name, label in METRICS:
        hit = F.col("information_extraite") == F.lit(label)
        aggs.append(F.max(F.when(hit, F.col("quantite"))).alias(f"{name}_n"))
        aggs.append(F.max(F.when(hit, F.col("dollars"))).alias(f"{name}_usd"))
    return long.groupBy("journee").agg(*aggs).orderBy("journee")


def monthly_breakdown(t: Tables, w: C.ReportWindow) -> DataFrame:
    """The daily breakdown rolled up to months; active subscribers take the month's last day."""
    long = daily_breakdown(t, w).withColumn("month", F.substring("journee", 1, 7))
    is_active = F.col("information_extraite") == F.lit(LABEL_ACTIVE_SUBSCRIBERS)
    last = F.max(F.struct("journee", "quantite", "dollars"))
    agg = long.groupBy("month", "information_extraite").agg(
        F.sum("quantite").alias("_q"),
        F.sum("dollars").alias("_d"),
        last.alias("_last"),
        F.count(F.lit(1)).alias("days"),
    )
    return agg.select(
        "month",
        "information_extraite",
        F.when(is_active, F.col("_last.quantite")).otherwise(F.col("_q")).cast("bigint").alias("quantite"),
        C.money(F.when(is_active, F.col("_last.dollars")).otherwise(F.col("_d"))).alias("dollars"),
        F.col("days").cast("bigint").alias("days"),
    )


def calendar(spark: SparkSession, first: dt.date, last_exclusive: dt.date, name: str = "day") -> DataFrame:
    """One row per date in [first, last_exclusive); bounded by the report window."""
    if last_exclusive <= first:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last_exclusive - dt.timedelta(days=1)))).alias(name)
    )


def rolling_7day_one_time(spark: SparkSession, t: Tables, w: C.ReportWindow) -> DataFrame:
    """Seven-day rolling one-time gifts and dollars for every day of the window.

    Each day's totals are copied forward onto the seven days they cover and
    summed there, so the work stays a grouped aggregation; the calendar then
    supplies zero rows for days that nothing covers.
    """
    as_of = w.as_of or C.today_in(w.tz)
    daily = daily_total_one_time(t, w).select(F.to_date("journee").alias("day"), "quantite", "dollars")
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), 6))).alias("day"), "quantite", "dollars"
    )
    covered = spread.groupBy("day").agg(F.sum("quantite").alias("q"), F.sum("dollars").alias("d"))
    days = calendar(spark, w.start, as_of).join(covered, "day", "left")
    return days.select(
        C.day_string(F.col("day")).alias("journee"),
        F.coalesce(F.col("q"), F.lit(0)).cast("bigint").alias("gifts_7d"),
        C.money(F.coalesce(F.col("d"), F.lit(0))).alias("dollars_7d"),
    )


def same_day_signup_matches(t: Tables, w: C.ReportWindow) -> DataFrame:
    """The (charge, subscription) pairs behind the new-recurring metric, for audit."""
    charges = R.charges_with_detail(t, succeeded=True, window=w).select(
        "id_charge", "id_customer", F.col("creation_date").alias("charged_at"),
        C.utc_day("creation_date").alias("_day"),
    )
    subs = R.subscriptions(t).select(
        "id_customer", "id_subscription_detail", "subscription_amount", "subscription_status",
        C.utc_day("subscription_created").alias("_day"),
    )
    known = t.dim_customer.select("id_customer")
    pairs = charges.join(subs, ["id_customer", "_day"], "inner").join(known, "id_customer", "left_semi")
    return pairs.select(
        "id_charge", "id_subscription_detail", "id_customer", "charged_at", "subscription_amount",
        "subscription_status", C.local_day("charged_at", w.tz).alias("journee"),
    ).dropDuplicates(["id_charge", "id_subscription_detail"])


USUAL_WEEKS = 8


def daily_report_alerts(spark: SparkSession, t: Tables, w: C.ReportWindow, factor=3) -> DataFrame:
    """Figures of the daily breakdown that are far from the median of the same weekday in the eight weeks before.

    'high' and 'low' are off by more than `factor`; 'missing' has no row where one was usual.
    """
    as_of, factor = w.as_of or C.today_in(w.tz), F.lit(Decimal(str(factor)))
    figure = F.when(F.col("information_extraite") == LABEL_ACTIVE_SUBSCRIBERS, F.col("quantite")).otherwise(F.col("dollars"))
    figures = daily_breakdown(t, w).select(F.to_date("journee").alias("day"), "information_extraite", figure.alias("value"), F.lit(True).alias("reported"))
    labels = F.explode(F.array(*[F.lit(label) for _, label in METRICS])).alias("information_extraite")
    days = calendar(spark, w.start, as_of).select("day", labels).join(figures, ["day", "information_extraite"], "left")
    days = days.withColumn("value", C.money(F.coalesce("value", F.lit(0))))
    # Seven rows per day of the window, so each ordered pass is small.
    weeks = Window.partitionBy("information_extraite", F.dayofweek("day")).orderBy("day").rowsBetween(-USUAL_WEEKS, -1)
    past = F.sort_array(F.collect_list("value").over(weeks))
    middle = F.get(past, F.lit(USUAL_WEEKS // 2 - 1)) + F.get(past, F.lit(USUAL_WEEKS // 2))
    judged = days.withColumn("usual", (middle * F.lit(Decimal("0.5"))).cast("decimal(18,3)"))
    value, usual = F.col("value"), F.col("usual")
    alert = F.when(value > factor * usual, "high").when(F.col("reported").isNull(), "missing").when(factor * value < usual, "low")
    return judged.where((F.col("day") >= F.lit(w.start + dt.timedelta(weeks=USUAL_WEEKS))) & (usual != 0)).select(
        C.day_string(F.col("day")).alias("journee"), "information_extraite", alert.alias("alert"), "value", "usual").where("alert is not null")

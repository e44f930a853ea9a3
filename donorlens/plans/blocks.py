"""Building blocks of the reports, each as a small query over the donor tables.

Every function here applies one table operation of the member overview or the
daily breakdown (a scan, a predicate, a join, an aggregate, a scalar function)
through the same helper the reports call, over whole tables. They let a user
inspect an intermediate step of a report at scale, and give each helper a
result of its own that can be checked. Functions take the table bundle `t` and
the report window `w`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions import columns as C
from donorlens.operators import relations as R
from donorlens.plans import daily, members
from donorlens.sources.tables import SCHEMAS, TABLE_NAMES, Tables

# ------------------------------------------------------------------ scans


def scan_tables(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Per source table: its name, row count and number of declared columns."""
    parts = [
        t.get(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(SCHEMAS[name].fields)).alias("column_count")
        )
        for name in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, parts)


# ----------------------------------------------- projections and predicates


def project_rename(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Valid charges with the identity columns under the overview's names."""
    return R.valid_charges(t).select(
        "id_charge",
        C.lower_email("email").alias("email"),
        F.col("firstname").alias("prenom"),
        F.col("lastname").alias("nom_de_famille"),
        F.col("gender").alias("genre"),
        F.col("amount").alias("montant"),
    )


def project_metric_label(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Every in-window snapshot as a report row: its local day, the metric label, the count and zero dollars."""
    snaps = t.fact_history_subscription.where(C.in_window("date", w))
    return snaps.select(
        C.local_day("date", w.tz).alias("journee"),
        F.lit(daily.LABEL_ACTIVE_SUBSCRIBERS).alias("information_extraite"),
        F.col("nb_active").cast("bigint").alias("quantite"),
        C.money(F.lit(0)).alias("dollars"),
    )


def filter_successful_charges(t: Tables, w: C.ReportWindow | None = None, exclude_refunded: bool = True) -> DataFrame:
    """Charges whose status is succeeded (any case) and, by default, not refunded."""
    return R.charges_with_detail(t, succeeded=True, unrefunded=exclude_refunded).select(
        "id_charge", "id_customer", "amount", "creation_date", "charge_status"
    )


def filter_valid_email(t: Tables, w: C.ReportWindow | None = None, rule: str = "usable") -> DataFrame:
    """Customer records whose email passes the rule (default: not null, not only spaces)."""
    return R.customers(t, rule).select("id_customer", "email")


def filter_contribution_type(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Succeeded charges split into one-time and recurring by description; null descriptions fall in neither."""
    ch = R.charges_with_detail(t, succeeded=True)
    kind = (
        F.when(C.is_one_time("description"), F.lit("one_time"))
        .when(C.is_recurring("description"), F.lit("recurring"))
    )
    return ch.where(kind.isNotNull()).groupBy(kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("charges"), C.money(F.sum("amount")).alias("dollars")
    )


def filter_description_like(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Succeeded charges whose description does not mention 'unique' in any case (null fails)."""
    return (
        R.charges_with_detail(t, succeeded=True)
        .where(~C.mentions_unique("description"))
        .select("id_charge", "creation_date", "amount", "description")
    )


def filter_report_window(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Charge details whose local time lies in the report window, with their local day."""
    return t.dim_charge_detail.where(C.in_window("creation_date", w)).select(
        "id_charge_detail", "creation_date", C.local_day("creation_date", w.tz).alias("journee")
    )


def case_subscription_type(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Each subscription row with its type: 'recurrent' unless its id mentions 'unique', else '0'."""
    return R.subscriptions(t).select("id_subscription_detail", C.subscription_type("id_subscription_detail"))


def shared_base_relation(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """One valid-charge relation feeding several aggregates in a single pass."""
    v = R.valid_charges(t)
    return v.agg(
        F.count(F.lit(1)).alias("charges"),
        F.count(F.when(C.is_recurring("description"), F.lit(1))).alias("recurring_charges"),
        F.count(F.when(C.is_one_time("description"), F.lit(1))).alias("one_time_charges"),
        F.countDistinct(C.lower_email("email")).alias("members"),
        C.money(F.sum("amount")).alias("dollars"),
    )


# ------------------------------------------------------------------ joins


def join_star(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Charge facts joined to their customer and detail (inner); orphans drop out, copies stay."""
    ch = R.charges_with_detail(t)
    cust = R.customers(t, None).select("id_customer", "email")
    return ch.join(cust, "id_customer", "inner").select(
        "id_charge", "id_customer", "email", "creation_date", "charge_status", "amount"
    )


def join_same_day(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Succeeded in-window charges paired with every subscription their customer created the same UTC day."""
    charges = R.charges_with_detail(t, succeeded=True, window=w).select(
        "id_charge", "id_customer", "creation_date", C.utc_day("creation_date").alias("utc_day")
    )
    subs = R.subscriptions(t).select(
        "id_customer", "id_subscription_detail", "subscription_amount",
        C.utc_day("subscription_created").alias("utc_day"),
    )
    return charges.join(subs, ["id_customer", "utc_day"], "inner").select(
        "id_charge", "id_customer", "id_subscription_detail", "utc_day", "subscription_amount"
    )


def join_left_enrich(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Every member with a valid charge, enriched by a left join with its subscription count (null when none)."""
    base = R.valid_charges(t).select(C.lower_email("email").alias("email")).distinct()
    subs = members.member_subscription_stats(t).select("email", "nb_subscription")
    return base.join(subs, "email", "left")


def join_semi_existing_donors(t: Tables, w: C.ReportWindow) -> DataFrame:
    """In-window one-time gifts whose email belongs to the existing-donor cohort, rows not multiplied."""
    cohort = daily.existing_donor_emails(t, w).where(F.col("email").isNotNull()).distinct()
    return daily.one_time_gifts(t, w).join(cohort, "email", "left_semi")


def join_anti_new_donors(t: Tables, w: C.ReportWindow) -> DataFrame:
    """In-window one-time gifts whose email is NOT IN the cohort, with SQL's null rules.

    A null email in the cohort rejects every gift; a gift with a null email is
    kept only when the cohort is empty. Both facts come from one aggregate row.
    """
    cohort_all = daily.existing_donor_emails(t, w)
    facts = cohort_all.agg(F.count(F.lit(1)).alias("rows"), F.count("email").alias("emails")).first()
    cohort = cohort_all.where(F.col("email").isNotNull()).distinct()
    gifts = daily.one_time_gifts(t, w).join(cohort, "email", "left_anti")
    rows, emails = facts["rows"], facts["emails"]
    return gifts.where(F.lit(rows == 0) | (F.lit(rows == emails) & F.col("email").isNotNull()))


# ------------------------------------------------------------ aggregations


def distinct_gifts(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Distinct (email, provider id, instant, amount) of in-window one-time gifts; the charge id is left out."""
    return daily.one_time_gifts(t, w)


def _valid_by_email(t: Tables) -> DataFrame:
    return R.valid_charges(t).withColumn("email", C.lower_email("email"))


def agg_count(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Per member: valid charge rows, and rows with a non-null amount."""
    return _valid_by_email(t).groupBy("email").agg(
        F.count(F.lit(1)).alias("charges"), F.count("amount").alias("amounts")
    )


def agg_sum(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Per member: the sum of valid charge amounts (null when every amount is null)."""
    return _valid_by_email(t).groupBy("email").agg(C.money(F.sum("amount")).alias("total"))


def agg_avg(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Per member: the mean of non-null valid amounts, exact and rounded half up to cents."""
    return _valid_by_email(t).groupBy("email").agg(
        C.money_mean(F.sum("amount"), F.count("amount")).alias("average")
    )


def agg_first_last(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Per member: local days of the earliest and latest valid charge (min/max on UTC, converted after)."""
    per = _valid_by_email(t).groupBy("email").agg(
        F.min("creation_date").alias("first_at"), F.max("creation_date").alias("last_at")
    )
    return per.select(
        "email", C.local_day("first_at", w.tz).alias("first_day"), C.local_day("last_at", w.tz).alias("last_day")
    )


def agg_count_distinct(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Per member: the exact number of distinct valid charge amounts."""
    return _valid_by_email(t).groupBy("email").agg(F.countDistinct("amount").alias("distinct_amounts"))


def agg_status_list(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Per member: subscription statuses joined by ', ' in subscription-id order, repeats kept, nulls skipped."""
    return members.member_subscription_stats(t).select("email", "statut_souscription")


def agg_two_level_daily(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Distinct provider ids per (instant, amount) of one-time gifts, weighted by amount, summed per local day."""
    per_day = daily._per_instant_and_amount(daily.one_time_gifts(t, w), w.tz)
    return per_day.select("journee", F.col("n").cast("bigint").alias("n"), C.money(F.col("usd")).alias("dollars"))


def agg_pick_per_group(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Per local day of all snapshots: nb_active of the latest one, ties to the larger value."""
    return daily.latest_snapshot_per_day(t.fact_history_subscription, w.tz)


# ------------------------------------------------------- sorts and unions


def sort_members(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Distinct member identities of valid charges, in ascending identity order."""
    ids = R.valid_charges(t).select(
        C.lower_email("email").alias("email"),
        F.col("firstname").alias("prenom"),
        F.col("lastname").alias("nom_de_famille"),
        F.col("gender").alias("genre"),
    ).distinct()
    return ids.orderBy(*members.IDENTITY)


def union_metrics(t: Tables, w: C.ReportWindow) -> DataFrame:
    """The seven daily metric tables under one set of names, with UNION's duplicate removal."""
    return daily.daily_breakdown(t, w).distinct()


# --------------------------------------------------------- scalar functions


def fn_lower_email(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Each customer's email and its lowercase form."""
    return t.dim_customer.select("id_customer", "email", C.lower_email("email").alias("email_lower"))


def fn_trim_email(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Each customer's email with leading and trailing spaces removed; tabs stay."""
    return t.dim_customer.select("id_customer", "email", F.trim("email").alias("email_trimmed"))


def fn_utc_day(t: Tables, w: C.ReportWindow | None = None) -> DataFrame:
    """Each charge detail with the UTC calendar date of its timestamp."""
    return t.dim_charge_detail.select("id_charge_detail", "creation_date", C.utc_day("creation_date").alias("utc_day"))


def fn_local_time(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Each charge detail with its wall time in the report zone, daylight saving included."""
    return t.dim_charge_detail.select(
        "id_charge_detail", "creation_date", C.local_time("creation_date", w.tz).alias("local_time")
    )


def fn_format_day(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Each charge detail with its local day as yyyy-MM-dd; formatting twice changes nothing."""
    day = C.local_day("creation_date", w.tz)
    return t.dim_charge_detail.select("id_charge_detail", day.alias("journee"), C.day_string(day).alias("journee_again"))


def fn_year_start(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Each charge detail with 1 January of its local year."""
    local = C.local_time("creation_date", w.tz)
    return t.dim_charge_detail.select(
        "id_charge_detail", F.make_date(F.year(local), F.lit(1), F.lit(1)).alias("year_start")
    )


def fn_as_of_date(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Each charge detail with the run date and the whole local days from its local day to it."""
    run = F.lit(w.as_of or C.today_in(w.tz))
    local_date = F.to_date(C.local_time("creation_date", w.tz))
    return t.dim_charge_detail.select(
        "id_charge_detail", run.alias("as_of"), F.datediff(run, local_date).alias("days_to_run")
    )


def fn_round_money(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Per local day of valid charges: the mean amount, rounded half up to cents from exact cents."""
    v = R.valid_charges(t)
    return v.groupBy(C.local_day("creation_date", w.tz).alias("journee")).agg(
        C.money_mean(F.sum("amount"), F.count("amount")).alias("mean_amount")
    )


def fn_weighted_amount(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Per (instant, amount) of in-window one-time gifts: distinct provider ids and amount × that count."""
    per_key = daily.one_time_gifts(t, w).groupBy("creation_date", "amount").agg(
        F.countDistinct("id_customer_stripe").alias("n")
    )
    return per_key.select("creation_date", "amount", "n", C.money(F.col("amount") * F.col("n")).alias("weighted"))


def fn_date_bound(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Customers created by midnight (local, as UTC) of 1 January of the run year: the date as a timestamp bound."""
    cutoff = C.utc_of_local(w.cohort_year_start(), w.tz)
    return t.dim_customer.where(F.col("creation_date") <= cutoff).select("id_customer", "creation_date")

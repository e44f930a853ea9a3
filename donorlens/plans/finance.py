"""Reports for the finance team: yearly donation receipts, and why two reports differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions import columns as C
from donorlens.operators import relations as R
from donorlens.operators import sequences as S
from donorlens.plans import daily
from donorlens.sources.tables import Tables

DONOR = ["email", "firstname", "lastname"]
RECONCILIATION_LINES = ["daily", "refunded", "no_customer", "no_email", "no_provider_id", "description", "merged_gifts",
                        "repeated_rows", "overview"]


def annual_donation_receipts(t: Tables, as_of, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """One receipt per donor and ended local year, for valid charges net of refunds.

    A donor is an email with a first and a last name, compared without regard to case; names are spelled
    as the smallest stored spelling. Receipts are numbered from 1 in each year, by donor. Charges are summed
    per customer record before the customers are joined, so a record with very many charges is one row a year.
    """
    run = C.ReportWindow.of(start=None, as_of=as_of, tz=tz)
    year = F.year(C.local_time("creation_date", tz))
    net = F.col("amount") - F.coalesce("amount_refunded", F.lit(0))
    charges = R.charges_with_detail(t, succeeded=True, unrefunded=True, window=run).where((net > 0) & (year < run.as_of.year))
    per_record = (charges.select("id_charge", "id_customer", year.alias("year"), net.alias("net")).distinct()
                  .groupBy("id_customer", "year").agg(F.count("*").alias("gifts"), F.sum("net").alias("total")))
    donors = per_record.join(R.customers(t), "id_customer").groupBy("year", *[F.lower(c).alias(f"lower_{c}") for c in DONOR]).agg(
        F.min("firstname").alias("firstname"), F.min("lastname").alias("lastname"), F.sum("gifts").alias("gifts"), F.sum("total").alias("total"))
    # Ranks over all years, less those of the years before: no task holds a whole year.
    ranked = S.global_position(donors, [F.asc("year"), *[F.asc_nulls_first(f"lower_{c}") for c in DONOR]])
    first = ranked.groupBy("year").agg(F.min("position").alias("first"))
    return ranked.join(first, "year").select(
        "year", (F.col("position") - F.col("first") + 1).alias("receipt_number"), F.col("lower_email").alias("email"),
        "firstname", "lastname", "gifts", C.money(F.col("total")).alias("total"))


def report_reconciliation(t: Tables, w: C.ReportWindow) -> DataFrame:
    """Per local month, the steps from the daily breakdown's dollars to the member overview's.

    `daily` is what the daily report shows as collected and one-time dollars, `overview` what valid charges add
    up to. In between, a charge that only one of them counts is entered once, under the first reason that
    holds, with the sign that leads from `daily` to `overview`; then come gifts that the daily report merges and
    rows that the overview counts repeatedly. `daily` is taken from the report itself, so a rule that changes
    there without changing here shows as a difference.
    """
    charges = daily.succeeded_charges(t, w).select("id_customer", "creation_date", "amount", "description", "id_charge")
    reported = daily.daily_recurring_collected(t, w, charges).unionByName(daily.daily_total_one_time(t, w, charges))
    parts = [reported.select(F.substring("journee", 1, 7).alias("month"), F.lit("daily").alias("line"), "dollars")]

    month = C.local_month("creation_date", w.tz).alias("month")
    one_time, recurring = C.is_one_time("description"), ~C.mentions_unique("description")
    kind = F.when(recurring, "recurring").when(one_time, "one_time").otherwise("other").alias("kind")
    refunded = (F.coalesce("is_refunded", F.lit(1)) != 0).alias("refunded")
    rows = R.charges_with_detail(t, succeeded=True, window=w).groupBy("id_charge", "id_customer", "creation_date", month, "amount", kind, refunded).agg(
        F.count("*").alias("copies"))
    # Summed per customer record first: one with very many charges is a few rows a month.
    once, repeats = F.sum("amount").alias("once"), F.sum(F.col("amount") * (F.col("copies") - 1)).alias("repeats")
    sums = rows.groupBy("id_customer", "month", "kind", "refunded").agg(once, repeats)
    people = t.dim_customer.select("id_customer", F.lit(True).alias("known"), C.usable_email("email").alias("mailed"), "id_customer_stripe")
    sums = sums.join(people, "id_customer", "left")
    known, mailed = F.coalesce("known", F.lit(False)), F.coalesce("mailed", F.lit(False))
    in_daily = (F.col("kind") == "recurring") | ((F.col("kind") == "one_time") & known & F.col("id_customer_stripe").isNotNull())
    in_overview = ~F.col("refunded") & known & mailed
    reason = F.when(in_daily & ~in_overview, F.when(F.col("refunded"), "refunded").when(~known, "no_customer").otherwise("no_email")).when(
        in_overview & ~in_daily, F.when(F.col("kind") == "one_time", "no_provider_id").otherwise("description"))
    lines = F.array(
        F.struct(reason.alias("line"), F.when(in_overview, F.col("once")).otherwise(-F.col("once")).alias("dollars")),
        F.struct(F.when(in_overview, "repeated_rows").alias("line"), F.col("repeats").alias("dollars")),
        F.struct(F.when(in_overview, "overview").alias("line"), (F.col("once") + F.col("repeats")).alias("dollars")))
    parts.append(sums.select("month", F.inline(lines)).where("line is not null"))

    gifts = rows.where("kind = 'one_time'").groupBy("id_customer", "month", "creation_date", "amount").agg(F.count("*").alias("n"))
    merged = gifts.join(people.where("id_customer_stripe is not null"), "id_customer").groupBy(
        "month", "id_customer_stripe", "creation_date", "amount").agg(F.sum("n").alias("n"))
    parts.append(merged.select("month", F.lit("merged_gifts").alias("line"), (F.col("amount") * (F.col("n") - 1)).alias("dollars")))

    every = F.explode(F.array(*[F.lit(line) for line in RECONCILIATION_LINES])).alias("line")
    parts.append(rows.select("month").distinct().select("month", every, F.lit(0).alias("dollars")))
    exact = [p.select("month", "line", F.col("dollars").cast("decimal(38,2)").alias("dollars")) for p in parts]
    whole = exact[0].unionAll(exact[1]).unionAll(exact[2]).unionAll(exact[3])
    return whole.groupBy("month", "line").agg(C.money(F.sum("dollars")).alias("dollars"))

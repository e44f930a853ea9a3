"""Data-quality jobs over the source tables: deduplication, quarantine of rows
that cannot be attributed, dirty emails and identifiers, stale statuses, gaps in
the snapshot series and refund inconsistencies.

Every check is a grouped aggregation or an equi-join on the natural key, so it
spreads over the cluster; hot keys (a shared placeholder email, the kiosk
customer) are pre-aggregated map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions import columns as C
from donorlens.operators import relations as R
from donorlens.sources.tables import SCHEMAS, TABLE_NAMES, Tables


def dedup_charges(t: Tables) -> DataFrame:
    """One row per distinct id_charge with its values unchanged; no other filtering.

    Re-loaded rows are identical copies, so a row-level distinct keeps exactly
    one per id and is idempotent on its own output.
    """
    return t.fact_charge.distinct()


def orphan_charges(t: Tables) -> DataFrame:
    """Charges whose customer is missing or unknown, or whose detail is missing.

    Two anti-joins against the dimension keys; a charge can carry both reasons.
    """
    charges = t.fact_charge.select("id_charge", "id_customer", "id_charge_detail", "amount").distinct()
    known_customers = t.dim_customer.select("id_customer")
    known_details = t.dim_charge_detail.select("id_charge_detail")
    no_customer = charges.join(known_customers, "id_customer", "left_anti").withColumn(
        "reason", F.lit("missing_customer")
    )
    no_detail = charges.join(known_details, "id_charge_detail", "left_anti").withColumn(
        "reason", F.lit("missing_detail")
    )
    cols = ["id_charge", "reason", "id_customer", "id_charge_detail", "amount"]
    return no_customer.select(*cols).unionByName(no_detail.select(*cols))


def email_quality_issues(t: Tables) -> DataFrame:
    """Customer records whose email is null, empty, blank or padded with white space.

    White space is any Unicode white space, tested with a regular expression on
    the JVM.
    """
    e = F.col("email")
    blank = e.rlike("^" + C.WHITESPACE + "+$")
    padded = e.rlike("^" + C.WHITESPACE + "|" + C.WHITESPACE + "$")
    issue = (
        F.when(e.isNull(), F.lit("null"))
        .when(e == F.lit(""), F.lit("empty"))
        .when(blank, F.lit("blank"))
        .when(padded, F.lit("padded"))
    )
    return t.dim_customer.select("id_customer", "email", issue.alias("issue")).where(F.col("issue").isNotNull())


_EDGE_WS = "^" + C.WHITESPACE + "+|" + C.WHITESPACE + "+$"


def normalised_email(e="email"):
    """Email trimmed of surrounding white space and lowercased."""
    col = F.col(e) if isinstance(e, str) else e
    return F.lower(F.regexp_replace(col, _EDGE_WS, ""))


def email_identity_conflicts(t: Tables) -> DataFrame:
    """Normalised emails held by several customer records, with spelling and name variety."""
    c = t.dim_customer.select(
        normalised_email().alias("norm"),
        "email",
        F.lower("firstname").alias("fn"),
        F.lower("lastname").alias("ln"),
        "creation_date",
    ).where(F.col("norm").isNotNull() & (F.col("norm") != F.lit("")))
    # Name pairs with nulls count as values, so they are compared as a struct.
    agg = c.groupBy("norm").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.countDistinct("email").alias("email_spellings"),
        F.count_distinct(F.struct("fn", "ln")).alias("name_variants"),
        F.min("creation_date").alias("first_created"),
        F.max("creation_date").alias("last_created"),
    )
    return agg.where(F.col("customer_rows") >= 2).select(
        F.col("norm").alias("email"),
        "customer_rows", "email_spellings", "name_variants", "first_created", "last_created",
    )


def shared_provider_ids(t: Tables) -> DataFrame:
    """Provider customer ids found on more than one customer record."""
    c = t.dim_customer.where(F.col("id_customer_stripe").isNotNull())
    agg = c.groupBy("id_customer_stripe").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.min("id_customer").alias("min_id_customer"),
        F.max("id_customer").alias("max_id_customer"),
        F.countDistinct(F.lower("email")).alias("distinct_emails"),
    )
    return agg.where(F.col("customer_rows") >= 2)


def cancellation_latest(t: Tables) -> DataFrame:
    """One current cancellation per subscription id.

    The latest instant wins; at that instant the greatest non-null amount (struct
    ordering puts nulls lowest). Events and the first instant are kept.
    """
    latest = F.max(F.struct("canceled_at", "amount"))
    agg = t.cancelled_subscription.groupBy("id").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("events"),
        F.min("canceled_at").alias("first_canceled_at"),
    )
    return agg.select(
        "id",
        F.col("_latest.canceled_at").alias("canceled_at"),
        F.col("_latest.amount").alias("amount"),
        "events",
        "first_canceled_at",
    )


def unknown_subscription_cancellations(t: Tables) -> DataFrame:
    """Cancellation events naming no subscription of fact_subscription."""
    known = t.fact_subscription.select(F.col("id_subscription_detail").alias("id"))
    unknown = t.cancelled_subscription.join(known, "id", "left_anti")
    return unknown.groupBy("id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("canceled_at").alias("first_canceled_at"),
        F.max("canceled_at").alias("last_canceled_at"),
        C.money(F.sum("amount")).alias("total_amount"),
    )


def stale_subscription_status(t: Tables) -> DataFrame:
    """Subscriptions still marked open although a cancellation event exists for them."""
    open_status = F.lower(F.trim(F.regexp_replace(F.col("status"), _EDGE_WS, "")))
    details = t.dim_subscription_detail.where(open_status.isin("active", "past_due", "trialing"))
    last_cancel = t.cancelled_subscription.groupBy(F.col("id").alias("id_subscription_detail")).agg(
        F.max("canceled_at").alias("last_canceled_at")
    )
    return details.join(last_cancel, "id_subscription_detail", "inner").select(
        "id_subscription_detail", "status", F.col("creation_date").alias("created"), "last_canceled_at"
    )


def snapshot_gaps(spark: SparkSession, t: Tables, w: C.ReportWindow) -> DataFrame:
    """Local days of the window on which no active-subscriber snapshot falls."""
    from donorlens.plans.daily import calendar

    as_of = w.as_of or C.today_in(w.tz)
    present = (
        t.fact_history_subscription.where(C.in_window("date", w))
        .select(F.to_date(C.local_time("date", w.tz)).alias("day"))
        .distinct()
    )
    missing = calendar(spark, w.start, as_of).join(present, "day", "left_anti")
    return missing.select(
        C.day_string(F.col("day")).alias("journee"), F.date_format("day", "EEEE").alias("weekday")
    )


def refund_flag_mismatches(t: Tables) -> DataFrame:
    """Charges whose refund flag disagrees with the refunded amount."""
    ch = R.charges_with_detail(t).select(
        "id_charge", "is_refunded", "amount", "amount_refunded"
    ).distinct()
    refunded = F.col("amount_refunded")
    kind = (
        F.when((F.col("is_refunded") == 1) & (refunded.isNull() | (refunded == 0)), F.lit("flag_without_amount"))
        .when((F.col("is_refunded") == 0) & (refunded > 0), F.lit("amount_without_flag"))
        .when(F.col("amount").isNotNull() & (refunded > F.col("amount")), F.lit("over_refund"))
    )
    out = ch.select("id_charge", kind.alias("kind"), "is_refunded", "amount", "amount_refunded")
    return out.where(F.col("kind").isNotNull())


# References checked for orphans: table -> list of (column, table, column).
ORPHAN_RULES = {
    "fact_charge": [("id_customer", "dim_customer", "id_customer"),
                    ("id_charge_detail", "dim_charge_detail", "id_charge_detail")],
    "fact_subscription": [("id_customer", "dim_customer", "id_customer"),
                          ("id_subscription_detail", "dim_subscription_detail", "id_subscription_detail")],
    "cancelled_subscription": [("id", "fact_subscription", "id_subscription_detail")],
}


def validate_source_tables(t: Tables) -> DataFrame:
    """Rows and rule violations per source table.

    Rules: null_key (first column null), duplicate_key (rows whose first column
    value occurs more than once), exact_duplicate (rows beyond the first of
    identical rows) and, where references exist, orphan_reference (rows with a
    reference that matches nothing; a null reference matches nothing).
    Loading the bundle under the declared schemas already failed on any
    mismatch. Each measure is a grouped aggregation; the per-table figures are
    stacked and paired with the table's row count on the table name.
    """
    measures = []
    for name in TABLE_NAMES:
        df = t.get(name)
        key = SCHEMAS[name].fields[0].name
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        measures.append(per_row.agg(F.sum("_copies").alias("v")).select(*_tag(name, "table_rows"), "v"))
        measures.append(per_row.agg(F.sum(F.col("_copies") - 1).alias("v")).select(*_tag(name, "exact_duplicate"), "v"))
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        measures.append(per_key.agg(F.sum(F.when(F.col(key).isNull(), F.col("_n"))).alias("v"))
                        .select(*_tag(name, "null_key"), "v"))
        measures.append(per_key.agg(F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))).alias("v"))
                        .select(*_tag(name, "duplicate_key"), "v"))
        refs = ORPHAN_RULES.get(name)
        if refs:
            # Rows less those whose references all match. Semi joins need no distinct keys, so Spark can deal
            # the rows of one busy customer over several tasks.
            matched = df
            for col, ref_table, ref_col in refs:
                matched = matched.join(t.get(ref_table).select(F.col(ref_col).alias(col)), col, "left_semi")
            signed = df.select(F.lit(1).alias("n")).unionByName(matched.select(F.lit(-1).alias("n")))
            measures.append(signed.agg(F.sum("n").alias("v")).select(*_tag(name, "orphan_reference"), "v"))
    stacked = reduce(DataFrame.unionByName, measures)
    sizes = stacked.where(F.col("rule") == F.lit("table_rows")).select(
        "table_name", F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("table_rows")
    )
    rules = stacked.where(F.col("rule") != F.lit("table_rows"))
    return rules.join(sizes, "table_name", "inner").select(
        "table_name", "rule", "table_rows", F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations")
    )


def _tag(table: str, rule: str):
    return F.lit(table).alias("table_name"), F.lit(rule).alias("rule")

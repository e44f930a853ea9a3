"""Joins and shared relations of the star schema.

Facts are joined to their dimensions with inner equi-joins, so orphans drop out.
No join names an algorithm: the dimensions grow with the facts, so Spark's
planner and adaptive execution pick sort-merge or broadcast from runtime sizes,
and adaptive skew handling splits the partition of a hot key (the shared kiosk
customer owns a large share of all charges). Where a report only needs
aggregates, charges are aggregated *before* the customer join, which collapses
the hot customer's rows map-side instead of shuffling them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions import columns as C
from donorlens.sources.tables import Tables


def charge_details(t: Tables, *, succeeded: bool = False, unrefunded: bool = False) -> DataFrame:
    """dim_charge_detail with its columns renamed for joining, optionally filtered."""
    d = t.dim_charge_detail
    if succeeded:
        d = d.where(C.status_is("status", C.SUCCEEDED))
    if unrefunded:
        d = d.where(F.col("is_refunded") == 0)
    return d.select(
        "id_charge_detail",
        F.col("creation_date"),
        F.col("status").alias("charge_status"),
        "is_refunded",
        "description",
    )


def customers(t: Tables, email_rule: str | None = "usable") -> DataFrame:
    """dim_customer with identity columns, filtered by an email rule.

    Rules: 'usable' (not null, not only spaces), 'not_single_space' (not null and
    not exactly one space), 'not_empty' (not null and not exactly empty), None.
    """
    c = t.dim_customer
    e = F.col("email")
    if email_rule == "usable":
        c = c.where(C.usable_email(e))
    elif email_rule == "not_single_space":
        c = c.where(e.isNotNull() & (e != F.lit(" ")))
    elif email_rule == "not_empty":
        c = c.where(e.isNotNull() & (e != F.lit("")))
    elif email_rule is not None:
        raise ValueError(f"unknown email rule {email_rule!r}")
    return c.select(
        "id_customer",
        "id_customer_stripe",
        "email",
        "firstname",
        "lastname",
        "gender",
        F.col("creation_date").alias("customer_created"),
    )


def charges_with_detail(t: Tables, *, succeeded: bool = False, unrefunded: bool = False,
                        window: C.ReportWindow | None = None) -> DataFrame:
    """fact_charge joined to its detail on id_charge_detail (inner).

    The time window, when given, is applied to the detail before the join so the
    bounds reach its Parquet scan.
    """
    d = charge_details(t, succeeded=succeeded, unrefunded=unrefunded)
    if window is not None:
        d = d.where(C.in_window("creation_date", window))
    f = t.fact_charge.select("id_charge", "id_customer", "id_charge_detail", "amount", "amount_refunded")
    return f.join(d, "id_charge_detail", "inner")


def valid_charge_rows(t: Tables, email_rule: str = "usable") -> DataFrame:
    """Succeeded, unrefunded charges with their customer's identity (bag semantics)."""
    ch = charges_with_detail(t, succeeded=True, unrefunded=True)
    return ch.join(customers(t, email_rule), "id_customer", "inner")


def valid_charges(t: Tables) -> DataFrame:
    """The successful, unrefunded charges of customers with a usable email.

    One row per joined fact row, repeats kept, with columns copied unchanged.
    """
    return valid_charge_rows(t).select(
        "id_charge", "email", "firstname", "lastname", "gender", "amount", "creation_date", "description"
    )


def subscriptions(t: Tables) -> DataFrame:
    """fact_subscription joined to its detail (inner); repeated fact rows kept."""
    sd = t.dim_subscription_detail.select(
        "id_subscription_detail",
        F.col("status").alias("subscription_status"),
        F.col("creation_date").alias("subscription_created"),
    )
    fs = t.fact_subscription.select(
        "id_customer", "id_subscription_detail", F.col("amount").alias("subscription_amount")
    )
    return fs.join(sd, "id_subscription_detail", "inner")


def distinct_subscriptions(t: Tables) -> DataFrame:
    """One row per id_subscription_detail that has a detail row.

    Repeated fact rows are exact copies, so any one of them stands for the
    subscription; a min over the copies keeps the choice deterministic.
    """
    return (
        subscriptions(t)
        .groupBy("id_subscription_detail")
        .agg(
            F.min("id_customer").alias("id_customer"),
            F.min("subscription_amount").alias("subscription_amount"),
            F.min("subscription_status").alias("subscription_status"),
            F.min("subscription_created").alias("subscription_created"),
        )
    )


def first_cancellations(t: Tables) -> DataFrame:
    """Earliest canceled_at per subscription id."""
    return t.cancelled_subscription.groupBy("id").agg(F.min("canceled_at").alias("canceled_at"))


def ordered_string_agg(df: DataFrame, key: str, order_col: str, value_col: str,
                       sep: str = ", ", out: str = "joined", prefix_len: int = 6) -> DataFrame:
    """Per `key`, join the non-null `value_col` strings in ascending `order_col` order.

    Null when every value is null. Built in two levels so that a key holding a
    large share of the rows is sorted in many tasks: first per (key, prefix of
    the order column) and then over those pieces in prefix order. Truncating a
    string to a prefix never reverses two strings' order, so the concatenation
    in prefix order equals the fully ordered list.
    """
    chunk = F.substring(F.col(order_col), 1, prefix_len)
    quoted_sep = sep.replace("\\", "\\\\").replace("'", "\\'")
    pieces = df.groupBy(key, chunk.alias("_chunk")).agg(
        F.expr(f"listagg(`{value_col}`, '{quoted_sep}') WITHIN GROUP (ORDER BY `{order_col}`)").alias("_piece"),
        F.count("*").alias("_rows"),
    )
    return pieces.groupBy(key).agg(
        F.expr(f"listagg(_piece, '{quoted_sep}') WITHIN GROUP (ORDER BY _chunk)").alias(out),
        F.sum("_rows").alias("_rows"),
    )



"""Identity resolution: customer records that are the same person.

Two records are linked when their emails match after trimming white space and
lowercasing, or when they carry the same payment-provider id. Persons are the
connected components of these links, however many hops they take.

Pairs of records are never listed: a placeholder address shared by a large share of all
records would give a quadratic number of them. Each record is linked to the smallest one
with its email and to the smallest one with its provider id, which joins the same persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions import columns as C
from donorlens.operators import relations as R
from donorlens.operators.components import connected_components
from donorlens.sources.tables import Tables

_EDGE_WS = "^" + C.WHITESPACE + "+|" + C.WHITESPACE + "+$"


def link_email(email: str = "email"):
    """Email trimmed of surrounding white space and lowercased; null when nothing is left."""
    norm = F.lower(F.regexp_replace(F.col(email), _EDGE_WS, ""))
    return F.when(norm != F.lit(""), norm)


def member_identity_resolution(t: Tables) -> DataFrame:
    """One row per customer record: its person (least id_customer of the component) and the component size."""
    records = t.dim_customer.select("id_customer", link_email().alias("email"), F.col("id_customer_stripe").alias("stripe"))
    links = []
    for shared in ("email", "stripe"):
        group = records.where(F.col(shared).isNotNull()).select("id_customer", shared)
        first = group.groupBy(shared).agg(F.min("id_customer").alias("first"))
        links.append(group.join(first, shared).select(F.col("id_customer").alias("a"), F.col("first").alias("b")))
    persons = connected_components(links[0].unionAll(links[1])).withColumnRenamed("node", "id_customer")
    state = records.select("id_customer").join(persons, "id_customer", "left").select(
        "id_customer", F.coalesce("component", "id_customer").alias("person_id"))
    sizes = state.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_rows"))
    return state.join(sizes, "person_id").select("id_customer", "person_id", F.col("person_rows").cast("bigint"))


def person_giving_summary(t: Tables, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Lifetime valid giving per resolved person.

    Valid charges are first aggregated per customer record (count, sum, first and
    last instant), so the person join and roll-up run on one row per record.
    """
    persons = member_identity_resolution(t)
    per_customer = (
        R.charges_with_detail(t, succeeded=True, unrefunded=True)
        .groupBy("id_customer")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("s"),
            F.min("creation_date").alias("lo"),
            F.max("creation_date").alias("hi"),
        )
        .join(R.customers(t).select("id_customer", C.lower_email("email").alias("email")), "id_customer", "inner")
    )
    joined = per_customer.join(persons, "id_customer", "inner")
    agg = joined.groupBy("person_id").agg(
        F.max("person_rows").alias("customer_rows"),
        F.countDistinct("email").alias("emails"),
        F.sum("n").alias("charges"),
        F.sum("s").alias("total"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return agg.select(
        "person_id",
        F.col("customer_rows").cast("bigint"),
        F.col("emails").cast("bigint"),
        F.col("charges").cast("bigint"),
        C.money(F.col("total")).alias("total"),
        C.local_day("lo", tz).alias("first_day"),
        C.local_day("hi", tz).alias("last_day"),
    )

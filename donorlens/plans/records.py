"""Repairs of customer records: one name per email, and emails found in other records of the same person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorlens.functions import columns as C
from donorlens.operators import relations as R
from donorlens.sources.tables import Tables

MAX_NAMES = 3


def _filled(value: Column | str) -> Column:
    """Neither null nor only white space."""
    return F.coalesce(F.regexp_replace(value, C.WHITESPACE, "") != "", F.lit(False))


def member_master_records(t: Tables) -> DataFrame:
    """dim_customer with one firstname, lastname and gender per email, and whether a row changed.

    Names come from the latest record that has both, else from the latest that has either; gender from the
    latest record that has one. Records without a usable email stay as they are.
    """
    latest = [F.col("creation_date"), F.col("id_customer")]
    both = _filled("firstname") & _filled("lastname")
    names = F.struct(both.alias("both"), *latest, "firstname", "lastname")
    mailed = t.dim_customer.where(C.usable_email())
    masters = mailed.groupBy(C.lower_email().alias("member")).agg(
        F.max(F.when(_filled("firstname") | _filled("lastname"), names)).alias("names"),
        F.max(F.when(_filled("gender"), F.struct(*latest, "gender"))).alias("genders"))
    rows = t.dim_customer.withColumn("member", F.when(C.usable_email(), C.lower_email())).join(masters, "member", "left")
    new = {"firstname": F.col("names.firstname"), "lastname": F.col("names.lastname"), "gender": F.col("genders.gender")}
    new = {c: F.when(F.col("member").isNull(), F.col(c)).otherwise(value) for c, value in new.items()}
    same = F.col("firstname").eqNullSafe(new["firstname"]) & F.col("lastname").eqNullSafe(new["lastname"]) & F.col("gender").eqNullSafe(new["gender"])
    return rows.select("id_customer", "id_customer_stripe", "email", *[value.alias(c) for c, value in new.items()], "creation_date", (~same).alias("changed"))


@F.pandas_udf(T.StringType())
def _plain_letters(names: pd.Series) -> pd.Series:
    """Names in lower case without diacritical marks, whether composed or combining."""
    def plain(name: str | None) -> str | None:
        return name and "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")

    return names.map(plain, na_action="ignore")


def _stripped(value: Column | str) -> Column:
    """Without white space at the ends; null if nothing is left."""
    return F.nullif(F.regexp_replace(value, f"^{C.WHITESPACE}+|{C.WHITESPACE}+$", ""), F.lit(""))


def missing_email_recovery(t: Tables, max_names: int = MAX_NAMES) -> DataFrame:
    """For each customer record without an email, the one that other records of the same person hold.

    Records with the same provider id are asked first, then those with the same full name. An email is given
    only if they agree on one. Emails that go with more than `max_names` full names are placeholders and not
    considered. `charges` and `dollars` are what the record would add to the valid charges.
    """
    first, last = _plain_letters(_stripped("firstname")), _plain_letters(_stripped("lastname"))
    rows = t.dim_customer.select("id_customer", "id_customer_stripe", C.usable_email().alias("mailed"),
                                 _stripped(C.lower_email()).alias("found"), first.alias("first"), last.alias("last"))
    named = F.col("first").isNotNull() & F.col("last").isNotNull()
    emails = rows.where(F.col("mailed") & F.col("found").isNotNull())
    placeholders = emails.where(named).select("found", "first", "last").distinct().groupBy("found").count().where(F.col("count") > max_names)
    emails = emails.join(placeholders, "found", "left_anti")

    def candidates(keys: list[str], name: str) -> DataFrame:
        """Per key, how many emails its records hold, and the only one."""
        return emails.select(*keys, "found").dropna().distinct().groupBy(*keys).agg(
            F.struct(F.count("*").alias("n"), F.min("found").alias("email")).alias(name))

    gifts = R.charges_with_detail(t, succeeded=True, unrefunded=True).groupBy("id_customer").agg(
        F.count("*").alias("charges"), F.sum("amount").alias("dollars"))
    lacking = (rows.where(~F.col("mailed")).drop("found")
               .join(candidates(["id_customer_stripe"], "by_provider"), "id_customer_stripe", "left")
               .join(candidates(["first", "last"], "by_name"), ["first", "last"], "left")
               .join(gifts, "id_customer", "left"))
    best = F.coalesce("by_provider", "by_name")
    return lacking.select(
        "id_customer", F.when(best.n == 1, best.email).alias("email"),
        F.when(F.col("by_provider").isNotNull(), "provider_id").when(F.col("by_name").isNotNull(), "name").alias("evidence"),
        F.coalesce(best.n, F.lit(0)).alias("candidates"), F.coalesce("charges", F.lit(0)).alias("charges"),
        C.money(F.coalesce("dollars", F.lit(0))).alias("dollars"))


def with_recovered_emails(t: Tables, recovered: DataFrame) -> DataFrame:
    """dim_customer with the emails of `missing_email_recovery` filled in."""
    found = recovered.where("email is not null").select("id_customer", F.col("email").alias("recovered"))
    rows = t.dim_customer.join(found, "id_customer", "left").withColumn("email", F.coalesce("recovered", "email"))
    return rows.select(t.dim_customer.columns)

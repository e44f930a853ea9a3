"""A copy of the source tables without personal details, on which all reports still run.

Replacements are keyed hashes (HMAC-SHA-256). Equal values stay equal and different ones
different, so joins, groups and distinct counts give the same results, but only who has the
secret can tell whether a replacement belongs to a known email.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions import columns as C
from donorlens.sources.tables import TABLE_NAMES, Tables, table_path

# What a replacement looks like, and whether case makes a difference between originals.
PERSONAL = {"id_customer_stripe": ("cus_%s", True), "email": ("%s@donor.invalid", False),
            "firstname": ("%s", False), "lastname": ("%s", False)}
HASH_BLOCK = 64
HASH_LETTERS = 32


def _keys(spark: SparkSession, secret: str) -> DataFrame:
    """The secret as the two padded keys of an HMAC, in a table, since a constant would show in plans and event logs."""
    key = secret.encode()
    if not key:
        raise ValueError("the secret is empty")
    if len(key) > HASH_BLOCK:
        raise ValueError(f"the secret is longer than {HASH_BLOCK} bytes")
    key = key.ljust(HASH_BLOCK, b"\0")
    return spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "_inner binary, _outer binary")


def _replaced(name: str) -> Column:
    """The column with the text between its outer white space replaced; blank values and nulls stay."""
    form, cased = PERSONAL[name]
    value = F.col(name)
    before = F.regexp_extract(value, f"^{C.WHITESPACE}*", 0)
    text = F.regexp_replace(F.substr(value, F.length(before) + 1), f"{C.WHITESPACE}+$", "")
    after = F.substr(value, F.length(before) + F.length(text) + 1)
    message = F.encode(F.concat(F.lit(f"{name}:"), text if cased else F.lower(text)), "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.col("_inner"), message), 256))
    digest = F.substring(F.sha2(F.concat(F.col("_outer"), inner), 256), 1, HASH_LETTERS)
    return F.when(text == "", value).otherwise(F.concat(before, F.format_string(form, digest), after)).alias(name)


def pseudonymised_customers(customers: DataFrame, secret: str) -> DataFrame:
    """dim_customer with provider ids, emails and names replaced. The secret has 1 to 64 bytes."""
    keyed = customers.crossJoin(F.broadcast(_keys(customers.sparkSession, secret)))
    return keyed.select(*[_replaced(c) if c in PERSONAL else F.col(c) for c in customers.columns])


def pseudonymised_tables(t: Tables, target: str, secret: str) -> DataFrame:
    """Write a copy of all seven tables to `target`, a new folder, and return its dim_customer."""
    spark = t.dim_customer.sparkSession
    copy = t.replace(dim_customer=pseudonymised_customers(t.dim_customer, secret))
    for name in TABLE_NAMES:
        copy.get(name).write.parquet(table_path(target, name))
    return spark.read.schema(t.dim_customer.schema).parquet(table_path(target, "dim_customer"))

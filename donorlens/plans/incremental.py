"""Member overview kept current batch by batch, without recomputing history.

All source tables arrive in consecutive batches, and a charge may arrive before
or after its detail, customer or copies. The stored state holds:

* cells: valid charges already matched to their detail, collapsed per
  (customer, gift kind, amount) with row counts and first and last instants;
  cells merge by addition, min and max, so averages stay exact;
* pending: charges whose detail has not arrived yet;
* append-only parts, one per batch, of the charge details (reduced to what a
  later charge needs), customers and subscription rows.

A batch adds its parts and matches its charges against the details. These are
stored by ranges of their ids, and only ranges in which the batch has charges are
read. Pending charges found nothing among earlier details, so they are matched
against the batch's own ones only. The matches are folded into the cells, and the
overview is rebuilt from the cells (one row per customer, kind and amount, not per
charge). The new cells,
pending charges and overview are committed as one version tagged with the batch
number. A batch already committed is skipped, and a batch interrupted before its
commit leaves no trace readers can see, so re-running it is safe.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorlens.functions import columns as C
from donorlens.operators import relations as R
from donorlens.plans import members
from donorlens.sources import store
from donorlens.sources.tables import SCHEMAS, Tables, tables_from_frames

STATE = "overview_state"
DETAILS_PER_RANGE = 10_000_000

# Per-batch parts kept for charges and subscriptions that arrive later.
PART_SCHEMAS = {
    "details": T.StructType([
        T.StructField("id_charge_detail", T.LongType()),
        T.StructField("creation_date", T.TimestampNTZType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("description", T.StringType()),
        T.StructField("id_range", T.LongType()),
    ]),
    "dim_customer": SCHEMAS["dim_customer"],
    "fact_subscription": SCHEMAS["fact_subscription"],
    "dim_subscription_detail": SCHEMAS["dim_subscription_detail"],
}
PENDING_SCHEMA = T.StructType([
    T.StructField("id_customer", T.LongType()),
    T.StructField("id_charge_detail", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])
CELL_SCHEMA = T.StructType([
    T.StructField("id_customer", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("n", T.LongType()),
    T.StructField("lo", T.TimestampNTZType()),
    T.StructField("hi", T.TimestampNTZType()),
])


def _id_range(size: int) -> Column:
    return F.floor(F.col("id_charge_detail") / F.lit(size)).alias("id_range")


def _batch_parts(batch: Tables, details_per_range: int = DETAILS_PER_RANGE) -> dict[str, DataFrame]:
    valid = C.status_is("status", C.SUCCEEDED) & (F.col("is_refunded") == 0)
    details = batch.dim_charge_detail.select(
        "id_charge_detail", "creation_date", F.coalesce(valid, F.lit(False)).alias("valid"), "description",
        _id_range(details_per_range),
    )
    return {
        "details": details,
        "dim_customer": batch.dim_customer,
        "fact_subscription": batch.fact_subscription,
        "dim_subscription_detail": batch.dim_subscription_detail,
    }


def _read_parts(spark: SparkSession, home: str, part: str, upto: int, since: int = 0) -> DataFrame:
    schema = T.StructType(PART_SCHEMAS[part].fields + [T.StructField("b", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{home}/parts/{part}").where(F.col("b").between(since, upto)).drop("b")


def details_for(spark: SparkSession, home: str, upto: int, charges: DataFrame, details_per_range: int) -> DataFrame:
    """Details of batches up to `upto` in the id ranges that the charges fall in."""
    ranges = [r.id_range for r in charges.select(_id_range(details_per_range)).distinct().collect()]
    return _read_parts(spark, home, "details", upto).where(F.col("id_range").isin(ranges))


def _members_so_far(spark: SparkSession, home: str, upto: int) -> Tables:
    """The customers and subscriptions of batches up to `upto`; the other tables are empty."""
    names = ("dim_customer", "fact_subscription", "dim_subscription_detail")
    return tables_from_frames(spark, {name: _read_parts(spark, home, name, upto) for name in names})


def merge_overview_batch(spark: SparkSession, home: str, batch_no: int, batch: Tables,
                         tz: str = C.DEFAULT_TZ, details_per_range: int = DETAILS_PER_RANGE) -> bool:
    """Fold batch number `batch_no` (0, 1, 2, ...) into the stored overview.

    Returns False when that batch was already committed. `details_per_range` must be the
    same for all batches.
    """
    done = store.current_tag(spark, home, STATE)
    if done is not None and int(done) >= batch_no:
        return False
    if (done is None and batch_no != 0) or (done is not None and int(done) != batch_no - 1):
        raise ValueError(f"batch {batch_no} does not follow the committed batch {done}")
    for part, df in _batch_parts(batch, details_per_range).items():
        writer = df.write.mode("overwrite")
        if part == "details":
            writer = writer.partitionBy("id_range")
        writer.parquet(f"{home}/parts/{part}/b={batch_no}")
    previous_pending = store.read_current_part(spark, home, STATE, "pending", PENDING_SCHEMA)
    previous_cells = store.read_current_part(spark, home, STATE, "cells", CELL_SCHEMA)
    incoming = batch.fact_charge.select("id_customer", "id_charge_detail", "amount")
    details = details_for(spark, home, batch_no, incoming, details_per_range)
    matched = incoming.join(details, "id_charge_detail", "inner")
    pending = incoming.join(details.select("id_charge_detail"), "id_charge_detail", "left_anti")
    if previous_pending is not None:
        arrived = _read_parts(spark, home, "details", batch_no, since=batch_no)
        matched = matched.unionByName(previous_pending.join(arrived, "id_charge_detail", "inner"))
        pending = pending.unionByName(
            previous_pending.join(arrived.select("id_charge_detail"), "id_charge_detail", "left_anti"))
    new_cells = members.customer_cells(matched.where(F.col("valid")))
    cells = new_cells if previous_cells is None else new_cells.unionByName(previous_cells)
    cells = members.merge_cells(cells)
    so_far = _members_so_far(spark, home, batch_no)
    overview = members.overview_from_cells(
        members.identity_cells(cells, R.customers(so_far)), members.member_subscription_stats(so_far), tz
    )
    store.publish_parts({"cells": cells, "pending": pending, "overview": overview}, home, STATE, tag=str(batch_no))
    return True


def current_overview(spark: SparkSession, home: str) -> DataFrame | None:
    """The stored overview after the last committed batch, sorted by identity."""
    overview = store.read_current_part(spark, home, STATE, "overview")
    if overview is None:
        return None
    so_far = _members_so_far(spark, home, int(store.current_tag(spark, home, STATE)))
    return members.in_identity_order(overview, members.member_subscription_stats(so_far))


def member_overview_incremental(spark: SparkSession, batches: Iterable[Tables], home: str,
                                tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Merge the batches in order (skipping those already merged) and return the overview."""
    for number, batch in enumerate(batches):
        merge_overview_batch(spark, home, number, batch, tz)
    result = current_overview(spark, home)
    if result is None:
        raise ValueError("no batch was merged")
    return result

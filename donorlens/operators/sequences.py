"""Ordered computations per key that stay spread out when one key is huge.

A window partitioned by a member sends all of that member's rows to one task;
the shared kiosk account or a placeholder email can own a third of all rows.
These helpers cut each key's ordered rows into time buckets (one hour of the
ordering timestamp by default), do the row-level work per (key, bucket), and
carry what crosses bucket edges (the previous row, running totals) through a
small per-(key, bucket) table whose size is bounded by the time span, not by
the data. Results equal those of a single window over the key.

`global_position` numbers rows in a total order without a single-partition
window: a range-partitioned sort plus per-partition offsets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.sources import store

MICROS_PER_DAY = 86_400_000_000


def hour_bucket(ts: str) -> Column:
    return F.date_trunc("hour", F.col(ts))


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from `start` to `end`, rounded down (negative when end precedes start)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Exact elapsed days from `start` to `end` as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(float(MICROS_PER_DAY))


def with_previous(df: DataFrame, key: str, order: list[str], values: list[str], ts: str | None = None) -> DataFrame:
    """Add `prev_<v>` for each value: the value on the preceding row of the same key.

    `order` must order each key's rows totally; its first column is the
    timestamp that defines the buckets (or pass `ts`). Null on a key's first row.
    """
    ts = ts or order[0]
    b = df.withColumn("_bucket", hour_bucket(ts))
    inner_w = Window.partitionBy(key, "_bucket").orderBy(*order)
    inner = b.select(
        "*",
        F.row_number().over(inner_w).alias("_pos"),
        *[F.lag(v).over(inner_w).alias(f"_lag_{v}") for v in values],
    )
    carried = list(dict.fromkeys([*order, *values]))
    last = b.groupBy(key, "_bucket").agg(F.max(F.struct(*carried)).alias("_last"))
    edge_w = Window.partitionBy(key).orderBy("_bucket")
    edges = last.select(key, "_bucket", F.lag("_last").over(edge_w).alias("_prev_last"))
    joined = inner.join(edges, [key, "_bucket"], "inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col("_pos") == 1, F.col(f"_prev_last.{v}")).otherwise(F.col(f"_lag_{v}")).alias(f"prev_{v}")
            for v in values
        ],
    )
    return out


def with_running_totals(df: DataFrame, key: str, order: list[str], value: str,
                        ts: str | None = None) -> DataFrame:
    """Add `position` (1-based rank in order) and `running_sum` of non-null `value`.

    The running sum is 0 while every value so far is null. `order` must be a
    total order within each key.
    """
    ts = ts or order[0]
    b = df.withColumn("_bucket", hour_bucket(ts))
    inner_w = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = b.select(
        "*",
        F.count(F.lit(1)).over(inner_w).alias("_pos"),
        F.coalesce(F.sum(value).over(inner_w), F.lit(0)).alias("_run"),
    )
    totals = b.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum(value), F.lit(0)).alias("_s")
    )
    before_w = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, "_bucket",
        F.coalesce(F.sum("_n").over(before_w), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before_w), F.lit(0)).alias("_s_before"),
    )
    joined = inner.join(offsets, [key, "_bucket"], "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_pos") + F.col("_n_before")).cast("bigint").alias("position"),
        (F.col("_run") + F.col("_s_before")).alias("running_sum"),
    )


def global_position(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add `position`, the 1-based rank of each row in a total `order`.

    Rows are range-partitioned and sorted on the order, so partition i holds a
    contiguous run; monotonically_increasing_id encodes (partition, index in
    partition). The numbered rows are written once to the shared folder, so that the
    counts per partition, which give each partition's offset, are taken from the same
    ranges as the rows. No step gathers the rows in one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    ).drop("_mid")
    path = f"{store.shared_root(spark)}/positions/{uuid.uuid4().hex}"
    tagged.write.parquet(path)
    tagged = spark.read.schema(tagged.schema).parquet(path)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a bounded table, so its window and broadcast are cheap.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    joined = tagged.join(F.broadcast(offsets), "_part", "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("bigint").alias("position"),
    )


def equal_group(position: Column, total: Column, groups: int) -> Column:
    """Group number 1..groups for a 1-based position among `total` ordered rows.

    Groups are consecutive, their sizes differ by at most one and the larger
    groups come first; with fewer rows than groups, each row is its own group.
    """
    q = F.floor(total / F.lit(groups)).cast("bigint")
    r = total - q * F.lit(groups)
    big = r * (q + F.lit(1))
    first = F.floor((position - F.lit(1)) / (q + F.lit(1))).cast("bigint") + F.lit(1)
    rest = r + F.floor((position - big - F.lit(1)) / F.greatest(q, F.lit(1))).cast("bigint") + F.lit(1)
    return F.when(position <= big, first).otherwise(rest).cast("int")


def arrival_position(df: DataFrame) -> DataFrame:
    """Add `position`, the 1-based rank of each row in the frame's stored order.

    Rows keep the order of the scan: monotonically_increasing_id encodes (input
    partition, index within it), and a table of per-partition counts (one row
    per input partition) turns that into dense positions without a shuffle of
    the rows themselves.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    joined = tagged.join(F.broadcast(offsets), "_part", "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("bigint").alias("position"),
    )


def latest_before(queries: DataFrame, facts: DataFrame, key: str, at: str, fact: Column) -> DataFrame:
    """Add `latest`: the greatest `fact` of the same key at or before each query's instant, null if there is none.

    `fact` is a struct over the columns of `facts` that starts with `at`, so the latest fact wins and
    its further fields settle ties. Queries and facts are never paired: both run through one ordered
    pass per (key, hour), and the greatest fact of every hour is carried forward to the later ones.
    """
    query = F.struct(*[F.col(c) for c in queries.columns])
    known = facts.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(at).alias("_at"), fact.alias("_fact"))
    asked = queries.select(F.col(key).alias("_key"), F.col(at).alias("_at"), query.alias("_query"))
    events = known.unionByName(asked, allowMissingColumns=True).withColumn("_bucket", hour_bucket("_at"))
    so_far = Window.partitionBy("_key", "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.select("_key", "_bucket", "_query", F.max("_fact").over(so_far).alias("_latest")).where("_query is not null")
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("_key", "_bucket").agg(F.max("_fact").alias("_last")).select(
        "_key", "_bucket", F.max("_last").over(earlier).alias("_carried"))
    return within.join(carried, ["_key", "_bucket"], "left").select("_query.*", F.coalesce("_latest", "_carried").alias("latest"))

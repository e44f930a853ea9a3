"""Structured Streaming versions of the daily metrics and the charge cleaning.

Facts arrive as a file stream; dimensions are static tables joined to each
micro-batch. No watermark drops late rows: charges can arrive 45 days and
cancellations 30 days after the fact, and every one must still count, so the
streaming state keeps what exactness needs (seen charge ids, distinct gift keys,
per-day aggregates). The per-day results are small (one row per day) and are
published whole after every batch as a new version of a stored table; each
version records the batch id, so a replayed batch never applies twice. Progress
lives in the query's checkpoint folder: a stopped query restarts where it left
off, without loss or double counting.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from donorlens.functions import columns as C
from donorlens.operators import relations as R
from donorlens.plans import daily
from donorlens.sources import store
from donorlens.sources.tables import SCHEMAS, Tables


@dataclass(frozen=True)
class StreamSource:
    """Files of one table arriving in a folder.

    `folder` holds the files, or is a path pattern for them; `pattern` selects this
    table's files in it. `files_per_batch` caps the files read per micro-batch.
    """

    table: str
    folder: str
    pattern: str = "*.parquet"
    files_per_batch: int | None = None

    @staticmethod
    def table_file(location: str, table: str) -> "StreamSource":
        """A table stored as one file or as a folder of part files. As a pattern, its path may be either."""
        return StreamSource(table, f"{location.rstrip('/')}/{table}.parque[t]")

    def read(self, spark: SparkSession) -> DataFrame:
        spark.read.schema(SCHEMAS[self.table]).parquet(self.folder)  # fails if there is nothing at the path
        reader = spark.readStream.schema(SCHEMAS[self.table]).option("pathGlobFilter", self.pattern)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def key(self) -> str:
        return hashlib.sha1(f"{self.folder}|{self.pattern}".encode()).hexdigest()[:12]


def _home(spark: SparkSession, name: str, source: StreamSource, root: str | None, *parameters: object) -> str:
    """The folder of a stream's state; another source, window or zone has another one."""
    own = hashlib.sha1(repr(parameters).encode()).hexdigest()[:8]
    return f"{root or store.shared_root(spark)}/streams/{name}-{source.key()}-{own}"


def _run(query_writer, checkpoint: str, once: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _publish_each_batch(home: str, table: str, shape: Callable[[DataFrame], DataFrame]):
    """A foreachBatch function publishing `shape(batch)` as the new stored version.

    Versions are tagged with the batch id; a batch whose id is already committed
    is skipped, which makes a replay after a failure idempotent.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = store.current_tag(spark, home, table)
        if done is not None and int(done) >= batch_id:
            return
        store.publish(shape(batch), home, table, tag=str(batch_id))

    return handle


def _result(spark: SparkSession, home: str, table: str, empty_schema: str) -> DataFrame:
    current = store.read_current(spark, home, table)
    return current if current is not None else spark.createDataFrame([], empty_schema)


BREAKDOWN_SCHEMA = "journee string, information_extraite string, quantite bigint, dollars decimal(18,2)"
CHURN_SCHEMA = "journee string, n bigint, usd decimal(28,2)"


def stream_charge_dedup(spark: SparkSession, source: StreamSource, root: str | None = None) -> DataFrame:
    """Clean charge table with one row per id_charge, however late or often a copy arrives.

    Streaming deduplication on id_charge keeps the ids seen so far in state (no
    watermark, so nothing is dropped as late); the file sink's commit log makes
    each batch's output appear exactly once.
    """
    home = _home(spark, "charge_dedup", source, root)
    stream = source.read(spark).dropDuplicates(["id_charge"])
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", f"{home}/clean")
    _run(writer, f"{home}/checkpoint")
    return spark.read.schema(SCHEMAS["fact_charge"]).parquet(f"{home}/clean")


def stream_recurring_collected(spark: SparkSession, source: StreamSource, t: Tables,
                               w: C.ReportWindow, root: str | None = None) -> DataFrame:
    """Daily recurring dollars maintained as charges stream in.

    Each streamed charge joins the static detail table; copies of a charge are
    dropped by id (copies are identical, so this equals the distinct
    (id_charge, instant, amount) rule), then dollars are summed per local day.
    """
    home = _home(spark, "recurring_collected", source, root, w)
    details = R.charge_details(t, succeeded=True).where(
        ~C.mentions_unique("description") & C.in_window("creation_date", w)
    ).select("id_charge_detail", "creation_date")
    charges = source.read(spark).select("id_charge", "id_charge_detail", "amount").join(details, "id_charge_detail")
    per_day = (
        charges.dropDuplicates(["id_charge"])
        .groupBy(C.local_day("creation_date", w.tz).alias("journee"))
        .agg(F.sum("amount").alias("usd"))
    )

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select(
            "journee", F.lit(daily.LABEL_RECURRING_COLLECTED).alias("information_extraite"),
            F.lit(0).cast("bigint").alias("quantite"), C.money(F.col("usd")).alias("dollars"),
        )

    writer = per_day.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(home, "result", shape))
    _run(writer, f"{home}/checkpoint")
    return _result(spark, home, "result", BREAKDOWN_SCHEMA)


def stream_total_one_time(spark: SparkSession, source: StreamSource, t: Tables,
                          w: C.ReportWindow, root: str | None = None) -> DataFrame:
    """Daily one-time gift counts and dollars maintained as charges stream in.

    A day's count is the number of distinct provider ids per (instant, amount),
    so the stream keeps one row per distinct (provider id, instant, amount) in
    deduplication state; a late gift at an instant already seen then updates the
    earlier day instead of adding a row.
    """
    home = _home(spark, "total_one_time", source, root, w)
    details = R.charge_details(t, succeeded=True).where(
        C.is_one_time("description") & C.in_window("creation_date", w)
    ).select("id_charge_detail", "creation_date")
    cust = t.dim_customer.select("id_customer", "id_customer_stripe")
    gifts = (
        source.read(spark).select("id_customer", "id_charge_detail", "amount")
        .join(details, "id_charge_detail").join(cust, "id_customer")
        .select("id_customer_stripe", "creation_date", "amount")
        .dropDuplicates(["id_customer_stripe", "creation_date", "amount"])
    )
    has_id = F.col("id_customer_stripe").isNotNull()
    per_day = gifts.groupBy(C.local_day("creation_date", w.tz).alias("journee")).agg(
        F.count("id_customer_stripe").alias("n"),
        F.sum(F.when(has_id, F.col("amount")).otherwise(F.col("amount") * F.lit(0))).alias("usd"),
    )

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select(
            "journee", F.lit(daily.LABEL_TOTAL_ONE_TIME).alias("information_extraite"),
            F.col("n").cast("bigint").alias("quantite"), C.money(F.col("usd")).alias("dollars"),
        )

    writer = per_day.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(home, "result", shape))
    _run(writer, f"{home}/checkpoint")
    return _result(spark, home, "result", BREAKDOWN_SCHEMA)


def _count_once(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Dollars of a subscription's newly arrived cancellations on a day; it counts if it had none there before."""
    amounts = [a for part in events for a in part["amount"].dropna()]
    yield pd.DataFrame({"journee": [key[0]], "n": [int(not state.exists)], "usd": [sum(amounts) if amounts else None]})
    state.update((True,))


def stream_recurring_churn(spark: SparkSession, source: StreamSource, w: C.ReportWindow,
                           root: str | None = None) -> DataFrame:
    """Daily cancellations maintained as events stream in.

    The stream remembers which subscriptions were cancelled on which UTC day. Each batch
    yields what it adds to the days' counts and dollars; both are added to the stored days
    and committed together.
    """
    home = _home(spark, "recurring_churn", source, root, w)
    events = source.read(spark).where(C.in_window("canceled_at", w)).select(
        C.day_string(C.utc_day("canceled_at")).alias("journee"), "id", "amount"
    )
    added = events.groupBy("journee", "id").applyInPandasWithState(
        _count_once, CHURN_SCHEMA, "seen boolean", "append", GroupStateTimeout.NoTimeout
    )

    def add_up(batch: DataFrame) -> DataFrame:
        days = _result(spark, home, "days", CHURN_SCHEMA).unionByName(batch)
        return days.groupBy("journee").agg(F.sum("n").alias("n"), F.sum("usd").cast("decimal(28,2)").alias("usd"))

    writer = added.writeStream.outputMode("append").foreachBatch(_publish_each_batch(home, "days", add_up))
    _run(writer, f"{home}/checkpoint")
    return _result(spark, home, "days", CHURN_SCHEMA).select(
        "journee", F.lit(daily.LABEL_CHURN).alias("information_extraite"),
        F.col("n").alias("quantite"), C.money(F.col("usd")).alias("dollars"),
    )


def stream_active_subscribers(spark: SparkSession, source: StreamSource, w: C.ReportWindow,
                              root: str | None = None) -> DataFrame:
    """Daily active-subscriber values kept current as snapshots stream in.

    The latest-stamped snapshot of each local day wins whatever the arrival
    order, because the day's value is a max over (instant, value).
    """
    home = _home(spark, "active_subscribers", source, root, w)
    snaps = source.read(spark).where(C.in_window("date", w))
    per_day = daily.latest_snapshot_per_day(snaps, w.tz)

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select(
            "journee", F.lit(daily.LABEL_ACTIVE_SUBSCRIBERS).alias("information_extraite"),
            F.col("nb_active").cast("bigint").alias("quantite"), C.money(F.lit(0)).alias("dollars"),
        )

    writer = per_day.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(home, "result", shape))
    _run(writer, f"{home}/checkpoint")
    return _result(spark, home, "result", BREAKDOWN_SCHEMA)


GLOBAL_STATS_SCHEMA = (
    "email string, prenom string, nom_de_famille string, genre string, nbs_de_txns_globales bigint, "
    "montant_global decimal(18,2), montant_global_moyen decimal(18,2), premiere_txn string, derniere_txn string"
)
PARTS_SCHEMA = "part int, folder string"


def _merge_rows(spark: SparkSession, new: DataFrame, home: str, keys: list[str], totals: list[Column], parts: int,
                tag: str) -> None:
    """Merge new rows into the stored ones with the same keys, by the aggregates `totals`.

    Stored rows are cut into parts by a hash of their keys. Only parts that the new rows
    touch are read and written anew; a small table of all parts' folders is then
    published, which makes the new ones current at once.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    with store.staged(new) as rows:
        folders = _part_folders(spark, home)
        touched = [r.part for r in rows.select(part.alias("part")).distinct().collect()]
        earlier = [folders[p] for p in touched if p in folders]
        merged = rows
        if earlier:
            both = spark.read.schema(rows.schema).parquet(*earlier).unionByName(rows)
            merged = both.groupBy(*keys).agg(*totals).select(*[F.col(f.name).cast(f.dataType) for f in rows.schema])
        folder = f"{home}/parts/{uuid.uuid4().hex}"
        if touched:
            merged.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(folder)
        folders |= {p: f"{folder}/part={p}" for p in touched}
        store.publish(spark.createDataFrame(sorted(folders.items()), PARTS_SCHEMA), home, "state", tag=tag)


def _part_folders(spark: SparkSession, home: str) -> dict[int, str]:
    return {r.part: r.folder for r in _result(spark, home, "state", PARTS_SCHEMA).collect()}


def stream_member_global_stats(spark: SparkSession, source: StreamSource, t: Tables, tz: str = C.DEFAULT_TZ,
                               root: str | None = None, parts: int = 64) -> DataFrame:
    """Per-identity giving statistics upserted as charges stream in.

    Exact sums and counts per identity are stored, so means are recomputed from totals, never
    averaged across batches. Each batch is summed per customer record before the customers are
    joined, so a record with very many charges is one row, and its totals are added to the stored
    ones, in those of the `parts` stored parts that hold them. A stored batch is never added again.
    """
    home = _home(spark, "member_global_stats", source, root, tz, parts)
    details = R.charge_details(t, succeeded=True, unrefunded=True).select("id_charge_detail", "creation_date")
    cust = R.customers(t).select(
        "id_customer", C.lower_email("email").alias("email"),
        F.lower("firstname").alias("_fn"), F.lower("lastname").alias("_ln"), F.lower("gender").alias("_g"),
        F.col("firstname").alias("prenom"), F.col("lastname").alias("nom_de_famille"), F.col("gender").alias("genre"),
    )
    keys = ["email", "_fn", "_ln", "_g"]
    names = [F.min(c).alias(c) for c in ("prenom", "nom_de_famille", "genre")]
    sums = [F.sum(c).alias(c) for c in ("_rows", "_sum", "_n")]
    span = [F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        done = store.current_tag(spark, home, "state")
        if done is not None and int(done) >= batch_id:
            return
        # Read back by the caller's session: a stream's own one plans without adaptive execution.
        with store.staged(batch, spark) as charges:
            per_record = charges.join(details, "id_charge_detail").groupBy("id_customer").agg(
                F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_sum"), F.count("amount").alias("_n"),
                F.min("creation_date").alias("_lo"), F.max("creation_date").alias("_hi"))
            added = per_record.join(cust, "id_customer").groupBy(*keys).agg(*names, *sums, *span)
            _merge_rows(spark, added, home, keys, [*names, *sums, *span], parts, str(batch_id))

    charges = source.read(spark).select("id_customer", "id_charge_detail", "amount")
    _run(charges.writeStream.foreachBatch(upsert), f"{home}/checkpoint")
    folders = _part_folders(spark, home)
    if not folders:
        return spark.createDataFrame([], GLOBAL_STATS_SCHEMA)
    return spark.read.parquet(*folders.values()).select(
        "email", "prenom", "nom_de_famille", "genre",
        F.col("_rows").cast("bigint").alias("nbs_de_txns_globales"),
        C.money(F.col("_sum")).alias("montant_global"),
        C.money_mean(F.col("_sum"), F.col("_n")).alias("montant_global_moyen"),
        C.local_day("_lo", tz).alias("premiere_txn"),
        C.local_day("_hi", tz).alias("derniere_txn"),
    )

"""The seven source tables of the donation and membership star schema.

Every table is read under a declared schema. A file that lacks a declared column
or stores it under an incompatible type fails the load, so a report never runs on
silently-null columns. Timestamps are zone-less and hold UTC wall time; money is
DECIMAL(18,2) dollars.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Stored bytes for each part that a shuffle starts with. Adaptive execution joins parts that turn out small.
BYTES_PER_PART = 8 << 20
# Stored bytes from which the tables count as large.
LARGE_PART = 64 << 20
# Bytes that a task reads, from files or from a shuffle. Rows take about twenty times as much in memory. A shuffled
# part that holds more, as it has one very frequent key such as a shared customer record, is cut.
BYTES_PER_TASK = 16 << 20
_FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_READS = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": _schema(
        ("id_customer", T.LongType()),
        ("id_customer_stripe", T.StringType()),
        ("email", T.StringType()),
        ("firstname", T.StringType()),
        ("lastname", T.StringType()),
        ("gender", T.StringType()),
        ("creation_date", T.TimestampNTZType()),
    ),
    "fact_charge": _schema(
        ("id_charge", T.LongType()),
        ("id_customer", T.LongType()),
        ("id_charge_detail", T.LongType()),
        ("amount", MONEY),
        ("amount_refunded", MONEY),
    ),
    "dim_charge_detail": _schema(
        ("id_charge_detail", T.LongType()),
        ("creation_date", T.TimestampNTZType()),
        ("status", T.StringType()),
        ("is_refunded", T.IntegerType()),
        ("description", T.StringType()),
    ),
    "fact_subscription": _schema(
        ("id_customer", T.LongType()),
        ("id_subscription_detail", T.StringType()),
        ("amount", MONEY),
    ),
    "dim_subscription_detail": _schema(
        ("id_subscription_detail", T.StringType()),
        ("status", T.StringType()),
        ("creation_date", T.TimestampNTZType()),
    ),
    "cancelled_subscription": _schema(
        ("id", T.StringType()),
        ("canceled_at", T.TimestampNTZType()),
        ("amount", MONEY),
    ),
    "fact_history_subscription": _schema(
        ("date", T.TimestampNTZType()),
        ("nb_active", T.LongType()),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A stored table does not carry the columns or types its schema declares."""


def _widens(stored: T.DataType, declared: T.DataType) -> bool:
    """True when a stored type converts to the declared one without loss."""
    if stored == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(stored, integral):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(stored, (T.ByteType, T.ShortType)):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    if isinstance(declared, T.StringType) and isinstance(stored, T.StringType):
        return True
    return False


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Project `df` onto `schema`, failing on a missing column or an incompatible type.

    Columns already of the declared type are passed through untouched, so filters
    on them still reach the Parquet reader.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    columns = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
            continue
        have = stored[field.name]
        if not _widens(have, field.dataType):
            problems.append(f"{field.name} is {have.simpleString()}, expected {field.dataType.simpleString()}")
            continue
        col = F.col(field.name)
        columns.append(col if have == field.dataType else col.cast(field.dataType).alias(field.name))
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*columns)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table from `location` under its declared schema."""
    return conform(spark.read.parquet(table_path(location, name)), SCHEMAS[name], name)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files at `path`, or matching it if it is a pattern."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(folder) or [])


def fit_shuffles(spark: SparkSession, size: int) -> None:
    """Let the session's shuffles start with as many parts as tables of `size` bytes need.

    With a fixed number of parts, the memory of a task grows with the tables. The number is only ever
    raised, what a task reads is bounded unless the session says how much that is, and small tables leave
    the session as it is.
    """
    parts = size // BYTES_PER_PART
    if parts > int(spark.conf.get(_FIRST_PARTS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(_FIRST_PARTS, str(parts))
    for name in _TASK_READS:
        if size > LARGE_PART and spark.conf.get(name, None) is None:
            spark.conf.set(name, str(BYTES_PER_TASK))


@dataclass(frozen=True)
class Tables:
    """The bundle of seven source DataFrames that every report reads from."""

    dim_customer: DataFrame
    fact_charge: DataFrame
    dim_charge_detail: DataFrame
    fact_subscription: DataFrame
    dim_subscription_detail: DataFrame
    cancelled_subscription: DataFrame
    fact_history_subscription: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        values = {name: self.get(name) for name in TABLE_NAMES}
        values.update(frames)
        return Tables(**values)


def load_tables(spark: SparkSession, location: str, names: tuple[str, ...] | None = None) -> Tables:
    """Read the seven tables stored as `<location>/<name>.parquet`.

    Loading is lazy: only tables a report touches are scanned, and only the
    columns it uses. With `names`, the other tables are left as empty frames.
    The session's shuffles are fitted to the size of the tables.
    """
    wanted = [name for name in TABLE_NAMES if name in set(names or TABLE_NAMES)]
    # Listing files and reading footers is driver-side metadata work; the tables
    # are independent, so their schemas are resolved concurrently.
    with ThreadPoolExecutor(max_workers=max(len(wanted), 1)) as pool:
        read = dict(zip(wanted, pool.map(lambda name: read_table(spark, location, name), wanted)))
        fit_shuffles(spark, sum(pool.map(lambda name: stored_bytes(spark, table_path(location, name)), wanted)))
    frames = {name: read[name] if name in read else spark.createDataFrame([], SCHEMAS[name]) for name in TABLE_NAMES}
    return Tables(**frames)


def tables_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
    """Build a bundle from in-memory frames, conforming each to its schema.

    Tables not given are empty. Used for batches, streams and hand-made inputs.
    """
    values = {}
    for name in TABLE_NAMES:
        df = frames.get(name)
        values[name] = conform(df, SCHEMAS[name], name) if df is not None else spark.createDataFrame([], SCHEMAS[name])
    return Tables(**values)

"""Stored tables with atomic replacement, on any Hadoop-compatible file system.

A stored table lives under `<root>/<name>/`. Each write goes to a fresh version
folder, and only after every file of it is committed is a one-row entry appended
to the table's manifest (`<root>/<name>/_manifest`). Readers take the newest
manifest entry. A failed or interrupted write therefore never shows: readers keep
seeing the previous version whole, and repeating the write publishes an identical
version. Nothing is deleted; old versions stay for audit until the operator
expires them.

The default root is the shared folder the cluster names in spark.checkpoint.dir.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("tag", T.StringType(), True),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("sequence", T.LongType(), False),
])


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for checkpoints and stored tables."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: spark.checkpoint.dir of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/") + "/donorlens"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Dataset.checkpoint() at the shared folder when only the setting names it."""
    if spark.sparkContext.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(root)


def kept(df: DataFrame) -> DataFrame:
    """`df` written to a folder of its own in the shared folder and read back."""
    path = f"{shared_root(df.sparkSession)}/results/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """`df` as a columnar table in the shared folder, removed at the end of the block.

    Plans that read it several times scan only the columns they use. Results must be written
    inside the block. `reader` is the session that reads the table, by default that of `df`.
    """
    spark = reader or df.sparkSession
    path = f"{shared_root(spark)}/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _manifest_path(root: str, name: str) -> str:
    return f"{root}/{name}/_manifest"


def _read_manifest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(root, name))
    except Exception as exc:  # the manifest does not exist before the first write
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_entry(spark: SparkSession, root: str, name: str) -> dict | None:
    """The newest committed manifest entry of a stored table, or None."""
    manifest = _read_manifest(spark, root, name)
    if manifest is None:
        return None
    rows = manifest.orderBy(F.col("sequence").desc(), F.col("committed_at").desc()).limit(1).collect()
    return rows[0].asDict() if rows else None


def publish(df: DataFrame, root: str, name: str, *, partition_by: list[str] | None = None,
            tag: str | None = None) -> str:
    """Write `df` as a new version of stored table `name` and make it current.

    `tag` records what the version holds (a run date, a batch number) so that a
    repeated step can recognise its own earlier commit. Returns the version path.
    """
    version, path = _new_version(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _commit(df.sparkSession, root, name, version, path, tag)
    return path


def _new_version(root: str, name: str) -> tuple[str, str]:
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    return version, f"{root}/{name}/v={version}"


def _commit(spark: SparkSession, root: str, name: str, version: str, path: str, tag: str | None) -> None:
    """Append the manifest entry that makes a fully written version current."""
    previous = latest_entry(spark, root, name)
    sequence = (previous["sequence"] + 1) if previous else 0
    entry = spark.createDataFrame(
        [(version, path, tag, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), sequence)], MANIFEST_SCHEMA
    )
    entry.coalesce(1).write.mode("append").parquet(_manifest_path(root, name))


def read_current(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current version of a stored table, or None when none was committed."""
    entry = latest_entry(spark, root, name)
    if entry is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(entry["path"])


def current_tag(spark: SparkSession, root: str, name: str) -> str | None:
    entry = latest_entry(spark, root, name)
    return None if entry is None else entry["tag"]


def publish_parts(frames: dict[str, DataFrame], root: str, name: str, *, tag: str | None = None) -> str:
    """Write several frames as one new version of `name` and commit them together.

    Each frame goes to `<version>/<part>`; the single manifest entry appended
    afterwards makes all parts current at once.
    """
    spark = next(iter(frames.values())).sparkSession
    version, path = _new_version(root, name)
    for part, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{path}/{part}")
    _commit(spark, root, name, version, path, tag)
    return path


def read_current_part(spark: SparkSession, root: str, name: str, part: str,
                      schema: T.StructType | None = None) -> DataFrame | None:
    entry = latest_entry(spark, root, name)
    if entry is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{entry['path']}/{part}")

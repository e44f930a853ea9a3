"""Placement of documents in shards by a lookup table.

Each shard has its own order of preference over the slots of a table whose size is
prime. The shards take turns, each claiming its best free slot, until the table is
full: all get the same number of slots within one, and when a shard comes or goes
most slots keep their shard. A document's id picks its slot, so placing one costs a
single lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import corpus

SLOTS = 65537
SHARDS = 64


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot. `slots` must be prime and not below the number of shards."""
    if slots < max(2, len(shards)) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} slots: a prime of at least the number of shards is needed")
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need names, each its own")
    seeds = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(s[:8], "big") % slots for s in seeds]
    step = [int.from_bytes(s[8:16], "big") % (slots - 1) + 1 for s in seeds]
    owner = [-1] * slots
    for turn in range(slots):
        k = turn % len(shards)
        while owner[place[k]] >= 0:
            place[k] = (place[k] + step[k]) % slots
        owner[place[k]] = k
    return owner


def assign_shards(docs: DataFrame, shards: list[str], key: Column | str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """`docs` with the columns slot and shard added (replaced if it has them).

    The table of slots has a fixed size and is broadcast. Rows with equal keys, null
    included, share a shard.
    """
    owner = fill_slots(shards, slots)
    table = docs.sparkSession.createDataFrame([(s, shards[k]) for s, k in enumerate(owner)], "slot int, shard string")
    key = F.col(key) if isinstance(key, str) else key
    kept = docs.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")).drop("shard")
    return kept.join(F.broadcast(table), "slot").select(
        *[c for c in kept.columns if c != "slot"], "slot", "shard")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with every document placed in one of 64 shards."""
    names = [f"shard-{k:05d}" for k in range(SHARDS)]
    return assign_shards(corpus.read_table(spark, tables_dir, "documents"), names)

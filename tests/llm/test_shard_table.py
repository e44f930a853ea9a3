from collections import Counter

import pytest
from pyspark.sql import functions as F

from donorlens.llm.shard_table import assign_shards, fill_slots
from tests.llm.builders import ODD_TEXTS, documents


def test_slots_are_even_and_mostly_stay_when_a_shard_goes():
    names = [f"s{k}" for k in range(20)]
    before = fill_slots(names, 5003)
    counts = Counter(before)
    assert len(counts) == 20 and max(counts.values()) - min(counts.values()) <= 1
    after = fill_slots(names[:-1], 5003)
    moved = sum(a != b for a, b in zip(before, after) if b != -1 and a != 19)
    assert moved < 0.2 * 5003


def test_bad_tables():
    with pytest.raises(ValueError):
        fill_slots(["a"], 10)
    with pytest.raises(ValueError):
        fill_slots(["a", "a"], 11)


def test_assignment(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("shard", F.lit("old")).withColumn("slot", F.lit(1))
    docs = docs.unionAll(docs).withColumn("doc_id", F.when(F.col("doc_id") > 2, F.col("doc_id")))
    got = assign_shards(docs, ["a", "b", "c"], slots=101)
    assert got.columns == docs.drop("slot", "shard").columns + ["slot", "shard"]
    assert got.count() == docs.count()
    assert got.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert assign_shards(docs.limit(0), ["a"], slots=101).count() == 0

"""Turns the raw document table into packed training sequences.

Each stage takes what the one before it kept, written as a table in between: low-quality
documents go, then lines that many sites repeat, then near duplicates but one of each
group, then documents that hold benchmark passages; what is left is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import corpus, decontamination, near_duplicates, packing, quality_rules, site_lines


# Marks the column that holds the rows' keys. Its name depends on the columns that the documents have.
KEY = {"key of the row": True}


def _key(docs: DataFrame) -> str | None:
    return next((field.name for field in docs.schema if field.metadata == KEY), None)


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` with a unique key per row, stored with it so that it never changes."""
    name = corpus.free_name(docs, "row_key")
    return docs if _key(docs) else corpus.stored(docs.select("*", F.monotonically_increasing_id().alias(name, metadata=KEY)))


def _by_row(docs: DataFrame) -> DataFrame:
    """`docs` with the row's key as doc_id: ids can be null or repeated, and every row needs a verdict of its own."""
    return docs.withColumn("doc_id", F.col(_key(docs)))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of `docs` whose key is a doc_id of `kept`."""
    name = corpus.free_name(docs, "kept_row")
    return docs.join(kept.select(F.col("doc_id").alias(name)), F.col(_key(docs)) == F.col(name), "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the learned quality rules."""
    docs = _keyed(docs)
    rows = docs.select(F.col("doc_id").alias("labelled"), F.col(_key(docs)).alias("row"))
    labels = corpus.read_table(spark, sf_dir, "labels").join(rows, F.col("doc_id") == F.col("labelled"))
    return _only(docs, quality_rules.judge_quality(_by_row(docs), labels.withColumn("doc_id", F.col("row"))).where("kept"))


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sites repeat; those that hold nothing else go."""
    docs = _keyed(docs)
    given = corpus.free_name(docs, "given_id")
    cleaned = site_lines.drop_widespread_lines(_by_row(docs.withColumn(given, F.col("doc_id"))))
    return cleaned.withColumn("doc_id", F.col(given)).select(docs.columns).where(F.trim("text") != "")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest row key."""
    docs = _keyed(docs)
    return _only(docs, near_duplicates.find_near_duplicates(_by_row(docs)).where("doc_id = class_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages do not fill by a twentieth or more."""
    docs = _keyed(docs)
    found = decontamination.find_benchmark_passages(_by_row(docs), corpus.read_table(spark, sf_dir, "benchmark"))
    return _only(docs, found.where(~F.col("contaminated")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in sequences of 2048."""
    return packing.pack_documents(docs, corpus.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("site lines", drop_site_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table documents in `sf_dir`; the table between two stages is written to the shared folder."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, sf_dir))
    return docs

"""Removal of lines that many sites repeat, such as banners and licence notes.

For every distinct line a HyperLogLog sketch estimates on how many sites it stands.
Sketches merge by aggregation, so a line on any number of pages costs each task one
sketch. Only lines whose estimate lies near the limit are counted exactly.

The lines of a page that many sites copied are as frequent, but belong to the page. So
copies count as one site together, also where a few words were changed: pages with much
text in frequent lines are compared by min-hashes of their word pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import corpus
from donorlens.llm.words import hashed_words, mix

SITES = 10
MARGIN = 0.1
SKETCH_BITS = 12
# Two pages whose word pairs are 90 percent alike share a band with a chance of 96 percent, at 67 percent of 3.
BANDS, ROWS = 16, 16
COMPARED_SHARE = 0.1
_FACTORS = np.random.default_rng(20240301).integers(2**30, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(docs: DataFrame, site: str = "source", sites: int = SITES, margin: float = MARGIN) -> DataFrame:
    """line_hash and n_sites of the lines that stand on at least `sites` sites.

    Lines are compared without spaces at their ends. Rows without a site do not
    count towards one. `margin` is the share of the limit within which estimates are
    replaced by exact counts; it is six standard errors of a sketch of 4096 registers.
    """
    lines = docs.where(F.col(site).isNotNull()).select(
        F.col(site).cast("string").alias("site"), F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(F.trim("line") != "").select("site", _key(F.col("line")).alias("line_hash"))
    spread = corpus.stored(lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("n_sites"))
        .where(F.col("n_sites") >= sites * (1 - margin)))
    near = spread.where(F.col("n_sites") <= sites * (1 + margin)).select("line_hash")
    exact = lines.join(near, "line_hash", "left_semi").distinct().groupBy("line_hash").agg(F.count("*").alias("n_sites"))
    return spread.where(F.col("n_sites") > sites * (1 + margin)).unionAll(exact.where(F.col("n_sites") >= sites))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's bands of min-hashes; texts without words are left out."""
    for batch in batches:
        for words in hashed_words(batch.column("text"), lower=True):
            full = np.flatnonzero(np.diff(words.first))
            if not len(full):
                continue
            after = np.r_[words.hashes[1:], np.uint64(0)]
            after[words.first[full + 1] - 1] = 0
            pairs = (mix(words.hashes * np.uint64(0x9E3779B97F4A7C15) + after) >> np.uint64(32)).astype(np.uint32)
            bands = np.zeros((len(full), BANDS), np.uint64)
            for k, factor in enumerate(_FACTORS):
                least = np.minimum.reduceat(pairs * factor, words.first[full])
                bands[:, k // ROWS] = mix(bands[:, k // ROWS] + least + np.uint64(k << 32))
            yield pa.record_batch(
                [batch.column("page").take(pa.array(words.row + full)),
                 pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * BANDS, bands.ravel().view(np.int64))],
                names=["page", "bands"])


def _copies(texts: DataFrame, pages: DataFrame) -> DataFrame:
    """page and origin: the smallest of `pages` that shares a band with it, the same for nearly all copies of one page."""
    # Bands are drawn before the join, as they are far smaller than the texts it would move.
    drawn = texts.select("page", "text").mapInArrow(_bands, "page long, bands array<long>").join(pages, "page", "left_semi")
    bands = corpus.stored(drawn.select("page", F.explode("bands").alias("band")).distinct())
    first = bands.groupBy("band").agg(F.min("page").alias("origin"))
    return bands.join(first, "band").groupBy("page").agg(F.min("origin").alias("origin"))


def site_lines(docs: DataFrame, site: str = "source", sites: int = SITES, margin: float = MARGIN) -> DataFrame:
    """line_hash of the widespread lines that stay widespread if copies of a page count as one site.

    Pages with less than a tenth of their text in widespread lines are copies only of equal texts.
    """
    found = corpus.stored(widespread_lines(docs, site, sites, margin).select("line_hash"))
    texts = docs.where(F.col(site).isNotNull()).select(
        F.xxhash64("text").alias("page"), F.xxhash64(F.col(site).cast("string")).alias("site"), "text")
    lines = texts.select("page", "site", F.length("text").alias("size"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    held = corpus.stored(lines.select("page", "site", "size", "at", F.length("line").alias("chars"), _key(F.col("line")).alias("line_hash"))
                         .join(found, "line_hash").distinct())
    compared = (held.select("page", "size", "at", "chars").distinct().groupBy("page", "size").agg(F.sum("chars").alias("chars"))
                .where(F.col("chars") >= F.col("size") * COMPARED_SHARE).select("page"))
    copies = _copies(texts, compared)
    origins = held.select("line_hash", "page", "site").distinct().join(copies, "page", "left").groupBy(
        "line_hash", F.coalesce("origin", "page").alias("origin")).agg(F.min("site").alias("site"), F.max("site").alias("last"))
    place = F.when(F.col("site") == F.col("last"), F.col("site")).otherwise(F.col("origin"))
    return (origins.select("line_hash", place.alias("place")).distinct().groupBy("line_hash").agg(F.count("*").alias("n"))
            .where(F.col("n") >= sites).select("line_hash"))


def drop_widespread_lines(docs: DataFrame, site: str = "source", sites: int = SITES, margin: float = MARGIN) -> DataFrame:
    """`docs` with site lines taken out of text; n_chars, if there, follows the text.

    Every such line goes, however much of a text it is; a text of nothing else becomes
    empty. Copied pages keep their own lines, for a search of duplicate documents to
    judge. Null and empty texts stay, as do repeated rows and all other columns.
    """
    found = corpus.stored(site_lines(docs, site, sites, margin))
    doc, drop = corpus.free_name(docs, "line_doc"), corpus.free_name(docs, "line_drop")
    left = corpus.free_name(docs, "line_left")
    lines = docs.select(F.col("doc_id").alias(doc), F.explode(F.split("text", "\n")).alias("line"))
    held = (lines.select(doc, _key(F.col("line")).alias("line_hash")).join(found, "line_hash").distinct()
            .groupBy(doc).agg(F.collect_list("line_hash").alias(drop)))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(drop, _key(line))), "\n")
    framed = F.col(drop).isNotNull()
    columns = {"text": F.when(framed, F.col(left)).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(framed, F.length(left)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return (docs.join(held, F.col("doc_id").eqNullSafe(F.col(doc)), "left").withColumn(left, kept)
            .select(*[columns.get(c, F.col(c)).alias(c) for c in docs.columns]))


def documents_without_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus without lines that stand on ten sites or more."""
    return drop_widespread_lines(corpus.read_table(spark, tables_dir, "documents"))

"""Finding benchmark passages in documents.

A benchmark item is looked for in windows of consecutive words; a document word
inside any occurrence of a window counts as hit. Comparing every window with every
document is avoided by a prefix filter. As a window must occur whole, one of its
short phrases is enough to find it, and the one rarest in the corpus gives the
fewest candidates. A candidate's window must then fit between the document's ends
and agree word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import corpus

WINDOW = 13
PHRASE = 5
HIT_SHARE = 0.05
BROADCAST_PHRASES = 1_000_000
# Texts are searched in parts of so many words, which keeps the work in line with their length.
PART = 64
_NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """ASCII letters lower-cased, digits and all characters beyond ASCII, split at anything else."""
    return F.array_remove(F.split(corpus.ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), _NO_WORD), "")


def _phrases(words: str, size: int) -> Column:
    """A hash of every run of `size` words, in order."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, size)]))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """words, items: every distinct window with the ids of the items that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("all"))
    items = items.where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (window - 1), F.lit(1)))
    return (items.select("item_id", "all", F.explode(starts).alias("start"))
            .groupBy(F.slice("all", F.col("start"), window).alias("words"))
            .agg(F.collect_set("item_id").alias("items")))


def _meetings(docs: DataFrame, phrases: DataFrame, size: int, window: int, few: bool) -> DataFrame:
    """Every place where a document has one of the phrases, with the words around it."""
    wanted = phrases.where(F.col("size") == size).select("phrase").distinct()
    lead = F.lit(window - size)
    words = docs.select("doc_id", plain_words(F.col("text")).alias("every"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("every") - 1, F.lit(0)), F.lit(PART))
    # A part begins `lead` words early and ends a window late, so that it holds all that surrounds its phrases.
    parts = words.select("doc_id", F.inline(F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.least(s, lead).alias("skip"),
        F.slice("every", F.greatest(s - lead, F.lit(0)) + 1, lead + PART + window).alias("words")))))
    own = F.slice(_phrases("words", size), F.col("skip") + 1, F.lit(PART))
    places = parts.select("doc_id", "start", "skip", "words", F.posexplode(own).alias("step", "phrase"))
    places = places.withColumn("at", F.col("start") + F.col("step"))
    before = F.least("at", lead)
    return places.join(F.broadcast(wanted) if few else wanted, "phrase").select(
        "doc_id", "phrase", F.lit(size).alias("size"), "at", before.alias("before"),
        F.slice("words", F.col("skip") + F.col("step") - before + 1, before + window).alias("around"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, phrase: int = PHRASE,
                            hit_share: float = HIT_SHARE) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items (ids as text, sorted) and contaminated.

    A document is contaminated if benchmark windows hit at least `hit_share` of its
    words. Items shorter than a window are one window; null and empty texts have no
    words on either side. Rows that share a doc_id are expected to be copies; each
    comes back. An empty benchmark hits nothing.
    """
    windows = corpus.stored(benchmark_windows(benchmark, window).withColumn("size", F.least(F.size("words"), F.lit(phrase))))
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    parts = corpus.stored(reduce(DataFrame.unionAll, [
        windows.where(F.col("size") == size).select(
            "words", "items", "size", F.posexplode(_phrases("words", size)).alias("offset", "phrase"))
        for size in sizes or [phrase]]))
    few = parts.count() <= BROADCAST_PHRASES
    met = corpus.stored(reduce(DataFrame.unionAll, [_meetings(docs, parts, size, window, few) for size in sizes or [phrase]]))
    rarity = met.groupBy("phrase", "size").agg(F.count("*").alias("rows"))
    # A window with a phrase that no document has occurs nowhere; the null count sorts first and finds no partner.
    rarest = parts.join(rarity, ["phrase", "size"], "left").groupBy("words", "items").agg(
        F.min(F.struct("rows", "offset", "phrase", "size")).alias("key"))
    rarest = rarest.where("key.rows is not null").select("words", "items", "key.offset", "key.phrase", "key.size")
    begin = F.col("before") - F.col("offset")
    found = met.join(rarest, ["phrase", "size"]).where(
        (begin >= 0) & (begin + F.size("words") <= F.size("around"))
        & (F.slice("around", F.greatest(begin, F.lit(0)) + 1, F.size("words")) == F.col("words")))
    found = corpus.stored(found.select("doc_id", (F.col("at") - F.col("offset")).alias("start"),
                                       F.size("words").alias("length"), "items"))
    spans = found.groupBy("doc_id", "start").agg(F.max("length").alias("length"))
    hit = (spans.select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("place")).distinct()
           .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    items = (found.select("doc_id", F.explode("items").alias("item")).distinct()
             .groupBy("doc_id").agg(F.array_sort(F.collect_list("item")).alias("items")))
    # Items without an id hit words too, but have nothing to list.
    results = hit.join(items, hit.doc_id.eqNullSafe(items.doc_id), "left").select(hit.doc_id.alias("hit_id"), "n_hit", "items")
    counted = docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(results, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(hit_share).cast("decimal(9,8)"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far benchmark passages fill each document of the corpus."""
    found = find_benchmark_passages(corpus.read_table(spark, tables_dir, "documents"),
                                    corpus.read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")

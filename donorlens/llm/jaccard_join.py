"""Linking documents whose sets of word shingles are alike, exactly.

Two documents link if their sets' Jaccard similarity reaches a limit, which is the same as
a distance of at most `radius`. That distance is a metric, but most texts have nothing in
common and are all 1 apart, so pivots can only tell documents apart that meet somewhere:

1. Equal sets are joined first; one document stands for all of them.
2. Two documents within the radius share one of their rarest shingles, so many of them that
   the rest would not suffice. Documents that share one of those form a region, and the
   smallest document in it is its pivot. A document at the boundary lies in several regions.
3. Every document's distance to its pivots is measured. Those within the radius are linked.
   Only documents beyond it, and those that the triangle inequality allows to be near one of
   them, go on.
4. They are split around new pivots: a document belongs to its nearest one's region, and by the
   triangle inequality also to all that are at most two radii farther. These regions are split
   again, until few documents are left, which are compared directly.

No shingle, region or document is left out, however frequent or large it is. Shingles are kept
as 64-bit hashes, in one file per batch of documents; only what regions need is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import corpus
from donorlens.llm.runs import cut, range_of
from donorlens.llm.shared_arrays import make_folder, map_array, write_array
from donorlens.llm.words import Words, hashed_words, mix
from donorlens.operators.components import connected_components
from donorlens.sources import store

SHINGLE = 4
PERCENT = 85
# Documents on either side of a block, regions that are compared directly, and pivots that split a region.
BLOCK, FEW, PIVOTS = 2000, 24, 8


def _sets(words: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of every text; a text of fewer words is one shingle."""
    at, hashes = words.windows(size)
    edges = np.searchsorted(at, words.first)
    found = []
    for i in range(words.texts):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        if 0 < len(own) < size:
            whole = np.frombuffer(blake2b(own.tobytes(), digest_size=8).digest(), np.uint64)
            found.append(mix(whole))
        else:
            found.append(np.unique(hashes[edges[i]:edges[i + 1]]))
    return found


def _keep_sets(folder: str, size: int):
    """Write the shingles of each batch to a file; return where each document's are, their number and their digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sets = [s for words in hashed_words(batch.column("text"), lower=True) for s in _sets(words, size)]
            lengths = np.array([len(s) for s in sets])
            chunk = uuid.uuid4().int >> 65
            write_array(f"{folder}/{chunk}-lengths", lengths.astype(np.int64))
            write_array(f"{folder}/{chunk}-shingles", np.concatenate(sets))
            digests = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.record_batch([batch.column("doc_id"), pa.array([chunk] * len(sets), pa.int64()), pa.array(np.arange(len(sets))),
                                   pa.array(lengths.astype(np.int64)), pa.array(digests, pa.binary())],
                                  names=["doc_id", "chunk", "place", "n_shingles", "digest"])

    return run


def _chunk(folder: str, chunk: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the documents of a batch begin and end, and their shingles."""
    return np.r_[0, np.cumsum(map_array(f"{folder}/{chunk}-lengths", np.int64))], map_array(f"{folder}/{chunk}-shingles", np.uint64)


def _count(folder: str, ranges: int):
    """The number of documents per shingle of each file, cut into hash ranges.

    In a range, a shingle goes by half its bits. Two that agree in them count as one, which makes both
    look more frequent; any order of the shingles finds the same links.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.column("chunk").to_pylist():
                hashes, counts = np.unique(_chunk(folder, chunk)[1], return_counts=True)
                parts = cut(hashes, ranges)
                # Most shingles stand in one document; only other counts are sent, with their places.
                more = [np.flatnonzero(counts[a:b] > 1).astype(np.uint32) for _, a, b in parts]
                yield pa.record_batch([
                    pa.array([k for k, _, _ in parts], pa.int32()), pa.array([chunk] * len(parts), pa.int64()),
                    pa.array([hashes[a:b].astype(np.uint32).tobytes() for _, a, b in parts], pa.binary()),
                    pa.array([m.tobytes() for m in more], pa.binary()),
                    pa.array([counts[a:b][m].astype(np.uint32).tobytes() for (_, a, b), m in zip(parts, more, strict=True)], pa.binary())],
                    names=["range", "chunk", "hashes", "places", "counts"])

    return run


def _recurring(table: pa.Table) -> pa.Table:
    """For every file, those of its shingles that several documents of the corpus have, with their number."""
    hashes = [np.frombuffer(h.as_buffer(), np.uint32) for h in table["hashes"]]
    counts = [np.ones(len(h), np.int64) for h in hashes]
    for own, places, more in zip(counts, table["places"], table["counts"], strict=True):
        own[np.frombuffer(places.as_buffer(), np.uint32)] = np.frombuffer(more.as_buffer(), np.uint32)
    every = np.concatenate(hashes)
    order = np.argsort(every, kind="stable")
    begins = np.flatnonzero(np.r_[True, every[order][1:] != every[order][:-1]])
    totals = np.add.reduceat(np.concatenate(counts)[order], begins)
    keep = totals > 1
    known, totals = every[order][begins][keep], totals[keep]
    rows = []
    for own in hashes:
        at = np.searchsorted(known, own)
        at = at[(at < len(known)) & (np.append(known, 0)[at] == own)] if len(known) else at[:0]
        rows.append((known[at].tobytes(), totals[at].tobytes()))
    return pa.table({"range": table["range"], "chunk": table["chunk"], "hashes": pa.array([h for h, _ in rows], pa.binary()),
                     "totals": pa.array([t for _, t in rows], pa.binary())})


def _rarest(folder: str, ranges: int, percent: int):
    """The recurring ones among each document's rarest shingles, of which a similar document must share at least one."""
    def run(table: pa.Table) -> pa.Table:
        chunk = table["chunk"][0].as_py()
        known = np.concatenate([np.frombuffer(h.as_buffer(), np.uint32) + np.uint64(k << 32) for k, h in zip(table["range"].to_pylist(), table["hashes"], strict=True)])
        totals = np.concatenate([np.frombuffer(t.as_buffer(), np.int64) for t in table["totals"]])
        order = np.argsort(known)
        known, totals = np.append(known[order], 0), np.append(totals[order], 0)
        edges, hashes = _chunk(folder, chunk)
        lengths, owner = np.diff(edges), np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        keys = (range_of(hashes, ranges).astype(np.uint64) << np.uint64(32)) + hashes.astype(np.uint32)
        at = np.searchsorted(known[:-1], keys)
        recurs = (at < len(known) - 1) & (known[at] == keys)
        owner, hashes, totals = owner[recurs], hashes[recurs], totals[at[recurs]]
        order = np.lexsort((hashes, totals, owner))
        owner, hashes = owner[order], hashes[order]
        have = np.bincount(owner, minlength=len(lengths))
        rank = np.arange(len(owner)) - np.repeat(np.cumsum(have) - have, have)
        # Shingles of one document only are the rarest; they take up places but meet nobody.
        places = lengths - -(-percent * lengths // 100) + 1 - (lengths - have)
        keep = rank < places[owner]
        return pa.table({"chunk": np.full(keep.sum(), chunk), "place": owner[keep], "shingle": hashes[keep].view(np.int64)})

    return run


def _fetch(folder: str):
    """Adds the documents' shingles, all from one file."""
    def run(table: pa.Table) -> pa.Table:
        edges, hashes = _chunk(folder, table["chunk"][0].as_py())
        own = [hashes[edges[i]:edges[i + 1]].tobytes() for i in table["place"].to_pylist()]
        return table.append_column("shingles", pa.array(own, pa.binary()))

    return run


class Region:
    """Documents held by one task, with exact distances between them and the links found so far."""

    def __init__(self, table: pa.Table, percent: int):
        self.ids, self.percent, self.links = table["doc_id"].to_numpy(), percent, []
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        self.sizes = np.array([len(s) for s in sets])
        self.edges = np.r_[0, np.cumsum(self.sizes)]
        self.codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.own = np.zeros(self.codes.max() + 1, bool)
        self.group = np.arange(len(sets))

    def distances(self, i: int, others: np.ndarray) -> np.ndarray:
        """Jaccard distances of document i to others; each one within the radius is linked."""
        mine = self.codes[self.edges[i]:self.edges[i + 1]]
        self.own[mine] = True
        sizes = self.sizes[others]
        begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.edges[others] - begins, sizes)
        common = np.add.reduceat(self.own[self.codes[at]], begins, dtype=np.int64)
        self.own[mine] = False
        union = sizes + self.sizes[i] - common
        near = others[100 * common >= self.percent * union]
        groups, first = np.unique(self.group[near], return_index=True)
        self.links += [(self.ids[i], self.ids[j]) for j, g in zip(near[first], groups, strict=True) if g != self.group[i]]
        self.group[np.isin(self.group, groups)] = self.group[i]
        return 1 - common / union

    def join(self, rows: np.ndarray) -> None:
        """Link all pairs of `rows` within the radius, unless other links join them already."""
        waiting, radius = [rows], 1 - self.percent / 100 + 1e-9
        while waiting:
            rows = waiting.pop()
            if len(np.unique(self.group[rows])) < 2:
                continue
            pivots = rows[::max(1, len(rows) // PIVOTS)][:PIVOTS]
            apart = np.array([self.distances(p, rows) for p in pivots])
            regions = [rows[near] for near in apart <= apart.min(0) + 2 * radius]
            if len(rows) > FEW and sum(map(len, regions)) < 2 * len(rows) and max(map(len, regions)) < len(rows):
                waiting += regions
                continue
            # Few documents, or regions that overlap too much to be worth a split.
            for k, i in enumerate(rows[:-1]):
                possible = (np.abs(apart[:, k + 1:] - apart[:, k, None]) <= radius).all(0) & (self.group[rows[k + 1:]] != self.group[i])
                if possible.any():
                    self.distances(i, rows[k + 1:][possible])


def _from_pivot(percent: int):
    """The distance of each document to its pivot, whose row comes first."""
    def run(table: pa.Table) -> pa.Table:
        table = table.take(np.argsort(table["doc_id"].to_numpy() != table["pivot"].to_numpy(), kind="stable"))
        apart = Region(table, percent).distances(0, np.arange(len(table)))
        return table.select(["pivot", "doc_id", "chunk", "place"]).append_column("distance", pa.array(apart)).slice(1)

    return run


def _join_block(percent: int):
    def run(table: pa.Table) -> pa.Table:
        region = Region(table, percent)
        region.join(np.arange(len(region.ids)))
        return pa.table({"a": pa.array([int(a) for a, _ in region.links], pa.int64()), "b": pa.array([int(b) for _, b in region.links], pa.int64())})

    return run


def _with_shingles(rows: DataFrame, folder: str) -> DataFrame:
    """Adds the shingles of each row's document, read from its file."""
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    files = rows.repartition(corpus.parallelism(rows.sparkSession), "chunk")
    return files.groupBy("chunk").applyInArrow(_fetch(folder), f"{schema}, shingles binary")


def _measured(regions: DataFrame, folder: str, percent: int) -> DataFrame:
    """pivot, doc_id, chunk, place, distance; the documents of a large region are dealt to several tasks, each with the pivot."""
    parts = regions.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    rows = regions.join(parts, "pivot").withColumn("part", F.explode(F.when(F.col("doc_id") == F.col("pivot"), every).otherwise(F.array(own))))
    return _with_shingles(rows.drop("parts"), folder).groupBy("pivot", "part").applyInArrow(
        _from_pivot(percent), "pivot long, doc_id long, chunk long, place long, distance double")


def _blocks(measured: DataFrame, radius: float) -> DataFrame:
    """Blocks that bring every document beyond the radius together with all that can be near it."""
    far = F.col("distance") > radius
    edge = measured.groupBy("pivot").agg(F.min(F.when(far, F.col("distance"))).alias("first_far")).where("first_far is not null")
    rows = measured.join(edge, "pivot").where(F.col("distance") >= F.col("first_far") - radius)
    sizes = rows.groupBy("pivot").agg(F.ceil(F.count_if(far) / BLOCK).cast("int").alias("fars"), F.ceil(F.count_if(~far) / BLOCK).cast("int").alias("nears"))
    spread = F.xxhash64("doc_id")
    own = F.when(far, F.pmod(spread, "fars")).otherwise(F.col("fars") + F.pmod(spread, F.greatest("nears", F.lit(1)))).cast("int")
    last = F.when(far, F.col("fars") + F.col("nears")).otherwise(F.col("fars")) - 1
    rows = rows.join(sizes, "pivot").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    # Blocks of two parts also compare the documents within each part.
    rows = rows.where((F.col("own") != F.col("other")) | (F.col("fars") + F.col("nears") == 1))
    return rows.select("pivot", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "doc_id", "chunk", "place")


def join_by_similarity(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Words are compared without regard to ASCII case. Documents link if the shingles they share are at
    least `percent` hundredths of all that either has. A text of fewer words than a shingle is one
    shingle; null texts and those without words have none and link with nothing. Rows without a doc_id
    have no component and link with nothing. Rows that share a doc_id are expected to be copies.
    """
    spark = docs.sparkSession
    tasks, radius = corpus.parallelism(spark), 1 - percent / 100 + 1e-9
    folder = make_folder(f"{store.shared_root(spark)}/shingle_sets/{uuid.uuid4().hex}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = corpus.stored(texts.mapInArrow(_keep_sets(folder, shingle), "doc_id long, chunk long, place long, n_shingles long, digest binary"))
    firsts = sets.where("doc_id is not null and digest is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "chunk", "place")).alias("first"))
    firsts = corpus.stored(firsts.select("digest", "first.*"))

    ranges = 2 * tasks
    counted = sets.select("chunk").distinct().repartition(tasks).mapInArrow(
        _count(folder, ranges), "range int, chunk long, hashes binary, places binary, counts binary")
    recurring = counted.groupBy("range").applyInArrow(_recurring, "range int, chunk long, hashes binary, totals binary")
    rarest = recurring.repartition(tasks, "chunk").groupBy("chunk").applyInArrow(_rarest(folder, ranges, percent), "chunk long, place long, shingle long")
    # Both sides grow with the corpus. Ids compress so well that the stored size would suggest a broadcast.
    rarest = corpus.stored(rarest.join(firsts.hint("merge"), ["chunk", "place"]).select("shingle", "doc_id", "chunk", "place"))

    pivots = rarest.groupBy("shingle").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    regions = corpus.stored(rarest.join(pivots, "shingle").select("pivot", "doc_id", "chunk", "place").distinct())
    measured = corpus.stored(_measured(regions, folder, percent))
    blocks = corpus.stored(_with_shingles(_blocks(measured, radius), folder).groupBy("pivot", "x", "y").applyInArrow(_join_block(percent), "a long, b long"))
    links = measured.where(F.col("distance") <= radius).select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).unionAll(blocks)
    components = connected_components(links)
    own = firsts.join(components, F.col("doc_id") == F.col("node"), "left").select("digest", F.coalesce("component", "doc_id").alias("component"))
    return sets.join(own, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document of the corpus."""
    return join_by_similarity(corpus.read_table(spark, tables_dir, "documents"))

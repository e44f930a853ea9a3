"""Classes of near-duplicate documents by weighted sampling of word shingles.

A text is a weighted set of shingles, runs of five words, each weighted by how often
the text has it and how rare it is in the corpus (TF-IDF). Rarity adds at most a fifth
to a weight: in a large group of near copies the common text is frequent and each edit
is rare, and full weight on rarity would tear such a group apart. Two texts are near duplicates
if their weighted Jaccard similarity, the sum of the smaller weights over the sum of the
larger ones, is 0.8 or more.

1. Improved consistent weighted sampling draws samples that two texts share with a
   chance equal to their similarity. Samples are banded; texts that share a band are
   candidates.
2. Every text is compared with one other, the smallest that it shares a band with. This
   takes no more comparisons than there are texts, also where thousands are near copies.
3. Texts that share a band but are not yet in one class are all compared, in blocks that
   hold the weighted shingles of some thousand texts. A pair is compared in the first band
   it shares, unless its samples agree far too rarely for similar texts. Once a link joins
   two classes, the block compares no more of their texts, so a group of copies needs few
   comparisons; only texts that stay apart are compared with everything in their bands.

Links join texts to classes. Exact copies are collapsed before, so that a group of any
size costs one text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import corpus
from donorlens.llm.runs import cut, packed, unpacked
from donorlens.llm.shared_arrays import make_folder, map_array, write_array
from donorlens.llm.words import Words, hashed_words, mix
from donorlens.operators.components import connected_components
from donorlens.sources import store

SHINGLE = 5
SIMILARITY = 0.8
RARITY = 0.2
BANDS, ROWS = 12, 3
# A block holds texts of about this many words; samples take as much memory as some words.
BLOCK_WORDS, SAMPLE_WORDS = 2_000_000, 20
PART = 1000
BROADCAST_IDS = 2_000_000
FLUSH = 4_000_000
_rng = np.random.default_rng(7)
_POOL = 1 << 16
# Random values that a shingle's hash picks: steps and (logarithms of) sizes are Gamma(2, 1), offsets uniform.
_STEP = _rng.gamma(2, 1, _POOL).astype(np.float32) + np.float32(1e-6)
_SIZE = np.log(_rng.gamma(2, 1, _POOL)).astype(np.float32)
_OFFSET = _rng.random(_POOL).astype(np.float32)
_FACTORS = _rng.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each text's different shingles, in that order. Texts below `size` words are one shingle."""
    at, hashes = words.windows(size)
    owner = words.owner()[at]
    lengths = np.diff(words.first)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        own = [words.hashes[words.first[i]:words.first[i + 1]] for i in short]
        whole = mix(np.array([(w * _FACTORS[:len(w)]).sum() for w in own], np.uint64))
        owner, hashes = np.r_[owner, short], np.r_[hashes, whole]
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]) if len(owner) else order
    return owner[new], hashes[new], np.diff(np.r_[new, len(owner)])


def _count_shingles(size: int, ranges: int):
    """Send each hash range the shingles of this task's documents, with the number of documents that have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            found = cut(hashes, ranges)
            return pa.record_batch(
                [pa.array([k for k, _, _ in found], pa.int32()),
                 pa.array([packed(hashes[a:b]) for _, a, b in found], pa.binary()),
                 pa.array([counts[a:b].astype(np.uint32).tobytes() for _, a, b in found], pa.binary())],
                names=["bucket", "hashes", "counts"])

        for batch in batches:
            for words in hashed_words(batch.column("text"), lower=True):
                held.append(_shingles(words, size)[1])
                if sum(map(len, held)) > FLUSH:
                    yield counted()
                    held = []
        if held:
            yield counted()

    return run


RECURRING = np.dtype([("hash", "<u8"), ("docs", "<u4")])


def _store_recurring(folder: str):
    """Store a range's shingles that more than one document has; all others have one."""
    def run(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([unpacked(x.as_buffer()) for x in table.column("hashes")])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("counts")])
        order = np.argsort(hashes, kind="stable")
        hashes, counts = hashes[order], counts[order]
        begins = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        docs = np.add.reduceat(counts, begins)
        out = np.empty(int((docs > 1).sum()), RECURRING)
        out["hash"], out["docs"] = hashes[begins][docs > 1], docs[docs > 1]
        path = f"{folder}/{uuid.uuid4().hex}"
        write_array(path, out)
        return pa.table({"bucket": table.column("bucket")[:1], "path": [path]})

    return run


class Weights:
    """TF-IDF weights of shingles; document counts are looked up in mapped files of sorted hashes."""

    def __init__(self, paths: dict[int, str], ranges: int, documents: int, size: int):
        self.paths, self.ranges, self.documents, self.size = paths, ranges, documents, size
        self.mapped: dict[int, np.ndarray] = {}

    def _documents_with(self, hashes: np.ndarray) -> np.ndarray:
        order = np.argsort(hashes)
        wanted, found = hashes[order], np.ones(len(hashes))
        for k, a, b in cut(wanted, self.ranges):
            if k in self.paths:
                if k not in self.mapped:
                    self.mapped[k] = map_array(self.paths[k], RECURRING)
                held = self.mapped[k]
                if len(held):
                    at = np.minimum(np.searchsorted(held["hash"], wanted[a:b]), len(held) - 1)
                    found[a:b] = np.where(held["hash"][at] == wanted[a:b], held["docs"][at], 1)
        out = np.empty(len(hashes))
        out[order] = found
        return out

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, hash and weight of every shingle, sorted by text and hash."""
        owner, hashes, counts = _shingles(words, self.size)
        common = np.log(self._documents_with(hashes)) / np.log(self.documents + 1)
        return owner, hashes, (counts * (1 + RARITY * (1 - common))).astype(np.float32)


def _samples(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """BANDS * ROWS samples of each text that has shingles, one row per text; others have zeros."""
    out = np.zeros((texts, BANDS * ROWS), np.uint64)
    if not len(owner):
        return out
    begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    lengths = np.diff(np.r_[begins, len(owner)])
    log_weight = np.log(weights)
    for k, factor in enumerate(_FACTORS):
        code = hashes * factor
        code ^= code >> np.uint64(29)
        step = _STEP[code >> np.uint64(48)]
        offset = _OFFSET[(code >> np.uint64(32)) & np.uint64(_POOL - 1)]
        level = np.floor(log_weight / step + offset)
        rank = _SIZE[code & np.uint64(_POOL - 1)] - step * (level - offset + 1)
        least = np.minimum.reduceat(rank, begins)
        best = np.flatnonzero(rank == np.repeat(least, lengths))
        first = best[np.searchsorted(best, begins)]
        out[owner[begins], k] = mix(hashes[first] + level[first].astype(np.int64).astype(np.uint64))
    return out


def _sample_texts(weights: Weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), lower=True):
                n = words.texts
                samples = _samples(*weights.of(words), n)
                place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
                sums = np.r_[np.uint64(0), np.cumsum(mix(words.hashes + place.astype(np.uint64)))]
                text = mix(sums[words.first[1:]] - sums[words.first[:-1]]).astype(np.int64)
                known = np.diff(words.first) > 0
                bands = mix(samples.reshape(n, BANDS, ROWS) @ _FACTORS[:ROWS] + np.arange(BANDS, dtype=np.uint64))
                lists = pa.FixedSizeListArray.from_arrays(bands.astype(np.int64).ravel(), BANDS).cast(pa.list_(pa.int64()))
                yield pa.record_batch(
                    [batch.column("doc_id")[words.row:words.row + n], pa.array(text, mask=~known), lists,
                     pa.array([row.astype(np.uint32).tobytes() for row in samples], pa.binary()), pa.array(np.diff(words.first))],
                    names=["doc_id", "text_hash", "bands", "samples", "words"])

    return run


def _compare(weights: Weights, similarity: float):
    """Compare each text with the leader that precedes it; pass on the pairs that are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, hashes, weight, total = None, None, None, 0.0
        for batch in batches:
            a, b, part = (batch.column(c).to_numpy() for c in ("a", "b", "part"))
            found = []
            for words in hashed_words(batch.column("text"), lower=True):
                owner, every, every_weight = weights.of(words)
                edges = np.searchsorted(owner, np.arange(words.texts + 1))
                for i in range(words.texts):
                    own, own_weight = every[edges[i]:edges[i + 1]], every_weight[edges[i]:edges[i + 1]]
                    row = words.row + i
                    if a[row] == b[row]:
                        leader, hashes, weight, total = (a[row], part[row]), own, own_weight, float(own_weight.sum())
                        continue
                    assert leader == (a[row], part[row])
                    at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                    common = float(np.minimum(own_weight, weight[at])[hashes[at] == own].sum())
                    # Weights are single precision; the margin keeps pairs right at the limit.
                    if common >= (similarity - 1e-6) * (total + float(own_weight.sum()) - common):
                        found.append(row)
            yield pa.record_batch([pa.array(a[found]), pa.array(b[found])], names=["a", "b"])

    return run


def _taking_part(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts whose doc_id is in `rows`, so that no others are shuffled. The ids are broadcast while they are few."""
    wanted = rows.select("doc_id").distinct()
    return texts.join(F.broadcast(wanted) if rows.count() <= BROADCAST_IDS else wanted, "doc_id", "left_semi")


def _similar(pairs: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar. A text with many partners is compared in several parts."""
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    members = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"))
    leaders = parts.select("a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    members = corpus.stored(members.unionAll(leaders))
    rows = members.join(_taking_part(texts, members.select(F.col("b").alias("doc_id"))).withColumnRenamed("doc_id", "b"), "b")
    rows = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
    return corpus.stored(rows.select("a", "part", "b", "text").mapInArrow(_compare(weights, similarity), "a long, b long"))


class Block:
    """Texts of one band, to be compared on the left with those on the right.

    Left rows come first. A block with one side compares each left row with all rows after it.
    """

    def __init__(self, table: pa.Table, enough: int):
        x, y, self.band = (table.column(c)[0].as_py() for c in ("x", "y", "number"))
        own, apart = table.column("own").to_numpy(), table.column("apart").to_numpy()
        left = apart & (own == x)
        self.table = table.take(np.argsort(~left, kind="stable"))
        self.left, self.one_sided, self.enough = int(left.sum()), x == y, enough
        self.ids, self.classes = (self.table.column(c).to_numpy().copy() for c in ("doc_id", "class_id"))
        samples = [np.frombuffer(s.as_buffer(), np.uint32) for s in self.table.column("samples")]
        self.samples = np.ascontiguousarray(np.array(samples).T)

    def partners(self, i: int) -> np.ndarray:
        """Rows of other classes that agree with row i in enough samples and share no earlier band with it."""
        start = i + 1 if self.one_sided else self.left
        same = self.samples[:, start:] == self.samples[:, i, None]
        agree = same.view(np.uint8).sum(0, dtype=np.uint8)
        found = np.flatnonzero((agree >= self.enough) & (self.classes[start:] != self.classes[i]))
        earlier = same[:self.band * ROWS, found].reshape(self.band, ROWS, len(found)).all(1).any(0)
        return start + found[~earlier]


def _with_partners(enough: int):
    """The rows of a block that have a partner to be compared with."""
    def run(table: pa.Table) -> pa.Table:
        block = Block(table, enough)
        wanted = np.zeros(len(block.ids), bool)
        for i in range(block.left):
            partners = block.partners(i)
            wanted[partners] = True
            wanted[i] |= len(partners) > 0
        return block.table.filter(pa.array(wanted))

    return run


def _link_block(enough: int, similarity: float):
    """Compare all partners of a block whose classes differ; each link found joins two classes."""
    def run(table: pa.Table) -> pa.Table:
        block, links = Block(table, enough), []
        hashes, weights = ([np.frombuffer(v.as_buffer(), kind) for v in block.table.column(c)]
                           for c, kind in (("hashes", np.uint64), ("weights", np.float32)))
        lengths = np.array([len(h) for h in hashes])
        begins = np.r_[0, np.cumsum(lengths)]
        totals = np.array([w.sum(dtype=np.float64) for w in weights])
        codes = np.unique(np.concatenate(hashes), return_inverse=True)[1]
        weights = np.concatenate(weights)
        own = np.zeros(codes.max() + 1, np.float32)
        # Weights are single precision; the margin keeps pairs right at the limit.
        least = similarity - 1e-6
        for i in range(block.left):
            partners = block.partners(i)
            partners = partners[np.minimum(totals[partners], totals[i]) >= least * np.maximum(totals[partners], totals[i])]
            if not len(partners):
                continue
            mine = slice(begins[i], begins[i + 1])
            own[codes[mine]] = weights[mine]
            edges = np.cumsum(lengths[partners]) - lengths[partners]
            at = np.arange(lengths[partners].sum()) + np.repeat(begins[partners] - edges, lengths[partners])
            common = np.add.reduceat(np.minimum(weights[at], own[codes[at]]), edges, dtype=np.float64)
            own[codes[mine]] = 0
            similar = partners[common >= least * (totals[partners] + totals[i] - common)]
            joined, one_each = np.unique(block.classes[similar], return_index=True)
            links += [sorted((block.ids[i], block.ids[j])) for j in similar[one_each]]
            if len(joined):
                block.classes[np.isin(block.classes, joined)] = block.classes[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _blocks(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts of bands that hold several classes, dealt to blocks that bring all texts of different classes together.

    Two texts of different classes are not both in the class of the band's smallest text,
    so those in that class need not meet each other.
    """
    members = members.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("component", "doc_id")).drop("component")
    first = members.where(F.col("doc_id") == F.col("leader")).select("band", F.col("class_id").alias("leading"))
    members = members.join(first, "band").withColumn("apart", F.col("class_id") != F.col("leading"))
    size = F.col("words") + SAMPLE_WORDS
    sizes = members.groupBy("band").agg(F.sum(F.when(F.col("apart"), size)).alias("left"), F.sum(size).alias("all")).where("left > 0")
    several = F.col("all") > BLOCK_WORDS
    sizes = sizes.select(
        "band", F.ceil(F.col("left") / BLOCK_WORDS).cast("int").alias("lefts"),
        F.when(several, F.ceil((F.col("all") - F.col("left")) / BLOCK_WORDS)).otherwise(0).cast("int").alias("rights"))
    spread = F.xxhash64("doc_id")
    rows = members.join(sizes, "band").withColumn("own", F.when(
        F.col("apart") | (F.col("rights") == 0), F.pmod(spread, "lefts")).otherwise(F.col("lefts") + F.pmod(spread, F.greatest("rights", F.lit(1)))).cast("int"))
    others = F.when(F.col("own") < F.col("lefts"), F.col("lefts") + F.col("rights")).otherwise(F.col("lefts"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
    return rows.select("band", "number", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                       "own", "apart", "doc_id", "class_id", "samples")


def _weigh(weights: Weights):
    """Hashes and weights of each text's shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), lower=True):
                owner, hashes, weight = weights.of(words)
                edges = np.searchsorted(owner, np.arange(words.texts + 1))
                spans = list(zip(edges[:-1], edges[1:], strict=True))
                yield pa.record_batch(
                    [batch.column("doc_id")[words.row:words.row + words.texts],
                     pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                     pa.array([weight[a:b].tobytes() for a, b in spans], pa.binary())],
                    names=["doc_id", "hashes", "weights"])

    return run


def _links_between_classes(members: DataFrame, classes: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """Links that join the classes found so far, from comparing every two texts of different classes that share a band."""
    # Samples agree with a chance of `similarity`; a similar pair is four standard deviations above the limit.
    n = BANDS * ROWS
    enough = int(n * similarity - 4 * (n * similarity * (1 - similarity)) ** 0.5)
    blocks = _blocks(members, classes)
    rows = corpus.stored(blocks.groupBy("band", "x", "y").applyInArrow(_with_partners(enough), blocks.schema))
    weighed = _taking_part(texts, rows).mapInArrow(_weigh(weights), "doc_id long, hashes binary, weights binary")
    return rows.join(weighed, "doc_id").groupBy("band", "x", "y").applyInArrow(_link_block(enough, similarity), "a long, b long")


def _followed(links: DataFrame) -> DataFrame:
    """doc_id and component: the text that a chain of up to four links to smaller ones leads to."""
    for _ in range(2):
        onward = links.select(F.col("b").alias("a"), F.col("a").alias("next"))
        links = links.join(onward, "a", "left").select(F.coalesce("next", "a").alias("a"), "b")
    return links.select(F.col("b").alias("doc_id"), F.col("a").alias("component"))


def _linked(members: DataFrame, texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """Links between similar texts that share a band."""
    pairs = members.groupBy(F.col("doc_id").alias("b")).agg(F.min("leader").alias("a")).where("a != b").select("a", "b")
    links = _similar(pairs, texts, weights, similarity)
    others = _links_between_classes(members, _followed(links), texts, weights, similarity)
    return corpus.stored(links.unionAll(others).distinct())


def find_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE) -> DataFrame:
    """Per document: doc_id, class_id (the smallest doc_id of its class) and n_links.

    n_links counts the links found between the document's text and different ones. Words
    are compared without regard to ASCII case and white space. Texts without words are
    each their own class, as are rows without a doc_id, whose class is null. Rows that share
    a doc_id are expected to be copies.
    """
    spark = docs.sparkSession
    ranges = corpus.parallelism(spark) * 2
    folder = make_folder(f"{store.shared_root(spark)}/shingles/{uuid.uuid4().hex}")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    files = (texts.select("text").mapInArrow(_count_shingles(shingle, ranges), "bucket int, hashes binary, counts binary")
             .groupBy("bucket").applyInArrow(_store_recurring(folder), "bucket int, path string").collect())
    weights = Weights({f.bucket: f.path for f in files}, ranges, texts.count(), shingle)
    sampled = corpus.stored(texts.mapInArrow(
        _sample_texts(weights), "doc_id long, text_hash long, bands array<long>, samples binary, words long"))
    usable = sampled.where(F.col("doc_id").isNotNull() & F.col("text_hash").isNotNull())
    first = corpus.stored(usable.groupBy("text_hash").agg(F.min("doc_id").alias("first_id")))
    chosen = usable.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    banded = chosen.select("doc_id", "samples", "words", F.posexplode("bands").alias("number", "band"))
    leaders = banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    links = _linked(corpus.stored(banded.join(leaders, "band")), texts, weights, similarity)
    classes = connected_components(links).withColumnRenamed("node", "first_id")
    n_links = links.select(F.explode(F.array("a", "b")).alias("linked_id")).groupBy("linked_id").agg(F.count("*").alias("n_links"))
    own = first.join(classes, "first_id", "left").join(n_links, F.col("first_id") == F.col("linked_id"), "left").select(
        "text_hash", F.coalesce("component", "first_id").alias("class_id"), "n_links")
    return sampled.select("doc_id", "text_hash").join(own, "text_hash", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every document of the corpus."""
    return find_near_duplicates(corpus.read_table(spark, tables_dir, "documents"))

"""Scoring texts with a model of three-word runs, smoothed after Kneser and Ney.

The model interpolates three levels. The chance of a word after two others comes from
the discounted count of the three; the rest of the weight goes to how many different
words the last two follow, and from there to how many the word itself follows. Three
discounts per level, for counts of one, two and more, are set from the counts themselves.
A text's first word has only the start before it; pairs at the start count as often as
they occur.

Spark counts the triples: tasks send the gaps between sorted hashes, one row per hash
range, and each range becomes one file of sorted hashes with counts. A second pass over the corpus
looks up every triple that occurs and sums, per pair, what depends on the number of
different triples: adding 1/count at each occurrence gives one per triple. A third pass
does the same per word with the pairs. Workers map these files into memory and look runs
up by binary search; memory in use does not grow with the model.

Gaps and files leave out the bits of a hash that its range implies, and the lowest ones.
What remains is 46 bits or more within a range. As ranges are added when the corpus grows,
the chance of taking one run for another stays below one in a million.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import corpus
from donorlens.llm.runs import cut, packed, range_start, unpacked
from donorlens.llm.shared_arrays import make_folder, map_array, write_array
from donorlens.llm.words import hashed_words, mix, slices
from donorlens.sources import store

BEGIN, END = np.uint64(0x5BD1E995A7C3F10D), np.uint64(0xC2B2AE3D27D4EB4F)
RANGES_PER_PARTITION = 2
MOST_RANGES = 65536
FLUSH = 4_000_000
WORDS_FLUSH = 1_500_000
LOT_BYTES = 8_000_000
# A range's hashes are kept as 32 bits each, below an index of so many bits.
INDEX_BITS = 14
TRIPLE = np.dtype([("hash", "<u8"), ("count", "<u8")])
# Per pair: occurrences, different words before it, and discounts of triples it begins.
PAIR = np.dtype([("hash", "<u8"), ("count", "<u8"), ("follows", "<f8"), ("discounts", "<f8")])
# Per word: occurrences as a token, what the pairs it begins count, different words before it, and discounts of those pairs.
WORD = np.dtype([("hash", "<u8"), ("tokens", "<f8"), ("begins", "<f8"), ("follows", "<f8"), ("discounts", "<f8")])
SENT = "bucket int, n long, different long, records binary"


@dataclass
class Lot:
    """Tokens of consecutive texts: text i has tokens first[i] to first[i + 1], the last an end."""

    row: int
    first: np.ndarray
    tokens: np.ndarray

    def before(self) -> np.ndarray:
        out = np.r_[BEGIN, self.tokens[:-1]]
        out[self.first[:-1]] = BEGIN
        return out

    def pairs(self) -> np.ndarray:
        return mix(self.before() * np.uint64(0x9E3779B97F4A7C15) + self.tokens)

    def later(self) -> np.ndarray:
        """Places of the tokens with two words before them, the start of the text counted as one."""
        return np.delete(np.arange(len(self.tokens)), self.first[:-1])

    def triples(self) -> np.ndarray:
        """One for each of the later tokens."""
        at = self.later()
        return mix(self.pairs()[at - 1] * np.uint64(0xC2B2AE3D27D4EB4F) + self.tokens[at])


def _lots(texts: pa.Array) -> Iterator[Lot]:
    for row, part in slices(texts, LOT_BYTES):
        hashes, counts = [np.empty(0, np.uint64)], []
        for words in hashed_words(part, lower=True):
            hashes.append(words.hashes)
            counts.append(np.diff(words.first))
        ends = np.cumsum(np.concatenate(counts))
        yield Lot(row, np.r_[0, ends + np.arange(1, len(ends) + 1)], np.insert(np.concatenate(hashes), ends, END))


def _summed(parts: list[np.ndarray]) -> np.ndarray:
    """Records sorted by hash, those with equal hashes added up."""
    every = np.concatenate(parts)
    every = every[np.argsort(every["hash"], kind="stable")]
    begins = np.flatnonzero(np.r_[True, every["hash"][1:] != every["hash"][:-1]]) if len(every) else np.empty(0, np.int64)
    out = every[begins]
    for name in every.dtype.names[1:]:
        if len(begins):
            out[name] = np.add.reduceat(every[name], begins, dtype=float if every[name].dtype.kind == "f" else None)
    return out


def _dropped_bits(ranges: int) -> np.uint64:
    """How many low bits of a hash are left out, so that its place in a range fits the index and 32 bits."""
    return np.uint64(65 - ranges.bit_length() - INDEX_BITS - 32)


def _places(hashes: np.ndarray, bucket: int, ranges: int) -> np.ndarray:
    """Where in their hash range hashes lie, from 0."""
    return (hashes - range_start(bucket, ranges)) >> _dropped_bits(ranges)


def _different(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The records that differ in more than their hashes, and for every record which of them it is like."""
    alike = np.zeros(len(records), np.uint64)
    for name in records.dtype.names[1:]:
        alike = mix(alike * np.uint64(0x9E3779B97F4A7C15) + np.ascontiguousarray(records[name]).view(np.uint64))
    _, first, which = np.unique(alike, return_index=True, return_inverse=True)
    return records[first], which


def _sent(records: np.ndarray, ranges: int) -> pa.RecordBatch:
    """One row per hash range: the gaps between its hashes, the different values, and which of them each hash has."""
    for name in records.dtype.names[1:]:
        if records.dtype[name].kind == "f":
            records[name] = np.round(records[name], 10)  # equal sums differ in their last bits
    rows = []
    for k, a, b in cut(records["hash"], ranges):
        gaps = np.diff(_places(records["hash"][a:b], k, ranges), prepend=np.uint64(0))
        values, which = _different(records[a:b])
        data = packed(gaps) + packed(which.astype(np.uint64)) + values.tobytes()
        rows.append((k, b - a, len(values), pa.compress(data, "zstd", asbytes=True)))
    columns = zip(*rows) if rows else [()] * 4
    return pa.record_batch([pa.array(x, of) for x, of in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                           names=["bucket", "n", "different", "records"])


def _received(row: dict, kind: np.dtype) -> np.ndarray:
    """Records as sent, with their places in the range for hashes."""
    n = row["n"]
    data = pa.decompress(row["records"], 16 * n + row["different"] * kind.itemsize, "zstd", asbytes=True)
    out = np.frombuffer(data, kind, offset=16 * n)[unpacked(data[8 * n:16 * n])]
    out["hash"] = np.cumsum(unpacked(data[:8 * n]))
    return out


@dataclass
class Held:
    """Records of a hash range: sorted places, and for each the number of its values among all different ones."""

    index: np.ndarray
    places: np.ndarray
    values: np.ndarray
    which: np.ndarray

    @staticmethod
    def write(path: str, records: np.ndarray) -> None:
        """Store records sorted by place: sizes, different values, index, places, numbers of values."""
        values, which = _different(records)
        edges = np.arange((1 << INDEX_BITS) + 1, dtype=np.uint64) << np.uint64(32)
        parts = [np.array([len(records), len(values)], np.int64), values,
                 np.searchsorted(records["hash"], edges).astype(np.uint32), records["hash"].astype(np.uint32),
                 which.astype(np.min_scalar_type(len(values)))]
        write_array(path, np.frombuffer(b"".join(x.tobytes() for x in parts), np.uint8))

    @staticmethod
    def read(path: str, kind: np.dtype) -> "Held":
        data, at = map_array(path, np.dtype(np.uint8)), 0

        def part(n: int, of: np.dtype) -> np.ndarray:
            nonlocal at
            at += n * of.itemsize
            return data[at - n * of.itemsize:at].view(of)

        n, different = map(int, part(2, np.dtype(np.int64)))
        values = part(different, kind)
        index = part((1 << INDEX_BITS) + 1, np.dtype(np.uint32))
        return Held(index, part(n, np.dtype(np.uint32)), values, part(n, np.min_scalar_type(different)))

    def find(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the places are held, and the records of those."""
        block, low = (places >> np.uint64(32)).astype(np.int64), places.astype(np.uint32)
        at, end = self.index[block].astype(np.int64), self.index[block + 1].astype(np.int64)
        last, top = end, len(self.places) - 1
        for _ in range(int((end - at).max()).bit_length()):
            middle = (at + end) >> 1
            below = (at < end) & (self.places[np.minimum(middle, top)] < low)
            at, end = np.where(below, middle + 1, at), np.where(below, end, middle)
        same = (at < last) & (self.places[np.minimum(at, top)] == low)
        return same, self.values[self.which[at[same]]]


def _stored_range(folder: str, kind: np.dtype):
    """Merge a hash range and store it; report the file with the totals that smoothing needs."""
    level = "follows" if "follows" in kind.names else "count"

    def run(table: pa.Table) -> pa.Table:
        records = _summed([_received(row, kind) for row in table.to_pylist()])
        if level == "follows":
            records["follows"] = np.rint(records["follows"])
            records["discounts"] = np.round(records["discounts"], 10)  # equal sums differ in their last bits
        path = f"{folder}/{uuid.uuid4().hex}"
        Held.write(path, records)
        return pa.table({"bucket": table.column("bucket")[:1], "path": [path],
                         "of": [[int((records[level] == n).sum()) for n in (1, 2, 3, 4)]],
                         "total": [float(records[level].sum())],
                         "tokens": [float(records["tokens"].sum()) if kind is WORD else 0.0],
                         "words": [int((records["tokens"] > 0).sum()) if kind is WORD else 0]})

    return run


_STORED = "bucket int, path string, of array<long>, total double, tokens double, words long"


def _discounts(of: list[int]) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = of
    if not n1 or not n2 or not n3:
        return np.array([0, 0.5, 0.5, 0.5])  # too few counts to tell
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.01, 0.01, 0.01], [0, 1, 2, 3])


@dataclass
class Table:
    """Sorted records in one file per hash range."""

    kind: np.dtype
    ranges: int
    paths: dict[int, str]
    mapped: dict[int, Held] = field(default_factory=dict)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The record of every hash; zeros where there is none."""
        wanted, back = np.unique(hashes, return_inverse=True)
        found = np.zeros(len(wanted), self.kind)
        for k, a, b in cut(wanted, self.ranges):
            if k not in self.paths:
                continue
            if k not in self.mapped:
                self.mapped[k] = Held.read(self.paths[k], self.kind)
            same, records = self.mapped[k].find(_places(wanted[a:b], k, self.ranges))
            found[a:b][same] = records
        return found[back]


@dataclass
class Model:
    triples: Table
    pairs: Table
    words: Table
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    different_pairs: float
    rest: float
    tokens: int
    vocabulary: int

    def score(self, lot: Lot) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and the log10 probability by single words and by the model."""
        word, context = self.words.find(lot.tokens), self.words.find(lot.before())
        found, later = self.pairs.find(lot.pairs()), lot.later()
        pair = found["follows"].astype(float)
        single = np.log10((word["tokens"] + 0.1) / (self.tokens + 0.1 * (self.vocabulary + 1)))
        follows = word["follows"]
        lower = (follows - self.word_discounts[np.minimum(follows, 3).astype(int)]) / max(self.different_pairs, 1)
        lower += self.rest / (self.vocabulary + 1)
        begins = np.maximum(context["begins"], 1)
        weight = np.where(context["begins"] > 0, context["discounts"] / begins, 1.0)
        chance = (pair - self.pair_discounts[np.minimum(pair, 3).astype(int)]) / begins + weight * lower
        triple, wider = self.triples.find(lot.triples())["count"].astype(float), found[later - 1]
        begins = np.maximum(wider["count"], 1)
        weight = np.where(wider["count"] > 0, wider["discounts"] / begins, 1.0)
        chance[later] = (triple - self.triple_discounts[np.minimum(triple, 3).astype(int)]) / begins + weight * chance[later]
        at = lot.first[:-1]
        return {"n_tokens": np.diff(lot.first), "n_known": np.add.reduceat((word["tokens"] > 0).astype(np.int64), at),
                "base_score": np.add.reduceat(single, at), "score": np.add.reduceat(np.log10(chance), at)}


def _count_triples(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            out = np.empty(len(hashes), TRIPLE)
            out["hash"], out["count"] = hashes, counts
            return _sent(out, ranges)

        for batch in batches:
            for lot in _lots(batch.column("text")):
                held.append(lot.triples())
                if sum(map(len, held)) > FLUSH:
                    yield counted()
                    held = []
        if held:
            yield counted()

    return run


def _sums(count, most: int, ranges: int):
    """Send what `count` finds in each lot, added up for about `most` records at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for lot in _lots(batch.column("text")):
                held.append(count(lot))
                if sum(map(len, held)) > most:
                    held = [_summed(held)]
                    if len(held[0]) > most // 2:
                        yield _sent(held[0], ranges)
                        held = []
        if held:
            yield _sent(_summed(held), ranges)

    return run


def _count_pairs(triples: Table, discounts: np.ndarray):
    def count(lot: Lot) -> np.ndarray:
        later, triple = lot.later(), triples.find(lot.triples())["count"].astype(float)
        hashes, at = np.unique(lot.pairs(), return_inverse=True)
        follows = np.ones(len(at))
        follows[later] = 1 / triple
        found = np.zeros(len(hashes), PAIR)
        found["hash"] = hashes
        found["count"] = np.bincount(at, minlength=len(hashes))
        found["follows"] = np.bincount(at, follows, len(hashes))
        found["discounts"] = np.bincount(at[later - 1], discounts[np.minimum(triple, 3).astype(int)] / triple, len(hashes))
        return found

    return count


def _count_words(pairs: Table, discounts: np.ndarray):
    def count(lot: Lot) -> np.ndarray:
        pair, n = pairs.find(lot.pairs()), len(lot.tokens)
        times, follows = pair["count"].astype(float), pair["follows"].astype(float)
        hashes, at = np.unique(np.concatenate([lot.tokens, lot.before()]), return_inverse=True)
        found = np.zeros(len(hashes), WORD)
        found["hash"] = hashes
        found["tokens"] = np.bincount(at[:n], minlength=len(hashes))
        found["follows"] = np.bincount(at[:n], 1 / times, len(hashes))
        found["begins"] = np.bincount(at[n:], follows / times, len(hashes))
        found["discounts"] = np.bincount(at[n:], discounts[np.minimum(follows, 3).astype(int)] / times, len(hashes))
        return found

    return count


def _build(rows: DataFrame, folder: str, kind: np.dtype, ranges: int) -> tuple[Table, list[int], dict[str, float]]:
    files = rows.groupBy("bucket").applyInArrow(_stored_range(folder, kind), _STORED).collect()
    of = [sum(f.of[n] for f in files) for n in range(4)]
    totals = {name: sum(f[name] for f in files) for name in ("total", "tokens", "words")}
    return Table(kind, ranges, {f.bucket: f.path for f in files}), of, totals


def train(texts: DataFrame) -> Model:
    """A model of the column text; null texts count as empty ones. Its files stay in the shared folder."""
    spark = texts.sparkSession
    ranges = min(corpus.parallelism(spark) * RANGES_PER_PARTITION, MOST_RANGES)
    folder = make_folder(f"{store.shared_root(spark)}/language_models/{uuid.uuid4().hex}")
    texts = texts.select(F.col("text").cast("string"))
    triples, of, _ = _build(texts.mapInArrow(_count_triples(ranges), SENT), folder, TRIPLE, ranges)
    triple_discounts = _discounts(of)
    counted = _sums(_count_pairs(triples, triple_discounts), FLUSH, ranges)
    pairs, of, _ = _build(texts.mapInArrow(counted, SENT), folder, PAIR, ranges)
    pair_discounts = _discounts(of)
    counted = _sums(_count_words(pairs, pair_discounts), WORDS_FLUSH, ranges)
    words, of, totals = _build(texts.mapInArrow(counted, SENT), folder, WORD, ranges)
    word_discounts = _discounts(of)
    different = totals["total"]
    taken = word_discounts[1] * of[0] + word_discounts[2] * of[1] + word_discounts[3] * (totals["words"] - of[0] - of[1])
    return Model(triples, pairs, words, triple_discounts, pair_discounts, word_discounts, different, taken / different if different else 1.0,
                 round(totals["tokens"]), round(totals["words"]))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Scores are log10 probabilities of the whole text with its end; 10 to the power of
    -score / n_tokens is its perplexity. Null and empty texts hold just an end. Repeated
    rows are scored each. A model of no texts gives every token the same chance.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in _lots(batch.column("text")):
                scores = model.score(lot)
                ids = batch.column("doc_id")[lot.row:lot.row + len(lot.first) - 1]
                yield pa.record_batch([ids, *map(pa.array, scores.values())], names=["doc_id", *scores])

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                        "base_score", "score")


def is_held_out() -> Column:
    """A tenth of all documents, by a checksum of their ids; those without an id are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a model of the documents that are not held out."""
    docs = corpus.read_table(spark, tables_dir, "documents")
    scores = score_documents(docs, train(docs.where(~is_held_out())))
    return scores.select("doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

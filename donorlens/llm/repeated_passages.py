"""Removal of passages that already occur earlier in the corpus.

A passage is a window of consecutive words. Every word covered by a window that
also starts earlier (in a document with a smaller id, or before in the same one)
is removed. Three steps find these windows without shuffling all of them:

1. Recurring phrases. From every window one short phrase is picked by its hash
   (the same phrase wherever the window occurs). Phrases met once cannot belong to
   a repeated window; only their hashes are shuffled.
2. Recurring passages. Windows around recurring phrases are confirmed: their
   hashes are compared between shards of documents in id order.
3. Location. Each shard compiles an Aho-Corasick automaton of the phrases of its
   recurring passages and streams its documents through it. The windows around
   every match are looked up among the recurring ones.

A shard is a range of document ids; shards number a few times the session's
shuffle partitions, so their size is bounded by that setting. A passage found in
any number of documents costs each shard one hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import corpus
from donorlens.llm.runs import cut, members
from donorlens.llm.words import Words, hashed_words

WINDOW = 20
PHRASE = 5
SHARDS_PER_PARTITION = 2
FLUSH = 4_000_000
_RUN = "bucket int, shard int, hashes binary"


def _phrases(words: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the phrases picked from the windows: in each, the smallest hash."""
    at, hashes = words.windows(phrase)
    spread = np.full(len(words.hashes) + window, np.iinfo(np.uint64).max, np.uint64)
    spread[at] = hashes
    starts, _ = words.windows(window)
    if not len(starts):
        return starts, hashes[:0]
    width = window - phrase + 1
    least, size = spread, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[starts], least[starts + width - size])
    inside = np.zeros(len(spread) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + width, -1)
    picked = at[np.cumsum(inside)[at] > 0]
    picked = picked[members(np.unique(least), spread[picked])]
    return picked, spread[picked]


def _rows(found: dict[int, list[np.ndarray]], ranges: int) -> Iterator[pa.RecordBatch]:
    """One row per shard and hash range. The lowest bit tells whether a hash was met more than once."""
    out: list[tuple[int, int, bytes]] = []
    for shard, parts in found.items():
        hashes, counts = np.unique(np.concatenate(parts), return_counts=True)
        hashes = hashes | (counts > 1).astype(np.uint64)
        out += [(k, shard, hashes[a:b].tobytes()) for k, a, b in cut(hashes, ranges)]
    if out:
        buckets, shards, blobs = zip(*out)
        yield pa.record_batch([pa.array(buckets, pa.int32()), pa.array(shards, pa.int32()),
                               pa.array(blobs, pa.binary())], names=["bucket", "shard", "hashes"])


_EVEN = np.uint64(2**64 - 2)


def _phrase_runs(window: int, phrase: int, ranges: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        held = 0
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            for words in hashed_words(batch.column("text")):
                at, hashes = _phrases(words, window, phrase)
                shard = shards[words.row + words.owner()[at]]
                for k in np.unique(shard):
                    found.setdefault(int(k), []).append(hashes[shard == k] & _EVEN)
                held += len(at)
            if held > FLUSH:
                yield from _rows(found, ranges)
                found, held = {}, 0
        yield from _rows(found, ranges)

    return scan


def _recurring(table: pa.Table) -> pa.Table:
    """For each shard, its hashes that recur anywhere; the lowest bit marks those an earlier shard holds."""
    table = table.sort_by("shard")
    shards = table.column("shard").to_numpy()
    runs = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")]
    lengths = np.array([len(r) for r in runs])
    every = np.concatenate(runs)
    owner = np.repeat(shards, lengths)
    hashes, twice = every & _EVEN, (every & np.uint64(1)) > 0
    order = np.argsort(hashes, kind="stable")
    hashes, twice, owner = hashes[order], twice[order], owner[order]
    begins = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    size = np.diff(np.r_[begins, len(hashes)])
    recurs = np.repeat((size > 1) | np.logical_or.reduceat(twice, begins), size)
    earlier = owner > np.repeat(owner[begins], size)
    marked = (hashes | earlier.astype(np.uint64))[recurs]
    owner = owner[recurs]
    order = np.argsort(owner, kind="stable")
    marked, owner = marked[order], owner[order]
    ids, at = np.unique(owner, return_index=True)
    parts = np.split(marked, at[1:]) if len(ids) else []
    return pa.table({"shard": pa.array(ids, pa.int32()), "hashes": pa.array([p.tobytes() for p in parts], pa.binary())})


def _known(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All recurring hashes sent to a shard, sorted, and whether an earlier shard holds them."""
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in runs.column("hashes")]
    marked = np.unique(np.concatenate(parts)) if parts else np.empty(0, np.uint64)
    hashes = marked & _EVEN
    last = np.r_[hashes[1:] != hashes[:-1], True] if len(hashes) else np.empty(0, bool)
    return hashes[last], (marked[last] & np.uint64(1)) > 0


def _around(starts: np.ndarray, at: np.ndarray, n: int, window: int, phrase: int) -> np.ndarray:
    """Which windows hold one of the phrases at the given positions."""
    marks = np.zeros(n + window + 1, np.int64)
    marks[at + 1] = 1
    upto = np.cumsum(marks)
    return upto[starts + window - phrase + 1] > upto[starts]


def _passage_runs(window: int, phrase: int, ranges: int):
    def confirm(key: tuple, docs: pa.Table, runs: pa.Table) -> pa.Table:
        recurring, _ = _known(runs)
        found: list[np.ndarray] = []
        for chunk in docs.column("text").chunks:
            for words in hashed_words(chunk):
                at, hashes = _phrases(words, window, phrase)
                at = at[members(recurring, hashes & _EVEN)]
                starts, hashes = words.windows(window)
                if len(starts):
                    found.append(hashes[_around(starts, at, len(words.hashes), window, phrase)] & _EVEN)
        shard = (docs if docs.num_rows else runs).column("shard")[0].as_py()
        batches = list(_rows({shard: found}, ranges)) if found else []
        return pa.Table.from_batches(batches, pa.schema(
            [("bucket", pa.int32()), ("shard", pa.int32()), ("hashes", pa.binary())]))

    return confirm


def _normal(words: Words, i: int) -> tuple[str, np.ndarray]:
    """Text i with single spaces around its words, and the character index where each word starts."""
    a, b = words.first[i], words.first[i + 1]
    parts = [x.decode() for x in words.data[words.start[a]:words.end[b - 1]].tobytes().split()] if b > a else []
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    return " " + " ".join(parts) + " ", np.cumsum(lengths) - lengths


def _locate(window: int, phrase: int):
    def remove(key: tuple, docs: pa.Table, runs: pa.Table) -> pa.Table:
        known, earlier = _known(runs)
        docs = docs.combine_chunks().sort_by("doc_id")
        column = docs.column("text")
        column = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for words in hashed_words(column):
            starts, hashes = words.windows(window)
            at, _ = _phrases(words, window, phrase)
            if not len(at):
                continue
            held = np.zeros(len(words.hashes) + window + 1, np.int64)
            recurs = starts[members(known, hashes & _EVEN)]
            np.add.at(held, recurs, 1)
            np.add.at(held, recurs + window - phrase + 1, -1)
            owner = words.owner()
            at = at[np.cumsum(held)[at] > 0]
            texts: dict[int, tuple[str, np.ndarray]] = {}
            for p in at.tolist():
                i = int(owner[p])
                if i not in texts:
                    texts = {i: _normal(words, i)}
                text, begin = texts[i]
                q = p - int(words.first[i])
                stop = int(begin[q + phrase]) if q + phrase < len(begin) else len(text) - 1
                automaton.add_word(text[int(begin[q]):stop + 1], 1)
        if len(automaton):
            automaton.make_automaton()
        met = np.zeros(len(known), bool) | earlier
        n_words, n_removed, digests = [], [], []
        for words in hashed_words(column):
            starts, hashes = words.windows(window)
            hashes = hashes & _EVEN
            for i in range(words.texts):
                a, b = int(words.first[i]), int(words.first[i + 1])
                text, begin = _normal(words, i)
                gone = np.zeros(b - a + 1, np.int64)
                hits = [end for end, _ in automaton.iter(text)] if len(automaton) and b - a >= window else []
                if hits:
                    at = np.searchsorted(begin, np.array(hits), side="left") - phrase
                    lo, hi = np.searchsorted(starts, (a, b))
                    own, codes = starts[lo:hi] - a, hashes[lo:hi]
                    near = _around(own, at, b - a, window, phrase)
                    own, codes = own[near], codes[near]
                    is_known = members(known, codes)
                    own, codes = own[is_known], codes[is_known]
                    place = np.searchsorted(known, codes)
                    first = np.zeros(len(place), bool)
                    first[np.unique(place, return_index=True)[1]] = True
                    repeated = own[met[place] | ~first]
                    met[place] = True
                    np.add.at(gone, repeated, 1)
                    np.add.at(gone, np.minimum(repeated + window, b - a), -1)
                drop = np.cumsum(gone)[:b - a] > 0
                kept = text[1:-1]
                if drop.any():
                    parts = kept.split(" ")
                    kept = " ".join([parts[j] for j in np.flatnonzero(~drop)])
                n_words.append(b - a)
                n_removed.append(int(drop.sum()))
                digests.append(kept)
        return pa.table({"doc_id": docs.column("doc_id").cast(pa.int64()), "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(digests, pa.string())})

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the text left, its words joined by one space.

    `docs` needs doc_id and text; other columns are ignored. Null and empty texts
    have no words and give an empty text. Documents shorter than a window keep
    everything. Rows with a null doc_id come before all others, in stored order.
    Hashes of 64 bits stand for passages; two different ones meet by chance about
    once in 10**19 comparisons.
    """
    spark = docs.sparkSession
    parts = corpus.parallelism(spark) * SHARDS_PER_PARTITION
    cuts = docs.select("doc_id").approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts)
    cuts = sorted({int(c) for c in cuts})
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")
    # The number of cuts below the id, found by an index into the sorted array.
    shard = F.size(F.filter(bounds, lambda c: c < F.coalesce(F.col("doc_id"), F.lit(-(2**63)))))
    cut_docs = docs.select("doc_id", "text", shard.alias("shard"))
    phrases = (cut_docs.select("shard", "text").mapInArrow(_phrase_runs(window, phrase, parts), _RUN)
               .groupBy("bucket").applyInArrow(_recurring, "shard int, hashes binary"))
    by_shard = cut_docs.groupBy("shard")
    passages = (by_shard.cogroup(phrases.groupBy("shard")).applyInArrow(_passage_runs(window, phrase, parts), _RUN)
                .groupBy("bucket").applyInArrow(_recurring, "shard int, hashes binary"))
    return by_shard.cogroup(passages.groupBy("shard")).applyInArrow(
        _locate(window, phrase), "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of the corpus after removing repeated passages of 20 words."""
    left = remove_repeated_passages(corpus.read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

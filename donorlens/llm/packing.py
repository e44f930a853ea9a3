"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised and packed where they are read: no text or token is
shuffled. A task packs its documents in lots of a few million tokens. Best fit
gives every piece the fullest sequence that still has room; a local search then
empties the emptiest sequences. It moves pieces out of them, or exchanges one or
two of their pieces for a smaller one of another sequence, as long as the sum of
squared fills rises. Each lot leaves at most about one sequence partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from donorlens.llm import corpus
from donorlens.llm.words import slices

SEQUENCE_TOKENS = 2048
END_ID = 0
LOT_TOKENS = 8_000_000
CACHED_WORDS = 500_000
# Encoding takes about 15 bytes of memory for each byte of text at hand, so few are taken at a time.
SLICE_BYTES = 2_000_000
# How vocabularies mark the last token of a word.
WORD_END = "</w>"
_PIECES = ("doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


class Sequences:
    """Pieces of given lengths placed in sequences; all state is in terms of piece numbers."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.lengths, self.size = lengths, size
        self.place = np.full(len(lengths), -1, np.int64)
        self.held: list[set[int]] = []
        self.free = np.empty(0, np.int64)
        self._best_fit()

    def _best_fit(self) -> None:
        open_by_room: list[list[int]] = [[] for _ in range(self.size + 1)]
        rooms = 0  # bit r is set while some sequence has room for exactly r tokens
        free: list[int] = []
        for i in np.argsort(-self.lengths, kind="stable").tolist():
            need = int(self.lengths[i])
            fitting = rooms >> need
            if fitting:
                room = need + (fitting & -fitting).bit_length() - 1
                k = open_by_room[room].pop()
                if not open_by_room[room]:
                    rooms ^= 1 << room
            else:
                k, room = len(self.held), self.size
                self.held.append(set())
                free.append(0)
            self.held[k].add(i)
            self.place[i] = k
            free[k] = room - need
            if free[k]:
                open_by_room[free[k]].append(k)
                rooms |= 1 << free[k]
        self.free = np.array(free, np.int64)

    def _move(self, i: int, k: int) -> None:
        was = self.place[i]
        self.held[was].discard(i)
        self.held[k].add(i)
        self.place[i] = k
        self.free[was] += self.lengths[i]
        self.free[k] -= self.lengths[i]

    def _give(self, k: int) -> bool:
        """Bring tokens from sequence k to a fuller one: move a piece, or exchange one or two for a smaller."""
        own = sorted(self.held[k], key=lambda i: -self.lengths[i])
        fill = self.size - self.free[k]
        fuller = (self.free < self.size) & (self.free > 0) & (self.size - self.free >= fill)
        fuller[k] = False
        if not fuller.any():
            return False
        for i in own:
            room = np.where(fuller & (self.free >= self.lengths[i]), self.free, self.size + 1)
            to = int(room.argmin())
            if room[to] <= self.size:
                self._move(i, to)
                return True
        others = np.flatnonzero(fuller[self.place])
        lengths = self.lengths[others]
        reach = lengths + self.free[self.place[others]]
        furthest = np.zeros(self.size + 1, np.int64)
        np.maximum.at(furthest, lengths, reach)
        smallest = np.zeros(self.size + 1, np.int64)  # per sum of given pieces: the smallest piece that it can replace
        for length in np.flatnonzero(furthest)[::-1].tolist():
            smallest[length + 1:furthest[length] + 1] = length
        # Pieces of one length are alike, so two of each length make every possible pair.
        two = [i for n, i in enumerate(own) if n < 2 or self.lengths[own[n - 2]] != self.lengths[i]]
        first, second = np.triu_indices(len(two), 1)
        sums = np.r_[self.lengths[two], self.lengths[two][first] + self.lengths[two][second]]
        able = np.flatnonzero(smallest[sums])
        if not len(able):
            return False
        n = int(able[0])
        given = [two[n]] if n < len(two) else [two[first[n - len(two)]], two[second[n - len(two)]]]
        back = int(others[np.argmax((lengths == smallest[sums[n]]) & (reach >= sums[n]))])
        to = int(self.place[back])
        self._move(back, k)
        for i in given:
            self._move(i, to)
        return True

    def improve(self) -> None:
        """Let sequences give, the emptiest first, until none can or no smaller number could hold all."""
        least = -(-int(self.lengths.sum()) // self.size)
        gave = True
        while gave and int((self.free < self.size).sum()) > least:
            gave = False
            for k in np.argsort(-self.free, kind="stable").tolist():
                while self.held[k] and self._give(k):
                    gave = True


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; sequences are numbered from 0."""
    if not len(lengths):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found = Sequences(lengths, size)
    found.improve()
    order = np.argsort(found.place, kind="stable")
    place = found.place[order]
    ends = np.cumsum(lengths[order])
    new = np.r_[True, place[1:] != place[:-1]]
    begins = (ends - lengths[order])[new]
    rank = np.cumsum(new) - 1
    sequence, offset = np.empty_like(found.place), np.empty_like(found.place)
    sequence[order], offset[order] = rank, ends - lengths[order] - begins[rank]
    return sequence, offset


class CachedTokenizer:
    """Token ids of whole texts, encoding every distinct word once.

    Vocabularies with word ends never join text across white space, so a text's ids
    are those of its words. Commas and full stops after a letter always start a new
    word piece too, which keeps the distinct words few. A letter whose lower case ends in
    a mark, such as a dotted capital I, doesn't count: the mark joins what follows. Worker processes live for many
    tasks and keep what they have seen: after `CACHED_WORDS` words they begin anew, and take over from the words
    before those that come again. So frequent words are never encoded twice.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known = {"": b""}
        self.older: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        found: dict[str, bytes] = {}
        for a in range(0, len(words), 1000):
            part = words[a:a + 1000]
            coded = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, np.uint32).tobytes()
            edges = (np.searchsorted(np.array(coded.word_ids), np.arange(len(part) + 1)) * 4).tolist()
            found.update(zip(part, map(ids.__getitem__, map(slice, edges[:-1], edges[1:]))))
        return found

    def _encode_letters(self, words: list[str]) -> dict[str, bytes]:
        """Like `_encode`, for words of letters only. Each has one word end, so the faster call, which tells no words, will do."""
        found: dict[str, bytes] = {}
        for a in range(0, len(words), 1000):
            part = words[a:a + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, np.uint32)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            if len(ends) == len(part):
                edges = [0, *ends.tolist()]
                found.update(zip(part, map(ids.tobytes().__getitem__, map(slice, edges[:-1], edges[1:]))))
            else:  # a vocabulary without such ends
                found.update(self._encode(part))
        return found

    def _unknown(self, words: list[str]) -> list[str]:
        """Words never seen or long forgotten; older ones become known again."""
        self.known.update({w: self.older[w] for w in words if w in self.older})
        return [w for w in words if w not in self.known]

    def _learn(self, words: list[str]) -> None:
        words = self._unknown(words)
        marked = {w: w[:-1] for w in words if w[-1] in ".," and w[-2:-1].lower()[-1:].isalpha()}
        new = self._unknown(list(dict.fromkeys([*(marked.get(w, w) for w in words), ".", ","])))
        letters = [w for w in new if w.lower().isalpha()]
        self.known.update(self._encode_letters(letters))
        self.known.update(self._encode([w for w in new if w not in self.known]))
        self.known.update({w: self.known[stem] + self.known[w[-1]] for w, stem in marked.items()})

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of consecutive texts, each followed by the end id, and where each text starts."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self.older, self.known = self.known, {"": b""}
        own = list(map(self.known.get, words))
        if new := [w for w, ids in zip(words, own) if ids is None]:
            self._learn(new)
            own = list(map(self.known.get, words))
        own.append(np.uint32(end_id).tobytes())
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        table, at = np.frombuffer(b"".join(own), np.uint32), np.cumsum(sizes) - sizes
        bounds = split.offsets.to_numpy().astype(np.int64)
        bounds = bounds - bounds[0]
        word = np.insert(coded.indices.to_numpy().astype(np.int64), bounds[1:], len(words))
        length = sizes[word]
        ends = np.cumsum(length)
        flat = table[np.arange(ends[-1] if len(ends) else 0) + np.repeat(at[word] - (ends - length), length)]
        return flat, np.r_[0, ends[bounds[1:] + np.arange(len(texts))]]


@cache
def _tokenizer(file: str) -> CachedTokenizer:
    return CachedTokenizer(file)


def _packed(tokenizer_file: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        first_sequence = TaskContext.get().partitionId() << 40
        lot: list[tuple] = []
        held = 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal first_sequence
            doc, piece, start, length, ids = zip(*lot)
            sequence, offset = pack(np.array(length, np.int64), size)
            for a in range(0, len(lot), 2000):
                b = a + 2000
                yield pa.record_batch(
                    [pa.array(doc[a:b], pa.int64()), pa.array(piece[a:b], pa.int32()), pa.array(start[a:b], pa.int64()),
                     pa.array(length[a:b], pa.int64()), pa.array(ids[a:b], pa.binary()),
                     pa.array(sequence[a:b] + first_sequence), pa.array(offset[a:b])],
                    names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
            first_sequence += int(sequence.max()) + 1

        for batch in batches:
            docs = batch.column("doc_id").to_pylist()
            for row, texts in slices(batch.column("text"), SLICE_BYTES):
                flat, bounds = tokenizer.ids(texts, end_id)
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    lot += [(docs[row + i], n, p - a, min(size, b - p), flat[p:min(p + size, b)].tobytes())
                            for n, p in enumerate(range(a, b, size))]
                held += len(flat)
                if held > LOT_TOKENS:
                    yield from placed()
                    lot, held = [], 0
        if lot:
            yield from placed()
        # The worker lives on; what its texts took is free for other tasks of the machine.
        pa.default_memory_pool().release_unused()

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Place every document's tokens in sequences of at most `size`.

    One row per piece: doc_id, piece, start (its document's tokens before it), length,
    ids (little-endian unsigned 32-bit), sequence_id and offset. Only documents longer
    than a sequence are cut. Every document ends with `end_id`, so null and empty texts
    give one piece of one token. Repeated rows are packed each. A null doc_id stays null.
    """
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(_packed(tokenizer_file, size, end_id), _PIECES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(corpus.read_table(spark, tables_dir, "documents"), corpus.tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

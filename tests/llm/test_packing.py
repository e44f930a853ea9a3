import os
import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from donorlens.llm import packing
from donorlens.llm.packing import CachedTokenizer, Sequences, pack, pack_documents
from tests.llm.builders import ODD_TEXTS, documents, sentence

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "It's... don't,stop. 3.14, x.,y '' ,.", *(sentence(rng, rng.randrange(400)) for _ in range(60))]
    pieces = pack_documents(documents(spark, texts), FILE, size=256).collect()
    tokenizer = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == [256 * k for k in range(len(own))]
        assert all(p.length == 256 for p in own[:-1])
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256
    assert len(sequences) <= 1.02 * sum(p.length for p in pieces) / 256 + 2


def test_cached_words_give_the_ids_of_whole_texts():
    rng, letters = random.Random(9), "abcXYZéÉßİıΣςǅﬁ北あ한́̇٣½_-'’.,,..;!? \t\n\u200d🙂"
    texts = ["TÜRKİYE CUMHURİYETİ, ANKARA", "İ. İ,"] + ["".join(rng.choices(letters, k=rng.randrange(1, 14))) for _ in range(20_000)]
    ids, edges = CachedTokenizer(FILE).ids(pa.array(texts), 0)
    whole = Tokenizer.from_file(FILE)
    for text, a, b in zip(texts, edges, edges[1:]):
        assert ids[a:b].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 0]


def test_exchanges_empty_a_sequence_that_best_fit_leaves():
    rng = np.random.default_rng(1)
    saved = 0
    for _ in range(30):
        # Triples that fill a sequence to 98 percent: hard for best fit.
        pairs = rng.integers(26, 48, (20, 2)) * 10
        lengths = rng.permutation(np.c_[pairs, 980 - pairs.sum(1)].ravel())
        lengths = lengths[lengths > 0]
        found = Sequences(lengths, 1000)
        before = int((found.free < 1000).sum())
        squares = int(((1000 - found.free) ** 2).sum())
        found.improve()
        assert (found.free >= 0).all() and int(((1000 - found.free) ** 2).sum()) >= squares
        assert np.array_equal(np.bincount(found.place, lengths, len(found.free)), 1000 - found.free)
        saved += before - int((found.free < 1000).sum())
    assert saved > 0


def test_short_pieces_are_exchanged_too():
    # Only the two shortest of 34 pieces fit in the place of another sequence's 13.
    found = Sequences(np.array([986, *[20] * 32, 13, 7, 7]), 1000)
    assert found.free.tolist() == [1, 346]
    assert found._give(1) and found.free.tolist() == [0, 347]


def test_pack_empty_and_full():
    assert pack(np.empty(0, np.int64), 8)[0].tolist() == []
    sequence, offset = pack(np.array([8, 8, 3, 5]), 8)
    assert sorted(zip(sequence.tolist(), offset.tolist()))[-1][0] == 2


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), FILE).count() == 0


def test_memory_does_not_grow_with_the_batch(monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    batch = pa.record_batch([pa.array(range(4000), pa.int64()), pa.array(["one or two " * 400] * 4000)], names=["doc_id", "text"])
    packing._tokenizer(FILE)
    tracemalloc.start()
    try:
        assert sum(piece.num_rows for piece in packing._packed(FILE, 2048, 0)(iter([batch]))) == 4000
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_words_that_come_again_are_not_encoded_anew(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    tokenizer = CachedTokenizer(FILE)
    first, _ = tokenizer.ids(pa.array(["one two three four"]), 0)
    monkeypatch.setattr(tokenizer, "_encode_letters", lambda words: pytest.fail(f"encoded again: {words}") if words else {})
    again, _ = tokenizer.ids(pa.array(["one two three four"]), 0)
    assert again.tolist() == first.tolist()

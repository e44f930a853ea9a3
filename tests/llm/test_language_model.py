import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from donorlens.llm import shared_arrays
from donorlens.llm.language_model import BEGIN, TRIPLE, Held, Lot, _lots, _places, _received, _sent, score_documents, train
from tests.llm.builders import ODD_TEXTS, documents


def test_chances_add_up_to_one(spark):
    # After any words, known or not, the chances of all words, the end and an unknown word make one.
    texts = ["a b a c", "a b b d", "b a b", "c d a b e", "A", "e e a d c b", "f g a h", "a i j k"] * 2
    model = train(documents(spark, texts))
    for before in ([], ["a"], ["a", "b"], ["c", "a", "b"], ["b", "?"], ["k", "a"]):
        start = _score(model, before) if before else 0
        total = sum(10 ** (_score(model, [*before, w]) - start) for w in "abcdefghijk?")
        assert total + 10 ** (_score(model, before, end=True) - start) == pytest.approx(1, abs=1e-9)


def _score(model, words, end=False):
    """log10 chance that a text starts with these words, or is just them."""
    (lot,) = _lots(pa.array([" ".join(words)]))
    n = len(words) + end
    return float(model.score(Lot(0, np.array([0, n]), lot.tokens[:n]))["score"][0])


def test_two_words_of_context_count(spark):
    model = train(documents(spark, ["red fox runs home", "old fox sleeps here"] * 5))
    assert _score(model, ["red", "fox", "runs"]) > _score(model, ["red", "fox", "sleeps"]) + 0.3


def test_held_out_texts_score_better_than_by_single_words(spark):
    rng = random.Random(8)
    follows = {w: rng.sample(range(300), 4) for w in range(300)}

    def text():
        words = [rng.randrange(300)]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(f"w{w}" for w in words)

    model = train(documents(spark, [text() for _ in range(400)]))
    got = score_documents(documents(spark, [text() for _ in range(40)]), model).agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > 0.5 * got[1]


def test_counts_and_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    model = train(docs)
    got = {r.doc_id: r for r in score_documents(docs.unionAll(docs), model).collect()}
    tokens = [len((t or "").split()) + 1 for t in ODD_TEXTS]
    assert [got[i].n_tokens for i in range(len(tokens))] == tokens == [got[i].n_known for i in range(len(tokens))]
    assert got[0].train_tokens == sum(tokens)
    every = [w.lower() if w.isascii() else w for t in ODD_TEXTS for w in [*(t or "").split(), "<end>"]]
    count, known = every.count("one"), len(set(every))
    expected = sum(np.log10((every.count(w) + 0.1) / (len(every) + 0.1 * (known + 1))) for w in ("one", "<end>"))
    assert count == 1 and got[3].base_score == pytest.approx(expected)
    empty = train(docs.limit(0))
    assert np.isfinite([r.score for r in score_documents(docs, empty).collect()]).all()
    assert score_documents(docs.limit(0), model).count() == 0


def test_arrays_from_a_store_that_is_not_mounted(tmp_path, monkeypatch):
    uri = f"file://{tmp_path}/x"
    shared_arrays.write_array(uri, np.array([(int(BEGIN), 3)], TRIPLE))
    monkeypatch.setattr(shared_arrays, "LocalFileSystem", str)
    assert shared_arrays.map_array(uri, TRIPLE)["count"].tolist() == [3]


@pytest.mark.parametrize("ranges", [1, 7, 24, 65536])
def test_hashes_and_counts_survive_sending_and_storing(tmp_path, ranges):
    rng = np.random.default_rng(ranges)
    edges = np.array([0, 1 << 40, 2**64 - 1], np.uint64)
    records = np.empty(5003, TRIPLE)
    records["hash"] = np.sort(np.r_[edges, rng.integers(0, 2**64, 5000, np.uint64)])
    records["count"] = rng.choice([1, 1, 1, 2, 3_000_000_000, 2**40], len(records))
    sent, at = _sent(records, ranges).to_pylist(), 0
    for row in sent:
        got, own = _received(row, TRIPLE), records[at:at + row["n"]]
        Held.write(f"{tmp_path}/x", got)
        same, found = Held.read(f"{tmp_path}/x", TRIPLE).find(_places(own["hash"], row["bucket"], ranges))
        assert same.all() and found["count"].tolist() == own["count"].tolist()
        assert not Held.read(f"{tmp_path}/x", TRIPLE).find(got["hash"] ^ np.uint64(1 << 9))[0].any()
        at += row["n"]
    assert at == len(records)

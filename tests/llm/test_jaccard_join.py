import random

import numpy as np
import pyarrow as pa

from donorlens.llm.jaccard_join import Region, join_by_similarity
from tests.llm.builders import ODD_TEXTS, documents, sentence
from tests.llm.test_near_duplicates import edited


def shingles(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    for white in "\t\n\x0b\x0c\r":
        lower = lower.replace(white, " ")
    words = [w for w in lower.split(" ") if w]
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def by_hand(texts, percent=85):
    """Number of shingles and component of every text, from comparing all pairs."""
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(21)
    passage, texts = sentence(rng, 60), []
    for _ in range(30):
        base = sentence(rng, rng.randrange(8, 250))
        texts += [base, edited(rng, base, 1), edited(rng, base, 2), edited(rng, edited(rng, base, 3), 2), base.upper().replace(" ", "\n")]
        texts += [f"{passage} {sentence(rng, rng.randrange(5, 30))}"]
    texts += ["a b", "A  b", "a c", "a b c d", "a b c d a b c d", *ODD_TEXTS]
    rng.shuffle(texts)
    got = join_by_similarity(documents(spark, texts).repartition(5)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == by_hand(texts)


def test_a_large_group_whose_texts_are_not_all_alike(spark):
    rng = random.Random(22)
    base = sentence(rng, 120)
    texts = [edited(rng, base, rng.randrange(1, 7)) for _ in range(900)]
    got = join_by_similarity(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == by_hand(texts)


def test_regions_split_around_pivots_keep_every_link():
    rng = np.random.default_rng(23)
    centres = [rng.integers(0, 10**6, 100) for _ in range(40)]
    sets = []
    for _ in range(600):
        own = centres[rng.integers(40)].copy()
        own[rng.integers(0, 100, rng.integers(0, 12))] = rng.integers(0, 10**6)
        sets.append(np.unique(own).astype(np.uint64))
    region = Region(pa.table({"doc_id": np.arange(600), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())}), 85)
    region.join(np.arange(600))
    group, plain = list(range(600)), [set(s.tolist()) for s in sets]
    for i in range(600):
        for j in range(i):
            if group[i] != group[j] and 100 * len(plain[i] & plain[j]) >= 85 * len(plain[i] | plain[j]):
                group = [group[i] if g == group[j] else g for g in group]
    pairs = {(i, j) for i in range(600) for j in range(i)}
    assert all((group[i] == group[j]) == (region.group[i] == region.group[j]) for i, j in pairs)


def test_odd_tables(spark):
    docs = documents(spark, ["x y z " * 9, "q"])
    assert join_by_similarity(docs.limit(0)).count() == 0
    rows = join_by_similarity(docs.unionAll(docs).unionAll(docs.selectExpr("null", "text", "lang", "source", "n_chars"))).collect()
    assert len(rows) == 6 and {tuple(r) for r in rows} == {(0, 3, 0), (1, 1, 1), (None, 3, None), (None, 1, None)}

import math
import random
from collections import Counter, defaultdict

from donorlens.llm.near_duplicates import find_near_duplicates
from tests.llm.builders import ODD_TEXTS, documents, sentence


def shingles(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def by_hand(texts):
    """Class and number of links of every text, from comparing all pairs of different texts."""
    every = [shingles(t) for t in texts]
    have = Counter(s for own in every for s in own)
    weighted = [{s: n * (1.2 - 0.2 * math.log(have[s]) / math.log(len(texts) + 1)) for s, n in own.items()} for own in every]
    plain = [" ".join((t or "").split()) for t in texts]
    first = {}
    parent = [first.setdefault(p, i) if p else i for i, p in enumerate(plain)]
    links = defaultdict(set)
    for i, a in enumerate(weighted):
        for j, b in enumerate(weighted[:i]):
            if parent[i] == i and parent[j] == j and a and b:
                common = sum(min(a[s], b[s]) for s in a.keys() & b.keys())
                if common >= 0.8 * (sum(a.values()) + sum(b.values()) - common):
                    links[i].add(j)
                    links[j].add(i)
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            least = min([group[i], group[parent[i]], *(group[j] for j in links[i])])
            if least < group[i]:
                group[i], changed = least, True
    return group


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(12)
    texts = []
    passage = sentence(rng, 60)
    for _ in range(25):
        base = sentence(rng, rng.randrange(60, 300))
        texts += [base, edited(rng, base, 1), edited(rng, edited(rng, base, 1), 2), base.replace(" ", "\n")]
        texts += [f"{passage} {sentence(rng, 40)}"]
    texts += ["a b", "a  b", "a c", *ODD_TEXTS]
    rng.shuffle(texts)
    got = find_near_duplicates(documents(spark, texts).repartition(4)).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == by_hand(texts)


def test_one_large_group_of_near_copies(spark):
    rng = random.Random(13)
    base = sentence(rng, 200)
    texts = [edited(rng, base, 2) for _ in range(1500)] + [sentence(rng, 100) for _ in range(50)]
    got = find_near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert {r.class_id for r in got[:1500]} == {0}
    assert [r.class_id for r in got[1500:]] == list(range(1500, 1550))
    assert sum(r.n_links for r in got) < 20 * 1500


def test_similar_texts_in_a_large_group_of_less_similar_ones(spark):
    rng = random.Random(14)
    base = sentence(rng, 150)
    texts = [edited(rng, base, 8) for _ in range(300)]
    texts += [edited(rng, texts[rng.randrange(1, 300)], 1) for _ in range(60)]
    got = find_near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == by_hand(texts)
    assert len({r.class_id for r in got}) > 100


def test_odd_tables(spark):
    docs = documents(spark, ["x y z " * 9, "q"])
    assert find_near_duplicates(docs.limit(0)).count() == 0
    rows = find_near_duplicates(docs.unionAll(docs).unionAll(docs.selectExpr("null", "text", "lang", "source", "n_chars"))).collect()
    assert sorted(rows, key=repr)[:4] and {(r.doc_id, r.class_id) for r in rows} == {(0, 0), (1, 1), (None, None)}

import random
import re

from donorlens.llm.decontamination import find_benchmark_passages
from tests.llm.builders import ODD_TEXTS, documents, sentence


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def by_hand(texts, items, window):
    out = []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            size = min(window, len(item))
            for k in range(len(item) - size + 1 if item else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == item[k:k + size]:
                        hit |= set(range(at, at + size))
                        found |= {str(item_id)} - {"None"}
        out.append((len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return out


def test_equals_a_search_by_hand(spark):
    rng = random.Random(4)
    items = [sentence(rng, n, 40) for n in (30, 13, 14, 5, 3, 1, 2)] + ["", None, "É é stay APART", sentence(rng, 20)]
    items.append(items[0])
    texts = [sentence(rng, rng.randrange(1, 90), 40) for _ in range(30)]
    texts += [f"{sentence(rng, 20)}, {items[k].upper()}; {sentence(rng, 20 * k)}" for k in (0, 1, 2, 3, 10)]
    texts += [items[0][9:], items[0] + " " + items[0], "é é stay apart", *ODD_TEXTS, f"{ODD_TEXTS[-2]} {items[0]} {ODD_TEXTS[-2]}", "unnamed item here"]
    named = [*enumerate(items), (None, "unnamed item")]
    benchmark = spark.createDataFrame(named, "item_id long, text string")
    got = find_benchmark_passages(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == by_hand(texts, named, 13)


def test_empty_tables_and_repeated_rows(spark):
    docs = documents(spark, ["a b c d", None])
    benchmark = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    none = find_benchmark_passages(docs, benchmark.limit(0)).collect()
    assert sorted(tuple(r) for r in none) == [(0, 4, 0, [], False), (1, 0, 0, [], False)]
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    twice = find_benchmark_passages(docs.unionAll(docs), benchmark.unionAll(benchmark)).collect()
    assert sorted(tuple(r) for r in twice)[:2] == [(0, 4, 2, ["1"], True)] * 2

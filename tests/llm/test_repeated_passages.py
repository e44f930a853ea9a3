import random
import re

from donorlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.builders import ODD_TEXTS, documents, sentence


def by_hand(texts, window=20):
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            passage = tuple(words[k:k + window])
            if passage in seen:
                gone[k:k + window] = [True] * window
            seen.add(passage)
        out.append((len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return out


def test_equals_a_search_by_hand(spark):
    rng = random.Random(3)
    shared = [sentence(rng, n) for n in (19, 20, 21, 60)]
    texts = []
    for _ in range(60):
        parts = [sentence(rng, rng.randrange(50)), *rng.sample(shared, rng.randrange(4)), sentence(rng, rng.randrange(50))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += [shared[3] + " " + shared[3], "x " * 70, "x " * 25, *ODD_TEXTS, texts[0], texts[5] + "."]
    got = remove_repeated_passages(documents(spark, texts).repartition(5)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == by_hand(texts)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0

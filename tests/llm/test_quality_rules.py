import random
import re
from collections import Counter

from donorlens.llm.quality_rules import judge_quality, text_statistics
from tests.llm.builders import ODD_TEXTS, documents, sentence

LABELS = "doc_id long, quality int, toxic int"


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_a_count_by_hand(spark):
    rng = random.Random(6)
    texts = [*ODD_TEXTS, "a a a", "a a a a", "a b c a b c", "x y\nx y\n\n \nx y", "#$ <a> & | * %"]
    texts += [sentence(rng, rng.randrange(80), 4) for _ in range(60)]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = text_statistics(documents(spark, texts)).orderBy("doc_id").select(columns).collect()
    assert [tuple(r) for r in got] == [by_hand(t) for t in texts]


def test_rules_find_planted_faults_and_spare_good_documents(spark):
    rng = random.Random(9)

    def text(kind):
        words = sentence(rng, 80).split()
        if kind == "symbols":
            words = [w + rng.choice(["***", "&&", ""]) for w in words]
        if kind == "capitals":
            words = [w.upper() + "!" for w in words]
        return " ".join(words) + " $5"

    kinds = [rng.choice(["good", "good", "good", "symbols", "capitals"]) for _ in range(1500)]
    labels = spark.createDataFrame([(i, int(k == "good"), 0) for i, k in enumerate(kinds) if i < 1000], LABELS)
    got = judge_quality(documents(spark, [text(k) for k in kinds]), labels).orderBy("doc_id").collect()
    unseen = list(zip(got, kinds))[1000:]
    assert all(r.kept for r, kind in unseen if kind == "good")
    assert sum(r.kept for r, kind in unseen if kind != "good") <= 0.01 * len(unseen)


def test_learned_rules_meet_documents_without_words(spark):
    rng = random.Random(3)
    low = [i % 4 == 0 for i in range(600)]
    texts = [" ".join(w + "***" * bad for w in sentence(rng, 80).split()) for bad in low]
    labels = spark.createDataFrame([(i, int(not bad), 0) for i, bad in enumerate(low)], LABELS)
    got = judge_quality(documents(spark, [*texts, *ODD_TEXTS, "", " \n", None]), labels).orderBy("doc_id").collect()
    assert [r.kept for r in got[:600]] == [not bad for bad in low]
    assert {r.rule for r in got[:600]} > {None}
    assert [(r.n_words, r.base_failed, r.rule, r.kept) for r in got[-3:]] == [(0, True, None, False)] * 3


def test_without_labels_and_with_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(49)), "a b c " * 40])
    none = spark.createDataFrame([], LABELS)
    got = {r.doc_id: r.kept for r in judge_quality(docs.unionAll(docs), none).collect()}
    n = len(ODD_TEXTS)
    assert [got[n], got[n + 1], got[n + 2], got[0]] == [True, False, False, False]
    odd = spark.createDataFrame([(1, None, 0), (None, 1, 0), (n, 1, 1), (n, 1, 1)], LABELS)
    assert judge_quality(docs, odd).where("kept").count() == 1
    assert judge_quality(docs.limit(0), odd).count() == 0

"""Quality rules for documents, learned from labelled ones.

The rules form a decision list. Sequential covering learns them: a rule starts empty
and grows by the threshold that best separates low quality from good documents, until
no good ones are left; on rows kept aside it is pruned back to the part that holds in
general. What it covers leaves the training rows, and the next rule begins. Spark
counts the labelled rows per threshold; only these counts reach the Python process.
The result is an ordered Spark CASE expression that names the first rule that holds.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass, replace
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import corpus

MIN_WORDS = 50
MAX_REPEATED = 0.5
LABELLED_ROWS = 200_000
CUTS = 32
MIN_PRECISION = 0.97
MIN_COVERED = 20
MAX_CONDITIONS = 4
_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"

# Everything is a share, so that a rule means the same for short and long texts. Texts without words have none.
FEATURES = {
    "word_length": lambda c: F.try_divide(c("word_chars"), c("n_words")),
    "symbols_per_word": lambda c: F.try_divide(c("n_symbols"), c("n_words")),
    "shouts_per_word": lambda c: F.try_divide(c("n_shouts"), c("n_words")),
    "capital_share": lambda c: F.try_divide(c("n_capitals"), c("word_chars")),
    "repeated_share": lambda c: F.try_divide(c("n_repeat_words"), c("n_words")),
    "distinct_share": lambda c: F.try_divide(c("n_distinct_words"), c("n_words")),
    "repeated_line_share": lambda c: c("n_dup_lines") / F.greatest(c("n_lines"), F.lit(1)),
}


def _repeated_words(runs: str) -> Column:
    """How many words lie in a run of three that the text has at least twice; `runs` holds a hash per run."""
    placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
    # Equal runs are neighbours now. Each word counts once: a run adds what reaches beyond the one before it.
    met = F.transform(F.array(placed), lambda s: F.filter(s, lambda e, i: (
        F.coalesce(F.get(s, i + 1).run == e.run, F.lit(False))
        | F.coalesce(F.get(s, F.greatest(i - 1, F.lit(0))).run == e.run, F.lit(False)) & (i > 0))))[0]
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words"))
    count = F.aggregate(F.array_sort(met.at), start, lambda a, at: F.struct(
        at.alias("last"), (a.words + F.least(at - a.last, F.lit(3))).alias("words")), lambda a: a.words)
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), count).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and counts over the whole text of each document; a null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, _SPACE), "").alias("words"))
    starts = F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    runs = words.select("*", F.transform(starts, lambda w, i: F.xxhash64(
        w, F.get("words", i + 1), F.get("words", i + 2))).alias("runs"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    return runs.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[!?]")).cast("long").alias("n_shouts"),
        F.regexp_count("text", F.lit("[A-ZÀ-ÖØ-Þ]")).cast("long").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        _repeated_words("runs").alias("n_repeat_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = FEATURES[self.feature](F.col)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _all(conditions: Rule) -> Column:
    return reduce(operator.and_, (F.coalesce(c.column(), F.lit(False)) for c in conditions), F.lit(True))


def decision_list(rules: list[Rule]) -> Column:
    """The first rule that holds, as text; null if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(_all(rule), F.lit(" and ".join(map(str, rule)))).otherwise(verdict)
    return verdict


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the condition with the best information gain until no good document is covered."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        # Low-quality and good rows per feature and interval between its cuts.
        counts = (rows.where(_all(rule)).select("low", F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f"bin_{f}").alias("bin")) for f in cuts])).alias("at"))
            .groupBy("at.feature", "at.bin").agg(F.sum("low").alias("low"), F.sum(1 - F.col("low")).alias("good")).collect())
        low, good = (sum(r[k] for r in counts if r["feature"] == next(iter(cuts))) for k in ("low", "good"))
        if not low or not good:
            return rule
        best, gained = None, 0.0
        for feature, own in cuts.items():
            per_bin = {r["bin"]: (r["low"], r["good"]) for r in counts if r["feature"] == feature}
            under_low = under_good = 0
            for k, cut in enumerate(own):
                under_low += per_bin.get(k, (0, 0))[0]
                under_good += per_bin.get(k, (0, 0))[1]
                for above, p, n in ((False, under_low, under_good), (True, low - under_low, good - under_good)):
                    gain = p * (log2(p / (p + n)) - log2(low / (low + good))) if p else 0.0
                    if gain > gained:
                        best, gained = Condition(feature, above, cut), gain
        if best is None:
            return rule
        rule += (_midway(rows.where(_all(rule)), best),)
    return rule


def _midway(rows: DataFrame, found: Condition) -> Condition:
    """The same split of the rows, with the threshold in the middle between the values on its two sides."""
    value = F.col(found.feature)
    under, over = rows.agg(F.max(F.when(value <= found.threshold, value)), F.min(F.when(value > found.threshold, value))).first()
    return found if under is None or over is None else replace(found, threshold=(under + over) / 2)


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, float, int]:
    """The beginning of the rule that does best on rows kept aside, with its precision and how many it covers there."""
    counts = rows.agg(*[F.sum(F.when(_all(rule[:k]), value).otherwise(0)).alias(f"{name}{k}")
                        for k in range(1, len(rule) + 1) for name, value in (("low", F.col("low")), ("all", F.lit(1)))]).first()
    tried = [((counts[f"low{k}"] or 0), (counts[f"all{k}"] or 0), k) for k in range(1, len(rule) + 1)]
    low, covered, k = max(tried, key=lambda t: ((2 * t[0] - t[1]) / (t[1] + 1), -t[2]))
    return rule[:k], low / covered if covered else 0.0, covered


def learn_rules(labelled: DataFrame, min_precision: float = MIN_PRECISION, min_covered: int = MIN_COVERED) -> list[Rule]:
    """Rules for low quality from statistics with a column quality (0 low, 1 good).

    A rule is accepted if at least `min_precision` of what it covers among the rows kept
    aside, a third, is of low quality; learning ends with the first that is not, or that
    covers fewer than `min_covered` rows there. Without labels of both kinds there are
    no rules.
    """
    rows = labelled.where(F.col("quality").isin(0, 1) & (F.col("n_words") > 0)).select(
        "*", (1 - F.col("quality")).cast("int").alias("low"), *[of(F.col).alias(f) for f, of in FEATURES.items()])
    found = rows.agg(*[F.percentile_approx(f, [k / CUTS for k in range(1, CUTS)], 1000).alias(f) for f in FEATURES]).first()
    cuts = {f: sorted(set(found[f] or [])) for f in FEATURES}
    cuts = {f: own for f, own in cuts.items() if own}
    if not cuts:
        return []
    bins = [F.size(F.filter(F.array(*map(F.lit, own)), _below(f))).alias(f"bin_{f}") for f, own in cuts.items()]
    rows = corpus.stored(rows.select("*", *bins))
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules: list[Rule] = []
    while rule := _grow(rows.where(~aside), cuts):
        rule, precision, covered = _prune(rows.where(aside), rule)
        if precision < min_precision or covered < min_covered:
            break
        rules.append(rule)
        rows = rows.where(~_all(rule))
    return rules


def _below(feature: str):
    return lambda cut: cut < F.col(feature)


def judge_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, min_words: int = MIN_WORDS,
                  max_repeated: float = MAX_REPEATED) -> DataFrame:
    """Per document: doc_id, the statistics, base_failed, rule and kept.

    Documents with fewer than `min_words` words, or with more than `max_repeated` of them
    in repeated runs, fail at once; the learned rules judge the others. Rules are fitted
    on at most `labelled_rows` labelled documents, chosen by a hash of their ids. Null and
    empty texts fail. Repeated rows are judged each. Without usable labels only the two
    base limits apply.
    """
    statistics = corpus.stored(text_statistics(docs))
    quality = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = statistics.join(quality, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rules = learn_rules(labelled.where(~failed))
    return statistics.select("*", failed.alias("base_failed"), decision_list(rules).alias("rule")).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document of the corpus."""
    judged = judge_quality(corpus.read_table(spark, tables_dir, "documents"), corpus.read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "rule")

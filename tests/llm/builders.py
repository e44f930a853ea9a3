"""Small document tables for the tests, all invented."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark: SparkSession, texts, first_id: int = 0, sites: int = 3) -> DataFrame:
    rows = [(first_id + i, t, "en", f"site{i % sites}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def sentence(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


# Null, empty, blank and very long texts, odd white space, letters beyond ASCII, and a repeated text.
ODD_TEXTS = [None, "", "  \n\t ", "one", "é É ß İ ﬁ", "a\x0bb\x0cc\rd", "same words again\nsame words again",
             "same words again\nsame words again", " ".join(f"long{i % 5000}" for i in range(60_000)), "🙂 <|mark|> 🙂"]

import random

from pyspark.sql import functions as F

from donorlens.llm.site_lines import drop_widespread_lines, widespread_lines
from tests.llm.builders import ODD_TEXTS, documents, sentence


def own(i):
    return f"only document {i} says this, and says it at some length"


def test_lines_on_many_sites_go(spark):
    texts = [f"{own(i)}\n  Subscribe now \n{own(-i)}" for i in range(12)] + [f"nine\n{own(i)}" for i in range(20, 29)]
    texts += ["a copied page\nin two lines"] * 12 + ["", None]
    docs = documents(spark, texts, sites=60).withColumn("line_doc", F.lit(7)).withColumn("LINE_DROP", F.lit(8))
    got = {r.doc_id: r for r in drop_widespread_lines(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        kept = f"{own(i)}\n{own(-i)}" if i < 12 else text
        assert got[i].text == kept and got[i].n_chars == (None if kept is None else len(kept))
        assert got[i].line_doc == 7 and got[i].LINE_DROP == 8


def test_short_pages_lose_their_frame_and_copied_pages_stay(spark):
    rng = random.Random(5)
    frame = "Home News Contact Imprint\nAll rights reserved by the owner of this site"
    short = [f"{frame}\n{sentence(rng, 4)}" for _ in range(30)]
    page = [sentence(rng, 12) for _ in range(20)]
    # Invented copies of one page: every copy has a word of its own in one or two lines.
    copies = ["\n".join(f"{line} edit{i}" if k in (i % 20, i * 7 % 20) else line for k, line in enumerate(page)) for i in range(60)]
    got = {r.doc_id: r.text for r in drop_widespread_lines(documents(spark, [*short, frame, *copies], sites=30)).collect()}
    assert [got[i] for i in range(30)] == [text.split("\n")[2] for text in short]
    assert got[30] == ""
    assert [got[31 + i] for i in range(60)] == copies


def test_estimates_near_the_limit_are_counted(spark):
    rows = [(f"line {k}", f"site{s}") for k in range(60) for s in range(k) for _ in range(2)]
    docs = spark.createDataFrame(rows, "text string, source string")
    got = {r.n_sites for r in widespread_lines(docs, sites=30).where("n_sites between 27 and 33").collect()}
    assert got == {30, 31, 32, 33}
    assert widespread_lines(docs, sites=30).count() == 30


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    docs = docs.unionAll(docs.withColumn("source", F.lit(None)).withColumn("doc_id", F.lit(None)))
    assert sorted(map(repr, drop_widespread_lines(docs).collect())) == sorted(map(repr, docs.collect()))
    assert drop_widespread_lines(docs.limit(0)).count() == 0

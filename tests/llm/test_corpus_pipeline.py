import random

from pyspark.sql import functions as F

import corpus_pipeline
from donorlens.llm import corpus
from tests.llm.builders import documents, sentence


def test_rows_without_an_id_or_with_the_same_are_judged_each(spark, scratch):
    rng = random.Random(4)
    good = [sentence(rng, 120) for _ in range(4)]
    passage = sentence(rng, 60)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [*good, good[0], good[1], "too short", passage]
    docs = documents(spark, texts)
    for doc_id in (F.lit(None).cast("long"), F.lit(7).cast("long")):
        left = docs.withColumn("doc_id", doc_id)
        sizes = []
        for _, stage in corpus_pipeline.STAGES[:4]:
            left = stage(spark, left, scratch)
            sizes.append(left.count())
        assert sizes == [7, 7, 5, 4]
        assert sorted(r.text for r in left.collect()) == sorted(good)


def test_all_stages_on_documents_with_other_columns(spark, scratch):
    rng = random.Random(5)
    good = [sentence(rng, 120) for _ in range(6)]
    passage = sentence(rng, 60)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [*good, good[2], "too short", passage, None])
    clashing = {name: F.lit(f"{name} of the user") for name in ("kept_row", "given_id", "ROW_KEY", "row")}
    docs = docs.withColumns(clashing)
    docs.write.parquet(f"{scratch}/documents.parquet")
    left = corpus.read_table(spark, scratch, "documents")
    for _, stage in corpus_pipeline.STAGES[:4]:
        left = corpus.stored(stage(spark, left, scratch))
        assert left.columns[:len(docs.columns)] == docs.columns
    assert sorted(map(tuple, left.select(docs.columns).collect())) == sorted(map(tuple, docs.where("doc_id < 6").collect()))
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(range(6))


def test_no_documents(spark, scratch):
    for name, columns in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                          ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id string, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0

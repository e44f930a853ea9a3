from pyspark.sql import functions as F

from donorlens.operators.sequences import global_position


def test_global_position_has_no_gaps_when_other_columns_are_carried(spark):
    rows = spark.range(0, 400_000, 1, 7).select(
        (F.xxhash64("id") % 1000).alias("score"), "id", F.concat(F.lit("name"), "id").alias("name"))
    reuse = spark.conf.get("spark.sql.exchange.reuse", "true")
    try:
        for setting in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", setting)
            ranked = global_position(rows, [F.col("score").desc(), F.col("id").asc()])
            found = ranked.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()
            assert tuple(found) == (1, 400_000, 400_000)
            top = [r.id for r in ranked.orderBy("position").limit(500).collect()]
            assert top == [r.id for r in rows.orderBy(F.desc("score"), "id").limit(500).collect()]
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)

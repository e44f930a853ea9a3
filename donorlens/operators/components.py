"""Connected components of a graph given as a table of links.

Alternates two steps that draw every record towards the smallest one near it: first
each record's larger neighbours are linked to its smallest neighbour, then its smaller
ones. Both keep the number of links, and the distance to the smallest record of a
component shrinks geometrically, so even a chain of links ends after few rounds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.sources import store


def _kept(links: DataFrame, folder: str, step: int) -> DataFrame:
    """One round's links, written to the shared folder so that the plan does not grow with the rounds."""
    path = f"{folder}/round={step}"
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node and component, the smallest node that can be reached over any number of links.

    Nodes are compared by their column's order. Links with a null end are ignored, and
    nodes without a link to another one have no row.
    """
    folder = f"{store.shared_root(links.sparkSession)}/components/{uuid.uuid4().hex}"
    ends = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    ends, before, step = _kept(ends, folder, 0), None, 0
    while True:
        state = ends.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before:
            return ends.select("node", F.col("near").alias("component"))
        before, step = state, step + 1
        both = ends.unionAll(ends.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        ends = (both.where(F.col("near") > F.col("node")).join(least, "node")
                .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())
        least = ends.groupBy("node").agg(F.min("near").alias("least"))
        moved = ends.join(least, "node").where(F.col("near") != F.col("least")).select(
            F.col("near").alias("node"), F.col("least").alias("near"))
        ends = _kept(moved.unionAll(least.select("node", F.col("least").alias("near"))).distinct(), folder, step)

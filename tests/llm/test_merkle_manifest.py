import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorlens.llm import merkle_manifest
from tests.llm.builders import DOCUMENT, ODD_TEXTS


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row[0], row[3], row[2], row[4], row[1]]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, at):
    """The root above `nodes`, and the siblings beside the path from node `at`."""
    beside = []
    while len(nodes) > 1:
        beside += [nodes[at ^ 1]] if at ^ 1 < len(nodes) else []
        nodes, at = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], at // 2
    return nodes[0], beside


def by_hand(rows):
    """doc_id -> leaf, subroot, root, digest of the proof."""
    trees = {}
    for row in sorted(rows, key=lambda r: ((r[2] or "").encode(), r[0])):
        trees.setdefault(row[2], []).append((row[0], leaf(row)))
    subroots = [climb([own for _, own in tree], 0)[0] for tree in trees.values()]
    found = {}
    for k, tree in enumerate(trees.values()):
        for i, (doc_id, own) in enumerate(tree):
            root, above = climb(subroots, k)
            found[doc_id] = own, subroots[k], root, digest(*climb([d for _, d in tree], i)[1], *above)
    return found


def test_every_node_has_a_place_of_its_own():
    for levels in range(1, 8):
        places = np.concatenate([merkle_manifest.address(levels, d, np.arange(2 ** d)) for d in range(levels)])
        assert sorted(places) == list(range(2 ** levels - 1))
    assert list(merkle_manifest.address(4, 3, np.arange(4))) == [4, 5, 7, 8]


@pytest.mark.parametrize("height", [3, 12])
def test_proofs_equal_those_of_plain_trees(spark, height):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *[f"text {i}" for i in range(60)]]
    rows = [(7 * i - 90, t, rng.choice([None, "en", "en", "fr", "é"]), rng.choice([None, "a"]), rng.choice([None, i])) for i, t in enumerate(texts)]
    rows.append((1001, "alone", "zz", "a", 5))
    docs = spark.createDataFrame(rows, DOCUMENT).withColumn("position", F.lit("another column"))
    received = docs.withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    got = merkle_manifest.verify(received, merkle_manifest.build_manifest(docs, height)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == by_hand(rows)
    assert len(got) == len(rows)
    unchanged = {row[0] for row in rows if row[1] is None}
    for r in got:
        assert r.verified == (r.folded_root == r.root) == (r.doc_id % 5 != 0 or r.doc_id in unchanged)


def test_repeated_missing_and_unknown_ids(spark):
    rows = [(1, "a", "en", "s", 1), (1, "b", "en", "s", 1), (1, "b", "en", "s", 1), (None, "c", None, "s", 1), (None, "d", "en", "s", 1)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    manifest = merkle_manifest.build_manifest(docs)
    assert [r.verified for r in merkle_manifest.verify(docs, manifest).collect()] == [True] * 5
    strange = spark.createDataFrame([(1, "z", "en", "s", 1), (9, "a", "en", "s", 1)], DOCUMENT)
    got = {r.doc_id: r for r in merkle_manifest.verify(strange, manifest).collect()}
    assert not got[1].verified and got[1].leaf and not got[9].verified and got[9].root is None
    assert merkle_manifest.verify(docs.limit(0), merkle_manifest.build_manifest(docs.limit(0))).count() == 0

"""A tamper-evident manifest of a document table: hash trees over its rows.

Every row is a leaf. The rows of one language, in doc_id order, form a tree in which
two neighbours share a parent; the roots of all languages form one more tree. Whoever
holds the single root can check any row with the few digests beside its path.

Trees are built in blocks of 4096 nodes, each by one task. A block stores its nodes in
van Emde Boas order: the upper half of its levels first, then the subtrees below them,
each laid out in the same way, so that a path touches few stretches of memory on any
hardware. The roots of the blocks are the nodes of the next level of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm import corpus
from donorlens.operators.sequences import global_position

BLOCK_HEIGHT = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_BLOCK = "tree long, block long, first long, count long, height int, size int, nodes binary, root string"
_PATH = "tree long, place long, siblings binary, sides string"


@dataclass
class Manifest:
    """leaves: position, doc_id, leaf, tree, place. blocks and top_blocks: levels of blocks, lowest first, of the
    languages' trees and of the tree above them. trees: tree, its place in the tree above, subroot, root."""

    leaves: DataFrame
    blocks: list[DataFrame]
    trees: DataFrame
    top_blocks: list[DataFrame]


def leaf_digest() -> Column:
    """SHA-256 of a row's fields, each with its length in front so that no two rows read alike."""
    values = [F.col(c).cast("string") for c in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes `index` of level `depth` (the root's is 0) lie in a tree of `levels` levels."""
    place = np.zeros_like(index)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
        else:
            depth, levels = depth - top, levels - top
            place += (1 << top) - 1 + (index >> depth) * ((1 << levels) - 1)
            index = index & ((1 << depth) - 1)
    return place


def _build_block(key: tuple, nodes: pa.Table) -> pa.Table:
    """All levels above the given nodes of one block, in van Emde Boas order."""
    nodes = nodes.sort_by("place")
    level, height = nodes["digest"].to_pylist(), nodes["height"][0].as_py()
    stored = np.zeros((2 ** (height + 1) - 1, 32), np.uint8)
    for depth in range(height, -1, -1):
        stored[address(height + 1, depth, np.arange(len(level)))] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        if depth:
            level = [sha256("".join(level[i:i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    block = nodes.slice(0, 1).select(["tree", "block", "place", "count", "height"]).rename_columns(["tree", "block", "first", "count", "height"])
    return (block.append_column("size", pa.array([len(nodes)], pa.int32())).append_column("nodes", pa.array([stored.tobytes()]))
            .append_column("root", pa.array(level)))


def _build_trees(nodes: DataFrame, block_height: int) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every level over nodes (tree, place, count, digest), and tree, root; count is the tree's number of nodes."""
    largest = nodes.agg(F.max("count")).first()[0] or 1
    levels = []
    while True:
        needed = F.when(F.col("count") > 1, F.length(F.bin(F.col("count") - 1))).otherwise(0)
        nodes = nodes.withColumn("block", F.shiftright("place", block_height)).withColumn("height", F.least(needed, F.lit(block_height)))
        levels.append(corpus.stored(nodes.groupBy("tree", "block").applyInArrow(_build_block, _BLOCK)))
        largest = -(-largest >> block_height)
        if largest <= 1:
            return levels, levels[-1].select("tree", "root")
        # A tree that has only its root left passes unchanged through the levels that larger ones still need.
        above = F.ceil(F.col("count") / F.lit(2 ** block_height)).cast("long")
        nodes = levels[-1].select("tree", F.col("block").alias("place"), above.alias("count"), F.col("root").alias("digest"))


def _block_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The siblings on the way from each lowest node of a block to the tree's root: those in the block, then the block's own."""
    for batch in batches:
        for row in batch.to_pylist():
            height, size, above = row["height"], row["size"], row["sides"]
            nodes = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32)
            siblings = np.zeros((size, height + len(above), 32), np.uint8)
            sides = np.full((size, height + len(above)), ord("-"), np.uint8)
            index, length = np.arange(size), size
            for step in range(height):
                beside = index ^ 1
                there = beside < length
                siblings[there, step] = nodes[address(height + 1, height - step, beside[there])]
                sides[there, step] = np.where(index[there] & 1, ord("l"), ord("r"))
                index, length = index >> 1, (length + 1) // 2
            sides[:, height:] = np.frombuffer(above.encode(), np.uint8)
            siblings[:, height:][:, sides[0, height:] != ord("-")] = np.frombuffer(row["siblings"], np.uint8).reshape(-1, 32)
            there = sides != ord("-")
            ends = np.concatenate([[0], np.cumsum(there.sum(1) * 32)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(size, row["tree"])), pa.array(row["first"] + np.arange(size)),
                pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer(ends), pa.py_buffer(siblings[there].tobytes())]),
                pa.array([s.tobytes().decode() for s in sides], pa.string())], names=["tree", "place", "siblings", "sides"])


def _paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """tree, place, siblings, sides of all lowest nodes, given those of the trees' roots."""
    found = roots.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(levels):
        found = blocks.join(found.withColumnRenamed("place", "block"), ["tree", "block"]).mapInArrow(_block_paths, _PATH)
    return found


def build_manifest(docs: DataFrame, block_height: int = BLOCK_HEIGHT) -> Manifest:
    """Hash trees over all rows of `docs`, kept in the shared folder.

    Rows with a null lang form a tree of their own, the first one. Rows without a doc_id
    come first in their tree; rows that share one are ordered by their digests. Columns
    other than the five fields play no part. An empty table has no trees and no root.
    """
    order = [F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), F.asc("leaf")]
    rows = corpus.stored(global_position(docs.select("lang", "doc_id", leaf_digest().alias("leaf")), order))
    languages = rows.groupBy(F.col("lang").alias("tree_lang")).agg(F.min("position").alias("tree"), F.count("*").alias("count"))
    rows = rows.join(languages, F.col("lang").eqNullSafe(F.col("tree_lang"))).drop("tree_lang", "lang")
    rows = corpus.stored(rows.withColumn("place", F.col("position") - F.col("tree")))
    blocks, subroots = _build_trees(rows.select("tree", "place", "count", F.col("leaf").alias("digest")), block_height)
    trees = global_position(subroots.withColumnRenamed("root", "subroot"), [F.col("tree")])
    trees = corpus.stored(trees.withColumn("place", F.col("position") - 1).drop("position"))
    top = trees.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(trees.count()).cast("long").alias("count"), F.col("subroot").alias("digest"))
    top_blocks, root = _build_trees(top, block_height)
    return Manifest(rows.drop("count"), blocks, corpus.stored(trees.crossJoin(F.broadcast(root.select("root")))), top_blocks)


def proofs(manifest: Manifest) -> DataFrame:
    """tree, place, siblings, sides per leaf: what leads from it to the root.

    sides has a letter per level: l or r if the sibling stands left or right, - if the node has
    none. siblings holds the digests of the existing ones, 32 bytes each, from the leaf upwards.
    """
    start = manifest.trees.limit(1).select(F.lit(0).cast("long").alias("tree"), F.lit(b"").alias("siblings"), F.lit("").alias("sides"))
    tops = _paths(manifest.top_blocks, start).select("place", "siblings", "sides")
    return _paths(manifest.blocks, manifest.trees.join(tops, "place").select("tree", "siblings", "sides"))


def folded_root(leaf: Column, siblings: Column, sides: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    start = F.struct(leaf.alias("digest"), F.lit(1).alias("next"))

    def parent(node: Column, side: Column) -> Column:
        beside = F.lower(F.hex(F.substring(siblings, node["next"], F.lit(32))))
        joined = F.when(side == "l", F.concat(beside, node["digest"])).when(side == "r", F.concat(node["digest"], beside))
        return F.struct(F.sha2(F.coalesce(joined, node["digest"]), 256).alias("digest"),
                        (node["next"] + F.when(side == "-", 0).otherwise(32)).alias("next"))

    return F.aggregate(F.array_remove(F.split(sides, ""), ""), start, parent, lambda node: node["digest"])


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Check received rows against a manifest.

    Per row of `docs`: doc_id; leaf, subroot and root as recorded; proof_sha256, the digest of
    the siblings; folded_root, which the received row leads to; verified, whether that is the
    root. Of several recorded rows with the same doc_id, the one equal to the received row
    counts, else the first. A row whose doc_id was not recorded has nulls and is not verified.
    """
    received = docs.select("doc_id", leaf_digest().alias("received"))
    same = manifest.leaves.groupBy(F.col("doc_id").alias("same_id"), F.col("leaf").alias("same_leaf")).agg(F.min("position").alias("same"))
    first = manifest.leaves.groupBy(F.col("doc_id").alias("first_id")).agg(F.min("position").alias("first"))
    placed = (received.join(same, F.col("doc_id").eqNullSafe(F.col("same_id")) & (F.col("received") == F.col("same_leaf")), "left")
              .join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
              .select("doc_id", "received", F.coalesce("same", "first").alias("position")))
    trees = manifest.trees.select("tree", "subroot", "root")
    recorded = manifest.leaves.drop("doc_id").join(trees, "tree").join(proofs(manifest), ["tree", "place"])
    folded = F.when(F.col("leaf").isNotNull(), folded_root(F.col("received"), F.col("siblings"), F.col("sides")))
    return (placed.join(recorded, "position", "left")
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))

"""A Merkle manifest of a table: one root digest for all rows, and a proof for each.

Rows are the leaves of one tree per group, ordered by key; the groups' roots
are the leaves of a last tree.  In a tree, every three consecutive nodes (the
last may be fewer) are hashed into one, until one is left.

A tree is worked on in aligned blocks of ``BLOCK`` nodes.  A block keeps each
level as one string of hex digests.  Parents are hashes of its fixed-width
substrings, and a node's siblings are the substrings on both sides of it.  The
blocks' top nodes are the leaves of the next, much smaller round.  No step
gathers more than a block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.functions.keys import ordered_offsets
from betlake.llm.storage import written

FAN = 3
WIDTH = 64  # characters of a hex digest
LEVELS = 6
BLOCK = FAN ** LEVELS

# Rows that share one lookup of their tree's start.
STRETCH = 100_000

NO_PATH = "CAST(array() AS array<struct<left string, right string>>)"


def digest(*values: Column | str) -> Column:
    """Hex SHA-256 of the values one after another, each as its UTF-8 length, ``:`` and text, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _part(level: Column, node: Column, nodes: Column | int) -> Column:
    """``nodes`` consecutive digests of a level, from ``node`` (0-based)."""
    return F.substring(level, (node * WIDTH + 1).cast("int"), (F.lit(nodes) * WIDTH).cast("int"))


def _parents(level: Column) -> Column:
    last = F.floor((F.octet_length(level) / WIDTH - 1) / FAN).cast("int")
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(_part(level, i * FAN, FAN), 256))
    return F.array_join(hashed, "").cast("binary")


def _steps(place: Column) -> Column:
    """Siblings of the node at ``place`` of a block, from the lowest level up; levels above a tree's root give none."""
    steps = []
    for height in range(LEVELS):
        level, node = F.col(f"level{height}"), F.floor(place / FAN ** height)
        own = node % FAN
        step = F.struct(_part(level, node - own, own).cast("string").alias("left"),
                        _part(level, node + 1, FAN - 1 - own).cast("string").alias("right"))
        steps.append(F.when(F.col("size") > FAN ** height, step))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def _climb(nodes: DataFrame, largest: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Paths of ``nodes`` (tree, rank, size of the tree, node, item) to what ``above`` makes of the trees' roots."""
    blocks = nodes.groupBy("tree", F.floor(F.col("rank") / BLOCK).alias("block")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("rank", "node", "item"))).alias("members"))
    blocks = blocks.select("tree", "block", "size", F.col("members.item").alias("items"),
                           F.array_join("members.node", "").cast("binary").alias("level0"))
    for height in range(LEVELS):
        level = F.col(f"level{height}")
        blocks = blocks.withColumn(f"level{height + 1}", F.when(F.col("size") > FAN ** height, _parents(level)).otherwise(level))
    blocks = written(blocks, "manifest-blocks")
    tops = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"),
                         F.col(f"level{LEVELS}").cast("string").alias("node"), F.lit(None).cast("string").alias("item"))
    rest = _climb(tops, -(-largest // BLOCK), above) if largest > BLOCK else above(tops)
    members = blocks.select("tree", "block", F.inline(F.transform("items", lambda item, place: F.struct(
        (F.col("block") * BLOCK + place).alias("rank"), _part(F.col("level0"), place, 1).cast("string").alias("node"),
        item.alias("item"), _steps(place).alias("path")))))
    rest = rest.select("tree", F.col("rank").alias("block"), F.col("path").alias("rest"), "subroot", "root")
    return members.join(rest, ["tree", "block"]).withColumn("path", F.concat("path", "rest")).drop("block", "rest")


def _join_trees(roots: DataFrame) -> DataFrame:
    """The trees' roots as the leaves of one last tree."""
    numbered = ordered_offsets(roots, ["tree"], out="place")
    count = numbered.count()
    leaves = numbered.select(F.lit("").alias("tree"), F.col("place").alias("rank"), F.lit(count).alias("size"), "node", F.col("tree").alias("item"))
    top = _climb(leaves, count, lambda root: root.select("tree", "rank", F.expr(NO_PATH).alias("path"),
                                                         F.col("node").alias("subroot"), F.col("node").alias("root")))
    return top.select(F.col("item").alias("tree"), F.lit(0).alias("rank"), "path", F.col("node").alias("subroot"), "root")


def prove(leaves: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Each row of ``leaves`` (as ``item``) with the ``path`` from its digest in column ``leaf`` to the common ``root``.

    A path lists, level by level, the digests to the ``left`` and ``right`` of
    the node.  ``subroot`` is the root of the row's group.  Groups are ordered
    by UTF-8 bytes and keys ascend, nulls first in both.  Rows that repeat a key
    are ordered by digest, so equal rows are leaves of their own next to each
    other.  An empty table gives no rows.
    """
    text = F.col(group).cast("string")
    rows = leaves.select(F.when(text.isNull(), "").otherwise(F.concat(F.lit("="), text)).alias("tree"),
                         F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct(*leaves.columns).alias("item"))
    numbered = ordered_offsets(rows, ["tree", "key", "node"], out="place")
    trees = numbered.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    largest = trees.agg(F.max("size")).first()[0] or 0
    # A large group looks up its start once per stretch, so its rows stay spread over many tasks.
    stretch = F.floor(F.col("place") / STRETCH)
    starts = trees.withColumn("stretch", F.explode(F.sequence(
        F.floor(F.col("first") / STRETCH), F.floor((F.col("first") + F.col("size") - 1) / STRETCH))))
    ranked = numbered.withColumn("stretch", stretch).join(starts, ["tree", "stretch"])
    nodes = ranked.select("tree", (F.col("place") - F.col("first")).alias("rank"), "size", "node", "item")
    return _climb(nodes, largest, _join_trees).select("item", "path", "subroot", "root")


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proof digests of every document, and whether copies without line feeds (made for every other id) still verify."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(altered, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = written(docs.select("doc_id", "source", digest(*fields, "text").alias("leaf"), digest(*fields, received).alias("received")),
                     "manifest-leaves")
    proofs = prove(leaves, "source", "doc_id", "leaf")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return proofs.select("item.doc_id", "item.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         fold(F.col("item.received"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))

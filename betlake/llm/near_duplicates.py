"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Distinct fingerprints are partitioned by vantage-point trees: each node holds
a fingerprint and a radius, and sends fingerprints to the side their Hamming
distance to it puts them on.  Unrelated fingerprints all lie about 32 bits
apart, so a tree over all bits would prune nothing.  Each tree therefore
measures distance over some of the bits only, chosen so that any two
fingerprints within ``bits`` agree wholly in the bits of at least one tree.
There their distance is 0, the triangle inequality leaves no way apart, and
each fingerprint goes to a single leaf per tree.  The pairs found are exact.
Leaves report just enough links to keep their groups connected, never all
pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.llm.storage import map_batches, written
from betlake.operators.graph import component_roots

# Fingerprints that a task holds at once, and those that it compares each with.
LEAF_SIZE = 1 << 16
CELL_SIZE = 1 << 10
# Sampled fingerprints per leaf from which trees are drawn.  Only the balance
# of the leaves depends on them; every fingerprint is routed and compared.
SAMPLED = 64
# Unrelated fingerprints that may share all bits of a tree before more trees over more bits are used.
SHARED = 2_048

_SEED = 42


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of a lower-cased text's word shingles, as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle - 1:] if len(words) > shingle else ends[-1:]
    first = np.concatenate([[0], ends[:len(last) - 1] + 1])
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), 65_536):
        pairs = zip(first[at:at + 65_536].tolist(), last[at:at + 65_536].tolist())
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in pairs], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fp`` of every row; a null or empty text has fingerprint 0."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [simhash(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], names=["doc_id", "fp"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.col("text").cast("binary")), hashed, f"doc_id {doc_type}, fp bigint")


@dataclass
class Node:
    """Inner node: fingerprints within ``radius`` of ``point`` go to ``near``.  Leaf: a number and its blocks."""

    mask: np.uint64
    point: np.uint64 = np.uint64(0)
    radius: int = 0
    near: Node | None = None
    far: Node | None = None
    leaf: int = 0
    blocks: int = 1


def agreeing_bits(total: int, bits: int) -> list[np.uint64]:
    """Masks such that two fingerprints at most ``bits`` apart agree in at least one.

    Of ``bits + spare`` blocks of bits at least ``spare`` hold no difference,
    so the masks are all choices of ``spare`` blocks.
    """
    for spare in range(1, 65 - bits):
        edges = [64 * i // (bits + spare) for i in range(bits + spare + 1)]
        masks = [sum(blocks) for blocks in combinations([(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])], spare)]
        if total <= SHARED << min(m.bit_count() for m in masks):
            break
    return [np.uint64(m) for m in masks]


def grow_tree(sample: np.ndarray, total: int, mask: np.uint64, size: int, leaf: int = 0) -> Node:
    """A tree over ``sample`` whose leaves, numbered from ``leaf``, hold about ``size`` of ``total`` fingerprints."""
    rng = np.random.default_rng(0)

    def grow(points: np.ndarray) -> Node:
        nonlocal leaf
        expected = len(points) * total / max(1, len(sample))
        best = None
        if expected > size and len(points) >= 8:
            for point in rng.choice(points, 8):
                distances = np.bitwise_count((points ^ point) & mask)
                for radius in {int(np.median(distances)), int(np.median(distances)) - 1}:
                    uneven = abs(float(np.mean(distances <= radius)) - 0.5)
                    if uneven < 0.5 and (best is None or uneven < best[0]):
                        best = uneven, point, radius, distances <= radius
        if best is None:  # small enough, or all alike in the tree's bits
            leaf += 1
            return Node(mask, leaf=leaf - 1, blocks=max(1, -int(-expected // size)))
        return Node(mask, best[1], best[2], grow(points[best[3]]), grow(points[~best[3]]))

    return grow(sample)


def route(node: Node, fps: np.ndarray) -> Iterator[tuple[Node, np.ndarray]]:
    """The leaves that fingerprints belong to."""
    if node.near is None:
        yield node, fps
        return
    inside = np.bitwise_count((fps ^ node.point) & node.mask) <= node.radius
    for side, there in ((node.near, inside), (node.far, ~inside)):
        if there.any():
            yield from route(side, fps[there])


class Leaf:
    """Fingerprints of one leaf, divided further by a tree over the same bits."""

    def __init__(self, fps: np.ndarray, mask: np.uint64, bits: int):
        self.fps, self.tree = fps, grow_tree(fps, len(fps), mask, CELL_SIZE)
        self.cells = {node.leaf: Cell(there, bits) for node, there in route(self.tree, fps)}

    def links(self, visitors: np.ndarray) -> Iterator[tuple[int, int]]:
        for node, there in route(self.tree, visitors):
            if node.leaf in self.cells:
                yield from self.cells[node.leaf].links(there)


class Cell:
    """Fingerprints that are compared with each other, and which of them are known to be connected."""

    def __init__(self, fps: np.ndarray, bits: int):
        self.fps, self.bits, self.labels = fps, bits, np.arange(len(fps))

    def links(self, visitors: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs within ``bits`` that connect a visitor with each group it touches, once."""
        rows = max(1, 2_000_000 // max(1, len(self.fps)))
        for at in range(0, len(visitors), rows):
            block = visitors[at:at + rows]
            row, col = np.nonzero(np.bitwise_count(block[:, None] ^ self.fps) <= self.bits)
            if not len(row):
                continue
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            for lo, hi in zip(starts, np.append(starts[1:], len(row))):
                groups, which = np.unique(self.labels[col[lo:hi]], return_index=True)
                for c in col[lo:hi][which]:
                    if self.fps[c] != block[row[lo]]:
                        yield int(block[row[lo]].view(np.int64)), int(self.fps[c].view(np.int64))
                if len(groups) > 1:
                    self.labels[np.isin(self.labels, groups)] = groups[0]


def near_links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``src``, ``dst`` between fingerprints at most ``bits`` apart that connect all such pairs."""
    distinct = distinct.select("fp")
    total = distinct.count()
    wanted = SAMPLED * (total // LEAF_SIZE + 1)
    sample = distinct.where(F.pmod(F.xxhash64("fp"), F.lit(max(1, total // wanted))) == 0).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    trees, leaves = [], []
    for mask in agreeing_bits(total, bits):
        trees.append(grow_tree(sample, total, mask, LEAF_SIZE, len(leaves)))
        leaves += _leaves(trees[-1])
    masks = [leaf.mask for leaf in leaves]

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.asarray(batch.column(0)).view(np.uint64)
            for node, there in (found for tree in trees for found in route(tree, fps)):
                own = (there % np.uint64(node.blocks)).astype(np.int64)
                for b in range(node.blocks):  # a member of one block visits those after it
                    goes = own <= b
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(goes.sum(), node.leaf)), pa.array(np.full(goes.sum(), b)),
                         pa.array((own < b)[goes]), pa.array(there[goes].view(np.int64))],
                        names=["leaf", "block", "visits", "fp"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members come before visitors, so only a leaf's members are held while the visitors pass."""
        key, members, leaf = None, [], None

        def complete() -> Iterator[tuple[int, int]]:
            nonlocal leaf
            if leaf is None and members:
                leaf = Leaf(np.concatenate(members), masks[key[0]], bits)
                yield from leaf.links(leaf.fps)

        for batch in batches:
            found: list[tuple[int, int]] = []
            for now, part in batch.to_pandas().groupby(["leaf", "block", "visits"], sort=False):
                if now[:2] != key:
                    found += complete()
                    key, members, leaf = now[:2], [], None
                fps = part["fp"].to_numpy().view(np.uint64)
                if not now[2]:
                    members.append(fps)
                    continue
                found += complete()
                if leaf is not None:
                    found += leaf.links(fps)
            yield _pairs(found)
        yield _pairs(list(complete()))

    # A partition of its own for each block: leaves differ little in size.
    parts = max(1, sum(leaf.blocks for leaf in leaves))
    spread = (map_batches(distinct, routed, "leaf bigint, block bigint, visits boolean, fp bigint")
              .repartition(parts, "leaf", "block").sortWithinPartitions("leaf", "block", "visits"))
    return map_batches(spread, linked, "src bigint, dst bigint")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["src", "dst"], dtype="int64"), preserve_index=False)


def _leaves(node: Node) -> list[Node]:
    return [node] if node.near is None else _leaves(node.near) + _leaves(node.far)


def group_near_duplicates(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fp`` and ``component_id``, the smallest doc_id of its group.

    Rows whose fingerprints differ in at most ``bits`` bits are linked, and
    groups follow links any number of steps.  Texts without words (null too)
    have fingerprint 0 and link like others.  Repeated rows appear once each;
    null doc_ids never name a group unless it has no other; columns other than
    ``doc_id`` and ``text`` are ignored; an empty table gives no rows.
    """
    fps = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(fps.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(written(near_links(distinct, bits), "near-links"))
    rooted = distinct.join(roots.withColumnRenamed("v", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Written first: the join below then shuffles both sides by fingerprint,
    # and adaptive execution can split one that a third of all rows share.
    labels = written(rooted.join(named, "root").select("fp", "component_id"), "fingerprint-groups")
    return fps.join(labels, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose four-word SimHash fingerprints chain at 4 or fewer differing bits."""
    groups = group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4, bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

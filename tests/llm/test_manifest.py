"""The Merkle manifest against a plain version, over groups below, at and above a block's size."""

import hashlib

import pytest
from pyspark.sql import functions as F

from betlake.llm import manifest

SCHEMA = "doc_id bigint, source string, text string, tree string, path int"  # the last two clash with inner names


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """Root and, for each leaf, its siblings from the lowest level up."""
    nodes, paths, under = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, under = ["".join(nodes[i] for i in run) for run in runs], [[x for i in run for x in under[i]] for run in runs]
        nodes = [sha(n) for n in nodes]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_paths_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    monkeypatch.setattr(manifest, "STRETCH", 7)
    sizes = {None: 2, "": 1, "b": 3, "a": 9, "é": 10, "hot": 100, "z": 28}
    rows = [(len(s or "") + 1000 * i, s, None if i % 5 == 0 else f"text {i}é", "x", i) for s, n in sizes.items() for i in range(n)]
    rows += [(None, "b", "no id", None, 1), (None, "b", "no id", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = docs.withColumn("leaf", manifest.digest("doc_id", "source", "text"))
    got = manifest.prove(leaves, "source", "doc_id", "leaf").withColumn("folded", manifest.fold(F.col("item.leaf"), F.col("path"))).collect()
    by_source = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0)) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([sha(field(r[0]), field(r[1]), field(r[2])) for r in by_source[s]]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    expected = sorted((str(r[0]), str(s), trees[s][0], root, path + top)
                      for s, top in zip(order, tops) for r, path in zip(by_source[s], trees[s][1]))
    assert sorted((str(r.item.doc_id), str(r.item.source), r.subroot, r.root, [tuple(p) for p in r.path]) for r in got) == expected
    assert all(r.folded == root for r in got)


def test_changed_rows_fail_and_an_empty_table_has_no_proofs(spark):
    rows = spark.range(20).selectExpr("id doc_id", "'s' source", "concat('text', id) text")
    leaves = rows.withColumn("leaf", manifest.digest("doc_id", "text"))
    proofs = manifest.prove(leaves, "source", "doc_id", "leaf")
    forged = F.when(F.col("item.doc_id") == 7, manifest.digest("item.doc_id", F.lit("forged"))).otherwise(F.col("item.leaf"))
    failed = proofs.where(manifest.fold(forged, F.col("path")) != F.col("root")).select("item.doc_id").collect()
    assert [r.doc_id for r in failed] == [7]
    assert manifest.prove(leaves.limit(0), "source", "doc_id", "leaf").count() == 0

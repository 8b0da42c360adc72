"""Gap-free numbering, running offsets and chunked expansion against brute force."""

import random

from pyspark.sql import functions as F

from betlake.functions.keys import dense_ids, expand_counts, ordered_offsets, seeded_hash


def test_dense_ids_follow_order_for_any_partitioning(spark):
    rng = random.Random(7)
    keys = rng.sample(range(100000), 500)
    df = spark.createDataFrame([(k, f"n{k}") for k in keys], "k long, name string")
    expected = {k: i + 1 for i, k in enumerate(sorted(keys))}
    for parts in (1, 3, 8):
        got = {r.k: r.id for r in dense_ids(df.repartition(parts), ["k"]).collect()}
        assert got == expected


def test_running_offsets_are_prefix_sums(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([0, 1, 2, 5, 40])) for i in range(300)]
    df = spark.createDataFrame(rows, "pos long, n long").repartition(5)
    got = {r.pos: r.before for r in ordered_offsets(df, ["pos"], weight="n", out="before").collect()}
    total = 0
    for pos, n in rows:
        assert got[pos] == total
        total += n


def test_expand_counts_emits_each_index_once(spark):
    rows = [(1, 0), (2, 1), (3, 9000), (4, 4096), (5, 4097)]
    df = spark.createDataFrame(rows, "k long, n long")
    out = expand_counts(df, "n", index_col="i", chunk=4096)
    got = {}
    for r in out.collect():
        got.setdefault(r.k, []).append(r.i)
    assert 1 not in got
    for k, n in rows[1:]:
        assert sorted(got[k]) == list(range(1, n + 1))


def test_seeded_hash_is_stable_and_non_negative(spark):
    df = spark.range(1000).select(seeded_hash(42, "t", F.col("id")).alias("h"))
    values = [r.h for r in df.collect()]
    assert min(values) >= 0 and len(set(values)) == 1000
    again = [r.h for r in spark.range(1000).repartition(7).orderBy("id")
             .select(seeded_hash(42, "t", F.col("id")).alias("h")).collect()]
    assert values == again

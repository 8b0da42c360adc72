"""Salted joins give the rows of a plain join, for hot and ordinary keys alike."""

from betlake.functions.joins import hot_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: key 1 holds most of the large side, key None never matches.
    big = spark.createDataFrame([(1, i) for i in range(500)] + [(2, 1), (3, 2), (None, 3), (4, 4)],
                                "k long, v long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (5, "e")], "k long, name string")
    hot = hot_keys(big, ["k"], share=0.1)
    assert [r.k for r in hot.collect()] == [1]
    for how in ("inner", "left"):
        salted = salted_join(big, small, ["k"], hot, how=how, salts=8)
        plain = big.join(small, ["k"], how)
        assert salted.count() == plain.count()
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0

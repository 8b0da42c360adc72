"""Store checks, quarantine, refresh, resumable refresh and the contract merge."""

import uuid

import pytest
from pyspark.sql import functions as F
from betlake.operators.merge import upsert
from betlake.sources.tables import store_tables
from tests.compare import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return store_tables(spark, data_dir("sf0.001"))


def test_upsert_replaces_matching_keys_and_is_idempotent(spark):
    # Made-up contract rows: a repeated key, a null key and keys only on one side.
    existing = spark.createDataFrame(
        [(1, 10, "a", 0), (1, 10, "a2", 1), (2, 10, "b", 0), (None, 10, "n", 0), (3, 11, "c", 1)],
        "id bigint, market_id bigint, name string, winner int")
    fresh = spark.createDataFrame([(1, 10, "A", 1), (4, 11, "D", 0)], "id bigint, market_id bigint, name string, winner int")
    once = upsert(existing, fresh, ["id", "market_id"])
    rows = sorted((r.id or -1, r.market_id, r.name) for r in once.collect())
    assert rows == [(-1, 10, "n"), (1, 10, "A"), (2, 10, "b"), (3, 11, "c"), (4, 11, "D")]
    twice = upsert(once, fresh, ["id", "market_id"])
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_winner_repair_laws(spark):
    from betlake.jobs import store_jobs
    root = data_dir("odd")
    repaired = store_jobs.store_winner_repair(spark, root)
    sums = repaired.groupBy("market_id").agg(F.sum("winner").alias("w"))
    assert sums.where("w != 1").count() == 0
    original = store_tables(spark, root)["store_contracts"]
    had_one = original.groupBy("market_id").agg(F.max(F.coalesce("winner", F.lit(0))).alias("m")).where("m = 1")
    picked = repaired.where("winner = 1").select("id", "market_id", "name").join(had_one, "market_id")
    flagged = original.where("winner = 1").select("id", "market_id", "name")
    assert picked.select("id", "market_id", "name").exceptAll(flagged).count() == 0

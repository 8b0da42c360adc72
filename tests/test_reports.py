"""Reports without an SQL statement: checked by brute force, error bounds or held-out accuracy."""

import bisect

import pytest
from pyspark.sql import functions as F

from betlake.jobs import account_jobs, feed_jobs, store_jobs
from betlake.operators import accounts as A
from betlake.operators import graph, model
from betlake.sources.tables import read_table
from tests.compare import data_dir


def test_components_match_union_find(spark):
    # Made-up trading pairs, including a loop and a repeated edge.
    pairs = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 5), (6, 7), (7, 8), (2, 3), (9, 9)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.user_id: (r.component, r.size) for r in graph.connected_components(edges).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert got == want


def test_store_components_share_ends(spark):
    root = data_dir("sf0.001")
    comps = store_jobs.counterparty_components(spark, root)
    edges = graph.trade_edges(read_table(spark, root, "store_trades"), read_table(spark, root, "store_bets"))
    c = comps.select(F.col("user_id"), F.col("component"))
    joined = (edges.join(c.withColumnRenamed("user_id", "src").withColumnRenamed("component", "a"), "src")
              .join(c.withColumnRenamed("user_id", "dst").withColumnRenamed("component", "b"), "dst"))
    assert joined.where("a != b").count() == 0
    assert joined.count() == edges.where("src is not null and dst is not null").count()


def test_approx_distinct_bettors_within_bounds(spark):
    root = data_dir("sf0.01")
    got = store_jobs.approx_distinct_bettors_per_market(spark, root)
    exact = (read_table(spark, root, "store_bets").groupBy("market_id")
             .agg(F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    rows = got.join(exact, "market_id").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.bets == r.n
        if r.exact < 100:
            assert r.bettors == r.exact
        else:
            assert abs(r.bettors - r.exact) <= 0.05 * r.exact


def test_odds_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    feed = read_table(spark, root, "exchange_feed")
    by_sport = {}
    for r in feed.where("odds is not null").select("sports_id", "odds").collect():
        by_sport.setdefault(r.sports_id, []).append(r.odds)
    for r in feed_jobs.approx_odds_quantiles(spark, root).collect():
        values = sorted(by_sport[r.sports_id])
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = bisect.bisect_left(values, v)
            at_or_below = bisect.bisect_right(values, v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_winner_model_beats_baseline_on_held_out_markets(spark):
    feed = read_table(spark, data_dir("sf0.01"), "exchange_feed")
    scored = model.winner_probabilities(feed).collect()
    assert scored and all(0.0 <= r.probability <= 1.0 for r in scored)
    assert all(r.market_id % 5 == 0 for r in scored)
    mse = sum((r.probability - r.label) ** 2 for r in scored) / len(scored)
    base = sum((r.baseline - r.label) ** 2 for r in scored) / len(scored)
    assert mse <= base + 0.005


def test_generated_accounts(spark):
    quotas = read_table(spark, data_dir("sf0.01"), "locale_quotas")
    acc = A.generate_accounts(quotas).cache()
    expected = sum(r.quota for r in quotas.collect() if r.quota is not None and r.quota >= 1)
    stats = acc.agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"),
                    F.avg(F.col("excluded").cast("double")).alias("ex"), F.avg(F.col("approved").cast("double")).alias("ap"),
                    F.min("date_of_birth").alias("dmin"), F.max("date_of_birth").alias("dmax"),
                    F.max("balance").alias("bmax"), F.count_if(F.col("address").contains("\n")).alias("nl")).first()
    assert stats.n == expected and stats.lo == 1 and stats.hi == expected
    assert abs(stats.ex - 0.08) <= 0.01 and abs(stats.ap - 0.8) <= 0.01
    assert str(stats.dmin) >= "1936-09-01" and str(stats.dmax) <= "2008-09-01"
    assert stats.bmax <= 999999 and stats.nl == 0
    first_locale = sorted(r.locale for r in quotas.collect())[0]
    assert acc.where("id = 1").first().locale == first_locale
    again = A.generate_accounts(quotas.repartition(5))
    assert again.exceptAll(acc).count() == 0


def test_documents_are_evenly_drawn(spark):
    quotas = read_table(spark, data_dir("sf0.01"), "locale_quotas")
    accounts = A.generate_accounts(quotas)
    docs = A.derive_documents(accounts.select("id", "approved"))
    n = docs.count()
    assert n > 10000
    for col in ("type", F.substring_index("file", ".", -1)):
        for r in docs.groupBy(col).count().collect():
            assert abs(r["count"] / n - 1 / 3) <= 0.02


@pytest.mark.parametrize("job", [feed_jobs.bet_build, account_jobs.document_generation, store_jobs.primary_key_check])
def test_plans_have_no_python_or_cartesian_steps(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan

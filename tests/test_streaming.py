"""Streaming jobs restart from their checkpoints without loss or repeats."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from betlake.operators import analytics
from betlake.operators.staging import UNCAPPED, stage_feed
from betlake.sources.tables import read_table
from betlake.streaming import jobs
from tests.compare import assert_same_rows, data_dir


def _arrive_and_run(spark, parts, source, start):
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(source)
        if i == 0:
            start().stop()
        start().awaitTermination()


def _thirds(df, col):
    return [df.where(F.col(col) % 3 == k) for k in range(3)]


def test_feed_staging_stream_equals_batch(spark):
    feed = read_table(spark, data_dir("sf0.001"), "exchange_feed")
    base = tempfile.mkdtemp(prefix="stream-")
    src, sink, ck = (os.path.join(base, x) for x in ("src", "sink", "ck"))
    _arrive_and_run(spark, _thirds(feed, "feed_line"), src,
                    lambda: jobs.start_feed_staging(spark, src, feed.schema, sink, ck))
    got = spark.read.parquet(sink)
    want = stage_feed(feed, UNCAPPED).select(*jobs.STREAM_STAGED_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_market_volume_stream_counts_levels_once(spark):
    feed = read_table(spark, data_dir("odd"), "exchange_feed")
    base = tempfile.mkdtemp(prefix="stream-")
    src, sink, ck = (os.path.join(base, x) for x in ("src", "sink", "ck"))
    # The last arrival repeats the first one: every line is delivered again.
    parts = _thirds(feed, "feed_line")
    _arrive_and_run(spark, parts + [parts[0]], src, lambda: jobs.start_market_volume(spark, src, feed.schema, sink, ck))
    got = jobs.latest_totals(spark, sink, "market_id").select("market_id", "levels", "trades", "volume")
    levels = feed.select(*jobs.LEVEL_COLUMNS).distinct()
    want = (levels.groupBy("event_id").agg(F.count(F.lit(1)).alias("levels"),
                                           F.sum("number_bets").cast("bigint").alias("trades"),
                                           analytics.exact_sum("volume_matched").alias("volume"))
            .withColumnRenamed("event_id", "market_id"))
    assert_same_rows(got.collect(), want.collect(), got.columns)


def test_account_totals_stream_counts_each_bet_once(spark):
    bets = read_table(spark, data_dir("sf0.001"), "store_bets")
    base = tempfile.mkdtemp(prefix="stream-")
    src, sink, ck = (os.path.join(base, x) for x in ("src", "sink", "ck"))
    parts = _thirds(bets, "id")
    _arrive_and_run(spark, parts + [parts[1]], src, lambda: jobs.start_account_totals(spark, src, bets.schema, sink, ck))
    got = jobs.latest_totals(spark, sink, "user_id").select("user_id", "bets", "back_stake", "lay_stake")
    want = bets.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("bets"),
        F.coalesce(analytics.exact_sum(F.when(F.col("type") == "BACK", F.col("value"))), F.lit(0.0)).alias("back_stake"),
        F.coalesce(analytics.exact_sum(F.when(F.col("type") == "LAY", F.col("value"))), F.lit(0.0)).alias("lay_stake"))
    assert_same_rows(got.collect(), want.collect(), got.columns)


@pytest.mark.parametrize("files", [1, None])
def test_hourly_turnover_counts_late_and_repeated_messages_once(spark, files):
    """Made-up messages: bet 1 twice, bet 2 just in time and bet 3 a second late, then three faulty ones."""
    rows = [(1, 1, "2026-05-01 10:59:59", "2026-05-01 11:00:00"), (2, 4, "n/a", "2026-05-01 11:00:00"), (3, 1, "2026-05-01 10:59:59", "2026-05-01 12:00:00"),
            (4, 5, "2026-05-02 10:00:00", "2026-05-02 09:59:59"), (5, 6, "2026-05-02 10:30:00", "2026-05-02 10:30:00"),
            (6, 2, "2026-05-01 10:30:00", "2026-05-02 10:30:00"), (7, 3, "2026-05-01 10:30:00", "2026-05-02 10:30:01"),
            (8, 9, "2026-05-09 10:30:00", "2026-05-09 10:30:01"), (9, 5, "2026-05-09 10:30:00", "2026-05-09 10:30:01")]
    schema = "message_id bigint, bet_id bigint, placed_at string, arrived_at string"
    bets = spark.createDataFrame([(i, i // 4, 0.1) for i in range(1, 7)], "id bigint, market_id bigint, value double")
    base = tempfile.mkdtemp(prefix="stream-")
    src, sink, ck, aside = (os.path.join(base, x) for x in ("src", "sink", "ck", "aside"))
    parts = [spark.createDataFrame(rows[i:i + 1], schema).coalesce(1) for i in range(len(rows))] if files else [spark.createDataFrame(rows, schema)]
    for part in parts:
        part.write.mode("append").parquet(src)
    table = parts[0].schema
    jobs.start_hourly_turnover(spark, src, table, bets, sink, ck, max_files=files).awaitTermination()
    got = jobs.latest_totals(spark, sink, "market_id", "hour").orderBy("hour", "market_id").collect()
    assert [(r.market_id, str(r.hour), r.bets, r.staked) for r in got] == [
        (0, "2026-05-01 10:00:00", 2, 0.2), (1, "2026-05-02 10:00:00", 1, 0.1), (1, "2026-05-09 10:00:00", 1, 0.1)]
    jobs.start_set_aside(spark, src, table, bets, aside, f"{ck}_aside").awaitTermination()
    assert {r.message_id: r.reason for r in spark.read.parquet(aside).collect()} == {
        2: "no valid placement time", 4: "arrived before the placement", 7: "arrived over 24 hours late", 8: "unknown bet"}

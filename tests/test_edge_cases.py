"""Bad and unusual input: each case is reported, rejected or handled as documented."""

import pytest
from pyspark.sql import functions as F

from betlake.operators import normalize
from betlake.operators.analytics import store_event_times
from betlake.operators.staging import UNCAPPED, stage_feed
from betlake.sources import tables as T
from tests.golden import ACCOUNT_SCHEMA, FEED_SCHEMA


def _feed(spark, rows):
    # Made-up feed lines for the tests.
    full = [(i + 1, sport, 100 + i, "01-09-2014 16:00:00", desc, "01-09-2014 15:00", "Match Odds", None, 1, "Sel", 2.0,
             n, 10.0, None, None, win, "PE") for i, (sport, desc, n, win) in enumerate(rows)]
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_strata_memberships(spark):
    feed = _feed(spark, [(2, "Portuguese Soccer/A v B", 1, 1), (7, "Portuguese Soccer/C v D", 1, 1),
                         (0, "Portuguese Soccer/E v F", 1, 1), (1, None, 1, 1)])
    rows = {(r.feed_line, r.stratum): r.category for r in stage_feed(feed, UNCAPPED).collect()}
    assert rows == {(1, 0): "tennis", (1, 2): "tennis", (2, 0): None, (3, 0): None, (4, 1): "soccer"}


def test_null_description_gives_no_event_or_market(spark):
    staged = stage_feed(_feed(spark, [(1, None, 1, 1)]), UNCAPPED)
    assert normalize.build_events(staged).count() == 0
    assert normalize.market_name_concat(staged).count() == 0
    assert normalize.build_contracts(staged).count() == 1


def test_null_flags_count_as_zero_and_bad_flags_stop(spark):
    staged = stage_feed(_feed(spark, [(1, "X/A v B", 1, None), (1, "X/A v B", 1, None)]), UNCAPPED)
    staged = staged.withColumn("market_id", F.lit(5).cast("bigint")).withColumn("contract_id", F.col("feed_line"))
    winners = [r.winner for r in normalize.build_contracts(staged).collect()]
    assert sorted(winners) == [0, 1]
    bad = stage_feed(_feed(spark, [(1, "X/A v B", 1, 2)]), UNCAPPED)
    with pytest.raises(Exception, match="winner flag"):
        normalize.build_contracts(bad).collect()


def _store(spark):
    # Made-up store rows: an orphan bet, an account without a country, a null name and a long key.
    long_code = "X" * 300
    return {
        T.COUNTRIES: spark.createDataFrame([("PT", "Portugal"), (long_code, "Longland")], "id string, name string"),
        T.ACCOUNTS: spark.createDataFrame([(1, "a", "s", "1980-01-01", "0", "e", False, True, 1.0, None),
                                           (2, None, "s", "1980-01-01", "0", "e", False, True, 1.0, "PT")], ACCOUNT_SCHEMA),
        T.KYC_DOCUMENTS: spark.createDataFrame([(1, "Bill", "f.pdf", "True", 1)],
                                               "id bigint, type string, file string, approved string, userId bigint"),
        T.CATEGORIES: spark.createDataFrame([("soccer",)], "name string"),
        T.STORE_EVENTS: spark.createDataFrame([(1, "E", "2026-06-01 10:00:00", "TBD", "soccer")],
                                              "id bigint, name string, startTime string, endTime string, category string"),
        T.STORE_MARKETS: spark.createDataFrame([(10, 1, "M"), (10, 2, "M2")], "id bigint, event_id bigint, name string"),
        T.STORE_CONTRACTS: spark.createDataFrame([(1, 10, "C", 1)], "id bigint, market_id bigint, name string, winner int"),
        T.STORE_BETS: spark.createDataFrame([(1, 10, 1, 1, 2.0, 1.0, "BACK"), (2, 10, 9, 2, 2.0, 1.0, "LAY")],
                                            "id bigint, market_id bigint, contract_id bigint, user_id bigint, odd double, "
                                            "value double, type string"),
        T.STORE_TRADES: spark.createDataFrame([(1, 1, 2, 2.0, 2.0)],
                                              "id bigint, back_bet_id bigint, lay_bet_id bigint, odd double, value double"),
    }


def test_store_times_give_null_and_count(spark):
    times = store_event_times(_store(spark)[T.STORE_EVENTS]).collect()[0]
    assert str(times.start_time) == "2026-06-01 10:00:00" and times.end_time is None and times.bad_fields == 1


def test_feed_times_accept_unpadded_and_reject_bad_text(spark):
    feed = _feed(spark, [(1, "X/A v B", 1, 1)]).withColumn("scheduled_off", F.lit("1-9-2014 5:00"))
    events = normalize.build_events(stage_feed(feed, UNCAPPED)).collect()
    assert str(events[0].startTime) == "2014-09-01 05:00:00"
    bad = _feed(spark, [(1, "X/A v B", 1, 1)]).withColumn("scheduled_off", F.lit("soon"))
    with pytest.raises(Exception):
        normalize.build_events(stage_feed(bad, UNCAPPED)).collect()

"""The hand-worked normalization of a small invented feed."""

import math

import pytest

from betlake.operators import normalize
from betlake.operators.staging import stage_feed
from tests import golden


@pytest.fixture(scope="module")
def staged(spark):
    feed = spark.createDataFrame(golden.FEED, golden.FEED_SCHEMA)
    return stage_feed(feed).cache()


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame(golden.ACCOUNTS, golden.ACCOUNT_SCHEMA)


def test_staged_order_and_replacement(staged):
    rows = staged.orderBy("stratum", "feed_line").collect()
    assert [r.feed_line for r in rows] == golden.STAGED_ORDER
    by_line = {r.feed_line: r for r in rows}
    assert by_line[3].event == "Portuguese Soccer/Sporting Clube de Portugal v Braga"
    assert by_line[3].contract == "Sporting Clube de Portugal"
    assert by_line[8].event == "Friendly/Sp Lisbon v Lyon"
    assert sorted(r.name for r in normalize.build_categories(staged).collect()) == ["basket", "soccer", "tennis"]


def test_events(staged):
    got = {r.id: (r.name, str(r.startTime), str(r.endTime), r.category) for r in normalize.build_events(staged).collect()}
    assert got == golden.EVENTS


def test_markets(staged):
    events = normalize.build_events(staged)
    got = {(r.id, r.event_id): r.name for r in normalize.build_markets(staged, events).collect()}
    assert got == golden.MARKETS


def test_contracts_have_one_winner(staged):
    got = {(r.market_id, r.id): (r.name, r.winner) for r in normalize.build_contracts(staged).collect()}
    assert got == golden.CONTRACTS

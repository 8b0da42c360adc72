"""Reports by time of placement against their SQL, and cases worked out by hand."""

import datetime as dt

import pytest

from betlake.jobs import placement_jobs as P
from betlake.operators import placements
from tests.compare import compare_with_sql, data_dir, duck

CASES = [
    (P.account_betting_sessions, P.ACCOUNT_BETTING_SESSIONS_SQL),
    (P.account_daily_statement, P.ACCOUNT_DAILY_STATEMENT_SQL),
    (P.account_closing_price_edge, P.ACCOUNT_CLOSING_PRICE_EDGE_SQL),
]
BET = "id bigint, market_id bigint, contract_id bigint, user_id bigint, odd double, value double, type string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_report_matches_statement(spark, job, sql, folder):
    root = data_dir(folder)
    compare_with_sql(job(spark, root), duck(root), sql)


def _log(spark, *placed):
    return spark.createDataFrame(list(enumerate(placed, 1)), "bet_id bigint, placed_at string")


def test_half_an_hour_stays_in_a_session_and_a_second_more_does_not(spark):
    """Made-up bets of one account, over midnight."""
    bets = spark.createDataFrame([(i, 1 + i % 2, 1, 7, 2.0, 0.1, "BACK") for i in range(1, 6)], BET)
    log = _log(spark, "2026-05-01 23:40:00", "2026-05-02 00:10:00", "2026-05-02 00:40:01", "n/a", "2026-05-02 00:40:01")
    got = placements.betting_sessions(bets, log).orderBy("session_start").collect()
    at = dt.datetime
    assert [tuple(r) for r in got] == [
        (7, at(2026, 5, 1, 23, 40), at(2026, 5, 2, 0, 10), 2, 2, 0.2),
        (7, at(2026, 5, 2, 0, 40, 1), at(2026, 5, 2, 0, 40, 1), 2, 1, 0.2)]
    assert not placements.betting_sessions(bets.limit(0), log).collect()


def test_statement_settles_at_the_end_or_at_a_later_placement(spark):
    """Made-up bets: one settled on the next day, one placed after the end, one on a market without a result."""
    bets = spark.createDataFrame([(1, 1, 1, 7, 3.0, 10.0, "BACK"), (2, 1, 1, 7, 2.0, 4.0, "LAY"), (3, 2, 1, 7, 2.0, 5.0, "BACK")], BET)
    log = _log(spark, "2026-05-01 10:00:00", "2026-05-03 10:00:00", "2026-05-01 11:00:00")
    contracts = spark.createDataFrame([(1, 1, 1), (1, 1, None), (1, 2, None)], "id bigint, market_id bigint, winner int")
    markets = spark.createDataFrame([(1, 10), (2, 10)], "id bigint, event_id bigint")
    events = spark.createDataFrame([(10, "2026-05-02 01:00:00")], "id bigint, endTime string")
    got = placements.daily_statements(bets, log, contracts, markets, events).orderBy("day").collect()
    assert [tuple(r)[2:] for r in got] == [(2, 15.0, 0, 0.0, 0.0), (0, 0.0, 1, 20.0, 20.0), (1, 4.0, 1, -4.0, 16.0)]

"""Risk reports against their SQL, and an exposure worked out by hand."""

import pytest

from betlake.jobs import risk_jobs as R
from betlake.operators import risk
from tests.compare import compare_with_sql, data_dir, duck

CASES = [
    (R.account_open_exposure, R.ACCOUNT_OPEN_EXPOSURE_SQL),
    (R.account_pair_transfers, R.ACCOUNT_PAIR_TRANSFERS_SQL),
    (R.repeated_description_variants, R.REPEATED_DESCRIPTION_VARIANTS_SQL),
    (R.closing_price_calibration, R.CLOSING_PRICE_CALIBRATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_report_matches_statement(spark, job, sql, folder):
    root = data_dir(folder)
    compare_with_sql(job(spark, root), duck(root), sql)


def test_exposure_counts_the_worst_winner(spark):
    """Made-up bets: account 1 backs two of three contracts, account 2 lays one, account 3 bets on an ended market."""
    bets = spark.createDataFrame(
        [(1, 10, 1, 3.0, 10.0, "BACK"), (1, 10, 2, 2.0, 5.0, "BACK"), (2, 10, 1, 3.0, 10.0, "LAY"), (3, 20, 1, 2.0, 1.0, "BACK")],
        "user_id bigint, market_id bigint, contract_id bigint, odd double, value double, type string")
    contracts = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (3, 10), (1, 20)], "id bigint, market_id bigint")
    markets = spark.createDataFrame([(10, 100), (20, 200)], "id bigint, event_id bigint")
    events = spark.createDataFrame([(100, "TBD"), (200, "2026-01-01 00:00:00")], "id bigint, endTime string")
    got = {r.user_id: (r.open_bets, r.open_markets, r.exposure)
           for r in risk.account_open_exposure(bets, contracts, markets, events, "2026-07-01 00:00:00").collect()}
    assert got == {1: (2, 1, 15.0), 2: (1, 1, 20.0)}

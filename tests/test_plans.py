"""Physical plans: filters reach the scans, only needed columns are read, no Python in the data path."""

from betlake.jobs import feed_jobs, store_jobs
from betlake.operators.staging import UNCAPPED, stage_feed
from betlake.sources.tables import read_table
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_pushes_its_filters_into_the_scan(spark):
    plan = _plan(stage_feed(read_table(spark, data_dir("sf0.001"), "exchange_feed"), UNCAPPED))
    assert "PushedFilters: [IsNotNull(settled_date), IsNotNull(scheduled_off)]" in plan


def test_narrow_reports_read_only_their_columns(spark):
    plan = _plan(store_jobs.store_event_times(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,startTime:string,endTime:string>" in plan
    plan = _plan(feed_jobs.odds_band_histogram(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<sports_id:int,odds:double,number_bets:int,volume_matched:double>" in plan

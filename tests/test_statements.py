"""Every job with an SQL statement returns what DuckDB computes from the same tables."""

import pytest
from betlake.jobs import statements as S
from tests.compare import compare_with_sql, data_dir, duck


def test_large_caps_take_the_same_rows_as_sql(spark):
    from betlake.operators.staging import Caps, stage_feed
    from betlake.sources.tables import read_table
    root = data_dir("sf0.01")
    caps = Caps(portuguese=1500, soccer=3000, tennis=2000, basket=1200)
    staged = stage_feed(read_table(spark, root, "exchange_feed"), caps)
    sql = (S.FEED_STAGING_SQL.replace("rn <= 350", "rn <= 1500").replace("1000 - (", "3000 - (")
           .replace("WHERE stratum IN (2, 3) AND rn <= 1000",
                    "WHERE (stratum = 2 AND rn <= 2000) OR (stratum = 3 AND rn <= 1200)"))
    compare_with_sql(staged, duck(root), sql)

"""Caps per stratum, picks among tied rows, batched commits and components of long chains."""

import itertools

import pytest
from pyspark.sql import functions as F

from betlake.operators import graph
from betlake.operators.normalize import repair_winners
from betlake.operators.staging import Caps, stage_feed
from betlake.session import write_table

FEED = ("feed_line bigint, sports_id int, event_id bigint, settled_date string, full_description string, scheduled_off string, "
        "event string, dt_actual_off string, selection_id bigint, selection string, odds double, number_bets int, "
        "volume_matched double, latest_taken string, first_taken string, win_flag int, in_play string")


@pytest.fixture(scope="module")
def feed(spark):
    rows = []
    for i in range(120):
        portuguese = i % 5 == 0
        rows.append((i, [1, 2, 7522][i % 3], i, "01-06-2026 12:00:00", "Portuguese Soccer/A v B" if portuguese else "Cup/A v B",
                     "01-06-2026 10:00", "Match Odds", None, 1, "A", 2.0, 1, 5.0, None, None, 1, "PE"))
    return spark.createDataFrame(rows, FEED).cache()


def expected_lines(feed_rows, caps):
    strata = {s: [] for s in range(4)}
    for r in feed_rows:
        if r.full_description.startswith("Portuguese"):
            strata[0].append(r.feed_line)
        if r.sports_id == 1 and not r.full_description.startswith("Portuguese"):
            strata[1].append(r.feed_line)
        if r.sports_id in (2, 7522):
            strata[2 if r.sports_id == 2 else 3].append(r.feed_line)
    cut = lambda rows, n: rows if n is None else rows[:n]
    soccer = cut([(0, x) for x in cut(strata[0], caps.portuguese)] + [(1, x) for x in cut(strata[1], caps.soccer)], caps.soccer)
    return sorted(soccer + [(2, x) for x in cut(strata[2], caps.tennis)] + [(3, x) for x in cut(strata[3], caps.basket)])


@pytest.mark.parametrize("caps", [Caps(*c) for c in itertools.product([None, 3], [None, 7], [None, 5], [None, 50]) if any(c)])
def test_uncapped_strata_keep_every_row(feed, caps):
    got = sorted((r.stratum, r.feed_line) for r in stage_feed(feed, caps).select("stratum", "feed_line").collect())
    assert got == expected_lines(sorted(feed.collect()), caps)


def test_winner_of_repeated_keys_does_not_depend_on_input_order(spark):
    rows = [(1, 9, "b", 0), (1, 9, "a", 0), (1, 9, None, 0), (2, 9, "c", 0)]
    tables = [sorted(map(str, repair_winners(spark.createDataFrame(r, "id bigint, market_id bigint, name string, winner int").coalesce(1)).collect()))
              for r in itertools.permutations(rows)]
    assert all(t == tables[0] for t in tables)


def test_chain_of_a_thousand_accounts_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(5000, 5000), (None, 3)], "src bigint, dst bigint")
    got = {tuple(r)[1:] for r in graph.connected_components(edges).collect()}
    assert got == {(0, 1001), (5000, 1)}


def test_failed_write_leaves_the_old_table(spark):
    write_table(spark.range(3), "kept_table")
    with pytest.raises(Exception):
        write_table(spark.range(3).select(F.raise_error(F.lit("stop")).cast("bigint").alias("id")), "kept_table")
    assert spark.table("exchange.kept_table").count() == 3

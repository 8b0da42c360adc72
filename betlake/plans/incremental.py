"""Merging a newly delivered part of the feed into the normalized tables.

Ids already given never change.  Events, markets and contracts that the new
lines touch are built again from all their staged lines; the others stay as
they are.  Trades and bets are only ever added.

A table of price levels records which trade ids each level has.  It is written
before the trades and bets, which then catch up with it, and the new staged
lines are recorded last.  So a merge that stopped part-way is completed by
running it again, and a delivery merged before adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betlake.operators import normalize, trades
from betlake.operators.merge import upsert
from betlake.plans.normalization import NORMALIZED_TABLES
from betlake.session import database, write_table

POSITION = ["stratum", "feed_line"]


def _largest(df: DataFrame, column: str = "id") -> int:
    return df.agg(F.max(column)).first()[0] or 0


def merge_delivery(delivery: DataFrame, accounts: DataFrame, seed: int = normalize.DEFAULT_SEED, db: str | None = None,
                   prefix: str = "") -> DataFrame:
    """Merge staged rows into the tables of an earlier normalization run.

    Afterwards the tables hold what a run over all lines would give, apart
    from numbering and drawn accounts.  New events continue the numbering in
    name order and new trades in staged order.  Returns (table_name,
    kept_rows, added_rows).
    """
    spark = delivery.sparkSession
    db = database(spark, db)

    def stored(name: str) -> DataFrame:
        return spark.table(f"`{db}`.`{prefix}{name}`")

    def append(df: DataFrame, name: str) -> None:
        df.select(*stored(name).columns).write.insertInto(f"`{db}`.`{prefix}{name}`")

    before = {name: stored(name).count() for name in NORMALIZED_TABLES}
    levels, history = stored("price_level"), stored("staged_feed")
    fresh = write_table(delivery.join(history.select(*POSITION), POSITION, "left_anti"), f"{prefix}delivered_feed", db)
    lines = history.unionByName(fresh)

    def touched(*key: str) -> DataFrame:
        """All staged lines that share ``key`` with a new one."""
        return lines.join(fresh.select(*key).distinct(), list(key), "left_semi")

    def merge(built: DataFrame, name: str, *key: str) -> DataFrame:
        return write_table(upsert(stored(name), built, list(key)), f"{prefix}{name}", db)

    merge(normalize.build_categories(fresh), "category", "name")
    known = stored("event").select("name", "id")
    values = normalize.event_values(touched("event"))
    added = normalize.number_events(values.join(known, "name", "left_anti"), after=_largest(known))
    events = merge(values.join(known, "name").unionByName(added), "event", "id")
    merge(normalize.build_markets(touched("event", "market_id"), events), "market", "id", "event_id")
    merge(normalize.build_contracts(touched("market_id"), seed), "contract", "id", "market_id")

    same_level = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in trades.LEVEL_KEY]
    unseen = trades.price_levels(fresh).alias("new").join(levels.alias("old"), same_level, "left_anti")
    last = levels.agg(F.sum("number_trades")).first()[0] or 0
    levels = write_table(levels.unionByName(trades.number_levels(unseen, after=last)), f"{prefix}price_level", db)
    expanded = write_table(trades.expand_levels(levels.where(F.col("before") >= min(_largest(stored("trade")), _largest(stored("bet")) // 2))),
                           f"{prefix}trade_levels", db)
    append(expanded.where(F.col("id") > _largest(stored("trade"))), "trade")
    append(trades.draw_bets(expanded.where(F.col("lay_bet_id") > _largest(stored("bet"))), accounts, seed), "bet")
    append(fresh, "staged_feed")

    rows = [(name, before[name], stored(name).count() - before[name]) for name in NORMALIZED_TABLES]
    return spark.createDataFrame(rows, "table_name string, kept_rows bigint, added_rows bigint")

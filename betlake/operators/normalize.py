"""Normalizing staged feed rows into category, event, market and contract tables.

Staged order is (stratum, feed_line).  Every "first" choice takes the
earliest staged position; Spark's ``first`` promises no such thing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betlake.functions.keys import dense_ids, seeded_hash
from betlake.functions.scalars import FEED_END_FORMAT, FEED_START_FORMAT, parse_ntz

DEFAULT_SEED = 42


# The stratum of a packed position lies above the bits of the line.
LINE_BITS = 60


def staged_position() -> Column:
    """Staged position of a row as one number, so that Spark finds the earliest by hash aggregation, without a sort."""
    return F.shiftleft(F.col("stratum").cast("bigint"), LINE_BITS) + F.col("feed_line")


def build_categories(staged: DataFrame) -> DataFrame:
    """Distinct non-null categories of the staged rows."""
    return staged.select(F.col("category").alias("name")).where(F.col("name").isNotNull()).distinct()


def _event_tuples(staged: DataFrame) -> DataFrame:
    """Distinct (category, event, start, end) tuples with a non-null event.

    De-duplicating first collapses repeated lines, so each tuple votes once;
    the partial aggregation also shrinks a hot event before any shuffle.
    """
    return (staged.where(F.col("event").isNotNull())
            .select("category", "event", "start_time", "end_time").distinct())


def _event_category_votes(staged: DataFrame) -> DataFrame:
    """Per (event, category): tuple count and the time span of those tuples."""
    return (_event_tuples(staged)
            .groupBy("event", "category")
            .agg(F.count(F.lit(1)).alias("votes"),
                 F.min(parse_ntz("start_time", FEED_START_FORMAT)).alias("first_start"),
                 F.max(parse_ntz("end_time", FEED_END_FORMAT)).alias("last_end")))


def event_time_span(staged: DataFrame) -> DataFrame:
    """Earliest start and latest settlement per staged event name."""
    return (staged.where(F.col("event").isNotNull())
            .groupBy("event")
            .agg(F.min(parse_ntz("start_time", FEED_START_FORMAT)).alias("first_start"),
                 F.max(parse_ntz("end_time", FEED_END_FORMAT)).alias("last_end")))


def _ranked_votes(staged: DataFrame) -> DataFrame:
    """Per event: time span and its categories' votes, most votes first, ties by smallest text.

    An event has at most one row per category value, so gathering its vote
    rows is bounded by the number of categories.
    """
    votes = _event_category_votes(staged)
    ballot = F.when(F.col("category").isNotNull(),
                    F.struct((-F.col("votes")).alias("neg_votes"), F.col("category").alias("category")))
    return (votes.groupBy("event")
            .agg(F.min("first_start").alias("first_start"), F.max("last_end").alias("last_end"),
                 F.array_sort(F.collect_list(ballot)).alias("_ballots")))


def event_category_mode(staged: DataFrame) -> DataFrame:
    """Most voted category per event, its vote count and whether another category tied."""
    ranked = _ranked_votes(staged)
    top = F.try_element_at(F.col("_ballots"), F.lit(1))
    second = F.try_element_at(F.col("_ballots"), F.lit(2))
    return ranked.select(
        "event", top["category"].alias("category"),
        F.coalesce(-top["neg_votes"], F.lit(0)).cast("bigint").alias("votes"),
        F.coalesce((F.size("_ballots") > 1) & (second["neg_votes"] == top["neg_votes"]), F.lit(False)).alias("tied"))


def event_values(staged: DataFrame) -> DataFrame:
    """Name, time span and most voted category of every staged event."""
    return _ranked_votes(staged).select(
        F.col("event").alias("name"), F.col("first_start").alias("startTime"), F.col("last_end").alias("endTime"),
        F.try_element_at(F.col("_ballots"), F.lit(1))["category"].alias("category"))


def number_events(events: DataFrame, after: int = 0) -> DataFrame:
    """Events with surrogate ids in name order, from ``after + 1``."""
    return dense_ids(events, ["name"], id_col="id", start=after + 1).select("id", "name", "startTime", "endTime", "category")


def build_events(staged: DataFrame) -> DataFrame:
    """Event table: surrogate id in name order, time span and most voted category."""
    return number_events(event_values(staged))


def market_name_concat(staged: DataFrame, separator: str = "") -> DataFrame:
    """Per (event, market_id): distinct names joined in order of first staged position.

    The first aggregation collapses a market's lines to one row per distinct
    name; the second gathers those few names per market (null names are
    skipped by the collection, so a market with only null names keeps its row).
    """
    firsts = (staged.where(F.col("event").isNotNull() & F.col("market_id").isNotNull())
              .groupBy("event", "market_id", "market")
              .agg(F.min(staged_position()).alias("_first")))
    named = F.when(F.col("market").isNotNull(), F.struct(F.col("_first"), F.col("market")))
    joined = firsts.groupBy("event", "market_id").agg(F.array_sort(F.collect_list(named)).alias("_names"))
    return joined.select(
        "event", "market_id",
        F.when(F.size("_names") > 0, F.array_join(F.transform("_names", lambda x: x["market"]), separator)).alias("name"),
        F.size("_names").cast("int").alias("names"))


def build_markets(staged: DataFrame, events: DataFrame) -> DataFrame:
    """Market table: one row per (event, market_id), with the event's surrogate id.

    A market id under two event names gives two rows; the key check reports it.
    """
    names = market_name_concat(staged)
    ids = events.select(F.col("name").alias("event"), F.col("id").alias("event_id"))
    return (names.join(ids, "event", "left")
            .select(F.col("market_id").alias("id"), F.col("event_id").cast("bigint").alias("event_id"), "name"))


def contract_first_values(staged: DataFrame) -> DataFrame:
    """Per (market_id, contract_id): first non-null name and first non-null winner flag.

    The first aggregation collapses a contract's lines to one row per distinct
    name and flag; the second chooses among those few.
    """
    firsts = (staged.where(F.col("market_id").isNotNull() & F.col("contract_id").isNotNull())
              .groupBy("market_id", "contract_id", "contract", "winner").agg(F.min(staged_position()).alias("_first")))
    return (firsts.groupBy("market_id", "contract_id")
            .agg(F.min_by(F.col("contract"), F.when(F.col("contract").isNotNull(), F.col("_first"))).alias("name"),
                 F.min_by(F.col("winner"), F.when(F.col("winner").isNotNull(), F.col("_first"))).alias("winner")))


def invalid_winner_markets(first_values: DataFrame) -> DataFrame:
    """Markets whose first winner flags (null as 0) do not sum to one."""
    return (first_values.groupBy("market_id")
            .agg(F.sum(F.coalesce(F.col("winner"), F.lit(0))).cast("bigint").alias("winners"),
                 F.count(F.lit(1)).cast("bigint").alias("contracts"))
            .where(F.col("winners") != 1))


def checked_flag(flag):
    """Null counts as 0; any value other than 0 or 1 stops the job."""
    f = F.coalesce(flag, F.lit(0))
    return F.when(f.isin(0, 1), f).otherwise(
        F.raise_error(F.concat(F.lit("winner flag outside 0/1: "), f.cast("string")))).cast("int")


def repair_winners(contracts: DataFrame, seed: int = DEFAULT_SEED, market: str = "market_id",
                   contract: str = "id", winner: str = "winner") -> DataFrame:
    """Give every market exactly one winner, leaving markets with exactly one untouched.

    With no flagged row the winner is a seeded pick among all rows; with
    several, a seeded pick among the flagged ones.  Rows that repeat a key are
    told apart by their other columns, so the order of the input plays no part.
    The window partitions by market, whose rows are a market's contracts only.
    """
    flag = checked_flag(F.col(winner))
    by_market = Window.partitionBy(market)
    pick = Window.partitionBy(market).orderBy(
        F.desc("_flag"), seeded_hash(seed, "winner", F.col(market), F.col(contract)), F.col(contract),
        *[F.col(c) for c in sorted(contracts.columns) if c not in (market, contract)])
    out = (contracts.withColumn("_flag", flag)
           .withColumn("_sum", F.sum("_flag").over(by_market))
           .withColumn("_pick", F.row_number().over(pick)))
    repaired = F.when(F.col("_sum") == 1, F.col("_flag")).otherwise(F.when(F.col("_pick") == 1, 1).otherwise(0))
    return out.withColumn(winner, repaired.cast("int")).drop("_flag", "_sum", "_pick")


def build_contracts(staged: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Contract table: first non-null name and exactly one winner per market."""
    firsts = contract_first_values(staged).withColumnRenamed("contract_id", "id")
    return repair_winners(firsts, seed).select("id", "market_id", "name", "winner")

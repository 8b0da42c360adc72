"""Jobs over the raw exchange feed and the accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.functions.scalars import flatten_newlines
from betlake.operators import analytics, model, normalize, trades
from betlake.operators.staging import DEFAULT_CAPS, UNCAPPED, quarantine_feed, stage_feed
from betlake.plans.normalization import run_capped_normalization, run_normalization
from betlake.session import write_table
from betlake.sources.tables import ACCOUNTS, FEED, read_table


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return stage_feed(_feed(spark, root), UNCAPPED)


def feed_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staged feed with the default caps: 350 Portuguese soccer, 1,000 per sport."""
    return write_table(stage_feed(_feed(spark, root), DEFAULT_CAPS), "staged_feed_capped")


def feed_staging_uncapped(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every stratum, the input of the normalization jobs."""
    return write_table(_staged(spark, root), "staged_feed")


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines staging leaves out, with the first reason."""
    return write_table(quarantine_feed(_feed(spark, root)), "feed_quarantine")


def category_build(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sport categories of the staged feed, written as ``category``."""
    return write_table(normalize.build_categories(_staged(spark, root)), "category")


def event_build(spark: SparkSession, root: str) -> DataFrame:
    """Event table: one row per staged event name with id, time span and most voted category."""
    return write_table(normalize.build_events(_staged(spark, root)), "event")


def market_build(spark: SparkSession, root: str) -> DataFrame:
    """Market table: one row per staged (event, market id) with names joined in file order."""
    # Staging is a single map-only scan, cheaper to repeat than to write for two readers.
    staged = _staged(spark, root)
    events = write_table(normalize.build_events(staged), "event")
    return write_table(normalize.build_markets(staged, events), "market")


def contract_build(spark: SparkSession, root: str) -> DataFrame:
    """Contract table: first non-null name per market and selection, one winner per market."""
    return write_table(normalize.build_contracts(_staged(spark, root)), "contract")


def trade_build(spark: SparkSession, root: str) -> DataFrame:
    """Trade table: every distinct staged price level expanded into equal trades with consecutive ids."""
    expanded = write_table(trades.expand_trades(_staged(spark, root)), "trade_levels")
    return write_table(trades.trade_table(expanded), "trade")


def bet_build(spark: SparkSession, root: str) -> DataFrame:
    """Bet table: a BACK and a LAY bet per trade, placed by two different eligible accounts."""
    expanded = write_table(trades.expand_trades(_staged(spark, root)), "trade_levels")
    return write_table(trades.draw_bets(expanded, read_table(spark, root, ACCOUNTS)), "bet")


def event_category_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most voted category of each staged event, its votes and whether another category tied."""
    return normalize.event_category_mode(_staged(spark, root))


def event_time_span(spark: SparkSession, root: str) -> DataFrame:
    """Earliest start and latest settlement per staged event name."""
    return normalize.event_time_span(_staged(spark, root))


def market_name_concat(spark: SparkSession, root: str) -> DataFrame:
    """Each staged market's distinct names joined in order of first appearance, with their count."""
    return normalize.market_name_concat(_staged(spark, root))


def contract_first_values(spark: SparkSession, root: str) -> DataFrame:
    """First non-null contract name and winner flag per staged market and selection."""
    return normalize.contract_first_values(_staged(spark, root))


def feed_invalid_winner_markets(spark: SparkSession, root: str) -> DataFrame:
    """Staged markets whose contracts' first winner flags do not sum to one."""
    return normalize.invalid_winner_markets(normalize.contract_first_values(_staged(spark, root)))


def feed_transaction_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged price levels with their first staged position and line count."""
    return trades.price_levels(_staged(spark, root))


def volume_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per market: matched volume of the price levels against that of its trades and bets."""
    staged = _staged(spark, root)
    expanded = write_table(trades.expand_trades(staged), "trade_levels")
    bets = trades.draw_bets(expanded, read_table(spark, root, ACCOUNTS))
    return trades.volume_reconciliation(staged, expanded, bets)


def feed_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Whole normalization run over the uncapped staged feed; returns the written tables' row counts."""
    return run_normalization(_feed(spark, root), read_table(spark, root, ACCOUNTS))


def feed_normalization_capped(spark: SparkSession, root: str) -> DataFrame:
    """Normalization run over the feed staged with its default caps; returns row counts."""
    return run_capped_normalization(_feed(spark, root), read_table(spark, root, ACCOUNTS))


def eligible_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts allowed to bet: approved and not self-excluded."""
    return trades.eligible_accounts(read_table(spark, root, ACCOUNTS)).select("id", "name", "countryId", "balance")


def address_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Account addresses on one line: every line break becomes a space."""
    return read_table(spark, root, ACCOUNTS).select("id", flatten_newlines("address").alias("address"))


def duplicate_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Groups of feed lines equal in every column but the line number."""
    return analytics.duplicate_feed_lines(_feed(spark, root))


def market_two_events(spark: SparkSession, root: str) -> DataFrame:
    """Feed market ids filed under more than one event description, exactly and after normalizing."""
    return analytics.market_two_events(_feed(spark, root))


def in_play_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each event's distinct matched volume traded in play."""
    return analytics.in_play_share(_feed(spark, root))


def odds_band_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Lines, trades and matched volume per sport and price band."""
    return analytics.odds_band_histogram(_feed(spark, root))


def market_overround(spark: SparkSession, root: str) -> DataFrame:
    """Book percentage of each feed market from volume-weighted selection prices."""
    return analytics.market_overround(_feed(spark, root))


def late_settled_markets(spark: SparkSession, root: str) -> DataFrame:
    """Feed markets settled more than a day after their scheduled start."""
    return analytics.late_settled_markets(_feed(spark, root))


def approx_odds_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of feed prices per sport."""
    return analytics.approx_odds_quantiles(_feed(spark, root))


def winner_probability_model(spark: SparkSession, root: str) -> DataFrame:
    """Learnt chance of winning of every held-out selection."""
    return model.winner_probabilities(_feed(spark, root)).drop("baseline")


def schedule_drift_markets(spark: SparkSession, root: str) -> DataFrame:
    """Feed markets whose actual start is more than 15 minutes off the scheduled start."""
    return analytics.schedule_drift_markets(_feed(spark, root))

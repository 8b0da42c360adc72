"""Reading the exchange's input tables from a folder of parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED = "exchange_feed"
ACCOUNTS = "accounts"
KYC_DOCUMENTS = "kyc_documents"
COUNTRIES = "countries"
LOCALE_QUOTAS = "locale_quotas"
CATEGORIES = "categories"
STORE_EVENTS = "store_events"
STORE_MARKETS = "store_markets"
STORE_CONTRACTS = "store_contracts"
STORE_BETS = "store_bets"
STORE_TRADES = "store_trades"
BET_LOG = "bet_log"

# Columns of the feed as it is delivered, without line numbers.
FEED_COLUMNS = """sports_id int, event_id bigint, settled_date string, full_description string, scheduled_off string, event string,
    dt_actual_off string, selection_id bigint, selection string, odds double, number_bets int, volume_matched double,
    latest_taken string, first_taken string, win_flag int, in_play string"""

INPUT_TABLES = [FEED, ACCOUNTS, KYC_DOCUMENTS, COUNTRIES, LOCALE_QUOTAS, CATEGORIES,
                STORE_EVENTS, STORE_MARKETS, STORE_CONTRACTS, STORE_BETS, STORE_TRADES]

# The nine tables a store refresh loads, with the name each gets in the database.
STORE_TARGETS = {
    COUNTRIES: "country", ACCOUNTS: "user", KYC_DOCUMENTS: "document", CATEGORIES: "category",
    STORE_EVENTS: "event", STORE_MARKETS: "market", STORE_CONTRACTS: "contract",
    STORE_BETS: "bet", STORE_TRADES: "trade",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def read_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def store_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine tables of the relational store, keyed by input name."""
    return read_tables(spark, root, list(STORE_TARGETS))

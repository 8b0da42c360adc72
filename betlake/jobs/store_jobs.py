"""Jobs over the relational store snapshot: checks, repairs and store reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from betlake.operators import analytics, graph, normalize, quality, wide
from betlake.sources import tables as T
from betlake.sources.tables import read_table, store_tables


def store_invalid_winner_markets(spark: SparkSession, root: str) -> DataFrame:
    """Store markets without exactly one winning contract."""
    return analytics.store_invalid_winner_markets(read_table(spark, root, T.STORE_CONTRACTS))


def store_winner_repair(spark: SparkSession, root: str) -> DataFrame:
    """Store contracts repaired to exactly one winner per market."""
    contracts = read_table(spark, root, T.STORE_CONTRACTS)
    return normalize.repair_winners(contracts).select("id", "market_id", "name", "winner")


def store_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Store event times parsed, null for bad text, with the number of bad fields."""
    return analytics.store_event_times(read_table(spark, root, T.STORE_EVENTS))


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated primary keys of the nine store tables."""
    return quality.primary_key_violations(store_tables(spark, root))


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Store rows whose non-null references point to no parent row."""
    return quality.foreign_key_violations(store_tables(spark, root))


def column_check(spark: SparkSession, root: str) -> DataFrame:
    """Required-value and length violations per column of the store tables."""
    return quality.column_violations(store_tables(spark, root))


def self_matched_trades(spark: SparkSession, root: str) -> DataFrame:
    """Store trades whose two legs were placed by the same account."""
    return analytics.self_matched_trades(read_table(spark, root, T.STORE_TRADES), read_table(spark, root, T.STORE_BETS))


def ineligible_account_bets(spark: SparkSession, root: str) -> DataFrame:
    """Store bets placed by unknown, excluded or unapproved accounts."""
    return analytics.ineligible_account_bets(read_table(spark, root, T.STORE_BETS), read_table(spark, root, T.ACCOUNTS))


def market_liquidity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per store market: trades, value, price range and value-weighted price."""
    return analytics.market_liquidity_profile(read_table(spark, root, T.STORE_TRADES),
                                              read_table(spark, root, T.STORE_BETS))


def counterparty_components(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped into rings connected by trading against each other."""
    edges = graph.trade_edges(read_table(spark, root, T.STORE_TRADES), read_table(spark, root, T.STORE_BETS))
    return graph.connected_components(edges)


def approx_distinct_bettors_per_market(spark: SparkSession, root: str) -> DataFrame:
    """Bets and an estimated distinct-bettor count per store market."""
    return analytics.approx_distinct_bettors(read_table(spark, root, T.STORE_BETS))


def kyc_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Approved accounts holding no approved identity document."""
    return analytics.kyc_consistency(read_table(spark, root, T.ACCOUNTS), read_table(spark, root, T.KYC_DOCUMENTS))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every input table."""
    return analytics.table_row_counts({name: read_table(spark, root, name) for name in T.INPUT_TABLES})


def account_country_view(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with their country name, as the wide table sees them."""
    view = wide.account_country_view(read_table(spark, root, T.ACCOUNTS), read_table(spark, root, T.COUNTRIES))
    return view.select("user_id", "user_name", "date_of_birth", "country_id", "country_name")


def contract_hierarchy_view(spark: SparkSession, root: str) -> DataFrame:
    """Category, event, market and contract chain of the store."""
    chain = wide.contract_hierarchy(read_table(spark, root, T.CATEGORIES), read_table(spark, root, T.STORE_EVENTS),
                                    read_table(spark, root, T.STORE_MARKETS), read_table(spark, root, T.STORE_CONTRACTS),
                                    parse_times=False)
    return chain.select("category_name", "event_id", "event_name", "market_id", "market_name", "contract_id",
                        "contract_name", "winner")


def market_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Per store market: bets, stake and settled profit of BACK and LAY bets."""
    return analytics.market_settlement(read_table(spark, root, T.STORE_BETS), read_table(spark, root, T.STORE_CONTRACTS))

"""Reports over the wide table, the store and the raw feed.

Money sums are exact decimal sums rounded to 6 places, so results do not
depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betlake.functions.joins import skew_aware_join
from betlake.functions.scalars import (FEED_END_FORMAT, FEED_START_FORMAT, STORE_TIME_FORMAT, exact_sum,
                                       try_parse_ntz)

FEED_LINE_COLUMNS_BUT_NUMBER = [
    "sports_id", "event_id", "settled_date", "full_description", "scheduled_off", "event", "dt_actual_off",
    "selection_id", "selection", "odds", "number_bets", "volume_matched", "latest_taken", "first_taken",
    "win_flag", "in_play",
]

# Price bands of the odds histogram: label and inclusive lower bound.
ODDS_BANDS = [("1.01-1.99", None), ("2-2.99", 2.0), ("3-4.99", 3.0), ("5-9.99", 5.0),
              ("10-19.99", 10.0), ("20-49.99", 20.0), ("50+", 50.0)]


# ---------------------------------------------------------------- wide table

def volume_by_category(wide: DataFrame) -> DataFrame:
    return (wide.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("bets"), F.countDistinct("trade_id").alias("trades"),
                 F.countDistinct("user_id").alias("accounts"), exact_sum("bet_value").alias("volume")))


def _top(df: DataFrame, order, n: int, rank_col: str = "rank") -> DataFrame:
    top = df.orderBy(*order).limit(n)
    # The window only sees the n rows kept by the limit.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_events_by_volume(wide: DataFrame, n: int = 100) -> DataFrame:
    per_event = (wide.groupBy("event_id", "event_name", "category_name")
                 .agg(F.sum(F.col("bet_value").cast("decimal(38,12)")).alias("_vol"),
                      F.count(F.lit(1)).alias("bets")))
    top = _top(per_event, [F.desc("_vol"), F.asc("event_id")], n)
    return top.select("rank", "event_id", "event_name", "category_name",
                      F.round("_vol", 6).cast("double").alias("volume"), "bets")


def top_markets_by_volume(wide: DataFrame, n: int = 100) -> DataFrame:
    per_market = (wide.groupBy("market_id", "event_id")
                  .agg(F.min("market_name").alias("market_name"),
                       F.sum(F.col("bet_value").cast("decimal(38,12)")).alias("_vol"),
                       F.countDistinct("trade_id").alias("trades")))
    top = _top(per_market, [F.desc("_vol"), F.asc("market_id"), F.asc("event_id")], n)
    return top.select("rank", "market_id", "event_id", "market_name",
                      F.round("_vol", 6).cast("double").alias("volume"), "trades")


def account_turnover(wide: DataFrame) -> DataFrame:
    def stake(kind):
        return F.coalesce(exact_sum(F.when(F.col("bet_type") == kind, F.col("bet_value"))), F.lit(0.0))
    return (wide.groupBy("user_id")
            .agg(F.first("user_name").alias("user_name"), F.first("country_id").alias("country_id"),
                 F.count(F.lit(1)).alias("bets"), stake("BACK").alias("back_stake"), stake("LAY").alias("lay_stake"),
                 F.countDistinct("market_id").alias("markets")))


def country_turnover(wide: DataFrame) -> DataFrame:
    return (wide.groupBy("country_id", "category_name")
            .agg(F.first("country_name").alias("country_name"), F.countDistinct("user_id").alias("accounts"),
                 F.count(F.lit(1)).alias("bets"), exact_sum("bet_value").alias("volume")))


def bet_result(odd, value, kind, winner):
    """Profit (positive) or loss (negative) of a settled bet; null when unsettled."""
    back = F.when(winner == 1, value * (odd - 1)).otherwise(-value)
    lay = F.when(winner == 0, value).otherwise(-value * (odd - 1))
    return F.when(winner.isNull(), F.lit(None)).when(kind == "BACK", back).when(kind == "LAY", lay)


def account_settlement_pnl(wide: DataFrame) -> DataFrame:
    dec = "decimal(38,12)"
    result = bet_result(F.col("bet_odd").cast(dec), F.col("bet_value").cast(dec), F.col("bet_type"), F.col("winner"))
    return (wide.withColumn("_result", result)
            .groupBy("user_id")
            .agg(F.count_if(F.col("winner").isNotNull()).alias("settled_bets"),
                 F.count_if(F.col("winner").isNull()).alias("unsettled_bets"),
                 F.coalesce(F.round(F.sum("_result"), 6).cast("double"), F.lit(0.0)).alias("pnl")))


def daily_volume_by_category(wide: DataFrame) -> DataFrame:
    daily = (wide.where(F.col("start_time").isNotNull())
             .groupBy("category_name", F.to_date("start_time").alias("day"))
             .agg(F.sum(F.col("bet_value").cast("decimal(38,12)")).alias("_vol"), F.count(F.lit(1)).alias("bets")))
    # One row per (category, day): each window partition is one category's calendar.
    week = (Window.partitionBy("category_name").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return daily.select("category_name", "day", F.round("_vol", 6).cast("double").alias("volume"), "bets",
                        F.round(F.sum("_vol").over(week), 6).cast("double").alias("volume_7d"))


# ---------------------------------------------------------------- store

def store_event_times(events: DataFrame) -> DataFrame:
    start = try_parse_ntz("startTime", STORE_TIME_FORMAT)
    end = try_parse_ntz("endTime", STORE_TIME_FORMAT)
    return events.select("id", start.alias("start_time"), end.alias("end_time")).withColumn(
        "bad_fields", (F.col("start_time").isNull().cast("int") + F.col("end_time").isNull().cast("int")))


def store_invalid_winner_markets(contracts: DataFrame) -> DataFrame:
    return (contracts.groupBy("market_id")
            .agg(F.sum(F.coalesce(F.col("winner"), F.lit(0))).cast("bigint").alias("winners"),
                 F.count(F.lit(1)).alias("contracts"),
                 F.count_if(F.col("winner").isNull()).alias("null_flags"))
            .where(F.col("winners") != 1))


def bet_legs_of_trades(trades: DataFrame, bets: DataFrame) -> DataFrame:
    """Per trade with both bets present: back and lay user, back market and contract.

    Trades are unpivoted to their two bet ids and meet the bets in one join;
    the legs are folded back per trade by a grouping on the trade id.
    """
    legs = trades.select(F.col("id").alias("trade_id"), F.col("odd"), F.col("value"),
                         F.inline(F.array(F.struct(F.col("back_bet_id").alias("bet_id"), F.lit(True).alias("is_back")),
                                          F.struct(F.col("lay_bet_id").alias("bet_id"), F.lit(False).alias("is_back")))))
    b = bets.select(F.col("id").alias("bet_id"), "user_id", "market_id", "contract_id")
    joined = legs.join(b, "bet_id")
    return (joined.groupBy("trade_id")
            .agg(F.first("odd").alias("odd"), F.first("value").alias("value"),
                 F.max(F.when(F.col("is_back"), F.col("user_id"))).alias("back_user"),
                 F.max(F.when(~F.col("is_back"), F.col("user_id"))).alias("lay_user"),
                 F.max(F.when(F.col("is_back"), F.col("market_id"))).alias("market_id"),
                 F.max(F.when(F.col("is_back"), F.col("contract_id"))).alias("contract_id"),
                 F.count_if(F.col("is_back")).alias("_backs"), F.count_if(~F.col("is_back")).alias("_lays"))
            .where((F.col("_backs") > 0) & (F.col("_lays") > 0))
            .drop("_backs", "_lays"))


def self_matched_trades(trades: DataFrame, bets: DataFrame) -> DataFrame:
    legs = bet_legs_of_trades(trades, bets)
    return legs.where(F.col("back_user") == F.col("lay_user")).select(
        "trade_id", F.col("back_user").alias("user_id"), "market_id", "value")


def market_liquidity_profile(trades: DataFrame, bets: DataFrame) -> DataFrame:
    back = bets.select(F.col("id").alias("back_bet_id"), "market_id", "contract_id")
    joined = trades.join(back, "back_bet_id")
    dec = "decimal(38,12)"
    value = F.sum(F.col("value").cast(dec))
    weighted = F.sum(F.col("odd").cast(dec) * F.col("value").cast(dec))
    return (joined.groupBy("market_id")
            .agg(F.count(F.lit(1)).alias("trades"), F.countDistinct("contract_id").alias("contracts"),
                 value.alias("_v"), F.min("odd").alias("min_odd"), F.max("odd").alias("max_odd"), weighted.alias("_w"))
            .select("market_id", "trades", "contracts", F.round("_v", 6).cast("double").alias("value"),
                    "min_odd", "max_odd",
                    F.when(F.col("_v") != 0, F.col("_w").cast("double") / F.col("_v").cast("double")).alias("vwap_odd")))


def ineligible_account_bets(bets: DataFrame, accounts: DataFrame) -> DataFrame:
    acc = accounts.select(F.col("id").alias("user_id"), "excluded", "approved", F.lit(True).alias("_known"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_account"))
              .when(F.col("excluded"), F.lit("excluded"))
              .when(~F.col("approved"), F.lit("not_approved")))
    return (skew_aware_join(bets, acc, ["user_id"], bets, how="left")
            .select(F.col("id").alias("bet_id"), "user_id", reason.alias("reason"), "value")
            .where(F.col("reason").isNotNull()))


def kyc_consistency(accounts: DataFrame, documents: DataFrame) -> DataFrame:
    approved_doc = F.lower(F.trim(F.col("approved"))) == "true"
    per_user = (documents.groupBy(F.col("userId").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("documents"), F.count_if(approved_doc).alias("_approved")))
    return (accounts.where(F.col("approved")).select(F.col("id").alias("user_id"))
            .join(per_user, "user_id", "left")
            .where(F.coalesce(F.col("_approved"), F.lit(0)) == 0)
            .select("user_id", F.coalesce(F.col("documents"), F.lit(0)).cast("bigint").alias("documents")))


def approx_distinct_bettors(bets: DataFrame, exact_below: int = 200, rsd: float = 0.01) -> DataFrame:
    """Per market: exact bet count and a distinct-bettor estimate.

    A HyperLogLog++ sketch (mergeable, so it aggregates map-side) estimates
    every market; markets whose estimate is under ``exact_below`` are counted
    exactly from their distinct (market, account) pairs, which are few by
    construction.
    """
    est = (bets.groupBy("market_id")
           .agg(F.count(F.lit(1)).alias("bets"), F.approx_count_distinct("user_id", rsd).alias("_est")))
    small = est.where(F.col("_est") < exact_below).select("market_id")
    exact = (bets.where(F.col("user_id").isNotNull()).select("market_id", "user_id")
             .join(small, "market_id", "left_semi").distinct()
             .groupBy("market_id").agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, "market_id", "left")
            .select("market_id", "bets",
                    F.when(F.col("_est") < exact_below, F.coalesce(F.col("_exact"), F.lit(0)))
                    .otherwise(F.col("_est")).cast("double").alias("bettors")))


# ---------------------------------------------------------------- feed

def distinct_feed_lines(feed: DataFrame) -> DataFrame:
    """Feed lines with copies (equal in all columns but feed_line) collapsed."""
    return feed.select(*FEED_LINE_COLUMNS_BUT_NUMBER).distinct()


def duplicate_feed_lines(feed: DataFrame) -> DataFrame:
    return (feed.groupBy(*FEED_LINE_COLUMNS_BUT_NUMBER)
            .agg(F.min("feed_line").alias("first_line"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("first_line", "copies", F.col("event_id").alias("market_id"), "selection_id"))


def normalized_description(c):
    """Trimmed, lower-cased, with runs of spaces collapsed to one."""
    return F.lower(F.regexp_replace(F.trim(c), " +", " "))


def market_two_events(feed: DataFrame) -> DataFrame:
    descs = (feed.where(F.col("full_description").isNotNull())
             .select("event_id", "full_description").distinct())
    return (descs.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("descriptions"),
                 F.countDistinct(normalized_description(F.col("full_description"))).alias("normalized"))
            .where(F.col("descriptions") > 1)
            .select(F.col("event_id").alias("market_id"), "descriptions", "normalized"))


def in_play_share(feed: DataFrame) -> DataFrame:
    lines = distinct_feed_lines(feed).where(F.col("full_description").isNotNull())
    dec = "decimal(38,12)"
    return (lines.groupBy(F.col("full_description").alias("event"))
            .agg(F.sum(F.col("volume_matched").cast(dec)).alias("_t"),
                 F.sum(F.when(F.col("in_play") == "IP", F.col("volume_matched").cast(dec))).alias("_ip"))
            .select("event", F.round(F.coalesce("_t", F.lit(0)), 6).cast("double").alias("total"),
                    F.round(F.coalesce("_ip", F.lit(0)), 6).cast("double").alias("in_play"))
            .withColumn("share", F.when(F.col("total") != 0, F.col("in_play") / F.col("total"))))


def odds_band(odds):
    expr = F.lit(ODDS_BANDS[0][0])
    for label, lower in ODDS_BANDS[1:]:
        expr = F.when(odds >= lower, F.lit(label)).otherwise(expr)
    return expr


def odds_band_histogram(feed: DataFrame) -> DataFrame:
    return (feed.where(F.col("odds").isNotNull())
            .groupBy("sports_id", odds_band(F.col("odds")).alias("band"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("number_bets").cast("bigint").alias("trades"),
                 exact_sum("volume_matched").alias("volume")))


def market_overround(feed: DataFrame) -> DataFrame:
    dec = "decimal(38,12)"
    priced = distinct_feed_lines(feed).where(F.col("volume_matched") > 0)
    per_selection = (priced.groupBy("event_id", "selection_id")
                     .agg(F.sum(F.col("odds").cast(dec) * F.col("volume_matched").cast(dec)).alias("_w"),
                          F.sum(F.col("volume_matched").cast(dec)).alias("_v"))
                     .withColumn("price", F.col("_w").cast("double") / F.col("_v").cast("double")))
    return (per_selection.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("selections"), F.sum(1.0 / F.col("price")).alias("book"))
            .where(F.col("selections") >= 2)
            .select(F.col("event_id").alias("market_id"), "selections", "book"))


def late_settled_markets(feed: DataFrame, hours: float = 24.0) -> DataFrame:
    spans = (feed.groupBy("event_id")
             .agg(F.min(try_parse_ntz("scheduled_off", FEED_START_FORMAT)).alias("first_start"),
                  F.max(try_parse_ntz("settled_date", FEED_END_FORMAT)).alias("last_settled")))
    # Difference of wall-clock times, independent of the session time zone.
    lag = F.expr("timestampdiff(MICROSECOND, first_start, last_settled)") / 3.6e9
    return (spans.where(F.col("first_start").isNotNull() & F.col("last_settled").isNotNull())
            .select(F.col("event_id").alias("market_id"), "first_start", "last_settled", lag.alias("lag_hours"))
            .where(F.col("lag_hours") > hours))


def approx_odds_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sport: exact line count and approximate 50th, 90th and 99th percentile of odds.

    ``percentile_approx`` keeps a mergeable summary per group, so the
    aggregation combines map-side; rank error is at most ``1/accuracy`` of n.
    """
    q = F.percentile_approx("odds", [0.5, 0.9, 0.99], accuracy)
    return (feed.where(F.col("odds").isNotNull())
            .groupBy("sports_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("sports_id", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Audit table: one row per named table with its row count."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def market_settlement(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per market: bets, stake and the profit of BACK and LAY bets when settled.

    A contract key's flag is the largest of its rows' flags (null when all are
    null); bets on no known contract are left out.  Every matched trade puts
    its two legs in one market, so back_profit + lay_profit is 0 wherever all
    bets are settled: ``balanced`` flags that.
    """
    dec = "decimal(38,12)"
    flags = contracts.groupBy(F.col("id").alias("contract_id"), "market_id").agg(F.max("winner").alias("winner"))
    settled = bets.join(flags, ["contract_id", "market_id"])
    result = bet_result(F.col("odd").cast(dec), F.col("value").cast(dec), F.col("type"), F.col("winner"))
    per = (settled.withColumn("_r", result)
           .groupBy("market_id")
           .agg(F.count(F.lit(1)).alias("bets"), F.count_if(F.col("winner").isNull()).alias("unsettled_bets"),
                F.sum(F.col("value").cast(dec)).alias("_stake"),
                F.sum(F.when(F.col("type") == "BACK", F.col("_r"))).alias("_back"),
                F.sum(F.when(F.col("type") == "LAY", F.col("_r"))).alias("_lay")))
    back = F.coalesce(F.col("_back"), F.lit(0))
    lay = F.coalesce(F.col("_lay"), F.lit(0))
    return per.select("market_id", "bets", "unsettled_bets", F.round("_stake", 6).cast("double").alias("stake"),
                      F.round(back, 6).cast("double").alias("back_profit"),
                      F.round(lay, 6).cast("double").alias("lay_profit"),
                      (F.abs(back + lay) <= F.col("_stake") * F.lit(1e-6)).alias("balanced"))


def schedule_drift_markets(feed: DataFrame, minutes: float = 15.0) -> DataFrame:
    """Feed markets whose actual start differs from the scheduled start by more than ``minutes``.

    Per market the earliest scheduled start and the earliest actual start
    count; unparseable or missing times are ignored.
    """
    spans = (feed.groupBy("event_id")
             .agg(F.min(try_parse_ntz("scheduled_off", FEED_START_FORMAT)).alias("scheduled_start"),
                  F.min(try_parse_ntz("dt_actual_off", FEED_END_FORMAT)).alias("actual_start")))
    drift = F.expr("timestampdiff(SECOND, scheduled_start, actual_start)") / 60.0
    return (spans.where(F.col("scheduled_start").isNotNull() & F.col("actual_start").isNotNull())
            .select(F.col("event_id").alias("market_id"), "scheduled_start", "actual_start", drift.alias("drift_minutes"))
            .where(F.abs(F.col("drift_minutes")) > minutes))

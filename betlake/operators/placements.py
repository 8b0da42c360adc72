"""Reports that need to know when a bet was placed: sittings, daily statements, prices against the market's last.

The store's bets carry no time.  The log of placement messages does, with
repeated, late and faulty messages.  Each report first shrinks the bets to one
row per account and day, half hour or contract.  An account or a contract that
holds a large share of all bets is therefore small before anything is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betlake.functions.joins import skew_aware_join
from betlake.functions.scalars import STORE_TIME_FORMAT, try_parse_ntz
from betlake.session import reliable_checkpoint

_CONTRACT = ["contract_id", "market_id"]
_MONEY, _PRICE = "decimal(22,8)", "decimal(14,6)"


def placement_times(log: DataFrame) -> DataFrame:
    """Per bet the earliest valid time that its messages state; bets without one are left out."""
    return (log.select("bet_id", try_parse_ntz("placed_at", STORE_TIME_FORMAT).alias("placed")).where("placed IS NOT NULL")
            .groupBy("bet_id").agg(F.min("placed").alias("placed")))


def placed_bets(bets: DataFrame, log: DataFrame) -> DataFrame:
    return bets.withColumnRenamed("id", "bet_id").join(placement_times(log), "bet_id")


def market_times(markets: DataFrame, events: DataFrame, column: str) -> DataFrame:
    """Per market the earliest valid ``column`` among its events, as ``at``."""
    times = events.select(F.col("id").alias("event_id"), try_parse_ntz(column, STORE_TIME_FORMAT).alias("at")).where("at IS NOT NULL")
    return (markets.select(F.col("id").alias("market_id"), "event_id").join(times, "event_id")
            .groupBy("market_id").agg(F.min("at").alias("at")))


def betting_sessions(bets: DataFrame, log: DataFrame) -> DataFrame:
    """Each account's sittings: runs of bets with at most 30 minutes between one and the next.

    Bets of one half hour always belong together, so sittings are built from
    half hours, of which an account has few however much it bets.
    """
    half_hour = ["user_id", "day", "half"]
    parts = reliable_checkpoint(
        placed_bets(bets, log)
        .groupBy("user_id", F.col("placed").cast("date").alias("day"),
                 (F.hour("placed") * 2 + F.floor(F.minute("placed") / 30)).alias("half"), "market_id")
        .agg(F.min("placed").alias("first"), F.max("placed").alias("last"), F.count(F.lit(1)).alias("bets"),
             F.sum(F.col("value").cast(_MONEY)).alias("staked")))
    in_order = Window.partitionBy("user_id").orderBy("first")
    pause = F.expr("first - INTERVAL 30 MINUTES") > F.lag("last").over(in_order)
    starts = (parts.groupBy(*half_hour).agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("opens", F.when(F.coalesce(pause, F.lit(True)), F.col("first")))
              .withColumn("session_start", F.last("opens", ignorenulls=True).over(in_order))
              .select(*half_hour, "session_start"))
    return (parts.join(starts, half_hour)
            .groupBy("user_id", "session_start", "market_id")
            .agg(F.max("last").alias("last"), F.sum("bets").alias("bets"), F.sum("staked").alias("staked"))
            .groupBy("user_id", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("bets").alias("bets"), F.count("market_id").alias("markets"),
                 F.round(F.sum("staked"), 6).cast("double").alias("staked")))


def daily_statements(bets: DataFrame, log: DataFrame, contracts: DataFrame, markets: DataFrame, events: DataFrame) -> DataFrame:
    """Per account and day: bets placed, bets settled with their result, and the result so far.

    A bet settles when its market's first event ends, but not before it is
    placed.  Without an end or a result it stays unsettled.
    """
    results = (contracts.groupBy(F.col("id").alias("contract_id"), "market_id").agg(F.max("winner").alias("winner"))
               .where("winner IN (0, 1)").join(market_times(markets, events, "endTime"), "market_id"))
    known = skew_aware_join(placed_bets(bets.where(F.col("type").isin("BACK", "LAY")), log), results, _CONTRACT, bets, "left")
    stake = F.col("value").cast(_MONEY)
    gain = F.when(F.col("winner") == 1, stake * (F.col("odd").cast(_PRICE) - 1).cast(_PRICE)).otherwise(-stake)
    entries = F.array(
        F.struct(F.col("placed").cast("date").alias("day"), F.lit(1).alias("placed_bets"), stake.alias("staked"),
                 F.lit(0).alias("settled_bets"), F.lit(0).cast("decimal(37,14)").alias("result")),
        F.struct(F.greatest("placed", "at").cast("date").alias("day"), F.lit(0).alias("placed_bets"), F.lit(0).cast(_MONEY).alias("staked"),
                 F.lit(1).alias("settled_bets"), F.when(F.col("type") == "BACK", gain).otherwise(-gain).cast("decimal(37,14)").alias("result")))
    entries = F.when(F.col("at").isNull(), F.slice(entries, 1, 1)).otherwise(entries)
    days = (known.select("user_id", F.inline(entries)).groupBy("user_id", "day")
            .agg(*[F.sum(c).alias(c) for c in ("placed_bets", "staked", "settled_bets", "result")]))
    so_far = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def amount(c):
        return F.coalesce(F.round(c, 6).cast("double"), F.lit(0.0))

    return days.select("user_id", "day", "placed_bets", amount(F.col("staked")).alias("staked"), "settled_bets",
                       amount(F.col("result")).alias("result"), amount(F.sum("result").over(so_far)).alias("running_result"))


def closing_price_edge(trades: DataFrame, bets: DataFrame, log: DataFrame, markets: DataFrame, events: DataFrame) -> DataFrame:
    """Per account: the odds it backed and laid at before the start, relative to the last odds traded before the start.

    A backer who regularly gets more than the closing odds, or a layer who
    gives less, knows more than the market.
    """
    placed = placed_bets(bets, log)
    back = placed.select(F.col("bet_id").alias("back_bet_id"), F.col("user_id").alias("backer"), *_CONTRACT, "value", F.col("placed").alias("backed"))
    lay = placed.select(F.col("bet_id").alias("lay_bet_id"), F.col("user_id").alias("layer"), F.col("placed").alias("laid"))
    made = (trades.select(F.col("id").alias("trade_id"), "back_bet_id", "lay_bet_id", F.col("odd").alias("price"))
            .join(back, "back_bet_id").join(lay, "lay_bet_id").withColumn("made", F.greatest("backed", "laid")))
    early = skew_aware_join(made, market_times(markets, events, "startTime"), ["market_id"], bets).where("made < at")
    sides = F.array(F.struct(F.col("backer").alias("user_id"), F.lit(True).alias("backs")),
                    F.struct(F.col("layer").alias("user_id"), F.lit(False).alias("backs")))
    stake = F.col("value").cast(_MONEY)
    positions = reliable_checkpoint(
        early.select("*", F.inline(sides)).groupBy("user_id", "backs", *_CONTRACT)
        .agg(F.count(F.lit(1)).alias("trades"), F.sum(stake).alias("staked"), F.sum(stake * F.col("price").cast(_PRICE)).alias("paid"),
             F.max(F.struct("made", "trade_id", "price")).alias("last")))
    closing = positions.groupBy(*_CONTRACT).agg(F.max("last").getField("price").alias("closing"))
    priced = (skew_aware_join(positions.drop("last"), closing, _CONTRACT, positions)
              .withColumn("relative", F.try_divide(F.col("paid").cast("double"), F.col("closing"))))

    def side(name, chosen):
        staked = F.sum(F.when(chosen, F.col("staked")))
        return [F.coalesce(F.sum(F.when(chosen, F.col("trades"))), F.lit(0)).alias(f"{name}_trades"),
                F.coalesce(F.round(staked, 6).cast("double"), F.lit(0.0)).alias(f"{name}_staked"),
                F.try_divide(F.sum(F.when(chosen, F.col("relative"))), staked.cast("double")).alias(f"{name}_ratio")]

    return priced.groupBy("user_id").agg(*side("back", F.col("backs")), *side("lay", ~F.col("backs")))

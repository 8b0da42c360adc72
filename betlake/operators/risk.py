"""Reports for risk and integrity teams: open exposure, money moved between accounts, how well prices predict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betlake.functions.joins import skew_aware_join
from betlake.functions.scalars import FEED_END_FORMAT, STORE_TIME_FORMAT, try_parse_ntz
from betlake.operators.analytics import FEED_LINE_COLUMNS_BUT_NUMBER, normalized_description, odds_band

_CONTRACT = ["contract_id", "market_id"]


def _money(c: str) -> Column:
    return F.col(c).cast("decimal(22,8)")


def _price(c: str) -> Column:
    # Narrow enough that a product with money keeps all its digits.
    return F.col(c).cast("decimal(14,6)")


def _rounded(c: Column) -> Column:
    return F.round(c, 6).cast("double")


def account_open_exposure(bets: DataFrame, contracts: DataFrame, markets: DataFrame, events: DataFrame, as_of: str) -> DataFrame:
    """Per account: its bets on markets still open at ``as_of`` and the most it can lose on them.

    A market is open unless an event it belongs to has ended.  One of its
    contracts will win, maybe one the account has no bet on.  Bets on unknown
    contracts and bets that neither back nor lay are left out.
    """
    ended = events.where(try_parse_ntz("endTime", STORE_TIME_FORMAT) <= F.lit(as_of).cast("timestamp_ntz")).select(F.col("id").alias("event_id"))
    settled = markets.join(ended, "event_id", "left_semi").select(F.col("id").alias("market_id"))
    known = (contracts.where("id IS NOT NULL AND market_id IS NOT NULL").select(F.col("id").alias("contract_id"), "market_id").distinct()
             .join(settled, "market_id", "left_anti"))
    choices = known.join(known.groupBy("market_id").agg(F.count(F.lit(1)).alias("contracts")), "market_id")

    def _total(value: str, odd: str | None = None) -> Column:
        """Stakes or payouts, those of LAY bets counting against the account's BACK bets."""
        amount = _money(value) * _price(odd) if odd else _money(value)
        return F.sum(F.when(F.col("type") == "BACK", amount).otherwise(-amount))

    positions = (bets.where(F.col("type").isin("BACK", "LAY")).groupBy("user_id", *_CONTRACT)
                 .agg(F.count(F.lit(1)).alias("bets"), F.coalesce(-_total("value"), F.lit(0)).alias("if_lost"),
                      F.coalesce(_total("value", "odd"), F.lit(0)).alias("more_if_won")))
    per_market = (skew_aware_join(positions, choices, _CONTRACT, bets)
                  .groupBy("user_id", "market_id")
                  .agg(F.sum("bets").alias("bets"), F.sum("if_lost").alias("if_lost"), F.min("more_if_won").alias("least"),
                       (F.max("contracts") > F.count(F.lit(1))).alias("others")))
    least = F.when(F.col("others"), F.least("least", F.lit(0))).otherwise(F.col("least"))
    loss = F.greatest(-(F.col("if_lost") + least), F.lit(0))
    return per_market.groupBy("user_id").agg(
        F.sum("bets").alias("open_bets"), F.count(F.lit(1)).alias("open_markets"), _rounded(F.sum(loss)).alias("exposure"))


def account_pair_transfers(trades: DataFrame, bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per pair of accounts: the money that settled trades moved between them, in total and on balance.

    Accounts that pass funds on by losing to each other show a high balance
    over few counterparties.  Trades are summed per contract before its result
    is looked up, so popular contracts stay cheap.
    """
    back = bets.select(F.col("id").alias("back_bet_id"), F.col("user_id").alias("backer"), *_CONTRACT, "value", "odd")
    lay = bets.select(F.col("id").alias("lay_bet_id"), F.col("user_id").alias("layer"))
    matched = (trades.select("back_bet_id", "lay_bet_id").join(back, "back_bet_id").join(lay, "lay_bet_id")
               .where("backer != layer")
               .groupBy("backer", "layer", *_CONTRACT)
               .agg(F.count(F.lit(1)).alias("trades"), F.sum(_money("value")).alias("stake"),
                    F.sum(_money("value") * (_price("odd") - 1).cast("decimal(14,6)")).alias("gain")))
    results = contracts.groupBy(F.col("id").alias("contract_id"), "market_id").agg(F.max("winner").alias("winner")).where("winner IN (0, 1)")
    won = F.col("winner") == 1
    paid = F.when(won, F.col("gain")).otherwise(F.col("stake"))
    first_gets = won == (F.col("backer") < F.col("layer"))
    return (skew_aware_join(matched, results, _CONTRACT, bets)
            .groupBy(F.least("backer", "layer").alias("account_a"), F.greatest("backer", "layer").alias("account_b"))
            .agg(F.sum("trades").alias("trades"), _rounded(F.sum(paid)).alias("moved"),
                 _rounded(F.sum(F.when(first_gets, paid).otherwise(-paid))).alias("net_to_a")))


def repeated_description_variants(feed: DataFrame) -> DataFrame:
    """Event names that differ only by case or spacing, each with the spelling most lines use (then the earliest)."""
    spellings = (feed.where("full_description IS NOT NULL").groupBy(F.col("full_description").alias("variant"))
                 .agg(F.count(F.lit(1)).alias("lines"), F.min("feed_line").alias("first_line"))
                 .withColumn("name", normalized_description(F.col("variant"))))
    names = (spellings.groupBy("name")
             .agg(F.count(F.lit(1)).alias("spellings"), F.max_by("variant", F.struct("lines", -F.col("first_line"))).alias("canonical"))
             .where("spellings > 1"))
    return spellings.join(names, "name").select("variant", "lines", "canonical")


def closing_price_calibration(feed: DataFrame) -> DataFrame:
    """Per price band: how many selections won, and how many their last price before the start implied.

    The closing price is the volume-weighted mean of a selection's last
    pre-start levels.  Copies of a line count once.
    """
    lines = feed.groupBy(*FEED_LINE_COLUMNS_BUT_NUMBER).agg(F.min("feed_line").alias("line"))
    counts = (F.col("in_play") == "PE") & (F.col("volume_matched") > 0) & (F.col("odds") > 1)
    flagged = F.when(F.col("win_flag").isNotNull(), F.col("line"))
    levels = (lines.groupBy("event_id", "selection_id", F.when(counts, try_parse_ntz("latest_taken", FEED_END_FORMAT)).alias("taken"))
              .agg(F.sum(_money("volume_matched") * _price("odds")).alias("paid"), F.sum(_money("volume_matched")).alias("volume"),
                   F.min_by("win_flag", flagged).alias("won"), F.min(flagged).alias("line")))
    last = F.max(F.when(F.col("taken").isNotNull(), F.struct("taken", "paid", "volume")))
    selections = (levels.groupBy("event_id", "selection_id").agg(last.alias("last"), F.min_by("won", "line").alias("won"))
                  .where("last IS NOT NULL AND won IS NOT NULL")
                  .select("won", F.round(F.col("last.paid").cast("double") / F.col("last.volume").cast("double"), 6).alias("price")))
    won = F.col("won") == 1
    return (selections.groupBy(odds_band(F.col("price")).alias("band"))
            .agg(F.count(F.lit(1)).alias("selections"), F.count_if(won).alias("winners"), F.sum(1 / F.col("price")).alias("expected_winners"),
                 F.avg(F.when(won, F.col("price") - 1).otherwise(F.lit(-1.0))).alias("backer_return")))

"""Cleaning and sampling the raw feed into staged rows.

A feed line enters up to four strata: 0 Portuguese soccer (any sport), 1 other
soccer, 2 tennis, 3 basketball.  A line can sit in stratum 0 and in 2 or 3.
Stratum 0 rows get the club's full name in every text column.  Staged
columns take their normalized names and the sport id decodes to a category.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betlake.functions.keys import ordered_offsets
from betlake.functions.scalars import decode_category, replace_in_strings

PORTUGUESE_SOCCER = "Portuguese Soccer"
# The feed's short club name and the full name staging writes instead.
CLUB_SHORT_NAME = "Sp Lisbon"
CLUB_FULL_NAME = "Sporting Clube de Portugal"

# Feed column → staged column.  One projection renames them all at once, so
# full_description → event and event → market do not chain.
STAGED_NAMES = [
    ("event_id", "market_id"), ("settled_date", "end_time"), ("full_description", "event"),
    ("scheduled_off", "start_time"), ("event", "market"), ("dt_actual_off", "actual_start_time"),
    ("selection_id", "contract_id"), ("selection", "contract"), ("odds", "odds"),
    ("number_bets", "number_trades"), ("volume_matched", "total_value"), ("latest_taken", "latest_trade"),
    ("first_taken", "first_trade"), ("win_flag", "winner"), ("in_play", "state"),
]

STAGED_COLUMNS = ["stratum", "feed_line", "category"] + [new for _, new in STAGED_NAMES]

# Largest cap that Spark still plans as a per-partition group limit.
_GROUP_LIMIT_MAX = 1000


@dataclass(frozen=True)
class Caps:
    """Per-stratum caps; ``None`` leaves a stratum uncapped.

    ``soccer`` bounds strata 0 and 1 together: stratum 1 fills what
    stratum 0 leaves of it.
    """
    portuguese: int | None = 350
    soccer: int | None = 1000
    tennis: int | None = 1000
    basket: int | None = 1000


DEFAULT_CAPS = Caps()
UNCAPPED = Caps(None, None, None, None)


def is_portuguese_soccer(description: Column) -> Column:
    """Case-sensitive containment; a null description never matches."""
    return F.coalesce(description.contains(PORTUGUESE_SOCCER), F.lit(False))


def _strata(feed: DataFrame) -> DataFrame:
    """One row per (line, stratum) the line belongs to, from a single scan."""
    pt = is_portuguese_soccer(F.col("full_description"))
    sport = F.col("sports_id")
    memberships = F.array(
        F.when(pt, F.lit(0)),
        F.when((sport == 1) & ~pt, F.lit(1)),
        F.when(sport == 2, F.lit(2)),
        F.when(sport == 7522, F.lit(3)),
    )
    kept = feed.where(F.col("settled_date").isNotNull() & F.col("scheduled_off").isNotNull())
    return kept.withColumn("stratum", F.explode(F.filter(memberships, lambda x: x.isNotNull())))


def _rename(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("stratum").cast("int").alias("stratum"),
        F.col("feed_line").cast("bigint").alias("feed_line"),
        decode_category(F.col("sports_id")).alias("category"),
        *[F.col(old).alias(new) for old, new in STAGED_NAMES],
    )


def _first_n(df: DataFrame, by: str, order: list[str], cap_col: Column, max_cap: int) -> DataFrame:
    """Rows whose rank inside ``by`` (in ``order``) is within ``cap_col``."""
    if max_cap <= _GROUP_LIMIT_MAX:
        # The literal bound lets Spark keep at most ``max_cap`` rows per group
        # in every partition before the shuffle.
        rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
        return (df.withColumn("_rank", rank).where(F.col("_rank") <= max_cap)
                .where(F.col("_rank") <= cap_col).drop("_rank"))
    # Large caps: number each stratum in file order without a single-task window.
    ranked = ordered_offsets(df, [F.col(by)] + [F.col(c) for c in order], out="_before")
    first = ranked.groupBy(by).agg(F.min("_before").alias("_first"))
    return (ranked.join(F.broadcast(first), by)
            .where(F.col("_before") - F.col("_first") < cap_col)
            .drop("_before", "_first"))


def stage_feed(feed: DataFrame, caps: Caps = DEFAULT_CAPS) -> DataFrame:
    """Staged rows of the feed, one per kept (stratum, feed_line)."""
    rows = _strata(feed)
    rows = replace_in_strings(rows, CLUB_SHORT_NAME, CLUB_FULL_NAME, where=F.col("stratum") == 0)
    limits = {0: caps.portuguese, 1: caps.soccer, 2: caps.tennis, 3: caps.basket}
    if all(v is None for v in limits.values()):
        return _rename(rows)
    big = 1 << 62
    cap = F.element_at(F.array(*[F.lit(big if limits[s] is None else limits[s]).cast("bigint") for s in range(4)]),
                       F.col("stratum") + 1)
    finite = {s: v for s, v in limits.items() if v is not None}
    capped = _first_n(rows.where(F.col("stratum").isin(*finite)), "stratum", ["feed_line"], cap, max(finite.values()))
    if len(finite) < len(limits):  # strata without a cap keep every row
        capped = capped.unionByName(rows.where(~F.col("stratum").isin(*finite)))
    if caps.soccer is not None:
        # Strata 0 and 1 share the soccer slots, stratum 0 first.
        soccer = _first_n(capped.where("stratum <= 1").withColumn("_group", F.lit(0)), "_group", ["stratum", "feed_line"],
                          F.lit(caps.soccer), caps.soccer).drop("_group")
        capped = soccer.unionByName(capped.where("stratum > 1"))
    return _rename(capped)


def quarantine_feed(feed: DataFrame) -> DataFrame:
    """Feed lines no stratum takes, each with the first reason that applies."""
    pt = is_portuguese_soccer(F.col("full_description"))
    staged_sport = F.coalesce(F.col("sports_id").isin(1, 2, 7522), F.lit(False))
    reason = (F.when(F.col("settled_date").isNull(), F.lit("no_settled_date"))
              .when(F.col("scheduled_off").isNull(), F.lit("no_scheduled_off"))
              .when(~pt & ~staged_sport, F.lit("other_sport")))
    return (feed.select("feed_line", "sports_id", F.col("event_id").alias("market_id"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))

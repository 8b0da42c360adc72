"""Jobs for risk and integrity teams, each with the DuckDB SQL of what it computes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from betlake.operators import risk
from betlake.operators.analytics import FEED_LINE_COLUMNS_BUT_NUMBER
from betlake.sources import tables as T
from betlake.sources.tables import read_table

AS_OF = "2026-07-01 00:00:00"


def account_open_exposure(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per account: bets on markets still open at ``as_of`` and the most they can lose."""
    return risk.account_open_exposure(*(read_table(spark, root, t) for t in (
        T.STORE_BETS, T.STORE_CONTRACTS, T.STORE_MARKETS, T.STORE_EVENTS)), as_of)


ACCOUNT_OPEN_EXPOSURE_SQL = f"""
WITH settled AS (
  SELECT DISTINCT m.id AS market_id FROM store_markets m JOIN store_events e ON e.id = m.event_id
  WHERE m.id IS NOT NULL AND try_strptime(e.endTime, '%Y-%m-%d %H:%M:%S') <= TIMESTAMP '{AS_OF}'
), choices AS (
  SELECT DISTINCT id AS contract_id, market_id FROM store_contracts
  WHERE id IS NOT NULL AND market_id IS NOT NULL AND market_id NOT IN (SELECT market_id FROM settled)
), bets AS (
  SELECT b.user_id, b.market_id, b.contract_id, CASE b.type WHEN 'BACK' THEN 1 ELSE -1 END AS side,
    coalesce(b.value, 0) AS stake, coalesce(b.value * b.odd, 0) AS payout
  FROM store_bets b JOIN choices USING (contract_id, market_id) WHERE b.type IN ('BACK', 'LAY')
), results AS (
  SELECT b.user_id, b.market_id, c.contract_id AS winner, count(*) AS bets,
    sum(b.side * (CASE WHEN b.contract_id = c.contract_id THEN b.payout ELSE 0 END - b.stake)) AS result
  FROM bets b JOIN choices c ON c.market_id = b.market_id GROUP BY ALL
), losses AS (
  SELECT user_id, market_id, max(bets) AS bets, greatest(-min(result), 0) AS loss FROM results GROUP BY ALL
)
SELECT user_id, CAST(sum(bets) AS BIGINT) AS open_bets, count(*) AS open_markets, round(sum(loss), 6) AS exposure
FROM losses GROUP BY user_id
"""


def account_pair_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Money that settled trades moved between each pair of accounts."""
    return risk.account_pair_transfers(*(read_table(spark, root, t) for t in (T.STORE_TRADES, T.STORE_BETS, T.STORE_CONTRACTS)))


ACCOUNT_PAIR_TRANSFERS_SQL = """
WITH flags AS (SELECT id, market_id, max(winner) AS winner FROM store_contracts GROUP BY id, market_id),
paid AS (
  SELECT b.user_id AS backer, l.user_id AS layer, f.winner,
    CASE f.winner WHEN 1 THEN b.value * (b.odd - 1) ELSE b.value END AS amount
  FROM store_trades t JOIN store_bets b ON b.id = t.back_bet_id JOIN store_bets l ON l.id = t.lay_bet_id
  JOIN flags f ON f.id = b.contract_id AND f.market_id = b.market_id
  WHERE f.winner IN (0, 1) AND b.user_id <> l.user_id
)
SELECT least(backer, layer) AS account_a, greatest(backer, layer) AS account_b, count(*) AS trades,
  round(sum(amount), 6) AS moved,
  round(sum(CASE WHEN (winner = 1) = (backer < layer) THEN amount ELSE -amount END), 6) AS net_to_a
FROM paid GROUP BY 1, 2
"""


def repeated_description_variants(spark: SparkSession, root: str) -> DataFrame:
    """Event names that differ only by case or spacing, with the spelling to keep."""
    return risk.repeated_description_variants(read_table(spark, root, T.FEED))


REPEATED_DESCRIPTION_VARIANTS_SQL = """
WITH spellings AS (
  SELECT full_description AS variant, count(*) AS lines, min(feed_line) AS first_line,
    lower(regexp_replace(trim(full_description), ' +', ' ', 'g')) AS name
  FROM exchange_feed WHERE full_description IS NOT NULL GROUP BY full_description
), names AS (
  SELECT name, first(variant ORDER BY lines DESC, first_line) AS canonical FROM spellings GROUP BY name HAVING count(*) > 1
)
SELECT variant, lines, canonical FROM spellings JOIN names USING (name)
"""


def closing_price_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How often selections win against what their closing prices implied, per price band."""
    return risk.closing_price_calibration(read_table(spark, root, T.FEED))


CLOSING_PRICE_CALIBRATION_SQL = f"""
WITH priced AS (
  SELECT DISTINCT {", ".join(FEED_LINE_COLUMNS_BUT_NUMBER)}, try_strptime(latest_taken, '%d-%m-%Y %H:%M:%S') AS taken
  FROM exchange_feed WHERE in_play = 'PE' AND volume_matched > 0 AND odds > 1
), ranked AS (
  SELECT *, max(taken) OVER (PARTITION BY event_id, selection_id) AS last_taken FROM priced
), prices AS (
  SELECT event_id, selection_id, round(sum(odds * volume_matched) / sum(volume_matched), 6) AS price
  FROM ranked WHERE taken = last_taken GROUP BY event_id, selection_id
), flags AS (
  SELECT event_id, selection_id, arg_min(win_flag, feed_line) AS won
  FROM exchange_feed WHERE win_flag IS NOT NULL GROUP BY event_id, selection_id
)
SELECT CASE WHEN price >= 50 THEN '50+' WHEN price >= 20 THEN '20-49.99' WHEN price >= 10 THEN '10-19.99'
    WHEN price >= 5 THEN '5-9.99' WHEN price >= 3 THEN '3-4.99' WHEN price >= 2 THEN '2-2.99' ELSE '1.01-1.99' END AS band,
  count(*) AS selections, count(*) FILTER (WHERE won = 1) AS winners, sum(1 / price) AS expected_winners,
  avg(CASE WHEN won = 1 THEN price - 1 ELSE -1 END) AS backer_return
FROM prices p JOIN flags f ON p.event_id IS NOT DISTINCT FROM f.event_id AND p.selection_id IS NOT DISTINCT FROM f.selection_id
GROUP BY band
"""

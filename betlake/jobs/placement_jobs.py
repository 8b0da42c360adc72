"""Account reports by time of placement, each with the DuckDB SQL of what it computes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from betlake.operators import placements
from betlake.sources import tables as T
from betlake.sources.tables import read_table

_TIME = "'%Y-%m-%d %H:%M:%S'"
_PLACED_SQL = f"""placed AS (
  SELECT bet_id, min(try_strptime(placed_at, {_TIME})) AS placed FROM bet_log GROUP BY bet_id HAVING placed IS NOT NULL
)"""


def account_betting_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each account's sittings, to find long or costly ones."""
    return placements.betting_sessions(*(read_table(spark, root, t) for t in (T.STORE_BETS, T.BET_LOG)))


ACCOUNT_BETTING_SESSIONS_SQL = f"""
WITH {_PLACED_SQL}, gaps AS (
  SELECT b.*, placed, lag(placed) OVER (PARTITION BY user_id ORDER BY placed, id) AS before
  FROM store_bets b JOIN placed p ON p.bet_id = b.id
), numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR placed - before > INTERVAL 30 MINUTE)
    OVER (PARTITION BY user_id ORDER BY placed, id ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
)
SELECT user_id, min(placed) AS session_start, max(placed) AS session_end, count(*) AS bets,
  count(DISTINCT market_id) AS markets, round(sum(value), 6) AS staked
FROM numbered GROUP BY user_id, session
"""


def account_daily_statement(spark: SparkSession, root: str) -> DataFrame:
    """What each account staked, won and lost by day, with its running result."""
    return placements.daily_statements(*(read_table(spark, root, t) for t in (
        T.STORE_BETS, T.BET_LOG, T.STORE_CONTRACTS, T.STORE_MARKETS, T.STORE_EVENTS)))


ACCOUNT_DAILY_STATEMENT_SQL = f"""
WITH {_PLACED_SQL}, ends AS (
  SELECT m.id AS market_id, min(try_strptime(e.endTime, {_TIME})) AS ended
  FROM store_markets m JOIN store_events e ON e.id = m.event_id GROUP BY m.id
), flags AS (
  SELECT id, market_id, max(winner) AS winner FROM store_contracts GROUP BY id, market_id
), bets AS (
  SELECT b.user_id, b.value, placed, CASE WHEN f.winner IN (0, 1) AND ended IS NOT NULL THEN greatest(placed, ended) END AS settled,
    CASE b.type WHEN 'BACK' THEN 1 ELSE -1 END * CASE f.winner WHEN 1 THEN b.value * (b.odd - 1) ELSE -b.value END AS result
  FROM store_bets b JOIN placed p ON p.bet_id = b.id
  LEFT JOIN flags f ON f.id = b.contract_id AND f.market_id = b.market_id LEFT JOIN ends e ON e.market_id = b.market_id
  WHERE b.type IN ('BACK', 'LAY')
), days AS (
  SELECT user_id, day, sum(p) AS placed_bets, sum(staked) AS staked, sum(s) AS settled_bets, sum(result) AS result FROM (
    SELECT user_id, CAST(placed AS DATE) AS day, 1 AS p, value AS staked, 0 AS s, 0 AS result FROM bets
    UNION ALL SELECT user_id, CAST(settled AS DATE), 0, 0, 1, result FROM bets WHERE settled IS NOT NULL)
  GROUP BY user_id, day
)
SELECT user_id, day, CAST(placed_bets AS BIGINT) AS placed_bets, round(staked, 6) AS staked, CAST(settled_bets AS BIGINT) AS settled_bets,
  round(result, 6) AS result, round(sum(result) OVER (PARTITION BY user_id ORDER BY day), 6) AS running_result
FROM days
"""


def account_closing_price_edge(spark: SparkSession, root: str) -> DataFrame:
    """The odds each account got before the start, relative to the market's last ones."""
    return placements.closing_price_edge(*(read_table(spark, root, t) for t in (
        T.STORE_TRADES, T.STORE_BETS, T.BET_LOG, T.STORE_MARKETS, T.STORE_EVENTS)))


ACCOUNT_CLOSING_PRICE_EDGE_SQL = f"""
WITH {_PLACED_SQL}, starts AS (
  SELECT m.id AS market_id, min(try_strptime(e.startTime, {_TIME})) AS started
  FROM store_markets m JOIN store_events e ON e.id = m.event_id GROUP BY m.id
), early AS (
  SELECT t.id, t.odd, b.value, b.contract_id, b.market_id, b.user_id AS backer, l.user_id AS layer, greatest(pb.placed, pl.placed) AS made
  FROM store_trades t JOIN store_bets b ON b.id = t.back_bet_id JOIN store_bets l ON l.id = t.lay_bet_id
  JOIN placed pb ON pb.bet_id = b.id JOIN placed pl ON pl.bet_id = l.id JOIN starts s ON s.market_id = b.market_id
  WHERE greatest(pb.placed, pl.placed) < started
), priced AS (
  SELECT *, value * odd / first_value(odd) OVER (PARTITION BY contract_id, market_id ORDER BY made DESC, id DESC) AS relative FROM early
), legs AS (
  SELECT backer AS user_id, true AS backs, value, relative FROM priced UNION ALL SELECT layer, false, value, relative FROM priced
)
SELECT user_id, count(*) FILTER (WHERE backs) AS back_trades, coalesce(round(sum(value) FILTER (WHERE backs), 6), 0) AS back_staked,
  sum(relative) FILTER (WHERE backs) / nullif(sum(value) FILTER (WHERE backs), 0) AS back_ratio,
  count(*) FILTER (WHERE NOT backs) AS lay_trades, coalesce(round(sum(value) FILTER (WHERE NOT backs), 6), 0) AS lay_staked,
  sum(relative) FILTER (WHERE NOT backs) / nullif(sum(value) FILTER (WHERE NOT backs), 0) AS lay_ratio
FROM legs GROUP BY user_id
"""

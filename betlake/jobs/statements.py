"""SQL statements of what the jobs compute, for DuckDB over the same input tables.

Each constant is a full query over views named like the input tables.  The
test suite runs them in DuckDB and compares with the Spark jobs.  Random
choices use the same seeded md5 hash as the jobs, so they match exactly.
"""

from __future__ import annotations

SEED = 42


def _h(tag: str, *keys: str) -> str:
    """Seeded hash: the SQL form of ``betlake.functions.keys.seeded_hash``."""
    parts = ", ".join([f"'{SEED}'", f"'{tag}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"CAST('0x' || substr(md5(concat_ws('|', {parts})), 1, 15) AS BIGINT)"


def _r(c: str) -> str:
    return f"CASE WHEN stratum = 0 THEN replace({c}, 'Sp Lisbon', 'Sporting Clube de Portugal') ELSE {c} END"


_STRATA = f"""
feed_base AS (
  SELECT *, coalesce(contains(full_description, 'Portuguese Soccer'), false) AS pt
  FROM exchange_feed WHERE settled_date IS NOT NULL AND scheduled_off IS NOT NULL
), feed_strata AS (
  SELECT 0 AS stratum, * FROM feed_base WHERE pt
  UNION ALL SELECT 1, * FROM feed_base WHERE sports_id = 1 AND NOT pt
  UNION ALL SELECT 2, * FROM feed_base WHERE sports_id = 2
  UNION ALL SELECT 3, * FROM feed_base WHERE sports_id = 7522
), all_staged AS (
  SELECT CAST(stratum AS INTEGER) AS stratum, feed_line,
    CASE sports_id WHEN 1 THEN 'soccer' WHEN 2 THEN 'tennis' WHEN 7522 THEN 'basket' END AS category,
    event_id AS market_id, {_r('settled_date')} AS end_time, {_r('full_description')} AS event,
    {_r('scheduled_off')} AS start_time, {_r('event')} AS market, {_r('dt_actual_off')} AS actual_start_time,
    selection_id AS contract_id, {_r('selection')} AS contract, odds, number_bets AS number_trades,
    volume_matched AS total_value, {_r('latest_taken')} AS latest_trade, {_r('first_taken')} AS first_trade,
    win_flag AS winner, {_r('in_play')} AS state
  FROM feed_strata
)"""

# Staged rows of the whole feed.
STAGED_UNCAPPED_CTE = "WITH" + _STRATA + """, staged AS (SELECT * FROM all_staged)"""

# Staged rows with the default caps: 350 Portuguese soccer, soccer filled to
# 1,000, and 1,000 each of tennis and basketball, all in file order.
STAGED_CAPPED_CTE = "WITH" + _STRATA + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY feed_line) AS rn FROM all_staged
), staged AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE stratum = 0 AND rn <= 350
  UNION ALL SELECT * EXCLUDE (rn) FROM ranked
    WHERE stratum = 1 AND rn <= 1000 - (SELECT count(*) FROM ranked WHERE stratum = 0 AND rn <= 350)
  UNION ALL SELECT * EXCLUDE (rn) FROM ranked WHERE stratum IN (2, 3) AND rn <= 1000
)"""

_EVENTS = """, ev_tuples AS (
  SELECT DISTINCT category, event, start_time, end_time FROM staged WHERE event IS NOT NULL
), ev_votes AS (
  SELECT event, category, count(*) AS votes FROM ev_tuples WHERE category IS NOT NULL GROUP BY event, category
), ev_mode AS (
  SELECT event, category, votes,
    row_number() OVER (PARTITION BY event ORDER BY votes DESC, category) AS rk,
    count(*) OVER (PARTITION BY event, votes) AS same_votes
  FROM ev_votes
), ev_span AS (
  SELECT event, min(strptime(start_time, '%d-%m-%Y %H:%M')) AS first_start,
    max(strptime(end_time, '%d-%m-%Y %H:%M:%S')) AS last_end
  FROM ev_tuples GROUP BY event
), event_table AS (
  SELECT CAST(row_number() OVER (ORDER BY s.event) AS BIGINT) AS id, s.event AS name,
    s.first_start AS startTime, s.last_end AS endTime, m.category
  FROM ev_span s LEFT JOIN (SELECT * FROM ev_mode WHERE rk = 1) m USING (event)
)"""

_MARKETS = """, mk_first AS (
  SELECT event, market_id, market, min({'s': stratum, 'f': feed_line}) AS pos
  FROM staged WHERE event IS NOT NULL AND market_id IS NOT NULL GROUP BY event, market_id, market
), mk_names AS (
  SELECT event, market_id, string_agg(market, '' ORDER BY pos) FILTER (WHERE market IS NOT NULL) AS name,
    CAST(count(market) AS INTEGER) AS names
  FROM mk_first GROUP BY event, market_id
), market_table AS (
  SELECT n.market_id AS id, e.id AS event_id, n.name FROM mk_names n LEFT JOIN event_table e ON e.name = n.event
)"""

_CONTRACTS = f""", ct_first AS (
  SELECT market_id, contract_id,
    arg_min(contract, {{'s': stratum, 'f': feed_line}}) FILTER (WHERE contract IS NOT NULL) AS name,
    arg_min(winner, {{'s': stratum, 'f': feed_line}}) FILTER (WHERE winner IS NOT NULL) AS winner
  FROM staged WHERE market_id IS NOT NULL AND contract_id IS NOT NULL GROUP BY market_id, contract_id
), ct_ranked AS (
  SELECT contract_id AS id, market_id, name, coalesce(winner, 0) AS flag,
    sum(coalesce(winner, 0)) OVER (PARTITION BY market_id) AS flags,
    row_number() OVER (PARTITION BY market_id ORDER BY coalesce(winner, 0) DESC,
                       {_h('winner', 'market_id', 'contract_id')}, contract_id) AS pick
  FROM ct_first
), contract_table AS (
  SELECT id, market_id, name,
    CAST(CASE WHEN flags = 1 THEN flag WHEN pick = 1 THEN 1 ELSE 0 END AS INTEGER) AS winner
  FROM ct_ranked
)"""

_TRADES = """, levels AS (
  SELECT market_id, contract_id, odds, number_trades, total_value,
    min({'s': stratum, 'f': feed_line}) AS pos, count(*) AS lines
  FROM staged GROUP BY market_id, contract_id, odds, number_trades, total_value
), traded AS (
  SELECT *, sum(number_trades) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    - number_trades AS before
  FROM levels WHERE number_trades > 0
), trade_rows AS (
  SELECT CAST(before + i AS BIGINT) AS id, odds AS odd, total_value / number_trades AS value, market_id, contract_id
  FROM (SELECT *, unnest(range(1, number_trades + 1)) AS i FROM traded)
), trade_table AS (
  SELECT id, 2 * id - 1 AS back_bet_id, 2 * id AS lay_bet_id, odd, value FROM trade_rows
)"""

_BETS = f""", eligible AS (
  SELECT id, row_number() OVER (ORDER BY id) - 1 AS idx FROM accounts WHERE approved AND NOT excluded
), eligible_count AS (SELECT count(*) AS n FROM eligible),
draws AS (
  SELECT t.*, {_h('back', 't.id')} % c.n AS b, {_h('lay', 't.id')} % (c.n - 1) AS u, c.n
  FROM trade_rows t CROSS JOIN eligible_count c
), bet_table AS (
  SELECT 2 * d.id - 1 AS id, d.market_id, d.contract_id, e.id AS user_id, d.odd, d.value / 2 AS value, 'BACK' AS type
  FROM draws d JOIN eligible e ON e.idx = d.b
  UNION ALL
  SELECT 2 * d.id, d.market_id, d.contract_id, e.id, d.odd, d.value / 2, 'LAY'
  FROM draws d JOIN eligible e ON e.idx = (d.b + 1 + d.u) % d.n
)"""

_COUNTS = """
SELECT 'category' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT category FROM staged WHERE category IS NOT NULL)) AS row_count
UNION ALL SELECT 'event', (SELECT count(*) FROM event_table)
UNION ALL SELECT 'market', (SELECT count(*) FROM market_table)
UNION ALL SELECT 'contract', (SELECT count(*) FROM contract_table)
UNION ALL SELECT 'trade', (SELECT count(*) FROM trade_table)
UNION ALL SELECT 'bet', (SELECT count(*) FROM bet_table)
"""

FEED_STAGING_SQL = STAGED_CAPPED_CTE + "\nSELECT * FROM staged"
FEED_STAGING_UNCAPPED_SQL = STAGED_UNCAPPED_CTE + "\nSELECT * FROM staged"

FEED_QUARANTINE_SQL = """
SELECT feed_line, sports_id, event_id AS market_id,
  CASE WHEN settled_date IS NULL THEN 'no_settled_date' WHEN scheduled_off IS NULL THEN 'no_scheduled_off'
       ELSE 'other_sport' END AS reason
FROM exchange_feed
WHERE settled_date IS NULL OR scheduled_off IS NULL
   OR (NOT coalesce(contains(full_description, 'Portuguese Soccer'), false)
       AND NOT coalesce(sports_id IN (1, 2, 7522), false))
"""

CATEGORY_TABLE_SQL = STAGED_UNCAPPED_CTE + "\nSELECT DISTINCT category AS name FROM staged WHERE category IS NOT NULL"
EVENT_TABLE_SQL = STAGED_UNCAPPED_CTE + _EVENTS + "\nSELECT * FROM event_table"
EVENT_CATEGORY_MODE_SQL = STAGED_UNCAPPED_CTE + _EVENTS + """
SELECT s.event, m.category, CAST(coalesce(m.votes, 0) AS BIGINT) AS votes, coalesce(m.same_votes > 1, false) AS tied
FROM (SELECT DISTINCT event FROM staged WHERE event IS NOT NULL) s
LEFT JOIN (SELECT * FROM ev_mode WHERE rk = 1) m USING (event)
"""
EVENT_TIME_SPAN_SQL = STAGED_UNCAPPED_CTE + """
SELECT event, min(strptime(start_time, '%d-%m-%Y %H:%M')) AS first_start,
  max(strptime(end_time, '%d-%m-%Y %H:%M:%S')) AS last_end
FROM staged WHERE event IS NOT NULL GROUP BY event
"""
MARKET_NAME_CONCAT_SQL = STAGED_UNCAPPED_CTE + _MARKETS.replace(
    """, market_table AS (
  SELECT n.market_id AS id, e.id AS event_id, n.name FROM mk_names n LEFT JOIN event_table e ON e.name = n.event
)""", "") + "\nSELECT event, market_id, name, names FROM mk_names"
MARKET_TABLE_SQL = STAGED_UNCAPPED_CTE + _EVENTS + _MARKETS + "\nSELECT * FROM market_table"
CONTRACT_FIRST_VALUES_SQL = STAGED_UNCAPPED_CTE + _CONTRACTS + "\nSELECT market_id, contract_id, name, winner FROM ct_first"
FEED_INVALID_WINNER_MARKETS_SQL = STAGED_UNCAPPED_CTE + _CONTRACTS + """
SELECT market_id, CAST(sum(coalesce(winner, 0)) AS BIGINT) AS winners, count(*) AS contracts
FROM ct_first GROUP BY market_id HAVING sum(coalesce(winner, 0)) <> 1
"""
CONTRACT_TABLE_SQL = STAGED_UNCAPPED_CTE + _CONTRACTS + "\nSELECT * FROM contract_table"
PRICE_LEVELS_SQL = STAGED_UNCAPPED_CTE + _TRADES + """
SELECT market_id, contract_id, odds, number_trades, total_value, pos.s AS first_stratum, pos.f AS first_feed_line,
  lines FROM levels
"""
TRADE_TABLE_SQL = STAGED_UNCAPPED_CTE + _TRADES + "\nSELECT * FROM trade_table"
BET_TABLE_SQL = STAGED_UNCAPPED_CTE + _TRADES + _BETS + "\nSELECT * FROM bet_table"
VOLUME_RECONCILIATION_SQL = STAGED_UNCAPPED_CTE + _TRADES + _BETS + """
, fv AS (SELECT market_id, round(sum(CAST(total_value AS DECIMAL(38,12))), 6)::DOUBLE AS feed_volume
         FROM levels WHERE number_trades > 0 GROUP BY market_id),
tv AS (SELECT market_id, round(sum(CAST(value AS DECIMAL(38,12))), 6)::DOUBLE AS trade_volume FROM trade_rows GROUP BY market_id),
bv AS (SELECT market_id, round(sum(CAST(value AS DECIMAL(38,12))), 6)::DOUBLE AS bet_volume FROM bet_table GROUP BY market_id)
SELECT fv.market_id, feed_volume, trade_volume, bet_volume,
  coalesce(abs(trade_volume - feed_volume) <= abs(feed_volume) * 1e-6
           AND abs(bet_volume - feed_volume) <= abs(feed_volume) * 1e-6, false) AS ok
FROM fv LEFT JOIN tv ON tv.market_id = fv.market_id LEFT JOIN bv ON bv.market_id = fv.market_id
"""
FEED_NORMALIZATION_SQL = STAGED_UNCAPPED_CTE + _EVENTS + _MARKETS + _CONTRACTS + _TRADES + _BETS + _COUNTS
FEED_NORMALIZATION_CAPPED_SQL = STAGED_CAPPED_CTE + _EVENTS + _MARKETS + _CONTRACTS + _TRADES + _BETS + _COUNTS

ELIGIBLE_ACCOUNTS_SQL = "SELECT id, name, countryId, balance FROM accounts WHERE approved AND NOT excluded"
ADDRESS_FLATTEN_SQL = "SELECT id, replace(address, chr(10), ' ') AS address FROM accounts"

_LINE_COLUMNS = ("sports_id, event_id, settled_date, full_description, scheduled_off, event, dt_actual_off, "
                 "selection_id, selection, odds, number_bets, volume_matched, latest_taken, first_taken, win_flag, in_play")

DUPLICATE_FEED_LINES_SQL = f"""
SELECT min(feed_line) AS first_line, count(*) AS copies, event_id AS market_id, selection_id
FROM exchange_feed GROUP BY {_LINE_COLUMNS} HAVING count(*) > 1
"""
MARKET_TWO_EVENTS_SQL = """
SELECT event_id AS market_id, count(DISTINCT full_description) AS descriptions,
  count(DISTINCT lower(regexp_replace(trim(full_description), ' +', ' ', 'g'))) AS normalized
FROM exchange_feed WHERE full_description IS NOT NULL
GROUP BY event_id HAVING count(DISTINCT full_description) > 1
"""
IN_PLAY_SHARE_SQL = f"""
WITH lines AS (SELECT DISTINCT {_LINE_COLUMNS} FROM exchange_feed WHERE full_description IS NOT NULL),
sums AS (
  SELECT full_description AS event,
    round(coalesce(sum(CAST(volume_matched AS DECIMAL(38,12))), 0), 6)::DOUBLE AS total,
    round(coalesce(sum(CAST(volume_matched AS DECIMAL(38,12))) FILTER (WHERE in_play = 'IP'), 0), 6)::DOUBLE AS in_play
  FROM lines GROUP BY full_description)
SELECT event, total, in_play, CASE WHEN total <> 0 THEN in_play / total END AS share FROM sums
"""
ODDS_BAND_HISTOGRAM_SQL = """
SELECT sports_id,
  CASE WHEN odds >= 50 THEN '50+' WHEN odds >= 20 THEN '20-49.99' WHEN odds >= 10 THEN '10-19.99'
       WHEN odds >= 5 THEN '5-9.99' WHEN odds >= 3 THEN '3-4.99' WHEN odds >= 2 THEN '2-2.99' ELSE '1.01-1.99' END AS band,
  count(*) AS lines, CAST(sum(number_bets) AS BIGINT) AS trades,
  round(sum(CAST(volume_matched AS DECIMAL(38,12))), 6)::DOUBLE AS volume
FROM exchange_feed WHERE odds IS NOT NULL GROUP BY ALL
"""
MARKET_OVERROUND_SQL = f"""
WITH lines AS (SELECT DISTINCT {_LINE_COLUMNS} FROM exchange_feed),
sel AS (
  SELECT event_id, selection_id,
    CAST(sum(CAST(odds AS DECIMAL(38,12)) * CAST(volume_matched AS DECIMAL(38,12)))
         / sum(CAST(volume_matched AS DECIMAL(38,12))) AS DOUBLE) AS price
  FROM lines WHERE volume_matched > 0 GROUP BY event_id, selection_id)
SELECT event_id AS market_id, count(*) AS selections, sum(1.0 / price) AS book
FROM sel GROUP BY event_id HAVING count(*) >= 2
"""
LATE_SETTLED_MARKETS_SQL = """
WITH spans AS (
  SELECT event_id, min(try_strptime(scheduled_off, '%d-%m-%Y %H:%M')) AS first_start,
    max(try_strptime(settled_date, '%d-%m-%Y %H:%M:%S')) AS last_settled
  FROM exchange_feed GROUP BY event_id)
SELECT event_id AS market_id, first_start, last_settled,
  (epoch_us(last_settled) - epoch_us(first_start)) / 3.6e9 AS lag_hours
FROM spans WHERE first_start IS NOT NULL AND last_settled IS NOT NULL
  AND (epoch_us(last_settled) - epoch_us(first_start)) / 3.6e9 > 24
"""

# ---------------------------------------------------------------- store

STORE_INVALID_WINNER_MARKETS_SQL = """
SELECT market_id, CAST(sum(coalesce(winner, 0)) AS BIGINT) AS winners, count(*) AS contracts,
  count(*) FILTER (WHERE winner IS NULL) AS null_flags
FROM store_contracts GROUP BY market_id HAVING sum(coalesce(winner, 0)) <> 1
"""
STORE_EVENT_TIMES_SQL = """
SELECT id, try_strptime(startTime, '%Y-%m-%d %H:%M:%S') AS start_time, try_strptime(endTime, '%Y-%m-%d %H:%M:%S') AS end_time,
  CAST((try_strptime(startTime, '%Y-%m-%d %H:%M:%S') IS NULL)::INTEGER
       + (try_strptime(endTime, '%Y-%m-%d %H:%M:%S') IS NULL)::INTEGER AS INTEGER) AS bad_fields
FROM store_events
"""

_PK = [("countries", ["id"]), ("accounts", ["id"]), ("kyc_documents", ["id"]), ("categories", ["name"]),
       ("store_events", ["id"]), ("store_markets", ["id"]), ("store_contracts", ["id", "market_id"]),
       ("store_bets", ["id"]), ("store_trades", ["id"])]


def _key_text(cols, alias=""):
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST({alias}{c} AS VARCHAR), '')" for c in cols) + ")"


PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {_key_text(k)} AS key_text, count(*) AS rows,
  CASE WHEN {' OR '.join(f'{c} IS NULL' for c in k)} THEN 'null' ELSE 'duplicate' END AS problem
FROM {t} GROUP BY {', '.join(k)} HAVING {' OR '.join(f'{c} IS NULL' for c in k)} OR count(*) > 1"""
    for t, k in _PK)

_FK = [("accounts", ["countryId"], "countries", ["id"]), ("kyc_documents", ["userId"], "accounts", ["id"]),
       ("store_events", ["category"], "categories", ["name"]), ("store_markets", ["event_id"], "store_events", ["id"]),
       ("store_contracts", ["market_id"], "store_markets", ["id"]),
       ("store_bets", ["contract_id", "market_id"], "store_contracts", ["id", "market_id"]),
       ("store_bets", ["user_id"], "accounts", ["id"]),
       ("store_trades", ["back_bet_id"], "store_bets", ["id"]), ("store_trades", ["lay_bet_id"], "store_bets", ["id"])]

_FIRST_COLUMN = {"accounts": "id", "kyc_documents": "id", "store_events": "id", "store_markets": "id",
                 "store_contracts": "id", "store_bets": "id", "store_trades": "id"}

FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(c.{_FIRST_COLUMN[t]} AS VARCHAR) AS row_id, '{'+'.join(k)}' AS reference,
  {_key_text(k, 'c.')} AS value
FROM {t} c WHERE {' AND '.join(f'c.{x} IS NOT NULL' for x in k)}
  AND NOT EXISTS (SELECT 1 FROM {p} p WHERE {' AND '.join(f'p.{pc} = c.{x}' for x, pc in zip(k, pk))})"""
    for t, k, p, pk in _FK)

_REQUIRED = {
    "countries": ["id", "name"],
    "accounts": ["id", "name", "address", "date", "phone", "email", "excluded", "approved", "balance"],
    "kyc_documents": ["id", "type", "file", "approved", "userId"],
    "categories": ["name"],
    "store_events": ["name", "startTime", "endTime", "category"],
    "store_markets": ["event_id", "name"],
    "store_contracts": ["name", "winner"],
    "store_bets": ["market_id", "contract_id", "user_id", "odd", "value", "type"],
    "store_trades": ["back_bet_id", "lay_bet_id", "odd", "value"],
}
_LIMITED = [("countries", "id"), ("accounts", "countryId"), ("categories", "name"), ("store_events", "category")]

COLUMN_CHECK_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
     for t, cols in _REQUIRED.items() for c in cols]
    + [f"SELECT '{t}', '{c}', 'max_length_255', count(*) FILTER (WHERE length({c}) > 255) FROM {t}" for t, c in _LIMITED]
) + "\n) WHERE violations > 0"

_LEGS = """legs AS (
  SELECT id AS trade_id, odd, value, back_bet_id AS bet_id, true AS is_back FROM store_trades
  UNION ALL SELECT id, odd, value, lay_bet_id, false FROM store_trades)"""

SELF_MATCHED_TRADES_SQL = """
SELECT t.id AS trade_id, b.user_id, b.market_id, t.value
FROM store_trades t JOIN store_bets b ON b.id = t.back_bet_id JOIN store_bets l ON l.id = t.lay_bet_id
WHERE b.user_id = l.user_id
"""
INELIGIBLE_ACCOUNT_BETS_SQL = """
SELECT b.id AS bet_id, b.user_id,
  CASE WHEN a.id IS NULL THEN 'unknown_account' WHEN a.excluded THEN 'excluded' ELSE 'not_approved' END AS reason, b.value
FROM store_bets b LEFT JOIN accounts a ON a.id = b.user_id
WHERE a.id IS NULL OR a.excluded OR NOT a.approved
"""
MARKET_LIQUIDITY_PROFILE_SQL = """
SELECT b.market_id, count(*) AS trades, count(DISTINCT b.contract_id) AS contracts,
  round(sum(CAST(t.value AS DECIMAL(38,12))), 6)::DOUBLE AS value, min(t.odd) AS min_odd, max(t.odd) AS max_odd,
  CASE WHEN sum(CAST(t.value AS DECIMAL(38,12))) <> 0 THEN
    CAST(sum(CAST(t.odd AS DECIMAL(38,12)) * CAST(t.value AS DECIMAL(38,12))) / sum(CAST(t.value AS DECIMAL(38,12))) AS DOUBLE)
  END AS vwap_odd
FROM store_trades t JOIN store_bets b ON b.id = t.back_bet_id GROUP BY b.market_id
"""
KYC_CONSISTENCY_SQL = """
SELECT a.id AS user_id, count(d.id) AS documents
FROM accounts a LEFT JOIN kyc_documents d ON d.userId = a.id
WHERE a.approved GROUP BY a.id
HAVING count(d.id) FILTER (WHERE lower(trim(d.approved)) = 'true') = 0
"""
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in
    ["exchange_feed", "accounts", "kyc_documents", "countries", "locale_quotas", "categories", "store_events",
     "store_markets", "store_contracts", "store_bets", "store_trades"])
ACCOUNT_COUNTRY_VIEW_SQL = """
SELECT a.id AS user_id, a.name AS user_name, a.date AS date_of_birth, a.countryId AS country_id, c.name AS country_name
FROM accounts a JOIN countries c ON c.id = a.countryId
"""
CONTRACT_HIERARCHY_VIEW_SQL = """
SELECT c.name AS category_name, e.id AS event_id, e.name AS event_name, m.id AS market_id, m.name AS market_name,
  k.id AS contract_id, k.name AS contract_name, k.winner
FROM categories c JOIN store_events e ON e.category = c.name JOIN store_markets m ON m.event_id = e.id
JOIN store_contracts k ON k.market_id = m.id
"""
STORE_WINNER_REPAIR_SQL = f"""
WITH r AS (
  SELECT id, market_id, name, coalesce(winner, 0) AS flag,
    sum(coalesce(winner, 0)) OVER (PARTITION BY market_id) AS flags,
    row_number() OVER (PARTITION BY market_id ORDER BY coalesce(winner, 0) DESC, {_h('winner', 'market_id', 'id')}, id, name NULLS FIRST, winner NULLS FIRST) AS pick
  FROM store_contracts)
SELECT id, market_id, name, CAST(CASE WHEN flags = 1 THEN flag WHEN pick = 1 THEN 1 ELSE 0 END AS INTEGER) AS winner FROM r
"""

# ---------------------------------------------------------------- wide table

WIDE_CTE = """WITH ev AS (
  SELECT category AS category_name, id AS event_id, name AS event_name,
    try_strptime(startTime, '%Y-%m-%d %H:%M:%S') AS start_time, try_strptime(endTime, '%Y-%m-%d %H:%M:%S') AS end_time
  FROM store_events
), hier AS (
  SELECT ev.*, m.id AS market_id, m.name AS market_name, k.id AS contract_id, k.name AS contract_name, k.winner
  FROM ev JOIN categories c ON c.name = ev.category_name JOIN store_markets m ON m.event_id = ev.event_id
  JOIN store_contracts k ON k.market_id = m.id
), trade_leg AS (
  SELECT id AS trade_id, odd AS trade_odd, value AS trade_value, lay_bet_id AS bet_id FROM store_trades
  UNION ALL SELECT id, odd, value, back_bet_id FROM store_trades
), people AS (
  SELECT a.id AS user_id, a.name AS user_name, a.address, a.date AS date_of_birth, a.phone, a.email,
    CAST(a.excluded AS SMALLINT) AS excluded, CAST(a.approved AS SMALLINT) AS approved, a.balance,
    a.countryId AS country_id, c.name AS country_name
  FROM accounts a JOIN countries c ON c.id = a.countryId
), wide AS (
  SELECT p.user_id, p.user_name, p.address, p.date_of_birth, p.phone, p.email, p.excluded, p.approved, p.balance,
    p.country_id, p.country_name, h.category_name, h.event_id, h.event_name, h.start_time, h.end_time,
    h.market_id, h.market_name, h.contract_id, h.contract_name, h.winner,
    b.id AS bet_id, b.odd AS bet_odd, b.value AS bet_value, b.type AS bet_type,
    l.trade_id, l.trade_odd, l.trade_value
  FROM store_bets b JOIN trade_leg l ON l.bet_id = b.id
  JOIN hier h ON h.contract_id = b.contract_id AND h.market_id = b.market_id
  JOIN people p ON p.user_id = b.user_id
)"""

_DSUM = "round(sum(CAST({} AS DECIMAL(38,12))), 6)::DOUBLE"

WIDE_TABLE_SQL = WIDE_CTE + "\nSELECT * FROM wide"
VOLUME_BY_CATEGORY_SQL = WIDE_CTE + f"""
SELECT category_name, count(*) AS bets, count(DISTINCT trade_id) AS trades, count(DISTINCT user_id) AS accounts,
  {_DSUM.format('bet_value')} AS volume
FROM wide GROUP BY category_name
"""
TOP_EVENTS_BY_VOLUME_SQL = WIDE_CTE + """
, per AS (SELECT event_id, event_name, category_name, sum(CAST(bet_value AS DECIMAL(38,12))) AS v, count(*) AS bets
          FROM wide GROUP BY event_id, event_name, category_name)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY v DESC, event_id) AS INTEGER) AS rank, event_id, event_name, category_name,
    round(v, 6)::DOUBLE AS volume, bets FROM per) WHERE rank <= 100
"""
TOP_MARKETS_BY_VOLUME_SQL = WIDE_CTE + """
, per AS (SELECT market_id, event_id, min(market_name) AS market_name, sum(CAST(bet_value AS DECIMAL(38,12))) AS v,
          count(DISTINCT trade_id) AS trades FROM wide GROUP BY market_id, event_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY v DESC, market_id, event_id) AS INTEGER) AS rank, market_id, event_id,
    market_name, round(v, 6)::DOUBLE AS volume, trades FROM per) WHERE rank <= 100
"""
ACCOUNT_TURNOVER_SQL = WIDE_CTE + """
SELECT user_id, min(user_name) AS user_name, min(country_id) AS country_id, count(*) AS bets,
  coalesce(round(sum(CAST(bet_value AS DECIMAL(38,12))) FILTER (WHERE bet_type = 'BACK'), 6)::DOUBLE, 0) AS back_stake,
  coalesce(round(sum(CAST(bet_value AS DECIMAL(38,12))) FILTER (WHERE bet_type = 'LAY'), 6)::DOUBLE, 0) AS lay_stake,
  count(DISTINCT market_id) AS markets
FROM wide GROUP BY user_id
"""
COUNTRY_TURNOVER_SQL = WIDE_CTE + f"""
SELECT country_id, category_name, min(country_name) AS country_name, count(DISTINCT user_id) AS accounts,
  count(*) AS bets, {_DSUM.format('bet_value')} AS volume
FROM wide GROUP BY country_id, category_name
"""
ACCOUNT_SETTLEMENT_PNL_SQL = WIDE_CTE + """
, res AS (
  SELECT user_id, winner,
    CASE WHEN winner IS NULL THEN NULL
      WHEN bet_type = 'BACK' THEN CASE WHEN winner = 1 THEN CAST(bet_value AS DECIMAL(38,12)) * (CAST(bet_odd AS DECIMAL(38,12)) - 1)
                                       ELSE -CAST(bet_value AS DECIMAL(38,12)) END
      WHEN bet_type = 'LAY' THEN CASE WHEN winner = 0 THEN CAST(bet_value AS DECIMAL(38,12))
                                      ELSE -CAST(bet_value AS DECIMAL(38,12)) * (CAST(bet_odd AS DECIMAL(38,12)) - 1) END
    END AS result
  FROM wide)
SELECT user_id, count(*) FILTER (WHERE winner IS NOT NULL) AS settled_bets,
  count(*) FILTER (WHERE winner IS NULL) AS unsettled_bets, coalesce(round(sum(result), 6)::DOUBLE, 0) AS pnl
FROM res GROUP BY user_id
"""
DAILY_VOLUME_BY_CATEGORY_SQL = WIDE_CTE + """
, daily AS (
  SELECT category_name, CAST(start_time AS DATE) AS day, sum(CAST(bet_value AS DECIMAL(38,12))) AS v, count(*) AS bets
  FROM wide WHERE start_time IS NOT NULL GROUP BY category_name, CAST(start_time AS DATE))
SELECT d.category_name, d.day, round(d.v, 6)::DOUBLE AS volume, d.bets,
  (SELECT round(sum(x.v), 6)::DOUBLE FROM daily x WHERE x.category_name IS NOT DISTINCT FROM d.category_name
     AND x.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) AS volume_7d
FROM daily d
"""

# ---------------------------------------------------------------- accounts

COUNTRY_DIMENSION_SQL = """
SELECT q.id, c.name FROM (SELECT DISTINCT string_split(locale, '_')[-1] AS id FROM locale_quotas) q
LEFT JOIN countries c ON c.id = q.id
"""
DOCUMENT_TABLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS id,
  ['Driver License', 'Identification Card', 'Bill'][1 + {_h('document_type', 'id')} % 3] AS type,
  'doc_' || substr(md5(concat_ws('|', '{SEED}', 'file', CAST(id AS VARCHAR))), 1, 12) || '.' ||
    ['pdf', 'png', 'jpeg'][1 + {_h('file_extension', 'id')} % 3] AS file,
  CASE WHEN approved THEN 'True' ELSE 'False' END AS approved, id AS user_id
FROM accounts
"""

MARKET_SETTLEMENT_SQL = """
WITH flags AS (SELECT id AS contract_id, market_id, max(winner) AS winner FROM store_contracts GROUP BY id, market_id),
res AS (
  SELECT b.market_id, b.type, f.winner, CAST(b.value AS DECIMAL(38,12)) AS v,
    CASE WHEN f.winner IS NULL THEN NULL
      WHEN b.type = 'BACK' THEN CASE WHEN f.winner = 1 THEN CAST(b.value AS DECIMAL(38,12)) * (CAST(b.odd AS DECIMAL(38,12)) - 1)
                                     ELSE -CAST(b.value AS DECIMAL(38,12)) END
      WHEN b.type = 'LAY' THEN CASE WHEN f.winner = 0 THEN CAST(b.value AS DECIMAL(38,12))
                                    ELSE -CAST(b.value AS DECIMAL(38,12)) * (CAST(b.odd AS DECIMAL(38,12)) - 1) END
    END AS r
  FROM store_bets b JOIN flags f ON f.contract_id = b.contract_id AND f.market_id = b.market_id),
per AS (
  SELECT market_id, count(*) AS bets, count(*) FILTER (WHERE winner IS NULL) AS unsettled_bets, sum(v) AS stake,
    coalesce(sum(r) FILTER (WHERE type = 'BACK'), 0) AS back, coalesce(sum(r) FILTER (WHERE type = 'LAY'), 0) AS lay
  FROM res GROUP BY market_id)
SELECT market_id, bets, unsettled_bets, round(stake, 6)::DOUBLE AS stake, round(back, 6)::DOUBLE AS back_profit,
  round(lay, 6)::DOUBLE AS lay_profit, abs(back + lay) <= stake * 1e-6 AS balanced
FROM per
"""
SCHEDULE_DRIFT_MARKETS_SQL = """
WITH spans AS (
  SELECT event_id, min(try_strptime(scheduled_off, '%d-%m-%Y %H:%M')) AS scheduled_start,
    min(try_strptime(dt_actual_off, '%d-%m-%Y %H:%M:%S')) AS actual_start
  FROM exchange_feed GROUP BY event_id)
SELECT event_id AS market_id, scheduled_start, actual_start,
  (epoch(actual_start) - epoch(scheduled_start)) / 60.0 AS drift_minutes
FROM spans WHERE scheduled_start IS NOT NULL AND actual_start IS NOT NULL
  AND abs((epoch(actual_start) - epoch(scheduled_start)) / 60.0) > 15
"""

# ---------------------------------------------------------------- loads, merges and publishing

_STORE_NAMES = ["store_events", "store_markets", "store_contracts", "store_bets", "store_trades", "accounts",
                "countries", "categories", "kyc_documents"]

STORE_DATABASE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_in_database FROM {t}" for t in _STORE_NAMES)
NORMALIZED_CSV_WRITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, count(*) AS rows_matching FROM {t}" for t in _STORE_NAMES)

STORE_CONTRACT_UPSERT_SQL = STAGED_UNCAPPED_CTE + _CONTRACTS + """
SELECT id, market_id, name, winner FROM contract_table
UNION ALL
SELECT s.id, s.market_id, s.name, s.winner FROM store_contracts s
WHERE NOT EXISTS (SELECT 1 FROM contract_table c WHERE c.id = s.id AND c.market_id = s.market_id)
"""

WAREHOUSE_OVERWRITE_SQL = WIDE_TABLE_SQL
WIDE_TABLE_PUBLISH_SQL = WIDE_CTE + """
SELECT 'warehouse' AS sink, count(*) AS rows FROM wide
UNION ALL SELECT 'csv', count(*) FROM wide
"""

_TARGETS = {"store_events": "event", "store_markets": "market", "store_contracts": "contract", "store_bets": "bet",
            "store_trades": "trade", "accounts": "user", "countries": "country", "categories": "category",
            "kyc_documents": "document"}
_LOAD_ORDER = ["countries", "categories", "accounts", "store_events", "kyc_documents", "store_markets",
               "store_contracts", "store_bets", "store_trades"]

STORE_FULL_REFRESH_SQL = f"""
WITH pk AS ({PRIMARY_KEY_CHECK_SQL}),
fk AS ({FOREIGN_KEY_CHECK_SQL}),
col AS ({COLUMN_CHECK_SQL}),
v AS (
  SELECT table_name, sum(n) AS n FROM (
    SELECT table_name, sum(rows) AS n FROM pk GROUP BY table_name
    UNION ALL SELECT table_name, count(*) FROM fk GROUP BY table_name
    UNION ALL SELECT table_name, sum(violations) FROM col GROUP BY table_name) GROUP BY table_name),
counts AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, '{_TARGETS[t]}' AS target, {i} AS ord, count(*) AS row_count FROM {t}" for i, t in enumerate(_LOAD_ORDER))})
SELECT c.target AS table_name, c.row_count, CAST(coalesce(v.n, 0) AS BIGINT) AS violations,
  (SELECT coalesce(sum(n), 0) = 0 FROM v) AS loaded
FROM counts c LEFT JOIN v ON v.table_name = c.table_name
"""

EXCHANGE_DAILY_REFRESH_SQL = STAGED_UNCAPPED_CTE + _EVENTS + _MARKETS + _CONTRACTS + _TRADES + _BETS + """
, people AS (
  SELECT a.id AS user_id, a.name AS user_name, a.address, a.date AS date_of_birth, a.phone, a.email,
    CAST(a.excluded AS SMALLINT) AS excluded, CAST(a.approved AS SMALLINT) AS approved, a.balance,
    a.countryId AS country_id, c.name AS country_name
  FROM accounts a JOIN countries c ON c.id = a.countryId
), trade_leg AS (
  SELECT id AS trade_id, odd AS trade_odd, value AS trade_value, lay_bet_id AS bet_id FROM trade_table
  UNION ALL SELECT id, odd, value, back_bet_id FROM trade_table
), cats AS (SELECT DISTINCT category AS name FROM staged WHERE category IS NOT NULL)
SELECT p.user_id, p.user_name, p.address, p.date_of_birth, p.phone, p.email, p.excluded, p.approved, p.balance,
  p.country_id, p.country_name, e.category AS category_name, e.id AS event_id, e.name AS event_name,
  e.startTime AS start_time, e.endTime AS end_time, m.id AS market_id, m.name AS market_name,
  k.id AS contract_id, k.name AS contract_name, k.winner, b.id AS bet_id, b.odd AS bet_odd, b.value AS bet_value,
  b.type AS bet_type, l.trade_id, l.trade_odd, l.trade_value
FROM bet_table b JOIN trade_leg l ON l.bet_id = b.id
JOIN contract_table k ON k.id = b.contract_id AND k.market_id = b.market_id
JOIN market_table m ON m.id = k.market_id
JOIN event_table e ON e.id = m.event_id
JOIN cats ON cats.name = e.category
JOIN people p ON p.user_id = b.user_id
"""

ACCOUNT_TABLE_SQL = f"""
WITH q AS (
  SELECT locale, quota, coalesce(sum(quota) OVER (ORDER BY locale ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM locale_quotas WHERE quota >= 1
), a AS (SELECT CAST(start + i AS BIGINT) AS id, locale FROM (SELECT *, unnest(range(1, quota + 1)) AS i FROM q)),
d AS (SELECT CAST(DATE '2026-09-01' - INTERVAL 90 YEAR AS DATE) AS oldest,
             CAST(DATE '2026-09-01' - INTERVAL 18 YEAR AS DATE) AS youngest)
SELECT a.id, a.locale, string_split(a.locale, '_')[-1] AS country_id, 'Customer ' || a.id AS name,
  'Street ' || ({_h('street', 'a.id')} % 999 + 1) || ' ' || lpad(CAST({_h('zip', 'a.id')} % 100000 AS VARCHAR), 5, '0')
    || ' ' || string_split(a.locale, '_')[-1] AS address,
  CAST(d.oldest + CAST({_h('birth', 'a.id')} % (date_diff('day', d.oldest, d.youngest) + 1) AS INTEGER) AS DATE) AS date_of_birth,
  '+' || lpad(CAST({_h('phone', 'a.id')} % 1000000000 AS VARCHAR), 9, '0') AS phone,
  'customer' || a.id || '@mail.example' AS email,
  {_h('excluded', 'a.id')} % 10000 < 800 AS excluded,
  {_h('approved', 'a.id')} % 10000 < 8000 AS approved,
  CAST({_h('balance', 'a.id')} % 1000000 AS DOUBLE) AS balance
FROM a CROSS JOIN d
"""


def _quarantine_counts(t: str) -> str:
    pk = dict(_PK)[t]
    bad = [" OR ".join(f"c.{k} IS NULL" for k in pk), "c._key_rows > 1"]
    for child, cols, parent, pcols in _FK:
        if child == t:
            present = " AND ".join(f"c.{x} IS NOT NULL" for x in cols)
            match = " AND ".join(f"p.{pc} = c.{x}" for x, pc in zip(cols, pcols))
            bad.append(f"({present} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match}))")
    bad += [f"c.{col} IS NULL" for col in _REQUIRED[t]]
    bad += [f"coalesce(length(c.{col}) > 255, false)" for tt, col in _LIMITED if tt == t]
    cond = " OR ".join(f"({b})" for b in bad)
    return (f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE NOT ({cond})) AS clean_rows, "
            f"count(*) FILTER (WHERE {cond}) AS quarantined_rows "
            f"FROM (SELECT *, count(*) OVER (PARTITION BY {', '.join(pk)}) AS _key_rows FROM {t}) c")


STORE_QUARANTINE_SPLIT_SQL = "\nUNION ALL\n".join(_quarantine_counts(t) for t in _STORE_NAMES)

"""Plain SQL equivalents of the queries in :mod:`tillwatch.queries.rules`."""

from tillwatch.queries import common_sql as sql
from tillwatch.queries.common_sql import (
    BY_CARD,
    CARD_ORDER,
    HITS,
    HOLDERS,
    NIGHTLY_REPORTS,
    STAGED,
    VALID_OPERATIONS,
    OPERATIONS_WITH_CARD_AND_TIME,
)

ENRICH_TRANSACTIONS = f"""
SELECT trans_id, trans_date, card_num, account, valid_to, client_id, fio, passport_num, passport_valid_to, phone
FROM txn_feed JOIN ({HOLDERS}) USING (card_num)
"""

BLACKLISTED_CARDS = f"""
SELECT card_num, account, client_id, passport_num, entered, blocked_from
FROM ({HOLDERS}) JOIN (
    SELECT trim(passport_num, ' ') AS listed, min(entry_dt) AS entered,
        min(greatest(entry_dt, file_date)) AS blocked_from
    FROM blacklist_feed WHERE entry_dt IS NOT NULL GROUP BY 1) ON listed = trim(passport_num, ' ')
"""

LOCATE_TRANSACTIONS = f"""
SELECT trans_id, trans_date, card_num, terminal, terminal_type, terminal_city, terminal_address,
    coalesce(c.file_date <= trans_date::DATE, false) AS removed
FROM ({sql.with_terminal_location("FROM txn_feed")}) LEFT JOIN ({sql.calendar("terminal_feed")}) c ON c.previous = listed_on
WHERE listed_on IS NOT NULL
"""

CARD_TIMELINE = f"""
SELECT card_num, business_day, seq_no, trans_id, trans_date, amt, oper_result, client_id
FROM (
    SELECT *, trans_date::DATE AS business_day,
        row_number() OVER (PARTITION BY card_num, trans_date::DATE ORDER BY {CARD_ORDER}) AS seq_no
    FROM ({OPERATIONS_WITH_CARD_AND_TIME}))
JOIN ({HOLDERS}) USING (card_num)
"""

CITY_CHANGES = f"""
SELECT card_num, trans_id, trans_date, terminal_city, prev_at, prev_city,
    dense_rank() OVER (PARTITION BY card_num ORDER BY trans_date) AS change_no
FROM ({sql.select_city_changes(STAGED)})
"""

_RUNS = f"""
WITH ordered AS MATERIALIZED (SELECT *, row_number() OVER ({BY_CARD}) AS place FROM ({OPERATIONS_WITH_CARD_AND_TIME})),
members AS (
    SELECT o.card_num, o.place,
        count(*) FILTER (WHERE NOT coalesce(p.oper_result = 'REJECT' AND o.amt < p.amt, false))
            OVER (PARTITION BY o.card_num ORDER BY o.place) AS run_no
    FROM ordered o LEFT JOIN ordered p ON p.card_num = o.card_num AND p.place = o.place - 1
    WHERE o.oper_result = 'REJECT'),
runs AS (SELECT card_num, run_no, count(*) AS rejects, min(place) AS head, max(place) AS tail FROM members GROUP BY ALL)
SELECT r.card_num, run_no, rejects, f.trans_date AS first_at, f.amt AS first_amt, l.trans_date AS last_at,
    l.amt AS last_amt, n.trans_date AS next_at, n.oper_result AS next_result, n.amt AS next_amt, n.trans_id AS next_id
FROM runs r
JOIN ordered f ON f.card_num = r.card_num AND f.place = head
JOIN ordered l ON l.card_num = r.card_num AND l.place = tail
LEFT JOIN ordered n ON n.card_num = r.card_num AND n.place = tail + 1
"""

REJECT_RUNS = f"SELECT * EXCLUDE (next_id) FROM ({_RUNS})"

INVALID_PASSPORT = f"""
SELECT trans_id, trans_date, card_num, client_id, passport_num AS passport, expired, blocked
FROM ({sql.with_passport_flags("FROM txn_feed")}) WHERE expired OR blocked
"""

EXPIRED_CONTRACT = f"""
SELECT trans_id, trans_date, card_num, client_id, account, valid_to, (trans_date::DATE - valid_to)::INT AS days_over
FROM ({ENRICH_TRANSACTIONS}) WHERE days_over > 0
"""

CITY_HOP_ANY_GAP = f"""
SELECT trans_id, trans_date, card_num, client_id, terminal_city, prev_at, prev_city
FROM ({sql.select_city_changes(STAGED)}) JOIN ({HOLDERS}) USING (card_num)
"""

CITY_HOP = (
    f"SELECT * FROM ({CITY_HOP_ANY_GAP}) WHERE trans_date <= prev_at + INTERVAL 1 HOUR"
)

AMOUNT_GUESSING = f"""
SELECT trans_id, trans_date, card_num, client_id, amt, first_at, first_amt
FROM ({sql.select_amount_guessing(STAGED)}) JOIN ({HOLDERS}) USING (card_num)
"""

SLOW_AMOUNT_GUESSING = f"""
SELECT next_id AS trans_id, next_at AS trans_date, card_num, client_id, next_amt AS amt, rejects, first_at, last_at
FROM ({_RUNS}) JOIN ({HOLDERS}) USING (card_num)
WHERE rejects >= 2 AND last_at >= first_at + INTERVAL 20 MINUTE AND next_result = 'SUCCESS' AND next_amt < last_amt
"""

FRAUD_REPORT = sql.report(HITS)

REPORT_RESTATEMENT = f"""
SELECT event_dt, passport, fio, phone, event_type,
    count(*) FILTER (WHERE published) AS published_rows, count(*) FILTER (WHERE NOT published) AS restated_rows
FROM (
    SELECT *, true AS published FROM ({NIGHTLY_REPORTS})
    UNION ALL SELECT *, false FROM ({sql.report(sql.hits(VALID_OPERATIONS))}))
GROUP BY ALL HAVING published_rows <> restated_rows
"""

"""SQL equivalents of the queries in :mod:`tillwatch.queries.monitoring`."""

from tillwatch.queries.common_sql import (
    BY_CARD,
    HITS,
    HOLDERS,
    STAGED,
    OPERATIONS_WITH_CARD_AND_TIME,
    LATEST_VERDICTS,
    with_rule_flags,
    select_city_changes,
    with_terminal_location,
    total,
)

_RULES = "['invalid_passport', 'expired_contract', 'city_hop', 'amount_guessing']"

FRAUD_DAILY_SUMMARY = f"""
WITH hits AS MATERIALIZED (
    SELECT business_day, event_type, client_id,
        min(business_day) OVER (PARTITION BY event_type, client_id) AS first_day
    FROM ({HITS})),
grid AS (
    SELECT business_day, unnest({_RULES}) AS event_type, operations
    FROM (SELECT trans_date::DATE AS business_day, count(*) AS operations FROM txn_feed GROUP BY 1)
    WHERE business_day IS NOT NULL)
SELECT g.business_day, g.event_type, operations, count(client_id) AS hits, count(DISTINCT client_id) AS client_count,
    count(DISTINCT client_id) FILTER (WHERE first_day = g.business_day) AS new_clients,
    (SELECT count(*) FROM hits w
        WHERE w.event_type = g.event_type AND g.business_day - w.business_day BETWEEN 0 AND 6) AS hits_7d,
    count(client_id) / operations AS hit_rate
FROM grid g LEFT JOIN hits USING (business_day, event_type) GROUP BY g.business_day, g.event_type, operations
"""

RULE_OVERLAP = f"""
SELECT invalid_passport, expired_contract, city_hop, amount_guessing, count(*) AS operations,
    count(DISTINCT client_id) AS client_count, {total("amt")} AS total_amt
FROM ({with_rule_flags(STAGED)}) GROUP BY ALL
"""

FRAUD_EXPOSURE_ROLLUP = f"""
SELECT (3 - grouping(event_type) - grouping(terminal_city) - grouping(terminal_type))::INT AS depth,
    event_type, terminal_city, terminal_type, count(*) AS hits, count(DISTINCT client_id) AS client_count,
    {total("if(oper_result = 'SUCCESS', amt, 0)")} AS paid_amt,
    {total("if(oper_result = 'REJECT', amt, 0)")} AS declined_amt
FROM ({with_terminal_location(HITS)}) GROUP BY ROLLUP (event_type, terminal_city, terminal_type) HAVING count(*) > 0
"""

RULE_THRESHOLD_SWEEP = f"""
WITH steps AS (
    SELECT *, row_number() OVER card AS place,
        coalesce(lag(oper_result) OVER card = 'REJECT' AND lag(amt) OVER card > amt, false) AS fell
    FROM ({OPERATIONS_WITH_CARD_AND_TIME}) WINDOW card AS ({BY_CARD})),
chains AS (
    SELECT card_num, min_rejects, trans_date - lag(trans_date, min_rejects) OVER card AS took
    FROM steps, (VALUES (2), (3), (4)) lengths(min_rejects)
    WINDOW card AS (PARTITION BY min_rejects, card_num ORDER BY place)
    QUALIFY oper_result = 'SUCCESS' AND bool_and(fell) OVER (card ROWS min_rejects - 1 PRECEDING))
SELECT 'city_hop' AS event_type, 0 AS min_rejects, window_minutes, count(card_num) AS flagged,
    count(DISTINCT card_num) AS card_count
FROM (VALUES (15), (30), (60), (120), (240)) windows(window_minutes)
LEFT JOIN ({select_city_changes(STAGED)}) ON trans_date - prev_at <= to_minutes(window_minutes) GROUP BY window_minutes
UNION ALL
SELECT 'amount_guessing', s.min_rejects, window_minutes, count(card_num), count(DISTINCT card_num)
FROM (FROM (VALUES (2), (3), (4)) lengths(min_rejects), (VALUES (10), (20), (30), (60)) windows(window_minutes)) s
LEFT JOIN chains c ON c.min_rejects = s.min_rejects AND took <= to_minutes(window_minutes)
GROUP BY s.min_rejects, window_minutes
"""

RULE_PRECISION = f"""
WITH flags AS (SELECT DISTINCT trans_id, unnest([event_type, 'any']) AS event_type FROM ({HITS})),
verdicts AS (FROM ({LATEST_VERDICTS}) SEMI JOIN txn_feed USING (trans_id))
SELECT *, confirmed / nullif(reviewed, 0) AS hit_precision, confirmed / nullif(confirmed + missed, 0) AS hit_recall
FROM (
    SELECT event_type, count(trans_id) AS flagged, count(is_fraud) AS reviewed,
        count(*) FILTER (WHERE is_fraud) AS confirmed,
        (SELECT count(*) FROM verdicts v WHERE v.is_fraud) - count(*) FILTER (WHERE is_fraud) AS missed
    FROM (SELECT unnest({_RULES} || ['any']) AS event_type)
    LEFT JOIN flags USING (event_type) LEFT JOIN verdicts USING (trans_id) GROUP BY event_type)
"""

CLIENT_RISK_RANKING = f"""
SELECT business_day, (row_number() OVER (PARTITION BY business_day
    ORDER BY rules_broken DESC, hits DESC, max_amt DESC NULLS LAST, client_id))::INT AS risk_rank,
    * EXCLUDE (business_day)
FROM (
    SELECT business_day, client_id, passport_num AS passport, phone, count(DISTINCT event_type)::INT AS rules_broken,
        count(*) AS hits, max(amt) FILTER (WHERE oper_result = 'SUCCESS') AS max_amt
    FROM ({HITS}) GROUP BY ALL)
QUALIFY risk_rank <= 20
"""

TERMINAL_FRAUD_HOTSPOTS = f"""
SELECT terminal_city, (row_number() OVER (PARTITION BY terminal_city ORDER BY hits DESC, terminal))::INT AS city_rank,
    terminal, hits, card_count, operations, hits / operations AS hit_rate
FROM (
    SELECT terminal_city, terminal, count(*) AS hits, count(DISTINCT card_num) AS card_count
    FROM ({with_terminal_location(HITS)}) GROUP BY ALL)
JOIN (SELECT terminal_city, terminal, count(*) AS operations FROM ({with_terminal_location("FROM txn_feed")}) GROUP BY ALL)
USING (terminal_city, terminal) QUALIFY city_rank <= 10
"""

FRAUD_CASES = f"""
WITH marked AS (
    SELECT *, trans_date > lag(trans_date) OVER (PARTITION BY client_id ORDER BY trans_date) + INTERVAL 24 HOUR AS opens
    FROM ({HITS})),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY client_id ORDER BY trans_date) AS case_no FROM marked)
SELECT client_id, min(trans_date) AS opened_at, max(trans_date) AS last_at, count(*) AS hits,
    count(DISTINCT card_num) AS card_count, string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS event_types
FROM numbered GROUP BY client_id, case_no
"""

ALERT_THROTTLE = f"""
WITH RECURSIVE hits AS MATERIALIZED (SELECT client_id, phone, trans_date, event_type FROM ({HITS})),
alerts AS (
    SELECT client_id, min(trans_date) AS sent_at FROM hits GROUP BY client_id
    UNION ALL
    SELECT client_id, min(trans_date) FROM alerts JOIN hits USING (client_id)
    WHERE trans_date >= sent_at + INTERVAL 6 HOUR GROUP BY client_id)
SELECT client_id, sent_at, min(event_type) FILTER (WHERE trans_date = sent_at) AS event_type, phone, count(*) AS hits
FROM alerts JOIN hits USING (client_id) WHERE trans_date >= sent_at AND trans_date < sent_at + INTERVAL 6 HOUR
GROUP BY client_id, sent_at, phone
"""

EXPIRING_DOCUMENTS = f"""
WITH recent AS (
    FROM txn_feed JOIN ({HOLDERS}) USING (card_num)
    WHERE (SELECT max(file_date) FROM txn_feed) - trans_date::DATE BETWEEN 0 AND 29),
documents AS (
    SELECT 'passport' AS document, client_id AS document_key, client_id, passport_valid_to AS valid_to,
        (SELECT count(*) FROM recent r WHERE r.client_id = c.client_id) AS recent_operations
    FROM bank_clients c
    UNION ALL
    SELECT 'contract', account, client, valid_to, (SELECT count(*) FROM recent r WHERE r.account = a.account)
    FROM bank_accounts a SEMI JOIN bank_clients ON client = client_id)
SELECT * FROM (
    SELECT document, document_key, client_id, valid_to,
        (valid_to - (SELECT max(file_date) FROM txn_feed))::INT AS days_left, recent_operations
    FROM documents)
WHERE days_left BETWEEN 0 AND 30
"""

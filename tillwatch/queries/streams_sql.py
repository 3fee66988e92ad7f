"""Plain SQL equivalents of the final results of :mod:`tillwatch.queries.streams`."""

from tillwatch.queries.common_sql import (
    NIGHTLY_REPORTS,
    STAGED,
    OPERATIONS_WITH_CARD_AND_TIME,
    select_amount_guessing,
    hops,
    total,
    with_passport_flags,
)
from tillwatch.queries.history_sql import TERMINAL_HISTORY_LOAD

INGEST_STREAM = NIGHTLY_REPORTS

STREAM_TERMINAL_HISTORY = TERMINAL_HISTORY_LOAD

STREAM_DOCUMENT_ALERTS = f"""
WITH held AS ({with_passport_flags("FROM txn_feed")})
SELECT trans_id, trans_date AS event_dt, card_num, client_id, phone, 'invalid_passport' AS event_type
FROM held WHERE expired OR blocked
UNION ALL SELECT trans_id, trans_date, card_num, client_id, phone, 'expired_contract'
FROM held WHERE valid_to < business_day
"""

STREAM_CITY_HOP = f"SELECT trans_id, trans_date, card_num, terminal_city, prev_at, prev_city FROM ({hops(STAGED)})"

STREAM_AMOUNT_GUESSING = f"SELECT trans_id, trans_date, card_num, amt, first_at, first_amt FROM ({select_amount_guessing(STAGED)})"

STREAM_TERMINAL_REJECTS = """
SELECT terminal, time_bucket(INTERVAL 5 MINUTE, trans_date) - to_minutes(back) AS window_start,
    count(*) AS operations, count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects
FROM txn_feed, (VALUES (0), (5), (10), (15)) offsets(back) WHERE terminal IS NOT NULL AND trans_date IS NOT NULL
GROUP BY 1, 2 HAVING rejects >= 3 AND 2 * rejects >= operations
"""

STREAM_TRANSACTION_DEDUP = "SELECT DISTINCT * EXCLUDE (file_date) FROM txn_feed"

STREAM_CARD_SESSIONS = f"""
WITH marked AS (
    SELECT *, trans_date > lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date) + INTERVAL 20 MINUTE
        AS opens
    FROM ({OPERATIONS_WITH_CARD_AND_TIME})),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY card_num ORDER BY trans_date) AS session_no FROM marked)
SELECT card_num, min(trans_date) AS first_at, max(trans_date) AS last_at, count(*) AS operations,
    count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
    {total("if(oper_result = 'SUCCESS', amt, 0)")} AS paid_amt
FROM numbered GROUP BY card_num, session_no
"""

STREAM_REVIEW_MATCH = """
SELECT review_id, r.trans_id, reviewed_at, is_fraud, trans_date, card_num, terminal
FROM fraud_reviews r LEFT JOIN txn_feed t
ON t.trans_id = r.trans_id AND reviewed_at BETWEEN trans_date AND trans_date + INTERVAL 14 DAY
"""

"""Reference SQL for :mod:`tillwatch.queries.behaviour`."""

from tillwatch.queries.common_sql import (
    BY_CARD,
    STAGED,
    OPERATIONS_WITH_CARD_AND_TIME,
    LATEST_VERDICTS,
    select_city_changes,
    with_terminal_location,
)

CARD_VELOCITY = f"""
SELECT trans_id, card_num, trans_date,
    count(*) FILTER (WHERE oper_result = 'REJECT') OVER (card RANGE INTERVAL 20 MINUTE PRECEDING) AS rejects_20m,
    count(*) OVER (card RANGE INTERVAL 1 HOUR PRECEDING) AS operations_1h,
    count(*) OVER (card RANGE INTERVAL 24 HOUR PRECEDING) AS operations_24h,
    coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS') OVER (card RANGE INTERVAL 24 HOUR PRECEDING),
        0)::DECIMAL(18, 3) AS paid_24h
FROM ({OPERATIONS_WITH_CARD_AND_TIME}) WINDOW card AS (PARTITION BY card_num ORDER BY trans_date)
"""

MULTI_CITY_HOUR = f"""
SELECT trans_id, card_num, trans_date, terminal_city, (count(DISTINCT terminal_city) OVER past_hour)::INT AS cities,
    count(*) OVER past_hour AS operations
FROM ({with_terminal_location("FROM txn_feed")}) WHERE card_num IS NOT NULL AND terminal_city IS NOT NULL
WINDOW past_hour AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 1 HOUR PRECEDING) QUALIFY cities >= 2
"""

CITY_HOP_ROUTES = f"""
SELECT prev_city AS from_city, terminal_city AS to_city, count(*) AS changes,
    count(*) FILTER (WHERE micros <= 3600e6) AS hops, count(DISTINCT card_num) AS card_count,
    min(micros) / 1e6 AS min_gap_seconds, median(micros) / 1e6 AS median_gap_seconds
FROM (SELECT *, epoch_us(trans_date) - epoch_us(prev_at) AS micros FROM ({select_city_changes(STAGED)})) GROUP BY 1, 2
"""

AMOUNT_OUTLIERS = f"""
WITH centred AS (
    SELECT *, (amt::DECIMAL(18, 3) * 1000)::BIGINT AS mills, median(mills) OVER card AS centre
    FROM ({STAGED}) WHERE card_num IS NOT NULL AND amt IS NOT NULL AND oper_result = 'SUCCESS'
    WINDOW card AS (PARTITION BY card_num) QUALIFY count(*) OVER card >= 10),
spread AS (SELECT *, median(abs(mills - centre)) OVER (PARTITION BY card_num) AS deviation FROM centred)
SELECT trans_id, card_num, trans_date, amt, centre / 1000 AS median_amt, deviation / 1000 AS median_deviation
FROM spread WHERE deviation > 0 AND mills - centre > 10 * deviation
"""

COMPROMISED_TERMINALS = f"""
WITH timed AS (FROM txn_feed WHERE card_num IS NOT NULL AND trans_date IS NOT NULL),
frauds AS (
    SELECT card_num, min(trans_date) AS fraud_at FROM timed JOIN ({LATEST_VERDICTS}) USING (trans_id)
    WHERE is_fraud GROUP BY card_num)
SELECT terminal,
    count(DISTINCT card_num) FILTER (WHERE trans_date >= fraud_at - INTERVAL 7 DAY AND trans_date < fraud_at)
        AS victims,
    count(DISTINCT card_num) AS visitors, victims / visitors AS victim_share
FROM timed LEFT JOIN frauds USING (card_num) WHERE terminal IS NOT NULL
GROUP BY terminal HAVING victims >= 2 AND victims * 10 >= visitors
"""

FRAUD_PATTERN_MINING = f"""
WITH lettered AS (
    SELECT *, row_number() OVER card AS place,
        CASE oper_result WHEN 'SUCCESS' THEN 'S' WHEN 'REJECT' THEN 'R' ELSE 'X' END AS outcome,
        CASE sign(amt - lag(amt) OVER card) WHEN -1 THEN 'D' WHEN 1 THEN 'U' WHEN 0 THEN 'E' ELSE 'X' END AS step
    FROM ({OPERATIONS_WITH_CARD_AND_TIME}) WINDOW card AS ({BY_CARD})),
occurrences AS (
    SELECT trans_id, card_num, string_agg(outcome, '') OVER (card ROWS 3 PRECEDING) AS results,
        string_agg(step, '') OVER (card ROWS 2 PRECEDING) AS moves
    FROM lettered WINDOW card AS (PARTITION BY card_num ORDER BY place)
    QUALIFY trans_date <= lag(trans_date, 3) OVER card + INTERVAL 20 MINUTE)
SELECT results, moves, count(*) AS occurrences, count(DISTINCT card_num) AS card_count, count(is_fraud) AS reviewed,
    count(*) FILTER (WHERE is_fraud) AS confirmed
FROM occurrences LEFT JOIN ({LATEST_VERDICTS}) USING (trans_id) GROUP BY results, moves
"""

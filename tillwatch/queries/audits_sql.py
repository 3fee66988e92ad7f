"""Reference SQL for :mod:`tillwatch.queries.audits`."""

from tillwatch.queries.common_sql import HOLDERS, STAGED, calendar, total
from tillwatch.queries.history_sql import build_snapshot_diff_sql
from tillwatch.queries.rules_sql import BLACKLISTED_CARDS

MASTER_DATA_AUDIT = """
SELECT 'bank_cards' AS table_name, card_num AS row_key, 'duplicate_card' AS finding FROM bank_cards
QUALIFY count(*) OVER (PARTITION BY trim(card_num, ' ')) > 1
UNION ALL SELECT 'bank_cards', card_num, 'missing_account' FROM bank_cards ANTI JOIN bank_accounts USING (account)
UNION ALL SELECT 'bank_accounts', account, 'missing_client' FROM bank_accounts
ANTI JOIN bank_clients ON client = client_id
UNION ALL SELECT 'bank_clients', client_id, 'missing_passport' FROM bank_clients
WHERE coalesce(trim(passport_num, ' '), '') = ''
UNION ALL SELECT 'bank_clients', client_id, 'shared_passport' FROM bank_clients WHERE trim(passport_num, ' ') <> ''
QUALIFY count(*) OVER (PARTITION BY trim(passport_num, ' ')) > 1
UNION ALL SELECT 'bank_clients', client_id, 'incomplete_name' FROM bank_clients
WHERE last_name IS NULL OR first_name IS NULL OR patronymic IS NULL
"""

UNMATCHED_TRANSACTIONS = f"""
SELECT card_num, CASE
    WHEN card_num IS NULL THEN 'no_card_number'
    WHEN card_num NOT IN (SELECT trim(card_num, ' ') FROM bank_cards) THEN 'unknown_card'
    WHEN card_num NOT IN (SELECT trim(card_num, ' ') FROM bank_cards JOIN bank_accounts USING (account))
    THEN 'unknown_account' ELSE 'unknown_client' END AS reason,
    count(*) AS operations, {total("amt")} AS total_amt, min(trans_date) AS first_at, max(trans_date) AS last_at
FROM ({STAGED}) ANTI JOIN ({HOLDERS}) USING (card_num) GROUP BY card_num
"""

TRANSACTION_FEED_RECONCILIATION = f"""
SELECT file_date, count(*) AS feed_rows,
    count(*) - count(DISTINCT row(trans_id, trans_date, raw_amt, card_num, oper_type, oper_result, terminal))
        AS repeated_rows,
    count(DISTINCT trans_id) AS distinct_ids, count(DISTINCT trans_id) FILTER (WHERE resent) AS resent_ids,
    count(*) FILTER (WHERE delay > 0) AS late_rows, count(*) FILTER (WHERE delay < 0) AS early_rows,
    count(*) - count(trans_date) AS undated_rows,
    coalesce(max(delay) FILTER (WHERE delay > 0), 0)::INT AS max_days_late,
    count(*) FILTER (WHERE problem = 'bad_amount') AS bad_amounts, {total("amt")} AS total_amt
FROM (
    SELECT *, file_date - trans_date::DATE AS delay,
        EXISTS (FROM txn_feed e WHERE e.trans_id = s.trans_id AND e.file_date < s.file_date) AS resent
    FROM ({STAGED}) s)
GROUP BY file_date
"""

TERMINAL_SNAPSHOT_AUDIT = f"""
WITH variants AS (
    SELECT file_date, terminal_id, count(*) AS n FROM (SELECT DISTINCT * FROM terminal_feed) GROUP BY ALL),
ids AS (FROM variants WHERE terminal_id IS NOT NULL),
counted AS (
    SELECT file_date, count(*) AS feed_rows, count(*) - count(terminal_id) AS null_keys,
        count(*) FILTER (WHERE greatest(length(terminal_id), length(terminal_type), length(terminal_city),
            length(terminal_address)) > 100) AS long_rows
    FROM terminal_feed GROUP BY file_date)
SELECT * EXCLUDE (earlier), vanished / nullif(earlier, 0) AS vanished_share FROM (
    SELECT c.file_date, feed_rows, null_keys,
        feed_rows - (SELECT sum(n)::BIGINT FROM variants v WHERE v.file_date = c.file_date) AS repeated_rows,
        (SELECT count(*) FROM ids WHERE ids.file_date = c.file_date) AS terminals,
        (SELECT count(*) FROM ids WHERE ids.file_date = c.file_date AND n > 1) AS conflicting_keys, long_rows,
        (SELECT count(*) FROM ids o WHERE o.file_date = c.previous AND o.terminal_id NOT IN (
            SELECT terminal_id FROM ids WHERE ids.file_date = c.file_date)) AS vanished,
        (SELECT count(*) FROM ids WHERE ids.file_date = c.previous) AS earlier
    FROM ({calendar("terminal_feed")}) c JOIN counted USING (file_date))
"""

UNLISTED_TERMINAL_ACTIVITY = """
WITH dated AS (
    SELECT *, (SELECT max(t.file_date) FROM terminal_feed t WHERE t.file_date <= o.made_on) AS snapshot_date
    FROM (SELECT terminal, card_num, trans_date, trans_date::DATE AS made_on FROM txn_feed) o
    WHERE terminal IS NOT NULL AND trans_date IS NOT NULL)
SELECT terminal, CASE WHEN first_listed < snapshot_date THEN 'removed'
    WHEN first_listed IS NOT NULL THEN 'not_yet_listed' ELSE 'unknown' END AS status,
    count(*) AS operations, count(DISTINCT card_num) AS card_count,
    min(trans_date) AS first_at, max(trans_date) AS last_at
FROM dated
ANTI JOIN terminal_feed t ON t.terminal_id = terminal AND t.file_date = snapshot_date
LEFT JOIN (SELECT terminal_id AS terminal, min(file_date) AS first_listed FROM terminal_feed GROUP BY 1)
USING (terminal) GROUP BY 1, 2
"""

_LISTINGS = """
SELECT trim(passport_num, ' ') AS passport_num, file_date, min(entry_dt) AS entry_dt
FROM blacklist_feed WHERE passport_num IS NOT NULL GROUP BY 1, 2
"""

BLOCKED_PASSPORTS = f"""
SELECT passport_num, min(greatest(entry_dt, file_date)) FILTER (WHERE entry_dt IS NOT NULL) AS blocked_from,
    min(file_date) AS first_listed, max(file_date) AS last_listed, count(*) AS days_listed,
    max(file_date) = (SELECT max(file_date) FROM blacklist_feed) AS still_listed,
    (SELECT count(*) FROM bank_clients c WHERE trim(c.passport_num, ' ') = l.passport_num) AS client_count
FROM ({_LISTINGS}) l GROUP BY passport_num
"""

BLACKLIST_FEED_AUDIT = f"""
SELECT file_date, passport_num, CASE
    WHEN change_type = 'D' AND last_day(previous) = last_day(file_date) THEN 'withdrawn'
    WHEN change_type = 'U' THEN 'redated'
    WHEN change_type = 'I' AND new_entry_dt <= previous THEN 'backdated'
    WHEN change_type = 'I' AND new_entry_dt > file_date THEN 'future_dated' END AS finding, old_entry_dt, new_entry_dt
FROM ({build_snapshot_diff_sql(_LISTINGS, "blacklist_feed", "passport_num", ("entry_dt",))})
JOIN ({calendar("blacklist_feed")}) USING (file_date) WHERE previous IS NOT NULL AND finding IS NOT NULL
"""

BLACKLIST_NEAR_MATCHES = f"""
WITH clients AS (
    SELECT client_id, trim(passport_num, ' ') AS client_passport,
        regexp_replace(passport_num, '[^0-9]', '', 'g') AS digits
    FROM bank_clients),
listed AS (
    SELECT passport_num AS listed_passport, regexp_replace(passport_num, '[^0-9]', '', 'g') AS digits,
        min(file_date) AS first_listed
    FROM ({_LISTINGS}) GROUP BY passport_num)
SELECT client_id, listed_passport, client_passport, if(c.digits = l.digits, 'format', 'one_digit') AS match_kind,
    first_listed
FROM clients c JOIN listed l ON client_passport <> listed_passport
WHERE CASE WHEN length(c.digits) >= 6 AND length(c.digits) = length(l.digits) THEN hamming(c.digits, l.digits) <= 1 END
"""

BLACKLIST_LOOKBACK = f"""
SELECT trans_id, trans_date, card_num, amt, oper_result, client_id, entered, blocked_from
FROM ({STAGED}) JOIN ({BLACKLISTED_CARDS}) USING (card_num)
WHERE trans_date::DATE >= entered AND trans_date::DATE < blocked_from
"""

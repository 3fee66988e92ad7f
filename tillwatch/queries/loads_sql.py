"""SQL equivalents of the queries in :mod:`tillwatch.queries.loads`."""

from tillwatch.queries.common_sql import (
    NIGHTLY_REPORTS,
    STAGED,
    VALID_OPERATIONS,
    hits,
    report,
    total,
)
from tillwatch.queries.history_sql import BLACKLIST_HISTORY_LOAD, TERMINAL_HISTORY_LOAD

_FEED_COLUMNS = "trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal"
_LATEST_DATE = "(SELECT max(file_date) FROM txn_feed)"

DAILY_RUN = f"SELECT * FROM ({report(hits(VALID_OPERATIONS))}) WHERE event_dt::DATE = {_LATEST_DATE}"

WAREHOUSE_BACKFILL = f"""
SELECT business_day,
    count(*) FILTER (WHERE kind = 'fact') AS fact_rows,
    count(*) FILTER (WHERE kind = 'quarantine') AS quarantined_rows,
    count(*) FILTER (WHERE kind = 'terminal') AS terminal_versions,
    count(*) FILTER (WHERE kind = 'blacklist') AS blacklist_versions,
    count(*) FILTER (WHERE kind = 'invalid_passport') AS passport_hits,
    count(*) FILTER (WHERE kind = 'expired_contract') AS contract_hits,
    count(*) FILTER (WHERE kind = 'city_hop') AS hop_hits,
    count(*) FILTER (WHERE kind = 'amount_guessing') AS guessing_hits
FROM (
    SELECT file_date AS business_day, if(problem IS NULL, 'fact', 'quarantine') AS kind FROM ({STAGED})
    UNION ALL SELECT effective_from::DATE, 'terminal' FROM ({TERMINAL_HISTORY_LOAD})
    UNION ALL SELECT effective_from::DATE, 'blacklist' FROM ({BLACKLIST_HISTORY_LOAD})
    UNION ALL SELECT business_day, event_type FROM ({hits(VALID_OPERATIONS)}))
GROUP BY business_day
"""

_CORRECTED_AMOUNT = r"regexp_replace(amt, '([0-9])[ .]([0-9]{3},)', '\1\2', 'g')"

# In the "corrected" CTE, the corrected rows shadow the feed table. Any changed row originally had an unparseable amount.
QUARANTINE_RELEASE = f"""
WITH given AS (FROM txn_feed),
corrected AS (WITH txn_feed AS (SELECT * REPLACE ({_CORRECTED_AMOUNT} AS amt) FROM given) FROM ({WAREHOUSE_BACKFILL})),
moved AS (
    WITH txn_feed AS (SELECT * REPLACE ({_CORRECTED_AMOUNT} AS amt) FROM given WHERE given.amt <> {_CORRECTED_AMOUNT})
    SELECT file_date AS business_day, count(*) AS released_rows, sum(amt) AS released_amt FROM ({VALID_OPERATIONS}) GROUP BY 1)
SELECT corrected.*, coalesce(released_rows, 0) AS released_rows,
    coalesce(released_amt, 0)::DECIMAL(18, 3) AS released_amt
FROM corrected LEFT JOIN moved USING (business_day)
"""

REPORT_REISSUE = f"""
WITH nightly AS MATERIALIZED (SELECT * EXCLUDE (report_dt) FROM ({NIGHTLY_REPORTS})),
restated AS MATERIALIZED (
    SELECT * EXCLUDE (report_dt) FROM ({report(hits(VALID_OPERATIONS))}) WHERE event_dt::DATE <= {_LATEST_DATE}),
changed AS (
    SELECT event_dt::DATE FROM (FROM nightly EXCEPT ALL FROM restated)
    UNION SELECT event_dt::DATE FROM (FROM restated EXCEPT ALL FROM nightly))
SELECT *, event_dt::DATE + INTERVAL '27:30:00' AS report_dt, event_dt::DATE IN (FROM changed) AS superseded FROM nightly
UNION ALL SELECT *, {_LATEST_DATE} + INTERVAL 36 HOUR, false FROM restated WHERE event_dt::DATE IN (FROM changed)
"""

STAGE_TRANSACTIONS = f"SELECT {_FEED_COLUMNS}, raw_amt, file_date::TIMESTAMP AS update_dt, problem FROM ({STAGED})"

LATEST_BUSINESS_DAY = f"SELECT {_FEED_COLUMNS}, file_date FROM ({STAGED}) WHERE trans_date::DATE = {_LATEST_DATE}"

TRANSACTIONS_FACT_LOAD = f"""
SELECT {_FEED_COLUMNS}, 'N' AS deleted_flg, file_date::TIMESTAMP AS effective_from,
    '2999-12-31 23:59:59' AS effective_to
FROM ({VALID_OPERATIONS})
"""

TRANSACTIONS_UPSERT = f"""
SELECT {_FEED_COLUMNS}, file_date, min(file_date) OVER id AS first_file_date, count(*) OVER id AS deliveries
FROM ({STAGED}) WHERE trans_id IS NOT NULL WINDOW id AS (PARTITION BY trans_id)
QUALIFY row_number() OVER (id ORDER BY file_date DESC, trans_date DESC NULLS LAST, amt DESC NULLS LAST,
    card_num DESC NULLS LAST, oper_type DESC NULLS LAST, oper_result DESC NULLS LAST, terminal DESC NULLS LAST) = 1
"""

FACT_DAY_COMPACTION = f"""
SELECT trans_date::DATE AS business_day, count(*) AS operations, count(DISTINCT file_date) AS load_days,
    count(*) FILTER (WHERE file_date > trans_date::DATE) AS late_rows, {total("amt")} AS total_amt
FROM ({VALID_OPERATIONS}) GROUP BY 1
"""

_TARGET_TABLES = """
SELECT 'dwh' AS schema_name, 'dwh_fact_transactions' AS table_name, max(file_date) AS latest FROM txn_feed
UNION ALL SELECT 'dwh', 'dwh_dim_terminals_hist', max(file_date) FROM terminal_feed
UNION ALL SELECT 'dwh', 'dwh_fact_passport_blacklist', max(file_date) FROM blacklist_feed
"""

SEEDED_LOAD_MARKS = f"""
SELECT schema_name, table_name, max_update_dt FROM load_marks
UNION ALL SELECT schema_name, table_name, TIMESTAMP '1900-01-01'
FROM ({_TARGET_TABLES}) ANTI JOIN load_marks USING (schema_name, table_name)
"""

LOAD_MARKS_UPDATE = f"""
SELECT schema_name, table_name, greatest(max_update_dt, latest::TIMESTAMP) AS max_update_dt
FROM ({SEEDED_LOAD_MARKS}) LEFT JOIN ({_TARGET_TABLES}) USING (schema_name, table_name)
"""

LOAD_BACKLOG = f"""
SELECT table_name, max_update_dt, latest AS latest_delivery, count(DISTINCT file_date) AS waiting_days,
    count(file_date) AS waiting_rows
FROM ({SEEDED_LOAD_MARKS}) JOIN ({_TARGET_TABLES}) USING (schema_name, table_name)
LEFT JOIN (
    SELECT 'dwh_fact_transactions' AS target, file_date FROM txn_feed
    UNION ALL SELECT 'dwh_dim_terminals_hist', file_date FROM terminal_feed
    UNION ALL SELECT 'dwh_fact_passport_blacklist', file_date FROM blacklist_feed)
ON target = table_name AND file_date > coalesce(max_update_dt, TIMESTAMP '1900-01-01')
GROUP BY table_name, max_update_dt, latest
"""

"""Reference SQL for :mod:`tillwatch.queries.databases`."""

from tillwatch.queries.common_sql import total
from tillwatch.queries.history_sql import BLACKLIST_HISTORY_LOAD, TERMINAL_HISTORY_LOAD
from tillwatch.queries.loads_sql import LOAD_MARKS_UPDATE, TRANSACTIONS_FACT_LOAD
from tillwatch.queries.rules_sql import FRAUD_REPORT

BANK_DATABASE_EXTRACT = """
SELECT card_num, account, valid_to, client, last_name, first_name, patronymic, passport_num, passport_valid_to, phone
FROM bank_cards LEFT JOIN bank_accounts USING (account) LEFT JOIN bank_clients ON client_id = client
"""

REPORT_DATABASE_PUBLISH = f"""
SELECT * FROM ({FRAUD_REPORT}) WHERE greatest(length(passport), length(fio), length(phone), 0) <= 200
"""

_VALIDITY = "deleted_flg, effective_from, effective_to"

WAREHOUSE_DATABASE_PUBLISH = f"""
SELECT table_name, effective_from::DATE AS load_date, count(*) AS stored_rows,
    count(*) FILTER (WHERE effective_to = '2999-12-31 23:59:59') AS open_rows,
    count(*) FILTER (WHERE deleted_flg = 'Y') AS flagged_rows, {total("amt")} AS total_amt, max_update_dt
FROM (
    SELECT 'dwh_fact_transactions' AS table_name, amt, {_VALIDITY} FROM ({TRANSACTIONS_FACT_LOAD})
    UNION ALL SELECT 'dwh_dim_terminals_hist', NULL, {_VALIDITY} FROM ({TERMINAL_HISTORY_LOAD})
    WHERE greatest(length(terminal_id), length(terminal_type), length(terminal_city), length(terminal_address)) <= 100
    UNION ALL SELECT 'dwh_fact_passport_blacklist', NULL, {_VALIDITY} FROM ({BLACKLIST_HISTORY_LOAD})
    WHERE length(passport_num) <= 200)
LEFT JOIN (FROM ({LOAD_MARKS_UPDATE}) WHERE schema_name = 'dwh') USING (table_name)
GROUP BY table_name, load_date, max_update_dt
"""

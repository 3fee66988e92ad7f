"""DuckDB SQL fragments shared by the reference queries. Input tables are exposed as views of the same name."""

_RAW_AMOUNT = "trim(amt, ' ')"

STAGED = f"""
SELECT *, CASE
    WHEN amt IS NULL AND trim(raw_amt, ' ') <> '' THEN 'bad_amount'
    WHEN greatest(length(trans_id), length(card_num), length(oper_type), length(oper_result), length(terminal)) > 200
    THEN 'too_long' END AS problem
FROM (
    SELECT trans_id, trans_date,
        CASE WHEN regexp_full_match({_RAW_AMOUNT}, '[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)')
            THEN TRY_CAST(round(TRY_CAST(regexp_replace(replace({_RAW_AMOUNT}, ',', '.'), '([.][0-9]{{4}}).*', '\\1')
                AS DECIMAL(38, 4)), 3) AS DECIMAL(8, 3)) END AS amt,
        card_num, oper_type, oper_result, terminal, file_date, txn_feed.amt AS raw_amt
    FROM txn_feed)
"""

VALID_OPERATIONS = f"SELECT * FROM ({STAGED}) WHERE problem IS NULL"

OPERATIONS_WITH_CARD_AND_TIME = (
    f"SELECT * FROM ({STAGED}) WHERE card_num IS NOT NULL AND trans_date IS NOT NULL"
)

CARD_ORDER = """trans_date NULLS FIRST, trans_id NULLS FIRST, terminal NULLS FIRST, oper_result NULLS FIRST,
    amt NULLS FIRST, oper_type NULLS FIRST"""

BY_CARD = f"PARTITION BY card_num ORDER BY {CARD_ORDER}"

HOLDERS = """
SELECT trim(c.card_num, ' ') AS card_num, a.account, a.valid_to, p.client_id,
    p.last_name || ' ' || p.first_name || ' ' || p.patronymic AS fio, p.passport_num, p.passport_valid_to, p.phone
FROM bank_cards c JOIN bank_accounts a USING (account) JOIN bank_clients p ON p.client_id = a.client
"""

TERMINAL_SNAPSHOTS = """
SELECT * FROM terminal_feed WHERE terminal_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY terminal_id, file_date
    ORDER BY terminal_type DESC NULLS LAST, terminal_city DESC NULLS LAST, terminal_address DESC NULLS LAST) = 1
"""

LATEST_VERDICTS = """
SELECT trans_id, is_fraud FROM fraud_reviews WHERE is_fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY reviewed_at DESC, review_id DESC) = 1
"""


def calendar(feed: str) -> str:
    """Build SQL listing each distinct ``file_date`` in a feed with the ``previous`` one."""
    dates_sql = f"SELECT DISTINCT file_date FROM {feed}"
    return f"SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS previous FROM ({dates_sql})"


def total(amount: str) -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(18, 3))"


def with_terminal_location(operations_sql: str) -> str:
    """Build an as-of join of transactions to terminal snapshots. ``listed_on`` is the snapshot date, or null."""
    return f"""
    SELECT o.*, t.terminal_type, t.terminal_city, t.terminal_address, t.file_date AS listed_on
    FROM ({operations_sql}) o
    LEFT JOIN (
        SELECT *, lead(file_date, 1, DATE 'infinity') OVER (PARTITION BY terminal_id ORDER BY file_date) AS next_listing
        FROM ({TERMINAL_SNAPSHOTS})) t
    ON t.terminal_id = o.terminal AND o.trans_date::DATE >= t.file_date AND o.trans_date::DATE < t.next_listing
    """


def select_city_changes(operations_sql: str, window: str = BY_CARD) -> str:
    return f"""
    SELECT *, lag(trans_date) OVER card AS prev_at, lag(terminal_city) OVER card AS prev_city
    FROM ({with_terminal_location(operations_sql)}) WHERE listed_on IS NOT NULL AND card_num IS NOT NULL
    WINDOW card AS ({window})
    QUALIFY terminal_city <> prev_city
    """


def hops(operations_sql: str, window: str = BY_CARD) -> str:
    return f"SELECT * FROM ({select_city_changes(operations_sql, window)}) WHERE trans_date <= prev_at + INTERVAL 1 HOUR"


def select_amount_guessing(operations_sql: str, window: str = BY_CARD) -> str:
    return f"""
    SELECT *, lag(trans_date, 3) OVER card AS first_at, lag(amt, 3) OVER card AS first_amt
    FROM ({operations_sql}) WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
    WINDOW card AS ({window})
    QUALIFY oper_result = 'SUCCESS' AND lag(oper_result, 1) OVER card = 'REJECT'
        AND lag(oper_result, 2) OVER card = 'REJECT' AND lag(oper_result, 3) OVER card = 'REJECT'
        AND amt < lag(amt, 1) OVER card AND lag(amt, 1) OVER card < lag(amt, 2) OVER card
        AND lag(amt, 2) OVER card < first_amt AND trans_date <= first_at + INTERVAL 20 MINUTE
    """


def with_passport_flags(operations_sql: str) -> str:
    """Build SQL joining transactions to cardholders, with ``expired`` and ``blocked`` passport flags."""
    return f"""
    SELECT *, coalesce(trans_date > passport_valid_to::TIMESTAMP, false) AS expired,
        EXISTS (FROM blacklist_feed b WHERE trim(b.passport_num, ' ') = trim(e.passport_num, ' ')
            AND b.entry_dt <= e.business_day AND b.file_date <= e.business_day) AS blocked
    FROM (SELECT *, trans_date::DATE AS business_day FROM ({operations_sql}) JOIN ({HOLDERS}) USING (card_num)) e
    """


def with_rule_flags(operations_sql: str, partition_by: str = "card_num") -> str:
    """Build SQL joining transactions to cardholders, with one boolean flag per fraud rule."""
    window = f"PARTITION BY {partition_by} ORDER BY {CARD_ORDER}, row_no"
    return f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({operations_sql}))
    SELECT *, expired OR blocked AS invalid_passport, coalesce(valid_to < business_day, false) AS expired_contract,
        row_no IN (SELECT row_no FROM ({hops("FROM numbered", window)})) AS city_hop,
        row_no IN (SELECT row_no FROM ({select_amount_guessing("FROM numbered", window)})) AS amount_guessing
    FROM ({with_passport_flags("FROM numbered")})
    """


def hits(operations_sql: str, partition_by: str = "card_num") -> str:
    """Build SQL returning one row per transaction, cardholder and triggered rule."""
    return f"""
    SELECT * FROM ({with_rule_flags(operations_sql, partition_by)})
    UNPIVOT (broken FOR event_type IN (invalid_passport, expired_contract, city_hop, amount_guessing)) WHERE broken
    """


def report(hits_sql: str) -> str:
    return f"""
    SELECT trans_date AS event_dt, passport_num AS passport, fio, phone, event_type,
        (trans_date::DATE + 1)::TIMESTAMP AS report_dt
    FROM ({hits_sql})
    """


HITS = hits(STAGED)

# Each delivery date's report uses transactions from that day and the previous day that had arrived by that date.
_OPERATIONS_BY_REPORT_DAY = f"""
SELECT o.*, d.file_date AS report_day FROM ({VALID_OPERATIONS}) o JOIN (SELECT DISTINCT file_date FROM txn_feed) d
ON o.file_date <= d.file_date AND o.trans_date::DATE BETWEEN d.file_date - 1 AND d.file_date
"""

NIGHTLY_REPORTS = report(
    f"FROM ({hits(_OPERATIONS_BY_REPORT_DAY, 'card_num, report_day')}) WHERE business_day = report_day"
)

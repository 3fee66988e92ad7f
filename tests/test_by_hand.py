"""Test the audit and monitoring queries against hand-computed results for two small synthetic bank datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.samples import make_transaction, write_tables
from tests.support import at, to_multiset, day
from tillwatch.cli import get_named_queries


def client(
    client_id: str,
    passport: str | None,
    passport_expiry=None,
    patronymic: str | None = "Third",
) -> tuple:
    return (
        client_id,
        "Last",
        "First",
        patronymic,
        passport,
        passport_expiry,
        f"+{client_id}",
    )


DIRTY_BANK_TABLES = {
    "bank_cards": [("C1", "A1"), ("C2", "A2"), ("C2 ", "A9"), ("C3", None)],
    "bank_accounts": [("A1", None, "K1"), ("A2", None, "K9")],
    "bank_clients": [
        client("K1", "111 111"),
        client("K2", "222222"),
        client("K3", " 222222"),
        client("K4", " ", patronymic=None),
    ],
    "terminal_feed": [
        *[("T1", "POS", "Alfa", None, day(1))] * 2,
        ("T2", "POS", "Alfa", None, day(1)),
        (None, "POS", "Alfa", None, day(1)),
        ("T1", "POS", "Alfa", None, day(3)),
        ("T1", "ATM", "Alfa", None, day(3)),
        ("T3", "POS", "Alfa", "x" * 101, day(3)),
    ],
    "blacklist_feed": [
        (day(1), "222-222", day(1)),
        (day(1), "111 112", day(1)),
        (day(2), "222-222 ", day(3)),
        (day(1), "111 111", day(3)),
        (day(9), "999999", day(3)),
    ],
    "txn_feed": [
        *[make_transaction(at(1, 9), "C1", "T1", trans_id="a")] * 2,
        make_transaction(
            at(2, 9), "C2", "T3", amt="2,5", trans_id="b", delivered=day(1)
        ),
        make_transaction(
            at(1, 10), "C3", "T9", amt="ten", trans_id="a", delivered=day(3)
        ),
        make_transaction(at(3, 9), "C1", "T2", trans_id="c"),
        make_transaction(at(3, 10), "C7", "T2", trans_id="d"),
        make_transaction(None, None, trans_id="e", delivered=day(3)),
    ],
}

EXPECTED_AUDITS = {
    "master_data_audit": [
        ("bank_cards", "C2", "duplicate_card"),
        ("bank_cards", "C2 ", "duplicate_card"),
        ("bank_cards", "C2 ", "missing_account"),
        ("bank_cards", "C3", "missing_account"),
        ("bank_accounts", "A2", "missing_client"),
        ("bank_clients", "K2", "shared_passport"),
        ("bank_clients", "K3", "shared_passport"),
        ("bank_clients", "K4", "missing_passport"),
        ("bank_clients", "K4", "incomplete_name"),
    ],
    "unmatched_transactions": [
        ("C2", "unknown_client", 1, 2.5, at(2, 9), at(2, 9)),
        ("C3", "unknown_account", 1, 0, at(1, 10), at(1, 10)),
        ("C7", "unknown_card", 1, 10, at(3, 10), at(3, 10)),
        (None, "no_card_number", 1, 10, None, None),
    ],
    "transaction_feed_reconciliation": [
        (day(1), 3, 1, 2, 0, 0, 1, 0, 0, 0, 22.5),
        (day(3), 4, 0, 4, 1, 1, 0, 1, 2, 1, 30),
    ],
    "terminal_snapshot_audit": [
        (day(1), 4, 1, 1, 2, 0, 0, 0, None),
        (day(3), 3, 0, 0, 2, 1, 1, 1, 0.5),
    ],
    "unlisted_terminal_activity": [
        ("T3", "not_yet_listed", 1, 1, at(2, 9), at(2, 9)),
        ("T9", "unknown", 1, 1, at(1, 10), at(1, 10)),
        ("T2", "removed", 2, 2, at(3, 9), at(3, 10)),
    ],
    "blocked_passports": [
        ("222-222", day(1), day(1), day(3), 2, True, 0),
        ("111 112", day(1), day(1), day(1), 1, False, 0),
        ("111 111", day(3), day(3), day(3), 1, True, 1),
        ("999999", day(9), day(3), day(3), 1, True, 0),
    ],
    "blacklist_feed_audit": [
        (day(3), "222-222", "redated", day(1), day(2)),
        (day(3), "111 112", "withdrawn", day(1), None),
        (day(3), "111 111", "backdated", None, day(1)),
        (day(3), "999999", "future_dated", None, day(9)),
    ],
    "blacklist_near_matches": [
        ("K1", "111 112", "111 111", "one_digit", day(1)),
        ("K2", "222-222", "222222", "format", day(1)),
        ("K3", "222-222", "222222", "format", day(1)),
    ],
    "blacklist_lookback": [("a", at(1, 9), "C1", 10, "SUCCESS", "K1", day(1), day(3))]
    * 2,
}

# C1 is used three times on an expired contract, the second time in another city 30 minutes after the first.
# C2 shows amount guessing within 15 minutes, and is used again after its holder's passport is blacklisted.
FRAUD_BANK_TABLES = {
    "bank_cards": [("C1", "A1"), ("C2", "A2")],
    "bank_accounts": [("A1", day(0), "K1"), ("A2", day(33), "K2")],
    "bank_clients": [client("K1", "P1", day(10)), client("K2", "P2", day(34))],
    "terminal_feed": [
        ("T1", "POS", "Alfa", None, day(1)),
        ("T2", "ATM", "Beta", None, day(1)),
    ],
    "blacklist_feed": [(day(3), "P2", day(3))],
    "txn_feed": [
        make_transaction(at(1, 9), "C1", "T1", amt="1", trans_id="first"),
        make_transaction(at(1, 9, 30), "C1", "T2", amt="2", trans_id="hop"),
        make_transaction(at(1, 15), "C1", "T2", "REJECT", amt="4", trans_id="declined"),
        *[
            make_transaction(at(1, 12, 5 * n), "C2", "T1", "REJECT", amt=f"{90 - n}")
            for n in range(3)
        ],
        make_transaction(at(1, 12, 15), "C2", "T1", amt="8", trans_id="guess"),
        make_transaction(at(3, 9), "C2", "T1", amt="16", trans_id="blocked"),
    ],
    "fraud_reviews": [
        (1, "hop", at(4), False),
        (2, "hop", at(5), True),
        (3, "first", at(4), False),
        (4, "guess", at(4), True),
    ],
}

PASSPORT = "invalid_passport"
CONTRACT = "expired_contract"
HOP = "city_hop"
GUESS = "amount_guessing"

EXPECTED_MONITORING = {
    "fraud_daily_summary": [
        (day(1), PASSPORT, 7, 0, 0, 0, 0, 0),
        (day(1), CONTRACT, 7, 3, 1, 1, 3, 3 / 7),
        (day(1), HOP, 7, 1, 1, 1, 1, 1 / 7),
        (day(1), GUESS, 7, 1, 1, 1, 1, 1 / 7),
        (day(3), PASSPORT, 1, 1, 1, 1, 1, 1),
        (day(3), CONTRACT, 1, 0, 0, 0, 3, 0),
        (day(3), HOP, 1, 0, 0, 0, 1, 0),
        (day(3), GUESS, 1, 0, 0, 0, 1, 0),
    ],
    "rule_overlap": [
        (False, True, False, False, 2, 1, 5),
        (False, True, True, False, 1, 1, 2),
        (False, False, False, False, 3, 1, 267),
        (False, False, False, True, 1, 1, 8),
        (True, False, False, False, 1, 1, 16),
    ],
    "fraud_exposure_rollup": [
        (0, None, None, None, 6, 2, 29, 4),
        (1, CONTRACT, None, None, 3, 1, 3, 4),
        (2, CONTRACT, "Alfa", None, 1, 1, 1, 0),
        (3, CONTRACT, "Alfa", "POS", 1, 1, 1, 0),
        (2, CONTRACT, "Beta", None, 2, 1, 2, 4),
        (3, CONTRACT, "Beta", "ATM", 2, 1, 2, 4),
        *[
            (
                depth,
                rule,
                city if depth > 1 else None,
                terminal_type if depth > 2 else None,
                1,
                1,
                paid_amount,
                0,
            )
            for rule, city, terminal_type, paid_amount in (
                (HOP, "Beta", "ATM", 2),
                (GUESS, "Alfa", "POS", 8),
                (PASSPORT, "Alfa", "POS", 16),
            )
            for depth in (1, 2, 3)
        ],
    ],
    "rule_threshold_sweep": [
        (HOP, 0, 15, 0, 0),
        *[(HOP, 0, minutes, 1, 1) for minutes in (30, 60, 120, 240)],
        *[(GUESS, 2, minutes, 1, 1) for minutes in (10, 20, 30, 60)],
        (GUESS, 3, 10, 0, 0),
        *[(GUESS, 3, minutes, 1, 1) for minutes in (20, 30, 60)],
        *[(GUESS, 4, minutes, 0, 0) for minutes in (10, 20, 30, 60)],
    ],
    "rule_precision": [
        (PASSPORT, 1, 0, 0, 2, None, 0),
        (CONTRACT, 3, 2, 1, 1, 0.5, 0.5),
        (HOP, 1, 1, 1, 1, 1, 0.5),
        (GUESS, 1, 1, 1, 1, 1, 0.5),
        ("any", 5, 3, 2, 0, 2 / 3, 1),
    ],
    "client_risk_ranking": [
        (day(1), 1, "K1", "P1", "+K1", 2, 4, 2),
        (day(1), 2, "K2", "P2", "+K2", 1, 1, 8),
        (day(3), 1, "K2", "P2", "+K2", 1, 1, 16),
    ],
    "terminal_fraud_hotspots": [
        ("Alfa", 1, "T1", 3, 2, 6, 0.5),
        ("Beta", 1, "T2", 3, 1, 2, 1.5),
    ],
    "fraud_cases": [
        ("K1", at(1, 9), at(1, 15), 4, 1, "city_hop,expired_contract"),
        ("K2", at(1, 12, 15), at(1, 12, 15), 1, 1, GUESS),
        ("K2", at(3, 9), at(3, 9), 1, 1, PASSPORT),
    ],
    "alert_throttle": [
        ("K1", at(1, 9), CONTRACT, "+K1", 3),
        ("K1", at(1, 15), CONTRACT, "+K1", 1),
        ("K2", at(1, 12, 15), GUESS, "+K2", 1),
        ("K2", at(3, 9), PASSPORT, "+K2", 1),
    ],
    "expiring_documents": [
        ("passport", "K1", "K1", day(10), 7, 3),
        ("contract", "A2", "K2", day(33), 30, 5),
    ],
}


@pytest.mark.parametrize(
    ("bank", "expected"),
    [(DIRTY_BANK_TABLES, EXPECTED_AUDITS), (FRAUD_BANK_TABLES, EXPECTED_MONITORING)],
    ids=["audits", "monitoring"],
)
def test_queries_match_hand_computed_results(spark, tmp_path, bank, expected):
    folder = write_tables(tmp_path, **bank)
    queries = get_named_queries()
    with ThreadPoolExecutor(4) as pool:
        actual = dict(
            zip(
                expected,
                pool.map(
                    lambda name: to_multiset(queries[name](spark, folder)), expected
                ),
            )
        )
    assert actual == {name: to_multiset(rows) for name, rows in expected.items()}

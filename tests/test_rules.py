"""Boundary tests for the fraud rules, using hand-written cases."""

from decimal import Decimal

import pytest

from tests.samples import make_master_data, make_transaction, write_tables
from tests.support import at, to_multiset, day, create_df
from tillwatch.operators import rules
from tillwatch.operators.report import find_nightly_hits, report_rows
from tillwatch.operators.staging import stage_transactions
from tillwatch.sources.inputs import Inputs

TWO_CITIES = [(name, "POS", f"City {name}", "Main 1", day(1)) for name in "AB"]


def test_staging_parses_and_validates_amounts(spark):
    cases = {
        "1046,40": ("1046.4", None),
        " +1046.40 ": ("1046.4", None),
        ",5": ("0.5", None),
        "15,": ("15", None),
        "-0,0005": ("-0.001", None),
        "0" * 60 + "1," + "4" * 60: ("1.444", None),
        "99999,9994": ("99999.999", None),
        **dict.fromkeys([None, "", "  "], (None, None)),
        **dict.fromkeys(
            [
                "99999,9995",
                "1 046,40",
                "1.046,40",
                "1e3",
                "NaN",
                ",",
                "-",
                "5\n",
                "\t5",
                "٥",
            ],
            (None, "bad_amount"),
        ),
    }
    staged_df = stage_transactions(
        create_df(
            spark, "txn_feed", [make_transaction(at(1), amt=text) for text in cases]
        )
    )
    assert to_multiset(staged_df.select("raw_amt", "amt", "problem")) == to_multiset(
        (text, amount and Decimal(amount), problem)
        for text, (amount, problem) in cases.items()
    )


def test_passport_expires_at_start_of_last_day_and_contract_at_end(spark, tmp_path):
    times = [at(15), at(15, seconds=1), at(21, seconds=-1), at(21)]
    master_data = make_master_data("C1", contract_ends=day(20), passport_ends=day(15))
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, txn_feed=[make_transaction(time) for time in times], **master_data
        ),
    )
    assert to_multiset(
        inputs.fraud_hits().select("trans_date", "event_type")
    ) == to_multiset(
        [
            *((time, "invalid_passport") for time in times[1:]),
            (at(21), "expired_contract"),
        ]
    )


def test_passport_stays_blocked_from_first_valid_blacklist_delivery(spark, tmp_path):
    blacklist_rows = [
        (day(8), " PC1 ", day(10)),
        (day(8), "PC1", day(11)),
        (None, "PC1", day(2)),
        (day(32), "P9", day(32)),
    ]
    feed = [make_transaction(at(day_num, 12)) for day_num in (9, 10, 33)]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path,
            txn_feed=feed,
            blacklist_feed=blacklist_rows,
            **make_master_data("C1"),
        ),
    )
    hits_df = rules.invalid_passport(inputs.operations(), inputs.screened_holders())
    assert to_multiset(
        hits_df.select("trans_date", "expired", "blocked")
    ) == to_multiset((at(n, 12), False, True) for n in (10, 33))


def test_detects_city_hops(either_spark, tmp_path):
    """``B@30`` is an operation at terminal B, 30 minutes after 23:30. Terminal X is unknown."""
    cases = {
        "quick": "A@0 B@30",
        "exactly an hour": "A@0 B@60",
        "too slow": "A@0 B@61",
        "stays": "A@0 B@10 B@20",
        "returns": "A@0 B@10 A@20",
        "bystander": "A@30",
        "unknown terminal between": "A@0 X@5 X@6 B@10",
    }
    feed = [
        make_transaction(at(2, 23.5, int(token[2:])), card, token[0])
        for card, text in cases.items()
        for token in text.split()
    ]
    inputs = Inputs(
        either_spark, write_tables(tmp_path, txn_feed=feed, terminal_feed=TWO_CITIES)
    )
    expected = [
        ("quick", 30),
        ("exactly an hour", 60),
        ("stays", 10),
        ("returns", 10),
        ("returns", 20),
    ]
    expected.append(("unknown terminal between", 10))
    hits_df = rules.find_city_hops(inputs.operations(), inputs.terminal_history())
    assert to_multiset(hits_df.select("card_num", "trans_date")) == to_multiset(
        (card, at(2, 23.5, minute)) for card, minute in expected
    )


def test_terminal_relocation_does_not_trigger_city_hop(spark, tmp_path):
    snapshots = [
        ("T1", "POS", "Old", "Main 1", day(1)),
        ("T1", "POS", "New", "Main 1", day(2)),
    ]
    feed = [
        make_transaction(at(day_num, 10, minute))
        for day_num in (1, 2)
        for minute in (0, 5)
    ]
    inputs = Inputs(
        spark, write_tables(tmp_path, txn_feed=feed, terminal_feed=snapshots)
    )
    assert rules.find_city_hops(
        inputs.operations(), inputs.terminal_history()
    ).isEmpty()


@pytest.mark.parametrize(
    ("min_rejects", "also"),
    [(3, []), (2, ["a minute too long", "only two rejects"])],
    ids=["three", "two"],
)
def test_detects_amount_guessing(either_spark, min_rejects, also):
    """``R400@5`` is a rejected operation for 400, five minutes after 23:52. ``S`` marks a successful one."""
    cases = {
        "plain": "R400@0 R300@5 R200@10 S100@15",
        "exactly 20 minutes": "R400@0 R300@5 R200@10 S100@20",
        "long run with a quick end": "R500@0 R400@30 R300@35 R200@40 S100@45",
        "after a false start": "R100@0 R400@2 R300@4 R200@6 S150@8",
        "a minute too long": "R400@0 R300@5 R200@10 S100@21",
        "only two rejects": "R300@0 R200@5 S100@10",
        "equal amounts": "R400@0 R300@5 R300@10 S100@15",
        "success too large": "R400@0 R300@5 R200@10 S250@15",
        "amount missing": "R400@0 R300@5 R@10 S100@15",
        "never succeeds": "R400@0 R300@5 R200@10 R100@15",
    }
    result_codes = {"R": "REJECT", "S": "SUCCESS"}
    feed = [
        make_transaction(
            at(1, 23, 52 + int(minute)),
            card,
            result=result_codes[attempt[0]],
            amt=attempt[1:],
        )
        for card, text in cases.items()
        for attempt, minute in (token.split("@") for token in text.split())
    ]
    operations_df = stage_transactions(create_df(either_spark, "txn_feed", feed))
    hits_df = rules.find_amount_guessing(
        operations_df, rules.Thresholds(min_rejects=min_rejects)
    )
    assert sorted(row.card_num for row in hits_df.collect()) == sorted(
        [*list(cases)[:4], *also]
    )


def test_nightly_report_uses_only_rows_delivered_by_report_date(spark, tmp_path):
    feed = [
        make_transaction(at(1, 23, 50), "C1", "A", delivered=day(2)),
        make_transaction(at(2, 0, 10), "C1", "B"),
        make_transaction(at(1, 23, 50), "C2", "A", delivered=day(3)),
        make_transaction(at(2, 0, 10), "C2", "B"),
        make_transaction(at(2, 9, 0), "C3", "A"),
        make_transaction(at(2, 9, 10), "C3", "B", delivered=day(3)),
    ]
    master_data = make_master_data("C1", "C2", "C3")
    inputs = Inputs(
        spark,
        write_tables(tmp_path, txn_feed=feed, terminal_feed=TWO_CITIES, **master_data),
    )
    days = [day(1), day(2), day(3)]
    nightly_hits_df = find_nightly_hits(
        inputs.operations(), days, inputs.terminal_history(), inputs.screened_holders()
    )
    assert [row.card_num for row in nightly_hits_df.collect()] == ["C1"]
    assert inputs.fraud_hits().count() == 3


def test_report_accepts_custom_timestamp_and_labels(spark, tmp_path):
    master_data = make_master_data("C1", contract_ends=day(1), passport_ends=day(1))
    hits_df = Inputs(
        spark,
        write_tables(tmp_path, txn_feed=[make_transaction(at(2, 9))], **master_data),
    ).fraud_hits()
    report_df = report_rows(
        hits_df, report_at=at(5, 3), labels={"expired_contract": "Договор истёк"}
    )
    assert to_multiset(report_df) == to_multiset(
        (at(2, 9), "PC1", "Last First C1", "+C1", label, at(5, 3))
        for label in ("invalid_passport", "Договор истёк")
    )


def test_thresholds_require_at_least_one_reject():
    with pytest.raises(ValueError, match="at least one reject"):
        rules.Thresholds(min_rejects=0)

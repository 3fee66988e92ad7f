"""Optimizations for large reports must produce exactly the same hits as the unoptimized path."""

import random
from datetime import timedelta

import pytest

from tests.samples import make_master_data, make_transaction, write_tables
from tests.support import at, to_multiset, day
from tillwatch.operators.report import fraud_hits, find_nightly_hits
from tillwatch.operators.rules import (
    RULES,
    DEFAULT_THRESHOLDS,
    Thresholds,
    evaluate_rules,
)
from tillwatch.operators.screening import screen_operations
from tillwatch.operators.sequences import Timeline
from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tillwatch.sources.inputs import Inputs

TERMINALS = [
    (name, "POS", city, "Main 1", day(1))
    for name, city in (("A", "North"), ("B", "South"), ("C", None))
]
DAYS = [day(day_num) for day_num in range(1, 10)]


@pytest.fixture(scope="module")
def midnight_tables(tmp_path_factory) -> str:
    """Write synthetic bursts around midnight, with ties, duplicates, late rows, null timestamps and unknown terminals."""
    rng = random.Random(3)
    cards = [f"C{i}" for i in range(40)]
    feed = []
    for card in cards:
        feed.append(make_transaction(None, card, trans_id="untimed", delivered=day(2)))
        for day_num in (2, 4, 6, 8):
            event_time = at(day_num, minutes=rng.choice([-65, -60, -10, -5, 0]))
            terminals = rng.choice(["A", "A", "AX", "AABCX"])
            results = rng.choice(
                [["SUCCESS"], ["SUCCESS"], ["SUCCESS", "REJECT", "REJECT", "REJECT"]]
            )
            for amount in range(9, 3, -1):
                delivery_date = event_time.date() + timedelta(
                    days=rng.choice([0, 0, 0, 0, 1])
                )
                row = make_transaction(
                    event_time,
                    card,
                    rng.choice(terminals),
                    rng.choice(results),
                    str(amount),
                    "1",
                    delivery_date,
                )
                feed += [row] * rng.choice([1] * 9 + [2])
                event_time += timedelta(minutes=rng.choice([0, 5, 5, 5, 5, 5, 60]))
    master_data = make_master_data(*cards, contract_ends=day(7), passport_ends=day(8))
    return write_tables(
        tmp_path_factory.mktemp("midnight"),
        txn_feed=feed,
        terminal_feed=TERMINALS,
        **master_data,
    )


@pytest.mark.parametrize(
    "limits", [DEFAULT_THRESHOLDS, Thresholds(timedelta(hours=49), min_rejects=2)]
)
def test_screening_preserves_all_hits(spark, midnight_tables, limits):
    operations_df, *dimensions = Inputs(spark, midnight_tables).rule_inputs()
    screened_df = screen_operations(operations_df, *dimensions, limits)
    expected_hits = fraud_hits(operations_df, *dimensions, limits).toArrow()
    assert set(expected_hits["event_type"].to_pylist()) == set(RULES)
    assert screened_df.count() < operations_df.filter("trans_date IS NOT NULL").count()
    assert to_multiset(fraud_hits(screened_df, *dimensions, limits)) == to_multiset(
        expected_hits
    )
    assert to_multiset(
        find_nightly_hits(screened_df, DAYS, *dimensions, limits)
    ) == to_multiset(find_nightly_hits(operations_df, DAYS, *dimensions, limits))


def test_hot_cards_without_hourly_skew_are_evaluated_without_slicing(
    spark, midnight_tables, monkeypatch
):
    def collect_results(session) -> list:
        operations_df, *dimensions = Inputs(session, midnight_tables).rule_inputs()
        return [
            to_multiset(evaluate_rules(operations_df, *dimensions)),
            to_multiset(find_nightly_hits(operations_df, DAYS, *dimensions)),
        ]

    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "12")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    monkeypatch.setattr(
        Timeline, "slice", lambda *_: pytest.fail("the cards were sliced")
    )
    assert collect_results(session) == collect_results(spark)

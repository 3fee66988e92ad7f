"""Test SCD Type 2 history built from change sets against hand-written expected versions."""

import pytest

from tests.support import at, to_multiset, day, create_df
from tillwatch.feeds import SnapshotFeed
from tillwatch.operators.history import (
    OPEN_END,
    VERSION_SCHEMA,
    ChangeSets,
    scd2_open,
    scd2_revise,
    scd2_tombstone,
)
from tillwatch.plans.histories import HistoryTable

SHOPS = SnapshotFeed(
    "shops",
    "xlsx",
    "shops_hist",
    100,
    (("shop", "string"), ("city", "string")),
    "shop",
    "greatest",
)

CURRENT_VERSION = ("live", "Alfa", "I", "N", at(1), OPEN_END)
EXPIRED_VERSION = ("gone", "Beta", "I", "Y", at(1), at(2, seconds=-1))
TOMBSTONE = ("gone", "Beta", "D", "Y", at(2), OPEN_END)
CLOSED_VERSION = ("live", "Alfa", "I", "Y", at(1), at(5, seconds=-1))


@pytest.fixture
def history(spark):
    return create_df(
        spark,
        f"{SHOPS.schema}, {VERSION_SCHEMA}",
        [CURRENT_VERSION, EXPIRED_VERSION, TOMBSTONE],
    )


def test_scd2_open_inserts_new_keys_and_closes_tombstone_on_reinsert(spark, history):
    result_df = scd2_open(
        history,
        create_df(spark, SHOPS.schema, [("new", None), ("gone", "Beta")]),
        SHOPS,
        day(5),
    )
    assert to_multiset(result_df) == to_multiset(
        [
            CURRENT_VERSION,
            EXPIRED_VERSION,
            ("gone", "Beta", "D", "Y", at(2), at(5, seconds=-1)),
            ("gone", "Beta", "I", "N", at(5), OPEN_END),
            ("new", None, "I", "N", at(5), OPEN_END),
        ]
    )


def test_scd2_revise_closes_current_version_one_second_before_next(spark, history):
    result_df = scd2_revise(
        history, create_df(spark, SHOPS.schema, [("live", "Gamma")]), SHOPS, day(5)
    )
    assert to_multiset(result_df) == to_multiset(
        [
            EXPIRED_VERSION,
            TOMBSTONE,
            CLOSED_VERSION,
            ("live", "Gamma", "U", "N", at(5), OPEN_END),
        ]
    )


def test_scd2_tombstone_deduplicates_keys_and_deletes_only_active_ones(spark, history):
    keys_df = create_df(
        spark, "shop string", [("live",), ("live",), ("gone",), ("unknown",)]
    )
    result_df = scd2_tombstone(history, keys_df, SHOPS, day(5))
    assert to_multiset(result_df) == to_multiset(
        [
            EXPIRED_VERSION,
            TOMBSTONE,
            CLOSED_VERSION,
            ("live", "Alfa", "D", "Y", at(5), OPEN_END),
        ]
    )


def test_apply_accepts_single_or_batched_days_and_rejects_out_of_order_days(
    spark, tmp_path
):
    change_schema = f"{SHOPS.schema}, file_date date"
    change_sets = ChangeSets(
        new=create_df(
            spark, change_schema, [("a", "Alfa", day(1)), ("a", "Gamma", day(4))]
        ),
        changed=create_df(spark, change_schema, [("a", "Beta", day(2))]),
        deleted=create_df(spark, "shop string, file_date date", [("a", day(3))]),
    )
    history_table = HistoryTable(spark, str(tmp_path), SHOPS)
    for day_numbers in ([1], [2], [3, 4]):
        history_table.apply(change_sets, map(day, day_numbers))
    assert to_multiset(history_table.read()) == to_multiset(
        [
            ("a", "Alfa", "I", "Y", at(1), at(2, seconds=-1)),
            ("a", "Beta", "U", "Y", at(2), at(3, seconds=-1)),
            ("a", "Beta", "D", "Y", at(3), at(4, seconds=-1)),
            ("a", "Gamma", "I", "N", at(4), OPEN_END),
        ]
    )
    with pytest.raises(ValueError, match="cannot take the changes"):
        history_table.apply(change_sets, [day(2)])

"""SCD Type 2 tests: explicit cases, plus out-of-order loads checked against a Python reference implementation."""

from datetime import timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import at, to_multiset, day, create_df
from tillwatch.feeds import BLACKLIST, TERMINALS
from tillwatch.operators import history, snapshots
from tillwatch.operators.history import OPEN_END
from tillwatch.plans.histories import HistoryTable

VERSION_COLUMNS = (
    "terminal_id",
    "terminal_city",
    "change_type",
    "deleted_flg",
    "effective_from",
    "effective_to",
)


def create_snapshots_df(spark, cities_by_day: dict[int, dict[str, str | None]]):
    rows = [
        (key, "POS", city, None, day(n))
        for n, cities in cities_by_day.items()
        for key, city in cities.items()
    ]
    return create_df(spark, "terminal_feed", rows)


def build_reference_history(
    cities_by_day: dict[int, dict[str, str | None]],
) -> list[list]:
    versions, latest, previous = [], {}, {}
    for day_num, current in sorted(cities_by_day.items()):
        for key in {*previous, *current}:
            change_type = (
                "I"
                if key not in previous
                else (
                    "D"
                    if key not in current
                    else "U" if current[key] != previous[key] else None
                )
            )
            if change_type:
                if key in latest:
                    latest[key][3], latest[key][5] = "Y", at(day_num, seconds=-1)
                latest[key] = [
                    key,
                    (previous | current)[key],
                    change_type,
                    "NY"[change_type == "D"],
                    at(day_num),
                    OPEN_END,
                ]
                versions.append(latest[key])
        previous = current
    return versions


snapshot_strategy = st.dictionaries(
    st.sampled_from(["T1", "T2", "T3"]), st.sampled_from(["A", "B", None])
)
load_strategy = st.dictionaries(
    st.integers(1, 6), snapshot_strategy, min_size=1, max_size=3
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(load_strategy, min_size=2, max_size=3))
@example(
    [
        {1: {"T1": "A", "T2": "A", "T3": "A"}},
        {2: {"T1": None, "T3": "B"}},
        {3: {"T1": None, "T2": "A"}},
        {4: {}},
    ]
)
@example(
    [
        {1: {"T1": "A"}, 2: {"T1": "B"}, 3: {"T1": "B"}, 6: {}},
        {2: {"T1": "A", "T2": "A"}},
    ]
)
@example(
    [
        {2: {"T1": "A"}, 4: {"T1": "A"}, 6: {"T1": "B"}},
        {1: {"T1": "A"}, 3: {}, 5: {"T1": "B"}},
    ]
)
def test_out_of_order_loads_produce_chronological_history(
    spark, tmp_path_factory, loads
):
    table = HistoryTable(spark, str(tmp_path_factory.mktemp("history")), TERMINALS)
    loaded_snapshots = {}
    for load in loads:
        table.load(create_snapshots_df(spark, load), map(day, load))
        loaded_snapshots |= load
    assert to_multiset(table.read().select(*VERSION_COLUMNS)) == to_multiset(
        build_reference_history(loaded_snapshots)
    )


def test_nightly_merge_is_idempotent_and_does_not_rewrite_closed_versions(
    spark, tmp_path
):
    cities_by_day = {1: {"T1": "A"}, 2: {"T1": "B"}, 3: {"T1": "B"}, 4: {"T1": "C"}}
    table = HistoryTable(spark, str(tmp_path), TERMINALS)
    snapshots_df = create_snapshots_df(spark, cities_by_day)
    table.load(snapshots_df, map(day, (1, 2, 3)))
    closed_files = set(table.versions.read([day(1)]).inputFiles())
    for _ in range(2):
        table.load(snapshots_df, [day(4)])
        assert to_multiset(table.read().select(*VERSION_COLUMNS)) == to_multiset(
            build_reference_history(cities_by_day)
        )
    assert closed_files and closed_files < set(table.read().inputFiles())


def test_as_of_lookup_has_no_gaps_between_versions(spark):
    snapshots_df = create_snapshots_df(
        spark, {1: {"T1": "A", "T2": "A"}, 2: {"T1": "B"}}
    )
    history_df = history.build_history(snapshots_df, TERMINALS, [day(1), day(2)])

    def get_cities_as_of(timestamp, **options):
        return dict(
            history.as_of(history_df, timestamp, **options)
            .select("terminal_id", "terminal_city")
            .collect()
        )

    assert get_cities_as_of(at(1) - timedelta(microseconds=1)) == {}
    assert get_cities_as_of(at(2, seconds=-0.5)) == {"T1": "A", "T2": "A"}
    assert (
        get_cities_as_of(at(2))
        == get_cities_as_of(OPEN_END + timedelta(days=1))
        == {"T1": "B"}
    )
    assert get_cities_as_of(at(2), include_tombstones=True) == {"T1": "B", "T2": "A"}


def test_merge_with_intraday_effective_timestamp(spark):
    history_df = history.build_history(
        create_snapshots_df(spark, {1: {"T1": "A"}}), TERMINALS, [day(1)]
    )
    merged_df = history.scd2_merge(
        history_df, create_snapshots_df(spark, {2: {"T1": "B"}}), TERMINALS, at(2, 3)
    )
    assert to_multiset(merged_df.select(*VERSION_COLUMNS)) == to_multiset(
        [
            ("T1", "A", "I", "Y", at(1), at(2, 3, seconds=-1)),
            ("T1", "B", "U", "N", at(2, 3), OPEN_END),
        ]
    )


def test_changes_to_null_can_be_ignored(spark):
    current_df = create_snapshots_df(spark, {1: {"T1": "A", "T2": "A"}})
    snapshot_df = create_snapshots_df(spark, {2: {"T1": None, "T2": "B"}})
    assert snapshots.diff_changed(snapshot_df, current_df, TERMINALS).count() == 2
    assert [
        row[0]
        for row in snapshots.diff_changed(
            snapshot_df, current_df, TERMINALS, null_safe=False
        ).collect()
    ] == ["T2"]


def test_load_records_data_quality_findings(spark, tmp_path):
    long_passport_num = "9" * 201
    entries = [
        (day(3), "P1"),
        (day(2), "P1"),
        (day(2), "P1"),
        (None, "P1"),
        (day(2), None),
        (None, long_passport_num),
    ]
    table = HistoryTable(spark, str(tmp_path), BLACKLIST)
    table.load(
        create_df(spark, "blacklist_feed", [(*entry, day(5)) for entry in entries]),
        [day(5)],
    )
    assert to_multiset(table.read().select("passport_num", "entry_dt")) == to_multiset(
        [("P1", day(2)), (long_passport_num, None)]
    )
    assert to_multiset(table.findings.read().drop("file_date")) == to_multiset(
        [
            (day(3), "P1", "lost_conflict", True),
            (None, "P1", "lost_conflict", True),
            (day(2), None, "null_key", True),
            (None, long_passport_num, "too_long", False),
        ]
    )

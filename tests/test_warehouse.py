"""End-to-end tests of loads from a landing folder: nightly runs, backfills, interruptions and reruns."""

import os
import shutil
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.plain_readers import read_feed_files, parse_sheet_rows, transaction_rows
from tests.samples import (
    generate_edge_case_tables,
    make_master_data,
    make_transaction,
    transaction_file,
    workbook,
    write_tables,
)
from tests.support import at, to_multiset, day, create_df, run_sql
from tillwatch.operators.staging import (
    get_delivery_days,
    stage_transactions,
    without_thousands_separators,
)
from tillwatch.plans.compaction import CompactionError, compact_by_business_day
from tillwatch.plans.landing_run import run_landing
from tillwatch.plans.upserts import CurrentTransactions
from tillwatch.plans.warehouse import Warehouse
from tillwatch.queries import (
    common_sql,
    files_sql,
    history_sql,
    loads,
    loads_sql,
    streams,
)
from tillwatch.queries.common import landing_folder, with_effective_to_as_string
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.landing import LandingFolder
from tillwatch.streaming.ingest import ingest_transaction_files


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def bank(spark, tmp_path):
    """Return master data for one card with an expired contract, so every operation triggers that rule."""
    return Inputs(
        spark, write_tables(tmp_path, **make_master_data("C1", contract_ends=day(0)))
    ).bank()


def deliver(
    landing, file_date, branch="main", transactions=None, terminals=None, blacklist=None
):
    """Write a branch's daily files to the landing folder. Pass each feed as rows, raw bytes, or None to skip it."""
    folder = Path(landing.path, "data", branch)
    folder.mkdir(parents=True, exist_ok=True)
    for name, encode, rows in (
        (f"transactions_{file_date:%d%m%Y}.txt", transaction_file, transactions),
        (f"terminals_{file_date:%d%m%Y}.xlsx", workbook, terminals),
        (f"passport_blacklist_{file_date:%d%m%Y}.xlsx", workbook, blacklist),
    ):
        if rows is not None:
            (folder / name).write_bytes(
                rows if isinstance(rows, bytes) else encode(*rows)
            )


def create_staged_df(spark, operations):
    return stage_transactions(create_df(spark, "txn_feed", operations))


def make_default_feeds(day_num: int) -> dict:
    return {
        "transactions": [make_transaction(at(day_num, 9))],
        "terminals": [["T1", "POS", "Alfa", "Main 1"]],
        "blacklist": [],
    }


def contents(warehouse: Warehouse) -> list:
    tables = (
        warehouse.facts,
        warehouse.terminals,
        warehouse.blacklist,
        warehouse.report,
        warehouse.terminals.findings,
    )
    table_dfs = [
        table.read() for table in (*tables, warehouse.marks, warehouse.archive)
    ]
    return [to_multiset(df) for df in (*table_dfs, warehouse.facts.quarantined())]


def assert_loaded(warehouse: Warehouse, folder: str):
    for actual_df, statement in (
        (warehouse.facts.read().drop("file_date"), loads_sql.TRANSACTIONS_FACT_LOAD),
        (warehouse.terminals.read(), history_sql.TERMINAL_HISTORY_LOAD),
        (warehouse.blacklist.read(), history_sql.BLACKLIST_HISTORY_LOAD),
    ):
        assert to_multiset(with_effective_to_as_string(actual_df)) == to_multiset(
            run_sql(folder, statement)
        )


def test_file_load_matches_reference_sql_on_same_rows(
    spark, tmp_path, landing, warehouse
):
    rows_by_table = generate_edge_case_tables()
    feeds = {
        "txn_feed": "transactions",
        "terminal_feed": "terminals",
        "blacklist_feed": "blacklist",
    }
    days = sorted(
        set.intersection(
            *({row[-1] for row in rows_by_table[table]} for table in feeds)
        )
    )
    # The file formats cannot represent fractional seconds or empty strings.
    rows_by_table["txn_feed"] = [
        row for row in rows_by_table["txn_feed"] if not (row[1] and row[1].microsecond)
    ]
    deliveries = defaultdict(lambda: defaultdict(list))
    for table, feed in feeds.items():
        rows_by_table[table] = [
            row for row in rows_by_table[table] if row[-1] in days and "" not in row
        ]
        for index, row in enumerate(rows_by_table[table]):
            deliveries[row[-1], f"branch {index % 2}"][feed].append(row[:-1])
    for (file_date, branch), files in deliveries.items():
        deliver(landing, file_date, branch, **files)
    folder = write_tables(tmp_path, **rows_by_table)

    assert run_landing(landing, warehouse, Inputs(spark, folder).bank()) == days
    assert_loaded(warehouse, folder)
    assert to_multiset(warehouse.report.read()) == to_multiset(
        run_sql(folder, common_sql.NIGHTLY_REPORTS)
    )
    assert (
        warehouse.facts.read().count() + warehouse.facts.quarantined().count()
        == len(rows_by_table["txn_feed"])
    )
    assert to_multiset(warehouse.duplicate_cards.read()) == to_multiset(
        [("C2", 2), ("C3", 2), ("C6", 2)]
    )
    assert [row.max_update_dt.date() for row in warehouse.marks.read().collect()] == [
        days[-1]
    ] * 3


@pytest.mark.parametrize("terminals", [None, b"cut off"], ids=["missing", "unreadable"])
def test_missing_or_unreadable_file_blocks_later_days(
    landing, warehouse, bank, terminals
):
    deliver(
        landing,
        day(31),
        **make_default_feeds(31) | {"blacklist": [["yesterday", "P1"]]},
    )
    deliver(landing, day(32), **make_default_feeds(32) | {"terminals": terminals})
    deliver(landing, day(33), **make_default_feeds(33))
    assert run_landing(landing, warehouse, bank) == [day(31)]
    assert warehouse.archive.days() == warehouse.facts.table.days() == [day(31)]
    assert to_multiset(warehouse.blacklist.findings.read()) == to_multiset(
        [(None, "P1", "bad_date", False, day(31))]
    )
    expected_errors = (
        [("data/main/terminals_01022024.xlsx", "BadZipFile: File is not a zip file")]
        if terminals
        else []
    )
    assert to_multiset(
        warehouse.unreadable.read().select("file_path", "error")
    ) == to_multiset(expected_errors)


def test_empty_deliveries_clear_snapshot_without_advancing_watermarks(
    landing, warehouse, bank
):
    deliver(landing, day(1), **make_default_feeds(1))
    deliver(landing, day(2), transactions=b"", terminals=[], blacklist=[])
    assert run_landing(landing, warehouse, bank) == [day(1), day(2)]
    assert to_multiset(
        warehouse.terminals.read().select("change_type", "effective_from")
    ) == to_multiset([("I", at(1)), ("D", at(2))])
    assert sorted(
        str(row.max_update_dt.date()) for row in warehouse.marks.read().collect()
    ) == [
        "1900-01-01",
        "2024-01-01",
        "2024-01-01",
    ]


def test_rerun_completes_interrupted_load(
    spark, tmp_path, landing, warehouse, bank, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    deliver(landing, day(1), **make_default_feeds(1))
    monkeypatch.setattr(warehouse.archive, "replace", interrupt)
    with pytest.raises(InterruptedError):
        run_landing(landing, warehouse, bank)

    reopened = Warehouse(spark, warehouse.folder)
    baseline = Warehouse(spark, str(tmp_path / "unbroken"))
    assert (
        run_landing(landing, reopened, bank)
        == run_landing(landing, baseline, bank)
        == [day(1)]
    )
    assert run_landing(landing, reopened, bank) == []
    assert contents(reopened) == contents(baseline)


def test_late_file_is_added_to_partition_without_losing_existing_rows(
    landing, warehouse, bank
):
    deliver(landing, day(1), **make_default_feeds(1))
    run_landing(landing, warehouse, bank)
    deliver(landing, day(1), "slow", transactions=[make_transaction(at(1, 10))])
    run_landing(landing, warehouse, bank)
    assert sorted(row.event_dt for row in warehouse.report.read().collect()) == [
        at(1, 9),
        at(1, 10),
    ]

    backup = Path(landing.path, "archive/main/transactions_01012024.txt.backup")
    backup.parent.mkdir(parents=True)
    backup.touch()
    deliver(landing, day(1), "slower", transactions=[make_transaction(at(1, 11))])
    with pytest.raises(FileNotFoundError, match="would lose data/main/transactions"):
        run_landing(landing, warehouse, bank)


def test_loading_late_files_for_every_feed_matches_full_reload(
    spark, tmp_path, landing, warehouse
):
    bank = Inputs(
        spark, write_tables(tmp_path, **make_master_data("C1", "C2", "C3"))
    ).bank()
    alfa, beta, gamma = (
        [city, "POS", city, None] for city in ("Alfa", "Beta", "Gamma")
    )
    before_midnight = [make_transaction(at(1, 23, 50), "C2", "Gamma")]
    deliver(
        landing,
        day(1),
        transactions=before_midnight,
        terminals=[alfa, beta],
        blacklist=[],
    )
    after_midnight = [
        make_transaction(at(2, 0, 10), card, "Alfa") for card in ("C1", "C2", "C3")
    ]
    deliver(
        landing,
        day(2),
        transactions=after_midnight,
        terminals=[alfa, beta, gamma],
        blacklist=[],
    )
    run_landing(landing, warehouse, bank)

    expected_hits = []
    for late_feed, new_hit in (
        ({"blacklist": [["2024-01-01", "PC1"]]}, ("PC1", "invalid_passport")),
        ({"terminals": [gamma]}, ("PC2", "city_hop")),
        (
            {"transactions": [make_transaction(at(1, 23, 55), "C3", "Beta")]},
            ("PC3", "city_hop"),
        ),
    ):
        deliver(landing, day(1), "slow", **late_feed)
        assert run_landing(landing, warehouse, bank) == [day(1)]
        assert to_multiset(
            warehouse.report.read([day(2)]).select("passport", "event_type")
        ) == to_multiset(expected_hits := [*expected_hits, new_hit])
    baseline = Warehouse(spark, str(tmp_path / "fresh"))
    run_landing(landing, baseline, bank)
    assert contents(warehouse) == contents(baseline)


def test_late_files_scenario_corrects_false_tombstones(spark, tmp_path):
    def make_files(day_num: int, branch: str, hours: int) -> list[tuple]:
        content_by_pattern = {
            "transactions_%d%m%Y.txt": transaction_file(
                make_transaction(at(day_num, 9), terminal=branch)
            ),
            "terminals_%d%m%Y.xlsx": workbook([branch, "POS", branch, None]),
            "passport_blacklist_%d%m%Y.xlsx": workbook(),
        }
        return [
            (f"data/{branch}/{day(day_num):{pattern}}", at(day_num, hours), data)
            for pattern, data in content_by_pattern.items()
        ]

    landed_files = [
        *make_files(1, "A", 30),
        *make_files(1, "B", 1),
        *make_files(2, "A", 1),
        *make_files(2, "B", 31),
    ]
    folder = write_tables(
        tmp_path, landing_files=landed_files, **make_master_data("C1")
    )
    assert to_multiset(loads.landing_late_files(spark, folder)) == to_multiset(
        [
            (1, day(1), 2, 2, 0, 1, 6),
            (1, day(2), 1, 1, 0, 0, 3),
            (2, day(1), 2, 2, 0, 1, 6),
            (2, day(2), 2, 0, 0, 1, 6),
        ]
    )


def test_streaming_ingest_and_landing_runs_can_be_interleaved(landing, warehouse, bank):
    def get_reported_event_times():
        return sorted(row.event_dt for row in warehouse.report.read().collect())

    deliver(landing, day(1), transactions=[make_transaction(at(1, 9))])
    ingest_transaction_files(landing, warehouse, bank)
    assert get_reported_event_times() == [at(1, 9)]

    deliver(
        landing,
        day(1),
        "other",
        **make_default_feeds(1) | {"transactions": [make_transaction(at(1, 10))]},
    )
    run_landing(landing, warehouse, bank)
    deliver(
        landing,
        day(2),
        transactions=[
            make_transaction(at(2, 9)),
            make_transaction(at(2, 10), amt="ten"),
        ],
    )
    os.utime(
        Path(landing.path, "data/main/transactions_02012024.txt"), (86_400, 86_400)
    )
    ingest_transaction_files(landing, warehouse, bank)
    assert get_reported_event_times() == [at(1, 9), at(1, 10), at(2, 9)]
    assert (
        warehouse.facts.quarantined().first().file_path
        == "data/main/transactions_02012024.txt"
    )


def test_landing_run_and_restart_match_reference_sql_on_sample_files(
    spark, tmp_path, medium_tables
):
    ready_files_sql = f"FROM ({files_sql.PENDING_FILES}) JOIN ({files_sql.FEED_BATCHES}) USING (load_date) WHERE ready"

    def read_feed_rows(feed: str, parse) -> list[tuple]:
        return [
            (*row, file_date)
            for _, file_date, content in read_feed_files(
                medium_tables, ready_files_sql, feed
            )
            for row in parse(content)
        ]

    folder = write_tables(
        tmp_path,
        txn_feed=read_feed_rows("transactions", transaction_rows),
        terminal_feed=[
            row[1:]
            for row in read_feed_rows(
                "terminals", lambda content: parse_sheet_rows(content, "ABCD")
            )
        ],
        blacklist_feed=[
            row[1:]
            for row in read_feed_rows(
                "passport_blacklist",
                lambda content: parse_sheet_rows(content, "AB", "A"),
            )
        ],
    )
    for table_path in Path(medium_tables).glob("bank_*.parquet"):
        shutil.copyfile(table_path, tmp_path / table_path.name)
    expected_report = run_sql(folder, common_sql.NIGHTLY_REPORTS)
    assert expected_report.num_rows and to_multiset(
        loads.landing_folder_run(spark, medium_tables)
    ) == to_multiset(expected_report)

    def count_by_day(tables_folder: str, statement: str, column: str) -> Counter:
        return to_multiset(
            run_sql(tables_folder, f"SELECT {column}::DATE FROM ({statement})")
        )

    daily_counts = [
        count_by_day(folder, common_sql.VALID_OPERATIONS, "file_date"),
        count_by_day(folder, history_sql.TERMINAL_HISTORY_LOAD, "effective_from"),
        count_by_day(folder, history_sql.BLACKLIST_HISTORY_LOAD, "effective_from"),
        count_by_day(folder, common_sql.NIGHTLY_REPORTS, "event_dt"),
        count_by_day(medium_tables, ready_files_sql, "load_date"),
    ]
    expected = [
        (*date_key, *(counts[date_key] for counts in daily_counts))
        for date_key in daily_counts[-1]
    ]
    assert to_multiset(loads.landing_run_restart(spark, medium_tables)) == to_multiset(
        expected
    )


def test_streaming_sample_files_matches_landing_run_hits(
    spark, medium_tables, warehouse
):
    inputs = Inputs(spark, medium_tables)
    for history, name in (
        (warehouse.terminals, "terminal_feed"),
        (warehouse.blacklist, "blacklist_feed"),
    ):
        history.load(inputs.table(name), get_delivery_days(inputs.table(name)))
    loaded_days = run_landing(landing_folder(inputs), warehouse, inputs.bank())

    streamed_df = streams.stream_transaction_files(spark, medium_tables)
    is_loaded_day = F.to_date("event_dt").isin(loaded_days)
    assert (
        to_multiset(streamed_df.filter(is_loaded_day))
        == to_multiset(warehouse.report.read())
        != to_multiset([])
    )
    assert not streamed_df.filter(~is_loaded_day).isEmpty()


def test_stream_updates_report_when_readable_snapshot_arrives(
    spark, tmp_path, landing, warehouse
):
    bank = Inputs(spark, write_tables(tmp_path, **make_master_data("C1"))).bank()
    deliver(landing, day(2), transactions=[make_transaction(at(2, 9))])
    for blacklist, hit_count in ((b"cut off", 0), ([["2024-01-01", "PC1"]], 1)):
        deliver(landing, day(1), blacklist=blacklist)
        ingest_transaction_files(landing, warehouse, bank)
        assert (
            warehouse.report.read().count(),
            warehouse.unreadable.read().count(),
        ) == (hit_count, 1 - hit_count)


def test_corrected_delivery_clears_quarantined_rows(spark, warehouse):
    def load_amounts(*amounts):
        warehouse.facts.load(
            stage_transactions(
                create_df(
                    spark, "txn_feed", [make_transaction(at(1), amt=a) for a in amounts]
                )
            )
        )

    load_amounts("1", "one")
    assert to_multiset(
        warehouse.facts.quarantined().select("raw_amt", "problem")
    ) == to_multiset([("one", "bad_amount")])
    load_amounts("1", "1")
    assert (warehouse.facts.read().count(), warehouse.facts.quarantined().count()) == (
        2,
        0,
    )


def test_upsert_result_is_independent_of_batching(spark, tmp_path, awkward_tables):
    staged_df = Inputs(spark, awkward_tables).operations()
    current = CurrentTransactions(spark, str(tmp_path))
    days = get_delivery_days(staged_df)
    for batch_days in (days[3:5], days[:1], days, days[-1:]):
        current.merge(staged_df, batch_days)
    assert to_multiset(current.read()) == to_multiset(
        run_sql(awkward_tables, loads_sql.TRANSACTIONS_UPSERT)
    )
    assert (
        current.quarantine.read().count()
        == staged_df.filter("trans_id IS NULL").count()
        > 0
    )


@pytest.mark.parametrize("fold_after", [0, 7])
def test_new_rows_for_merged_day_are_upserted_idempotently(spark, tmp_path, fold_after):
    current = CurrentTransactions(spark, str(tmp_path), fold_after)
    for trans_ids in ("a", "ab", "ab"):
        current.merge(
            create_staged_df(
                spark,
                [make_transaction(at(1), trans_id=trans_id) for trans_id in trans_ids],
            ),
            [day(1)],
        )
    assert to_multiset(current.read().select("trans_id", "deliveries")) == to_multiset(
        [("a", 1), ("b", 1)]
    )


def test_redelivered_row_is_merged_without_rewriting_existing_partitions(
    spark, tmp_path
):
    current = CurrentTransactions(spark, str(tmp_path))
    day_nums = range(1, 21)
    current.merge(
        create_staged_df(
            spark, [make_transaction(at(day_num)) for day_num in day_nums]
        ),
        map(day, day_nums),
    )
    base_writes = current.folded.writes()
    change_writes = current.changes.writes()
    current.merge(
        create_staged_df(spark, [make_transaction(at(1), amt="5", delivered=day(21))]),
        [day(21)],
    )
    assert current.folded.writes() == base_writes and current.changes.changed_since(
        change_writes
    ) == [day(21)]
    assert to_multiset(
        current.read().filter("deliveries = 2").select("amt", "first_file_date")
    ) == to_multiset([(5, day(1))])


def test_corrupt_compaction_output_is_not_committed(spark, warehouse, monkeypatch):
    warehouse.facts.load(
        stage_transactions(
            create_df(
                spark, "txn_feed", [make_transaction(at(1)), make_transaction(at(2))]
            )
        )
    )
    target = warehouse.facts.by_business_day
    original_draft = target.draft
    monkeypatch.setattr(
        target,
        "draft",
        lambda df: original_draft(df.withColumn("terminal", F.lit("garbled"))),
    )
    with pytest.raises(CompactionError):
        compact_by_business_day(warehouse.facts)
    assert target.days() == []


def test_compaction_rewrites_only_affected_partitions_and_serves_reads_by_business_day(
    spark, warehouse
):
    facts = warehouse.facts
    target = warehouse.facts.by_business_day
    facts.load(
        create_staged_df(
            spark, [make_transaction(at(day_num)) for day_num in range(1, 11)]
        )
    )
    compact_by_business_day(facts)
    for late_day, affected_days in ((3, [day(3)]), (5, [day(3), day(5)])):
        facts.load(
            create_staged_df(
                spark, [make_transaction(at(late_day, 1), delivered=day(11))]
            )
        )
        writes_before = target.writes()
        expected = to_multiset([(at(3),), (at(5),), (at(late_day, 1),)])
        assert (
            to_multiset(facts.made_on([day(3), day(5)]).select("trans_date"))
            == expected
        )
        compact_by_business_day(facts)
        assert target.changed_since(writes_before) == affected_days
        result_df = facts.made_on([day(3), day(5)])
        assert to_multiset(result_df.select("trans_date")) == expected and all(
            target.path in path for path in result_df.inputFiles()
        )

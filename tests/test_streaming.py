"""Streaming jobs must match their batch results regardless of arrival order, failures and restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.samples import generate_edge_case_tables, make_transaction
from tests.support import at, to_multiset, day, create_df, run_sql
from tillwatch.operators.staging import get_delivery_days
from tillwatch.plans.warehouse import Warehouse
from tillwatch.queries import loads_sql, streams_sql
from tillwatch.queries.common import with_effective_to_as_string
from tillwatch.sources.inputs import SCHEMAS, Inputs
from tillwatch.storage.tables import Table
from tillwatch.streaming import alerts
from tillwatch.streaming.dedup import distinct_operations
from tillwatch.streaming.ingest import ingest_snapshots, ingest_transactions
from tillwatch.streaming.reviews import stream_review_matches
from tillwatch.streaming.revisions import WindowedView, maintain_view
from tillwatch.streaming.runner import Inbox
from tillwatch.streaming.sessions import card_sessions


@pytest.fixture
def run_roughly(spark, monkeypatch):
    """Return a runner that feeds tables to a job in three random micro-batches.

    The second batch fails after processing but before its checkpoint, and is replayed.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = []

    def foreach_batch_failing_once(writer, on_batch):
        def process_batch(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise InterruptedError("stopped before the checkpoint")

        return original_foreach_batch(writer, process_batch)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_failing_once)

    def run(job, *table_names: str):
        shuffled_rows = {
            name: random.Random(1).sample(rows, len(rows))
            for name, rows in generate_edge_case_tables().items()
        }
        inboxes = {name: Inbox.in_scratch(spark, SCHEMAS[name]) for name in table_names}
        for batch_index in range(3):
            for name, inbox in inboxes.items():
                inbox.deliver(
                    create_df(spark, name, shuffled_rows[name][batch_index::3])
                )
            streams = [inbox.stream() for inbox in inboxes.values()]
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped before the checkpoint"
                ):
                    job(*streams)
            result = job(*streams)
        return result

    return run


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (alerts.amount_guessing_alerts, streams_sql.STREAM_AMOUNT_GUESSING),
        (alerts.reject_burst_alerts, streams_sql.STREAM_TERMINAL_REJECTS),
        (distinct_operations, streams_sql.STREAM_TRANSACTION_DEDUP),
        (card_sessions, streams_sql.STREAM_CARD_SESSIONS),
    ],
    ids=["amount guessing", "reject bursts", "distinct operations", "sessions"],
)
def test_transaction_feed_jobs_match_batch_results(
    run_roughly, tmp_path, awkward_tables, job, statement
):
    result_df = run_roughly(lambda feed_df: job(feed_df, str(tmp_path)), "txn_feed")
    assert (
        to_multiset(result_df)
        == to_multiset(run_sql(awkward_tables, statement))
        != to_multiset([])
    )


def test_city_hop_alerts_match_batch_result(
    spark, run_roughly, tmp_path, awkward_tables
):
    history_df = Inputs(spark, awkward_tables).terminal_history()
    result_df = run_roughly(
        lambda feed_df: alerts.stream_city_hop_alerts(
            feed_df, history_df, str(tmp_path)
        ),
        "txn_feed",
    )
    assert to_multiset(result_df) == to_multiset(
        run_sql(awkward_tables, streams_sql.STREAM_CITY_HOP)
    )


def test_review_join_matches_batch_result(run_roughly, tmp_path, awkward_tables):
    result_df = run_roughly(
        lambda *streams: stream_review_matches(*streams, str(tmp_path)),
        "txn_feed",
        "fraud_reviews",
    )
    assert to_multiset(result_df) == to_multiset(
        run_sql(awkward_tables, streams_sql.STREAM_REVIEW_MATCH)
    )


def test_ingests_snapshots_split_across_batches(
    spark, run_roughly, tmp_path, awkward_tables
):
    history = Warehouse(spark, str(tmp_path)).terminals
    run_roughly(lambda feed_df: ingest_snapshots(feed_df, history), "terminal_feed")
    assert to_multiset(with_effective_to_as_string(history.read())) == to_multiset(
        run_sql(awkward_tables, streams_sql.STREAM_TERMINAL_HISTORY)
    )


def test_ingests_transaction_deliveries_split_across_batches(
    spark, run_roughly, tmp_path, awkward_tables
):
    inputs = Inputs(spark, awkward_tables)
    warehouse = Warehouse(spark, str(tmp_path))
    for history, name in (
        (warehouse.terminals, "terminal_feed"),
        (warehouse.blacklist, "blacklist_feed"),
    ):
        history.load(inputs.table(name), get_delivery_days(inputs.table(name)))
    run_roughly(
        lambda feed_df: ingest_transactions(feed_df, warehouse, inputs.bank()),
        "txn_feed",
    )
    facts_df = with_effective_to_as_string(warehouse.facts.read().drop("file_date"))
    assert to_multiset(facts_df) == to_multiset(
        run_sql(awkward_tables, loads_sql.TRANSACTIONS_FACT_LOAD)
    )
    assert to_multiset(warehouse.report.read()) == to_multiset(
        run_sql(awkward_tables, streams_sql.INGEST_STREAM)
    )


def test_sessions_are_merged_across_batches_in_one_run(spark, tmp_path):
    inbox = Inbox(
        spark, str(tmp_path / "inbox"), SCHEMAS["txn_feed"], files_per_batch=1
    )
    for minute in (50, 90, 70, 111):
        inbox.deliver(
            create_df(spark, "txn_feed", [make_transaction(at(1, 23, minute))])
        )
    sessions_df = card_sessions(inbox.stream(), str(tmp_path / "job")).select(
        "first_at", "last_at", "operations"
    )
    assert to_multiset(sessions_df) == to_multiset(
        [(at(1, 23, 50), at(1, 23, 90), 3), (at(1, 23, 111), at(1, 23, 111), 1)]
    )


def test_late_operation_retracts_alert(spark, tmp_path):
    inbox = Inbox.in_scratch(spark, SCHEMAS["txn_feed"])
    results = ["REJECT", "REJECT", "REJECT", "SUCCESS"]
    attempts = [
        make_transaction(at(1, 23, 50 + 4 * n), result=result, amt=f"{9 - n}")
        for n, result in enumerate(results)
    ]
    for rows, expected_count in ((attempts, 1), ([make_transaction(at(1, 23, 55))], 0)):
        inbox.deliver(create_df(spark, "txn_feed", rows))
        assert (
            alerts.amount_guessing_alerts(inbox.stream(), str(tmp_path)).count()
            == expected_count
        )


def test_view_refresh_input_has_no_join_in_its_plan(spark, tmp_path, capsys):
    inbox = Inbox.in_scratch(spark, "card_num string, trans_date timestamp_ntz")
    captured_dfs = []
    identity_view = WindowedView(
        lambda df: captured_dfs.append(df) or df,
        inbox.schema,
        "card_num",
        "trans_date",
        timedelta(hours=1),
    )
    in_window_row = ("C1", at(1, 23, 50))
    unaffected_rows = [("C1", at(1, 9)), ("C2", at(1, 23, 50))]
    late_row = ("C1", at(2, 0, 10))
    for rows in ([in_window_row, *unaffected_rows], [late_row, late_row]):
        inbox.deliver(create_df(spark, inbox.schema, rows))
        result_df = maintain_view(inbox.stream(), identity_view, str(tmp_path))
    assert to_multiset(result_df) == to_multiset(
        [in_window_row, *unaffected_rows, late_row, late_row]
    )
    assert to_multiset(captured_dfs[-1].drop("day")) == to_multiset(
        [in_window_row, late_row, late_row]
    )
    captured_dfs[-1].explain()
    assert "Join" not in capsys.readouterr().out


def test_single_row_batch_reads_and_compacts_only_nearby_session_partitions(
    spark, tmp_path, monkeypatch
):
    inbox = Inbox.in_scratch(spark, SCHEMAS["txn_feed"])
    original_read = Table.read
    days_read = set()
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, days=None: days_read.update(days or ())
        or original_read(table, days),
    )
    for rows in (
        [make_transaction(at(day_num, 12)) for day_num in range(1, 21)],
        [make_transaction(at(5, 12, 10))],
    ):
        inbox.deliver(create_df(spark, "txn_feed", rows))
        sessions_df = card_sessions(inbox.stream(), str(tmp_path), max_writes=1)
    assert to_multiset(sessions_df.select("operations")) == to_multiset(
        [(2,), *[(1,)] * 19]
    )
    assert days_read == {day(4), day(5), day(6)}
    assert (
        Table(spark, f"{tmp_path}/result", "retired boolean, last_day date", "last_day")
        .read()
        .count()
        == 20
    )


def test_single_row_batch_rewrites_only_matched_review_partition(spark, tmp_path):
    txn_inbox, review_inbox = (
        Inbox.in_scratch(spark, SCHEMAS[name]) for name in ("txn_feed", "fraud_reviews")
    )
    review_inbox.deliver(
        create_df(
            spark, "fraud_reviews", [(n, str(n), at(n), True) for n in range(1, 21)]
        )
    )
    stream_review_matches(txn_inbox.stream(), review_inbox.stream(), str(tmp_path))
    unmatched_table = Table(spark, f"{tmp_path}/unmatched", "day date", "day")
    writes_before = unmatched_table.writes()
    txn_inbox.deliver(
        create_df(spark, "txn_feed", [make_transaction(at(2), trans_id="9")])
    )
    matches_df = stream_review_matches(
        txn_inbox.stream(), review_inbox.stream(), str(tmp_path)
    )
    assert (matches_df.count(), matches_df.dropna().first().review_id) == (20, 9)
    assert unmatched_table.changed_since(writes_before) == [day(9)]


@pytest.fixture
def appended_plans(monkeypatch, capsys):
    """Capture the physical plan of every DataFrame appended to a table."""
    original_append, plans = Table.append, []

    def capture_plan_and_append(table, rows, notes=None):
        rows.explain()
        plans.append(capsys.readouterr().out)
        return original_append(table, rows, notes)

    monkeypatch.setattr(Table, "append", capture_plan_and_append)
    return plans


def test_batch_is_appended_to_log_without_shuffle(spark, tmp_path, appended_plans):
    inbox = Inbox.in_scratch(spark, SCHEMAS["txn_feed"])
    inbox.deliver(
        create_df(spark, "txn_feed", [make_transaction(at(1)), make_transaction(at(2))])
    )
    alerts.amount_guessing_alerts(inbox.stream(), str(tmp_path))
    assert [plan.count("Exchange") for plan in appended_plans] == [0]


def test_deduplicates_within_and_across_batches_in_one_shuffle(
    spark, tmp_path, appended_plans
):
    inbox = Inbox.in_scratch(spark, SCHEMAS["txn_feed"])
    first = make_transaction(at(1))
    second = make_transaction(at(1, 1))
    null_row = (*[None] * 7, day(1))
    for rows in ([first, first, null_row], [first, second, second, null_row]):
        inbox.deliver(create_df(spark, "txn_feed", rows))
        result_df = distinct_operations(inbox.stream(), str(tmp_path))
    assert to_multiset(result_df) == to_multiset(
        row[:-1] for row in (first, second, null_row)
    )
    assert [plan.count("Exchange") for plan in appended_plans] == [1, 1]

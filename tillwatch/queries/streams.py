"""Queries that replay the stored feeds through the streaming jobs.

Each feed is written to an inbox in batches of whole days. After each batch, the job resumes from its checkpoint,
processes the available data and stops, so every replay includes a restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.staging import get_delivery_days
from tillwatch.plans.warehouse import Warehouse
from tillwatch.queries.common import (
    landing_folder,
    new_warehouse,
    with_effective_to_as_string,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.inputs import SCHEMAS, Inputs
from tillwatch.storage.scratch import new_scratch_path
from tillwatch.streaming import alerts
from tillwatch.streaming.dedup import distinct_operations
from tillwatch.streaming.ingest import (
    ingest_snapshots,
    ingest_transaction_files,
    ingest_transactions,
)
from tillwatch.streaming.reviews import stream_review_matches
from tillwatch.streaming.runner import Inbox, split_into_replay_batches
from tillwatch.streaming.sessions import card_sessions


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the transaction feed into a warehouse and return the incrementally built report."""
    inputs = Inputs(spark, folder)
    warehouse = _create_warehouse_with_histories(inputs)
    _replay_feed(
        inputs,
        "txn_feed",
        lambda stream, _: ingest_transactions(stream, warehouse, inputs.bank()),
    )
    return warehouse.report.read()


def stream_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all three feeds' pending files into a warehouse, including incomplete days, and return the report."""
    inputs = Inputs(spark, folder)
    warehouse = _create_warehouse_with_histories(inputs)
    ingest_transaction_files(landing_folder(inputs), warehouse, inputs.bank())
    return warehouse.report.read()


def stream_terminal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the terminal snapshots into a history table and return its contents."""
    history_table = new_warehouse(spark).terminals
    _replay_feed(
        Inputs(spark, folder),
        "terminal_feed",
        lambda stream, _: ingest_snapshots(stream, history_table),
    )
    return with_effective_to_as_string(history_table.read())


def stream_document_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit passport and contract alerts as transactions arrive."""
    inputs = Inputs(spark, folder)
    holders = inputs.screened_holders()
    return _replay_feed(
        inputs,
        "txn_feed",
        lambda stream, output_dir: alerts.document_alerts(stream, holders, output_dir),
    )


def stream_city_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Detect city hops, including those whose two transactions arrive in different micro-batches."""
    inputs = Inputs(spark, folder)
    history = inputs.terminal_history()
    return _replay_feed(
        inputs,
        "txn_feed",
        lambda stream, output_dir: alerts.stream_city_hop_alerts(
            stream, history, output_dir
        ),
    )


def stream_amount_guessing(spark: SparkSession, folder: str) -> DataFrame:
    """Detect amount guessing, including sequences that span micro-batches."""
    return _replay_feed(
        Inputs(spark, folder), "txn_feed", alerts.amount_guessing_alerts
    )


def stream_terminal_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of declined transactions per terminal in 20-minute sliding windows."""
    return _replay_feed(Inputs(spark, folder), "txn_feed", alerts.reject_burst_alerts)


def stream_transaction_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate transactions that the source repeats or redelivers."""
    return _replay_feed(Inputs(spark, folder), "txn_feed", distinct_operations)


def stream_card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each card's transactions with a maximum gap of 20 minutes."""
    return _replay_feed(Inputs(spark, folder), "txn_feed", card_sessions)


def stream_review_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join the review and transaction streams, keeping reviews with no match within the time bound."""
    inputs = Inputs(spark, folder)
    output_dir = new_scratch_path(spark, "stream")
    transaction_inbox, review_inbox = (
        Inbox.in_scratch(spark, SCHEMAS[name]) for name in ("txn_feed", "fraud_reviews")
    )
    for transaction_batch, review_batch in zip(
        split_into_replay_batches(inputs.table("txn_feed"), "file_date"),
        split_into_replay_batches(inputs.table("fraud_reviews"), "reviewed_at"),
    ):
        transaction_inbox.deliver(transaction_batch)
        review_inbox.deliver(review_batch)
        joined = stream_review_matches(
            transaction_inbox.stream(), review_inbox.stream(), output_dir
        )
    return joined


def _create_warehouse_with_histories(inputs: Inputs) -> Warehouse:
    warehouse = new_warehouse(inputs.spark)
    terminals = inputs.table("terminal_feed")
    blacklist = inputs.table("blacklist_feed")
    run_concurrently(
        inputs.spark,
        lambda: warehouse.terminals.load(terminals, get_delivery_days(terminals)),
        lambda: warehouse.blacklist.load(blacklist, get_delivery_days(blacklist)),
    )
    return warehouse


def _replay_feed(
    inputs: Inputs, table_name: str, job: Callable[[DataFrame, str], DataFrame | None]
) -> DataFrame | None:
    """Replay a feed in batches, running ``job(stream, output_dir)`` after each, and return the last result."""
    inbox = Inbox.in_scratch(inputs.spark, SCHEMAS[table_name])
    output_dir = new_scratch_path(inputs.spark, "stream")
    for batch in split_into_replay_batches(inputs.table(table_name), "file_date"):
        inbox.deliver(batch)
        result = job(inbox.stream(), output_dir)
    return result

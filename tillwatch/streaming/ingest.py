"""Streaming ingestion of feed deliveries into the warehouse."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.feeds import TRANSACTIONS
from tillwatch.operators.holders import Bank
from tillwatch.operators.staging import filter_delivery_days, stage_transactions
from tillwatch.plans.facts import prepare_delivery_rows
from tillwatch.plans.histories import HistoryTable
from tillwatch.plans.landing_run import (
    list_pending_files,
    read_snapshots,
    get_files_for_days,
)
from tillwatch.plans.warehouse import Warehouse
from tillwatch.sources.catalog import FILE_COLUMNS, get_feed_files
from tillwatch.sources.landing import Landing
from tillwatch.sources.validation import stage_feed
from tillwatch.sources.workbooks import filter_data_rows, unreadable_workbooks
from tillwatch.storage.tables import Table, rebalance_by_day
from tillwatch.streaming.runner import append_once, has_batch, run_stream

log = logging.getLogger(__name__)


def ingest_transactions(
    feed: DataFrame, warehouse: Warehouse, bank: Bank, every: str | None = None
) -> None:
    """Append incoming transactions to the fact table and write the nightly report for their days.

    The warehouse's history tables should already cover those days. A delivery may span several micro-batches:
    each part is appended and the day's report is rewritten. A warehouse supports only one transaction stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _store_and_report(stage_transactions(batch_df), batch_id, warehouse, bank)

    run_stream(
        feed.writeStream.foreachBatch(process_batch),
        _get_stream_folder(warehouse),
        every,
    )


def ingest_transaction_files(
    landing: Landing, warehouse: Warehouse, bank: Bank, every: str | None = None
) -> None:
    """Like :func:`ingest_transactions`, but read files from a landing area without waiting for complete days.

    Pending snapshots are merged first. A day falls back to the previous snapshot only while its own is missing or
    partly unreadable. A later landing run overwrites the streamed rows for the days it loads, so the two can share
    a warehouse as long as they do not run concurrently.

    Each trigger lists files in the same way as a landing run. New files are recorded before they are read, so a
    replayed batch processes the same files.
    """

    def process_trigger(_: DataFrame, batch_id: int) -> None:
        pending_files = list_pending_files(landing)
        new_files = _filter_unprocessed_files(pending_files, warehouse)
        if not has_batch(warehouse.streamed, batch_id) and new_files.isEmpty():
            return
        batch_files = warehouse.streamed.read_draft(
            append_once(
                warehouse.streamed, rebalance_by_day(new_files, "load_date"), batch_id
            )
        )
        is_transaction_file = F.col("feed") == TRANSACTIONS.name
        if snapshot_days := _collect_load_dates(
            batch_files.filter(~is_transaction_file)
        ):
            _merge_snapshots(
                landing,
                get_files_for_days(pending_files, warehouse, snapshot_days),
                snapshot_days,
                warehouse,
            )
        staged_df = stage_feed(
            landing,
            batch_files.filter(is_transaction_file).select(*FILE_COLUMNS),
            TRANSACTIONS,
        )
        _store_and_report(staged_df, batch_id, warehouse, bank, snapshot_days)

    trigger_stream = warehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    run_stream(
        trigger_stream.writeStream.foreachBatch(process_trigger),
        _get_stream_folder(warehouse),
        every,
    )


def ingest_snapshots(
    feed: DataFrame, history: HistoryTable, every: str | None = None
) -> None:
    """Merge incoming snapshots into a history table.

    Rows are first appended to a log table, and each day is merged from that log. If a snapshot is split across
    micro-batches, keys that appeared to be deleted are therefore restored as soon as the remaining rows arrive.
    """
    folder = f"{history.versions.path}_stream"
    log_table = Table(
        feed.sparkSession,
        f"{folder}/log",
        f"{history.feed.schema}, file_date date",
        "file_date",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = append_once(log_table, batch_df, batch_id).days
        history.load(log_table.read(days), days)

    run_stream(feed.writeStream.foreachBatch(process_batch), folder, every)


def _get_stream_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.facts.table.path}_stream"


def _store_and_report(
    staged_df: DataFrame,
    batch_id: int,
    warehouse: Warehouse,
    bank: Bank,
    snapshot_days: Sequence[date] = (),
) -> None:
    loaded_days = append_once(
        warehouse.facts.table, prepare_delivery_rows(staged_df), batch_id
    ).days
    if days_without_snapshot := sorted(
        set(loaded_days) - set(warehouse.terminals.snapshot_days())
    ):
        log.warning(
            "no terminal snapshot for %s; the one before applies",
            ", ".join(map(str, days_without_snapshot)),
        )
    if changed_days := [*loaded_days, *snapshot_days]:
        warehouse.report_from(bank, min(changed_days))
        warehouse.advance_marks({TRANSACTIONS.target: warehouse.calendar(loaded_days)})


def _filter_unprocessed_files(
    pending_files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return files not yet processed by a landing run or the stream, plus workbooks whose size has changed."""
    version = F.when(F.col("feed") != TRANSACTIONS.name, F.col("size_bytes")).otherwise(
        0
    )
    processed_files = (
        warehouse.archive.read()
        .unionByName(warehouse.streamed.read())
        .withColumn("version", version)
    )
    return pending_files.withColumn("version", version).join(
        processed_files, ["file_path", "version"], "left_anti"
    )


def _merge_snapshots(
    landing: Landing, files: DataFrame, days: list[date], warehouse: Warehouse
) -> None:
    terminals, blacklist = read_snapshots(landing, files)
    warehouse.record_unreadable(
        unreadable_workbooks(terminals).unionByName(unreadable_workbooks(blacklist)),
        days,
    )
    rows_by_target = {}
    for history, parsed_df in (
        (warehouse.terminals, terminals),
        (warehouse.blacklist, blacklist),
    ):
        readable_days = set(
            _collect_load_dates(get_feed_files(files, history.feed))
        ) - set(_collect_load_dates(unreadable_workbooks(parsed_df)))
        rows_by_target[history.feed.target] = filter_delivery_days(
            filter_data_rows(parsed_df), readable_days
        )
        history.load(rows_by_target[history.feed.target], readable_days)
    warehouse.advance_marks(rows_by_target)


def _collect_load_dates(files: DataFrame) -> list[date]:
    return sorted(
        row.load_date for row in files.select("load_date").distinct().collect()
    )

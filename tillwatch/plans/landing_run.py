"""Landing ingestion: load each day with a complete set of files, build its reports, and mark its files as archived."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillwatch.feeds import BLACKLIST, TERMINALS, TRANSACTIONS, Feed
from tillwatch.functions.times import is_in_dates
from tillwatch.operators.holders import Bank
from tillwatch.plans.warehouse import Deliveries, Delivery, Warehouse
from tillwatch.session import run_concurrently
from tillwatch.sources.catalog import (
    feed_batches,
    build_feed_catalog,
    get_feed_files,
    get_pending_files,
)
from tillwatch.sources.landing import Landing
from tillwatch.sources.validation import stage_feed
from tillwatch.sources.workbooks import filter_data_rows, unreadable_workbooks
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import rebalance_by_day

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadBatch:
    """The ``days`` that are ready to load, with their data. ``files`` and the staged rows may cover additional days."""

    days: list[date]
    files: DataFrame
    transactions: DataFrame
    terminals: DataFrame
    blacklist: DataFrame


def run_landing(
    landing: Landing, warehouse: Warehouse, master_data: Bank
) -> list[date]:
    """Load all ready days and return them. They are processed as one batch, with the same result as nightly runs.

    Loading a late-arriving file for an already loaded day gives the same warehouse state as a full reload.
    """
    batch = find_load_batch(landing, warehouse)
    return ingest_batch(batch, warehouse, master_data) if batch else []


def find_load_batch(landing: Landing, warehouse: Warehouse) -> LoadBatch | None:
    """Return a batch of the ready days before the first with an unreadable workbook, or None if nothing can be loaded."""
    pending_df = list_pending_files(landing)
    if warehouse.archive.days():
        unarchived_days_df = (
            pending_df.join(warehouse.archive.read(), "file_path", "left_anti")
            .select("load_date")
            .distinct()
        )
        pending_df = get_files_for_days(
            pending_df,
            warehouse,
            [row.load_date for row in unarchived_days_df.collect()],
        )
    batches = sorted(feed_batches(pending_df).collect())
    if incomplete_days := [batch.load_date for batch in batches if not batch.complete]:
        log.warning(
            "%s lacks a feed and holds up the days after it", incomplete_days[0]
        )
    days = [batch.load_date for batch in batches if batch.ready]
    if not days:
        return None

    terminals_df, blacklist_df = read_snapshots(
        landing, pending_df.filter(is_in_dates("load_date", days))
    )
    unreadable_df = unreadable_workbooks(terminals_df).unionByName(
        unreadable_workbooks(blacklist_df)
    )
    if unreadable_days := warehouse.record_unreadable(unreadable_df, days):
        days = [day for day in days if day < unreadable_days[0]]
    transactions_df = stage_feed(
        landing,
        get_feed_files(pending_df.filter(is_in_dates("load_date", days)), TRANSACTIONS),
        TRANSACTIONS,
    )
    return (
        LoadBatch(
            days,
            pending_df,
            transactions_df,
            filter_data_rows(terminals_df),
            filter_data_rows(blacklist_df),
        )
        if days
        else None
    )


def ingest_batch(
    batch: LoadBatch, warehouse: Warehouse, master_data: Bank
) -> list[date]:
    """Load the batch, build reports for its days and all later loaded days, and return the batch's days.

    Files are not moved. They are recorded in the warehouse's archive table as the last step, so a run that
    fails earlier leaves its days pending and the next run reloads them.
    """
    if days := batch.days:
        feed_dfs = (batch.transactions, batch.terminals, batch.blacklist)
        warehouse.load(
            Deliveries(*[Delivery.on(df, days) for df in feed_dfs]), master_data
        )
        warehouse.report_from(master_data, min(days))
        warehouse.archive.replace(
            rebalance_by_day(
                batch.files.filter(is_in_dates("load_date", days)), "load_date"
            )
        )
        log.info("loaded %s", ", ".join(map(str, days)))
    return days


def list_pending_files(landing: Landing) -> DataFrame:
    """Return the pending files. The catalog is materialized so that a run lists the landing area only once."""
    return get_pending_files(materialize(build_feed_catalog(landing.listing())))


def get_files_for_days(
    pending_df: DataFrame, warehouse: Warehouse, days: list[date]
) -> DataFrame:
    """Return all pending files for ``days``. Days load in full, so a late file also reloads its day's other files."""
    if (
        missing_file := warehouse.archive.read(days)
        .join(pending_df, "file_path", "left_anti")
        .first()
    ):
        raise FileNotFoundError(
            f"{missing_file.load_date} has new files, but loading it again would lose {missing_file.file_path}, "
            "which no longer waits in the landing area"
        )
    return pending_df.filter(is_in_dates("load_date", days))


def read_snapshots(landing: Landing, files_df: DataFrame) -> list[DataFrame]:
    """Stage the terminal and blacklist workbooks. They are materialized because they are slow to decode and reused."""

    def stage_and_materialize(feed: Feed) -> DataFrame:
        return materialize(stage_feed(landing, get_feed_files(files_df, feed), feed))

    return run_concurrently(
        files_df.sparkSession,
        lambda: stage_and_materialize(TERMINALS),
        lambda: stage_and_materialize(BLACKLIST),
    )

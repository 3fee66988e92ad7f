"""Queries that catalog, read and validate the files in the landing area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.feeds import BLACKLIST, TERMINALS, TRANSACTIONS, Feed
from tillwatch.queries.common import landing_folder, new_warehouse
from tillwatch.sources import catalog, delimited, workbooks
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.landing import LandingTable
from tillwatch.sources.validation import reconcile_archive, validate_files
from tillwatch.storage.scratch import materialize


def feed_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List every file in the landing area, with the feed, date and extension parsed from its name."""
    return catalog.build_feed_catalog(
        _get_landing_table(spark, folder).listing()
    ).select(
        "file_path",
        "area",
        "file_name",
        "feed",
        "load_date",
        "extension",
        "is_backup",
        "loadable",
    )


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the feed files that have not been loaded and archived yet."""
    files = catalog.build_feed_catalog(_get_landing_table(spark, folder).listing())
    return catalog.get_pending_files(files).select(
        "file_path", "feed", "load_date", "size_bytes"
    )


def feed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """List the pending daily batches, flagging those that are complete and ready to load."""
    return catalog.feed_batches(pending_files(spark, folder))


def read_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a folder of transaction files into typed rows, each with its validation error, if any."""
    landing = landing_folder(Inputs(spark, folder), [TRANSACTIONS])
    files = materialize(
        catalog.get_feed_files(
            catalog.build_feed_catalog(landing.listing()), TRANSACTIONS
        )
    )
    staged_lines = delimited.stage_transaction_lines(
        landing.data_lines(files, TRANSACTIONS)
    )
    return staged_lines.select(
        "file_path", "load_date", *TRANSACTIONS.columns, "problem"
    )


def read_terminal_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of all readable terminal workbooks. Unreadable ones are recorded with their errors."""
    rows = _read_sheet_rows(_get_landing_table(spark, folder), TERMINALS)
    return rows.withColumn("too_long", F.col("problem").eqNullSafe("too_long")).drop(
        "problem"
    )


def read_blacklist_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of all readable blacklist workbooks, with dates parsed. Unreadable ones are recorded with their errors."""
    return _read_sheet_rows(_get_landing_table(spark, folder), BLACKLIST)


def unreadable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """List the unreadable workbooks that branches must resend, each with its error."""
    landing = _get_landing_table(spark, folder)
    terminal_errors, blacklist_errors = (
        workbooks.unreadable_workbooks(_read_sheets(landing, feed))
        for feed in (TERMINALS, BLACKLIST)
    )
    return terminal_errors.unionByName(blacklist_errors)


def feed_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every delivered file, reporting whether a strict load would reject it and why."""
    return validate_files(_get_landing_table(spark, folder))


def archive_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check, per feed and archived day, that the rows in the archived files exactly match the feed table."""
    inputs = Inputs(spark, folder)
    feed_tables = {
        TRANSACTIONS: inputs.operations(),
        TERMINALS: inputs.table("terminal_feed"),
        BLACKLIST: inputs.table("blacklist_feed"),
    }
    return reconcile_archive(_get_landing_table(spark, folder), feed_tables)


def _get_landing_table(spark: SparkSession, folder: str) -> LandingTable:
    return LandingTable(Inputs(spark, folder).table("landing_files"))


def _read_sheets(landing: LandingTable, feed: Feed) -> DataFrame:
    return workbooks.read_xlsx_feed(
        landing,
        catalog.get_feed_files(catalog.build_feed_catalog(landing.listing()), feed),
        feed,
    )


def _read_sheet_rows(landing: LandingTable, feed: Feed) -> DataFrame:
    sheets = materialize(_read_sheets(landing, feed))
    new_warehouse(sheets.sparkSession).record_unreadable(
        workbooks.unreadable_workbooks(sheets)
    )
    return workbooks.filter_data_rows(sheets)

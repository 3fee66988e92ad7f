"""File catalog for the landing area: identifies feed files, pending files and days that are ready to load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.feeds import BLACKLIST, FEEDS, TERMINALS, TRANSACTIONS, Feed
from tillwatch.functions.columns import with_columns_evaluated_once
from tillwatch.functions.text import any_of
from tillwatch.functions.times import parse_date

DROP_AREA = "data"
ARCHIVE_AREA = "archive"
BACKUP_SUFFIX = ".backup"

FILE_COLUMNS = ("file_path", "load_date", "size_bytes")

# Matches FEED_DDMMYYYY.EXT, where the feed name may itself contain underscores.
_NAME_PATTERN = r"(?s)\A(.+)_([0-9]{2})([0-9]{2})([0-9]{4})\.([^._]+)\z"


def build_feed_catalog(listing: DataFrame) -> DataFrame:
    """Parse each ``file_path`` into ``area``, ``file_name``, ``feed``, ``load_date`` and ``extension``.

    The last three are null unless the file name is well formed and its date is valid. A file is ``loadable`` if it
    is in the drop area, is not a backup, and matches the name and extension of a known feed.
    """
    with_path_parts = listing.withColumns(
        {
            "area": F.substring_index("file_path", "/", 1),
            "file_name": F.substring_index("file_path", "/", -1),
            "is_backup": F.col("file_path").endswith(BACKUP_SUFFIX),
        }
    )
    original_name = F.regexp_replace("file_name", rf"\Q{BACKUP_SUFFIX}\E\z", "")
    feed_name, day, month, year, extension = (
        F.regexp_extract(original_name, _NAME_PATTERN, group) for group in range(1, 6)
    )
    with_load_date = with_columns_evaluated_once(
        with_path_parts, load_date=parse_date(F.concat_ws("-", year, month, day))
    )
    is_well_formed = F.col("load_date").isNotNull()
    parsed = with_columns_evaluated_once(
        with_load_date,
        feed=F.when(is_well_formed, feed_name),
        extension=F.when(is_well_formed, extension),
    )
    is_known_feed = any_of(
        (F.col("feed") == feed.name) & (F.col("extension") == feed.extension)
        for feed in FEEDS
    )
    return parsed.withColumn(
        "loadable",
        is_well_formed
        & is_known_feed
        & (F.col("area") == DROP_AREA)
        & ~F.col("is_backup"),
    )


def get_pending_files(catalog: DataFrame) -> DataFrame:
    """Return loadable files with no backup in the archive. This excludes redeliveries of archived files."""
    path_suffix = F.substring(
        "file_path", F.lit(len(DROP_AREA) + 1), F.length("file_path")
    )
    backup_path = F.concat(F.lit(ARCHIVE_AREA), path_suffix, F.lit(BACKUP_SUFFIX))
    backups = catalog.filter("is_backup").select(F.col("file_path").alias("backup"))
    return catalog.filter("loadable").join(
        backups, backup_path == F.col("backup"), "left_anti"
    )


def get_feed_files(catalog: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's loadable files with the columns that its reader requires."""
    return catalog.filter(F.col("loadable") & (F.col("feed") == feed.name)).select(
        *FILE_COLUMNS
    )


def feed_batches(pending_files: DataFrame) -> DataFrame:
    """Return one row per pending load date, with its file counts and readiness flags.

    A day is ``complete`` if all three feeds are present, and ``ready`` if it and all earlier days are complete.
    Snapshots must be merged in order, so an incomplete day blocks all later days.
    """
    feed_by_count_column = {
        "transaction_files": TRANSACTIONS,
        "terminal_files": TERMINALS,
        "blacklist_files": BLACKLIST,
    }
    daily_counts = pending_files.groupBy("load_date").agg(
        *[
            F.count_if(F.col("feed") == feed.name).alias(name)
            for name, feed in feed_by_count_column.items()
        ]
    )
    # The aggregation leaves one row per day, so an unpartitioned window is safe.
    date_window = Window.orderBy("load_date")
    is_complete = F.least(*feed_by_count_column) > 0
    return daily_counts.select(
        "load_date",
        F.row_number().over(date_window).alias("batch_no"),
        *feed_by_count_column,
        is_complete.alias("complete"),
        F.bool_and(is_complete).over(date_window).alias("ready"),
    )

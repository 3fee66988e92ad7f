"""Stage feed files, validate them before loading, and reconcile the archive against loaded data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.feeds import FEEDS, TRANSACTIONS, Feed
from tillwatch.functions.times import midnight
from tillwatch.operators.staging import filter_delivery_days, get_delivery_days
from tillwatch.sources.catalog import (
    ARCHIVE_AREA,
    DROP_AREA,
    FILE_COLUMNS,
    build_feed_catalog,
    get_feed_files,
)
from tillwatch.sources.delimited import stage_transaction_lines
from tillwatch.sources.landing import Landing
from tillwatch.sources.workbooks import read_xlsx_feed
from tillwatch.storage.scratch import materialize


def stage_feed(landing: Landing, files: DataFrame, feed: Feed) -> DataFrame:
    """Read a feed's files into typed rows using the reader for its format.

    In addition to the feed's columns, the result has ``file_path``, ``file_date``, the load timestamp
    ``update_dt``, a row-level ``problem``, and a file-level ``error`` for files that could not be opened.
    """
    if feed == TRANSACTIONS:
        return stage_transaction_lines(landing.data_lines(files, feed)).withColumn(
            "error", F.lit(None).cast("string")
        )
    if feed.extension == "xlsx":
        audit_columns = {
            "file_date": F.col("load_date"),
            "update_dt": midnight("load_date"),
        }
        return read_xlsx_feed(landing, files, feed).withColumns(audit_columns)
    raise ValueError(f"there is no reader for {feed.name} as .{feed.extension}")


def validate_files(landing: Landing) -> DataFrame:
    """Return a ``verdict`` for each file in the drop area, plus ``data_rows`` and ``bad_rows`` if it is readable."""
    catalog = materialize(build_feed_catalog(landing.listing()))
    staged_dfs = [
        stage_feed(landing, get_feed_files(catalog, feed), feed) for feed in FEEDS
    ]
    file_stats = (
        reduce(
            DataFrame.unionByName,
            [df.select("file_path", "problem", "error") for df in staged_dfs],
        )
        .groupBy("file_path")
        .agg(
            F.count("*").alias("data_rows"),
            F.count("problem").alias("bad_rows"),
            F.count("error").alias("errors"),
        )
    )
    verdict = (
        F.when(F.col("feed").isNull() | F.col("is_backup"), "bad_name")
        .when(~F.col("feed").isin([feed.name for feed in FEEDS]), "unknown_feed")
        .when(~F.col("loadable"), "unsupported_format")
        .when(F.col("errors") > 0, "unreadable")
        .when(F.col("data_rows") == 0, "empty")
        .when(F.col("bad_rows") > 0, "bad_rows")
        .otherwise("ok")
    )
    is_readable = F.col("loadable") & (F.col("errors") == 0)
    return (
        catalog.filter(F.col("area") == DROP_AREA)
        .join(file_stats, "file_path", "left")
        .fillna(0, ["data_rows", "bad_rows", "errors"])
        .select(
            "file_path",
            verdict.alias("verdict"),
            *[
                F.when(is_readable, F.col(name)).alias(name)
                for name in ("data_rows", "bad_rows")
            ],
        )
    )


def reconcile_archive(
    landing: Landing, loaded_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Compare archived files with loaded rows to check that the load can be rebuilt from the archive.

    ``loaded_by_feed`` maps each feed to its typed rows, including ``file_date``. For each feed and archived day,
    the result counts the rows on each side and the rows found on only one side. Duplicates are counted, and
    empty strings are treated as null because the files cannot distinguish the two.
    """
    backups = materialize(
        build_feed_catalog(landing.listing()).filter(
            f"area = '{ARCHIVE_AREA}' AND is_backup"
        )
    )

    def normalize_rows(df: DataFrame, feed: Feed, is_archived: bool) -> DataFrame:
        values = F.array(
            *[F.nullif(F.col(name).cast("string"), F.lit("")) for name in feed.columns]
        )
        return df.select(
            F.lit(feed.name).alias("feed"),
            "file_date",
            values.alias("row"),
            F.lit(is_archived).alias("archived"),
        )

    normalized_dfs, file_counts = [], []
    for feed, loaded_df in loaded_by_feed.items():
        files = backups.filter(
            (F.col("feed") == feed.name) & (F.col("extension") == feed.extension)
        )
        file_counts.append(
            files.groupBy("feed", F.col("load_date").alias("file_date")).agg(
                F.count("*").alias("files")
            )
        )
        archived_df = stage_feed(landing, files.select(*FILE_COLUMNS), feed).filter(
            F.col("error").isNull()
        )
        normalized_dfs += [
            normalize_rows(archived_df, feed, True),
            normalize_rows(
                filter_delivery_days(loaded_df, get_delivery_days(file_counts[-1])),
                feed,
                False,
            ),
        ]
    count_diff = F.col("archived") - F.col("loaded")
    totals = (
        reduce(DataFrame.unionByName, normalized_dfs)
        .groupBy("feed", "file_date", "row")
        .agg(
            F.count_if("archived").alias("archived"),
            F.count_if(~F.col("archived")).alias("loaded"),
        )
        .groupBy("feed", "file_date")
        .agg(
            F.sum("archived").alias("archived_rows"),
            F.sum("loaded").alias("loaded_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("only_archived"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("only_loaded"),
        )
    )
    return (
        reduce(DataFrame.unionByName, file_counts)
        .join(totals, ["feed", "file_date"], "left")
        .fillna(0)
    )

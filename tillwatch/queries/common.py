"""Helpers shared by the query modules."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.feeds import FEEDS, Feed
from tillwatch.plans.warehouse import Warehouse
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.landing import LandingFolder, LandingTable
from tillwatch.storage.scratch import new_scratch_path


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def feed_files(inputs: Inputs, feeds: Iterable[Feed]) -> LandingTable:
    """Filter the ``landing_files`` table to the files and backups for ``feeds``."""
    filename_pattern = "|".join(
        rf"{feed.name}_[0-9]+\.{feed.extension}" for feed in feeds
    )
    return LandingTable(
        inputs.table("landing_files").where(
            F.col("file_path").rlike(f"/(?:{filename_pattern})")
        )
    )


def landing_folder(inputs: Inputs, feeds: Iterable[Feed] = FEEDS) -> LandingFolder:
    """Extract the files and backups for ``feeds`` into a landing folder."""
    return feed_files(inputs, feeds).unpack()


def latest_delivery(feed: DataFrame) -> date | None:
    """Return the feed's latest ``file_date``, or None if it is empty."""
    return feed.agg(F.max("file_date")).first()[0]


def with_effective_to_as_string(versions: DataFrame) -> DataFrame:
    """Cast ``effective_to`` to string, because the year-2999 sentinel for open rows overflows a pandas timestamp."""
    return versions.withColumn("effective_to", F.col("effective_to").cast("string"))

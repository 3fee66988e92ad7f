"""SCD Type 2 history of terminals and the blacklist: loads, lookups and individual merge steps."""

from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics.terminals import compute_city_stays, detect_terminal_changes
from tillwatch.feeds import TERMINALS
from tillwatch.operators import history, snapshots
from tillwatch.operators.marks import NEVER_LOADED
from tillwatch.operators.staging import filter_delivery_days, get_delivery_days
from tillwatch.queries.common import (
    latest_delivery,
    new_warehouse,
    with_effective_to_as_string,
)
from tillwatch.sources.inputs import Inputs
from tillwatch.storage.scratch import materialize


def terminal_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all terminal snapshots into the history table and return it."""
    feed = Inputs(spark, folder).table("terminal_feed")
    history_table = new_warehouse(spark).terminals
    history_table.load(feed, get_delivery_days(feed))
    return with_effective_to_as_string(history_table.read())


def blacklist_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all blacklists into the history table and return it. Each new month expires the previous month's entries."""
    feed = Inputs(spark, folder).table("blacklist_feed")
    history_table = new_warehouse(spark).blacklist
    history_table.load(feed, get_delivery_days(feed))
    return with_effective_to_as_string(history_table.read())


def terminal_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest snapshot into the history built from earlier snapshots, and return the affected rows."""
    feed = Inputs(spark, folder).table("terminal_feed")
    history_table = new_warehouse(spark).terminals
    *earlier_days, latest_day = get_delivery_days(feed) or [NEVER_LOADED]
    history_table.load(feed, earlier_days)
    history_table.load(feed, [latest_day])
    return with_effective_to_as_string(
        history.merge_actions(
            history_table.read(since=latest_day - timedelta(days=1)), latest_day
        )
    )


def terminal_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history without its middle snapshot, load that snapshot as a late arrival, and return the diff."""
    feed = Inputs(spark, folder).table("terminal_feed")
    history_table = new_warehouse(spark).terminals
    days = get_delivery_days(feed)
    late_days = days[(len(days) - 1) // 2 :][:1]
    history_table.load(feed, set(days) - set(late_days))
    before_repair = history_table.read()
    history_table.load(feed, late_days)
    return with_effective_to_as_string(
        history.history_difference(before_repair, history_table.read())
    ).withColumnRenamed("difference", "repair")


def terminals_as_of(
    spark: SparkSession, folder: str, timestamp: datetime | None = None
) -> DataFrame:
    """Return the terminals as of ``timestamp``, by default half a second before the latest snapshot took effect."""
    inputs = Inputs(spark, folder)
    if timestamp is None:
        latest_day = latest_delivery(inputs.table("terminal_feed")) or NEVER_LOADED
        timestamp = datetime.combine(latest_day, time()) - timedelta(seconds=0.5)
    return history.as_of(
        inputs.terminal_history(), timestamp, include_tombstones=True
    ).select(
        *TERMINALS.columns, "effective_from", history.is_tombstone().alias("removed")
    )


def terminal_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserted, updated and deleted terminals in each snapshot, with their old and new values."""
    feed = Inputs(spark, folder).table("terminal_feed")
    return detect_terminal_changes(feed, get_delivery_days(feed))


def terminal_city_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each continuous period that a terminal spent in one city, with its operation count."""
    inputs = Inputs(spark, folder)
    feed = inputs.table("terminal_feed")
    return compute_city_stays(feed, get_delivery_days(feed), inputs.operations())


def terminals_added(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terminals present in the latest snapshot but not in the first."""
    period = _Period.of(spark, folder)
    return snapshots.diff_new(period.closing, period.opening, TERMINALS)


def terminals_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot's rows for terminals whose type, city or address differs from the first snapshot."""
    period = _Period.of(spark, folder)
    return snapshots.diff_changed(period.closing, period.opening, TERMINALS)


def terminals_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terminals present in the first snapshot but not in the latest."""
    period = _Period.of(spark, folder)
    return snapshots.diff_deleted(period.closing, period.opening, TERMINALS)


def terminal_delta_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the history from daily change sets, backfilling earlier days and then applying the latest."""
    feed = Inputs(spark, folder).table("terminal_feed")
    history_table = new_warehouse(spark).terminals
    days = get_delivery_days(feed)
    change_sets = history.ChangeSets.between(
        snapshots.resolve_conflicts(feed, TERMINALS), TERMINALS, days
    )
    history_table.apply(change_sets, days[:-1])
    history_table.apply(change_sets, days[-1:])
    return with_effective_to_as_string(history_table.read())


@dataclass(frozen=True)
class _Period:
    """The first and latest terminal snapshots, each deduplicated to one row per terminal."""

    opening: DataFrame
    closing: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "_Period":
        feed = Inputs(spark, folder).table("terminal_feed")
        start_date, end_date = (
            day or NEVER_LOADED
            for day in feed.agg(F.min("file_date"), F.max("file_date")).first()
        )
        deduplicated = materialize(
            snapshots.resolve_conflicts(
                filter_delivery_days(feed, [start_date, end_date]), TERMINALS
            )
        )
        return cls(
            filter_delivery_days(deduplicated, [start_date]),
            filter_delivery_days(deduplicated, [end_date]),
        )

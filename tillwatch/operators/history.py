"""Slowly changing dimension (SCD) Type 2 history: the versions of each key and their validity intervals.

A version has the feed's columns and

* ``change_type``: ``I`` for a new or reinserted key, ``U`` for an update, ``D`` for a tombstone that carries
  the last values of a key deleted from the feed;
* ``deleted_flg``: ``N`` for the open version of an active key, ``Y`` for closed versions and tombstones;
* ``effective_from`` and ``effective_to``, which is one second before the next version, or ``OPEN_END``.

Every key has exactly one open version, and its versions neither overlap nor leave gaps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.feeds import SnapshotFeed
from tillwatch.functions.times import (
    ONE_DAY,
    ONE_SECOND,
    date_array,
    timestamp_literal,
    interval_literal,
    midnight,
    is_in_dates,
)
from tillwatch.operators.snapshots import (
    DELETED,
    INSERTED,
    UPDATED,
    build_change_feed,
    diff_consecutive_snapshots,
)
from tillwatch.storage.scratch import materialize

# Sentinel ``effective_to`` for a version that is still valid.
OPEN_END = datetime(2999, 12, 31, 23, 59, 59)

VERSION_SCHEMA = "change_type string, deleted_flg string, effective_from timestamp_ntz, effective_to timestamp_ntz"


@dataclass(frozen=True)
class ChangeSets:
    """Incremental changes sent instead of snapshots: ``new`` and ``changed`` rows and ``deleted`` keys.

    A key appears in at most one of the three sets per ``file_date``.
    """

    new: DataFrame
    changed: DataFrame
    deleted: DataFrame

    @classmethod
    def between(
        cls, snapshots: DataFrame, feed: SnapshotFeed, snapshot_dates: Sequence[date]
    ) -> "ChangeSets":
        """Derive the change sets between consecutive snapshots."""
        changes = materialize(
            _extract_latest_values(
                diff_consecutive_snapshots(snapshots, feed, snapshot_dates), feed
            )
        )
        new, changed, deleted = (
            changes.filter(F.col("change_type") == change_type).drop("change_type")
            for change_type in (INSERTED, UPDATED, DELETED)
        )
        return cls(new, changed, deleted.select(feed.key, "file_date"))

    def on(self, dates: Sequence[date]) -> "ChangeSets":
        return ChangeSets(
            *[
                df.filter(is_in_dates("file_date", dates))
                for df in (self.new, self.changed, self.deleted)
            ]
        )


def history_columns(feed: SnapshotFeed) -> list[str]:
    """Return the column names of the feed's history, key first."""
    return [
        feed.key,
        *feed.attributes,
        "change_type",
        "deleted_flg",
        "effective_from",
        "effective_to",
    ]


def is_open() -> Column:
    """Return whether the version is the latest for its key."""
    return F.col("effective_to") == timestamp_literal(OPEN_END)


def is_tombstone() -> Column:
    """Return whether the version marks its key as deleted from the feed."""
    return F.col("change_type") == DELETED


def superseded_at() -> Column:
    """Return the start timestamp of the next version, or null if this version is open."""
    return F.when(~is_open(), F.col("effective_to") + interval_literal(ONE_SECOND))


def valid_at(timestamp: Column) -> Column:
    """Return whether the version is valid at ``timestamp``, including the full second starting at ``effective_to``."""
    return (F.col("effective_from") <= timestamp) & (
        is_open() | (timestamp < superseded_at())
    )


def as_of(
    history: DataFrame, timestamp: date | datetime, include_tombstones: bool = False
) -> DataFrame:
    """Return the versions valid at ``timestamp``."""
    valid_versions = history.filter(valid_at(timestamp_literal(timestamp)))
    return (
        valid_versions if include_tombstones else valid_versions.filter(~is_tombstone())
    )


def build_history(
    snapshots: DataFrame, feed: SnapshotFeed, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Build the history from any number of snapshots, each effective from the start of its date."""
    return _with_validity_intervals(
        _build_version_starts(
            diff_consecutive_snapshots(snapshots, feed, snapshot_dates), feed
        ),
        feed,
    )


def splice_snapshots(
    history: DataFrame,
    loaded_dates: Sequence[date],
    snapshots: DataFrame,
    dates: Sequence[date],
    feed: SnapshotFeed,
) -> DataFrame:
    """Merge new, backfilled or redelivered snapshots for ``dates`` into a history built from ``loaded_dates``.

    A snapshot only affects the versions that start on its own date and on the next snapshot's. The adjacent
    snapshots are therefore reconstructed from the history and diffed again, and all other versions are retained.
    """
    start_date = min(dates)
    end_date = min(
        (day for day in loaded_dates if day > max(dates)), default=max(dates)
    )
    adjacent_dates = [
        start_date - ONE_DAY,
        *(
            day
            for day in loaded_dates
            if start_date < day <= end_date and day not in dates
        ),
    ]
    adjacent_snapshots = history.filter(~is_tombstone()).select(
        *feed.columns,
        F.explode(
            F.filter(date_array(adjacent_dates), lambda day: valid_at(midnight(day)))
        ).alias("file_date"),
    )
    changes = diff_consecutive_snapshots(
        snapshots.unionByName(adjacent_snapshots),
        feed,
        sorted([*dates, *adjacent_dates]),
    )
    rebuilt = _build_version_starts(
        changes.filter(F.col("file_date") >= start_date), feed
    )
    retained = history.filter(
        ~F.col("effective_from").between(
            timestamp_literal(start_date), timestamp_literal(end_date)
        )
    )
    return _with_validity_intervals(
        rebuilt.unionByName(retained.select(*rebuilt.columns)), feed
    )


def scd2_merge(
    history: DataFrame,
    snapshot: DataFrame,
    feed: SnapshotFeed,
    load_at: date | datetime,
) -> DataFrame:
    """Merge one snapshot using a single diff. It must be newer than the entire history and have one row per key."""
    changes = build_change_feed(
        snapshot, history.filter(is_open() & ~is_tombstone()), feed
    )
    return _supersede_versions(
        history, _extract_latest_values(changes, feed), feed, load_at
    )


def scd2_replay(
    history: DataFrame, change_sets: ChangeSets, feed: SnapshotFeed
) -> DataFrame:
    """Apply the change sets of any number of days, all newer than the history, with one window per key."""

    def to_versions(df: DataFrame, change_type: str) -> DataFrame:
        return df.withColumns(
            {"change_type": F.lit(change_type), "effective_from": midnight("file_date")}
        )

    incoming = to_versions(change_sets.new, INSERTED).unionByName(
        to_versions(change_sets.changed, UPDATED)
    )
    incoming = incoming.unionByName(
        to_versions(change_sets.deleted, DELETED), allowMissingColumns=True
    )
    is_new_tombstone = is_tombstone() & F.col("file_date").isNotNull()
    key_window = Window.partitionBy(feed.key).orderBy("effective_from")
    values = {
        name: F.when(is_new_tombstone, F.lag(name).over(key_window)).otherwise(
            F.col(name)
        )
        for name in feed.attributes
    }
    return _with_validity_intervals(
        history.unionByName(incoming, allowMissingColumns=True).withColumns(values),
        feed,
    )


def scd2_open(
    history: DataFrame,
    new_rows: DataFrame,
    feed: SnapshotFeed,
    load_at: date | datetime,
) -> DataFrame:
    """Open versions for keys that are not active, closing the tombstone of any reinserted key."""
    return _supersede_versions(
        history, new_rows.withColumn("change_type", F.lit(INSERTED)), feed, load_at
    )


def scd2_revise(
    history: DataFrame, changed: DataFrame, feed: SnapshotFeed, load_at: date | datetime
) -> DataFrame:
    """Close the open versions of changed keys and start new ones with the given values."""
    return _supersede_versions(
        history, changed.withColumn("change_type", F.lit(UPDATED)), feed, load_at
    )


def scd2_tombstone(
    history: DataFrame, keys: DataFrame, feed: SnapshotFeed, load_at: date | datetime
) -> DataFrame:
    """Close the active versions of deleted keys and append tombstones that carry their last values."""
    to_delete = history.filter(is_open() & ~is_tombstone()).join(
        keys, feed.key, "left_semi"
    )
    return _supersede_versions(
        history, to_delete.withColumn("change_type", F.lit(DELETED)), feed, load_at
    )


def scd2_close(
    history: DataFrame, keys: DataFrame, feed: SnapshotFeed, load_at: date | datetime
) -> DataFrame:
    """Close the open versions of the given keys one second before ``load_at``."""
    flagged = history.join(
        keys.select(feed.key, F.lit(True).alias("listed")).distinct(), feed.key, "left"
    )
    closed_at = F.when(
        F.col("listed") & is_open(),
        timestamp_literal(load_at) - interval_literal(ONE_SECOND),
    )
    return _with_effective_to(flagged, F.coalesce(closed_at, "effective_to"), feed)


def history_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the versions found in only one of two histories, with ``difference`` set to ``removed`` or ``added``."""
    signed = before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )
    net_counts = (
        signed.groupBy(*before.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    return net_counts.withColumn(
        "difference", F.when(F.col("sign") < 0, "removed").otherwise("added")
    ).drop("sign")


def merge_actions(history: DataFrame, load_at: date | datetime) -> DataFrame:
    """Return the versions opened or closed by the load at ``load_at``, labelled with their ``merge_action``."""
    starts_at_load = F.col("effective_from") == timestamp_literal(load_at)
    action = (
        F.when(~starts_at_load, "closed")
        .when(is_tombstone(), "tombstoned")
        .when(F.col("change_type") == UPDATED, "revised")
        .otherwise("opened")
    )
    return history.filter(
        starts_at_load | (superseded_at() == timestamp_literal(load_at))
    ).withColumn("merge_action", action)


def _supersede_versions(
    history: DataFrame,
    versions: DataFrame,
    feed: SnapshotFeed,
    load_at: date | datetime,
) -> DataFrame:
    new_versions = _with_effective_to(
        versions.withColumn("effective_from", timestamp_literal(load_at)),
        timestamp_literal(OPEN_END),
        feed,
    )
    return scd2_close(history, versions, feed, load_at).unionByName(new_versions)


def _extract_latest_values(changes: DataFrame, feed: SnapshotFeed) -> DataFrame:
    values = F.coalesce("after", "before")
    return changes.withColumns({name: values[name] for name in feed.attributes}).drop(
        "before", "after"
    )


def _build_version_starts(changes: DataFrame, feed: SnapshotFeed) -> DataFrame:
    return (
        _extract_latest_values(changes, feed)
        .withColumn("effective_from", midnight("file_date"))
        .drop("file_date")
    )


def _with_validity_intervals(versions: DataFrame, feed: SnapshotFeed) -> DataFrame:
    next_start = F.lead("effective_from").over(
        Window.partitionBy(feed.key).orderBy("effective_from")
    )
    return _with_effective_to(
        versions,
        F.coalesce(
            next_start - interval_literal(ONE_SECOND), timestamp_literal(OPEN_END)
        ),
        feed,
    )


def _with_effective_to(
    versions: DataFrame, effective_to: Column, feed: SnapshotFeed
) -> DataFrame:
    end_dated = versions.withColumn("effective_to", effective_to)
    flagged = end_dated.withColumn(
        "deleted_flg", F.when(is_open() & ~is_tombstone(), "N").otherwise("Y")
    )
    return flagged.select(*history_columns(feed))

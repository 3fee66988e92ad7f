"""Deduplication, auditing and change detection for full snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.feeds import SnapshotFeed
from tillwatch.functions.text import any_longer_than, any_of
from tillwatch.functions.times import date_array
from tillwatch.storage.scratch import materialize

INSERTED, UPDATED, DELETED = "I", "U", "D"


def resolve_conflicts(snapshots_df: DataFrame, feed: SnapshotFeed) -> DataFrame:
    """Drop null keys and deduplicate by key and ``file_date`` using the feed's conflict rule."""
    return _aggregate_by_key_and_date(snapshots_df, feed).select(
        feed.key, "winner.*", "file_date"
    )


def audit_snapshots(snapshots_df: DataFrame, feed: SnapshotFeed) -> DataFrame:
    """Return the rows with data quality issues, each labeled with its ``finding``.

    ``null_key`` and ``lost_conflict`` rows are ``quarantined``, meaning they are excluded from the history.
    Rows that are ``too_long``, or have another ``problem`` flagged by the file reader, are only reported.
    """
    # Conflicts are rare. Materializing them lets Spark see their size and join without shuffling the snapshots.
    conflicts_df = materialize(
        _aggregate_by_key_and_date(snapshots_df, feed).filter("contested")
    )
    finding = (
        F.when(F.col(feed.key).isNull(), "null_key")
        .when(F.struct(*feed.attributes) != F.col("winner"), "lost_conflict")
        .when(any_longer_than(feed.text_columns, feed.max_length), "too_long")
        .otherwise(F.col("problem") if "problem" in snapshots_df.columns else None)
    )
    return (
        snapshots_df.join(conflicts_df, [feed.key, "file_date"], "left")
        .select(*feed.columns, "file_date", finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
        .withColumn("quarantined", F.col("finding").isin("null_key", "lost_conflict"))
    )


def next_snapshot_date(day: Column, snapshot_dates: Sequence[date]) -> Column:
    """Return the date after ``day`` in the sorted ``snapshot_dates``, or null for the last one."""
    return F.try_element_at(
        F.map_from_arrays(
            date_array(snapshot_dates[:-1]), date_array(snapshot_dates[1:])
        ),
        day,
    )


def diff_consecutive_snapshots(
    resolved_df: DataFrame, feed: SnapshotFeed, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compare every snapshot with the previous one in a single pass.

    Returns the key, ``file_date``, ``change_type`` and the ``before`` and ``after`` attributes. The sorted
    ``snapshot_dates`` are passed separately because an empty snapshot has no rows, yet deletes every key.
    The window holds at most one row per key and snapshot, so there are no hot keys.
    """
    window = Window.partitionBy(feed.key).orderBy("file_date")
    file_date = F.col("file_date")
    values = F.col("values")
    previous_values = F.col("earlier")
    compared_df = resolved_df.select(
        feed.key,
        file_date,
        F.struct(*feed.attributes).alias("values"),
        next_snapshot_date(file_date, snapshot_dates).alias("next_date"),
    ).withColumns(
        {
            "earlier": F.when(
                F.lag("next_date").over(window) == file_date, F.lag(values).over(window)
            ),
            "vanishes": ~F.lead(file_date).over(window).eqNullSafe(F.col("next_date")),
        }
    )

    def build_change(
        day: Column, change_type: Column, before: Column, after: Column
    ) -> Column:
        return F.struct(
            day.alias("file_date"),
            change_type.alias("change_type"),
            before.alias("before"),
            after.alias("after"),
        )

    upsert = build_change(
        file_date,
        F.when(previous_values.isNull(), INSERTED).when(
            previous_values != values, UPDATED
        ),
        previous_values,
        values,
    )
    deletion = build_change(
        F.col("next_date"), F.when(F.col("vanishes"), DELETED), values, F.lit(None)
    )
    return compared_df.select(feed.key, F.inline(F.array(upsert, deletion))).filter(
        F.col("change_type").isNotNull()
    )


def known_values_differ(feed: SnapshotFeed) -> Column:
    """Return whether ``before`` and ``after`` differ in any attribute that is non-null in both."""
    differences = (
        F.col("before")[name] != F.col("after")[name] for name in feed.attributes
    )
    return F.coalesce(any_of(differences), F.lit(False))


def build_change_feed(
    snapshot_df: DataFrame, current_df: DataFrame, feed: SnapshotFeed
) -> DataFrame:
    """Diff a snapshot against the current rows, returning the key, ``change_type``, ``before`` and ``after``.

    Both inputs must have one row per key.
    """
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), INSERTED)
        .when(after.isNull(), DELETED)
        .when(before != after, UPDATED)
    )
    return (
        _join_before_after(snapshot_df, current_df, feed, "full")
        .select(feed.key, change_type.alias("change_type"), before, after)
        .filter(F.col("change_type").isNotNull())
    )


def diff_new(
    snapshot_df: DataFrame, current_df: DataFrame, feed: SnapshotFeed
) -> DataFrame:
    """Return the snapshot rows whose key is not in ``current_df``."""
    return snapshot_df.join(current_df, feed.key, "left_anti").select(*feed.columns)


def diff_changed(
    snapshot_df: DataFrame,
    current_df: DataFrame,
    feed: SnapshotFeed,
    null_safe: bool = True,
) -> DataFrame:
    """Return the snapshot rows that differ from the current rows. Changes to or from null count only if ``null_safe``."""
    is_changed = (
        F.col("before") != F.col("after") if null_safe else known_values_differ(feed)
    )
    return (
        _join_before_after(snapshot_df, current_df, feed, "inner")
        .filter(is_changed)
        .select(feed.key, "after.*")
    )


def diff_deleted(
    snapshot_df: DataFrame, current_df: DataFrame, feed: SnapshotFeed
) -> DataFrame:
    """Return the current keys that are missing from the snapshot."""
    return current_df.join(snapshot_df, feed.key, "left_anti").select(feed.key)


def _aggregate_by_key_and_date(
    snapshots_df: DataFrame, feed: SnapshotFeed
) -> DataFrame:
    """For each key and date, select the attributes to keep (``winner``) and flag any conflict (``contested``)."""
    values = F.struct(*feed.attributes)
    if feed.on_conflict == "greatest":
        winner = F.max(values)
    else:
        winner = F.min_by(
            values,
            F.struct(*[F.struct(F.isnull(name), name) for name in feed.attributes]),
        )
    return (
        snapshots_df.filter(F.col(feed.key).isNotNull())
        .groupBy(feed.key, "file_date")
        .agg(
            winner.alias("winner"), (F.min(values) != F.max(values)).alias("contested")
        )
    )


def _join_before_after(
    snapshot_df: DataFrame, current_df: DataFrame, feed: SnapshotFeed, how: str
) -> DataFrame:
    values = F.struct(*feed.attributes)
    return current_df.select(feed.key, values.alias("before")).join(
        snapshot_df.select(feed.key, values.alias("after")), feed.key, how
    )

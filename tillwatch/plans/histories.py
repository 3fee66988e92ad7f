"""An SCD Type 2 history table, maintained from full snapshots or change sets."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.feeds import SnapshotFeed
from tillwatch.functions.times import ONE_DAY, day_of
from tillwatch.operators.history import (
    VERSION_SCHEMA,
    ChangeSets,
    build_history,
    history_columns,
    scd2_merge,
    scd2_open,
    scd2_replay,
    scd2_revise,
    scd2_tombstone,
    splice_snapshots,
)
from tillwatch.operators.snapshots import resolve_conflicts, audit_snapshots
from tillwatch.operators.staging import filter_delivery_days
from tillwatch.session import run_concurrently
from tillwatch.storage.tables import Table, rebalance_by_day


class HistoryTable:
    """The SCD2 history of one snapshot feed, and the data quality findings for its deliveries.

    Versions are partitioned by end date. All open versions therefore share one partition, and a nightly
    merge reads and rewrites only those, regardless of the size of the history.
    """

    def __init__(self, spark: SparkSession, base_path: str, feed: SnapshotFeed):
        self.feed = feed
        path = f"{base_path}/{feed.target}"
        self.versions = Table(
            spark, path, f"{feed.schema}, {VERSION_SCHEMA}, end_day date", "end_day"
        )
        self.findings = Table(
            spark,
            f"{path}_findings",
            f"{feed.schema}, finding string, quarantined boolean, file_date date",
            "file_date",
        )

    def snapshot_days(self) -> list[date]:
        """Return the dates of the snapshots merged so far, oldest first."""
        return [date.fromisoformat(day) for day in self.versions.note("snapshots", [])]

    def read(self, since: date | None = None) -> DataFrame:
        """Read all versions, or only those valid at some point on or after ``since``."""
        days = (
            None
            if since is None
            else [day for day in self.versions.days() if day >= since]
        )
        return self.versions.read(days).select(*history_columns(self.feed))

    def load(self, snapshots_df: DataFrame, days: Iterable[date]) -> None:
        """Atomically merge the snapshots for ``days`` into the history.

        A day with no rows is an empty snapshot. Days may be new, backfilled or reloaded: the result is
        always the history of all snapshots in date order.
        """
        days = sorted(set(days))
        if not days:
            return
        batch_df = filter_delivery_days(snapshots_df, days)
        run_concurrently(
            snapshots_df.sparkSession,
            lambda: self._merge(resolve_conflicts(batch_df, self.feed), days),
            lambda: self.findings.replace(
                rebalance_by_day(audit_snapshots(batch_df, self.feed), "file_date"),
                days,
            ),
        )

    def apply(self, change_sets: ChangeSets, days: Iterable[date]) -> None:
        """Apply the change sets for ``days``. Changes are incremental, so ``days`` must be later than all loaded days."""
        days = sorted(set(days))
        loaded_days = self.snapshot_days()
        if not days:
            return
        if loaded_days and days[0] <= loaded_days[-1]:
            raise ValueError(
                f"the history has reached {loaded_days[-1]}, so it cannot take the changes of {days[0]}"
            )
        change_sets = change_sets.on(days)
        versions_df = self.read(since=days[0] - ONE_DAY)
        if len(days) > 1:
            versions_df = scd2_replay(versions_df, change_sets, self.feed)
        else:
            # A single day has few changes, so join them to the open versions to avoid sorting those versions.
            for apply_changes, changes_df in (
                (scd2_tombstone, change_sets.deleted),
                (scd2_revise, change_sets.changed),
                (scd2_open, change_sets.new),
            ):
                versions_df = apply_changes(versions_df, changes_df, self.feed, days[0])
        self._store(versions_df, loaded_days, days)

    def _merge(self, resolved_df: DataFrame, days: list[date]) -> None:
        loaded_days = self.snapshot_days()
        previous_day = days[0] - ONE_DAY
        if not loaded_days:
            merged_df = build_history(resolved_df, self.feed, days)
        elif len(days) == 1 and days[0] > loaded_days[-1]:
            merged_df = scd2_merge(
                self.read(since=previous_day), resolved_df, self.feed, days[0]
            )
        else:
            merged_df = splice_snapshots(
                self.read(since=previous_day), loaded_days, resolved_df, days, self.feed
            )
        self._store(merged_df, loaded_days, days)

    def _store(
        self, merged_df: DataFrame, loaded_days: list[date], days: list[date]
    ) -> None:
        self.versions.replace(
            rebalance_by_day(
                merged_df.withColumn("end_day", day_of("effective_to")), "end_day"
            ),
            days=[day for day in self.versions.days() if day >= days[0] - ONE_DAY],
            notes={
                "snapshots": [day.isoformat() for day in sorted({*loaded_days, *days})]
            },
        )

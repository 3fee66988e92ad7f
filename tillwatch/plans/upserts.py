"""Upsert resent and corrected transactions to maintain one current row per transaction id."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.feeds import TRANSACTIONS
from tillwatch.operators.staging import filter_delivery_days
from tillwatch.session import run_concurrently
from tillwatch.storage.tables import Table, rebalance_by_day

# The latest delivery takes precedence. The other columns are only tie-breakers within a delivery.
_PRECEDENCE_COLUMNS = (
    "file_date",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per id, with the earliest ``first_file_date`` and the sum of ``deliveries``.

    The output can be aggregated again, so the result does not depend on how days are batched into merges.
    """
    return (
        versions.groupBy("trans_id")
        .agg(
            F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
            F.min("first_file_date").alias("first_file_date"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select("trans_id", "winner.*", "first_file_date", "deliveries")
    )


class CurrentTransactions:
    """Merge-on-read table of current transactions, stored as a compacted base table and a change log.

    A merge writes only its own deliveries to the change log, which is applied at read time. Once more than
    ``fold_after`` days are pending, they are compacted into the base table.
    """

    def __init__(self, spark: SparkSession, folder: str, fold_after: int = 7):
        self.fold_after = fold_after
        delivery_schema = f"{TRANSACTIONS.schema}, file_date date"
        path = f"{folder}/current_transactions"
        schema = f"{delivery_schema}, first_file_date date, deliveries bigint"
        self.folded = Table(spark, path, schema)
        self.changes = Table(spark, f"{path}_changes", schema, "file_date")
        self.quarantine = Table(
            spark,
            f"{path}_quarantine",
            f"raw_amt string, {delivery_schema}",
            "file_date",
        )

    def merge(self, staged: DataFrame, days: Iterable[date]) -> None:
        """Upsert transactions from the complete deliveries for ``days``.

        Reloading a day overwrites its partition, so additional rows are picked up and replays are idempotent.
        """
        if not (days := list(days)):
            return
        batch = filter_delivery_days(staged, days)
        has_id = F.col("trans_id").isNotNull()
        updates = batch.filter(has_id).withColumns(
            {"first_file_date": F.col("file_date"), "deliveries": F.lit(1)}
        )
        run_concurrently(
            staged.sparkSession,
            lambda: self.changes.replace(rebalance_by_day(updates, "file_date"), days),
            lambda: self.quarantine.replace(
                rebalance_by_day(batch.filter(~has_id), "file_date"), days
            ),
        )
        pending_days, needs_rebuild = self._backlog()
        if needs_rebuild or len(pending_days) > self.fold_after:
            self.folded.replace(self.read(), notes={"changes": self.changes.writes()})

    def read(self) -> DataFrame:
        """Return the current row for each transaction id."""
        pending_days, needs_rebuild = self._backlog()
        if not pending_days:
            return self.folded.read()
        versions = (
            self.changes.read()
            if needs_rebuild
            else self.folded.read().unionByName(self.changes.read(pending_days))
        )
        return get_latest_versions(versions).select(*self.folded.schema.names)

    def _backlog(self) -> tuple[list[date], bool]:
        """Return the days pending compaction, and whether any of them replaces already compacted rows."""
        compacted_writes = self.folded.note("changes", {})
        pending_days = self.changes.changed_since(compacted_writes)
        return pending_days, any(
            day.isoformat() in compacted_writes for day in pending_days
        )

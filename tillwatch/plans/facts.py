"""The transaction fact table and its quarantine."""

from collections.abc import Callable, Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.feeds import TRANSACTIONS
from tillwatch.functions.times import day_of, timestamp_literal, is_in_dates
from tillwatch.operators.history import OPEN_END
from tillwatch.operators.staging import accepted, stage_transactions
from tillwatch.storage.scratch import materialize_counted
from tillwatch.storage.tables import Table, rebalance_by_day

FACT_SCHEMA = (
    f"{TRANSACTIONS.schema}, deleted_flg string, effective_from timestamp_ntz, effective_to timestamp_ntz, "
    "file_date date"
)

# Populated only for rejected rows: the raw amount, the rejection reason and, for file sources, the path and raw line.
_DIAGNOSTIC_COLUMNS = ("raw_amt", "file_path", "line", "problem")
_QUARANTINE_COLUMNS = (*TRANSACTIONS.columns, *_DIAGNOSTIC_COLUMNS, "file_date")

ACCEPTED = "accepted"
POSTDATED = "postdated"
QUARANTINED = "quarantined"
RELEASED = "released"

Correction = Callable[[DataFrame], DataFrame]


def prepare_delivery_rows(staged_df: DataFrame) -> DataFrame:
    """Add ``status`` and validity columns, and rebalance by delivery day for a single write. Duplicates are kept."""
    return rebalance_by_day(_with_status_and_validity(staged_df), "file_date")


class FactTable:
    """Transactions partitioned by delivery day, so that a load writes only its own days, and then by status.

    One write covers both the facts and the quarantine, and readers prune to the status they need. The rare facts
    dated after their delivery get their own partition, as they are the only reason for a daily report to scan older
    deliveries. ``by_business_day`` is the copy maintained by compaction, and is preferred for reads by business day.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        path = f"{base_path}/{TRANSACTIONS.target}"
        diagnostic_schema = ", ".join(f"{name} string" for name in _DIAGNOSTIC_COLUMNS)
        self.table = Table(
            spark,
            path,
            f"{FACT_SCHEMA}, {diagnostic_schema}, status string",
            "file_date",
            "status",
        )
        self.by_business_day = Table(
            spark,
            f"{path}_by_business_day",
            f"{FACT_SCHEMA}, business_day date",
            "business_day",
        )

    def load(self, staged_df: DataFrame, days: Iterable[date] = ()) -> list[date]:
        """Overwrite and return the delivery days present in ``staged_df``. Any other days in ``days`` are cleared."""
        return self.table.replace(prepare_delivery_rows(staged_df), days).days

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all facts, or only those delivered on ``days``."""
        return _select_fact_rows(self.table.read(days))

    def quarantined(self) -> DataFrame:
        """Return the rejected rows that have not been released from quarantine."""
        df = self.table.read().select(*_QUARANTINE_COLUMNS, "status")
        rejected_df, released_df = (
            df.filter(F.col("status") == status).drop("status")
            for status in (QUARANTINED, RELEASED)
        )
        return (
            rejected_df.exceptAll(released_df)
            if self.table.note("releases")
            else rejected_df
        )

    def release(self, correction: Correction) -> DataFrame:
        """Correct the quarantined rows, move those now valid to the facts of their delivery day, and return them.

        ``correction`` takes and returns rows with the feed's columns, with ``amt`` as raw text. Malformed lines and bad
        timestamps stay quarantined. A single append writes both the facts and the tombstones for the rejected rows.
        """
        rejected_df = self.quarantined().filter(
            F.col("problem").isin("bad_amount", "too_long")
        )
        raw_df = rejected_df.withColumns(
            {"refused": F.struct(*rejected_df.columns), "amt": F.col("raw_amt")}
        )
        valid_df, valid_count = materialize_counted(
            accepted(stage_transactions(correction(raw_df)))
        )
        if valid_count:
            tombstones_df = valid_df.select(
                "refused.*", F.lit(RELEASED).alias("status")
            )
            append_df = _with_status_and_validity(valid_df.drop("refused")).unionByName(
                tombstones_df, allowMissingColumns=True
            )
            self.table.append(
                rebalance_by_day(append_df, "file_date"),
                {"releases": self.table.note("releases", 0) + 1},
            )
        return valid_df.select(*TRANSACTIONS.columns, "file_date")

    def uncompacted_days(self) -> list[date]:
        """Return the delivery days added or changed since the last compaction."""
        return self.table.changed_since(self.by_business_day.note("deliveries", {}))

    def made_on(self, days: Collection[date]) -> DataFrame:
        """Return the transactions made on ``days``, from both compacted partitions and uncompacted deliveries."""
        uncompacted_days = self.uncompacted_days()
        compacted_df = (
            self.by_business_day.read(days)
            .filter(~is_in_dates("file_date", uncompacted_days))
            .drop("business_day")
        )
        partition_filter = (F.col("file_date") >= min(days)) | (
            F.col("status") == POSTDATED
        )
        uncompacted_df = _select_fact_rows(
            self.table.read(uncompacted_days).filter(partition_filter)
        )
        return uncompacted_df.filter(
            is_in_dates("CAST(trans_date AS date)", days)
        ).unionByName(compacted_df)


def _with_status_and_validity(staged_df: DataFrame) -> DataFrame:
    """Add status, validity and diagnostic columns. A fact is valid from its load timestamp and is never closed."""
    is_rejected = F.col("problem").isNotNull()
    status = (
        F.when(is_rejected, QUARANTINED)
        .when(day_of("trans_date") > F.col("file_date"), POSTDATED)
        .otherwise(ACCEPTED)
    )
    diagnostics = {
        name: F.col(name) if name in staged_df.columns else F.lit(None).cast("string")
        for name in _DIAGNOSTIC_COLUMNS
    }
    validity = {
        "deleted_flg": F.lit("N"),
        "effective_from": F.col("update_dt"),
        "effective_to": timestamp_literal(OPEN_END),
    }
    return staged_df.withColumns(
        {"status": status}
        | validity
        | {name: F.when(is_rejected, diagnostics[name]) for name in diagnostics}
    )


def _select_fact_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status").isin(ACCEPTED, POSTDATED)).drop(
        "status", *_DIAGNOSTIC_COLUMNS
    )

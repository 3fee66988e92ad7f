"""Data mart tables for the cumulative fraud report."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import date_array, day_of
from tillwatch.operators.report import REPORT_SCHEMA, report_restatement
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import Table, rebalance_by_day


class ReportTable:
    """Fraud report table, partitioned by event date so that each day can be overwritten independently."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark,
            f"{folder}/rep_fraud",
            f"{REPORT_SCHEMA}, report_day date",
            "report_day",
        )

    def write(
        self,
        report: DataFrame,
        days: Iterable[date] = (),
        fingerprint: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``report`` and clear any other partitions listed in ``days``.

        ``fingerprint``, if given, identifies the inputs that the entire stored report reflects after this write.
        """
        dated_report = report.withColumn("report_day", day_of("event_dt"))
        self.table.replace(
            rebalance_by_day(dated_report, "report_day"), days, {"basis": fingerprint}
        )

    def basis(self) -> str | None:
        """Return the input fingerprint recorded by the last write."""
        return self.table.note("basis")

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the report, optionally limited to ``days``."""
        return self.table.read(days).drop("report_day")


class VersionedReportTable:
    """Append-only history of each day's report, so that consumers can audit what was published and when."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark,
            f"{folder}/rep_fraud_issues",
            f"{REPORT_SCHEMA}, report_day date",
            "report_day",
        )

    def issue(self, report: DataFrame, timestamps: Mapping[date, datetime]) -> None:
        """Append a report version for each day in ``timestamps``, using that day's timestamp. A version may be empty.

        Days that already have a version with the same or a later timestamp are skipped, so reruns are idempotent.
        """
        latest = self._latest_clocks()
        pending = {
            day: ts
            for day, ts in timestamps.items()
            if day not in latest or ts > latest[day]
        }
        if pending:
            timestamped = report.withColumn(
                "report_day", day_of("event_dt")
            ).withColumn("report_dt", _lookup_report_timestamp(pending))
            metadata = {
                "clocks": {
                    day.isoformat(): ts.isoformat()
                    for day, ts in (latest | pending).items()
                }
            }
            self.table.append(
                rebalance_by_day(
                    timestamped.filter("report_dt IS NOT NULL"), "report_day"
                ),
                metadata,
            )

    def reissue(
        self, current: DataFrame, last_day: date, published_at: datetime
    ) -> list[date]:
        """Republish in full each day up to ``last_day`` whose latest version differs from the ``current`` report."""
        current = materialize(current)
        diff = report_restatement(
            self.read().filter("NOT superseded").drop("superseded"), current
        )
        changed_days = (
            diff.select(day_of("event_dt").alias("day"))
            .filter(F.col("day") <= last_day)
            .distinct()
        )
        days = sorted(row.day for row in changed_days.collect())
        self.issue(current, dict.fromkeys(days, published_at))
        return days

    def read(self) -> DataFrame:
        """Read all published rows, flagged as ``superseded`` if their day has a newer version."""
        superseded = F.col("report_dt") < _lookup_report_timestamp(
            self._latest_clocks()
        )
        return self.table.read().withColumn("superseded", superseded).drop("report_day")

    def _latest_clocks(self) -> dict[date, datetime]:
        stored_timestamps = self.table.note("clocks", {})
        return {
            date.fromisoformat(day): datetime.fromisoformat(ts)
            for day, ts in stored_timestamps.items()
        }


def _lookup_report_timestamp(timestamps: Mapping[date, datetime]) -> Column:
    timestamp_array = F.lit([ts.isoformat() for ts in timestamps.values()]).cast(
        "array<timestamp_ntz>"
    )
    return F.try_element_at(
        F.map_from_arrays(date_array(timestamps), timestamp_array), "report_day"
    )

"""Fact table compaction, which repartitions from delivery day to business day."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.functions.amounts import total
from tillwatch.functions.times import day_of, is_in_dates
from tillwatch.plans.facts import FactTable
from tillwatch.session import run_concurrently
from tillwatch.storage.tables import rebalance_by_day


class CompactionError(RuntimeError):
    """Raised when the control totals of the rewritten rows do not match the source."""


def compact_by_business_day(facts: FactTable) -> None:
    """Rewrite the business day partitions affected by new or changed deliveries. Null timestamps go to the null partition.

    The new partitions are committed only after their row count, amount total and checksum are reconciled. Reads by
    business day then use them instead of those deliveries.
    """
    target = facts.by_business_day
    uncompacted_days = facts.uncompacted_days()
    source_writes = facts.table.writes()
    if not uncompacted_days:
        return
    incoming_df = facts.read(uncompacted_days).withColumn(
        "business_day", day_of("trans_date")
    )
    compacted_deliveries = target.note("deliveries", {})
    is_stale = is_in_dates(
        "file_date",
        [day for day in uncompacted_days if day.isoformat() in compacted_deliveries],
    )
    affected_days_df = (
        incoming_df.unionByName(target.read().filter(is_stale))
        .select("business_day")
        .distinct()
    )
    affected_days = [row.business_day for row in affected_days_df.collect()]

    merged_df = incoming_df.unionByName(target.read(affected_days).filter(~is_stale))
    draft, expected_totals = run_concurrently(
        target.spark,
        lambda: target.draft(rebalance_by_day(merged_df, "business_day")),
        lambda: _compute_control_totals(merged_df),
    )
    written_totals = _compute_control_totals(
        target.read_draft(draft).select(*merged_df.columns)
    )
    if written_totals != expected_totals:
        raise CompactionError(
            f"expected {expected_totals} but wrote {written_totals}; {target.path} is unchanged"
        )
    target.commit(draft, replacing=affected_days, notes={"deliveries": source_writes})


def compute_business_day_totals(compacted_df: DataFrame) -> DataFrame:
    """Return the transaction count, delivery count, late-arriving row count and total amount per business day."""
    return compacted_df.groupBy("business_day").agg(
        F.count("*").alias("operations"),
        F.count_distinct("file_date").alias("load_days"),
        F.count_if(F.col("file_date") > F.col("business_day")).alias("late_rows"),
        total("amt").alias("total_amt"),
    )


def _compute_control_totals(df: DataFrame) -> Row:
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(28,0)"))
    return df.agg(
        F.count("*").alias("rows"),
        total("amt").alias("amount"),
        checksum.alias("checksum"),
    ).first()

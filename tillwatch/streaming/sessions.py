"""Gap-based streaming sessionization of card transactions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.amounts import rejected, is_successful, total
from tillwatch.functions.times import (
    day_of,
    get_days_around,
    interval_literal,
    is_in_dates,
)
from tillwatch.operators.cards import filter_with_card_and_time
from tillwatch.operators.sessions import session_bucket, with_session_start
from tillwatch.operators.skew import join_lookup
from tillwatch.operators.staging import stage_transactions
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import Table, rebalance_by_day
from tillwatch.streaming.runner import build_batch_metadata, has_batch, run_stream

_SESSION_SCHEMA = (
    "card_num string, first_at timestamp_ntz, last_at timestamp_ntz, operations bigint, rejects bigint, "
    "paid_amt decimal(18,3), batch bigint, retired boolean, last_day date"
)


def card_sessions(
    feed: DataFrame,
    folder: str,
    gap: timedelta = timedelta(minutes=20),
    every: str | None = None,
    max_writes: int = 8,
) -> DataFrame:
    """Maintain and return a table of sessions in which a card's consecutive transactions are at most ``gap`` apart.

    Session aggregates are mergeable, so past transactions are never re-read: each micro-batch is aggregated and
    merged with the stored sessions within ``gap`` of it. A late transaction can therefore merge two sessions.

    Late data affects many day partitions in every batch, so changes are appended to avoid rewriting them. Merged
    sessions are written with tombstones (``retired`` copies) for the sessions they replace, which are filtered out
    on read. A partition that has reached ``max_writes`` writes is compacted to remove retired sessions.
    """
    table = Table(feed.sparkSession, f"{folder}/result", _SESSION_SCHEMA, "last_day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(table, batch_id):
            return
        new_df = materialize(
            _aggregate_sessions(batch_df, session_bucket("first_at", gap))
        )
        batch_days = [
            row[0]
            for row in new_df.select(F.explode(_session_boundary_days()))
            .distinct()
            .collect()
        ]
        if not batch_days:
            return
        partitions = _find_candidate_partitions(
            table, get_days_around(batch_days, gap, gap)
        )
        matched_df = materialize(
            _filter_current_sessions(
                _find_sessions_within_gap(table.read(partitions), new_df, gap)
            )
        )
        segments_df = with_session_start(
            new_df.unionByName(matched_df.select(*new_df.columns)), "card_num", gap
        )
        merged_df = _aggregate_sessions(
            segments_df, F.col("session_start")
        ).withColumns(
            {
                "batch": F.lit(batch_id),
                "retired": F.lit(False),
                "last_day": day_of("last_at"),
            }
        )
        changes_df = materialize(
            merged_df.unionByName(matched_df.withColumn("retired", F.lit(True)))
        )
        _commit_session_changes(changes_df, table, batch_id, max_writes)

    transactions_df = filter_with_card_and_time(stage_transactions(feed)).select(
        "card_num",
        F.col("trans_date").alias("first_at"),
        F.col("trans_date").alias("last_at"),
        F.lit(1).alias("operations"),
        rejected().cast("int").alias("rejects"),
        F.when(is_successful(), F.col("amt")).alias("paid_amt"),
    )
    run_stream(transactions_df.writeStream.foreachBatch(process_batch), folder, every)
    return _filter_current_sessions(table.read()).select(*transactions_df.columns)


def _session_boundary_days() -> Column:
    return F.array(day_of("first_at"), day_of("last_at"))


def _find_candidate_partitions(table: Table, target_days: list[date]) -> list[date]:
    """Return the partitions that may contain sessions overlapping ``target_days``.

    Sessions are partitioned by end date, and the table metadata records each partition's earliest start date.
    """
    date_ranges = [
        map(date.fromisoformat, entry) for entry in table.note("begun", {}).items()
    ]
    return [
        last_day
        for last_day, first_day in date_ranges
        if any(first_day <= day <= last_day for day in target_days)
    ]


def _commit_session_changes(
    changes_df: DataFrame, table: Table, batch_id: int, max_writes: int
) -> None:
    min_start_days = table.note("begun", {})
    partition_writes = table.writes()
    days_to_compact = []
    for last_day, first_day in (
        changes_df.groupBy("last_day").agg(F.min(day_of("first_at"))).collect()
    ):
        partition = last_day.isoformat()
        min_start_days[partition] = min(
            min_start_days.get(partition, partition), first_day.isoformat()
        )
        if len(partition_writes.get(partition, [])) >= max_writes:
            days_to_compact.append(last_day)
    needs_compaction = is_in_dates("last_day", days_to_compact)
    output_df = changes_df.filter(~needs_compaction).unionByName(
        _filter_current_sessions(
            table.read(days_to_compact).unionByName(changes_df.filter(needs_compaction))
        )
    )
    table.commit(
        table.draft(rebalance_by_day(output_df, "last_day")),
        days_to_compact,
        build_batch_metadata(batch_id) | {"begun": min_start_days},
    )


def _filter_current_sessions(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.filter("NOT retired").join(
        sessions_df.filter("retired"), ["card_num", "first_at", "batch"], "left_anti"
    )


def _find_sessions_within_gap(
    sessions_df: DataFrame, new_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return sessions within ``gap`` of any daily time range covered by the same card's new transactions."""
    ranges_df = new_df.groupBy(
        F.col("card_num").alias("_card"), day_of("first_at").alias("_day")
    ).agg(
        (F.min("first_at") - interval_literal(gap)).alias("_from"),
        (F.max("last_at") + interval_literal(gap)).alias("_to"),
    )
    return join_lookup(
        sessions_df,
        ranges_df,
        F.expr("card_num = _card AND last_at >= _from AND first_at <= _to"),
        "left_semi",
    )


def _aggregate_sessions(segments_df: DataFrame, group_key: Column) -> DataFrame:
    return (
        segments_df.groupBy("card_num", group_key.alias("_group"))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("operations").alias("operations"),
            F.sum("rejects").alias("rejects"),
            total("paid_amt").alias("paid_amt"),
        )
        .drop("_group")
    )

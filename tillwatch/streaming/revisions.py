"""Incrementally maintain views over out-of-order data by recomputing only the affected rows."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import day_of, filter_days_near, interval_literal
from tillwatch.operators.skew import join_lookup
from tillwatch.storage.scratch import materialize
from tillwatch.storage.tables import StagedWrite, Table, rebalance_by_day
from tillwatch.streaming.runner import (
    append_once,
    build_batch_metadata,
    has_batch,
    run_stream,
)


@dataclass(frozen=True)
class WindowedView:
    """A view computed by ``derive``, where each row depends only on a window of transactions with the same ``key``.

    The window runs from ``looks_back`` before the row's ``time`` column to ``looks_ahead`` after it.
    """

    derive: Callable[[DataFrame], DataFrame]
    schema: str
    key: str
    time: str
    looks_back: timedelta = timedelta(0)
    looks_ahead: timedelta = timedelta(0)


def maintain_view(
    transactions: DataFrame, view: WindowedView, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain ``view`` over a transaction stream, storing it in ``folder``, and return its rows.

    Each transaction must have a key and a timestamp. Every micro-batch is appended to a log table. For each key
    and day in the batch, the affected time range is recomputed from the log and replaces the stored rows.
    A late row can therefore raise an alert or retract one.
    """
    spark = transactions.sparkSession
    log_table = Table(
        spark, f"{folder}/log", f"{transactions.schema.toDDL()}, day date", "day"
    )
    result_table = Table(spark, f"{folder}/result", f"{view.schema}, day date", "day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each task writes its own rows to the log, one file per day, to avoid shuffling the whole batch.
        batch_write = append_once(
            log_table, batch_df.withColumn("day", day_of("trans_date")), batch_id
        )
        if has_batch(result_table, batch_id):
            return
        affected_days = filter_days_near(
            result_table.days(), batch_write.days, view.looks_ahead, view.looks_back
        )
        updated_df = (
            _recompute_affected_rows(
                view, log_table, batch_write, result_table.read(affected_days)
            )
            if batch_id
            else _compute_view_rows(view, log_table.read())
        )
        result_table.replace(
            rebalance_by_day(updated_df, "day"),
            affected_days,
            build_batch_metadata(batch_id),
        )

    run_stream(transactions.writeStream.foreachBatch(process_batch), folder, every)
    return result_table.read().drop("day")


def _compute_view_rows(view: WindowedView, transactions: DataFrame) -> DataFrame:
    return view.derive(transactions).withColumn("day", day_of(view.time))


def _recompute_affected_rows(
    view: WindowedView,
    log_table: Table,
    batch_write: StagedWrite,
    existing_df: DataFrame,
) -> DataFrame:
    """Return ``existing_df`` with every time range affected by the new transactions recomputed."""
    batch_df = log_table.read_draft(batch_write)
    spans = materialize(
        batch_df.groupBy(view.key, "day").agg(
            F.min("trans_date").alias("_from"), F.max("trans_date").alias("_to")
        )
    )
    window_size = view.looks_back + view.looks_ahead
    affected_spans = _pad_and_explode_spans(
        spans, view.key, view.looks_ahead, view.looks_back
    )
    input_spans = _pad_and_explode_spans(spans, view.key, window_size, window_size)

    def filter_by_spans(
        df: DataFrame, spans_df: DataFrame, time_col: str, how: str
    ) -> DataFrame:
        keys_match = (F.col(view.key) == F.col("_key")) & (
            F.col("day") == F.col("_day")
        )
        return join_lookup(
            df,
            spans_df,
            keys_match & F.col(time_col).between(F.col("_from"), F.col("_to")),
            how,
        )

    # All new rows are needed, so only older ones are filtered. Materialize them because ``derive`` rereads its input.
    history_df = log_table.read_without(
        batch_write,
        filter_days_near(log_table.days(), batch_write.days, window_size, window_size),
    )
    input_df = batch_df.unionByName(
        materialize(filter_by_spans(history_df, input_spans, "trans_date", "left_semi"))
    )
    recomputed_df = filter_by_spans(
        _compute_view_rows(view, input_df), affected_spans, view.time, "left_semi"
    )
    return filter_by_spans(
        existing_df, affected_spans, view.time, "left_anti"
    ).unionByName(recomputed_df.select(*existing_df.columns))


def _pad_and_explode_spans(
    spans: DataFrame, key_col: str, pad_before: timedelta, pad_after: timedelta
) -> DataFrame:
    """Pad each time span at both ends and explode it into one row per day covered."""
    padded_spans = spans.select(
        F.col(key_col).alias("_key"),
        (F.col("_from") - interval_literal(pad_before)).alias("_from"),
        (F.col("_to") + interval_literal(pad_after)).alias("_to"),
    )
    return padded_spans.withColumn(
        "_day", F.explode(F.sequence(day_of("_from"), day_of("_to")))
    )

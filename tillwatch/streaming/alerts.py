"""Streaming alerts. Each job takes a stream of the raw transaction feed and its own folder.

Without ``every``, a job processes the available data and returns its stored alerts. With a trigger interval,
it keeps running.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.analytics.terminals import detect_reject_bursts
from tillwatch.functions.text import any_of, explode_matching_labels
from tillwatch.operators.cards import OPERATION_ORDER, filter_with_card_and_time
from tillwatch.operators.holders import enrich_transactions
from tillwatch.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    document_conditions,
    find_amount_guessing,
    find_city_hops,
)
from tillwatch.operators.staging import stage_transactions
from tillwatch.streaming.revisions import WindowedView, maintain_view
from tillwatch.streaming.runner import run_stream

_OPERATION_SCHEMA = "trans_id string, trans_date timestamp_ntz, card_num string"


def document_alerts(
    feed: DataFrame, holders: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append an alert for each transaction and cardholder that violates the passport or contract rule.

    These rules evaluate each transaction independently, so this is a stateless stream-static join written to
    Spark's exactly-once file sink. Every micro-batch reads the screened ``holders``.
    """
    has_expiry_or_block = F.coalesce(
        "passport_valid_to", "blocked_from", "valid_to"
    ).isNotNull()
    conditions = document_conditions()
    alerts = (
        enrich_transactions(feed, holders.filter(has_expiry_or_block))
        .filter(any_of(conditions.values()))
        .select(
            "trans_id",
            F.col("trans_date").alias("event_dt"),
            "card_num",
            "client_id",
            "phone",
            explode_matching_labels(conditions).alias("event_type"),
        )
    )
    output_path = f"{folder}/result"
    run_stream(
        alerts.writeStream.format("parquet").option("path", output_path), folder, every
    )
    return feed.sparkSession.read.schema(alerts.schema).parquet(output_path)


def stream_city_hop_alerts(
    feed: DataFrame,
    terminal_history: DataFrame,
    folder: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of all city hops so far, for any card. Every micro-batch reads ``terminal_history``."""
    view = WindowedView(
        derive=lambda transactions: find_city_hops(
            transactions, terminal_history, limits.hop_window
        ),
        schema=f"{_OPERATION_SCHEMA}, terminal_city string, prev_at timestamp_ntz, prev_city string",
        key="card_num",
        time="trans_date",
        looks_back=limits.hop_window,
    )
    return maintain_view(_select_card_operations(feed), view, folder, every)


def amount_guessing_alerts(
    feed: DataFrame,
    folder: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of all successful amount-guessing attempts so far, for any card."""
    view = WindowedView(
        derive=lambda transactions: find_amount_guessing(transactions, limits),
        schema=f"{_OPERATION_SCHEMA}, amt decimal(8,3), first_at timestamp_ntz, first_amt decimal(8,3)",
        key="card_num",
        time="trans_date",
        looks_back=limits.guessing_window,
    )
    return maintain_view(_select_card_operations(feed), view, folder, every)


def reject_burst_alerts(
    feed: DataFrame,
    folder: str,
    window_minutes: int = 20,
    step_minutes: int = 5,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of the sliding windows in which a terminal declined many of its transactions."""
    view = WindowedView(
        derive=lambda transactions: detect_reject_bursts(
            transactions, window_minutes, step_minutes
        ),
        schema="terminal string, window_start timestamp_ntz, operations bigint, rejects bigint",
        key="terminal",
        time="window_start",
        looks_ahead=timedelta(minutes=window_minutes),
    )
    valid_df = feed.filter(
        F.col("terminal").isNotNull() & F.col("trans_date").isNotNull()
    )
    return maintain_view(
        valid_df.select("terminal", "trans_date", "oper_result"), view, folder, every
    )


def _select_card_operations(feed: DataFrame) -> DataFrame:
    return filter_with_card_and_time(stage_transactions(feed)).select(
        "card_num", *OPERATION_ORDER
    )

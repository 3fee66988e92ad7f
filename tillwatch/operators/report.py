"""Build the fraud report from transactions evaluated against the rules."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import any_of, explode_matching_labels
from tillwatch.functions.times import (
    day_of,
    timestamp_literal,
    interval_literal,
    midnight,
    is_in_dates,
)
from tillwatch.operators.cards import OPERATION_ORDER, filter_with_card_and_time
from tillwatch.operators.rules import (
    RULES,
    DEFAULT_THRESHOLDS,
    Thresholds,
    evaluate_rules,
)
from tillwatch.operators.sequences import Timeline

REPORT_SCHEMA = "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, report_dt timestamp_ntz"

_BY_CARD_AND_REPORT = Timeline(("card_num", "report_day"), OPERATION_ORDER)


def fraud_hits(
    transactions: DataFrame,
    terminal_history: DataFrame,
    holders: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per transaction, holder and triggered rule (``event_type``), using all data available now."""
    return _explode_rule_hits(
        evaluate_rules(transactions, terminal_history, holders, thresholds)
    )


def find_nightly_hits(
    transactions: DataFrame,
    report_dates: Sequence[date],
    terminal_history: DataFrame,
    holders: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the point-in-time hits of each nightly report in ``report_dates``, computed in a single pass.

    A report uses the rows delivered up to its date and covers the transactions made on that date. Each transaction
    is therefore assigned to the reports that had received it and whose lookback window includes it: its own day's
    and, if it was made shortly before midnight, the next day's.
    """
    event_day = day_of("trans_date")
    report_day = F.col("report_day")
    day_offsets = F.sequence(
        F.lit(0),
        F.datediff(
            (F.col("trans_date") + interval_literal(thresholds.look_back)).cast("date"),
            event_day,
        ),
    )

    def assign_report_days(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("days_later", F.explode(day_offsets))
            .withColumn("report_day", F.date_add(event_day, "days_later"))
            .filter(
                is_in_dates("report_day", report_dates)
                & (F.col("file_date") <= report_day)
            )
        )

    evaluated = evaluate_rules(
        filter_with_card_and_time(transactions),
        terminal_history,
        holders,
        thresholds,
        _BY_CARD_AND_REPORT,
        assign_report_days,
    )
    return _explode_rule_hits(evaluated.filter(event_day == report_day)).drop(
        "report_day"
    )


def report_rows(
    hits: DataFrame,
    report_at: datetime | None = None,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Project hits onto the six report columns.

    ``report_dt`` is ``report_at``, by default the midnight after the transaction, which keeps reruns deterministic.
    ``labels`` maps rule names to display labels in ``event_type``.
    """
    report_time = (
        timestamp_literal(report_at)
        if report_at
        else midnight(F.date_add(day_of("trans_date"), 1))
    )
    report = hits.select(
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio",
        "phone",
        "event_type",
        report_time.alias("report_dt"),
    )
    return report.replace(dict(labels), subset="event_type") if labels else report


def report_restatement(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the published and restated reports."""
    key_columns = ["event_dt", "passport", "fio", "phone", "event_type"]
    combined = published.withColumn("restated", F.lit(False)).unionByName(
        restated.withColumn("restated", F.lit(True))
    )
    return (
        combined.groupBy(*key_columns)
        .agg(
            F.count_if(~F.col("restated")).alias("published_rows"),
            F.count_if("restated").alias("restated_rows"),
        )
        .filter("published_rows != restated_rows")
    )


def _explode_rule_hits(evaluated: DataFrame) -> DataFrame:
    rule_flags = {rule: F.col(rule) for rule in RULES}
    return (
        evaluated.filter(any_of(rule_flags.values()))
        .withColumn("event_type", explode_matching_labels(rule_flags))
        .drop(*RULES)
    )

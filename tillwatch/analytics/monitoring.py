"""Fraud rule monitoring: hit volume, overlap, exposure, precision and threshold sensitivity."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.amounts import rejected, is_successful, total
from tillwatch.functions.text import any_of
from tillwatch.functions.times import day_of
from tillwatch.operators import cards
from tillwatch.operators.reviews import get_latest_verdicts
from tillwatch.operators.rules import RULES, is_amount_guessing, is_city_hop
from tillwatch.operators.skew import join_lookup


def build_daily_summary(hits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count hits, affected clients, newly affected clients and rolling 7-day hits per business day and rule."""
    day = day_of("trans_date").alias("business_day")
    first_hit_day = F.min("business_day").over(
        Window.partitionBy("event_type", "client_id")
    )
    daily_hits = (
        hits.groupBy("event_type", "client_id", day)
        .agg(F.count("*").alias("hits"))
        .withColumn("is_new", F.col("business_day") == first_hit_day)
        .groupBy("business_day", "event_type")
        .agg(
            F.sum("hits").alias("hits"),
            F.count("*").alias("client_count"),
            F.count_if("is_new").alias("new_clients"),
        )
    )
    # Each rule's window partition holds only one row per calendar day.
    rolling_window = (
        Window.partitionBy("event_type")
        .orderBy(F.unix_date("business_day"))
        .rangeBetween(-6, 0)
    )
    return (
        transactions.filter(F.col("trans_date").isNotNull())
        .groupBy(day)
        .agg(F.count("*").alias("operations"))
        .select(
            "business_day",
            F.explode(F.lit(list(RULES))).alias("event_type"),
            "operations",
        )
        .join(daily_hits, ["business_day", "event_type"], "left")
        .fillna(0, ["hits", "client_count", "new_clients"])
        .withColumns(
            {
                "hits_7d": F.sum("hits").over(rolling_window),
                "hit_rate": F.col("hits") / F.col("operations"),
            }
        )
    )


def rule_overlap(rule_results: DataFrame) -> DataFrame:
    """Aggregate transactions, clients and amounts for each combination of triggered rules, including none."""
    return rule_results.groupBy(*RULES).agg(
        F.count("*").alias("operations"),
        F.count_distinct("client_id").alias("client_count"),
        total("amt").alias("total_amt"),
    )


def build_exposure_rollup(hits: DataFrame) -> DataFrame:
    """Roll up hit amounts by rule, city and terminal type. ``depth`` is the number of grouping columns in each row."""
    dimensions = ("event_type", "terminal_city", "terminal_type")
    client_totals = hits.groupBy(*dimensions, "client_id").agg(
        F.count("*").alias("hits"),
        total(F.when(is_successful(), F.col("amt"))).alias("paid_amt"),
        total(F.when(rejected(), F.col("amt"))).alias("declined_amt"),
    )
    totals = client_totals.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("hits").alias("hits"),
        F.count_distinct("client_id").alias("client_count"),
        total("paid_amt").alias("paid_amt"),
        total("declined_amt").alias("declined_amt"),
    )
    return totals.filter("hits > 0").select(
        "depth", *dimensions, "hits", "client_count", "paid_amt", "declined_amt"
    )


def sweep_thresholds(
    transactions: DataFrame,
    terminal_history: DataFrame,
    hop_minutes: Sequence[int] = (15, 30, 60, 120, 240),
    reject_counts: Sequence[int] = (2, 3, 4),
    guessing_minutes: Sequence[int] = (10, 20, 30, 60),
) -> DataFrame:
    """Count the transactions and cards each setting of the time-based rules would flag. All settings share one sort."""
    conditions = {
        ("city_hop", 0, minutes): is_city_hop(timedelta(minutes=minutes))
        for minutes in hop_minutes
    } | {
        ("amount_guessing", rejects, minutes): is_amount_guessing(
            rejects, timedelta(minutes=minutes)
        )
        for rejects in reject_counts
        for minutes in guessing_minutes
    }
    loosest_settings = [
        ("city_hop", 0, max(hop_minutes)),
        ("amount_guessing", min(reject_counts), max(guessing_minutes)),
    ]
    location_step = cards.make_location_step(terminal_history)
    hits_per_card = (
        cards.apply_per_card(
            transactions,
            lambda df: cards.with_journey(df, max(reject_counts)),
            location_step,
        )
        .filter(any_of(conditions[setting] for setting in loosest_settings))
        .groupBy("card_num")
        .agg(
            *[
                F.count_if(condition).alias(f"hits_{index}")
                for index, condition in enumerate(conditions.values())
            ]
        )
    )
    metrics = [
        F.struct(
            F.lit(rule).alias("event_type"),
            F.lit(rejects).alias("min_rejects"),
            F.lit(minutes).alias("window_minutes"),
            F.coalesce(F.sum(f"hits_{index}"), F.lit(0)).alias("flagged"),
            F.count_if(F.col(f"hits_{index}") > 0).alias("card_count"),
        )
        for index, (rule, rejects, minutes) in enumerate(conditions)
    ]
    return hits_per_card.agg(F.array(*metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def rule_precision(
    hits: DataFrame, transactions: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute precision and recall of each rule, and of ``any`` rule, against analyst verdicts over distinct ids."""
    flagged_ids = (
        hits.filter(F.col("trans_id").isNotNull())
        .groupBy("trans_id")
        .agg(
            *[F.bool_or(F.col("event_type") == rule).alias(rule) for rule in RULES],
            F.lit(True).alias("any"),
        )
    )
    reviewed_ids = join_lookup(
        transactions.select("trans_id"), get_latest_verdicts(reviews), "trans_id"
    ).distinct()
    flags_and_verdicts = flagged_ids.join(reviewed_ids, "trans_id", "full").fillna(
        False, [*RULES, "any"]
    )
    is_fraud = F.col("is_fraud")
    metrics = [
        F.struct(
            F.lit(rule).alias("event_type"),
            F.count_if(rule).alias("flagged"),
            F.count_if(F.col(rule) & is_fraud.isNotNull()).alias("reviewed"),
            F.count_if(F.col(rule) & is_fraud).alias("confirmed"),
            F.count_if(~F.col(rule) & is_fraud).alias("missed"),
        )
        for rule in (*RULES, "any")
    ]
    return (
        flags_and_verdicts.agg(F.array(*metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("hit_precision", F.try_divide("confirmed", "reviewed"))
        .withColumn(
            "hit_recall",
            F.try_divide("confirmed", F.col("confirmed") + F.col("missed")),
        )
    )

"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.amounts import rejected, is_successful
from tillwatch.functions.times import day_of
from tillwatch.operators.staging import filter_delivery_days
from tillwatch.storage.tables import Table, rebalance_by_day

# 2**13 HyperLogLog registers: at most 8 kB per sketch, with a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13

# KLL quantile sketch size. The rank error is below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192

# Pre-merge each key's sketches in this many groups, so that no single task receives one from every upstream task.
_MERGE_GROUPS = 256


def estimate_cards_per_city(located_operations: DataFrame) -> DataFrame:
    """Count operations and estimate distinct cards per city and day, plus a city total (null ``business_day``).

    The total is computed by merging the daily sketches, so the operations are scanned once.
    """
    daily_sketches = (
        located_operations.filter(
            F.col("card_num").isNotNull() & F.col("terminal_city").isNotNull()
        )
        .groupBy("terminal_city", day_of("trans_date").alias("business_day"))
        .agg(*_card_sketch_aggs())
    )
    return (
        daily_sketches.withColumn(
            "business_day", F.explode(F.array("business_day", F.lit(None)))
        )
        .groupBy("terminal_city", "business_day")
        .agg(*_merged_sketch_aggs())
    )


class TerminalSketchStore:
    """Persisted HyperLogLog sketches of cards per terminal and day, mergeable over any date range."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "terminal string, operations bigint, cards binary, business_day date"
        self.table = Table(spark, path, schema, "business_day")
        self.shares = Table(
            spark, f"{path}_by_delivery", f"{schema}, file_date date", "file_date"
        )

    def add(self, operations: DataFrame, delivery_days: Iterable[date]) -> None:
        """Ingest the complete deliveries for the given days. A redelivery overwrites its previous data.

        Sketches do not support deletion, so partial sketches are stored per delivery. Business days affected by a
        delivery, including its late-arriving rows, are rebuilt from those partials without rereading old operations.
        """
        days, coverage = list(delivery_days), self.table.note("reach", {})
        valid_operations = filter_delivery_days(operations, days).dropna(
            subset=["terminal", "card_num", "trans_date"]
        )
        partial_sketches = valid_operations.groupBy(
            "file_date", "terminal", day_of("trans_date").alias("business_day")
        ).agg(*_card_sketch_aggs())
        self.shares.replace(rebalance_by_day(partial_sketches, "file_date"), days)

        business_day = F.col("business_day").cast("string")
        days_by_delivery = dict(
            self.shares.read(days)
            .groupBy("file_date")
            .agg(F.collect_set(business_day))
            .collect()
        )
        new_coverage = {day.isoformat(): days_by_delivery.get(day, []) for day in days}
        affected_days = {
            day
            for delivery, new_days in new_coverage.items()
            for day in [*new_days, *coverage.get(delivery, [])]
        }
        coverage |= new_coverage
        merged_sketches = (
            self.shares.read(
                date.fromisoformat(day)
                for day, covered_days in coverage.items()
                if affected_days & set(covered_days)
            )
            .filter(business_day.isin(list(affected_days)))
            .groupBy("terminal", "business_day")
            .agg(
                F.sum("operations").alias("operations"),
                F.hll_union_agg("cards").alias("cards"),
            )
        )
        self.table.replace(
            rebalance_by_day(merged_sketches, "business_day"),
            map(date.fromisoformat, affected_days),
            {"reach": coverage},
        )

    def rolling(self, days: int = 7) -> DataFrame:
        """Return ``operations`` and ``approx_cards`` over the trailing ``days`` for each day a terminal was active."""
        # A terminal has one row per day, so it fits in one task. Repartition first to avoid shuffling exploded rows.
        return (
            self.table.read()
            .repartition("terminal")
            .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
            .groupBy(
                "terminal", F.date_add("business_day", "age").alias("business_day")
            )
            .agg(*_merged_sketch_aggs(), F.min("age").alias("age"))
            .filter("age = 0")
            .drop("age")
        )


def estimate_amount_quantiles(located_operations: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentile amount per city and result. Each is an observed value."""
    scaled_amount = (F.col("amt") * 1000).cast("long")
    quantiles = {
        name: (F.expr(f"kll_sketch_get_quantile_bigint(sketch, {rank})") / 1000).cast(
            "decimal(8,3)"
        )
        for name, rank in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))
    }
    return (
        located_operations.filter(
            (is_successful() | rejected()) & F.col("amt").isNotNull()
        )
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("terminal_city", "oper_result", "merge_group")
        .agg(
            F.count("*").alias("operations"),
            F.kll_sketch_agg_bigint(scaled_amount, _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("terminal_city", "oper_result")
        .agg(
            F.sum("operations").alias("operations"),
            F.expr("kll_merge_agg_bigint(sketch)").alias("sketch"),
        )
        .withColumns(quantiles)
        .drop("sketch")
    )


def find_reject_heavy_hitters(
    operations: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find cards and terminals with at least ``min_share`` of all rejects, using a frequent-items sketch.

    Counts are off by at most ``max_error`` of the total. The reporting threshold is ``min_share - max_error``
    to avoid false negatives.
    """
    # The sketch's error bound is 3.5 times the total, divided by the number of tracked items.
    max_items_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    items = F.explode(
        F.create_map(F.lit("card"), "card_num", F.lit("terminal"), "terminal")
    )
    return (
        operations.filter(rejected())
        .select(items.alias("item_type", "item_id"))
        .filter(F.col("item_id").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("item_type", "merge_group")
        .agg(
            F.count("*").alias("rejects"),
            F.expr(f"approx_top_k_accumulate(item_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("item_type")
        .agg(
            F.sum("rejects").alias("rejects"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select(
            "item_type",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
            "rejects",
        )
        .toDF("item_type", "item_id", "approx_rejects", "total_rejects")
        .filter(
            F.col("approx_rejects") >= F.col("total_rejects") * (min_share - max_error)
        )
    )


def _card_sketch_aggs() -> list[Column]:
    # Hash the card number because the sketch ignores empty strings.
    return [
        F.count("*").alias("operations"),
        F.hll_sketch_agg(F.xxhash64("card_num"), _HLL_LG_CONFIG_K).alias("cards"),
    ]


def _merged_sketch_aggs() -> list[Column]:
    approx_cards = F.hll_sketch_estimate(F.hll_union_agg("cards"))
    return [F.sum("operations").alias("operations"), approx_cards.alias("approx_cards")]

"""Compare the skew-safe window operators with pure Python implementations, with and without hot-key slicing."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import at, to_multiset, create_df
from tillwatch.analytics.throttle import throttle_alerts
from tillwatch.operators.medians import with_median
from tillwatch.operators.sequences import SLICE_COLUMN, Timeline
from tillwatch.operators.skew import HotKeys
from tillwatch.operators.trailing import TrailingSum, mark_visits, with_trailing_sums

TIMELINE = Timeline(("key",), ("place",))


@pytest.fixture
def series() -> dict[str | None, list[int | None]]:
    """Return ordered values per key. The long run of nulls gives the ``busy`` key several all-null slices."""
    rng = random.Random(3)

    def generate_values(count: int) -> list[int | None]:
        return [rng.choice([None, rng.randint(-9, 9)]) for _ in range(count)]

    return {
        "busy": [
            *generate_values(20),
            *[None] * 60,
            5,
            *[None] * 30,
            *generate_values(20),
        ],
        "one": [4],
        None: generate_values(30),
        "": [None],
    }


def create_series_df(spark, series):
    rows = [
        (key, position, value)
        for key, values in series.items()
        for position, value in enumerate(values)
    ]
    return create_df(
        spark,
        "key string, place bigint, value bigint",
        random.Random(0).sample(rows, len(rows)),
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_previous_returns_nearest_non_null_values(either_spark, series, backwards):
    timeline = TIMELINE.reversed() if backwards else TIMELINE
    result_df = timeline.apply(
        create_series_df(either_spark, series),
        lambda df: timeline.previous(df, seen=(df.value, 3)),
    )
    expected = []
    for key, values in series.items():
        for position in range(len(values)):
            nearest_first = (
                values[position + 1 :] if backwards else values[:position][::-1]
            )
            expected.append(
                (
                    key,
                    position,
                    *[*(v for v in nearest_first if v is not None), None, None, None][
                        :3
                    ],
                )
            )
    assert to_multiset(
        result_df.select("key", "place", "seen_1", "seen_2", "seen_3")
    ) == to_multiset(expected)


def test_running_sums(either_spark, series):
    series_df = create_series_df(either_spark, series)
    result_df = TIMELINE.apply(
        series_df, lambda df: TIMELINE.running_sums(df, total=df.value, n=F.lit(1))
    )
    assert to_multiset(result_df.select("key", "n", "total")) == to_multiset(
        (key, count, total)
        for key, values in series.items()
        for count, total in enumerate(accumulate(value or 0 for value in values), 1)
    )


def test_duplicate_rows_are_distributed_across_slices_and_numbered_uniquely(spark):
    skewed_df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "0 AS place"
    )
    hot_df = HotKeys.find(skewed_df, ["key"]).among(skewed_df)
    numbered_df = TIMELINE.running_sums(TIMELINE.slice(hot_df), n=F.lit(1))
    assert (
        numbered_df.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 150_000 / 4
    )
    assert tuple(
        numbered_df.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    ) == (150_000, 1, 150_000)


def test_hot_key_detection_has_no_key_limit(hot_spark):
    df = hot_spark.range(60_000).selectExpr("id % 20000 AS key")
    assert HotKeys.find(df, ["key"]).among(df).count() == 60_000


def test_medians(either_spark, series):
    series["even"] = [1, 2, 7, 100]
    series_df = create_series_df(either_spark, series).dropna()
    result_df = with_median(
        series_df,
        ["key"],
        "value",
        "median",
        HotKeys.find(series_df, ["key"]),
        count="n",
    )
    non_null_series = {
        key: [v for v in values if v is not None]
        for key, values in series.items()
        if key is not None
    }
    assert to_multiset(result_df.select("key", "median", "n")) == to_multiset(
        (key, statistics.median(values), len(values))
        for key, values in non_null_series.items()
        for _ in values
    )


def test_trailing_sums_and_distinct_counts(either_spark):
    rng = random.Random(5)
    window_size = timedelta(minutes=30)
    rows = [
        (
            rng.choice("aaab"),
            at(1, 23, 10 * rng.randint(0, 40), rng.choice([0, 0, 1e-6])),
            rng.choice("xxyz"),
            n,
        )
        for n in range(90)
    ]
    events_df = create_df(
        either_spark, "key string, time timestamp_ntz, city string, n bigint", rows
    )
    hot_keys = HotKeys.find(events_df, ["key"])
    result_df = with_trailing_sums(
        mark_visits(events_df, "key", "city", "time", window_size, hot_keys),
        "key",
        "time",
        hot_keys,
        total=TrailingSum(F.col("n"), window_size),
        cities=TrailingSum(F.col("arrives"), window_size, released=F.col("departs")),
    )
    expected = []
    for key, time, _, n in rows:
        window_rows = [
            row
            for row in rows
            if row[0] == key and time - window_size <= row[1] <= time
        ]
        expected.append(
            (
                n,
                sum(row[3] for row in window_rows),
                len({row[2] for row in window_rows}),
            )
        )
    assert to_multiset(result_df.select("n", "total", "cities")) == to_multiset(
        expected
    )


def test_throttle_applies_cooldown_across_long_hit_sequence(either_spark):
    rng = random.Random(8)
    cooldown = timedelta(hours=6)
    hits = [
        (rng.choice("aaab"), None, at(1, rng.randint(0, 300)), rng.choice("xy"))
        for _ in range(400)
    ]
    hits.append(("before 1970", None, at(-20_000, 5), "x"))
    expected = defaultdict(list)
    for client, _, time, rule in sorted(hits, key=lambda hit: hit[2:]):
        if not expected[client] or time >= expected[client][-1][1] + cooldown:
            expected[client].append([client, time, rule, None, 0])
        expected[client][-1][-1] += 1
    schema = (
        "client_id string, phone string, trans_date timestamp_ntz, event_type string"
    )
    result_df = throttle_alerts(create_df(either_spark, schema, hits), cooldown)
    assert to_multiset(result_df) == to_multiset(
        alert for client_alerts in expected.values() for alert in client_alerts
    )


def test_hot_key_detection_scans_input_once(hot_spark):
    rows_read = hot_spark.sparkContext.accumulator(0)
    key_udf = F.udf(lambda row_id: rows_read.add(1) or row_id % 2, "long")
    hot_keys = HotKeys.find(
        hot_spark.range(100, numPartitions=2).select(key_udf("id").alias("key")),
        ["key"],
    )
    assert (hot_keys.stored.count(), rows_read.value) == (2, 100)

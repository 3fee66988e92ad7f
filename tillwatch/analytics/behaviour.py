"""Card behaviour analytics: velocity, travel between cities, amount outliers and sequence patterns."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.amounts import cast_to_total, rejected, is_successful
from tillwatch.functions.times import seconds_between, is_within_interval
from tillwatch.operators import cards
from tillwatch.operators.locations import locate_transactions
from tillwatch.operators.medians import with_median
from tillwatch.operators.reviews import get_latest_verdicts
from tillwatch.operators.rules import DEFAULT_THRESHOLDS, is_city_hop
from tillwatch.operators.skew import HotKeys, join_lookup
from tillwatch.operators.trailing import TrailingSum, mark_visits, with_trailing_sums
from tillwatch.storage.scratch import materialize


def compute_card_velocity(transactions: DataFrame) -> DataFrame:
    """Compute the card's trailing-window reject count, transaction counts and spend for each transaction."""
    valid_transactions = cards.filter_with_card_and_time(transactions).select(
        "trans_id",
        "card_num",
        "trans_date",
        rejected().cast("int").alias("declined"),
        F.when(is_successful(), F.col("amt")).alias("paid"),
    )
    hour = timedelta(hours=1)
    day = timedelta(hours=24)
    velocity = with_trailing_sums(
        valid_transactions,
        "card_num",
        "trans_date",
        HotKeys.find(valid_transactions, ["card_num"]),
        rejects_20m=TrailingSum(F.col("declined"), timedelta(minutes=20)),
        operations_1h=TrailingSum(F.lit(1), hour),
        operations_24h=TrailingSum(F.lit(1), day),
        paid_24h=TrailingSum(F.col("paid"), day),
    )
    return velocity.withColumn("paid_24h", cast_to_total("paid_24h")).drop(
        "declined", "paid"
    )


def find_multi_city_transactions(
    transactions: DataFrame,
    terminal_history: DataFrame,
    lookback: timedelta = DEFAULT_THRESHOLDS.hop_window,
) -> DataFrame:
    """Return transactions whose card was used in multiple ``cities`` within ``lookback``, consecutively or not."""
    valid_transactions = cards.filter_with_card_and_time(transactions)
    hot_keys = HotKeys.find(valid_transactions, ["card_num"])
    located_transactions = (
        locate_transactions(valid_transactions, terminal_history)
        .filter(F.col("terminal_city").isNotNull())
        .select("trans_id", "card_num", "trans_date", "terminal_city")
    )
    trailing_counts = with_trailing_sums(
        mark_visits(
            located_transactions,
            "card_num",
            "terminal_city",
            "trans_date",
            lookback,
            hot_keys,
        ),
        "card_num",
        "trans_date",
        hot_keys,
        cities=TrailingSum(F.col("arrives"), lookback, released=F.col("departs")),
        operations=TrailingSum(F.lit(1), lookback),
    )
    return trailing_counts.filter("cities > 1").select(
        *located_transactions.columns, F.col("cities").cast("int"), "operations"
    )


def summarize_city_routes(
    transactions: DataFrame, terminal_history: DataFrame
) -> DataFrame:
    """Summarize the frequency and time gaps of city changes for each origin-destination pair."""
    route_keys = ["from_city", "to_city"]
    transitions = materialize(
        cards.city_changes(transactions, terminal_history).select(
            F.col("prev_city").alias("from_city"),
            F.col("terminal_city").alias("to_city"),
            "card_num",
            is_city_hop(DEFAULT_THRESHOLDS.hop_window).alias("hop"),
            (seconds_between(F.col("prev_at"), F.col("trans_date")) * 1_000_000)
            .cast("long")
            .alias("micros"),
        )
    )
    return (
        with_median(
            transitions,
            route_keys,
            "micros",
            "median",
            HotKeys.find(transitions, route_keys),
        )
        .groupBy(*route_keys)
        .agg(
            F.count("*").alias("changes"),
            F.count_if("hop").alias("hops"),
            F.count_distinct("card_num").alias("card_count"),
            (F.min("micros") / 1e6).alias("min_gap_seconds"),
            (F.min("median") / 1e6).alias("median_gap_seconds"),
        )
    )


def find_amount_outliers(
    transactions: DataFrame, min_transactions: int = 10, mad_threshold: int = 10
) -> DataFrame:
    """Return successful transactions that exceed their card's median amount by more than ``mad_threshold`` MADs.

    The median and median absolute deviation (MAD) are used because the outliers themselves would distort a mean.
    """
    card_keys = ["card_num"]
    successful_transactions = transactions.filter(
        is_successful() & F.col("card_num").isNotNull()
    )
    hot_keys = HotKeys.find(successful_transactions, card_keys)
    amounts = successful_transactions.filter(F.col("amt").isNotNull()).select(
        "trans_id",
        "card_num",
        "trans_date",
        "amt",
        (F.col("amt") * 1000).cast("long").alias("thousandths"),
    )
    amounts_with_median = with_median(
        amounts, card_keys, "thousandths", "centre", hot_keys, count="operations"
    )
    deviation = F.col("thousandths") - F.col("centre")
    amounts_with_mad = with_median(
        amounts_with_median.withColumn("distance", F.abs(deviation)),
        card_keys,
        "distance",
        "spread",
        hot_keys,
    )
    return amounts_with_mad.filter(
        (F.col("operations") >= min_transactions)
        & (F.col("spread") > 0)
        & (deviation > F.col("spread") * mad_threshold)
    ).select(
        "trans_id",
        "card_num",
        "trans_date",
        "amt",
        (F.col("centre") / 1000).alias("median_amt"),
        (F.col("spread") / 1000).alias("median_deviation"),
    )


def mine_patterns(
    transactions: DataFrame,
    reviews: DataFrame,
    length: int = 4,
    window: timedelta = DEFAULT_THRESHOLDS.guessing_window,
) -> DataFrame:
    """Count patterns of ``length`` consecutive card transactions within ``window``, and those ending in confirmed fraud.

    ``results`` encodes each transaction as S(uccess), R(eject) or X, and ``moves`` encodes each change in amount as
    D(own), U(p), E(qual) or X. Amount guessing is RRRS with DDD; other patterns are candidates for new rules.
    """
    result_code = F.when(is_successful(), "S").when(rejected(), "R").otherwise("X")
    current_step = F.struct("trans_date", "amt", result_code.alias("result"))
    steps = [*(F.col(f"step_{lag}") for lag in range(length - 1, 0, -1)), current_step]
    occurrences = (
        cards.apply_per_card(
            transactions,
            lambda df: cards.BY_CARD.previous(df, step=(current_step, length - 1)),
        )
        .filter(is_within_interval(steps[0]["trans_date"], F.col("trans_date"), window))
        .select(
            "trans_id",
            "card_num",
            F.concat(*[step["result"] for step in steps]).alias("results"),
            F.concat(
                *[
                    _encode_direction(earlier["amt"], later["amt"])
                    for earlier, later in zip(steps, steps[1:])
                ]
            ).alias("moves"),
        )
    )
    return (
        join_lookup(occurrences, get_latest_verdicts(reviews), "trans_id", "left")
        .groupBy("results", "moves")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("card_num").alias("card_count"),
            F.count("is_fraud").alias("reviewed"),
            F.count_if("is_fraud").alias("confirmed"),
        )
    )


def _encode_direction(earlier: Column, later: Column) -> Column:
    return (
        F.when(later < earlier, "D")
        .when(later > earlier, "U")
        .when(later == earlier, "E")
        .otherwise("X")
    )

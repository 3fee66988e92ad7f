"""Filter out transactions that cannot contribute to any fraud hit, without sorting them.

On most days a card stays in one city, is rarely declined and has valid documents. An aggregation detects this at a
fraction of the cost of sorting the card's transactions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.amounts import rejected
from tillwatch.functions.text import any_of
from tillwatch.functions.times import ONE_DAY, period_number
from tillwatch.operators.cards import filter_with_card_and_time
from tillwatch.operators.locations import locate_transactions
from tillwatch.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    document_conditions,
)
from tillwatch.storage.scratch import materialize

# Number of 64-bit words in the bitmap of candidate periods. Bounds the broadcast size regardless of their count.
_BITMAP_WORDS = 1 << 20


def screen_operations(
    transactions: DataFrame,
    terminal_history: DataFrame,
    holders: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the transactions in each period where their card may trigger a rule, plus those in its lookback window.

    The result yields the same hits as the full input, even if both are then filtered to the rows a given report had
    received: a candidate period retains every row that affects it, and no subset of any other period can yield a hit.
    Hash collisions in the bitmap only retain extra rows.
    """
    event_time = F.col("trans_date")
    period_length = max(ONE_DAY, thresholds.look_back)
    keys = {
        "_card": F.xxhash64("card_num"),
        "_own": period_number(event_time, period_length),
        "_reached": period_number(event_time, period_length, thresholds.look_back),
    }
    keyed = filter_with_card_and_time(transactions).withColumns(keys)
    first_period = F.col("_own")
    last_period = F.col("_reached")
    period_stats = (
        locate_transactions(
            keyed, _with_city_ids(terminal_history), keep_unlocated=True
        )
        .withColumn(
            "_period",
            F.explode(
                F.when(first_period == last_period, F.array(first_period)).otherwise(
                    F.sequence(first_period, last_period)
                )
            ),
        )
        .groupBy("_card", "_period")
        .agg(
            (F.min("terminal_city") != F.max("terminal_city")).alias("may_hop"),
            (F.count_if(rejected()) >= thresholds.min_rejects).alias("may_guess"),
            F.max(event_time).alias("trans_date"),
        )
    )
    # An invalid document never becomes valid again, so it is enough to check the period's last transaction.
    candidate_periods = period_stats.join(
        holders, F.col("_card") == F.xxhash64("card_num")
    ).filter(
        any_of([F.col("may_hop"), F.col("may_guess"), *document_conditions().values()])
    )
    word_index = F.pmod("_card", F.lit(_BITMAP_WORDS))
    bitmap = candidate_periods.groupBy(word_index.alias("_word")).agg(
        F.bit_or(_period_bitmask(F.col("_period"))).alias("_marks")
    )
    is_candidate = (
        F.col("_marks").bitwiseAND(
            _period_bitmask(first_period).bitwiseOR(_period_bitmask(last_period))
        )
        != 0
    )
    return keyed.join(
        F.broadcast(materialize(bitmap)), (word_index == F.col("_word")) & is_candidate
    ).select(*transactions.columns)


def _period_bitmask(period: Column) -> Column:
    bit_index = F.pmod(F.xxhash64("_card", period), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _with_city_ids(terminal_history: DataFrame) -> DataFrame:
    """Encode cities as numeric IDs, since string min/max forces a sort aggregate. Unlike hashes, IDs never collide."""
    city_ids = (
        terminal_history.select("terminal_city")
        .distinct()
        .withColumn("_city", F.monotonically_increasing_id())
    )
    encoded = terminal_history.join(materialize(city_ids), "terminal_city", "left")
    return materialize(
        encoded.drop("terminal_city").withColumnRenamed("_city", "terminal_city")
    )

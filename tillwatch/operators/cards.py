"""Per-card sequence analysis: operation timelines, city changes and runs of declined attempts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.amounts import rejected
from tillwatch.functions.times import day_of, period_number
from tillwatch.operators.holders import enrich_transactions
from tillwatch.operators.locations import locate_transactions
from tillwatch.operators.sequences import (
    SLICE_COLUMN,
    Timeline,
    TimelineStep,
    unchanged,
)
from tillwatch.operators.skew import HotKeys, Step
from tillwatch.storage.scratch import materialize

# The columns after the timestamp are tie-breakers. Rows that still tie differ at most in operation type, which no
# rule reads, so that column need not be scanned or shuffled.
OPERATION_ORDER = ("trans_date", "trans_id", "terminal", "oper_result", "amt")

BY_CARD = Timeline(("card_num",), OPERATION_ORDER)


def filter_with_card_and_time(operations: DataFrame) -> DataFrame:
    """Keep operations with a non-null card number and timestamp, which per-card ordering requires."""
    return operations.filter(
        F.col("card_num").isNotNull() & F.col("trans_date").isNotNull()
    )


def apply_per_card(
    operations: DataFrame, step: Step, prepare: Step = unchanged
) -> DataFrame:
    """Apply a step that uses windows over :data:`BY_CARD` to typed operations."""
    return BY_CARD.apply(
        filter_with_card_and_time(operations).select("card_num", *OPERATION_ORDER),
        step,
        prepare=prepare,
    )


def apply_per_card_with_holders(
    operations: DataFrame,
    holders: DataFrame,
    timeline: Timeline,
    step: TimelineStep,
    prepare: Step = unchanged,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Apply a step that uses windows over a card's ``timeline``, then join the result to the cardholders.

    The join does not reshuffle the operations. Non-skewed cards are already partitioned by the join key, and the
    few holders of hot cards are materialized separately so that their size estimate allows a broadcast join.

    If the step only needs a bounded ``lookback``, hot cards are split into time ranges, which is much cheaper.
    They are sliced only when a single lookback period has too many operations for one task.
    """
    card_operations = operations.filter(F.col("card_num").isNotNull())
    hot_keys = HotKeys.find(
        card_operations,
        ["card_num"],
        None if lookback is None else period_number(F.col("trans_date"), lookback),
    )

    def process_hot_cards(df: DataFrame) -> DataFrame:
        if hot_keys.periods:
            result = timeline.in_spans(prepare(df), step, lookback, hot_keys.periods)
        else:
            result = step(timeline.slice(prepare(df)), timeline).drop(SLICE_COLUMN)
        return enrich_transactions(result, materialize(hot_keys.among(holders)))

    return hot_keys.route(
        card_operations,
        lambda df: enrich_transactions(step(prepare(df), timeline), holders),
        process_hot_cards,
    )


def build_card_timeline(operations: DataFrame, holders: DataFrame) -> DataFrame:
    """Join operations to cardholders, adding ``business_day`` and a 1-based ``seq_no`` per card and day."""
    daily_timeline = Timeline(("card_num", "business_day"), OPERATION_ORDER)
    dated_df = (
        filter_with_card_and_time(operations)
        .withColumn("business_day", day_of("trans_date"))
        .select(*daily_timeline.keys, *daily_timeline.order)
    )
    return apply_per_card_with_holders(
        dated_df,
        holders,
        daily_timeline,
        lambda df, timeline: timeline.running_sums(df, seq_no=F.lit(1)),
    )


def with_previous_attempts(operations: DataFrame, depth: int) -> DataFrame:
    """Add lag columns ``attempt_1`` to ``attempt_<depth>``, each holding ``trans_date``, ``amt`` and ``rejected``."""
    return BY_CARD.previous(operations, attempt=(_attempt_struct(), depth))


def make_location_step(terminal_history: DataFrame) -> Step:
    """Return a step that adds the terminal locations required by :func:`with_journey`."""
    return lambda operations: locate_transactions(
        operations, terminal_history, True
    ).drop("terminal_address")


def with_journey(
    located: DataFrame, attempts: int = 0, timeline: Timeline = BY_CARD
) -> DataFrame:
    """Add ``prev_at`` and ``prev_city`` from the card's previous located operation.

    Operations that could not be located are kept but skipped as predecessors. An operation at a known terminal with
    no city still counts as a predecessor. ``attempts`` sets how many previous attempts are added in the same sort.
    """
    lag_specs = {
        "place": (
            F.when(
                F.col("removed").isNotNull(), F.struct("trans_date", "terminal_city")
            ),
            1,
        )
    }
    if attempts:
        lag_specs["attempt"] = (_attempt_struct(), attempts)
    return (
        timeline.previous(located, **lag_specs)
        .withColumns(
            {
                "prev_at": F.col("place_1.trans_date"),
                "prev_city": F.col("place_1.terminal_city"),
            }
        )
        .drop("place_1")
    )


def changed_city() -> Column:
    """Return a condition that is true when the current and previous cities are both non-null and differ."""
    return F.col("terminal_city") != F.col("prev_city")


def city_changes(
    operations: DataFrame, terminal_history: DataFrame, numbered: bool = False
) -> DataFrame:
    """Return operations in a different city from the card's previous located operation, regardless of the time gap.

    If ``numbered``, add ``change_no``, a dense rank of the card's changes by timestamp.
    """
    changes = apply_per_card(
        operations, with_journey, make_location_step(terminal_history)
    ).filter(changed_city())
    return rank_city_changes(materialize(changes)) if numbered else changes


def rank_city_changes(changes: DataFrame) -> DataFrame:
    """Add ``change_no``, a dense rank computed as a running count of distinct timestamps so that it can be sliced."""

    def add_dense_rank(df: DataFrame) -> DataFrame:
        df = BY_CARD.previous(df, changed_at=(F.col("trans_date"), 1))
        is_new_timestamp = ~F.col("changed_at_1").eqNullSafe(F.col("trans_date"))
        return BY_CARD.running_sums(df, change_no=is_new_timestamp.cast("int")).drop(
            "changed_at_1"
        )

    return BY_CARD.apply(changes, add_dense_rank)


def reject_runs(operations: DataFrame) -> DataFrame:
    """Return one row per maximal run of a card's consecutive rejects with strictly decreasing amounts.

    ``next_id``, ``next_at``, ``next_result`` and ``next_amt`` describe the operation that follows the run.
    """
    return apply_per_card(operations, _summarise_runs)


def _attempt_struct() -> Column:
    return F.struct("trans_date", "amt", rejected().alias("rejected"))


def _summarise_runs(operations: DataFrame) -> DataFrame:
    follows_reject = F.coalesce(F.col("attempt_1.rejected"), F.lit(False))
    continues_run = (
        rejected()
        & follows_reject
        & F.coalesce(F.col("amt") < F.col("attempt_1.amt"), F.lit(False))
    )
    run_operations = with_previous_attempts(operations, 1).filter(
        rejected() | follows_reject
    )
    numbered_df = BY_CARD.running_sums(
        run_operations, runs_begun=(rejected() & ~continues_run).cast("int")
    )

    # A reject that breaks a run is emitted twice: as that run's successor and as the first member of the next run.
    current_run_no = F.when(rejected(), F.col("runs_begun"))
    previous_run_no = F.when(
        follows_reject & ~continues_run, F.col("runs_begun") - rejected().cast("int")
    )
    exploded_df = numbered_df.select(
        "*",
        F.posexplode(F.array(current_run_no, previous_run_no)).alias("part", "run_no"),
    )
    is_member = F.col("part") == 0
    successor_columns = {
        "next_id": "trans_id",
        "next_at": "trans_date",
        "next_result": "oper_result",
        "next_amt": "amt",
    }
    return (
        exploded_df.filter(F.col("run_no").isNotNull())
        .groupBy("card_num", "run_no")
        .agg(
            F.count_if(is_member).alias("rejects"),
            F.min(F.when(is_member, F.col("trans_date"))).alias("first_at"),
            F.max(F.when(is_member, F.col("amt"))).alias("first_amt"),
            F.max(F.when(is_member, F.col("trans_date"))).alias("last_at"),
            F.min(F.when(is_member, F.col("amt"))).alias("last_amt"),
            *[
                F.max(F.when(~is_member, F.col(source))).alias(name)
                for name, source in successor_columns.items()
            ],
        )
    )

"""The four fraud rules.

1. ``invalid_passport``: the holder's passport has expired or is blacklisted.
2. ``expired_contract``: the account's contract has ended.
3. ``city_hop``: the card was used in another city shortly before.
4. ``amount_guessing``: a successful transaction follows a rapid series of declines with decreasing amounts.

Each rule has a predicate and an operator that returns one row per hit and holder. :func:`evaluate_rules` evaluates
all four in one pass. ``holders`` comes from ``get_card_holders``; the first rule also requires ``match_blacklist``.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.amounts import is_successful
from tillwatch.functions.times import (
    day_of,
    interval_literal,
    midnight,
    is_within_interval,
)
from tillwatch.operators import cards
from tillwatch.operators.holders import enrich_transactions
from tillwatch.operators.sequences import Timeline, unchanged
from tillwatch.operators.skew import Step

RULES = ("invalid_passport", "expired_contract", "city_hop", "amount_guessing")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the two time-based rules. Both windows are end-inclusive."""

    hop_window: timedelta = timedelta(hours=1)
    min_rejects: int = 3
    guessing_window: timedelta = timedelta(minutes=20)

    def __post_init__(self):
        if self.min_rejects < 1 or min(
            self.hop_window, self.guessing_window
        ) < timedelta(0):
            raise ValueError(
                "a chain needs at least one reject, and a window cannot be negative"
            )

    @property
    def look_back(self) -> timedelta:
        """The lookback window within which earlier transactions can affect a rule's result."""
        return max(self.hop_window, self.guessing_window)


DEFAULT_THRESHOLDS = Thresholds()


def _null_as_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def passport_expired() -> Column:
    """Return whether the passport had expired. It is invalid once the ``passport_valid_to`` day has begun."""
    return _null_as_false(F.col("trans_date") > midnight("passport_valid_to"))


def passport_blocked() -> Column:
    """Return whether the bank knew on the transaction date that the passport was blacklisted."""
    return _null_as_false(day_of("trans_date") >= F.col("blocked_from"))


def contract_expired() -> Column:
    """Return whether the contract had expired. It is valid through the end of the ``valid_to`` day."""
    return _null_as_false(day_of("trans_date") > F.col("valid_to"))


def document_conditions() -> dict[str, Column]:
    """Return the two predicates that depend only on a transaction and its holder, keyed by rule name."""
    return {
        "invalid_passport": passport_expired() | passport_blocked(),
        "expired_contract": contract_expired(),
    }


def is_city_hop(window: timedelta) -> Column:
    """Return the ``city_hop`` predicate for rows from ``with_journey``."""
    return _null_as_false(
        cards.changed_city()
        & is_within_interval(F.col("prev_at"), F.col("trans_date"), window)
    )


def is_amount_guessing(min_rejects: int, window: timedelta) -> Column:
    """Return the ``amount_guessing`` predicate for rows that include their previous attempts.

    Every longer chain ends in a chain of exactly ``min_rejects`` declines, so a fixed number of lags is enough.
    """
    is_chain = is_successful()
    next_amount = F.col("amt")
    for offset in range(1, min_rejects + 1):
        attempt = F.col(f"attempt_{offset}")
        is_chain &= attempt["rejected"] & (attempt["amt"] > next_amount)
        next_amount = attempt["amt"]
    return _null_as_false(
        is_chain
        & is_within_interval(
            F.col(f"attempt_{min_rejects}.trans_date"), F.col("trans_date"), window
        )
    )


def invalid_passport(transactions: DataFrame, holders: DataFrame) -> DataFrame:
    """Return transactions whose holder's passport was ``expired``, ``blocked`` or both."""
    candidate_holders = holders.filter(
        F.col("passport_valid_to").isNotNull() | F.col("blocked_from").isNotNull()
    )
    flags = {"expired": passport_expired(), "blocked": passport_blocked()}
    return (
        enrich_transactions(transactions, candidate_holders)
        .withColumns(flags)
        .filter("expired OR blocked")
    )


def expired_contract(transactions: DataFrame, holders: DataFrame) -> DataFrame:
    """Return transactions made after the contract's last day, with the days elapsed as ``days_over``."""
    hits = enrich_transactions(
        transactions, holders.filter(F.col("valid_to").isNotNull())
    ).filter(contract_expired())
    return hits.withColumn("days_over", F.datediff(day_of("trans_date"), "valid_to"))


def find_city_hops(
    transactions: DataFrame,
    terminal_history: DataFrame,
    window: timedelta | None = DEFAULT_THRESHOLDS.hop_window,
) -> DataFrame:
    """Find city changes within ``window`` on any card, including unknown cards. ``None`` disables the time limit."""
    changes = cards.city_changes(transactions, terminal_history)
    return changes if window is None else changes.filter(is_city_hop(window))


def city_hop(
    transactions: DataFrame,
    terminal_history: DataFrame,
    holders: DataFrame,
    window: timedelta | None = DEFAULT_THRESHOLDS.hop_window,
) -> DataFrame:
    """Return the later transaction of each city hop, with ``prev_at`` and ``prev_city`` from the earlier one."""
    return enrich_transactions(
        find_city_hops(transactions, terminal_history, window), holders
    )


def find_amount_guessing(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find successful guesses on any card, with ``first_at`` and ``first_amt`` from the chain's first decline."""
    with_attempts = cards.apply_per_card(
        transactions,
        lambda df: cards.with_previous_attempts(df, thresholds.min_rejects),
    )
    first_attempt = F.col(f"attempt_{thresholds.min_rejects}")
    return with_attempts.filter(
        is_amount_guessing(thresholds.min_rejects, thresholds.guessing_window)
    ).select(
        "card_num",
        *cards.OPERATION_ORDER,
        first_attempt["trans_date"].alias("first_at"),
        first_attempt["amt"].alias("first_amt"),
    )


def amount_guessing(
    transactions: DataFrame,
    holders: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the successful transaction at the end of each guessing chain."""
    return enrich_transactions(find_amount_guessing(transactions, thresholds), holders)


def find_slow_amount_guessing(
    transactions: DataFrame,
    holders: DataFrame,
    min_rejects: int = 2,
    min_span: timedelta = timedelta(minutes=20),
) -> DataFrame:
    """Find guessing paced to evade ``amount_guessing``: declines of decreasing amounts span at least ``min_span``."""
    slow_runs = cards.reject_runs(transactions).filter(
        (F.col("rejects") >= min_rejects)
        & (F.col("last_at") >= F.col("first_at") + interval_literal(min_span))
        & (F.col("next_result") == "SUCCESS")
        & (F.col("next_amt") < F.col("last_amt"))
    )
    successes = slow_runs.withColumnsRenamed(
        {"next_id": "trans_id", "next_at": "trans_date", "next_amt": "amt"}
    )
    return enrich_transactions(successes, holders)


def evaluate_rules(
    transactions: DataFrame,
    terminal_history: DataFrame,
    holders: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    timeline: Timeline = cards.BY_CARD,
    assign_keys: Step = unchanged,
) -> DataFrame:
    """Return one row per transaction and holder, with the transaction's location and one boolean column per rule.

    One shuffle and one sort by card serve both time-based rules and the join to the holders. That join comes
    last, so that the wide holder columns are not sorted and a second holder does not affect the card's sequence.

    ``assign_keys`` is a row-wise transform that adds any missing ``timeline`` keys. It runs after hot cards
    are split from the rest, so that it processes each transaction only once.
    """

    def prepare(df: DataFrame) -> DataFrame:
        return cards.make_location_step(terminal_history)(
            assign_keys(df).select(*timeline.keys, *timeline.order)
        )

    def find_patterns(df: DataFrame, card_timeline: Timeline) -> DataFrame:
        return cards.with_journey(df, thresholds.min_rejects, card_timeline).select(
            *card_timeline.keys,
            *card_timeline.order,
            "terminal_type",
            "terminal_city",
            is_city_hop(thresholds.hop_window).alias("city_hop"),
            is_amount_guessing(
                thresholds.min_rejects, thresholds.guessing_window
            ).alias("amount_guessing"),
        )

    joined = cards.apply_per_card_with_holders(
        transactions, holders, timeline, find_patterns, prepare, thresholds.look_back
    )
    return joined.withColumns(document_conditions())

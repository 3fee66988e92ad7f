"""Look up transaction locations with a point-in-time join to terminal history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.feeds import TERMINALS
from tillwatch.operators.history import is_tombstone, superseded_at


def locate_transactions(
    transactions: DataFrame, terminal_history: DataFrame, keep_unlocated: bool = False
) -> DataFrame:
    """Add the type, city and address of each transaction's terminal as of ``trans_date``.

    A terminal deleted from the feed by then resolves to its last known location, with ``removed`` set. Unmatched
    transactions are dropped, or kept with a null ``removed`` if ``keep_unlocated`` is set. At most one version
    matches, and a terminal has at most one per snapshot, so the join cost per transaction is small.
    """
    versions = terminal_history.select(
        *TERMINALS.columns,
        is_tombstone().alias("removed"),
        F.col("effective_from").alias("_from"),
        superseded_at().alias("_until"),
    )
    event_time = F.col("trans_date")
    join_condition = (
        (F.col("terminal") == F.col("terminal_id"))
        & (F.col("_from") <= event_time)
        & (F.col("_until").isNull() | (event_time < F.col("_until")))
    )
    joined = transactions.join(
        versions, join_condition, "left" if keep_unlocated else "inner"
    )
    return joined.drop("terminal_id", "_from", "_until")

"""Column expressions for parsing amounts, checking operation results and computing totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then digits with at most one decimal comma or point.
_AMOUNT_PATTERN = r"\A[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)\z"


def parse_decimal_comma(text: Column | str) -> Column:
    """Parse ``815,20`` or ``815.20`` as decimal(8,3), returning null on malformed input or overflow.

    The format is validated first because a plain cast accepts forms such as ``1e3``, and Spark's CSV reader
    would treat the comma as a thousands separator.
    """
    trimmed = F.trim(text)
    normalized = F.replace(trimmed, F.lit(","), F.lit("."))
    return F.when(trimmed.rlike(_AMOUNT_PATTERN), normalized.try_cast("decimal(8,3)"))


def is_successful() -> Column:
    """Return whether the operation succeeded. Never null."""
    return F.col("oper_result").eqNullSafe("SUCCESS")


def rejected() -> Column:
    """Return whether the operation was declined. Never null."""
    return F.col("oper_result").eqNullSafe("REJECT")


def cast_to_total(amount: Column | str) -> Column:
    """Cast a summed amount to the reporting type, decimal(18,3), replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast("decimal(18,3)")


def total(amount: Column | str) -> Column:
    """Aggregate amounts into a total."""
    return cast_to_total(F.sum(amount))

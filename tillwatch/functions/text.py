"""Validation and labeling helpers for string columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of the conditions, or false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def any_longer_than(columns: Iterable[Column | str], max_length: int) -> Column:
    """Return whether any of the columns exceeds ``max_length`` code points. Never null.

    The byte length is checked first because it needs no decoding and short-circuits for nearly every row.
    """
    too_long = any_of(
        (F.octet_length(column) > max_length) & (F.length(column) > max_length)
        for column in columns
    )
    return F.coalesce(too_long, F.lit(False))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Generate one row for each label whose condition is true."""
    labels = F.array(
        *[
            F.when(condition, label).otherwise("")
            for label, condition in conditions.items()
        ]
    )
    return F.explode(F.array_remove(labels, ""))


def full_name(last_name: str, first_name: str, patronymic: str) -> Column:
    """Concatenate the three name columns with single spaces, returning null if any of them is null."""
    return F.concat(last_name, F.lit(" "), first_name, F.lit(" "), patronymic)


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))

"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns so that each is evaluated once per row.

    With ``withColumns``, the optimizer pushes down later filters and inlines a column's full expression
    at every reference. It cannot do that with the output of a generator.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )
